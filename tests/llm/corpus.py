"""Small test corpora. All texts are synthetic, and some are intentionally malformed."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import to_arrow_table

# Column names that the operators also use internally.
COLLIDING_COLUMNS = (
    "block",
    "bucket",
    "count",
    "ids",
    "kept",
    "label",
    "node",
    "overlap",
    "pool",
    "quality",
    "shard",
    "size",
)
DOCUMENT_SCHEMA = ", ".join(
    [
        "doc_id bigint",
        "text string",
        "lang string",
        *(f"{name} string" for name in COLLIDING_COLUMNS),
    ]
)

# Three synthetic languages with overlapping alphabets.
SYLLABLES = {
    "ka": "ka ki ku ta to na mi ra shi".split(),
    "ol": "ol ul ber gron vald an ister ka".split(),
    "çé": "çé eau lè oin ré qui an mi".split(),
}


def words(n_words: int, seed: int, lang: str = "ka") -> list[str]:
    rng = random.Random(f"{lang}{seed}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: int, lang: str = "ka") -> str:
    return " ".join(words(n_words, seed, lang))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced by new tokens."""
    tokens = text.split()
    for index in random.Random(seed).sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def make_edge_case_benchmark() -> list[dict]:
    items = [
        (1, generate_text(25, 1)),
        (10, generate_text(25, 1)),
        (2, "Short, ITEM!"),
        (2, generate_text(12, 2)),
        (None, "no id here"),
    ]
    return [
        {"item_id": item_id, "text": text}
        for item_id, text in [*items, (3, None), (4, ""), (5, "?!"), items[0]]
    ]


def make_edge_case_documents() -> list[dict]:
    base_text = generate_text(300, 7)
    texts = [
        None,
        None,
        "",
        " \t\r\n\v\f",
        "12 34 !?",
        "one",
        "ONE",
        "a b c d",
        "a b c d e",
        "Ärger ÄRGER ärger\u00a0nbsp \u2003em 語語 😀 e\u0301 \u0301x \x00 İ ΟΔΟΣ it's  two\n\n\nlines \n",
        "<|endoftext|> a<|endoftext|>b  <|startoftext|>\n",
        "x" * 30_000,
        "spam " * 5_000,
        "#a* $b% &c| <d>\nsame line\nsame line\n \n \nsame line\r\nsame line",
        generate_text(60_000, 3),
        f"é {generate_text(30, 4)}. {generate_text(25, 1).upper()}; short item, and no id here",
        f"{generate_text(9, 2)} gap {generate_text(12, 2)}",
        base_text,
        base_text.upper(),
        replace_random_words(base_text, 2, 1),
        replace_random_words(base_text, 30, 2),
    ]
    rows = [
        {"doc_id": 100 - i, "text": text, "lang": None} for i, text in enumerate(texts)
    ]
    for i in range(60):
        lang = list(SYLLABLES)[i % 3]
        rows.append(
            {
                "doc_id": 2**40 + i,
                "text": generate_text(80, 100 + i, lang),
                "lang": lang,
            }
        )
    rows += [rows[-1], rows[0], {"doc_id": -5, "text": None, "lang": "ka"}]
    return [row | dict.fromkeys(COLLIDING_COLUMNS, "theirs") for row in rows]


def write_corpus(output_dir: Path, documents: list[dict], benchmark: list[dict]) -> str:
    pq.write_table(
        to_arrow_table(documents, DOCUMENT_SCHEMA), output_dir / "documents.parquet"
    )
    pq.write_table(
        to_arrow_table(benchmark, "item_id bigint, text string"),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


def make_documents_df(
    spark, texts: list[str | None], doc_ids: list[int | None] | None = None
):
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in zip(doc_ids or range(len(texts)), texts)
    ]
    return spark.createDataFrame(to_arrow_table(rows, "doc_id bigint, text string"))
