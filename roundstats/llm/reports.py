"""Reports that run each operator on a full table in a data directory and summarize it as counts and checksums.

Use these reports to audit a corpus or compare runs. Call the operators directly to get the actual
texts, spans and files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roundstats.llm.backoff import score_documents
from roundstats.llm.chat import ChatTemplate, format_conversations
from roundstats.llm.decontamination import mark_overlap
from roundstats.llm.html_text import ContentModel
from roundstats.llm.language_id import LanguageModel
from roundstats.llm.minhash import SimilaritySettings
from roundstats.llm.near_duplicates import find_near_duplicate_groups
from roundstats.llm.packing import SequenceLimits, pack_examples
from roundstats.llm.repetition import quality
from roundstats.llm.sharding import assign_shards
from roundstats.llm.tasks import repartition_if_small
from roundstats.llm.token_files import read_token_files, write_token_files
from roundstats.llm.tokens import ID_TYPE, Tokenization, count_token_ids, tokenize_text
from roundstats.sources.tables import read_table
from roundstats.workspace import resolve_output_folder, stage

END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
FILE_TOKENIZER = "byte_bpe_50k.json"


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and report the sequence and offset of each document piece."""
    return explode_pieces(
        pack_documents(
            read_table(spark, data_dir, "documents"), tokenizer_dir=tokenizer_dir
        )
    ).drop("ids")


def pack_documents(
    documents: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize and pack plain documents into training sequences with loss on every token. Null text is treated as empty."""
    ids = tokenize_text(
        "text", Tokenization.named(PACKING_TOKENIZER, END_ID, tokenizer_dir)
    )
    return pack_examples(repartition_if_small(documents), limits, ids=ids)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its slice of `ids` and their checksum."""

    def with_ids(piece: Column) -> Column:
        start_byte = piece["offset"] * ID_TYPE.itemsize + 1
        n_bytes = piece["length"] * ID_TYPE.itemsize
        return piece.withField("ids", F.substring("ids", start_byte, n_bytes))

    pieces = sequences.select("sequence_id", F.inline(F.transform("pieces", with_ids)))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on a 75% split. The rest are flagged `held_out`."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read_table(spark, data_dir, "documents")
    prediction = LanguageModel.fit(documents.filter(~held_out)).identify("text")
    return repartition_if_small(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
        F.size(prediction["spans"]).alias("n_spans"),
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model built from all other documents."""
    return score_documents(read_table(spark, data_dir, "documents"))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality rules."""
    documents = repartition_if_small(read_table(spark, data_dir, "documents"))
    return (
        documents.select("doc_id", quality("text").alias("quality"))
        .select("doc_id", "quality.*")
        .drop("repeats")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words that overlap a benchmark passage and the benchmark items matched."""
    documents = repartition_if_small(read_table(spark, data_dir, "documents"))
    overlap_df = mark_overlap(
        documents.select("doc_id", "text"), read_table(spark, data_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
    )


def near_copies(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilaritySettings(threshold)
    )


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report digests of the turns and loss text parsed back from each formatted conversation."""
    return compute_chat_digests(read_table(spark, data_dir, "conversations"))


def compute_chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, then parse the turns and loss text back out of each one and hash them.

    SHA-256 cannot be merged from partial results, so very long conversations are reassembled from their parts here.
    """
    lines = F.transform(
        template.turns_of("text"),
        lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit("")),
    )
    parts = format_conversations(turns, template).select(
        "conv_id",
        "part",
        lines.alias("lines"),
        template.loss_text("text", "loss_spans").alias("loss"),
        "text",
    )
    conversations = parts.groupBy("conv_id").agg(
        F.sum(F.size("lines")).alias("n_turns"),
        F.sort_array(
            F.collect_list(
                F.struct("part", F.array_join("lines", "").alias("turns"), "loss")
            )
        ).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    loss_text = F.array_join("parts.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to the binary corpus `tokens`, then read back each one's offset, token count and checksum."""
    path = f"{resolve_output_folder(spark, output)}/tokens"
    ids = tokenize_text(
        "text", Tokenization.named(FILE_TOKENIZER, END_ID, tokenizer_dir)
    )
    write_token_files(
        repartition_if_small(read_table(spark, data_dir, "documents")), path, ids=ids
    )
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        count_token_ids("ids").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content with a model trained on the pages that explicitly mark up their article."""
    pages = read_table(spark, data_dir, "pages")
    texts = repartition_if_small(pages).select(
        "page_id", "url", ContentModel.fit(pages).main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_shards(
    spark: SparkSession, data_dir: str, *, n_shards: int = 8
) -> DataFrame:
    """Assign all documents to shards of nearly equal byte size, co-locating identical texts.

    Each document's size includes one terminator byte. `grown_shard` is null because adding a shard
    requires repacking from scratch.
    """
    text = F.coalesce("text", F.lit(""))
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return assign_shards(
        stage(doc_stats), "text_hash", "size", n_shards=n_shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
