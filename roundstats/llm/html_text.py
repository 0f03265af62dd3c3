"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

See Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation" (2009). Words score positive and tags negative, and one linear scan finds the
contiguous region with the highest sum. Boilerplate inside that region, such as an advert, is removed.

Weights are learned from labelled pages. A tag scores log(p) and a word scores -log(1 - p), where p is the
probability that a token with the same feature is in the article. A token's feature is the combination of
its page zone and its kind, such as link text in a list.

Labels come from a page's known text or, failing that, from markup that declares the article. Each page is
counted twice, with and without its semantic markup hints, so that the model also covers pages that have none.
"""

import itertools
import json
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roundstats.llm.html_tokens import BLOCK_ELEMENTS, HEADING_ELEMENTS, Element, Page
from roundstats.llm.tasks import map_text_chunks
from roundstats.sources.folders import HadoopFolder
from roundstats.workspace import prepare_workers

BOILERPLATE = "<furniture>"


class Zone(NamedTuple):
    """A page region with the `prior` probability that its tokens are in the article, the cap on the learned
    probability (`surest`), and the number of words that carry as much weight as one tag (`words_per_tag`).
    """

    name: str
    prior: float
    surest: float
    words_per_tag: int


# Pages that declare an article: inside and outside that element.
INSIDE = Zone("inside", 0.99, 0.9999, 1)
OUTSIDE = Zone("outside", 0.01, 0.9999, 1)
# Pages that declare no article: inside and outside the element with the most prose.
NEAR = Zone("near", 0.9, 0.98, 2)
FAR = Zone("far", 0.5, 0.98, 8)

_MODEL_FILE = "content.json"
_PRIOR_TOKENS = 20
# Prior multipliers for links and layout elements, which are less likely than prose to belong to the article.
_LINK_FACTOR, _LAYOUT_FACTOR = 0.2, 0.4
_PROSE_BLOCKS = HEADING_ELEMENTS | {"blockquote", "br", "li", "p", "pre"}
_LONG_RUN_WORDS = 12
_HEADLINE_WORDS = 40
# Thai, Lao, Burmese, Khmer, kana and Han are written without spaces, so every two characters count as one word.
_UNSPACED_SCRIPT_CHAR = r"[฀-໿က-႟ក-៿぀-ヿ㐀-鿿]"
_UNSPACED_SCRIPT_WORD = re.compile(_UNSPACED_SCRIPT_CHAR * 2)


@dataclass(frozen=True)
class ContentModel:
    """A content extraction model that stores in-article and total token counts for each (zone, kind) feature.

    Kinds are derived from a fixed set of element names, so there are at most a thousand. A model
    without counts falls back to the priors.
    """

    counts: dict[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        pages_df: DataFrame,
        *,
        html: str = "html",
        known_text: str | None = None,
        sample_pages: int = 5000,
    ) -> "ContentModel":
        """Fit token counts on up to roughly `sample_pages` distinct pages, sampled by a hash of their markup.

        `known_text` optionally names a column with the ground-truth text. If it is omitted or null, the
        article declared in the page's markup is used as the label. Pages with neither are skipped.
        """
        prepare_workers(pages_df.sparkSession)
        input_df = pages_df.select(
            F.make_valid_utf8(html), known_text or F.lit(None).cast("string")
        ).toDF("html", "known")
        is_sampled = (
            F.pmod(F.xxhash64("html"), F.lit(max(input_df.count(), 1))) < sample_pages
        )
        partial_counts_df = (
            input_df.filter(is_sampled)
            .distinct()
            .mapInArrow(_count_tokens, "zone string, kind string, hits long, n long")
        )
        totals = partial_counts_df.groupBy("zone", "kind").sum("hits", "n").collect()
        return cls({(zone, kind): (hits, n) for zone, kind, hits, n in totals})

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the directory `path`, which must not already contain one."""
        entries = sorted([*feature, *counts] for feature, counts in self.counts.items())
        HadoopFolder(spark, path).publish_text(_MODEL_FILE, json.dumps(entries))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ContentModel":
        entries = json.loads(HadoopFolder(spark, path).read_text(_MODEL_FILE))
        return cls({(zone, kind): (hits, n) for zone, kind, hits, n in entries})

    def main_text(self, html: Column | str) -> Column:
        """Extract the article from a full page as ordered, newline-separated blocks with normalized whitespace.

        The result is empty if the page is null, empty or contains only boilerplate. If several regions
        have the same score, the first is used.
        """

        def extract_batch(pages: pa.Array) -> pa.Array:
            return pa.array(
                [self.extract(markup or "") for markup in pages.to_pylist()],
                pa.string(),
            )

        return map_text_chunks(extract_batch, "string", F.make_valid_utf8(html))

    def extract(self, markup: str) -> str:
        page = Page(markup)
        features, counts = _extract_token_features(page)
        weights = {feature: self.weight(*feature) for feature in set(features)}
        start, end = find_max_subarray(
            weights[feature] * count for feature, count in zip(features, counts)
        )
        return "\n".join(text for _, _, text in _iter_text_blocks(page, start, end))

    def weight(self, zone: Zone, kind: str) -> float:
        """Return the score of a single tag (negative) or word (positive)."""
        hits, n = self.counts.get((zone.name, kind), (0, 0))
        probability = (hits + _PRIOR_TOKENS * _get_prior(zone, kind)) / (
            n + _PRIOR_TOKENS
        )
        probability = min(max(probability, 1 - zone.surest), zone.surest)
        return (
            math.log(probability)
            if kind.startswith("<")
            else -math.log(1 - probability) / zone.words_per_tag
        )


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the start and exclusive end index of the maximum-sum subarray, using Kadane's algorithm."""
    best_sum = 0.0
    best_range = (0, 0)
    running_sum = 0.0
    start = 0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            running_sum, start = 0.0, i
        running_sum += score
        if running_sum > best_sum:
            best_sum, best_range = running_sum, (start, i + 1)
    return best_range


def _get_prior(zone: Zone, kind: str) -> float:
    *modifiers, block = kind.strip("<>").split()
    if zone in (INSIDE, OUTSIDE) or "long" in modifiers:
        return zone.prior
    if "link" in modifiers:
        return zone.prior * _LINK_FACTOR
    return zone.prior * (
        _LAYOUT_FACTOR if zone == FAR and block not in _PROSE_BLOCKS else 1
    )


def _extract_token_features(
    page: Page, heed_names: bool = True
) -> tuple[list[tuple[Zone, str]], list[int]]:
    """Return each token's (zone, kind) feature and count. Text counts once per word, a boilerplate subtree once."""
    kinds, counts, prose_counts = [], [], []
    for position, (element, text) in enumerate(page.tokens):
        if heed_names and element.in_furniture:
            kind, count = BOILERPLATE, int(
                position == element.first and not element.parent.in_furniture
            )
        elif text is None:
            modifier = (
                ""
                if element.name in BLOCK_ELEMENTS
                else "link " if element.in_link else "inline "
            )
            kind, count = f"<{modifier}{element.block.name}>", 1
        else:
            count = len(text.split()) + (
                0 if text.isascii() else len(_UNSPACED_SCRIPT_WORD.findall(text))
            )
            modifier = (
                "link"
                if element.in_link
                else "long" if count >= _LONG_RUN_WORDS else "short"
            )
            kind = f"{modifier} {element.block.name}"
        kinds.append(kind)
        counts.append(count)
        prose_counts.append(count if text and not element.in_link else 0)
    prefix_sums = [0, *itertools.accumulate(prose_counts)]
    word_counts = {
        element: prefix_sums[element.end] - prefix_sums[element.first]
        for element in page.elements
    }
    declared = _find_declared_article(word_counts) if heed_names else None
    container, inner_zone, outer_zone = (
        (declared, INSIDE, OUTSIDE)
        if declared
        else (_find_densest_element(page, prose_counts, word_counts), NEAR, FAR)
    )
    return [
        (inner_zone if container.first <= i < container.end else outer_zone, kind)
        for i, kind in enumerate(kinds)
    ], counts


def _find_declared_article(word_counts: dict[Element, int]) -> Element | None:
    """Return the element with the highest content rank, breaking ties by headline presence and then word count.

    A candidate with no headline and at most a tenth of the page's words is rejected as a likely teaser.
    """
    candidates = [
        element
        for element, n_words in word_counts.items()
        if element.content_rank and n_words
    ]
    total_words = max(word_counts.values())
    eligible = [
        element
        for element in candidates
        if element.holds_headline or 10 * word_counts[element] > total_words
    ]
    return max(
        eligible,
        key=lambda element: (
            element.content_rank,
            element.holds_headline,
            word_counts[element],
        ),
        default=None,
    )


def _find_densest_element(
    page: Page, prose_counts: list[int], word_counts: dict[Element, int]
) -> Element:
    """Return the element with the most words in its own paragraphs, or its parent if that adds little but a headline."""
    h1_parents = {element.parent for element in page.elements if element.name == "h1"}
    scores = Counter({page.elements[0]: 0})
    for (element, _), n_words in zip(page.tokens, prose_counts):
        if n_words:
            container = (
                element.block.parent
                if element.block.name in _PROSE_BLOCKS
                else element.block
            )
            scores[container] += 2 * n_words if container in h1_parents else n_words
    best = max(scores, key=scores.get)
    headline_in_parent = best not in h1_parents and best.parent in h1_parents
    return (
        best.parent
        if headline_in_parent
        and word_counts[best.parent] <= word_counts[best] + _HEADLINE_WORDS
        else best
    )


def _iter_text_blocks(
    page: Page, start: int, end: int
) -> Iterator[tuple[int, int, str]]:
    """Yield (start, end, text) for each whole non-empty block that overlaps the token range, excluding boilerplate."""
    boundaries = [
        i
        for i, (element, text) in enumerate(page.tokens)
        if text is None and element.name in BLOCK_ELEMENTS
    ]
    for prev_boundary, block_end in itertools.pairwise(
        [-1, *boundaries, len(page.tokens)]
    ):
        if prev_boundary + 1 < min(block_end, end) and block_end > start:
            text_runs = (
                text
                for element, text in page.tokens[prev_boundary + 1 : block_end]
                if text and not element.in_furniture
            )
            if text := " ".join("".join(text_runs).split()):
                yield prev_boundary + 1, block_end, text


def _label_tokens(
    page: Page, features: list[tuple[Zone, str]], known_text: str | None
) -> list[bool]:
    """Return whether each token is in the article region, or an empty list if the page cannot be labelled."""
    if known_text is None:
        return [zone is INSIDE for zone, _ in features if zone in (INSIDE, OUTSIDE)]
    known_lines = set(known_text.split("\n"))
    matches = [
        (start, end)
        for start, end, text in _iter_text_blocks(page, 0, len(features))
        if text in known_lines
    ]
    return [
        bool(matches) and matches[0][0] <= i < matches[-1][1]
        for i in range(len(features))
    ]


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hits, totals = Counter(), Counter()
    for batch in batches:
        for markup, known_text in zip(batch["html"], batch["known"]):
            page = Page(markup.as_py() or "")
            with_hints = _extract_token_features(page)
            labels = _label_tokens(page, with_hints[0], known_text.as_py())
            for features, counts in (
                with_hints,
                _extract_token_features(page, heed_names=False),
            ):
                for (zone, kind), count, in_article in zip(features, counts, labels):
                    totals[zone.name, kind] += count
                    hits[zone.name, kind] += count * in_article
    if totals:
        rows = [
            {"zone": zone, "kind": kind, "hits": hits[zone, kind], "n": n}
            for (zone, kind), n in totals.items()
        ]
        yield pa.RecordBatch.from_pylist(rows)
