"""Transliteration of nicknames from any script to ASCII.

Transliterations come from ICU, the Unicode library that ships with Spark. It is called once on the
distinct characters in the data, a set bounded by the size of Unicode. The results become an array
literal indexed by code point, so the rows themselves are transformed by built-in expressions.
Each character has a single transliteration, regardless of language or context.
"""

import re
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roundstats.functions.literals import typed_literal
from roundstats.functions.names import replace_spaces_with_underscores

# Conventional spellings for letters that ICU maps to a single accented letter or leaves as non-ASCII.
TRANSLITERATION_OVERRIDES = {
    "ж": "zh",
    "й": "i",
    "х": "kh",
    "ц": "ts",
    "ч": "ch",
    "ш": "sh",
    "щ": "shch",
    "ю": "yu",
    "я": "ya",
    "ə": "e",
}

_ICU_TRANSFORM = "NFKC; Any-Latin; Latin-ASCII; Lower"
_SEPARATOR = "\n"


def with_ascii_form(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add `output_col` with the ASCII transliteration of the normalised nickname in `input_col`."""
    non_ascii_df = df.select(
        F.explode(_extract_characters(F.col(input_col), r"[^\x00-\x7F]"))
    ).distinct()
    ascii_mapping = build_ascii_mapping(
        df.sparkSession, [row[0] for row in non_ascii_df.collect()]
    )
    lookup_table = [
        ascii_mapping.get(chr(code_point))
        for code_point in range(max(map(ord, ascii_mapping), default=0) + 1)
    ]
    ascii_by_code_point = typed_literal(lookup_table, "array<string>")
    characters = _extract_characters(F.col(input_col), "(?s).")
    ascii_parts = F.transform(
        characters, lambda c: F.coalesce(F.get(ascii_by_code_point, F.ascii(c)), c)
    )
    transliterated = replace_spaces_with_underscores(F.array_join(ascii_parts, ""))
    is_ascii = F.octet_length(input_col) == F.length(input_col)
    return df.withColumn(
        output_col, F.when(is_ascii, F.col(input_col)).otherwise(transliterated)
    )


def build_ascii_mapping(
    spark: SparkSession, characters: Sequence[str]
) -> dict[str, str]:
    """Map each of the given non-ASCII characters to its ASCII transliteration."""
    transliterator = (
        spark.sparkContext._jvm.com.ibm.icu.text.Transliterator.getInstance(
            _ICU_TRANSFORM
        )
    )
    *romanised, _ = transliterator.transliterate(
        "".join(c + _SEPARATOR for c in characters)
    ).split(_SEPARATOR)
    pairs = zip(characters, romanised, strict=True)
    return {
        c: TRANSLITERATION_OVERRIDES.get(c)
        or _sanitize_transliteration(c, transliteration)
        for c, transliteration in pairs
    }


def _sanitize_transliteration(character: str, transliteration: str) -> str:
    category = unicodedata.category(character)
    if category[0] == "M" or category in ("Lm", "Cf"):
        return re.sub("[^a-z0-9]", "", transliteration)
    if transliteration == character:
        # Fall back to the code point when ICU has no transliteration, so that distinct names do not collide.
        return f"u{ord(character):04x}"
    return re.sub("[^a-z0-9]" if category[0] == "L" else "[^ -~]", "", transliteration)


def _extract_characters(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)
