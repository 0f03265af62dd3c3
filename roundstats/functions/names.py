"""Normalisation of nicknames and of the feed's column names."""

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of the feed's column names.
COLUMN_PREFIX = "atletas."

# ASCII equivalents of Latin letters that have no Unicode decomposition.
ASCII_TRANSLITERATIONS = {"ø": "o", "ł": "l", "đ": "d", "ß": "ss", "æ": "ae", "œ": "oe"}

_COMBINING_MARKS = "".join(map(chr, range(0x300, 0x370)))
_ACCENTED_LATIN_RANGE = range(0xC0, 0x1F00)


@functools.cache
def accented_letters() -> dict[str, str]:
    """Map each lowercase Latin letter with a Unicode decomposition to its base letter."""
    letters = (
        c
        for c in map(chr, _ACCENTED_LATIN_RANGE)
        if unicodedata.name(c, "").startswith("LATIN SMALL")
    )
    return {
        c: decomposed[0]
        for c in letters
        if len(decomposed := unicodedata.normalize("NFD", c)) > 1
    }


def strip_accents(lowercase_text: Column) -> Column:
    """Strip accents from lowercase Latin text, composed or decomposed. Other scripts are preserved."""
    base_letters = accented_letters()
    # translate deletes characters that have no replacement, which removes the combining marks.
    unaccented = F.translate(
        lowercase_text,
        "".join(base_letters) + _COMBINING_MARKS,
        "".join(base_letters.values()),
    )
    for letter, replacement in ASCII_TRANSLITERATIONS.items():
        unaccented = F.replace(unaccented, F.lit(letter), F.lit(replacement))
    return unaccented


def replace_spaces_with_underscores(text: Column) -> Column:
    """Replace each space with an underscore, without trimming or collapsing."""
    return F.replace(text, F.lit(" "), F.lit("_"))


def normalize_nickname(nickname: Column) -> Column:
    """Normalise a nickname, so that 'João Pedro' and 'JOAO PEDRO' both become 'joao_pedro'."""
    return replace_spaces_with_underscores(strip_accents(F.lower(nickname)))


def strip_prefix(column_name: Column) -> Column:
    """Remove every occurrence of the feed's prefix from a header name."""
    return F.replace(column_name, F.lit(COLUMN_PREFIX))
