"""CSV parsing and type casting with built-in Spark expressions.

Spark's CSV reader applies one schema to all files by position, and it cannot distinguish a short
line, which should be padded, from a long one, which invalidates its file. Each round file has its
own header, so lines are split into arrays here and mapped to column names later.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roundstats.functions.values import finite

# Strings that represent a missing value in the feed.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
# A quote is only special at the start of a field. An unterminated quote consumes the rest of the line.
_CSV_FIELD_PATTERN = rf'(?s)((?:{_QUOTED_FIELD_PATTERN}|".*(?=,))?[^,]*+),'
# Matches quoted text up to an escaped (doubled) quote or the closing quote. Text after the closing quote is literal.
_QUOTE_SEGMENT_PATTERN = r'(?s)(?:^"|\G)([^"]*+)"("|.*)'
_DECIMAL_PATTERN = r"^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+$"


def split_lines(text: Column) -> Column:
    """Split text into non-empty lines, handling LF or CRLF line endings and an optional byte-order mark."""
    without_bom = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.array_remove(
        F.split(F.replace(without_bom, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields, leaving quotes in place so that only the fields in use need unquoting."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def ends_inside_quote(fields: Column) -> Column:
    """Check whether the last field has an unterminated quote, meaning the line was truncated."""
    last_field = F.element_at(fields, -1)
    return last_field.startswith('"') & ~last_field.rlike(f"^{_QUOTED_FIELD_PATTERN}")


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    return F.when(
        field.startswith('"'), F.regexp_replace(field, _QUOTE_SEGMENT_PATTERN, "$1$2")
    ).otherwise(field)


def unless_null_marker(text: Column) -> Column:
    """Replace any of `NULL_MARKERS` with null."""
    return F.when(~text.isin(*NULL_MARKERS), text)


def strip_zero_decimal(text: Column) -> Column:
    """Strip the trailing '.0' that exporters add to integers in columns with missing values."""
    return F.when(
        text.endswith(".0"), F.substr(text, F.lit(1), F.length(text) - 2)
    ).otherwise(text)


def to_integer(text: Column) -> Column:
    """Parse text as a bigint, or null if invalid."""
    return strip_zero_decimal(text).try_cast("bigint")


def to_double(text: Column) -> Column:
    """Parse text as a finite double, or null if invalid. The regex rejects Java-only literals such as '1d'."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))


def to_boolean(text: Column) -> Column:
    """Parse 1, 0, true or false (case-insensitive) as a boolean, or null if invalid."""
    return F.when(text.rlike(r"(?i)^(?:1|true)(?:\.0)?\z"), True).when(
        text.rlike(r"(?i)^(?:0|false)(?:\.0)?\z"), False
    )
