"""Reading JSON with open sets of members by built-in expressions, without losing anything that the text says.

Read as maps of strings, JSON keeps the order of its members and their repeats, which variants do not.
But 5 and "5" then look alike, and numbers pass through a double. So one replacement first turns
every string and number into a marked string: "text" becomes "|text", and 1.50 becomes "1.50|".
A *value* below is such a marked scalar, `true`, `false`, null, or the marked JSON of an array or object.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from roundstats.functions.values import finite

_TYPE_MARKER = "|"
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_JSON_NUMBER = r"(?<![0-9])-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_SCALAR = rf'(?s)"({_STRING_CONTENT})"?|({_JSON_NUMBER})(?=\s*+[,\]}}])'
_TAGGED_SCALAR = rf'(?s)(")\|({_STRING_CONTENT}")|"([^|]++)\|"'
_QUOTED_NUMBER = r"\A\|[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Follows the text in an array. It has no mark, so no text can imitate it, and it is the second element
# only if the text is exactly one JSON value.
_SENTINEL_NAME = "end"
_SENTINEL = f'{{"{_SENTINEL_NAME}":null}}'


def evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate `value` a single time, however often `use` refers to it."""
    return F.element_at(F.transform(F.array(value), lambda bound: use(bound)), 1)


def is_valid(text: Column) -> Column:
    """Whether a text, taken whole, is valid JSON."""
    elements = F.from_json(
        _tag_scalars_and_wrap(text), "array<string>", _STRICT_JSON_OPTIONS
    )
    return F.get(elements, 1).eqNullSafe(_SENTINEL)


def parse_object_members(text: Column) -> Column:
    """The `key` and `value` of each member of a JSON text, or null unless it is exactly one valid object."""
    objects = F.from_json(
        _tag_scalars_and_wrap(text), "array<map<string,string>>", _STRICT_JSON_OPTIONS
    )
    return evaluate_once(
        objects,
        lambda both: F.when(
            F.map_contains_key(F.get(both, 1), _SENTINEL_NAME), _map_to_members(both[0])
        ),
    )


def get_object_members(value: Column) -> Column:
    """The `key` and `value` of each member of an object, in the order of the text and with repeats."""
    return _map_to_members(F.from_json(value, "map<string,string>"))


def get_array_elements(value: Column) -> Column:
    """The elements of an array, or null for any other value."""
    return F.from_json(value, "array<string>")


def get_last_member_value(members: Column, name: str) -> Column:
    return F.try_element_at(
        F.filter(members, lambda member: member["key"] == name), F.lit(-1)
    )["value"]


def is_object(value: Column) -> Column:
    return value.startswith("{")


def get_json_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_TYPE_MARKER), "string")
        .when(value.endswith(_TYPE_MARKER), "number")
        .when(is_object(value), "object")
        .when(value.startswith("["), "array")
        .otherwise("boolean")
    )


def as_json(value: Column) -> Column:
    """An array or object as plain JSON, with its numbers as they were written."""
    return F.when(
        is_object(value) | value.startswith("["),
        F.regexp_replace(value, _TAGGED_SCALAR, "$1$2$3"),
    )


def as_string(value: Column) -> Column:
    return F.when(value.startswith(_TYPE_MARKER), _drop_first_char(value))


def as_text(value: Column) -> Column:
    """A string as it is, and an integer as its digits."""
    return F.coalesce(
        as_string(value),
        F.when(value.rlike(r"\A-?[0-9]++\|"), F.btrim(value, F.lit(_TYPE_MARKER))),
    )


def as_double(value: Column) -> Column:
    """A finite number, quoted or not."""
    return evaluate_once(_get_number_text(value).try_cast("double"), finite)


def as_bigint(value: Column) -> Column:
    """A whole number that fits, quoted or not, and also if it is written with a fraction or an exponent."""

    def convert(numeral: Column) -> Column:
        exact = numeral.try_cast("decimal(38,19)")
        return (
            F.when(numeral.rlike(r"\A[0-9]{1,18}\z"), numeral.cast("bigint"))
            .when(numeral.rlike(r"\A[+-]?[0.]++(?:[eE]|\z)"), F.lit(0))
            # The double screens out exponents that a decimal would take ages to expand.
            .when(~F.abs(numeral.try_cast("double")).between(1, 1e19), F.lit(None))
            .when(exact % 1 == 0, exact.try_cast("bigint"))
        )

    return evaluate_once(_get_number_text(value), convert)


def _get_number_text(value: Column) -> Column:
    is_number = F.when(
        value.startswith(_TYPE_MARKER), value.rlike(_QUOTED_NUMBER)
    ).otherwise(value.endswith(_TYPE_MARKER))
    return F.when(is_number, F.btrim(value, F.lit(_TYPE_MARKER)))


def _tag_scalars_and_wrap(text: Column) -> Column:
    # The comma is added first, so that a string that is never closed swallows it and stays an error.
    marked = F.regexp_replace(
        F.concat(text, F.lit(",")), _SCALAR, f'"$2{_TYPE_MARKER}$1"'
    )
    return F.concat(F.lit("["), marked, F.lit(f"{_SENTINEL}]"))


def _map_to_members(members: Column) -> Column:
    return F.transform(
        F.map_entries(members),
        lambda member: F.struct(
            _drop_first_char(member["key"]).alias("key"), member["value"].alias("value")
        ),
    )


def _drop_first_char(text: Column) -> Column:
    return F.substr(text, F.lit(2))
