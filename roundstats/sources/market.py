"""Parse stored market feed responses into athlete records.

A response is accepted or rejected as a whole. Its `status` is the first of these that applies:

    no_response  the poll received no response
    http_error   the HTTP status is 400 or higher
    bad_json     the body is missing or is not a single valid JSON document
    no_list      the body is not an object with an `atletas` array
    ok           none of the above

Records are flattened by one level, so `clube: {"id": 1}` becomes `clube_id`. For duplicate field
names, the last occurrence wins. All parsing uses built-in expressions and runs in the task that
reads the response.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roundstats.functions import json_values
from roundstats.functions.json_values import evaluate_once
from roundstats.operators.ordering import get_latest_per_key
from roundstats.schema import MARKET_COLUMNS
from roundstats.sources.stored import read_versioned_table
from roundstats.sources.tables import (
    has_table,
    modification_time,
    read_table,
    ensure_min_partitions,
)

STATUS_OK = "ok"
RECORD_VERSION_COLUMNS = ("fetched_at", "payload_id", "record_no")

# The JSON key of the athlete list, and the only record field that is never loaded.
ATHLETE_LIST_KEY = "atletas"
EXCLUDED_FIELD = "gato_mestre"

# Attributes available for a flattened field in addition to its name.
FIELD_ATTRIBUTES = ("kind", "text_value", "number_value", "json_value")

_CONVERTERS = {
    "bigint": json_values.as_bigint,
    "double": json_values.as_double,
    "string": json_values.as_text,
}


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored responses, including duplicates.

    If the directory has no `market_payloads` table, each JSON file under it is treated as a
    successful response fetched at the file's modification time.
    """
    if has_table(spark, data_dir, "market_payloads"):
        return ensure_min_partitions(read_table(spark, data_dir, "market_payloads"))
    files_df = spark.read.load(
        data_dir, "binaryFile", pathGlobFilter="*.json", recursiveFileLookup=True
    )
    if files_df.select("path").isEmpty():
        raise FileNotFoundError(
            f"{data_dir} has neither a table market_payloads nor any JSON file"
        )
    return files_df.select(
        F.xxhash64("path").alias("payload_id"),
        modification_time().alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
    )


def deduplicate_payloads(payloads_df: DataFrame) -> DataFrame:
    """Deduplicate responses by `payload_id`."""
    return payloads_df.dropDuplicates(["payload_id"])


def decode_payloads(
    payloads_df: DataFrame,
    columns: Sequence[str] = tuple(MARKET_COLUMNS),
    member_prefix: str | None = None,
    member_fields: Sequence[str] = FIELD_ATTRIBUTES,
) -> DataFrame:
    """Return one row per response with `payload_id`, `fetched_at`, `status`, `n_elements` and `records`.

    Each record contains `record_no` and the typed `columns`. If `member_prefix` is set, it also contains
    `members`: all flattened fields whose name starts with the prefix, each with its `name` and the
    `member_fields`. Spark computes these even if they are unused, so request only the ones you need.
    """
    body = F.col("body")
    is_success = F.col("http_status") < 400
    elements = json_values.get_array_elements(
        json_values.get_last_member_value(
            json_values.parse_object_members(body), ATHLETE_LIST_KEY
        )
    )
    # Use a generator to parse only once; Spark would inline a plain column's parsing into every filter on it.
    parsed_df = payloads_df.withColumn(
        "elements", F.explode(F.array(F.when(is_success, elements)))
    )
    status = (
        F.when(F.col("elements").isNotNull(), STATUS_OK)
        .when(F.col("http_status").isNull(), "no_response")
        .when(~is_success, "http_error")
        .when(json_values.is_valid(body), "no_list")
        .otherwise("bad_json")
    )

    def parse_record(element: Column) -> Column:
        record_no = element["record_no"].alias("record_no")
        if not columns and member_prefix is None:
            return F.struct(record_no)

        def build_record_struct(flattened: Column) -> Column:
            members = (
                []
                if member_prefix is None
                else [
                    _build_field_structs(flattened, member_prefix, member_fields).alias(
                        "members"
                    )
                ]
            )
            return _with_typed_columns(
                flattened,
                columns,
                lambda fields: F.struct(record_no, *fields, *members),
            )

        return evaluate_once(
            _flatten_record(element["value"], columns, member_prefix),
            build_record_struct,
        )

    indexed_elements = F.transform(
        "elements",
        lambda value, i: F.struct((i + 1).alias("record_no"), value.alias("value")),
    )
    records = F.transform(
        F.filter(
            indexed_elements, lambda element: json_values.is_object(element["value"])
        ),
        parse_record,
    )
    n_elements = F.array_size("elements").cast("bigint").alias("n_elements")
    return parsed_df.select(
        "payload_id",
        "fetched_at",
        status.alias("status"),
        n_elements,
        records.alias("records"),
    )


def rejected_payloads(decoded_df: DataFrame) -> DataFrame:
    """Return the distinct rejected responses with their `status`."""
    return (
        decoded_df.filter(F.col("status") != STATUS_OK)
        .select("payload_id", "fetched_at", "status")
        .distinct()
    )


def explode_records(decoded_df: DataFrame) -> DataFrame:
    """Explode the valid responses into one row per record."""
    # With a plain `inline`, Spark adds a filter for empty arrays that decodes every record a second time.
    records = decoded_df.select(
        "payload_id", "fetched_at", F.inline_outer("records")
    ).dropna(subset="record_no")
    return records.select("payload_id", "record_no", "fetched_at", *records.columns[3:])


def extract_market_records(
    payloads_df: DataFrame,
    columns: Sequence[str] = tuple(MARKET_COLUMNS),
    member_prefix: str | None = None,
    member_fields: Sequence[str] = FIELD_ATTRIBUTES,
) -> DataFrame:
    """Deduplicate the responses and return the records of the valid ones."""
    return explode_records(
        decode_payloads(
            deduplicate_payloads(payloads_df), columns, member_prefix, member_fields
        )
    )


def latest_per_athlete(records: DataFrame) -> DataFrame:
    """Return the latest record for each athlete, with all its columns."""
    return get_latest_per_key(
        records.filter(F.col("atleta_id").isNotNull()),
        ["atleta_id"],
        RECORD_VERSION_COLUMNS,
    )


def get_current_market(
    payloads_df: DataFrame, columns: Sequence[str], member_prefix: str | None = None
) -> DataFrame:
    """Return each athlete's latest record. Duplicates cannot affect it, so bodies are not shuffled to deduplicate."""
    return latest_per_athlete(
        explode_records(
            decode_payloads(payloads_df, ["atleta_id", *columns], member_prefix)
        )
    )


def get_latest_per_round(records: DataFrame) -> DataFrame:
    """Return the latest record for each athlete and round, with all its columns."""
    key_columns = ["atleta_id", "rodada_id"]
    return get_latest_per_key(
        records.dropna(subset=key_columns), key_columns, RECORD_VERSION_COLUMNS
    )


def read_market_latest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each athlete's latest record from the table that `stream_market_latest` writes under `output_dir`."""
    return latest_per_athlete(
        read_versioned_table(spark, f"{output_dir}/market_latest")
    )


def _flatten_record(
    record: Column, columns: Sequence[str], prefix: str | None
) -> Column:
    """Flatten a record into `names` and `values` arrays, reversed so that a lookup finds the last occurrence.

    Members that cannot produce one of `columns` or a name starting with `prefix` are pruned before parsing.
    """
    # `clube_id` may come from a member with that name, or from the nested object `clube`.
    candidate_keys = sorted(
        {
            name[:end]
            for name in columns
            for end, char in enumerate(f"{name}_")
            if char == "_"
        }
    )

    def is_needed(member: Column) -> Column:
        condition = member["key"].isin(candidate_keys)
        if prefix == "":
            condition = F.lit(True)
        elif prefix is not None:
            key_prefix = F.concat(member["key"], F.lit("_"))
            condition |= key_prefix.startswith(prefix) | F.lit(prefix).startswith(
                key_prefix
            )
        return condition & (member["key"] != EXCLUDED_FIELD)

    def flatten_member(member: Column) -> Column:
        def add_parent_prefix(child: Column) -> Column:
            return F.struct(
                F.concat_ws("_", member["key"], child["key"]).alias("key"),
                child["value"].alias("value"),
            )

        nested_members = F.transform(
            json_values.get_object_members(member["value"]), add_parent_prefix
        )
        return F.when(json_values.is_object(member["value"]), nested_members).otherwise(
            F.array(member)
        )

    needed_members = F.filter(json_values.get_object_members(record), is_needed)
    members = F.reverse(F.flatten(F.transform(needed_members, flatten_member)))
    return evaluate_once(
        members,
        lambda entries: F.struct(
            entries["key"].alias("names"), entries["value"].alias("values")
        ),
    )


def _get_field_value(flattened: Column, name: Column) -> Column:
    return F.get(
        flattened["values"], F.array_position(flattened["names"], name).cast("int") - 1
    )


def _with_typed_columns(
    flattened: Column,
    columns: Sequence[str],
    build_result: Callable[[list[Column]], Column],
) -> Column:
    """Pass the typed `columns` to `build_result`. Columns of the same type share a converter to keep the plan small."""
    columns_by_type: dict[str, list[str]] = {}
    for name in columns:
        columns_by_type.setdefault(MARKET_COLUMNS[name], []).append(name)

    def cast_values(data_type: str) -> Column:
        values = F.transform(
            F.lit(columns_by_type[data_type]),
            lambda name: _get_field_value(flattened, name),
        )
        return F.transform(values, _CONVERTERS[data_type]).alias(data_type)

    def get_typed_column(typed: Column, name: str) -> Column:
        data_type = MARKET_COLUMNS[name]
        return typed[data_type][columns_by_type[data_type].index(name)].alias(name)

    return evaluate_once(
        F.struct(*map(cast_values, columns_by_type)),
        lambda typed: build_result([get_typed_column(typed, name) for name in columns]),
    )


def _build_field_structs(
    flattened: Column, prefix: str, attributes: Sequence[str]
) -> Column:
    def build_struct(name: Column, value: Column) -> Column:
        json_type = json_values.get_json_type(value)
        attribute_exprs = {
            "kind": json_type,
            "text_value": F.when(value.isin("true", "false"), value).otherwise(
                json_values.as_string(value)
            ),
            "number_value": F.when(json_type == "number", json_values.as_double(value)),
            "json_value": json_values.as_json(value),
        }
        return F.struct(
            name.alias("name"),
            *(attribute_exprs[attribute].alias(attribute) for attribute in attributes),
        )

    names = F.array_distinct(
        F.filter(flattened["names"], lambda name: name.startswith(prefix))
        if prefix
        else flattened["names"]
    )
    return F.zip_with(
        names,
        F.transform(names, lambda name: _get_field_value(flattened, name)),
        build_struct,
    )
