"""Data quality checks for round files: load status, missing rounds, schema drift and cast failures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundstats.functions import cells
from roundstats.functions.literals import typed_literal
from roundstats.operators.joins import Lookup, join_lookup
from roundstats.schema import FEED_COLUMNS
from roundstats.sources.file_tree import ALL_ROUNDS, FileTree, build_round_file_pattern
from roundstats.sources.round_files import (
    RECORD_KEY,
    extract_feed_cells,
    inspect_files,
    cast_feed_column,
)
from roundstats.workspace import materialize

EXPECTED_VALUE_KINDS = {"bigint": "integer", "double": "number", "boolean": "flag"}


def get_file_statuses(tree: FileTree, pattern: str) -> DataFrame:
    """Return each file's status and size. Paths that do not match `pattern` are marked 'ignored' and not parsed."""
    matches_pattern = F.col("file_path").rlike(pattern)
    files_df = tree.files().select(
        "file_path",
        F.octet_length("file_bytes").cast("bigint").alias("n_bytes"),
        F.when(matches_pattern, F.col("file_bytes")).alias("file_bytes"),
    )
    short_records = F.filter("lines", lambda fields: F.size(fields) < F.size("header"))
    statuses_df = inspect_files(files_df).select(
        "file_path",
        "status",
        "n_bytes",
        (F.array_size("lines") - 1).cast("bigint").alias("n_records"),
        F.array_size(short_records).cast("bigint").alias("n_short"),
    )
    return tree.with_unread(statuses_df).withColumn(
        "status", F.when(matches_pattern, F.col("status")).otherwise("ignored")
    )


def find_missing_rounds(paths_df: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Return the missing rounds for each root that has round files. `is_gap` means the season has a later round."""
    pattern = "(?s)^(.*)" + build_round_file_pattern(seasons)
    root, year, round_no = (
        F.regexp_extract("file_path", pattern, group) for group in (1, 2, 3)
    )
    found_df = paths_df.filter(F.col("file_path").rlike(pattern)).select(
        root.alias("root"),
        year.cast("int").alias("year"),
        round_no.cast("int").alias("round_no"),
    )
    # The pattern matches only valid round numbers, which bounds the size of each collected set.
    rounds_per_season = (
        F.struct(
            F.lit(season).alias("year"),
            F.collect_set(F.when(F.col("year") == season, F.col("round_no"))).alias(
                "found"
            ),
        )
        for season in seasons
    )
    root_seasons_df = (
        found_df.groupBy("root")
        .agg(F.array(*rounds_per_season).alias("seasons"))
        .select("root", F.inline("seasons"))
    )
    missing_df = root_seasons_df.withColumn(
        "round_no",
        F.explode(
            F.array_except(typed_literal(list(ALL_ROUNDS), "array<int>"), "found")
        ),
    )
    is_gap = F.col("round_no") < F.coalesce(F.array_max("found"), F.lit(0))
    return missing_df.select("root", "year", "round_no", is_gap.alias("is_gap"))


def summarize_column_usage(files_df: DataFrame) -> DataFrame:
    """Count, per season and column, the loadable files that contain it and its distinct header positions.

    Files are first counted per distinct header, so only distinct headers are exploded.
    """
    header_counts_df = (
        inspect_files(files_df)
        .groupBy("year", "header")
        .agg(F.count("header").alias("files"))
    )
    headers_df = materialize(header_counts_df.filter(F.col("files") > 0))
    required_columns = typed_literal(list(FEED_COLUMNS), "array<string>")
    # Append the required columns to every header so they are reported even if no file has them.
    columns_df = headers_df.select(
        "*",
        F.posexplode(F.concat("header", required_columns)).alias(
            "place", "column_name"
        ),
    )
    is_first_occurrence = (
        F.array_position("header", F.col("column_name")) == F.col("place") + 1
    )
    usage_df = columns_df.groupBy("year", "column_name").agg(
        F.sum(F.when(is_first_occurrence, F.col("files")).otherwise(0)).alias(
            "n_files"
        ),
        F.count_distinct(
            F.when(F.col("place") < F.size("header"), F.col("place"))
        ).alias("n_places"),
    )
    season_totals = Lookup.of(
        headers_df.groupBy("year").agg(F.sum("files").alias("all_files"))
    )
    return join_lookup(usage_df, season_totals, ["year"]).select(
        "year",
        "column_name",
        F.col("column_name").isin(*FEED_COLUMNS).alias("required"),
        "n_files",
        (F.col("all_files") - F.col("n_files")).alias("n_without"),
        "n_places",
    )


def extract_extra_fields(files_df: DataFrame) -> DataFrame:
    """Return one row per non-null value, as a string, in the columns outside the feed schema."""
    columns = F.transform(
        "header",
        lambda name, index: F.struct(
            index.alias("field_no"), name.alias("column_name")
        ),
    )
    extra_columns = F.filter(
        columns, lambda column: ~column["column_name"].isin(*FEED_COLUMNS)
    )
    parsed_df = inspect_files(files_df).select(
        "file_path", "year", "lines", extra_columns.alias("extras")
    )
    lines_with_extras = F.when(F.size("extras") > 0, F.col("lines"))
    records_df = parsed_df.select(
        "file_path",
        "year",
        "extras",
        F.posexplode(lines_with_extras).alias("record_no", "fields"),
    )
    # An inner explode would make the optimizer add a filter that parses every file a second time.
    fields_df = records_df.filter(F.col("record_no") > 0).select(
        "*", F.inline_outer("extras")
    )
    values_df = fields_df.select(
        "file_path",
        F.col("record_no").cast("bigint"),
        "field_no",
        "year",
        "column_name",
        cells.unquote(F.get("fields", "field_no")).alias("value"),
    )
    return values_df.filter(~F.col("value").isin(*cells.NULL_MARKERS))


def find_cast_failures(files_df: DataFrame) -> DataFrame:
    """Return the non-null cells that become null when cast to their column's type on load."""
    cast_checks = (
        F.when(
            F.col(name).isNotNull() & cast_feed_column(name).isNull(),
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(expected_kind).alias("expected"),
                F.col(name).alias("raw_value"),
            ),
        )
        for name, data_type in FEED_COLUMNS.items()
        if (expected_kind := EXPECTED_VALUE_KINDS.get(data_type))
    )
    checked_df = extract_feed_cells(inspect_files(files_df)).select(
        *RECORD_KEY, F.explode(F.array(*cast_checks)).alias("cell")
    )
    return checked_df.filter(F.col("cell").isNotNull()).select(*RECORD_KEY, "cell.*")
