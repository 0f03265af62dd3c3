"""Parse raw round files into typed records.

Each file is validated and parsed against its own header in the task that reads it, so the plan has
no shuffle and is the same for any number of files and headers. A file is loaded or skipped as a
whole. Its `status` is the first of these that applies:

    unread           its bytes could not be read
    undecodable      it is not valid UTF-8
    empty            it has no non-empty line
    unclosed_quote   a line ends inside a quoted field
    too_many_fields  a record has more fields than the header
    loaded           none of the above; short records are padded with nulls
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundstats.functions import cells
from roundstats.functions.literals import typed_literal
from roundstats.functions.names import strip_prefix
from roundstats.schema import FEED_COLUMNS

STATUS_LOADED = "loaded"
RECORD_KEY = ("file_path", "record_no")
RECORD_COLUMNS = (*RECORD_KEY, "year", *FEED_COLUMNS)


def inspect_files(files_df: DataFrame) -> DataFrame:
    """Validate each file, replacing `file_bytes` with `status` and, for loaded files, `header` and `lines`.

    `header` holds the cleaned column names. `lines` holds the fields of every line, with the
    header line at index 0, so a record's index is its record number.
    """
    content = F.col("file_bytes")
    text = content.cast("string")
    split_df = files_df.withColumns(
        {
            "_read": content.isNotNull(),
            "lines": F.when(
                F.is_valid_utf8(text),
                F.transform(cells.split_lines(text), cells.split_fields),
            ),
        }
    )
    lines = F.col("lines")
    header_fields = F.get(lines, 0)
    status = (
        F.when(~F.col("_read"), "unread")
        .when(lines.isNull(), "undecodable")
        .when(F.size(lines) == 0, "empty")
        .when(F.exists(lines, cells.ends_inside_quote), "unclosed_quote")
        .when(
            F.exists(lines, lambda fields: F.size(fields) > F.size(header_fields)),
            "too_many_fields",
        )
        .otherwise(STATUS_LOADED)
    )
    is_loaded = F.col("status") == STATUS_LOADED
    validated_df = split_df.withColumn("status", status).drop("file_bytes", "_read")
    header = F.transform(header_fields, _clean_column_name)
    return validated_df.withColumns(
        {"header": F.when(is_loaded, header), "lines": F.when(is_loaded, lines)}
    )


def extract_feed_cells(inspected_df: DataFrame) -> DataFrame:
    """Return one row per line with each feed column as a string, or null if absent or a null marker.

    Every file, loaded or not, has a row with `record_no` 0. That row has no cell values and is the
    only one that contains the file's `header`.
    """
    column_names = typed_literal(list(FEED_COLUMNS), "array<string>")
    column_indices = F.transform(
        column_names, lambda name: F.array_position("header", name) - 1
    )

    def select_feed_fields(fields: Column, line_index: Column) -> Column:
        raw_values = F.transform("_places", lambda place: F.get(fields, place))
        return F.when(
            line_index > 0,
            F.transform(
                F.transform(raw_values, cells.unquote), cells.unless_null_marker
            ),
        )

    indexed_df = inspected_df.withColumn("_places", column_indices.cast("array<int>"))
    lines_df = indexed_df.select(
        "file_path",
        "year",
        "status",
        "header",
        F.posexplode_outer(F.transform("lines", select_feed_fields)),
    )
    record_no = F.coalesce("pos", F.lit(0)).cast("bigint")
    return lines_df.select(
        "file_path",
        record_no.alias("record_no"),
        "year",
        "status",
        F.when(record_no == 0, F.col("header")).alias("header"),
        *(F.get("col", index).alias(name) for index, name in enumerate(FEED_COLUMNS)),
    )


def cast_feed_column(name: str) -> Column:
    """Cast a feed column from string to its declared type, returning null for invalid values."""
    text = F.col(name)
    match FEED_COLUMNS[name]:
        case "bigint":
            return cells.to_integer(text)
        case "double":
            return cells.to_double(text)
        case "boolean":
            return cells.to_boolean(text)
    return cells.strip_zero_decimal(text) if name == "posicao_id" else text


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse files into the rows of `extract_feed_cells`, with feed columns cast to their declared types."""
    return extract_feed_cells(inspect_files(files_df)).withColumns(
        {name: cast_feed_column(name) for name in FEED_COLUMNS}
    )


def _clean_column_name(field: Column, place: Column) -> Column:
    name = strip_prefix(cells.unquote(field))
    return F.when(
        name == "", F.concat(F.lit("Unnamed: "), place.cast("string"))
    ).otherwise(name)
