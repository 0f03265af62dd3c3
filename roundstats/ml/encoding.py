"""One-hot encoding of appearances, with the vocabulary stored as a table rather than an in-memory list.

A feature vector holds the five numeric features, then one indicator per nickname, club and
position. Within each block, strings are sorted by code point and clubs numerically, with nulls last.
Nickname cardinality is unbounded, so feature indices are assigned by a distributed sort and looked
up with joins, and vectors are sparse.
"""

import functools
import itertools
import math
import operator
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from roundstats.functions.literals import create_literal_df
from roundstats.functions.vectors import build_sparse_vector_struct, with_vector_type
from roundstats.operators.joins import Lookup, join_lookup
from roundstats.operators.ordering import add_global_row_number
from roundstats.schema import get_row_key
from roundstats.sources.stored import ALL_PARTITIONS, VersionedTable, store
from roundstats.workspace import stage

LABEL = "pontos_num"
NUMERIC_FEATURES = (
    "rodada_id",
    "variacao_num",
    "media_num",
    "preco_inicial",
    "benefit_ratio",
)
# Maps each categorical column to the column that holds its feature index.
PLACE_COLUMNS = {
    "apelido": "apelido_index",
    "clube_id": "clube_index",
    "posicao_id": "posicao_index",
}
CATEGORICAL_FEATURES = tuple(PLACE_COLUMNS)
VOCABULARY_COLUMNS = (
    "feature_index",
    "column_name",
    "category",
    "feature_name",
    "n_rows",
)

NULL_CATEGORY_NAME = "nan"
# A Parquet writer holds metadata for every column of every row group in memory until the file is closed.
_WIDE_CELLS_PER_TASK = 1 << 27


class TooManyCategoriesError(ValueError):
    """Raised when one column per category would exceed the caller's column limit."""


def category_as_string(column: str) -> Column:
    """Cast a categorical column to string."""
    return F.col(column).cast("string")


def feature_name(column_name: Column, category: Column) -> Column:
    return F.concat_ws(
        "_", column_name, F.coalesce(category, F.lit(NULL_CATEGORY_NAME))
    )


def count_categories(rows: DataFrame) -> DataFrame:
    """Return the row count `n_rows` per `column_name` and `category`."""
    pairs = (
        F.struct(
            F.lit(name).alias("column_name"), category_as_string(name).alias("category")
        )
        for name in CATEGORICAL_FEATURES
    )
    unpivoted_df = rows.select(F.inline(F.array(*pairs)))
    return unpivoted_df.groupBy("column_name", "category").agg(
        F.count("*").alias("n_rows")
    )


def learn_categories(rows: DataFrame) -> DataFrame:
    """Return the distinct categories in `rows`, each with its `feature_index`, `feature_name` and `n_rows`."""
    column = F.col("column_name")
    category = F.col("category")
    sort_keys = [
        F.array_position(F.lit(list(CATEGORICAL_FEATURES)), column),
        F.when(column == "clube_id", category.cast("bigint")).asc_nulls_last(),
        category.asc_nulls_last(),
    ]
    indexed_df = add_global_row_number(
        count_categories(rows), sort_keys, "feature_index", first=len(NUMERIC_FEATURES)
    )
    categories_df = indexed_df.withColumn(
        "feature_name", feature_name(column, category)
    )
    categories_df = categories_df.withColumn(
        "feature_index", F.col("feature_index").cast("int")
    )
    return categories_df.select(*VOCABULARY_COLUMNS)


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables from category to feature index, one per categorical column."""

    blocks: dict[str, Lookup]

    @classmethod
    def of(cls, categories_df: DataFrame) -> "Vocabulary":
        """Build a vocabulary from the output of `learn_categories`."""
        indices_df = categories_df.select("column_name", "category", "feature_index")
        return cls(Lookup.by_kind(indices_df, "column_name", CATEGORICAL_FEATURES))

    @property
    def width(self) -> int:
        return len(NUMERIC_FEATURES) + sum(
            block.n_rows for block in self.blocks.values()
        )

    @property
    def first_places(self) -> list[int]:
        """The starting feature index of each one-hot block."""
        sizes = (block.n_rows for block in self.blocks.values())
        return list(itertools.accumulate(sizes, initial=len(NUMERIC_FEATURES)))[:-1]

    def locate(self, rows: DataFrame) -> DataFrame:
        """Add the three feature index columns (null for unseen categories) and `n_unseen`."""
        indexed_df, dtypes = rows, dict(rows.dtypes)
        for column, index_col in PLACE_COLUMNS.items():
            join_key = F.col("category").cast(dtypes[column]).alias(column)
            lookup = self.blocks[column].select(
                join_key, F.col("feature_index").alias(index_col)
            )
            indexed_df = join_lookup(
                indexed_df, lookup, [column], "left", skewed_like=rows
            )
        return indexed_df.withColumn(
            "n_unseen",
            sum(
                F.isnull(index_col).cast("int") for index_col in PLACE_COLUMNS.values()
            ),
        )

    def encode(self, rows: DataFrame) -> DataFrame:
        """Apply `locate`, then add the sparse vector's size (`width`), indices (`places`) and values (`entries`).

        Vectors cannot contain nulls, so `places` and `entries` are null if any numeric feature is null.
        """
        slots = [
            (F.lit(index), F.col(name).cast("double"))
            for index, name in enumerate(NUMERIC_FEATURES)
        ]
        slots += [
            (F.col(index_col), F.col(index_col).isNotNull().cast("double"))
            for index_col in PLACE_COLUMNS.values()
        ]
        indices = F.array_remove(
            F.array(
                *(F.when(value != 0, index).otherwise(-1) for index, value in slots)
            ),
            -1,
        )
        values = F.array_remove(F.array(*(value for _, value in slots)), 0.0)
        is_complete = all_not_null(NUMERIC_FEATURES)
        return self.locate(rows).withColumns(
            {
                "width": F.lit(self.width).cast("int"),
                "places": F.when(is_complete, indices),
                "entries": F.when(is_complete, values),
            }
        )


def encode_appearances(
    appearances: DataFrame, folder: str, transliterated: bool = False
) -> DataFrame:
    """Fit the vocabulary, write the `categories`, `columns` and `encoded` tables, and return `encoded`.

    The input is scanned twice. `transliterated` records whether its nicknames were transliterated, and
    is stored with the categories so that later data can be normalized the same way.
    """
    fitted_df = learn_categories(appearances).withColumn(
        "transliterated", F.lit(transliterated)
    )
    categories_df = store(fitted_df, f"{folder}/categories")
    store(list_encoded_columns(categories_df), f"{folder}/columns")
    output_cols = (
        *get_row_key(appearances),
        LABEL,
        *NUMERIC_FEATURES,
        *CATEGORICAL_FEATURES,
        *PLACE_COLUMNS.values(),
        "width",
    )
    encoded_df = (
        Vocabulary.of(categories_df)
        .encode(appearances)
        .select(*output_cols, "places", "entries")
    )
    return _write_feature_vectors(encoded_df, f"{folder}/encoded")


def _write_feature_vectors(encoded_df: DataFrame, path: str) -> DataFrame:
    """Write `Vocabulary.encode` output, replacing `places` and `entries` with the sparse MLlib vector `features`."""
    features = build_sparse_vector_struct(
        F.col("width"), F.col("places"), F.col("entries")
    )
    table = VersionedTable(encoded_df.sparkSession, path)
    staged = table.stage(
        encoded_df.withColumn("features", features).drop("places", "entries")
    )
    table.publish(
        replace(staged, schema=with_vector_type(staged.schema, "features")),
        ALL_PARTITIONS,
    )
    return table.read()


def all_not_null(columns: Sequence[str]) -> Column:
    return functools.reduce(
        operator.and_, (F.col(name).isNotNull() for name in columns)
    )


def to_wide_format(appearances: DataFrame, max_columns: int | None = None) -> DataFrame:
    """Return the label, the numeric features and one named 0/1 column per category, in vocabulary order.

    The cell count is rows times categories, so wider tables get fewer rows per partition. Raises
    `TooManyCategoriesError` rather than dropping columns if the result would exceed `max_columns`.
    """
    categories_df = learn_categories(appearances)
    vocabulary = Vocabulary.of(categories_df)
    if max_columns is not None and vocabulary.width + 1 > max_columns:
        raise TooManyCategoriesError(
            f"The wide table would have {vocabulary.width + 1} columns, more than {max_columns}. "
            "Use encode_features, which stores the same table as sparse vectors."
        )
    entries = sorted(categories_df.collect(), key=lambda entry: entry.feature_index)
    indicator_exprs = (
        f"if({PLACE_COLUMNS[entry.column_name]} = {entry.feature_index}, 1Y, 0Y)"
        for entry in entries
    )
    aliased_exprs = (
        f"{expr} AS `{name}`"
        for expr, name in zip(indicator_exprs, _sanitize_column_names(entries))
    )
    # Non-nullable indices need no null checks, which halves the generated code for thousands of columns.
    non_null_indices = {
        index_col: F.coalesce(index_col, F.lit(-1))
        for index_col in PLACE_COLUMNS.values()
    }
    indexed_df = stage(vocabulary.locate(appearances)).withColumns(non_null_indices)
    n_partitions = math.ceil(
        indexed_df.count() * (vocabulary.width + 1) / _WIDE_CELLS_PER_TASK
    )
    indexed_df = indexed_df.repartition(
        max(n_partitions, indexed_df.sparkSession.sparkContext.defaultParallelism)
    )
    select_list = ", ".join([LABEL, *NUMERIC_FEATURES, *aliased_exprs])
    return appearances.sparkSession.sql(
        f"SELECT {select_list} FROM {{rows}}", rows=indexed_df
    )


def list_encoded_columns(categories_df: DataFrame) -> DataFrame:
    """Return the `column_no` and `column_name` of every column in the encoded table. The label is column 0."""
    numeric_rows = [
        {"column_no": index, "column_name": name}
        for index, name in enumerate([LABEL, *NUMERIC_FEATURES])
    ]
    numeric_df = create_literal_df(
        categories_df.sparkSession, numeric_rows, "column_no int, column_name string"
    )
    return numeric_df.union(
        categories_df.select(F.col("feature_index") + 1, "feature_name")
    )


def to_long_format(encoded_df: DataFrame) -> DataFrame:
    """Unpivot each row's label, numeric features and three active indicators into long format, for any width."""
    cells = [
        (F.lit(column_no), F.lit(name), F.col(name))
        for column_no, name in enumerate([LABEL, *NUMERIC_FEATURES])
    ]
    for column, index_col in PLACE_COLUMNS.items():
        cells.append(
            (
                F.col(index_col) + 1,
                feature_name(F.lit(column), category_as_string(column)),
                F.lit(1),
            )
        )
    structs = (
        F.struct(
            column_no.alias("column_no"),
            name.alias("column_name"),
            value.cast("double").alias("value"),
        )
        for column_no, name, value in cells
    )
    return encoded_df.select(
        *get_row_key(encoded_df),
        F.inline(F.array(*structs)),
        (F.col("width") + 1).alias("n_columns"),
    )


def _sanitize_column_names(entries: list[Row]) -> list[str]:
    """Convert feature names to valid, unique column names.

    Spark parses a dot as struct field access and is case-insensitive, so 'posicao_id_ATA' and
    'posicao_id_ata' collide. Unsafe or colliding names have their special characters replaced with
    underscores and are suffixed with '#<feature_index>'.
    """
    name_counts = Counter(entry.feature_name.lower() for entry in entries)
    names = []
    for entry in entries:
        sanitized = re.sub(r"[^\w-]", "_", entry.feature_name)
        is_valid = (
            sanitized == entry.feature_name and name_counts[sanitized.lower()] == 1
        )
        names.append(sanitized if is_valid else f"{sanitized}#{entry.feature_index}")
    return names
