"""Scatter chart inputs that can be plotted at any data size: binned counts and stratified samples."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundstats.functions.draws import uniform
from roundstats.functions.literals import typed_literal
from roundstats.operators.ordering import get_top_k_per_group
from roundstats.operators.panel import filter_positions
from roundstats.operators.regression import (
    RegressionSpec,
    explode_regression_points,
    with_spec_columns,
)
from roundstats.schema import SEED, get_row_key

CELL_SIZE = 0.5
SAMPLE_SIZE = 500

# Round before binning, so that a derived price such as 7.4999999999999991 falls in the same cell as 7.5.
_CELL_DECIMALS = 6


def count_points_per_cell(
    df: DataFrame, specs: Sequence[RegressionSpec], cell_size: float = CELL_SIZE
) -> DataFrame:
    """Count the points in each non-empty square grid cell of each chart."""
    cell_cols = (
        F.floor(F.round(axis, _CELL_DECIMALS) / cell_size).alias(f"{axis}_cell")
        for axis in "xy"
    )
    counts_df = (
        explode_regression_points(df, specs)
        .groupBy("line", *cell_cols)
        .agg(F.count("*").alias("n"))
    )
    return with_spec_columns(counts_df, specs).select(
        *RegressionSpec._fields, "x_cell", "y_cell", "n"
    )


def sample_per_position(
    df: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample `sample_size` rows per position without replacement, and add the position's `n_candidates`.

    The sample consists of the rows with the smallest random keys. Rows with large keys are filtered
    out before sorting; the probability that this leaves too few rows is below 1e-20.
    """
    candidates_df = filter_positions(df)
    # Safe to collect: one count for each of the six positions.
    position_counts = dict(candidates_df.groupBy("posicao_id").count().collect())
    key_cols = get_row_key(df)
    keyed_df = candidates_df.withColumns(
        {
            "n_candidates": F.try_element_at(
                typed_literal(position_counts, "map<string,bigint>"), "posicao_id"
            ),
            "_draw": uniform(key_cols, "scatter", seed),
        }
    )
    prefiltered_df = keyed_df.filter(
        F.col("_draw") * F.col("n_candidates")
        < sample_size + 10 * math.sqrt(sample_size) + 100
    )
    return get_top_k_per_group(
        prefiltered_df, ["posicao_id"], ["_draw", *key_cols], sample_size
    ).drop("_draw", "rank")
