"""Pre-aggregated tables for the exploration charts, which stay small regardless of input size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundstats.concurrency import map_concurrently
from roundstats.operators import ranking, regression, scatter
from roundstats.operators.regression import BAND_SPECS, RegressionSpec
from roundstats.sources.stored import store


def build_appearance_charts(
    appearances: DataFrame, output_dir: str, cell_size: float = scatter.CELL_SIZE
) -> DataFrame:
    """Write `fit_bands`, `scatter_density` and `value_ranking` for curated appearances, and return the chart layers.

    The 'band' layer holds the points along a chart's regression line, where `n` is the chart's total point count.
    The 'cell' layer holds the centres of its non-empty grid cells, where `n` is the point count per cell.
    """
    reports = {
        "fit_bands": regression.compute_confidence_bands(
            regression.fit_lines(appearances, BAND_SPECS)
        ),
        "scatter_density": scatter.count_points_per_cell(
            appearances, BAND_SPECS, cell_size
        ),
        "value_ranking": ranking.rank_appearances(appearances),
    }
    spark = appearances.sparkSession
    bands, cells, _ = map_concurrently(
        spark, lambda name: store(reports[name], f"{output_dir}/{name}"), list(reports)
    )
    band_layer = bands.select(
        *RegressionSpec._fields,
        F.lit("band").alias("layer"),
        F.col("point_no").cast("bigint").alias("x_no"),
        F.lit(0).cast("bigint").alias("y_no"),
        "x",
        F.col("fitted").alias("y"),
        "lower",
        "upper",
    )
    cell_layer = cells.select(
        *RegressionSpec._fields,
        F.lit("cell").alias("layer"),
        *(F.col(f"{axis}_cell").alias(f"{axis}_no") for axis in "xy"),
        *(((F.col(f"{axis}_cell") + 0.5) * cell_size).alias(axis) for axis in "xy"),
        "n",
    )
    # Safe to broadcast: there is only one row per chart.
    point_counts = F.broadcast(
        cells.groupBy(*RegressionSpec._fields).agg(F.sum("n").alias("n"))
    )
    return band_layer.join(point_counts, list(RegressionSpec._fields)).unionByName(
        cell_layer, allowMissingColumns=True
    )
