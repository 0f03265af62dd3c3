"""Jobs that analyze points, prices and averages: correlations, regressions, confidence bands and chart data.

Jobs that take `seasons` use the curated appearances of those seasons and treat the latest as the current season.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roundstats.operators import bootstrap, describe, regression, robust, scatter
from roundstats.operators.panel import filter_positions, get_played_rows
from roundstats.operators.regression import BAND_SPECS, POSITION_SPECS
from roundstats.plans.inputs import read_appearances, read_raw_rows
from roundstats.schema import REPORT_SEASONS, SEED, get_row_key


def correlation_matrix(
    spark: SparkSession, data_dir: str, *, seasons: Sequence[int] = REPORT_SEASONS
) -> DataFrame:
    """Compute pairwise correlations between round, average points, points and opening price."""
    return describe.pairwise_correlations(read_appearances(spark, data_dir, seasons))


def correlations_by_season_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate points with round, average points, opening price and price change, by season and position."""
    played_df = filter_positions(get_played_rows(read_raw_rows(spark, data_dir)))
    feature_columns = ["rodada_id", "media_num", "preco_inicial", "variacao_num"]
    return describe.compute_target_correlations(
        played_df, ["year", "posicao_id"], "pontos_num", feature_columns
    )


def price_average_fit(
    spark: SparkSession, data_dir: str, *, seasons: Sequence[int] = REPORT_SEASONS
) -> DataFrame:
    """Fit a linear regression of average points on opening price, for all players and for goalkeepers."""
    return regression.price_average_report(read_appearances(spark, data_dir, seasons))


def position_fits(
    spark: SparkSession, data_dir: str, *, seasons: Sequence[int] = REPORT_SEASONS
) -> DataFrame:
    """Fit three linear regressions per position: average on price, points on price, and price change on points."""
    return regression.position_report(read_appearances(spark, data_dir, seasons))


def fit_bands(
    spark: SparkSession, data_dir: str, *, seasons: Sequence[int] = REPORT_SEASONS
) -> DataFrame:
    """Compute each regression's fitted values and closed-form 95% confidence band on a grid for plotting."""
    return regression.compute_confidence_bands(
        regression.fit_lines(read_appearances(spark, data_dir, seasons), BAND_SPECS)
    )


def bootstrap_fit_bands(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Sequence[int] = REPORT_SEASONS,
    resamples: int = bootstrap.NUM_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute each regression's 95% bootstrap confidence band, which does not assume constant variance."""
    return bootstrap.compute_bootstrap_bands(
        read_appearances(spark, data_dir, seasons), BAND_SPECS, resamples, seed
    )


def robust_position_fits(
    spark: SparkSession, data_dir: str, *, seasons: Sequence[int] = REPORT_SEASONS
) -> DataFrame:
    """Fit the per-position regressions with Huber loss to limit the influence of outlier scores and price changes."""
    fits = robust.fit_huber_lines(
        read_appearances(spark, data_dir, seasons), POSITION_SPECS
    )
    return fits.withColumnRenamed("scope", "posicao_id")


def scatter_density(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Sequence[int] = REPORT_SEASONS,
    cell_size: float = scatter.CELL_SIZE,
) -> DataFrame:
    """Bin appearances into a 2D histogram for each position's scatter plots, so plotting scales to any data size."""
    counts = scatter.count_points_per_cell(
        read_appearances(spark, data_dir, seasons), POSITION_SPECS, cell_size
    )
    return counts.withColumnRenamed("scope", "posicao_id")


def scatter_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Sequence[int] = REPORT_SEASONS,
    size: int = scatter.SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Draw a reproducible uniform random sample of each position's appearances for the scatter plots."""
    non_null_df = read_appearances(spark, data_dir, seasons).dropna(
        subset=["preco_inicial", "pontos_num"]
    )
    columns = (
        *get_row_key(non_null_df),
        "year",
        "posicao_id",
        "preco_inicial",
        "pontos_num",
        "media_num",
        "variacao_num",
    )
    return scatter.sample_per_position(non_null_df.select(*columns), size, seed)


def approx_ratio_quantiles(
    spark: SparkSession, data_dir: str, *, seasons: Sequence[int] = REPORT_SEASONS
) -> DataFrame:
    """Compute approximate quantiles of benefit ratio, points and opening price by position."""
    appearances = filter_positions(read_appearances(spark, data_dir, seasons))
    return describe.approximate_quantiles(
        appearances, "posicao_id", ["benefit_ratio", "pontos_num", "preco_inicial"]
    )
