"""Least-squares regressions with closed-form confidence bands. All regressions are fitted in a single pass."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundstats.functions import moments
from roundstats.functions.literals import typed_literal
from roundstats.schema import POSITIONS
from roundstats.workspace import stage

ALL_POSITIONS = "all"
GRID_POINTS = 100
NORMAL_QUANTILE_95 = 1.96


class RegressionSpec(NamedTuple):
    """A regression of `y_column` on `x_column`, scoped to one position or to all rows."""

    scope: str
    y_column: str
    x_column: str


# The (y, x) column pairs charted for each position.
CHART_AXES = (
    ("media_num", "preco_inicial"),
    ("pontos_num", "preco_inicial"),
    ("variacao_num", "pontos_num"),
)
POSITION_SPECS = tuple(
    RegressionSpec(position, y, x) for position in POSITIONS for y, x in CHART_AXES
)
OVERALL_SPEC = RegressionSpec(ALL_POSITIONS, "media_num", "preco_inicial")
PRICE_AVERAGE_SPECS = (OVERALL_SPEC, OVERALL_SPEC._replace(scope="gol"))
BAND_SPECS = (*POSITION_SPECS, OVERALL_SPEC)
BAND_COLUMNS = (*RegressionSpec._fields, "point_no", "x", "fitted", "lower", "upper")


def explode_regression_points(
    df: DataFrame, specs: Sequence[RegressionSpec], *passthrough_cols: str
) -> DataFrame:
    """Return one row per spec and data point, with `line` (the index into `specs`) and non-null `x` and `y`."""
    return df.select(
        *passthrough_cols, F.inline(F.array(*build_point_structs(specs)))
    ).dropna(subset=["line", "x", "y"])


def build_point_structs(specs: Sequence[RegressionSpec]) -> list[Column]:
    """Build the candidate (`line`, `x`, `y`) structs for a row. A struct with a null field is not a valid point."""
    scope_indices_by_axes: dict[tuple[str, str], dict[str, int]] = {}
    structs = []
    for index, spec in enumerate(specs):
        if spec.scope == ALL_POSITIONS:
            structs.append(
                _build_point_struct(F.lit(index), spec.y_column, spec.x_column)
            )
        else:
            scope_indices_by_axes.setdefault((spec.y_column, spec.x_column), {})[
                spec.scope
            ] = index
    for (y_column, x_column), scope_indices in scope_indices_by_axes.items():
        structs.append(
            _build_point_struct(
                F.try_element_at(
                    typed_literal(scope_indices, "map<string,int>"), "posicao_id"
                ),
                y_column,
                x_column,
            )
        )
    return structs


def fit_points(points_df: DataFrame, specs: Sequence[RegressionSpec]) -> DataFrame:
    """Return one row per spec, even if it has no points, with its fields, moments, `slope`, `intercept`, `corr` and `r2`."""
    placeholders_df = points_df.sparkSession.range(len(specs), numPartitions=1).select(
        F.col("id").cast("int").alias("line")
    )
    grouped = (
        points_df.select("line", "x", "y")
        .unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("line")
    )
    fits_df = grouped.agg(*moments.pair_moments()).withColumns(
        {
            "slope": moments.slope(),
            "intercept": moments.intercept(),
            "corr": moments.correlation(),
        }
    )
    return with_spec_columns(fits_df, specs).withColumn(
        "r2", F.col("corr") * F.col("corr")
    )


def fit_lines(df: DataFrame, specs: Sequence[RegressionSpec]) -> DataFrame:
    """Fit each regression on the rows in its scope where both of its columns are non-null."""
    return fit_points(explode_regression_points(df, specs), specs)


def with_spec_columns(df: DataFrame, specs: Sequence[RegressionSpec]) -> DataFrame:
    """Add `scope`, `y_column` and `x_column` by looking up each row's `line` index in `specs`."""
    field_values = zip(RegressionSpec._fields, zip(*specs))
    return df.withColumns(
        {
            field: typed_literal(values, "array<string>")[F.col("line")]
            for field, values in field_values
        }
    )


def price_average_report(appearances: DataFrame) -> DataFrame:
    """Regress average points on opening price, for all players and for goalkeepers."""
    return fit_lines(appearances, PRICE_AVERAGE_SPECS).select(
        "scope", "n", "slope", "intercept", "r2"
    )


def position_report(appearances: DataFrame) -> DataFrame:
    """Fit the three charted regressions for each position."""
    fits_df = fit_lines(appearances, POSITION_SPECS).withColumnRenamed(
        "scope", "posicao_id"
    )
    return fits_df.select(
        "posicao_id", "y_column", "x_column", "n", "slope", "intercept", "r2"
    )


def predict_on_grid(fits_df: DataFrame, grid_points: int = GRID_POINTS) -> DataFrame:
    """Compute `fitted` values at evenly spaced `x` over each fit's range, skipping fits with a null slope."""
    if grid_points < 2:
        raise ValueError("A grid needs at least two points")
    point_no = F.explode(F.sequence(F.lit(0), F.lit(grid_points - 1)))
    fraction = F.col("point_no") / (grid_points - 1)
    grid_df = fits_df.filter(F.col("slope").isNotNull()).withColumn(
        "point_no", point_no
    )
    grid_df = grid_df.withColumn(
        "x", F.col("min_x") * (1 - fraction) + F.col("max_x") * fraction
    )
    return grid_df.withColumn(
        "fitted", F.col("intercept") + F.col("slope") * F.col("x")
    )


def compute_confidence_bands(
    fits_df: DataFrame, grid_points: int = GRID_POINTS
) -> DataFrame:
    """Compute each fit's 95% confidence band, assuming constant variance. Bounds are null with fewer than three points."""
    n = F.col("n")
    centred_x = F.col("x") - F.col("mean_x")
    variance = F.when(n > 2, moments.residual_sum_of_squares() / (n - 2))
    margin = NORMAL_QUANTILE_95 * F.sqrt(
        variance * (1 / n + centred_x * centred_x / F.col("sxx"))
    )
    bounds = {"lower": F.col("fitted") - margin, "upper": F.col("fitted") + margin}
    return (
        predict_on_grid(fits_df, grid_points).withColumns(bounds).select(*BAND_COLUMNS)
    )


def find_underpriced_athletes(
    appearances: DataFrame, threshold: int, min_surplus: float
) -> DataFrame:
    """Return regular athletes whose mean points exceed their position's points-on-price fit by over `min_surplus`."""
    specs = [
        RegressionSpec(position, "pontos_num", "preco_inicial")
        for position in POSITIONS
    ]
    points_df = stage(explode_regression_points(appearances, specs, "atleta_id"))
    fits_df = fit_points(points_df, specs).select(
        "line", F.col("scope").alias("posicao_id"), "slope", "intercept"
    )
    athletes_df = (
        points_df.filter(F.col("atleta_id").isNotNull())
        .groupBy("line", "atleta_id")
        .agg(
            F.count("*").alias("appearances"),
            F.avg("y").alias("mean_points"),
            F.avg("x").alias("mean_price"),
        )
        .filter(F.col("appearances") > threshold)
    )
    # Safe to broadcast: there is exactly one fit per position.
    scored_df = athletes_df.join(F.broadcast(fits_df), "line")
    scored_df = scored_df.withColumn(
        "expected_points", F.col("intercept") + F.col("slope") * F.col("mean_price")
    )
    scored_df = scored_df.withColumn(
        "surplus", F.col("mean_points") - F.col("expected_points")
    )
    output_cols = (
        "posicao_id",
        "atleta_id",
        "appearances",
        "mean_points",
        "expected_points",
        "surplus",
    )
    return scored_df.filter(F.col("surplus") > min_surplus).select(*output_cols)


def _build_point_struct(spec_index: Column, y_column: str, x_column: str) -> Column:
    x = F.col(x_column).cast("double")
    y = F.col(y_column).cast("double")
    return F.struct(spec_index.alias("line"), x.alias("x"), y.alias("y"))
