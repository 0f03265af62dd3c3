"""Bootstrap confidence bands, which do not assume constant variance.

Uses the Poisson bootstrap: each point gets a Poisson(1) weight in each resample, so no task
needs the total number of points. The weights are derived from a hash of the row key and the
resample index, and so do not depend on partitioning or retries.

Exploding each point into a thousand rows would make the aggregation a thousand times larger. Each
task instead multiplies its points' regression terms by a weight matrix and emits one row of partial
sums per regression line and resample, which Spark then aggregates.
"""

import itertools
import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundstats.functions.draws import random_bits
from roundstats.operators.regression import (
    BAND_COLUMNS,
    GRID_POINTS,
    RegressionSpec,
    predict_on_grid,
    fit_lines,
    build_point_structs,
)
from roundstats.schema import SEED, get_row_key
from roundstats.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_RESAMPLES = 1000

_SUM_COLUMNS = ("w", "wx", "wy", "wxx", "wxy")
_ROWS_PER_BLOCK = 64
_DRAWS_PER_HASH = 4
# The Poisson(1) CDF scaled to 16 bits: a sample is the number of thresholds that a uniform draw meets or exceeds.
_POISSON_PROBABILITIES = [1 / (math.e * math.factorial(count)) for count in range(8)]
_POISSON_CDF_THRESHOLDS = [
    round(total * (1 << 16)) for total in itertools.accumulate(_POISSON_PROBABILITIES)
]
# Below this fraction of the raw sum of squares, the variance of x is rounding error and x is treated as constant.
_VARIANCE_TOLERANCE = 1e-12

# The increment and the (shift, multiplier) steps of the SplitMix64 generator.
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def compute_bootstrap_bands(
    df: DataFrame,
    specs: Sequence[RegressionSpec],
    num_resamples: int = NUM_RESAMPLES,
    seed: int = SEED,
    grid_points: int = GRID_POINTS,
) -> DataFrame:
    """Evaluate each regression line on its grid, with the 2.5th and 97.5th percentiles of its bootstrap fits as bounds."""
    spark = df.sparkSession
    fits = materialize(fit_lines(df, specs))
    # Centre each regression on its means to avoid catastrophic cancellation in the raw sums.
    means = sorted(fits.select("line", "mean_x", "mean_y").collect())
    centres = np.array([(fit.mean_x, fit.mean_y) for fit in means], float)
    points = enumerate(build_point_structs(specs))
    point_cols = [
        point[field].alias(f"{field}_{index}")
        for index, point in points
        for field in ("line", "x", "y")
    ]
    partial_sums = df.select(
        random_bits(get_row_key(df), "bootstrap", seed).alias("bits"), *point_cols
    ).mapInArrow(
        lambda batches: _compute_resampled_sums(batches, centres, num_resamples),
        "line int, resample int, "
        + ", ".join(f"{name} double" for name in _SUM_COLUMNS),
    )
    refits = _fit_resampled_lines(partial_sums).repartition(
        min(len(specs), spark.sparkContext.defaultParallelism), "line"
    )
    # Safe to broadcast and collect: each line has one fit and at most `num_resamples` refits.
    refits_by_line = refits.groupBy("line").agg(
        F.collect_list(F.struct("level", "slope")).alias("refits")
    )
    centred_x = F.col("x") - F.col("mean_x")
    predictions = F.transform(
        "refits",
        lambda refit: F.col("mean_y") + refit["level"] + refit["slope"] * centred_x,
    )
    grid = predict_on_grid(refits_by_line.join(F.broadcast(fits), "line"), grid_points)
    bounds = {
        "lower": _interpolate_percentile(F.col("values"), 0.025),
        "upper": _interpolate_percentile(F.col("values"), 0.975),
    }
    bands = grid.withColumn("values", F.sort_array(predictions)).withColumns(bounds)
    return bands.select(*BAND_COLUMNS)


def _fit_resampled_lines(partial_sums: DataFrame) -> DataFrame:
    """Compute `slope` and `level` (the intercept at centred x = 0) for each resample with at least two distinct x values."""
    sums = partial_sums.groupBy("line", "resample").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    w, wx, wy, wxx, wxy = map(F.col, _SUM_COLUMNS)
    denominator = w * wxx - wx * wx
    with_slope = sums.filter(denominator > _VARIANCE_TOLERANCE * w * wxx).withColumn(
        "slope", (w * wxy - wx * wy) / denominator
    )
    return with_slope.withColumn("level", (wy - F.col("slope") * wx) / w)


def _compute_resampled_sums(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray, num_resamples: int
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's sums per line and resample. A row's weights are drawn once and shared by all its points."""
    totals = np.zeros((len(centres), len(_SUM_COLUMNS), num_resamples))
    for batch in batches:
        row_seeds, *point_cols = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        line_ids, x, y = (np.column_stack(point_cols[offset::3]) for offset in range(3))
        is_valid = ~np.isnan(line_ids + x + y)
        line_ids = np.nan_to_num(line_ids).astype(int)
        x = x - centres[line_ids, 0]
        y = y - centres[line_ids, 1]
        terms = np.where(
            is_valid[..., None], np.stack([is_valid, x, y, x * x, x * y], axis=-1), 0.0
        )
        groups, group_ids = np.unique(line_ids, axis=0, return_inverse=True)
        for group_id, group_line_ids in enumerate(groups):
            mask = group_ids == group_id
            np.add.at(
                totals,
                group_line_ids,
                _compute_weighted_sums(terms[mask], row_seeds[mask], num_resamples),
            )
    keys = np.indices((len(centres), num_resamples), np.int32).reshape(2, -1)
    yield pa.record_batch(
        [*keys, *totals.swapaxes(0, 1).reshape(len(_SUM_COLUMNS), -1)],
        names=["line", "resample", *_SUM_COLUMNS],
    )


def _compute_weighted_sums(
    terms: np.ndarray, row_seeds: np.ndarray, num_resamples: int
) -> np.ndarray:
    """Compute the weighted sum of `terms` for each resample, in blocks whose weights fit in the CPU cache."""
    sums = np.zeros((*terms.shape[1:], num_resamples))
    for start in range(0, len(row_seeds), _ROWS_PER_BLOCK):
        block = slice(start, start + _ROWS_PER_BLOCK)
        draws = _generate_uniform_draws(row_seeds[block], num_resamples)
        weights = sum(
            (draws >= threshold).view(np.uint8) for threshold in _POISSON_CDF_THRESHOLDS
        )
        sums += np.tensordot(terms[block], weights.astype(float), axes=(0, 0))
    return sums


def _generate_uniform_draws(row_seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate `count` uniform 16-bit integers per row, from a SplitMix64 stream initialised with the row's seed."""
    increments = np.arange(
        1, math.ceil(count / _DRAWS_PER_HASH) + 1, dtype=np.uint64
    ) * np.uint64(_SPLITMIX_INCREMENT)
    state = row_seeds.view(np.uint64)[:, None] + increments
    for shift, multiplier in _SPLITMIX_STEPS:
        state ^= state >> np.uint64(shift)
        state *= np.uint64(multiplier)
    return state.view(np.uint16)[:, :count]


def _interpolate_percentile(sorted_values: Column, quantile: float) -> Column:
    """Interpolate linearly between the two nearest elements of a sorted array."""
    position = (F.size(sorted_values) - 1) * quantile
    lower, upper = (
        F.get(sorted_values, round_fn(position).cast("int"))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * (position - F.floor(position))
