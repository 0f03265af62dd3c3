"""Descriptive statistics: profiles, correlations, quantiles, distinct counts and heavy hitters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundstats.functions import moments
from roundstats.functions.literals import typed_literal
from roundstats.operators.regression import ALL_POSITIONS, RegressionSpec, fit_lines

CORRELATED_COLUMNS = ("rodada_id", "media_num", "pontos_num", "preco_inicial")
PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# 2^15 registers estimate a distinct count with a standard error of about 0.6%.
SKETCH_PRECISION = 15


def profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its data type, the total row count and its non-null count."""
    dtypes = dict(rows.dtypes)
    column_stats = (
        F.struct(
            F.lit(index).alias("column_no"),
            F.lit(name).alias("column_name"),
            F.lit(dtypes[name]).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count(name).alias("non_null"),
        )
        for index, name in enumerate(columns)
    )
    return rows.agg(F.array(*column_stats).alias("entries")).select(F.inline("entries"))


def pairwise_correlations(
    rows: DataFrame, columns: Sequence[str] = CORRELATED_COLUMNS
) -> DataFrame:
    """Return the Pearson correlation matrix in long format, using pairwise-complete observations.

    Only the upper triangle is computed, and then mirrored, so the matrix is exactly symmetric.
    """
    specs = [
        RegressionSpec(ALL_POSITIONS, a, b)
        for index, a in enumerate(columns)
        for b in columns[index:]
    ]
    symmetric_pairs = F.array_distinct(
        F.array(
            F.struct(
                F.col("y_column").alias("col_a"), F.col("x_column").alias("col_b")
            ),
            F.struct(
                F.col("x_column").alias("col_a"), F.col("y_column").alias("col_b")
            ),
        )
    )
    corr = F.when(F.col("y_column") == F.col("x_column"), F.signum("corr")).otherwise(
        F.col("corr")
    )
    return fit_lines(rows, specs).select(
        F.inline(symmetric_pairs), "n", corr.alias("corr")
    )


def compute_target_correlations(
    rows: DataFrame,
    group_cols: Sequence[str],
    target_col: str,
    factor_cols: Sequence[str],
) -> DataFrame:
    """Compute the correlation of `target_col` with each of `factor_cols` for every non-empty group."""
    pairs = []
    for factor_col in factor_cols:
        both_non_null = F.col(factor_col).isNotNull() & F.col(target_col).isNotNull()
        x, y = (
            F.when(both_non_null, F.col(name).cast("double"))
            for name in (factor_col, target_col)
        )
        pairs.append(
            F.struct(F.lit(factor_col).alias("factor"), x.alias("x"), y.alias("y"))
        )
    moments_df = (
        rows.select(*group_cols, F.inline(F.array(*pairs)))
        .groupBy(*group_cols, "factor")
        .agg(*moments.pair_moments())
    )
    return moments_df.select(
        *group_cols, "factor", "n", moments.correlation().alias("corr")
    )


def approximate_quantiles(
    rows: DataFrame,
    group_col: str,
    measure_cols: Sequence[str],
    percentiles: Sequence[int] = PERCENTS,
) -> DataFrame:
    """Estimate percentiles per group and measure from mergeable sketches. Values are not interpolated."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = (
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("n"),
            F.percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias("values"),
        )
        for name in measure_cols
    )
    per_measure_df = (
        rows.groupBy(group_col)
        .agg(F.array(*summaries).alias("summaries"))
        .select(group_col, F.inline("summaries"))
    )
    per_percentile_df = per_measure_df.select(
        group_col, "measure", "n", F.posexplode("values").alias("place", "value")
    )
    percentile = typed_literal(list(percentiles), "array<int>")[F.col("place")]
    return per_percentile_df.select(
        group_col, "measure", percentile.alias("percent"), "n", "value"
    )


def approximate_distinct_counts(
    rows: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return each column's non-null count and approximate distinct count, per group and overall (scope 'all').

    The overall estimate is the union of the per-group HyperLogLog sketches, so only sketches are
    shuffled. Values are hashed first, because the sketch would ignore empty strings.
    """
    group_aggs = []
    overall_aggs = []
    column_stats = []
    for name in columns:
        count_col = f"{name}_filled"
        sketch_col = f"{name}_sketch"
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        group_aggs += [
            F.count(name).alias(count_col),
            F.hll_sketch_agg(hashed, SKETCH_PRECISION).alias(sketch_col),
        ]
        overall_aggs += [
            F.coalesce(F.sum(count_col), F.lit(0)).alias(count_col),
            F.hll_union_agg(sketch_col).alias(sketch_col),
        ]
        estimate = F.hll_sketch_estimate(sketch_col).alias("n_distinct")
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(count_col).alias("n_filled"),
                estimate,
            )
        )
    per_group_df = rows.groupBy(group_col).agg(*group_aggs)
    scopes_df = per_group_df.withColumn("scope", F.col(group_col).cast("string")).drop(
        group_col
    )
    scopes_df = scopes_df.unionByName(
        per_group_df.agg(*overall_aggs).withColumn("scope", F.lit("all"))
    )
    return scopes_df.select("scope", F.inline(F.array(*column_stats)))


def find_heavy_hitters(rows: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return the values that make up at least `min_support` of a column's non-null rows, with exact counts.

    The first pass finds at most 2 / min_support candidates, with no false negatives. The second
    pass counts only those, so the long tail of rare values is never shuffled.
    """
    non_null_df = rows.select(column).filter(F.col(column).isNotNull())
    candidates = non_null_df.stat.freqItems([column], min_support / 2).first()[0]
    candidate = F.when(F.col(column).isin(candidates), F.col(column)).alias(column)
    counts_df = non_null_df.groupBy(candidate).agg(F.count("*").alias("n_rows"))
    collected_df = counts_df.agg(
        F.collect_list(F.struct(column, "n_rows")).alias("counts"),
        F.sum("n_rows").alias("n_total"),
    )
    with_total_df = collected_df.select(F.inline("counts"), "n_total")
    return with_total_df.filter(
        F.col(column).isNotNull() & (F.col("n_rows") / F.col("n_total") >= min_support)
    )
