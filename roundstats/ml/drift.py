"""Feature drift between a model's training data and the data about to be scored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def compute_numeric_drift(
    training_df: DataFrame, scoring_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return one row per feature with each dataset's row count, null rate and mean, plus two drift metrics.

    `mean_shift` is measured in training standard deviations. `outside_share` is the fraction of
    scoring values outside the training range, where a random forest cannot extrapolate.
    Every feature gets a row even if either dataset is empty, as that is the most severe drift.
    """
    profiles = training_df.agg(
        *(_profile_feature(F.col(name).cast("double")).alias(name) for name in features)
    ).first()
    drift_df = scoring_df.agg(
        F.array(
            *(_compare_to_profile(name, profiles[name]) for name in features)
        ).alias("features")
    )
    return drift_df.select(F.inline("features"))


def _profile_feature(value: Column) -> Column:
    return F.struct(
        F.count("*").alias("n_rows"),
        _fraction_where(value.isNull()).alias("null_share"),
        F.avg(value).alias("mean"),
        F.when(F.min(value) < F.max(value), F.stddev_pop(value)).alias("deviation"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
    )


def _compare_to_profile(feature: str, profile: Row) -> Column:
    value = F.col(feature).cast("double")
    baseline = {
        name: F.lit(stat).cast("double") for name, stat in profile.asDict().items()
    }
    return F.struct(
        F.lit(feature).alias("feature"),
        F.lit(profile.n_rows).cast("bigint").alias("n_training_rows"),
        F.count("*").alias("n_round_rows"),
        baseline["null_share"].alias("training_null_share"),
        _fraction_where(value.isNull()).alias("round_null_share"),
        baseline["mean"].alias("training_mean"),
        F.avg(value).alias("round_mean"),
        ((F.avg(value) - baseline["mean"]) / baseline["deviation"]).alias("mean_shift"),
        _fraction_where(~value.between(baseline["lowest"], baseline["highest"])).alias(
            "outside_share"
        ),
    )


def _fraction_where(condition: Column) -> Column:
    return F.avg(condition.cast("double"))
