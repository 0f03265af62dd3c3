"""Random forest regressor for points, trained on the numeric features and all one-hot indicators.

MLlib's random forest densifies each row, which is infeasible with one feature per nickname. These
trees are trained from sparse histograms instead; see `roundstats.ml.growing` for the algorithm.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from roundstats.concurrency import run_concurrently
from roundstats.functions.draws import random_bits
from roundstats.ml.batches import staged_batches
from roundstats.ml.encoding import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    PLACE_COLUMNS,
    Vocabulary,
    all_not_null,
    learn_categories,
)
from roundstats.ml.growing import (
    ROW_HEAD,
    ForestSettings,
    ForestGrower,
    find_bin_thresholds,
)
from roundstats.ml.trees import Trees
from roundstats.schema import get_row_key
from roundstats.workspace import ship_package

# NUMERIC_FEATURES leak the label: it equals benefit_ratio * preco_inicial, and variacao_num and media_num
# are set after the round. They can explain a round, but forecasting must use these features instead.
PRE_ROUND_FEATURES = ("rodada_id", "preco_inicial")
# Points are mostly noise given pre-round features, so small leaves do not improve a forecast.
FORECAST_SETTINGS = ForestSettings(trees=30, max_depth=6, min_leaf_rows=10)

# Sentinel fold ID meaning that no fold is held out.
NO_FOLD = 0

_MANY_VALUED = ("apelido", "clube_id")
_LEAST_ROWS_PER_TASK = 2_000
_MOST_ROWS_PER_TASK = 1_000_000
_PLACE_BITS = 31
_SPREAD_BITS = 24


class NoTrainingRowsError(ValueError):
    """Raised when no training row has a label and all numeric features."""


@dataclass(frozen=True)
class TrainingSummary:
    """Training metadata and label statistics of a fitted forest."""

    numeric: list[str]
    max_depth: int
    n_rows: int
    mean_label: float
    min_label: float
    max_label: float

    @classmethod
    def of(
        cls, fold_stats: Sequence[Row], numeric_cols: Sequence[str], max_depth: int
    ) -> "TrainingSummary":
        _, counts, sums, mins, maxes = zip(*fold_stats)
        return cls(
            list(numeric_cols),
            max_depth,
            sum(counts),
            math.fsum(sums) / sum(counts),
            min(mins),
            max(maxes),
        )


@dataclass(frozen=True)
class PointsForest:
    trees: Trees
    summary: TrainingSummary
    vocabulary: Vocabulary

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        numeric_cols: Sequence[str] = NUMERIC_FEATURES,
        settings: ForestSettings = ForestSettings(),
        vocabulary: Vocabulary | None = None,
    ) -> "PointsForest":
        """Fit a forest on the rows that have a label and all numeric features. See `fit_forests`."""
        return fit_forests(rows, [NO_FOLD], numeric_cols, settings, vocabulary)[NO_FOLD]

    @property
    def n_trees(self) -> int:
        return len(self.trees)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a `prediction` column with the mean over all trees, or null if any numeric feature is null."""
        return self.vocabulary.locate(rows).select(
            *rows.columns, self.prediction().alias("prediction")
        )

    def prediction(
        self, depth: int | None = None, condition: Column | None = None
    ) -> Column:
        """Return the prediction column for rows indexed by the vocabulary. Unseen categories set no indicator.

        If `depth` is given, predict as if the forest had been trained with that maximum depth. If
        `condition` is given, rows that do not match it are not scored and get null.
        """
        spark = SparkSession.active()
        summary = self.summary
        ship_package(spark)
        trees_bc = spark.sparkContext.broadcast(self.trees)

        def predict(should_score: pa.Array, *columns: pa.Array) -> pa.Array:
            features = np.column_stack(
                [column.filter(should_score).to_numpy() for column in columns]
            ).astype(float)
            mean = trees_bc.value.mean(
                features,
                len(summary.numeric),
                summary.max_depth if depth is None else depth,
            )
            should_score, predictions = should_score.to_numpy(
                zero_copy_only=False
            ), np.zeros(len(should_score))
            # Clip because rounding error can push the average of the leaf means outside the label range.
            predictions[should_score] = mean.clip(summary.min_label, summary.max_label)
            return pa.array(predictions, mask=~should_score)

        should_score = all_not_null(summary.numeric) & (
            F.lit(True) if condition is None else condition.eqNullSafe(True)
        )
        return F.arrow_udf(predict, "double")(
            should_score, *_sparse_row_columns(summary.numeric)
        )

    def importance_by_column(self) -> dict[str, float]:
        """Return each column's share of the squared error reduction, summed over its one-hot indicators."""
        names = [*self.summary.numeric, *CATEGORICAL_FEATURES]
        gains = np.bincount(
            np.maximum(self.trees.columns, 0), self.trees.gains, len(names)
        )
        return dict(zip(names, (gains / (gains.sum() or 1)).tolist()))


def fit_forests(
    rows: DataFrame,
    holdout_folds: Sequence[int],
    numeric_cols: Sequence[str] = NUMERIC_FEATURES,
    settings: ForestSettings = ForestSettings(),
    vocabulary: Vocabulary | None = None,
) -> dict[int, PointsForest]:
    """Fit one forest per held-out `fold` value, sharing passes over the data. Omit forests with no training rows.

    `rows` is scanned several times, so it should be cheap to read. `vocabulary` must cover all of its
    categories and is learned from it if not given. The forests share the vocabulary and the candidate
    split thresholds, neither of which uses label values.
    """
    spark, rows = rows.sparkSession, rows.filter(has_label_and_features(numeric_cols))
    fold = (
        F.coalesce("fold", F.lit(NO_FOLD)) if "fold" in rows.columns else F.lit(NO_FOLD)
    )
    rows = rows.withColumn("fold", fold)
    fold_stats, thresholds, vocabulary = run_concurrently(
        spark,
        rows.groupBy("fold")
        .agg(F.count("*"), F.sum(LABEL), F.min(LABEL), F.max(LABEL))
        .collect,
        lambda: find_bin_thresholds(rows, numeric_cols, settings.max_bins),
        lambda: vocabulary or Vocabulary.of(learn_categories(rows)),
    )
    if not fold_stats:
        raise NoTrainingRowsError("No row has a label and all numeric features")
    train_stats = {
        holdout: [
            row for row in fold_stats if holdout == NO_FOLD or row.fold != holdout
        ]
        for holdout in holdout_folds
    }
    summaries = {
        holdout: TrainingSummary.of(stats, numeric_cols, settings.max_depth)
        for holdout, stats in train_stats.items()
        if stats
    }
    if not summaries:
        return {}

    offset = len(numeric_cols) - len(NUMERIC_FEATURES)
    n_rows = sum(row[1] for row in fold_stats)
    column_offsets = [
        *range(len(numeric_cols)),
        *(index + offset for index in vocabulary.first_places),
    ]
    sorted_columns = [
        len(numeric_cols) + CATEGORICAL_FEATURES.index(name) for name in _MANY_VALUED
    ]
    grower = ForestGrower(
        thresholds,
        column_offsets,
        vocabulary.width + offset,
        sorted_columns,
        list(summaries),
        settings,
    )
    with staged_batches(
        _prepare_training_examples(
            vocabulary.locate(rows), numeric_cols, n_rows, settings.seed
        ),
        grower.binned,
    ) as examples:
        trees = grower.grow(
            examples, n_rows, [summary.mean_label for summary in summaries.values()]
        )
    return {
        holdout: PointsForest(
            trees.part(i * settings.trees, settings.trees), summary, vocabulary
        )
        for i, (holdout, summary) in enumerate(summaries.items())
    }


def has_label_and_features(numeric_cols: Sequence[str] = NUMERIC_FEATURES) -> Column:
    """Return a predicate that is true when the label and all numeric features are non-null."""
    return all_not_null([LABEL, *numeric_cols])


def _sparse_row_columns(numeric_cols: Sequence[str]) -> list[Column]:
    """Return the numeric features, then the one-hot indices, offset to start after the numeric features."""
    offset = len(numeric_cols) - len(NUMERIC_FEATURES)
    index_cols = (
        F.coalesce(F.col(name) + offset, F.lit(-1)).alias(name)
        for name in PLACE_COLUMNS.values()
    )
    return [
        *(F.col(name).cast("double").alias(name) for name in numeric_cols),
        *index_cols,
    ]


def _prepare_training_examples(
    indexed_df: DataFrame, numeric_cols: Sequence[str], n_rows: int, seed: int
) -> DataFrame:
    """Build the `ForestGrower` input: one sorted copy per high-cardinality column, evenly range-partitioned."""
    label = F.col(LABEL).cast("double").alias("label")
    row_hash = random_bits(get_row_key(indexed_df), "bootstrap", seed).alias("draw")
    copies = F.posexplode(
        F.array(*(PLACE_COLUMNS[name] for name in _MANY_VALUED))
    ).alias("copy", "category")
    examples_df = indexed_df.select(
        label,
        "fold",
        row_hash,
        copies,
        F.struct(*_sparse_row_columns(numeric_cols)).alias("features"),
    )
    n_cores = indexed_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min(n_cores, n_rows // _LEAST_ROWS_PER_TASK),
        math.ceil(n_rows / _MOST_ROWS_PER_TASK),
    )
    if n_partitions > n_cores:
        # Round up to a multiple of the core count, or a small last wave of tasks would idle most cores at every level.
        n_partitions = math.ceil(n_partitions / n_cores) * n_cores
    keyed_df = examples_df.withColumn("order", _sort_key()).drop("category")
    sorted_df = keyed_df.repartitionByRange(n_partitions, "order").sortWithinPartitions(
        "order"
    )
    return sorted_df.withColumn("position", F.monotonically_increasing_id()).select(
        *ROW_HEAD, "features.*"
    )


def _sort_key() -> Column:
    """Pack the copy, category and a salt into one sort key. The salt lets a large category span partitions.

    Spark can radix sort a single numeric key. With several columns it compares whole rows whenever the first one ties.
    """
    category_key = F.shiftleft(F.col("copy").cast("bigint"), _PLACE_BITS) + F.coalesce(
        "category", F.lit(0)
    )
    return F.shiftleft(category_key, _SPREAD_BITS) + F.shiftrightunsigned(
        "draw", 64 - _SPREAD_BITS
    )
