"""Regression metrics for holdout evaluation and cross-validation."""

import itertools
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundstats.ml.encoding import LABEL
from roundstats.ml.forest import PointsForest, has_label_and_features
from roundstats.ml.splitting import ALL_FOLDS
from roundstats.operators.regression import ALL_POSITIONS
from roundstats.schema import POSITIONS


@dataclass(frozen=True)
class Score:
    """An evaluation result. `r2` is None if the training or evaluation set is empty."""

    n_fit: int
    n_scored: int
    r2: float | None


def regression_metrics(prediction_col: str = "prediction") -> list[Column]:
    """Return the `n`, `r2`, `rmse` and `mae` aggregates, for rows with a non-null label and prediction.

    r2 is 1 - SSE/SST. For a constant label it is 1 if every prediction is exact, and 0 otherwise.
    """
    error = F.col(LABEL) - F.col(prediction_col)
    mse = F.avg(error * error)
    r2 = F.when(F.min(LABEL) < F.max(LABEL), 1 - F.try_divide(mse, F.var_pop(LABEL)))
    return [
        F.count("*").alias("n"),
        r2.otherwise((F.max(F.abs(error)) == 0).cast("double")).alias("r2"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
    ]


def compute_metrics_by_position(df: DataFrame, prediction_col: str) -> DataFrame:
    """Compute regression metrics overall (`scope` 'all') and for each position present in the data."""
    position = F.col("posicao_id")
    overall_scope = F.array(F.lit(ALL_POSITIONS))
    scopes = F.when(
        position.isin(*POSITIONS), F.array_append(overall_scope, position)
    ).otherwise(overall_scope)
    scoped_df = df.dropna(subset=[LABEL, prediction_col]).withColumn(
        "scope", F.explode(scopes)
    )
    return scoped_df.groupBy("scope").agg(*regression_metrics(prediction_col))


def score_forest(forest: PointsForest, df: DataFrame) -> Score:
    """Evaluate a forest on the rows of `df` that have a label and the required features."""
    metrics = (
        forest.predict(df.filter(has_label_and_features(forest.summary.numeric)))
        .agg(*regression_metrics())
        .first()
    )
    return Score(forest.summary.n_rows, metrics.n, metrics.r2)


def cross_validate(
    forests: Mapping[int, PointsForest],
    df: DataFrame,
    depths: Sequence[int],
    folds: Sequence[int] = ALL_FOLDS,
) -> dict[tuple[int, int], Score]:
    """Evaluate every depth and fold in one pass, using the forest trained on `df` with that fold held out.

    Truncating a deep forest gives the forest for a smaller depth, so no retraining is needed per depth.
    """
    forests = {fold: forests[fold] for fold in folds if fold in forests}
    first_forest = next(iter(forests.values()))
    indexed_df = first_forest.vocabulary.locate(
        df.filter(has_label_and_features(first_forest.summary.numeric))
    )
    depth_predictions = (
        F.coalesce(
            *(
                forest.prediction(depth, F.col("fold") == fold)
                for fold, forest in forests.items()
            )
        )
        for depth in depths
    )
    predictions_df = indexed_df.select(
        "fold",
        LABEL,
        F.posexplode(F.array(*depth_predictions)).alias("trial", "prediction"),
    )
    metrics = (
        predictions_df.groupBy("trial", "fold").agg(*regression_metrics()).collect()
    )
    fold_sizes = Counter({row.fold: row.n for row in metrics})
    r2_scores = {(row.trial, row.fold): row.r2 for row in metrics}
    return {
        (depth, fold): Score(
            fold_sizes.total() - fold_sizes[fold],
            fold_sizes[fold],
            r2_scores.get((trial, fold)),
        )
        for (trial, depth), fold in itertools.product(enumerate(depths), folds)
    }
