"""Jobs that train and evaluate points models.

The jobs use the curated appearances for `seasons`, where the latest season is the current one. The points
model has target leakage: its features include `benefit_ratio` and `preco_inicial`, whose product is the label.
Its scores therefore measure fit to completed rounds; use `forecast_current_season` to measure forecast accuracy.
"""

import statistics
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundstats.concurrency import map_concurrently, run_concurrently
from roundstats.functions.literals import create_literal_df
from roundstats.ml import effects, evaluation
from roundstats.ml.encoding import LABEL, Vocabulary, learn_categories
from roundstats.ml.forest import (
    FORECAST_SETTINGS,
    NO_FOLD,
    PRE_ROUND_FEATURES,
    ForestSettings,
    NoTrainingRowsError,
    PointsForest,
    fit_forests,
    has_label_and_features,
)
from roundstats.ml.form import FORM_FEATURES, add_form_features
from roundstats.ml.model import PointsModel
from roundstats.ml.splitting import (
    ALL_FOLDS,
    assign_split,
    get_test_rows,
    get_training_rows,
)
from roundstats.operators.panel import filter_seasons
from roundstats.plans.inputs import (
    ensure_model,
    load_appearances,
    read_appearances,
    read_examples,
)
from roundstats.schema import TRAINING_SEASONS, get_row_key
from roundstats.sources.file_tree import Selection
from roundstats.sources.stored import store
from roundstats.sources.tables import read_panel
from roundstats.workspace import resolve_output_folder, stage

COMPARED_DEPTHS = (3, 6, 9)
# A small forest is enough because the ranking of depths does not depend on the number of trees.
DEPTH_SEARCH_SETTINGS = ForestSettings(trees=10)


def train_points_model(
    spark: SparkSession,
    root: str,
    *,
    seasons: Sequence[int] = TRAINING_SEASONS,
    settings: ForestSettings = ForestSettings(),
    transliterate: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Train the points model on the round files under `root` and write the `model` and `scores` outputs.

    The forest is trained on 70% of the usable rows, saved, then reloaded and evaluated on the rest
    ('holdout'). Five more forests, trained in the same passes, cross-validate it on the training split. Rows
    missing the label or a numeric feature are unusable. `transliterate` is saved with the model.
    """
    output_dir = resolve_output_folder(spark, output)
    examples_df = assign_split(
        load_appearances(
            spark, root, Selection.of_rounds(seasons), output_dir, transliterate
        )
    )
    counts = examples_df.agg(
        F.count_if(has_label_and_features()).alias("n_usable"),
        F.count_if(~has_label_and_features()).alias("n_unusable"),
    )
    counts, categories, train_df = (
        counts.first().asDict(),
        learn_categories(examples_df),
        get_training_rows(examples_df),
    )
    forests = fit_forests(
        train_df,
        [NO_FOLD, *ALL_FOLDS],
        settings=settings,
        vocabulary=Vocabulary.of(categories),
    )

    def save_and_evaluate_model() -> evaluation.Score:
        PointsModel(forests[NO_FOLD], categories, transliterate).save(
            f"{output_dir}/model"
        )
        return evaluation.score_forest(
            PointsModel.load(spark, f"{output_dir}/model").forest,
            get_test_rows(examples_df),
        )

    holdout_score, fold_scores = run_concurrently(
        spark,
        save_and_evaluate_model,
        lambda: evaluation.cross_validate(forests, train_df, [settings.max_depth]),
    )
    scores = {
        "holdout": holdout_score,
        **{f"fold_{fold}": score for (_, fold), score in fold_scores.items()},
    }
    score_rows = [
        {"evaluation": name, **counts, **asdict(score)}
        for name, score in scores.items()
    ]
    schema = "evaluation string, n_usable bigint, n_unusable bigint, n_fit bigint, n_scored bigint, r2 double"
    return store(create_literal_df(spark, score_rows, schema), f"{output_dir}/scores")


def baseline_r2(
    spark: SparkSession, data_dir: str, *, seasons: Sequence[int] = TRAINING_SEASONS
) -> DataFrame:
    """Evaluate the feed's average (`media_num`) as a baseline predictor of points, overall and by position."""
    return evaluation.compute_metrics_by_position(
        read_appearances(spark, data_dir, seasons), "media_num"
    )


def holdout_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Sequence[int] = TRAINING_SEASONS,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit the points forest on the panel's training split and predict the holdout split for error analysis."""
    examples_df = read_examples(spark, data_dir, seasons)
    forest = PointsModel.fit(examples_df, settings).forest
    usable_df = examples_df.filter(has_label_and_features())
    combined_df = get_training_rows(usable_df).unionByName(
        forest.predict(get_test_rows(usable_df)), allowMissingColumns=True
    )
    return combined_df.select(*get_row_key(combined_df), "split", LABEL, "prediction")


def cross_val_by_depth(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Sequence[int] = TRAINING_SEASONS,
    depths: Sequence[int] = COMPARED_DEPTHS,
    settings: ForestSettings = DEPTH_SEARCH_SETTINGS,
) -> DataFrame:
    """Cross-validate the points forest at each depth and flag the best one. Ties go to the smallest depth."""
    train_df = get_training_rows(read_examples(spark, data_dir, seasons))
    forests = fit_forests(
        train_df, ALL_FOLDS, settings=replace(settings, max_depth=max(depths))
    )
    scores = evaluation.cross_validate(forests, train_df, depths)
    mean_r2_by_depth = {}
    for depth in sorted(depths):
        if r2_values := [
            score.r2
            for (score_depth, _), score in scores.items()
            if score_depth == depth and score.r2 is not None
        ]:
            mean_r2_by_depth[depth] = statistics.fmean(r2_values)
    best_depth = max(mean_r2_by_depth, key=mean_r2_by_depth.get, default=min(depths))
    score_rows = [
        {
            "max_depth": depth,
            "fold": fold,
            **asdict(score),
            "mean_r2": mean_r2_by_depth.get(depth),
            "best": depth == best_depth,
        }
        for (depth, fold), score in sorted(scores.items())
    ]
    schema = "max_depth int, fold int, n_fit bigint, n_scored bigint, r2 double, mean_r2 double, best boolean"
    return create_literal_df(spark, score_rows, schema)


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Sequence[int] = TRAINING_SEASONS,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the points forest's feature importance per input column, which helps detect target leakage."""
    forest = PointsModel.fit(read_examples(spark, data_dir, seasons), settings).forest
    feature_counts = {
        name: block.n_rows for name, block in forest.vocabulary.blocks.items()
    }
    importance_rows = [
        {
            "column_name": name,
            "n_features": feature_counts.get(name, 1),
            "importance": importance,
        }
        for name, importance in forest.importance_by_column().items()
    ]
    return create_literal_df(
        spark,
        importance_rows,
        "column_name string, n_features bigint, importance double",
    )


def export_forest_nodes(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    seasons: Sequence[int] = TRAINING_SEASONS,
    output: str | None = None,
) -> DataFrame:
    """Export the saved forest to the `forest_nodes` table, to inspect the players it covers and run inference in SQL.

    `model` is the directory of a saved model. If omitted, the first run trains one on the panel's `seasons`.
    """
    output_dir = resolve_output_folder(spark, output)
    saved_model = PointsModel.load(
        spark, model or ensure_model(spark, data_dir, seasons, f"{output_dir}/model")
    )
    return store(saved_model.node_table(), f"{output_dir}/forest_nodes")


def forecast_current_season(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Sequence[int] = TRAINING_SEASONS,
    settings: ForestSettings = FORECAST_SETTINGS,
) -> DataFrame:
    """Train on earlier seasons using only pre-round features, and predict the current season.

    `baseline` is the mean training label. Returns an empty DataFrame if there are no training rows.
    """
    examples_df = stage(
        read_appearances(spark, data_dir, seasons).filter(
            has_label_and_features(PRE_ROUND_FEATURES)
        )
    )
    is_current_season = F.col("year") == max(seasons)
    try:
        forest = PointsForest.fit(
            examples_df.filter(~is_current_season), PRE_ROUND_FEATURES, settings
        )
    except NoTrainingRowsError:
        return create_literal_df(
            spark,
            [],
            "row_id bigint, pontos_num double, baseline double, prediction double",
        )
    baseline = F.lit(forest.summary.mean_label).alias("baseline")
    return forest.predict(examples_df.filter(is_current_season)).select(
        *get_row_key(examples_df), LABEL, baseline, "prediction"
    )


def forecast_with_form(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Sequence[int] = TRAINING_SEASONS,
    settings: ForestSettings = FORECAST_SETTINGS,
) -> DataFrame:
    """Measure whether an athlete's form improves next-round forecasts over price alone.

    One forest per feature set (price, form, both) is trained on earlier seasons and evaluated on the
    current one. All use the same rows: those where the athlete has an earlier appearance in the same season.
    """
    feature_sets = {
        "price": PRE_ROUND_FEATURES,
        "form": FORM_FEATURES,
        "both": (*PRE_ROUND_FEATURES, *FORM_FEATURES),
    }
    examples_df = add_form_features(
        read_appearances(spark, data_dir, seasons),
        filter_seasons(read_panel(spark, data_dir), seasons),
    )
    examples_df = stage(
        examples_df.filter(has_label_and_features(feature_sets["both"]))
    )
    is_current_season = F.col("year") == max(seasons)
    vocabulary = Vocabulary.of(learn_categories(examples_df.filter(~is_current_season)))

    def evaluate_feature_set(name: str) -> dict:
        forest = PointsForest.fit(
            examples_df.filter(~is_current_season),
            feature_sets[name],
            settings,
            vocabulary,
        )
        return {
            "features": name,
            **asdict(
                evaluation.score_forest(forest, examples_df.filter(is_current_season))
            ),
        }

    score_rows = map_concurrently(spark, evaluate_feature_set, list(feature_sets))
    return create_literal_df(
        spark, score_rows, "features string, n_fit bigint, n_scored bigint, r2 double"
    )


def category_point_effects(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Sequence[int] = TRAINING_SEASONS,
    penalty: float = effects.RIDGE_PENALTY,
) -> DataFrame:
    """Estimate separate player, club and position effects on points with a single additive model."""
    return effects.fit_additive_effects(
        read_appearances(spark, data_dir, seasons), penalty
    )
