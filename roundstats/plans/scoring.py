"""Batch inference jobs that apply a model to unseen rows. The scored rows are never used for training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundstats.functions.names import normalize_nickname
from roundstats.ml.forest import (
    FORECAST_SETTINGS,
    PRE_ROUND_FEATURES,
    ForestSettings,
    PointsForest,
)
from roundstats.ml.model import PointsModel, score_round
from roundstats.ml.splitting import assign_split
from roundstats.operators.market import with_position_label
from roundstats.plans.inputs import (
    ensure_model,
    load_appearances,
    load_round,
    read_appearances,
    build_round_selection,
)
from roundstats.schema import CURRENT_ROUND, TRAINING_SEASONS
from roundstats.sources.file_tree import Selection
from roundstats.sources.market import get_current_market, read_payloads
from roundstats.sources.stored import store
from roundstats.sources.tables import read_table
from roundstats.workspace import resolve_output_folder, stage


def score_current_round(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    seasons: Sequence[int] = TRAINING_SEASONS,
    transliterate: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Score the current round with the saved points model and write `predictions`, including unseen players and clubs.

    `model` is the path to a saved model. If omitted, the first run fits one on the panel's `seasons`,
    applying `transliterate`, and saves it next to the predictions. The round is assigned to the latest
    of `seasons`, and its nicknames are normalized the same way as the model's training data.
    """
    output_dir = resolve_output_folder(spark, output)
    model = model or ensure_model(
        spark, data_dir, seasons, f"{output_dir}/model", transliterate
    )
    predictions = score_round(
        read_table(spark, data_dir, "current_round"), model, max(seasons)
    )
    return store(predictions, f"{output_dir}/predictions")


def score_round_files(
    spark: SparkSession,
    root: str,
    *,
    model: str | None = None,
    seasons: Sequence[int] = TRAINING_SEASONS,
    round_no: int = CURRENT_ROUND,
    files: Sequence[str] | None = None,
    transliterate: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Score a round directly from its CSV files with the saved points model and write `predictions`.

    The round is assigned to the latest of `seasons`; `files` optionally lists its paths relative to `root`.
    If `model` is given, only the round's files are read. Otherwise the first run trains a model on all
    other round files, applying `transliterate`, and saves it next to the predictions.
    """
    output_dir = resolve_output_folder(spark, output)
    season = max(seasons)
    selection = build_round_selection(season, round_no, files)
    model_path = model or f"{output_dir}/model"
    round_df = load_round(spark, root, selection, season, output_dir)
    if not (model or PointsModel.is_saved(spark, model_path)):
        training_df = load_appearances(
            spark,
            root,
            Selection.of_rounds(seasons).without(selection),
            output_dir,
            transliterate,
        )
        PointsModel.fit(assign_split(training_df), transliterate=transliterate).save(
            model_path
        )
    return store(score_round(round_df, model_path, season), f"{output_dir}/predictions")


def score_market(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Sequence[int] = TRAINING_SEASONS,
    settings: ForestSettings = FORECAST_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Write `forecasts` of next-round points for every athlete on the market, using only pre-round features.

    Each forecast is for the round after the athlete's latest record and uses the current price as the opening price.
    """
    forest = PointsForest.fit(
        stage(read_appearances(spark, data_dir, seasons)), PRE_ROUND_FEATURES, settings
    )
    required_columns = ["apelido", "clube_id", "posicao_id", "rodada_id", "preco_num"]
    current_market = get_current_market(
        read_payloads(spark, data_dir), required_columns
    )
    next_round_df = with_position_label(current_market).withColumns(
        {
            "apelido": normalize_nickname(F.col("apelido")),
            "rodada_id": F.try_add("rodada_id", F.lit(1)),
            "preco_inicial": F.col("preco_num"),
        }
    )
    forecasts = forest.predict(next_round_df).withColumnRenamed(
        "rodada_id", "next_round"
    )
    forecasts = forecasts.select(
        "atleta_id",
        "apelido",
        "posicao_id",
        "next_round",
        "preco_inicial",
        "prediction",
    )
    return store(forecasts, f"{resolve_output_folder(spark, output)}/forecasts")
