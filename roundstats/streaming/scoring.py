"""Streaming inference on new rows in the `current_round` table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roundstats.ml.encoding import LABEL
from roundstats.ml.model import PointsModel
from roundstats.operators.curation import prepare_lines
from roundstats.operators.panel import standardize_current_round
from roundstats.plans.inputs import ensure_model
from roundstats.schema import TRAINING_SEASONS
from roundstats.sources.merging import append_batch
from roundstats.sources.stored import VersionedTable
from roundstats.streaming.running import TriggerConfig
from roundstats.workspace import resolve_output_folder


def stream_score_round(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    seasons: Sequence[int] = TRAINING_SEASONS,
    pace: TriggerConfig = TriggerConfig(),
    output: str | None = None,
) -> DataFrame:
    """Score incoming current-round rows of players who played with the saved model, appending to `line_predictions`.

    See `score_current_round` for `model` and `seasons`. Rows are preprocessed independently, so the
    zero-sum rule, which needs all of a player's rows, is not applied.
    """
    output_dir = resolve_output_folder(spark, output)
    points_model = PointsModel.load(
        spark, model or ensure_model(spark, data_dir, seasons, f"{output_dir}/model")
    )
    predictions_table = VersionedTable(spark, f"{output_dir}/line_predictions")

    def score_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        prepared_df = prepare_lines(
            standardize_current_round(batch_df, max(seasons)),
            points_model.transliterate,
        )
        predictions_df = points_model.forest.predict(prepared_df).select(
            "row_id", "apelido", "atleta_id", LABEL, "prediction"
        )
        append_batch(predictions_table, predictions_df, batch_id)

    return pace.run(
        pace.read(spark, data_dir, "current_round"), score_batch, predictions_table
    )
