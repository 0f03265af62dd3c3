"""Lagged and rolling features for an athlete's form, computed only from earlier rounds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roundstats.ml.encoding import LABEL
from roundstats.operators.panel import ROUND_KEY, latest_lines, get_played_rows

RECENT_GAMES = 3
FORM_FEATURES = (
    "earlier_games",
    "rounds_out",
    "last_points",
    "recent_points",
    "season_points",
)


def compute_form_before_round(
    panel_df: DataFrame, n_recent_games: int = RECENT_GAMES
) -> DataFrame:
    """Return one row per athlete and played round, with its points and features from earlier games that season.

    Rounds are deduplicated to their latest published version, so a duplicate cannot leak a round's
    points into its own features, and each window has one row per round of a season.
    """
    games_df = get_played_rows(
        latest_lines(
            panel_df,
            ["posicao_id", "preco_num", "variacao_num", LABEL, "entrou_em_campo"],
        )
    )
    season_window = Window.partitionBy("year", "atleta_id").orderBy("rodada_id")
    prior_games_window = season_window.rowsBetween(Window.unboundedPreceding, -1)
    return games_df.select(
        *ROUND_KEY,
        "posicao_id",
        LABEL,
        "preco_inicial",
        F.count("*").over(prior_games_window).alias("earlier_games"),
        (F.col("rodada_id") - F.lag("rodada_id").over(season_window) - 1).alias(
            "rounds_out"
        ),
        F.lag(LABEL).over(season_window).alias("last_points"),
        F.avg(LABEL)
        .over(season_window.rowsBetween(-n_recent_games, -1))
        .alias("recent_points"),
        F.avg(LABEL).over(prior_games_window).alias("season_points"),
    )


def add_form_features(appearances_df: DataFrame, panel_df: DataFrame) -> DataFrame:
    """Inner join the form features to appearances on athlete and round. The join key is nearly unique."""
    return appearances_df.join(
        compute_form_before_round(panel_df).select(*ROUND_KEY, *FORM_FEATURES),
        list(ROUND_KEY),
    )
