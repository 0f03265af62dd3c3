"""Jobs that curate the panel and report on the rows that curation keeps and rejects.

The rules are described in `roundstats.operators.curation`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundstats.operators import describe, panel_checks, ranking
from roundstats.operators.curation import (
    Curation,
    curate,
    compute_curation_funnel,
    compute_player_means,
)
from roundstats.plans.inputs import (
    read_appearances,
    read_curated,
    read_curation,
    read_raw_rows,
)
from roundstats.schema import (
    CURATED_COLUMNS,
    CURRENT_SEASON,
    REGULAR_APPEARANCE_THRESHOLD,
    REPORT_SEASONS,
    TRAINING_SEASONS,
    get_row_key,
)
from roundstats.sources.curated_table import CuratedTable
from roundstats.sources.stored import store
from roundstats.sources.tables import read_panel
from roundstats.workspace import resolve_output_folder, staging

# Before the season starts, a few rounds into it, and no cutoff (all data).
REFRESH_CUTOFFS = ("2024-04-13 00:00:00", "2024-05-01 00:00:00", None)


def curate_appearances(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Sequence[int] = TRAINING_SEASONS,
    current_season: int = CURRENT_SEASON,
    transliterate: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Write the appearances of current players at current clubs, with opening price and points per unit of price.

    If `transliterate` is set, nicknames in non-Latin scripts are also converted to ASCII.
    """
    appearances_df = Curation(
        read_raw_rows(spark, data_dir), seasons, current_season, transliterate
    ).appearances()
    return store(
        appearances_df, f"{resolve_output_folder(spark, output)}/appearances", ["year"]
    )


def refresh_curated_table(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Sequence[int] = TRAINING_SEASONS,
    cutoffs: Sequence[str | None] = REFRESH_CUTOFFS,
    output: str | None = None,
) -> DataFrame:
    """Refresh the `appearances` table and log the rows each run adds or removes in `appearance_changes`.

    Run n processes the rows published before the n-th cutoff (a UTC timestamp, or None for all rows).
    Logged runs are skipped; once all are logged, each call performs one more run at the last cutoff.
    A new row can also change earlier seasons, by making a club or nickname current.
    """
    curated_table = CuratedTable(spark, resolve_output_folder(spark, output))
    panel_df = read_panel(spark, data_dir)
    for cutoff in cutoffs[curated_table.n_runs :] or cutoffs[-1:]:
        published_df = (
            panel_df
            if cutoff is None
            else panel_df.filter(
                F.col("published_at") < F.to_timestamp_ntz(F.lit(cutoff))
            )
        )
        with staging() as stage:
            # The initial load into an empty table is a single pass, so staging would only add a write.
            curated_table.refresh(
                curate(
                    published_df,
                    seasons,
                    max(seasons),
                    stage=None if curated_table.is_empty else stage,
                )
            )
    return curated_table.log.read().select(
        "run_no", "row_id", "change", "year", "apelido", "atleta_id", "benefit_ratio"
    )


def curation_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Sequence[int] = TRAINING_SEASONS,
    current_season: int = CURRENT_SEASON,
    output: str | None = None,
) -> DataFrame:
    """Write every row that curation rejects, with the first rule it fails."""
    evaluated_df = Curation(
        read_raw_rows(spark, data_dir), seasons, current_season
    ).verdicts()
    reasons_df = evaluated_df.select(
        *get_row_key(evaluated_df), "year", "apelido", "atleta_id", "clube_id", "reason"
    )
    return store(
        reasons_df.dropna(subset="reason"),
        f"{resolve_output_folder(spark, output)}/rejected_lines",
    )


def curation_funnel(
    spark: SparkSession, data_dir: str, *, seasons: Sequence[int] = TRAINING_SEASONS
) -> DataFrame:
    """Count the rows dropped per curation rule and season, to detect feed changes that empty a season."""
    return compute_curation_funnel(read_curation(spark, data_dir, seasons))


def current_keys(
    spark: SparkSession, data_dir: str, *, current_season: int = CURRENT_SEASON
) -> DataFrame:
    """List the nicknames and clubs of the current season, with their current and historical row counts."""
    return panel_checks.summarize_current_key_history(
        read_raw_rows(spark, data_dir), current_season
    )


def player_numeric_means(
    spark: SparkSession, data_dir: str, *, seasons: Sequence[int] = TRAINING_SEASONS
) -> DataFrame:
    """Compute each player's mean of every measure, and flag players that curation drops for a zero average."""
    return compute_player_means(read_curation(spark, data_dir, seasons))


def regular_appearances(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Sequence[int] = REPORT_SEASONS,
    threshold: int = REGULAR_APPEARANCE_THRESHOLD,
) -> DataFrame:
    """Return the appearances of regular players, each with its nickname's appearance count."""
    regulars_df = ranking.get_regular_appearances(
        read_curated(spark, data_dir, seasons), threshold
    )
    return regulars_df.select(
        *get_row_key(regulars_df),
        "apelido",
        "atleta_id",
        "pontos_num",
        "benefit_ratio",
        "appearances",
    )


def profile_columns(
    spark: SparkSession, data_dir: str, *, seasons: Sequence[int] = REPORT_SEASONS
) -> DataFrame:
    """Profile the curated table: its row count, and each column's data type and non-null count."""
    return describe.profile(read_appearances(spark, data_dir, seasons), CURATED_COLUMNS)
