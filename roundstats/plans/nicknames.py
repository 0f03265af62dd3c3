"""Jobs that analyze nicknames, which are the only link between a player's seasons but are not a unique key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundstats.operators import identity
from roundstats.operators.transliteration import with_ascii_form
from roundstats.schema import CURRENT_SEASON
from roundstats.sources.tables import read_panel
from roundstats.workspace import materialize


def normalize_nicknames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each published nickname spelling to its normalized form: lowercase, no accents, underscores for spaces."""
    return identity.count_nickname_spellings(read_panel(spark, data_dir))


def transliterate_nicknames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transliterate each published nickname to ASCII, so non-Latin scripts are grouped and encoded like Latin."""
    spellings = materialize(
        identity.count_nickname_spellings(read_panel(spark, data_dir))
    )
    transliterated_df = with_ascii_form(spellings, "normalized", "transliterated")
    is_changed = (F.col("transliterated") != F.col("normalized")).alias("changed")
    return transliterated_df.select(
        "apelido", "normalized", "transliterated", is_changed, "n_rows"
    )


def namesake_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find normalized nicknames shared by multiple athletes, which the ranking and the model treat as one player."""
    return identity.find_nickname_collisions(read_panel(spark, data_dir))


def history_lost_to_spelling(
    spark: SparkSession, data_dir: str, *, current_season: int = CURRENT_SEASON
) -> DataFrame:
    """Find current athletes whose earlier appearances are dropped in curation due to a nickname spelling change."""
    return identity.find_respelled_appearances(
        read_panel(spark, data_dir), current_season
    )


def player_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of athlete IDs linked by shared or changed nicknames, to expose mixed or split histories."""
    return identity.build_identity_groups(read_panel(spark, data_dir))
