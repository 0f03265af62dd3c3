"""Entity resolution for nicknames and athlete ids, to find players that curation and rankings conflate or drop.

Each operator first aggregates the panel to one row per spelling, or per spelling and athlete,
before normalising text and joining.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundstats.functions.names import normalize_nickname
from roundstats.operators.components import connected_components
from roundstats.operators.joins import Lookup, join_lookup
from roundstats.operators.ordering import get_latest_per_key
from roundstats.operators.panel import ROW_VERSION_COLUMNS
from roundstats.schema import CURRENT_SEASON
from roundstats.workspace import materialize


def count_nickname_spellings(panel_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows per raw nickname and `group_cols`, and add the nickname's `normalized` form."""
    counts_df = (
        panel_df.filter(F.col("apelido").isNotNull())
        .groupBy("apelido", *group_cols)
        .agg(F.count("*").alias("n_rows"))
    )
    return counts_df.select(
        "apelido",
        *group_cols,
        normalize_nickname(F.col("apelido")).alias("normalized"),
        "n_rows"
    )


def find_nickname_collisions(panel_df: DataFrame) -> DataFrame:
    """Return the normalised nicknames shared by multiple athletes, each with its most frequent athlete."""
    spellings_df = count_nickname_spellings(
        panel_df.filter(F.col("atleta_id").isNotNull()), "atleta_id"
    )
    # Each aggregated row represents either one athlete or one spelling of a nickname.
    grouping_sets = [["normalized", "atleta_id"], ["normalized", "apelido"]]
    subtotals_df = spellings_df.groupingSets(
        grouping_sets, "normalized", "atleta_id", "apelido"
    ).agg(F.sum("n_rows").alias("lines"))
    is_athlete = F.col("atleta_id").isNotNull()
    nicknames_df = subtotals_df.groupBy("normalized").agg(
        F.count("atleta_id").alias("n_athletes"),
        F.count("apelido").alias("n_spellings"),
        F.sum(F.when(is_athlete, F.col("lines"))).alias("n_rows"),
        F.min(
            F.when(is_athlete, F.struct(-F.col("lines"), "atleta_id", "lines"))
        ).alias("main"),
    )
    return nicknames_df.filter(F.col("n_athletes") > 1).select(
        F.col("normalized").alias("apelido"),
        "n_athletes",
        "n_spellings",
        "n_rows",
        F.col("main.atleta_id").alias("main_atleta_id"),
        (F.col("main.lines") / F.col("n_rows")).alias("main_share"),
    )


def find_respelled_appearances(
    panel_df: DataFrame, current_season: int = CURRENT_SEASON
) -> DataFrame:
    """Count current athletes' past appearances under nickname spellings not used in the current season."""
    named_df = panel_df.filter(F.col("apelido").isNotNull())
    identified_df = named_df.filter(F.col("atleta_id").isNotNull())
    is_current_season = F.col("year") == current_season
    past_spellings_df = count_nickname_spellings(
        identified_df.filter(
            (F.col("year") < current_season) & F.col("entrou_em_campo")
        ),
        "atleta_id",
    )
    current_spellings = Lookup.of(
        named_df.filter(is_current_season).select("apelido").distinct()
    )
    unmatched_df = join_lookup(
        past_spellings_df, current_spellings, ["apelido"], "left_anti"
    )
    current_df = identified_df.filter(is_current_season).select(
        "atleta_id", *ROW_VERSION_COLUMNS, F.col("apelido").alias("current_apelido")
    )
    latest_nicknames = Lookup.of(
        get_latest_per_key(current_df, ["atleta_id"], ROW_VERSION_COLUMNS).drop(
            *ROW_VERSION_COLUMNS
        )
    )
    return join_lookup(unmatched_df, latest_nicknames, ["atleta_id"]).select(
        "atleta_id",
        F.col("apelido").alias("old_apelido"),
        "current_apelido",
        "n_rows",
        (F.col("normalized") == normalize_nickname(F.col("current_apelido"))).alias(
            "same_normalized"
        ),
    )


def build_identity_groups(panel_df: DataFrame) -> DataFrame:
    """Group athlete ids into connected components, linked by shared normalised nicknames.

    Each athlete is linked to the nickname's smallest athlete id (its `owner`) rather than to every
    other athlete with that nickname, so the number of edges is linear instead of quadratic.
    """
    pairs_df = (
        panel_df.filter(F.col("atleta_id").isNotNull())
        .select("atleta_id", "apelido")
        .distinct()
    )
    pairs_df = materialize(
        pairs_df.withColumn("apelido", normalize_nickname(F.col("apelido")))
    )
    named_df = pairs_df.filter(F.col("apelido") != "")
    nickname_owners = Lookup.of(
        named_df.groupBy("apelido").agg(F.min("atleta_id").alias("owner"))
    )
    components_df = connected_components(
        join_lookup(named_df, nickname_owners, ["apelido"]).select("atleta_id", "owner")
    )

    # Union three row types: each athlete as its own group, component assignments, and one row per owned nickname.
    memberships_df = (
        pairs_df.select(
            "atleta_id", F.col("atleta_id").alias("group_id"), F.lit(0).alias("owned")
        )
        .union(components_df.select("node", "component", F.lit(0)))
        .union(nickname_owners.rows.select("owner", "owner", F.lit(1)))
    )
    athletes_df = memberships_df.groupBy("atleta_id").agg(
        F.min("group_id").alias("group_id"), F.sum("owned").alias("owned")
    )
    athletes_df = materialize(athletes_df)
    group_sizes_df = athletes_df.groupBy("group_id").agg(
        F.count("*").alias("n_athletes"), F.sum("owned").alias("n_nicknames")
    )
    return join_lookup(
        athletes_df.drop("owned"), Lookup.of(group_sizes_df), ["group_id"]
    )
