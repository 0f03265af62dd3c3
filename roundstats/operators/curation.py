"""Curation: filter the raw panel down to the appearances that reports and models are built on.

A row is an appearance if

1. its club occurs in the current season,
2. its nickname, exactly as published, occurs in the current season,
3. the athlete played, and
4. the player's `media_num` over all such rows does not sum to exactly zero.

Unplayed rows also make a club or nickname current, and key matching is null-safe. A player is identified
by normalised nickname and athlete id, and rule 4 does not apply if either is null.

Rules 2 and 4 are evaluated once per player, on aggregates, and nicknames are normalised once per
spelling. Reports that need only sums get them from `Curation.totals` and avoid a row-level join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roundstats.functions.names import normalize_nickname
from roundstats.functions.values import to_exact_decimal
from roundstats.operators.joins import Lookup, join_lookup
from roundstats.operators.panel import filter_seasons, get_played_rows
from roundstats.operators.transliteration import with_ascii_form
from roundstats.schema import (
    CURATED_COLUMNS,
    CURRENT_SEASON,
    FEED_COLUMNS,
    require_columns,
    get_row_key,
)
from roundstats.workspace import StagingFunction, materialize

PLAYER_KEY = ("apelido", "atleta_id")
REJECT_REASONS = (
    "club_not_current",
    "player_not_current",
    "not_played",
    "flag_missing",
    "zero_mean",
)
MEASURES = (
    "rodada_id",
    "variacao_num",
    "media_num",
    "pontos_num",
    "preco_inicial",
    "benefit_ratio",
)


@dataclass(frozen=True)
class CurrentKeys:
    """Lookups of the current season's clubs and published nicknames."""

    clubs: Lookup
    nicknames: Lookup

    @classmethod
    def of(cls, current_df: DataFrame, transliterate: bool = False) -> "CurrentKeys":
        key_type = F.when(F.grouping("apelido") == 0, "apelido").otherwise("clube_id")
        keys = current_df.groupingSets(
            [["apelido"], ["clube_id"]], "apelido", "clube_id"
        ).agg(key_type.alias("kind"))
        keys = keys.withColumn("normalized", normalize_nickname(F.col("apelido")))
        if transliterate:
            keys = with_ascii_form(materialize(keys), "normalized", "normalized")
        lookups = Lookup.by_kind(keys, "kind", ["apelido", "clube_id"])
        return cls(
            lookups["clube_id"].select("clube_id"),
            lookups["apelido"].select("apelido", "normalized"),
        )

    def at_current_club(self, df: DataFrame) -> DataFrame:
        return join_lookup(df, self.clubs, ["clube_id"], "left_semi")

    def screen_players(self, totals: DataFrame) -> DataFrame:
        """Apply the nickname rule to totals per published nickname and athlete, and add the `zero_mean` flag.

        `totals` must contain `media_sum`, the decimal sum of `media_num`. In the result, `apelido` is
        normalised and `spelling` is as published. Each window partition holds only one athlete's totals
        for the spellings of one nickname, so it stays small regardless of the input row count.
        """
        normalized_df = join_lookup(totals, self.nicknames, ["apelido"])
        normalized_df = normalized_df.withColumnRenamed(
            "apelido", "spelling"
        ).withColumnRenamed("normalized", "apelido")
        player_total = F.try_sum("media_sum").over(Window.partitionBy(*PLAYER_KEY))
        return normalized_df.withColumn("zero_mean", is_zero_mean(player_total)).drop(
            "media_sum"
        )


class Curation:
    """Applies the curation rules to a panel and exposes its appearances, totals and rejected rows.

    With `transliterate`, normalisation also converts other scripts to ASCII, so that they merge with Latin spellings.
    """

    def __init__(
        self,
        panel: DataFrame,
        seasons: Sequence[int] | None = None,
        current_season: int = CURRENT_SEASON,
        transliterate: bool = False,
    ):
        require_columns(panel.columns, ["year", *FEED_COLUMNS], "the panel")
        self._panel = panel if seasons is None else filter_seasons(panel, seasons)
        self._current = CurrentKeys.of(
            filter_seasons(self._panel, [current_season]), transliterate
        )
        self._played = get_played_rows(self._panel)
        self._candidates = self._current.at_current_club(self._played)
        self.line_order = _row_order_key(panel)

    def players(self, *group_cols: Column | str, **measures: Column) -> DataFrame:
        """Aggregate by spelling, athlete and `group_cols`, flagging rule 4 as `zero_mean` without filtering on it.

        A player's totals are shuffled to one task, so `group_cols` must have low cardinality, like position or round.
        """
        agg_exprs = [expr.alias(name) for name, expr in measures.items()]
        totals = self._candidates.groupBy(*PLAYER_KEY, *group_cols).agg(
            media_sum().alias("media_sum"), *agg_exprs
        )
        return self._current.screen_players(totals)

    def totals(self, *group_cols: Column | str, **measures: Column) -> DataFrame:
        """Pre-aggregate the appearances by spelling, athlete and `group_cols`, for callers to roll up further."""
        return (
            self.players(*group_cols, **measures)
            .filter(~F.col("zero_mean"))
            .drop("zero_mean")
        )

    def appearances(self, players: DataFrame | None = None) -> DataFrame:
        """Return one row per appearance, with its row key, `year` and the curated columns.

        If given, `players` is a subset of `totals()` that filters the result and adds its non-key columns to it.
        """
        players = self.totals() if players is None else players
        extra_cols = [
            name for name in players.columns if name not in ("spelling", *PLAYER_KEY)
        ]
        candidates_df, played_df = (
            df.withColumnRenamed("apelido", "spelling")
            for df in (self._candidates, self._played)
        )
        valid_df = join_lookup(
            candidates_df,
            Lookup.of(players),
            ["spelling", "atleta_id"],
            skewed_like=played_df,
        )
        return valid_df.select(
            *get_row_key(valid_df), "year", *CURATED_COLUMNS, *extra_cols
        )

    def staged_appearances(self, stage: StagingFunction) -> DataFrame:
        """Return the rows of `appearances()` from a single scan of the seasons, for callers that read them repeatedly.

        `stage` persists the rows that pass rules 1 to 3, and rule 4 is evaluated on the staged data.
        """
        joined_df = join_lookup(
            self._candidates,
            self._current.nicknames,
            ["apelido"],
            skewed_like=self._played,
        )
        staged_df = stage(
            joined_df.select(
                *get_row_key(joined_df), "year", *CURATED_COLUMNS, "normalized"
            )
        )
        players = self._current.screen_players(
            staged_df.groupBy(*PLAYER_KEY).agg(media_sum().alias("media_sum"))
        )
        excluded = players.filter("zero_mean").select(
            F.col("spelling").alias("apelido"), "atleta_id"
        )
        valid_df = join_lookup(staged_df, Lookup.of(excluded), PLAYER_KEY, "left_anti")
        return valid_df.withColumn("apelido", F.col("normalized")).drop("normalized")

    def verdicts(self) -> DataFrame:
        """Return every panel row with `reason`: the first rule that rejects it, or null if it passes all rules."""
        matched = F.lit(True)
        excluded = (
            self.players()
            .filter("zero_mean")
            .select(F.col("spelling").alias("apelido"), "atleta_id")
        )
        df = self._panel
        for lookup, join_keys, flag_col in (
            (self._current.clubs, ["clube_id"], "_club"),
            (self._current.nicknames, ["apelido"], "_nickname"),
            (Lookup.of(excluded), PLAYER_KEY, "_excluded"),
        ):
            df = join_lookup(
                df,
                lookup.select(*join_keys, matched.alias(flag_col)),
                join_keys,
                "left",
                self._panel,
            )
        reject_conditions = {
            "club_not_current": F.col("_club").isNull(),
            "player_not_current": F.col("_nickname").isNull(),
            "not_played": ~F.col("entrou_em_campo"),
            "flag_missing": F.col("entrou_em_campo").isNull(),
            "zero_mean": F.col("_excluded"),
        }
        reason = F.coalesce(
            *(F.when(reject_conditions[name], name) for name in REJECT_REASONS)
        )
        return df.withColumn("reason", reason).drop("_club", "_nickname", "_excluded")


class CuratedAppearances:
    """Wraps already curated appearances in the part of the `Curation` interface that reports use."""

    def __init__(self, appearances: DataFrame, transliterate: bool = False):
        self._rows = (
            with_ascii_form(appearances, "apelido", "apelido")
            if transliterate
            else appearances
        )
        self.line_order = _row_order_key(appearances)

    def totals(self, *group_cols: Column | str, **measures: Column) -> DataFrame:
        return self._rows.groupBy(*PLAYER_KEY, *group_cols).agg(
            *(expr.alias(name) for name, expr in measures.items())
        )

    def appearances(self, players: DataFrame | None = None) -> DataFrame:
        return (
            self._rows
            if players is None
            else join_lookup(self._rows, Lookup.of(players), PLAYER_KEY)
        )


def curate(
    panel: DataFrame,
    seasons: Sequence[int] | None = None,
    current_season: int = CURRENT_SEASON,
    transliterate: bool = False,
    stage: StagingFunction | None = None,
) -> DataFrame:
    """Return the appearances in a panel. With `stage`, they can be read repeatedly without rescanning the panel."""
    curation = Curation(panel, seasons, current_season, transliterate)
    return (
        curation.appearances() if stage is None else curation.staged_appearances(stage)
    )


def compute_curation_funnel(curation: Curation) -> DataFrame:
    """Count the dropped and remaining rows per season and rule, applying the rules in order."""
    drop_counts = [F.count_if(F.col("reason") == reason) for reason in REJECT_REASONS]
    steps = (
        F.struct(
            F.lit(step).alias("step"),
            F.lit(reason).alias("reason"),
            drop_counts[step - 1].alias("n_dropped"),
            (F.count("*") - sum(drop_counts[:step])).alias("n_left"),
        )
        for step, reason in enumerate(REJECT_REASONS, 1)
    )
    by_season = (
        curation.verdicts()
        .groupBy("year")
        .agg(F.array(*steps).alias("steps"), F.count("*").alias("n_lines"))
    )
    funnel_df = by_season.select("year", F.inline("steps"), "n_lines")
    return funnel_df.withColumn("share_left", F.col("n_left") / F.col("n_lines")).drop(
        "n_lines"
    )


def compute_player_means(curation: Curation) -> DataFrame:
    """Compute the row count, the mean of each measure and `zero_mean` for each player with a non-null key."""
    sums = {f"{name}_sum": F.sum(F.col(name).cast("double")) for name in MEASURES}
    counts = {f"{name}_count": F.count(name) for name in MEASURES}
    players = curation.players(lines=F.count("*"), **sums, **counts).dropna(
        subset=list(PLAYER_KEY)
    )
    means = (
        F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(f"mean_{name}")
        for name in MEASURES
    )
    return players.groupBy(*PLAYER_KEY).agg(
        F.sum("lines").alias("n_rows"), *means, F.max("zero_mean").alias("zero_mean")
    )


def prepare_lines(df: DataFrame, transliterate: bool = False) -> DataFrame:
    """Apply only the row-level rules: keep played rows and normalise their nicknames."""
    require_columns(df.columns, ["year", *FEED_COLUMNS], "the round")
    normalized_df = get_played_rows(df).withColumn(
        "apelido", normalize_nickname(F.col("apelido"))
    )
    if transliterate:
        normalized_df = with_ascii_form(normalized_df, "apelido", "apelido")
    return normalized_df.select(*get_row_key(normalized_df), "year", *CURATED_COLUMNS)


def curate_round(round_df: DataFrame, transliterate: bool = False) -> DataFrame:
    """Curate rows that all belong to the current season, so the club and nickname checks can be skipped."""
    prepared_df = prepare_lines(round_df, transliterate)
    sums = prepared_df.groupBy(*PLAYER_KEY).agg(media_sum().alias("media_sum"))
    excluded = Lookup.of(
        sums.filter(is_zero_mean(F.col("media_sum"))).select(*PLAYER_KEY)
    )
    return join_lookup(prepared_df, excluded, PLAYER_KEY, "left_anti")


def media_sum() -> Column:
    """Sum `media_num` as decimals, so that 0.1, 0.2 and -0.3 cancel exactly in any order."""
    return F.try_sum(to_exact_decimal(F.col("media_num")))


def is_zero_mean(total: Column) -> Column:
    """Check whether rule 4 rejects a player: `total` (their `media_sum`) is zero and the player key has no nulls."""
    return (
        total.eqNullSafe(0)
        & F.col("apelido").isNotNull()
        & F.col("atleta_id").isNotNull()
    )


def _row_order_key(df: DataFrame) -> Column:
    """Return a chronological sort key: the `row_id` assigned at ingestion if present, else season, round and row key."""
    return (
        F.col("row_id")
        if "row_id" in df.columns
        else F.struct("year", "rodada_id", *get_row_key(df))
    )
