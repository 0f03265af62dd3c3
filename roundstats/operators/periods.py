"""Price history as validity periods (SCD Type 2)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roundstats.operators.ordering import range_partition_rows
from roundstats.sources.market import RECORD_VERSION_COLUMNS

PERIOD_COLUMNS = (
    "atleta_id",
    "period_no",
    "preco_num",
    "valid_from",
    "valid_to",
    "n_records",
)


def price_periods(
    quotes_df: DataFrame, active_periods_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per maximal run of consecutive records with the same athlete and price.

    `active_periods_df`, from `get_active_periods`, summarises the history before `quotes_df`.

    A window per athlete would cause skew by sending all quotes of an athlete to one task. Instead,
    the records are range-partitioned evenly and runs are found within each partition. A summary
    with one row per athlete and partition is then used to merge runs across partition boundaries.
    """
    quotes_df = quotes_df.withColumns(
        {"earlier_periods": F.lit(0), "further_records": F.lit(0)}
    )
    if active_periods_df is not None:
        quotes_df = quotes_df.unionByName(active_periods_df, allowMissingColumns=True)
    partition_keys = ["atleta_id", "_slice"]
    runs_df = _compute_partition_runs(
        range_partition_rows(quotes_df, ["atleta_id", *RECORD_VERSION_COLUMNS])
    )
    summaries_df = runs_df.groupBy(*partition_keys).agg(
        F.max("run_no").alias("n_runs"),
        F.min_by("preco_num", "run_no").alias("first_price"),
        F.max_by("preco_num", "run_no").alias("last_price"),
        F.min("valid_from").alias("begins"),
        F.max("earlier_periods").alias("earlier_periods"),
    )
    athlete_window = Window.partitionBy("atleta_id").orderBy("_slice")
    continues_run = (
        F.lag("last_price")
        .over(athlete_window)
        .eqNullSafe(F.col("first_price"))
        .cast("int")
    )
    ends_at_boundary = F.lead("first_price").over(athlete_window) != F.col("last_price")
    boundaries_df = summaries_df.withColumn(
        "new_runs", F.col("earlier_periods") + F.col("n_runs") - continues_run
    ).select(
        *partition_keys,
        (F.sum("new_runs").over(athlete_window) - F.col("n_runs")).alias("runs_before"),
        F.when(ends_at_boundary, F.lead("begins").over(athlete_window)).alias(
            "border_time"
        ),
    )
    period_no = (F.col("runs_before") + F.col("run_no")).cast("int").alias("period_no")
    runs_by_period = runs_df.join(boundaries_df, partition_keys).groupBy(
        "atleta_id", period_no
    )
    return runs_by_period.agg(
        F.min("preco_num").alias("preco_num"),
        F.min("valid_from").alias("valid_from"),
        F.max(F.coalesce("valid_to", "border_time")).alias("valid_to"),
        F.sum("n_records").alias("n_records"),
    )


def get_active_periods(
    periods_df: DataFrame, quotes_df: DataFrame, cutoff: Column
) -> DataFrame:
    """Return each athlete's period active at `cutoff`, as a single quote that summarises all earlier ones.

    `periods_df` holds the periods that had not ended before the cutoff, and `quotes_df` their source
    quotes from the cutoff onwards. Subtracting the counts gives the active period's record count at the cutoff.
    """
    period_before_cutoff = F.when(
        F.col("valid_from") < cutoff, F.struct("period_no", "valid_from", "preco_num")
    )
    counts_df = periods_df.select(
        "atleta_id", period_before_cutoff.alias("period"), "n_records"
    )
    counts_df = counts_df.unionByName(
        quotes_df.select("atleta_id", F.lit(-1).alias("n_records")),
        allowMissingColumns=True,
    )
    athletes_df = counts_df.groupBy("atleta_id").agg(
        F.max("period").alias("period"), F.sum("n_records").alias("n_records")
    )
    return athletes_df.filter(F.col("period").isNotNull()).select(
        "atleta_id",
        F.col("period.valid_from").alias("fetched_at"),
        "period.preco_num",
        (F.col("period.period_no") - 1).alias("earlier_periods"),
        (F.col("n_records") - 1).alias("further_records"),
    )


def _compute_partition_runs(partitioned_df: DataFrame) -> DataFrame:
    """Find the constant-price runs per athlete and partition. `valid_to` is null for the last run of each."""
    partition_window = Window.partitionBy("atleta_id", "_slice")
    ordered_window = partition_window.orderBy("_place")
    flagged_df = partitioned_df.withColumns(
        {
            "same_price": F.lag("preco_num")
            .over(ordered_window)
            .eqNullSafe(F.col("preco_num")),
            "end": F.max("_place").over(partition_window) + 1,
        }
    )
    run_end = F.coalesce(F.lead("_place").over(ordered_window), "end")
    return flagged_df.filter(~F.col("same_price")).select(
        "atleta_id",
        "_slice",
        F.row_number().over(ordered_window).alias("run_no"),
        "preco_num",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(ordered_window).alias("valid_to"),
        (run_end - F.col("_place") + F.col("further_records")).alias("n_records"),
        "earlier_periods",
    )
