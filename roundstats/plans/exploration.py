"""End-to-end exploratory analysis jobs, from round files to report tables."""

import functools
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundstats.concurrency import map_concurrently
from roundstats.operators import describe, ranking, regression
from roundstats.operators.charts import build_appearance_charts
from roundstats.plans.inputs import load_appearances, read_appearances
from roundstats.schema import CURATED_COLUMNS, REPORT_SEASONS
from roundstats.sources.file_tree import Selection
from roundstats.sources.stored import store
from roundstats.workspace import resolve_output_folder


class Report(NamedTuple):
    """A report definition: its table name, builder, key columns (`subject`) and the measures to summarise."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    subject: tuple[str, ...]
    measures: tuple[str, ...]


REPORTS = (
    Report(
        "price_average_fit",
        regression.price_average_report,
        ("scope",),
        ("n", "slope", "intercept"),
    ),
    Report(
        "position_fits",
        regression.position_report,
        ("posicao_id", "y_column", "x_column"),
        ("n", "slope", "intercept"),
    ),
    Report(
        "correlation_matrix",
        describe.pairwise_correlations,
        ("col_a", "col_b"),
        ("corr",),
    ),
    Report(
        "profile_columns",
        functools.partial(describe.profile, columns=CURATED_COLUMNS),
        ("column_name",),
        ("non_null",),
    ),
    Report(
        "value_ranking",
        ranking.rank_appearances,
        ("apelido",),
        ("rank", "benefit_ratio", "pontos_num"),
    ),
)


def explore_seasons(
    spark: SparkSession,
    root: str,
    *,
    seasons: Sequence[int] = REPORT_SEASONS,
    transliterate: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Load and curate the round files under `root`, and write the regression, correlation, profile and ranking reports.

    The last season is treated as the current one. The appearances are written once, and each report is
    built from them and written to its own table. Return the measures of all reports in long format.
    """
    output_dir = resolve_output_folder(spark, output)
    appearances_df = load_appearances(
        spark, root, Selection.of_rounds(seasons), output_dir, transliterate
    )

    def write_report(report: Report) -> DataFrame:
        return _unpivot_measures(
            report, store(report.build(appearances_df), f"{output_dir}/{report.name}")
        )

    return functools.reduce(
        DataFrame.union, map_concurrently(spark, write_report, REPORTS)
    )


def chart_loaded_seasons(
    spark: SparkSession,
    root: str,
    *,
    seasons: Sequence[int] = REPORT_SEASONS,
    load: bool = True,
    transliterate: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Load and curate round files, and write the chart data: confidence bands, scatter grids and the value ranking.

    If `load` is False, no round files are read and `root` must contain an `appearances` table from an earlier job.
    """
    output_dir = resolve_output_folder(spark, output)
    if load:
        appearances_df = load_appearances(
            spark, root, Selection.of_rounds(seasons), output_dir, transliterate
        )
    else:
        appearances_df = read_appearances(spark, root, seasons, transliterate)
    return build_appearance_charts(appearances_df, output_dir)


def _unpivot_measures(report: Report, table: DataFrame) -> DataFrame:
    wide_df = table.select(
        F.lit(report.name).alias("report"),
        F.concat_ws("/", *report.subject).alias("subject"),
        *(F.col(measure).cast("double") for measure in report.measures),
    )
    return wide_df.unpivot(
        ["report", "subject"], list(report.measures), "measure", "value"
    )
