import pytest

from roundstats.llm import reports, reports_sql
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "report", ["backoff_scores", "benchmark_overlap", "near_copies"]
)
def test_report_matches_reference_sql(spark, small_data, report):
    expected = run_sql(getattr(reports_sql, f"{report.upper()}_SQL"), small_data)
    assert_same_rows(
        getattr(reports, report)(spark, small_data), expected, tolerance=1e-6
    )
