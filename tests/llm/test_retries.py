"""Test that the corpus jobs are idempotent when tasks fail after their side effects and are retried."""

import contextlib
import uuid
from pathlib import Path
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from roundstats.llm import reports
from tests.support import assert_same_rows, collect_rows


@contextlib.contextmanager
def first_attempts_die(spark, log: Path):
    """Fail the first attempt of each Python task after its side effects. Each failure writes a marker file to `log`."""
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow
    arrow_udf = F.arrow_udf

    def fail_on_first_attempt():
        if TaskContext.get().attemptNumber() == 0:
            (log / f"death-{uuid.uuid4().hex}").touch()
            raise RuntimeError("This failure is made up for the test.")

    def failing_map_in_arrow(df, func, schema):
        def wrapper(batches):
            yield from func(batches)
            fail_on_first_attempt()

        return map_in_arrow(df, wrapper, schema)

    def failing_arrow_udf(func, schema):
        def wrapper(*columns):
            result = func(*columns)
            fail_on_first_attempt()
            return result

        return arrow_udf(wrapper, schema)

    with mock.patch.object(
        dataframe_cls, "mapInArrow", failing_map_in_arrow
    ), mock.patch.object(F, "arrow_udf", failing_arrow_udf):
        yield


@pytest.mark.parametrize(
    "report",
    [
        reports.packed_pieces,
        reports.predicted_languages,
        reports.near_copies,
        reports.document_shards,
    ],
)
def test_report_is_unchanged_by_task_retries(spark, small_data, tmp_path, report):
    expected = collect_rows(report(spark, small_data))
    with first_attempts_die(spark, tmp_path):
        assert_same_rows(report(spark, small_data), expected)
    assert any(tmp_path.glob("death-*"))


def test_ignores_token_files_from_failed_attempts(spark, small_data, tmp_path):
    expected = collect_rows(reports.token_file_index(spark, small_data))
    with first_attempts_die(spark, tmp_path):
        assert_same_rows(
            reports.token_file_index(spark, small_data, output=str(tmp_path)), expected
        )
    n_manifest_entries = spark.read.parquet(f"{tmp_path}/tokens/manifest").count()
    assert len(list(tmp_path.glob("tokens/files/*.svb"))) == 2 * n_manifest_entries > 0
