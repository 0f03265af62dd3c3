"""Test helpers for writing small input tables and comparing results."""

import contextlib
import importlib
import importlib.util
import itertools
import math
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from roundstats.catalog import JOBS
from roundstats.schema import TABLE_SCHEMAS
from roundstats.sources.folders import ManifestLog

ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    columns = [column.split() for column in schema.split(",")]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def write_tables(folder, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table in a data directory."""
    for name, rows in tables.items():
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(rows, TABLE_SCHEMAS[name]),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def write_round_files(root: Path, files: list[dict]) -> str:
    """Write rows of the `round_files` table to disk as files under `root`."""
    for file in files:
        if file["file_bytes"] is not None:
            (root / file["file_path"]).parent.mkdir(parents=True, exist_ok=True)
            (root / file["file_path"]).write_bytes(file["file_bytes"])
    return str(root)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_reference_sql(job_name: str) -> str | None:
    """Return the reference SQL for a job, or None if it has none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{job_name.upper()}_SQL", None
    )


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a query with in-process DuckDB, registering each table in `data_dir` as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(actual, expected: list[dict], tolerance: float = 1e-9) -> None:
    """Assert that column names, column order and values match, ignoring row order."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert _close(
            list(actual_row.values()), list(expected_row.values()), tolerance
        ), f"{actual_row} instead of {expected_row}"


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextlib.contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Interrupted(Exception):
    """Raised to simulate a job crash."""


@contextlib.contextmanager
def interrupted_at(publication: int):
    """Simulate a crash after a job writes the files of its n-th table version but before it publishes them."""
    original_publish = ManifestLog.publish
    call_counter = itertools.count(1)

    def publish_or_raise(self, **kwargs):
        if next(call_counter) == publication:
            raise Interrupted
        original_publish(self, **kwargs)

    with mock.patch.object(ManifestLog, "publish", publish_or_raise):
        yield


def _sort_key(row: dict):
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, (float, list))
    ]
    return exact_values, [
        round(value, 6) for value in row.values() if isinstance(value, float)
    ]


def _close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected
