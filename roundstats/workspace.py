"""Checkpointing and staging of intermediate results in shared storage, so that they survive executor loss."""

import atexit
import contextlib
import io
import shutil
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from roundstats.sources.folders import HadoopFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_DEFAULT_BATCH_BYTES = 4_000_000
# Cleanup only ever deletes paths that `_new_staging_path` generated in this process.
_STAGED_PATHS: set[str] = set()
_PACKAGE_RECIPIENTS: weakref.WeakSet = weakref.WeakSet()

StagingFunction = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting unset. It then gets a temporary folder
    that lasts as long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.rstrip("/") + "/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        temp_dir = tempfile.mkdtemp(prefix="roundstats-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate the lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` like `materialize` and compute global aggregates in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpointed_df, observation.get


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a Parquet staging table. Unlike a checkpoint, it is compressed and allows column pruning."""
    return _write_staged_table(rows, _new_staging_path(rows.sparkSession))


@contextlib.contextmanager
def staged(
    rows: DataFrame, options: Mapping[str, Any] | None = None
) -> Iterator[DataFrame]:
    """Stage `rows` like `stage` and delete the staging table when the context exits."""
    path = _new_staging_path(rows.sparkSession)
    try:
        yield _write_staged_table(rows, path, options)
    finally:
        _remove_staged_table(rows.sparkSession, path)


@contextlib.contextmanager
def staging() -> Iterator[StagingFunction]:
    """Yield a `stage`-like function to pass to an operator. Its staging tables are deleted when the context exits."""
    with contextlib.ExitStack() as stack:
        yield lambda rows: stack.enter_context(staged(rows))


def cleanup_staged_tables(spark: SparkSession) -> None:
    """Delete all tables staged by this process. Call only after every result that depends on them has been written."""
    for path in list(_STAGED_PATHS):
        _remove_staged_table(spark, path)


def _new_staging_path(spark: SparkSession) -> str:
    path = f"{get_shared_folder(spark)}/stage-{uuid.uuid4().hex}"
    _STAGED_PATHS.add(path)
    return path


def _write_staged_table(
    rows: DataFrame, path: str, options: Mapping[str, Any] | None = None
) -> DataFrame:
    rows.write.options(**(options or {})).parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _remove_staged_table(spark: SparkSession, path: str) -> None:
    _STAGED_PATHS.remove(path)
    HadoopFolder(spark, path).remove()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that Python workers can import it without installing it. Runs once per SparkContext."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    # A package imported from an archive was submitted with the application, so Spark has already distributed it.
    if sc in _PACKAGE_RECIPIENTS or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    shared_folder = HadoopFolder(spark, get_shared_folder(spark))
    zip_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    shared_folder.publish_bytes(zip_name, zip_buffer.getvalue())
    sc.addPyFile(shared_folder / zip_name)
    _PACKAGE_RECIPIENTS.add(sc)


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the package to Python workers and cap the Arrow batch size unless the session already sets a limit.

    By default Spark sends batches of up to 64 MiB, and the JVM and Python copies use several times that much memory.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES))
