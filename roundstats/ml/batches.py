"""Stage rows as serialized Arrow batches for Python tasks that read them repeatedly.

Spark converts rows to Arrow one value at a time, which can cost as much as processing them. A
serialized batch is a single binary value, so the conversion happens once rather than on every pass.
"""

import contextlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roundstats.workspace import prepare_workers, staged

# Parquet readers and writers buffer up to a full row group, and by default expect hundreds of values per page.
_LARGE_VALUE_PARQUET_OPTIONS = {
    "parquet.block.size": 1 << 22,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class StoredBatches:
    """Serialized batches that can replace the source DataFrame in `mapInArrow` calls."""

    table: DataFrame

    @property
    def sparkSession(self) -> SparkSession:
        return self.table.sparkSession

    def mapInArrow(
        self, func: Callable[..., Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        return self.table.mapInArrow(
            lambda serialized: func(_deserialize_batches(serialized)), schema
        )


@contextlib.contextmanager
def staged_batches(
    rows: DataFrame,
    prepare: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
) -> Iterator[StoredBatches]:
    """Compute `rows` once, apply `prepare` to each batch, and stage the result until the context exits."""
    prepare_workers(rows.sparkSession)
    serialized_df = rows.mapInArrow(
        lambda batches: _serialize_batches(map(prepare, batches)), "batch binary"
    )
    with staged(serialized_df, _LARGE_VALUE_PARQUET_OPTIONS) as staged_df:
        yield StoredBatches(staged_df)


def _serialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"batch": [sink.getvalue().to_pybytes()]})


def _deserialize_batches(
    serialized: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in serialized:
        for payload in batch["batch"]:
            yield from pa.ipc.open_stream(payload.as_py())
