"""Read and write a tokenized corpus as compact binary files, sorted by ascending `doc_id`.

Token IDs are replaced by their corpus-wide frequency rank, so the 256 most frequent take a single
data byte in the `stream_vbyte` encoding. A corpus directory contains:

    ranking/     Parquet: the `token_id` of each `rank`
    files/*.svb  `MAGIC`, the document count as 8 bytes, an `INDEX_ENTRY` per document,
                 all control bytes, all data bytes; integers are little-endian
    manifest/    Parquet: each `file` with its `n_documents`, `n_tokens` and `start` in the corpus

Each task attempt writes to unique file names. The manifest is written last and lists only files
from successful attempts, so orphaned files from a lost executor are never read.
Executors access the files through PyArrow, on a shared mount, HDFS, S3 or GCS.
"""

import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roundstats.llm import stream_vbyte
from roundstats.llm.arrays import (
    binary_column,
    get_bytes_and_offsets,
    list_column,
    lengths_to_offsets,
    iter_row_slices,
    struct_column,
)
from roundstats.llm.tasks import map_text_chunks
from roundstats.llm.tokens import ID_TYPE
from roundstats.operators.ordering import add_running_total
from roundstats.sources.folders import HadoopFolder
from roundstats.workspace import prepare_workers, stage, staged

MAGIC = b"SVBTOK01"
INDEX_ENTRY = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4"), ("data_bytes", "<u4")]
)

_HEADER_BYTES = len(MAGIC) + 8
_TOKENS_PER_BATCH = 1 << 19
_COUNT_CHUNK_BYTES = 1 << 23
# A row's sort key in the corpus. Ties on `doc_id` are broken by the token ID digest and the source partition,
# so file boundaries can fall between rows with the same `doc_id`, and even between exact duplicates.
_SORT_KEY_DTYPE = np.dtype(
    [("has_id", "?"), ("doc_id", "<i8"), ("digest", "<i8"), ("source", "<i4")]
)


def write_token_files(
    documents: DataFrame,
    path: str,
    *,
    doc_id: Column | str = "doc_id",
    ids: Column | str = "ids",
    file_tokens: int = 1 << 24,
) -> None:
    """Write each row's token IDs (see `tokens`) to a new corpus directory at `path`.

    Files roll over once they reach `file_tokens` tokens; documents are never split. Null `ids` produce
    an empty document. Rows with a null `doc_id` sort first. Rows that share a `doc_id` are all written,
    by multiple tasks if needed, in an order that depends only on their token IDs. Other columns are ignored.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    folder = HadoopFolder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    df = documents.select(doc_id, _downcast_ids(ids)).toDF("doc_id", "narrow")
    df = df.select(
        F.col("doc_id").cast("long"), "narrow.*", F.spark_partition_id().alias("source")
    )
    with staged(df) as tokenized_df:
        ranking = _rank_ids_by_frequency(tokenized_df)
        ranking_table = pa.table({"rank": np.arange(len(ranking)), "token_id": ranking})
        spark.createDataFrame(ranking_table).coalesce(1).write.parquet(
            folder / "ranking"
        )
        files_df = stage(
            _write_files(tokenized_df, ranking, folder / "files", file_tokens)
        )
    manifest = add_running_total(files_df, ["task", "number"], "n_tokens", "start")
    manifest.drop("task", "number").write.parquet(folder / "manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus directory into `doc_id`, `start` (the document's token offset in the corpus) and `ids`."""
    prepare_workers(spark)
    folder = HadoopFolder(spark, path)
    ranking_table = spark.read.parquet(folder / "ranking").toArrow().sort_by("rank")
    ranking = ranking_table["token_id"].to_numpy().astype(ID_TYPE)
    files_uri = folder / "files"

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _open_filesystem(files_uri)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_stream(f"{root}/{entry['file']}") as stream:
                yield from decode_file(stream.read(), ranking, entry["start"])

    manifest = spark.read.parquet(folder / "manifest")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )


def decode_file(
    content: bytes, ranking: np.ndarray, start: int = 0
) -> Iterator[pa.RecordBatch]:
    """Decode one file into batches of documents. Training jobs can call this on a memory-mapped file without Spark."""
    if content[: len(MAGIC)] != MAGIC:
        raise ValueError("This is not a token file.")
    n_documents = int.from_bytes(content[len(MAGIC) : _HEADER_BYTES], "little")
    index = np.frombuffer(content, INDEX_ENTRY, n_documents, _HEADER_BYTES)
    streams = np.frombuffer(content, np.uint8)[_HEADER_BYTES + index.nbytes :]
    token_offsets = lengths_to_offsets(index["n_tokens"])
    control_offsets = lengths_to_offsets(
        stream_vbyte.count_control_bytes(index["n_tokens"])
    )
    data_offsets = control_offsets[-1] + lengths_to_offsets(index["data_bytes"])
    if data_offsets[-1] != len(streams):
        raise ValueError(
            "The token file does not have the length that its index states."
        )
    for chunk in iter_row_slices(token_offsets, _TOKENS_PER_BATCH):
        entries = index[chunk]
        chunk_streams = (
            streams[offsets[chunk.start] : offsets[chunk.stop]]
            for offsets in (control_offsets, data_offsets)
        )
        ids = ranking.take(stream_vbyte.decode(*chunk_streams, entries["n_tokens"]))
        doc_ids = pa.array(entries["doc_id"].copy(), mask=~entries["has_id"])
        ids_column = binary_column(ids, lengths_to_offsets(entries["n_tokens"]))
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": start + token_offsets[chunk],
                "ids": ids_column,
            }
        )


def _downcast_ids(ids: Column | str) -> Column:
    """Downcast token IDs to the smallest dtype that fits each chunk. A chunk's first row holds its per-ID `counts`."""

    def downcast_chunk(column: pa.Array) -> pa.Array:
        content, offsets = get_bytes_and_offsets(column)
        values = content.view(ID_TYPE)
        offsets = offsets // ID_TYPE.itemsize
        counts = np.bincount(values)
        distinct_ids = np.flatnonzero(counts)
        dtype = np.min_scalar_type(len(counts)).newbyteorder("<")
        count_offsets = np.minimum(np.arange(len(offsets)), 1) * len(distinct_ids)
        digests = np.fromiter(
            map(xxhash.xxh3_64_intdigest, np.split(values, offsets[1:-1])),
            np.uint64,
            len(column),
        )
        return struct_column(
            n_tokens=np.diff(offsets),
            digest=digests.view(np.int64),
            ids=binary_column(values.astype(dtype), offsets),
            counts=list_column(
                struct_column(token_id=distinct_ids, n=counts[distinct_ids]),
                count_offsets,
            ),
        )

    schema = "n_tokens long, digest long, ids binary, counts array<struct<token_id: long, n: long>>"
    return map_text_chunks(downcast_chunk, schema, ids, chunk_bytes=_COUNT_CHUNK_BYTES)


def _rank_ids_by_frequency(tokenized_df: DataFrame) -> np.ndarray:
    """Collect the distinct token IDs by descending frequency, then by ID. The result is bounded by the vocabulary size."""
    counts = (
        tokenized_df.select(F.inline("counts"))
        .groupBy("token_id")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return counts.sort_by([("n", "descending"), ("token_id", "ascending")])[
        "token_id"
    ].to_numpy()


def _write_files(
    tokenized_df: DataFrame, ranking: np.ndarray, folder_uri: str, file_tokens: int
) -> DataFrame:
    """Encode the documents, shuffle the encoded rows to one task per file, and return metadata for the files written."""
    boundaries = _compute_file_boundaries(tokenized_df, file_tokens)
    id_to_rank = np.zeros(ranking.max(initial=0) + 1, ID_TYPE)
    id_to_rank[ranking] = np.arange(len(ranking))

    def encode_chunk(
        downcast_ids: pa.Array, n_tokens: pa.Array, sort_keys: pa.Array
    ) -> pa.Array:
        counts = n_tokens.to_numpy()
        rows = [
            np.frombuffer(row, f"<u{len(row) // n if n else 1}")
            for row, n in zip(downcast_ids.to_pylist(), counts)
        ]
        control, data = stream_vbyte.encode(
            id_to_rank.take(np.concatenate(rows)), lengths_to_offsets(counts)
        )
        partition_ids = np.searchsorted(boundaries, _to_sort_keys(sort_keys), "right")
        return struct_column(
            task=partition_ids.astype(np.int32), control=control, data=data
        )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_number, file_batches in enumerate(
            _group_batches_by_file(batches, file_tokens)
        ):
            file_key = {
                "task": file_batches[0]["task"][0].as_py(),
                "number": file_number,
            }
            yield pa.RecordBatch.from_pylist(
                [file_key | _write_file(folder_uri, file_batches)]
            )

    encoded_col = map_text_chunks(
        encode_chunk,
        "task int, control binary, data binary",
        "ids",
        F.col("n_tokens"),
        _place(),
    )
    encoded_df = tokenized_df.withColumn("coded", encoded_col).select(
        "doc_id", "digest", "n_tokens", "coded.*"
    )
    repartitioned_df = encoded_df.repartitionById(len(boundaries) + 1, F.col("task"))
    sorted_df = repartitioned_df.sortWithinPartitions("doc_id", "digest")
    return sorted_df.mapInArrow(
        write_partition,
        "task long, number long, file string, n_documents long, n_tokens long",
    )


def _compute_file_boundaries(tokenized_df: DataFrame, file_tokens: int) -> np.ndarray:
    """Return the starting sort key of each file after the first. Spark's range partitioning would read all token IDs for this."""
    keys_df = tokenized_df.select(_place().alias("place"), "n_tokens").select(
        "place.*", "n_tokens"
    )
    offsets_df = add_running_total(keys_df, _SORT_KEY_DTYPE.names, "n_tokens", "start")
    grouped_by_file = offsets_df.filter(F.col("start") >= file_tokens).groupBy(
        F.floor(F.col("start") / file_tokens)
    )
    first_keys = grouped_by_file.agg(
        F.min(F.struct(*_SORT_KEY_DTYPE.names)).alias("first")
    ).toArrow()["first"]
    return np.unique(_to_sort_keys(first_keys.combine_chunks()))


def _place() -> Column:
    doc_id = F.coalesce("doc_id", F.lit(0))
    return F.struct(
        F.isnotnull("doc_id").alias("has_id"),
        doc_id.alias("doc_id"),
        "digest",
        "source",
    )


def _to_sort_keys(keys: pa.StructArray) -> np.ndarray:
    return np.rec.fromarrays(
        [field.to_numpy(zero_copy_only=False) for field in keys.flatten()],
        _SORT_KEY_DTYPE,
    )


def _group_batches_by_file(
    batches: Iterable[pa.RecordBatch], file_tokens: int
) -> Iterator[list[pa.RecordBatch]]:
    file_batches, remaining_tokens = [], file_tokens
    for batch in batches:
        while len(batch):
            cumulative_tokens = batch["n_tokens"].to_numpy().cumsum()
            n_rows = min(
                len(batch),
                int(np.searchsorted(cumulative_tokens, remaining_tokens)) + 1,
            )
            file_batches.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_tokens = remaining_tokens - cumulative_tokens[n_rows - 1]
            if remaining_tokens <= 0:
                yield file_batches
                file_batches, remaining_tokens = [], file_tokens
    if file_batches:
        yield file_batches


def _write_file(folder_uri: str, batches: list[pa.RecordBatch]) -> dict:
    documents = pa.Table.from_batches(batches)
    index = np.zeros(len(documents), INDEX_ENTRY)
    index["doc_id"] = documents["doc_id"].fill_null(0).to_numpy()
    index["has_id"] = documents["doc_id"].is_valid().to_numpy()
    index["n_tokens"] = documents["n_tokens"].to_numpy()
    index["data_bytes"] = np.concatenate(
        [np.diff(get_bytes_and_offsets(batch["data"])[1]) for batch in batches]
    )
    file_name = f"from-{index['doc_id'][0]:019d}-{uuid.uuid4().hex}.svb"
    fs, root = _open_filesystem(folder_uri)
    fs.create_dir(root)
    with fs.open_output_stream(f"{root}/{file_name}") as stream:
        stream.write(MAGIC + len(index).to_bytes(8, "little") + index.tobytes())
        for column in ("control", "data"):
            for batch in batches:
                stream.write(get_bytes_and_offsets(batch[column])[0])
    return {
        "file": file_name,
        "n_documents": len(index),
        "n_tokens": int(index["n_tokens"].sum()),
    }


def _open_filesystem(hadoop_path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(hadoop_path.replace("s3a://", "s3://", 1), safe="/:@")
    )
