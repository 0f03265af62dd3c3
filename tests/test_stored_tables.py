from pathlib import Path

import pytest

from roundstats.sources.merging import (
    COMPACTION_FAN_IN,
    make_sum_reducer,
    append_batch,
    merge_into,
)
from roundstats.sources.stored import (
    ALL_PARTITIONS,
    VersionedTable,
    read_versioned_table,
    store,
)
from tests.support import Interrupted, interrupted_at


def parts(spark, *pairs):
    return spark.sql(
        f"SELECT int(part), bigint(n) FROM VALUES {', '.join(map(str, pairs))} AS t(part, n)"
    )


def content(df):
    return sorted(map(tuple, df.collect()))


def test_table_can_be_overwritten_by_query_that_reads_it(spark, tmp_path):
    original_df = store(parts(spark, (1, 10), (2, 20)), str(tmp_path))
    assert content(
        store(original_df.selectExpr("part", "n + 1 AS n"), str(tmp_path))
    ) == [(1, 11), (2, 21)]
    assert content(original_df) == [(1, 10), (2, 20)]


def test_uncommitted_write_is_invisible_and_listed_as_unused(spark, tmp_path):
    store(parts(spark, (1, 10)), str(tmp_path))
    with interrupted_at(publication=1), pytest.raises(Interrupted):
        store(parts(spark, (1, 99)), str(tmp_path))
    assert content(read_versioned_table(spark, str(tmp_path))) == [(1, 10)]
    [unused_folder] = VersionedTable(spark, str(tmp_path)).unused_folders()
    assert content(spark.read.parquet(unused_folder)) == [(1, 99)]


def test_overwrite_preserves_unrelated_files_in_table_folder(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for n in (1, 2):
        assert content(store(parts(spark, (1, n)), str(tmp_path))) == [(1, n)]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    stored_df = store(parts(spark, (1, 10)).limit(0), str(tmp_path), ["part"])
    assert stored_df.isEmpty() and stored_df.dtypes == [
        ("part", "int"),
        ("n", "bigint"),
    ]


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["part"])
    merge_into(table, parts(spark, (1, 10), (11, 20)), make_sum_reducer("part"))
    unaffected_files = table.read([{"part": 11}]).inputFiles()
    merge_into(table, parts(spark, (1, 5), (3, 7)), make_sum_reducer("part"))
    assert content(table.read()) == [(1, 15), (3, 7), (11, 20)]
    assert table.read([{"part": 11}]).inputFiles() == unaffected_files
    assert [
        Path(folder).name
        for folder in VersionedTable(spark, str(tmp_path)).unused_folders()
    ] == ["part=1"]


def test_merge_is_idempotent_for_replayed_batch(spark, tmp_path):
    for batch_id in (0, 1, 1):
        merge_into(
            VersionedTable(spark, str(tmp_path), ["part"]),
            parts(spark, (1, 10)),
            make_sum_reducer("part"),
            batch_id,
        )
    assert content(read_versioned_table(spark, str(tmp_path))) == [(1, 20)]


def test_small_batches_are_compacted_without_rewriting_large_batch(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    append_batch(
        table,
        spark.range(50_000).selectExpr("int(id) AS part", "1L AS n"),
        0,
        make_sum_reducer("part"),
    )
    [large_folder] = table.folders
    for batch_id in (*range(1, 51), 50):
        append_batch(
            table, parts(spark, (batch_id % 5, 10)), batch_id, make_sum_reducer("part")
        )
    assert large_folder in table.folders and len(table.folders) <= COMPACTION_FAN_IN + 1
    assert table.read_last_write(ALL_PARTITIONS).count() == 1
    assert content(make_sum_reducer("part")(table.read()).filter("n > 1")) == [
        (part, 101) for part in range(5)
    ]


def test_stream_with_lost_checkpoint_is_rejected(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.append(parts(spark, (1, 10)), batch=5)
    with pytest.raises(ValueError, match="progress"):
        table.has_batch(0)


def test_concurrent_writer_cannot_overwrite_committed_version(spark, tmp_path):
    stale_writer = VersionedTable(spark, str(tmp_path))
    store(parts(spark, (1, 10)), str(tmp_path))
    with pytest.raises(FileExistsError):
        stale_writer.replace(parts(spark, (1, 99)))
    assert content(read_versioned_table(spark, str(tmp_path))) == [(1, 10)]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_versioned_table(spark, str(Path(tmp_path, "absent")))
