import bisect
import math
import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roundstats.llm.reports import document_shards
from roundstats.llm.search_tree import SearchTree
from roundstats.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    plan_balanced_shards,
    write_shards,
)
from tests.by_hand import group_rows
from tests.support import assert_same_rows, collect_rows, read_table_rows


def assign_shards_sequentially(sizes: list[int], capacity: int) -> list[int]:
    """Return the best-fit shard for each group, in descending order of group size."""
    free_space, shards = [], []
    for size in sorted(sizes, reverse=True):
        _, shard = min(
            ((free, n) for n, free in enumerate(free_space) if free >= size),
            default=(0, len(free_space)),
        )
        free_space += [capacity] * (shard == len(free_space))
        free_space[shard] -= size
        shards.append(shard)
    return shards


def compute_shard_sizes(rows: list[dict]) -> dict[int, int]:
    shards = group_rows(rows, lambda row: row["shard"])
    assert all(
        sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return {
        shard: sum(row["size"] or 0 for row in shard_rows)
        for shard, shard_rows in shards.items()
    }


def test_search_tree_stays_balanced_and_matches_sorted_list():
    rng = random.Random(1)
    tree = SearchTree()
    keys = list(range(2000))
    for key in keys:
        tree.add(key)
    for _ in range(6000):
        key = rng.randrange(2100)
        if rng.random() < 0.4:
            tree.add(key)
            bisect.insort(keys, key)
        else:
            index = bisect.bisect_left(keys, key)
            assert tree.pop_ceiling(key) == (
                keys.pop(index) if index < len(keys) else None
            )
        assert tree.height <= 1.45 * math.log2(len(keys) + 2)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 25), max_size=60), st.integers(1, 60))
def test_histogram_packing_matches_sequential_packing(sizes, capacity):
    packing = best_fit_decreasing(
        sorted(Counter(sizes).items(), reverse=True), capacity
    )
    shards = [
        packing.shards[bisect.bisect(packing.first_ranks, rank) - 1]
        for rank in range(len(sizes))
    ]
    assert shards == assign_shards_sequentially(
        sizes, capacity
    ) and packing.n_shards == len(set(shards))


@pytest.mark.parametrize("count", [8, 9, 23, 1001])
def test_equal_sized_groups_are_distributed_evenly(count):
    packing = plan_balanced_shards([(3000, count)], 8)
    group_counts = [
        end - start
        for start, end in zip(packing.first_ranks, [*packing.first_ranks[1:], count])
    ]
    assert (
        packing.shards == list(range(8)) and max(group_counts) - min(group_counts) <= 1
    )


def test_duplicate_texts_share_a_shard_and_shard_sizes_are_balanced(spark, corpus_dir):
    documents = read_table_rows(corpus_dir, "documents")
    actual = collect_rows(document_shards(spark, corpus_dir))
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in documents}
    assert sorted(row["doc_id"] for row in actual) == sorted(
        row["doc_id"] for row in documents
    )
    groups = group_rows(actual, lambda row: texts[row["doc_id"]])
    for text, rows in groups.items():
        distinct_values = {
            (
                row["size"],
                row["text_crc32"],
                row["law"],
                row["shard"],
                row["grown_shard"],
            )
            for row in rows
        }
        assert distinct_values == {
            (len(text) + 1, zlib.crc32(text), "bytes", rows[0]["shard"], None)
        }
    n_groups = Counter(rows[0]["shard"] for rows in groups.values())
    sizes = compute_shard_sizes(actual)
    multi_group_sizes = [size for shard, size in sizes.items() if n_groups[shard] > 1]
    assert not actual or (
        sorted(sizes) == list(range(8))
        and max(multi_group_sizes) < 1.1 * min(multi_group_sizes)
    )


def test_fixed_capacity_sharding_matches_best_fit_decreasing(spark, like_a_large_run):
    df = spark.range(3000).selectExpr(
        "id doc_id", "nullif(id % 700, 3) host", "pmod(hash(id), 200) + 1 size"
    )
    actual = collect_rows(assign_shards(df, "host", "size", capacity=1500))
    sizes = sorted(
        (
            sum(row["size"] for row in host_rows)
            for host_rows in group_rows(actual, lambda row: row["host"]).values()
        )
    )[::-1]
    expected = Counter()
    for size, shard in zip(sizes, assign_shards_sequentially(sizes, 1500)):
        expected[shard] += size
    assert compute_shard_sizes(actual) == expected and max(expected.values()) <= 1500
    assert_same_rows(
        assign_shards(df.repartition(5), "host", "size", capacity=1500), actual
    )


def test_skewed_group_leaves_other_shards_balanced(spark, tmp_path, like_a_large_run):
    columns = (
        "id doc_id",
        "if(id % 3 = 0, -1, id) host",
        "nullif(id, 1) * 7 size",
        "'old' shard",
        "1 AS row",
    )
    sharded_df = assign_shards(
        spark.range(6000).selectExpr(*columns), "host", "size", n_shards=8
    )
    hot_size, *other_sizes = (
        size
        for _, size in sorted(compute_shard_sizes(collect_rows(sharded_df)).items())
    )
    assert (
        len(other_sizes) == 7
        and hot_size > 3 * max(other_sizes)
        and max(other_sizes) < 1.002 * min(other_sizes)
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=0/part-*"))
    assert len(files) > 1
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(2000))


@pytest.mark.parametrize(
    "options", [{}, {"capacity": 1, "n_shards": 1}, {"n_shards": 0}]
)
def test_requires_exactly_one_positive_capacity_or_shard_count(spark, options):
    with pytest.raises(ValueError):
        assign_shards(spark.range(1), "id", "id", **options)
