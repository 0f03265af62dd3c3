"""Tests for scalability on large, skewed data, limited to properties that can be verified on small inputs."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from roundstats.catalog import JOBS
from roundstats.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    join_lookup,
    repeated_join,
)
from roundstats.operators.ordering import (
    add_group_row_number,
    add_running_total,
    range_partition_rows,
    get_top_k_per_group,
)
from roundstats.sources.file_tree import Selection, open_file_tree
from roundstats.sources.round_files import parse_files
from roundstats.sources.tables import read_table
from roundstats.workspace import (
    materialize,
    resolve_output_folder,
    get_shared_folder,
    staged,
)
from tests.made_up import make_round_file
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    session_settings,
    write_round_files,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed DataFrame in which a third of the rows have key 0 and another third have a null key."""
    df = spark.range(60_000, numPartitions=12)
    return df.selectExpr(
        "id AS row_id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key"
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_lookup_is_broadcast_only_below_size_limit(spark, skewed):
    keys_df = spark.range(10).toDF("key")
    small_lookup, large_lookup = (
        Lookup.of(keys_df.withColumn("text", F.repeat(F.lit("x"), length)))
        for length in (1, 1000)
    )
    with session_settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "5000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        assert "BroadcastHashJoin" in get_executed_plan(
            join_lookup(skewed, small_lookup, ["key"])
        )
        assert "Broadcast" not in get_executed_plan(
            join_lookup(skewed, large_lookup, ["key"])
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, like_a_large_run, how):
    lookup_df = spark.range(300).selectExpr("nullif(id, 7) AS key", "id AS payload")
    expected_df = skewed.join(
        lookup_df, skewed.key.eqNullSafe(lookup_df.key), how
    ).drop(lookup_df.key)
    assert_same_rows(
        join_lookup(skewed, Lookup.of(lookup_df), ["key"], how),
        collect_rows(expected_df),
    )


def test_salted_join_matches_keys_of_different_integer_types(
    spark, skewed, like_a_large_run
):
    assert (
        join_lookup(
            skewed, Lookup.of(spark.sql("SELECT int(0) AS key")), ["key"]
        ).count()
        == 20_040
    )


def test_salted_join_spreads_hot_keys_across_partitions(
    spark, skewed, like_a_large_run
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert (
            largest_task_share(
                join_lookup(skewed, Lookup.of(skewed.select("key").distinct()), ["key"])
            )
            < 0.1
        )


def test_range_partitioning_splits_hot_keys(skewed, like_a_large_run):
    assert largest_task_share(range_partition_rows(skewed, ["key", "row_id"])) < 0.2


def test_tied_rows_are_split_across_partitions_and_counted_once(
    skewed, like_a_large_run
):
    duplicates_df = skewed.select("key", F.lit(1).alias("size"))
    assert largest_task_share(range_partition_rows(duplicates_df, ["key"])) < 0.2
    running_totals = (
        add_running_total(duplicates_df, [F.asc_nulls_last("key")], "size", "before")
        .orderBy("before")
        .toArrow()
    )
    assert running_totals["before"].to_pylist() == list(range(60_000))
    assert (
        running_totals["key"].to_pylist()
        == running_totals.sort_by("key")["key"].to_pylist()
    )


def test_distributed_row_number_matches_window_function(skewed, like_a_large_run):
    expected_df = skewed.selectExpr(
        "*", "bigint(row_number() OVER (PARTITION BY key ORDER BY row_id DESC)) AS n"
    )
    assert_same_rows(
        add_group_row_number(skewed, ["key"], [F.desc("row_id")], "n"),
        collect_rows(expected_df),
    )


def test_top_k_limits_before_shuffle_or_falls_back_to_distributed_row_number(
    spark, skewed
):
    group_limit_df = get_top_k_per_group(skewed, ["key"], ["row_id"], 5)
    assert "Partial" in get_executed_plan(group_limit_df)
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}
    ):
        fallback_df = get_top_k_per_group(skewed, ["key"], ["row_id"], 5)
    assert "Window" not in get_executed_plan(fallback_df)
    assert_same_rows(fallback_df, collect_rows(group_limit_df))


def test_value_ranking_pushes_down_filters_and_prunes_columns(spark, small_data):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        [scan] = [
            node
            for node in get_executed_plan(
                JOBS["value_ranking"](spark, small_data)
            ).splitlines()
            if "FileScan" in node
        ]
    assert "In(year, [2023,2024])" in scan and "EqualTo(entrou_em_campo,true)" in scan
    assert not any(
        name in scan
        for name in ("published_at", "status_id", "jogos_num", "posicao_id")
    )


def test_missing_round_files_does_not_read_file_content(spark, small_data):
    assert "file_bytes" not in get_executed_plan(
        JOBS["missing_round_files"](spark, small_data)
    )


def test_files_from_unselected_seasons_are_not_opened(spark, tmp_path):
    files = [
        make_round_file("data/2024/rodada-1.csv", "apelido\nZé"),
        make_round_file("data/2021/rodada-1.csv", "x" * 1000),
    ]
    tree = open_file_tree(
        spark, write_round_files(tmp_path, files), Selection.of_rounds([2024])
    )
    # The 2021 file exceeds this limit, so opening it would raise an error.
    with session_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "100"}):
        assert [row["file_bytes"] for row in collect_rows(tree.files())] == [
            files[0]["file_bytes"]
        ]


def test_round_filter_is_pushed_down_to_table_source(spark, small_data):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            open_file_tree(spark, small_data, Selection.of_rounds([2024], [14])).files()
        )
    assert "StringEndsWith(file_path,/data/2024/rodada-14.csv)" in plan


def test_lists_only_selected_season_folders_at_any_depth(spark, tmp_path):
    leagues = ("", "a/", "dat/b/c/d/", "data/x/", "data/", "2021/", "odd [name]{1}/")
    paths = {
        year: [f"{league}data/{year}/rodada-1.csv" for league in leagues]
        for year in (2021, 2024)
    }
    root = write_round_files(
        tmp_path / "root[1]",
        [
            make_round_file(path, "x")
            for season_paths in paths.values()
            for path in season_paths
        ],
    )
    tree = open_file_tree(spark, root, Selection.of_rounds([2024]))
    assert len(tree.files().inputFiles()) == len(leagues)
    assert sorted(
        row.file_path.removeprefix("./") for row in tree.paths().collect()
    ) == sorted(paths[2024])
    assert open_file_tree(spark, root, Selection.of_rounds([2019])).files().isEmpty()


def test_repeated_join_shuffles_only_lookup_side(spark, skewed, like_a_large_run):
    df = materialize(skewed.dropna())
    lookup_df = spark.range(500).selectExpr("id AS key", "id * 2 AS payload")
    with repeated_join(df, Lookup.of(lookup_df), ["key"]) as join:
        joined_df = join(lookup_df)
        assert get_executed_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
        assert_same_rows(joined_df, collect_rows(df.join(lookup_df, "key")))


def test_repeated_join_does_not_broadcast_small_lookup(spark, skewed):
    df = materialize(skewed.dropna())
    lookup_df = spark.range(500).selectExpr("id AS key", "id * 2 AS payload")
    with repeated_join(df, Lookup.of(lookup_df), ["key"]) as join:
        joined_df = join(lookup_df)
        assert len(joined_df.collect()) == 40_000
        assert "Broadcast" not in get_executed_plan(joined_df)


def test_staged_table_is_deleted_on_context_exit(spark):
    with staged(spark.range(3)) as staged_df:
        folder = Path(urlparse(staged_df.inputFiles()[0]).path).parent
        assert folder.exists()
    assert not folder.exists() and folder.parent.exists()


def test_files_are_parsed_once_without_shuffle_or_python_udfs(spark, small_data):
    plan = get_executed_plan(
        parse_files(
            read_table(spark, small_data, "round_files").withColumn("year", F.lit(2024))
        )
    )
    assert plan.count("regexp_extract_all") == 1
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
    for job in ("audit_round_files", "union_extra_columns"):
        assert (
            get_executed_plan(JOBS[job](spark, small_data)).count("regexp_extract_all")
            == 1
        )


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialize(spark.range(3))
            assert str(tmp_path) in resolve_output_folder(spark, None)
    assert list(tmp_path.glob("*/rdd-*/part-*"))


def test_cluster_requires_checkpoint_dir():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
