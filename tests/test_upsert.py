from unittest import mock

import pytest
from pyspark.sql import functions as F

from roundstats import concurrency
from roundstats.operators.panel import latest_lines
from roundstats.plans.panel import upsert_current_round
from roundstats.plans.panel_sql import UPSERT_CURRENT_ROUND_SQL
from roundstats.sources.stored import VersionedTable, read_versioned_table
from tests.made_up import lines
from tests.support import (
    Interrupted,
    assert_same_rows,
    get_executed_plan,
    interrupted_at,
    collect_rows,
    run_sql,
    read_table_rows,
    write_tables,
)


def test_interrupted_upsert_can_be_retried_without_rewriting_other_seasons(
    spark, awkward_data, tmp_path
):
    def list_2023_files():
        return sorted(
            VersionedTable(spark, f"{tmp_path}/merged_panel")
            .read([{"year": 2023}])
            .inputFiles()
        )

    with interrupted_at(publication=4), pytest.raises(Interrupted):
        upsert_current_round(spark, awkward_data, output=str(tmp_path))
    assert {
        row["action"]
        for row in collect_rows(read_versioned_table(spark, f"{tmp_path}/merged_panel"))
    } == {"kept"}
    files_before = list_2023_files()
    merged_df = upsert_current_round(spark, awkward_data, output=str(tmp_path))
    assert_same_rows(merged_df, run_sql(UPSERT_CURRENT_ROUND_SQL, awkward_data))
    assert files_before and list_2023_files() == files_before


def test_upsert_is_idempotent_and_quarantines_null_keys(spark, awkward_data, tmp_path):
    first_df, second_df = (
        upsert_current_round(spark, awkward_data, output=str(tmp_path)).drop("action")
        for _ in range(2)
    )
    assert_same_rows(second_df, collect_rows(first_df))
    for source_table, quarantine_table in (
        ("player_rounds", "unkeyed_panel_lines"),
        ("current_round", "unkeyed_round_lines"),
    ):
        null_key_row_ids = [
            row["row_id"]
            for row in read_table_rows(awkward_data, source_table)
            if None in (row["rodada_id"], row["atleta_id"])
        ]
        assert null_key_row_ids
        assert sorted(
            row["row_id"]
            for row in collect_rows(
                read_versioned_table(spark, f"{tmp_path}/{quarantine_table}")
            )
        ) == sorted(null_key_row_ids)


def test_later_round_appends_to_quarantine(spark, tmp_path):
    for round_no in (14, 15):
        current_round_rows = lines({"rodada_id": round_no, "atleta_id": None})
        data_dir = write_tables(
            tmp_path / str(round_no),
            player_rounds=lines({}),
            current_round=current_round_rows,
        )
        upsert_current_round(spark, data_dir, output=f"{tmp_path}/out")
    quarantined_rows = collect_rows(
        read_versioned_table(spark, f"{tmp_path}/out/unkeyed_round_lines")
    )
    assert sorted(row["rodada_id"] for row in quarantined_rows) == [14, 15]


def create_versions_df(spark, athlete_id_expr: str):
    df = spark.range(6000).selectExpr(
        "id AS row_id", "id AS published_at", f"{athlete_id_expr} AS atleta_id"
    )
    return df.selectExpr(
        "*", "2023 + atleta_id % 2 AS year", "1 + atleta_id % 3 AS rodada_id"
    )


def test_deduplication_sorts_once_and_bounds_partition_size(spark):
    assert (
        get_executed_plan(
            latest_lines(create_versions_df(spark, "id DIV 2"), [])
        ).count("Sort [")
        == 1
    )
    with mock.patch.object(concurrency, "_MOST_ROWS_PER_TASK", 500):
        latest_df = latest_lines(create_versions_df(spark, "id DIV 2"), [])
    assert (
        max(
            row["count"]
            for row in latest_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 500
    )
    assert sorted(row.row_id for row in latest_df.collect()) == list(range(1, 6000, 2))


def test_hot_key_versions_are_aggregated_before_shuffle(spark):
    latest_df = latest_lines(
        create_versions_df(spark, "least(id, 100)"), [], n=F.count("*")
    )
    assert "hashpartitioning" in get_executed_plan(latest_df)
    assert sorted((row.row_id, row.n) for row in latest_df.collect()) == [
        *((n, 1) for n in range(100)),
        (5999, 5900),
    ]
