from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest

from roundstats.operators.curation import curate
from roundstats.operators.joins import Lookup
from roundstats.plans.curation import refresh_curated_table
from roundstats.schema import TRAINING_SEASONS
from roundstats.sources.curated_table import CuratedTable
from roundstats.sources.stored import VersionedTable
from roundstats.sources.tables import read_panel
from roundstats.workspace import SHARED_FOLDER_SETTING, staging
from tests.made_up import lines
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    session_settings,
    write_tables,
)


def test_refresh_with_few_changes_does_not_shuffle_full_rows(spark, tmp_path):
    df = spark.range(1000).selectExpr(
        "id DIV 2 AS row_id", "int(2023 + id % 2) AS year", "string(id) AS apelido"
    )
    curated = CuratedTable(spark, str(tmp_path))
    updated_df = df.filter("row_id != 3")
    curated.refresh(df.filter("row_id != 7"))
    with (
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        mock.patch.object(
            VersionedTable, "stage", autospec=True, side_effect=VersionedTable.stage
        ) as stage_spy,
    ):
        curated.refresh(updated_df)
        plans = [get_executed_plan(call.args[1]) for call in stage_spy.call_args_list]
    assert len(plans) == 2 and "hashpartitioning" not in "".join(plans)
    changes = (
        curated.log.read().filter("run_no = 2").select("apelido", "change").collect()
    )
    assert sorted(map(tuple, changes)) == [
        ("14", "added"),
        ("15", "added"),
        ("6", "removed"),
        ("7", "removed"),
    ]
    assert_same_rows(curated.table.read(), collect_rows(updated_df))


def test_later_runs_do_not_rescan_panel_or_change_log_for_lookups(spark, tmp_path):
    panel_rows = lines(
        {"year": 2023},
        {"media_num": 1.0},
        {"apelido": "ZÉ", "media_num": -6.0, "published_at": datetime(2024, 4, 20)},
        {"published_at": datetime(2024, 5, 20)},
        {"atleta_id": 2},
    )
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    initial_staging_dirs = set(shared_dir.glob("*/stage-*"))
    with mock.patch.object(Lookup, "of", side_effect=Lookup.of) as lookup_spy:
        change_log_df = refresh_curated_table(
            spark, write_tables(tmp_path, player_rounds=panel_rows)
        )
    lookup_inputs = [
        "".join(call.args[0].inputFiles()) for call in lookup_spy.call_args_list
    ]
    assert ["player_rounds" in files for files in lookup_inputs] == [True, False, False]
    assert set(shared_dir.glob("*/stage-*")) == initial_staging_dirs
    runs = [(1, "added", [1, 2, 5]), (2, "removed", [1, 2]), (3, "added", [1, 2, 3, 4])]
    expected = [
        (run_no, change, row_id)
        for run_no, change, row_ids in runs
        for row_id in row_ids
    ]
    assert (
        sorted(map(tuple, change_log_df.select("run_no", "change", "row_id").collect()))
        == expected
    )


def test_removed_row_lookup_uses_plain_join_key_and_prunes_earlier_seasons(
    spark, tmp_path
):
    df = spark.range(9).selectExpr("id AS row_id", "int(2022 + id % 3) AS year")
    curated = CuratedTable(spark, str(tmp_path))
    curated.refresh(df)
    with mock.patch.object(
        curated.log, "append", side_effect=curated.log.append
    ) as append_spy:
        for _ in range(2):
            curated.refresh(df.filter("row_id != 2"))
    removal_log_df, noop_log_df = (call.args[0] for call in append_spy.call_args_list)
    assert (
        ">= 2024"
        in get_executed_plan(removal_log_df)
        .partition("PartitionFilters: [")[2]
        .partition("]")[0]
    )
    assert "HashedRelationBroadcastMode(List(input[0, bigint" in get_executed_plan(
        removal_log_df
    )
    assert noop_log_df.inputFiles() == []


def test_refresh_handles_null_and_duplicate_keys(spark, tmp_path):
    curated = CuratedTable(spark, str(tmp_path))
    for rows in (
        [],
        [(None, 2023, "a"), (1, 2024, "b"), (2, 2024, "c"), (2, 2022, "d")],
        [
            (None, 2023, "a"),
            (1, 2024, "b"),
            (1, 2022, "e"),
            (3, 2024, "f"),
            (3, 2024, "f"),
        ],
    ):
        curated.refresh(
            spark.createDataFrame(rows, "row_id bigint, year int, apelido string")
        )
    changes = curated.log.read().filter("run_no = 3").collect()
    assert sorted(row.apelido for row in changes if row.change == "added") == [
        "a",
        "f",
        "f",
    ]
    assert sorted(row.apelido for row in changes if row.change == "removed") == [
        "a",
        "c",
        "d",
    ]
    assert sorted(row.apelido for row in curated.table.read().collect()) == [
        "a",
        "a",
        "b",
        "f",
        "f",
    ]


@pytest.mark.parametrize("shuffled", [False, True])
def test_staging_does_not_change_curated_output(spark, awkward_data, request, shuffled):
    panel_df = read_panel(spark, awkward_data)
    panel_df = panel_df.union(panel_df.filter("row_id % 5 = 0"))
    expected = collect_rows(curate(panel_df, TRAINING_SEASONS))
    if shuffled:
        request.getfixturevalue("like_a_large_run")
    with staging() as stage:
        assert_same_rows(curate(panel_df, TRAINING_SEASONS, stage=stage), expected)
        assert curate(
            panel_df.filter("year < 2024"), TRAINING_SEASONS, stage=stage
        ).isEmpty()
