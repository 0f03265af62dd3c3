"""End-to-end job tests, from CSV files through stored tables to charts, encoded tables and predictions."""

import hashlib
import re
from datetime import timedelta

import pytest

from roundstats.catalog import JOBS
from roundstats.ml.encoding import LABEL
from roundstats.sources.file_tree import Selection, open_file_tree
from roundstats.sources.stored import read_versioned_table
from tests import by_hand
from tests.made_up import CSV_HEADER, START_TIME, make_round_file
from tests.support import (
    Interrupted,
    assert_same_rows,
    interrupted_at,
    collect_rows,
    run_sql,
    get_reference_sql,
    read_table_rows,
    write_tables,
    write_round_files,
)


@pytest.fixture(scope="module")
def records(small_data) -> list[dict]:
    return by_hand.read_file_records(small_data)


@pytest.fixture(scope="module")
def same_as_panel(records, tmp_path_factory) -> str:
    records_with_ids = [
        record | {"row_id": row_id} for row_id, record in enumerate(records)
    ]
    return write_tables(
        tmp_path_factory.mktemp("panel"), player_rounds=records_with_ids
    )


def test_csv_to_bands_and_predictions_with_transliteration(spark, tmp_path):
    def build_round_file(year: int, round_no: int, top_scorer: str) -> dict:
        players = [(top_scorer, 9), ("Ana", 2), ("Bia", 3)]
        rows = (
            f"{name},{points},{round_no},1,5,{round_no + 5},0,{points},1,{points},1"
            for name, points in players
        )
        return make_round_file(
            f"liga/data/{year}/rodada-{round_no}.csv", "\n".join([CSV_HEADER, *rows])
        )

    files = [
        build_round_file(year, n, "Жуков" if n % 2 else "Zhukov")
        for year in (2023, 2024)
        for n in range(1, 14)
    ]
    root = write_round_files(
        tmp_path / "root", [*files, build_round_file(2024, 14, "Novato")]
    )
    output_dir = f"{tmp_path}/out"
    JOBS["load_seasons"](spark, root, output=output_dir)
    JOBS["curate_appearances"](spark, output_dir, output=output_dir)
    assert JOBS["fit_bands"](spark, output_dir).filter("scope = 'all'").count() == 100
    assert [
        row.apelido for row in JOBS["value_ranking"](spark, output_dir).collect()
    ] == ["bia", "ana"]
    JOBS["chart_loaded_seasons"](
        spark, output_dir, load=False, transliterate=True, output=f"{tmp_path}/charts"
    )
    assert (
        read_versioned_table(spark, f"{tmp_path}/charts/value_ranking")
        .orderBy("rank")
        .first()
        .apelido
        == "zhukov"
    )

    scores_df = JOBS["score_round_files"](
        spark, root, transliterate=True, output=f"{tmp_path}/scores"
    )
    assert {row.apelido: row.unseen for row in scores_df.collect()} == {
        "novato": True,
        "ana": False,
        "bia": False,
    }
    next_round_dir = write_round_files(
        tmp_path / "next", [build_round_file(2024, 15, "ЖУКОВ")]
    )
    next_round_scores = collect_rows(
        JOBS["score_round_files"](
            spark, next_round_dir, model=f"{tmp_path}/scores/model", round_no=15
        )
    )
    assert {row["apelido"]: row["unseen"] for row in next_round_scores} == {
        "ana": False,
        "bia": False,
        "zhukov": False,
    }
    assert [row["prediction"] for row in next_round_scores] == pytest.approx(
        [row[LABEL] for row in next_round_scores], abs=0.5
    )


def test_charts_and_downstream_reports_match_reference_sql_on_equivalent_panel(
    spark, small_data, same_as_panel, tmp_path
):
    charts_df = JOBS["chart_loaded_seasons"](spark, small_data, output=str(tmp_path))
    axis_cols = ("y_column", "x_column")
    bands_df = charts_df.filter("layer = 'band'")
    actual_df = bands_df.selectExpr(
        "scope",
        *axis_cols,
        "int(x_no) AS point_no",
        "x",
        "y AS fitted",
        "lower",
        "upper",
    )
    assert_same_rows(actual_df, run_sql(get_reference_sql("fit_bands"), same_as_panel))
    cells_df = charts_df.filter(
        "layer = 'cell' AND x = x_no / 2 + 0.25 AND y = y_no / 2 + 0.25"
    )
    actual_df = cells_df.filter("scope != 'all'").selectExpr(
        "scope AS posicao_id", *axis_cols, "x_no x_cell", "y_no y_cell", "n"
    )
    assert_same_rows(
        actual_df, run_sql(get_reference_sql("scatter_density"), same_as_panel)
    )
    assert (
        bands_df.select("scope", *axis_cols, "n")
        .subtract(cells_df.groupBy("scope", *axis_cols).sum("n"))
        .isEmpty()
    )
    for job_name in ("value_ranking", "value_ranking_by_round", "underpriced_players"):
        assert_same_rows(
            JOBS[job_name](spark, str(tmp_path)),
            run_sql(get_reference_sql(job_name), same_as_panel),
        )
    expected_rollup = [
        row
        for row in run_sql(get_reference_sql("club_position_rollup"), same_as_panel)
        if row["year"] >= 2023
    ]
    assert_same_rows(
        JOBS["club_position_rollup"](spark, str(tmp_path)), expected_rollup
    )
    for job_name in ("regular_appearances", "value_ranking_by_position"):
        assert JOBS[job_name](spark, str(tmp_path)).count() == len(
            run_sql(get_reference_sql(job_name), same_as_panel)
        )


def test_archive_contains_all_files_and_prunes_partitions_by_round(
    spark, awkward_data, tmp_path
):
    expected = []
    for file in read_table_rows(awkward_data, "round_files"):
        path_match = re.search(
            r"/data/(\d{4})/(?:rodada-([1-9]|[12]\d|3[0-8])\.csv|[^/]+)$",
            file["file_path"],
        )
        year, round_no = (
            part and int(part)
            for part in (path_match.groups() if path_match else (None, None))
        )
        content = file.pop("file_bytes")
        size, digest = (
            (None, None)
            if content is None
            else (len(content), hashlib.sha256(content).hexdigest())
        )
        expected.append(
            file
            | {"year": year, "round_no": round_no, "n_bytes": size, "sha256": digest}
        )
    for _ in range(2):
        assert_same_rows(
            JOBS["pack_round_files"](spark, awkward_data, output=str(tmp_path)),
            expected,
        )
    assert_same_rows(
        JOBS["load_seasons"](spark, str(tmp_path)),
        by_hand.read_file_records(awkward_data),
    )
    [file] = (
        open_file_tree(spark, str(tmp_path), Selection.of_rounds([2024], [14]))
        .files()
        .inputFiles()
    )
    assert "/season=2024/round=14/" in file


def test_repacking_upserts_new_and_changed_files_without_data_loss(spark, tmp_path):
    def pack_and_get_sizes(root: str) -> dict:
        archived_df = JOBS["pack_round_files"](spark, root, output=f"{tmp_path}/out")
        return dict(archived_df.select("round_no", "n_bytes").collect())

    def build_round_files(contents: dict, days: int = 0) -> list[dict]:
        landed_at = START_TIME + timedelta(days)
        return [
            make_round_file(f"a/data/2024/rodada-{n}.csv", text, landed_at)
            for n, text in contents.items()
        ]

    root = write_round_files(
        tmp_path / "real", build_round_files({1: "x", 2: "xx", 3: "xxx", 5: ""})
    )
    assert (
        pack_and_get_sizes(root) == pack_and_get_sizes(root) == {1: 1, 2: 2, 3: 3, 5: 0}
    )
    updates_dir = write_tables(
        tmp_path / "later",
        round_files=build_round_files({2: "changed", 3: None, 4: "xxxx"}, days=36_500),
    )
    assert pack_and_get_sizes(updates_dir) == {1: 1, 2: 7, 3: 3, 4: 4, 5: 0}


@pytest.mark.parametrize("crash_at", [3, 4])
def test_interrupted_refresh_applies_changes_exactly_once(
    spark, medium_data, tmp_path, crash_at
):
    with interrupted_at(crash_at), pytest.raises(Interrupted):
        JOBS["refresh_curated_table"](spark, medium_data, output=str(tmp_path))
    expected = run_sql(get_reference_sql("refresh_curated_table"), medium_data)
    for _ in range(crash_at - 2):
        assert_same_rows(
            JOBS["refresh_curated_table"](spark, medium_data, output=str(tmp_path)),
            expected,
        )
    assert_same_rows(
        read_versioned_table(spark, f"{tmp_path}/appearances"),
        run_sql(get_reference_sql("curate_appearances"), medium_data),
    )
