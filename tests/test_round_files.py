import random
import re
from datetime import datetime

import pytest

from roundstats.plans import ingest
from roundstats.plans.exploration import REPORTS, explore_seasons
from roundstats.plans.inputs_sql import TRAINING_APPEARANCES_CTES
from roundstats.plans.training import train_points_model
from roundstats.schema import FEED_COLUMNS, MissingColumnsError
from roundstats.sources.raw_panel import NoReadableFilesError, RawPanel
from roundstats.sources.stored import read_versioned_table
from tests import by_hand, made_up
from tests.made_up import CSV_HEADER, CSV_RECORD, make_round_file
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


def write_panel_table(directory, records) -> str:
    return write_tables(
        directory,
        player_rounds=[record | {"row_id": n} for n, record in enumerate(records)],
    )


def compute_expected_skipped_files(data_dir):
    return [
        {"file_path": row["file_path"], "year": year, "status": parsed.status}
        for row, year, parsed in by_hand.read_parsed_files(data_dir)
        if parsed.status != "loaded"
    ]


def test_load_seasons_stores_records_and_reports_skipped_files(
    spark, data_dir, tmp_path
):
    assert_same_rows(
        ingest.load_seasons(spark, data_dir, output=str(tmp_path)),
        by_hand.read_file_records(data_dir),
    )
    assert_same_rows(
        read_versioned_table(spark, f"{tmp_path}/raw_panel_skipped_files"),
        compute_expected_skipped_files(data_dir),
    )


def test_parsing_random_text_matches_standard_csv_reader(spark, tmp_path):
    # Fuzz the parser with short random combinations of quotes, commas and line endings.
    rng = random.Random(6)
    tokens = ["a", "é", " ", ",", ",", ',"', '",', '""', '","', "\n", "\r\n", '"\n']
    texts = [
        "x,y,z,w\n" + "".join(rng.choices(tokens, k=rng.randrange(9)))
        for _ in range(3000)
    ]
    files = [
        make_round_file(f"{index}/data/2024/rodada-1.csv", text)
        for index, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path, round_files=files)
    test_audit_gives_every_file_a_status(spark, data_dir)
    test_extra_columns_keep_every_published_value(spark, data_dir)


def test_load_history_reads_any_file_name(spark, data_dir):
    assert_same_rows(
        ingest.load_history(spark, data_dir),
        by_hand.read_file_records(data_dir, r"/data/(\d{4})/[^/]+$"),
    )


def test_load_history_filters_by_season(spark, awkward_data):
    assert {
        row["year"]
        for row in collect_rows(
            ingest.load_history(spark, awkward_data, seasons=[2021])
        )
    } == {2021}


def test_directory_input_matches_round_files_table(spark, tmp_path):
    files = [
        file
        for file in made_up.generate_edge_case_files()
        if file["file_bytes"] is not None
    ]
    root = write_round_files(tmp_path / "my leagues", files)
    table_dir = write_tables(tmp_path / "packed", round_files=files)
    assert_same_rows(
        ingest.load_seasons(spark, root, output=f"{tmp_path}/out"),
        by_hand.read_file_records(table_dir),
    )
    assert_same_rows(
        read_versioned_table(spark, f"{tmp_path}/out/raw_panel_skipped_files"),
        compute_expected_skipped_files(table_dir),
    )
    for job in (
        ingest.load_history,
        ingest.audit_round_files,
        ingest.missing_round_files,
    ):
        assert_same_rows(job(spark, root), collect_rows(job(spark, table_dir)))


def test_file_read_failure_is_reported(spark, tmp_path):
    root = write_round_files(
        tmp_path / "root",
        [
            make_round_file(f"data/2024/rodada-{n}.csv", f"{CSV_HEADER}\n{CSV_RECORD}")
            for n in (1, 2)
        ],
    )
    # Write an invalid checksum file so that reading round 2 fails.
    (tmp_path / "root/data/2024/.rodada-2.csv.crc").write_bytes(
        b"crc\0" + (512).to_bytes(4) + bytes(4)
    )
    loaded = collect_rows(ingest.load_seasons(spark, root, output=f"{tmp_path}/out"))
    assert [row["file_path"] for row in loaded] == ["./data/2024/rodada-1.csv"]
    expected_skipped = {
        "file_path": "./data/2024/rodada-2.csv",
        "year": 2024,
        "status": "unread",
    }
    assert collect_rows(
        read_versioned_table(spark, f"{tmp_path}/out/raw_panel_skipped_files")
    ) == [expected_skipped]
    assert sorted(
        row["status"] for row in collect_rows(ingest.audit_round_files(spark, root))
    ) == ["loaded", "unread"]


def test_rerun_overwrites_only_requested_seasons(spark, tmp_path):
    def run_load(nickname, available_seasons, requested_seasons):
        files = [
            make_round_file(f"a/data/{year}/rodada-1.csv", f"apelido\n{nickname}")
            for year in available_seasons
        ]
        root = write_tables(tmp_path / nickname, round_files=files)
        stored_df = ingest.load_seasons(
            spark, root, seasons=requested_seasons, output=f"{tmp_path}/out"
        )
        return sorted((row["year"], row["apelido"]) for row in collect_rows(stored_df))

    assert run_load("old", [2022, 2023, 2024], [2022, 2023, 2024]) == [
        (2022, "old"),
        (2023, "old"),
        (2024, "old"),
    ]
    assert run_load("new", [2022, 2024], [2023, 2024]) == [(2022, "old"), (2024, "new")]


def test_load_without_readable_files_raises_and_preserves_panel(
    spark, awkward_data, tmp_path
):
    count_before = ingest.load_seasons(
        spark, awkward_data, output=f"{tmp_path}/out"
    ).count()
    root = write_tables(
        tmp_path / "in", round_files=[make_round_file("a/data/2024/rodada-1.csv", None)]
    )
    with pytest.raises(NoReadableFilesError):
        ingest.load_seasons(spark, root, output=f"{tmp_path}/out")
    assert RawPanel(spark, f"{tmp_path}/out").records().count() == count_before


@pytest.mark.parametrize(
    "job", [ingest.prepare_current_round, explore_seasons, train_points_model]
)
def test_error_names_column_missing_from_all_files(spark, tmp_path, job):
    content = f"{CSV_HEADER}\n{CSV_RECORD}".replace("entrou_em_campo", "jogou")
    with pytest.raises(MissingColumnsError, match="entrou_em_campo"):
        job(
            spark,
            write_tables(
                tmp_path,
                round_files=[make_round_file("a/data/2024/rodada-14.csv", content)],
            ),
        )


def test_incremental_load_ingests_each_file_once(spark, data_dir, tmp_path):
    landed_at_by_path = {
        row["file_path"]: row["landed_at"]
        for row in read_table_rows(data_dir, "round_files")
    }
    expected = [
        {
            "file_path": path,
            "run_no": 1 if landed_at_by_path[path] < datetime(2023, 10, 1) else 2,
            "year": records[0]["year"],
            "n_rows": len(records),
            "total_points": (
                sum(points)
                if (points := by_hand.non_null_values(records, "pontos_num"))
                else None
            ),
        }
        for path, records in by_hand.group_rows(
            by_hand.read_file_records(data_dir), lambda r: r["file_path"]
        ).items()
    ]
    assert_same_rows(
        ingest.resume_season_load(spark, data_dir, output=str(tmp_path)), expected
    )
    assert RawPanel(spark, str(tmp_path)).handled_files().count() == len(
        by_hand.read_parsed_files(data_dir)
    )


def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    spark, awkward_data, tmp_path
):
    with interrupted_at(publication=2), pytest.raises(Interrupted):
        ingest.resume_season_load(spark, awkward_data, output=str(tmp_path))
    ingest.resume_season_load(spark, awkward_data, cutoffs=[None], output=str(tmp_path))
    assert_same_rows(
        RawPanel(spark, str(tmp_path)).records(),
        by_hand.read_file_records(awkward_data),
    )


def test_incremental_load_detects_new_files_in_directory(spark, tmp_path):
    for round_no in (1, 2):
        root = write_round_files(
            tmp_path / "root",
            [
                make_round_file(
                    f"data/2024/rodada-{round_no}.csv", f"{CSV_HEADER}\n{CSV_RECORD}"
                )
            ],
        )
        runs = collect_rows(
            ingest.resume_season_load(
                spark, root, cutoffs=[None], output=f"{tmp_path}/out"
            )
        )
    assert sorted((row["run_no"], row["n_rows"]) for row in runs) == [(1, 1), (2, 1)]


def test_prepare_current_round_curates_only_that_round(spark, data_dir, tmp_path):
    records = by_hand.read_file_records(data_dir, r"/data/(2024)/rodada-14\.csv$")
    expected = []
    for row in run_sql(
        f"WITH {TRAINING_APPEARANCES_CTES} FROM appearances",
        write_panel_table(tmp_path, records),
    ):
        source = records[row.pop("row_id")]
        expected.append(
            {"file_path": source["file_path"], "record_no": source["record_no"]} | row
        )
    assert_same_rows(ingest.prepare_current_round(spark, data_dir), expected)


def test_prepare_current_round_accepts_explicit_file_path(spark, tmp_path):
    root = write_round_files(
        tmp_path,
        [
            make_round_file(name, f"{CSV_HEADER}\n{CSV_RECORD}")
            for name in ("nova (1).csv", "outra.csv")
        ],
    )
    [row] = collect_rows(
        ingest.prepare_current_round(spark, root, season=2025, files=["nova (1).csv"])
    )
    assert (row["file_path"], row["year"], row["apelido"], row["benefit_ratio"]) == (
        "nova (1).csv",
        2025,
        "ze",
        0.5,
    )


def test_explore_seasons_stores_each_report_and_returns_all_metrics(
    spark, data_dir, tmp_path
):
    panel_dir = write_panel_table(
        tmp_path / "panel", by_hand.read_file_records(data_dir)
    )
    metrics_df = explore_seasons(spark, data_dir, output=f"{tmp_path}/out")
    expected = []
    for report in REPORTS:
        rows = run_sql(get_reference_sql(report.name), panel_dir)
        assert_same_rows(
            read_versioned_table(spark, f"{tmp_path}/out/{report.name}"), rows
        )
        expected += [
            {
                "report": report.name,
                "subject": "/".join(row[name] for name in report.subject),
                "measure": measure,
                "value": None if row[measure] is None else float(row[measure]),
            }
            for row in rows
            for measure in report.measures
        ]
    assert sum(row["report"] != "value_ranking" for row in expected) == 86
    assert_same_rows(metrics_df, expected)


def test_audit_gives_every_file_a_status(spark, data_dir):
    expected = []
    for row in read_table_rows(data_dir, "round_files"):
        path_match = re.search(by_hand.ROUND_FILE_PATTERN, row["file_path"])
        parsed = (
            by_hand.parse_file(row["file_bytes"])
            if path_match
            else by_hand.ParsedFile("ignored")
        )
        is_loaded = parsed.status == "loaded"
        expected.append(
            {
                "file_path": row["file_path"],
                "status": parsed.status,
                "n_bytes": (
                    None if row["file_bytes"] is None else len(row["file_bytes"])
                ),
                "n_records": len(parsed.records) if is_loaded else None,
                "n_short": (
                    sum(len(record) < len(parsed.header) for record in parsed.records)
                    if is_loaded
                    else None
                ),
            }
        )
    assert_same_rows(ingest.audit_round_files(spark, data_dir), expected)


def test_missing_rounds_distinguish_gaps_from_future_rounds(spark, data_dir):
    matches = (
        re.match(f"(.*){by_hand.ROUND_FILE_PATTERN}", row["file_path"])
        for row in read_table_rows(data_dir, "round_files")
    )
    existing_rounds = {
        (match[1], int(match[2]), int(match[3])) for match in matches if match
    }
    expected = [
        {
            "root": root,
            "year": year,
            "round_no": round_no,
            "is_gap": any(
                (root, year, n) in existing_rounds for n in range(round_no, 39)
            ),
        }
        for root in {root for root, _, _ in existing_rounds}
        for year in (2022, 2023, 2024)
        for round_no in range(1, 39)
        if (root, year, round_no) not in existing_rounds
    ]
    assert_same_rows(ingest.missing_round_files(spark, data_dir), expected)


def test_header_drift_counts_files_and_column_positions(spark, data_dir):
    loaded_files = [
        (year, parsed.header)
        for _, year, parsed in by_hand.read_parsed_files(data_dir)
        if parsed.status == "loaded"
    ]
    expected = []
    for year, files in by_hand.group_rows(loaded_files, lambda file: file[0]).items():
        headers = [header for _, header in files]
        for name in set(FEED_COLUMNS).union(*headers):
            n_with_column = sum(name in header for header in headers)
            positions = {
                position
                for header in headers
                for position, column in enumerate(header)
                if column == name
            }
            counts = {
                "n_files": n_with_column,
                "n_without": len(headers) - n_with_column,
                "n_places": len(positions),
            }
            expected.append(
                {"year": year, "column_name": name, "required": name in FEED_COLUMNS}
                | counts
            )
    assert_same_rows(ingest.header_drift(spark, data_dir), expected)


def test_extra_columns_keep_every_published_value(spark, data_dir):
    expected = [
        {
            "file_path": row["file_path"],
            "record_no": record_no,
            "field_no": field_no,
            "year": year,
            "column_name": name,
            "value": raw_value,
        }
        for row, year, parsed in by_hand.read_parsed_files(data_dir)
        for record_no, record in enumerate(parsed.records, 1)
        for field_no, (name, raw_value) in enumerate(zip(parsed.header, record))
        if name not in FEED_COLUMNS and raw_value not in by_hand.NULL_MARKERS
    ]
    assert_same_rows(ingest.union_extra_columns(spark, data_dir), expected)


def test_quarantine_contains_cells_that_fail_to_cast(spark, data_dir):
    type_labels = {"bigint": "integer", "double": "number", "boolean": "flag"}
    expected = [
        {
            "file_path": row["file_path"],
            "record_no": record_no,
            "column_name": name,
            "expected": type_labels[data_type],
            "raw_value": raw_value,
        }
        for row, _, parsed in by_hand.read_parsed_files(data_dir)
        for record_no, record in enumerate(parsed.records, 1)
        for name, data_type in FEED_COLUMNS.items()
        if (raw_value := parsed.cell(record, name)) not in by_hand.NULL_MARKERS
        and by_hand.cast_cell(name, raw_value) is None
    ]
    assert expected
    assert_same_rows(ingest.quarantine_bad_cells(spark, data_dir), expected)
