"""Test each streaming job with out-of-order input, multiple micro-batches, an injected failure and two restarts."""

import itertools
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from roundstats.catalog import JOBS
from roundstats.sources.raw_panel import RawPanel
from roundstats.sources.stored import (
    ALL_PARTITIONS,
    VersionedTable,
    read_versioned_table,
)
from roundstats.streaming.running import TriggerConfig
from tests import by_hand
from tests.made_up import line, make_payload, make_round_file
from tests.support import (
    assert_same_rows,
    interrupted_at,
    collect_rows,
    run_sql,
    get_reference_sql,
    read_table_rows,
    write_tables,
    write_round_files,
)


def run_stream_with_faults(
    spark,
    tmp_path,
    job_name: str,
    data_dir: str,
    table_name: str,
    crash_at: int,
    **options,
):
    rows = read_table_rows(data_dir, table_name)
    random.Random(7).shuffle(rows)

    def run_job():
        return JOBS[job_name](
            spark,
            f"{tmp_path}/in",
            pace=TriggerConfig(files_per_batch=1),
            output=f"{tmp_path}/out",
            **options,
        )

    write_tables(tmp_path / "in", **{table_name: rows[0::3]})
    write_tables(tmp_path / "in", **{table_name: rows[1::3]})
    with interrupted_at(crash_at), pytest.raises(
        StreamingQueryException, match="Interrupted"
    ):
        run_job()
    run_job()
    write_tables(tmp_path / "in", **{table_name: rows[2::3]})
    return run_job()


@pytest.mark.parametrize(
    ("job", "crash_at"),
    [
        ("stream_latest_rounds", 2),
        ("stream_value_ranking", 4),
        ("stream_position_fits", 2),
    ],
)
def test_panel_streams_match_batch_result(spark, awkward_data, tmp_path, job, crash_at):
    result = run_stream_with_faults(
        spark, tmp_path, job, awkward_data, "player_rounds", crash_at
    )
    assert_same_rows(result, run_sql(get_reference_sql(job), awkward_data))


def test_round_files_are_ingested_exactly_once(spark, data_dir, tmp_path):
    totals_df = run_stream_with_faults(
        spark, tmp_path, "stream_round_files", data_dir, "round_files", crash_at=5
    )
    records = by_hand.read_file_records(data_dir)
    expected = []
    for (year, round_no), rows in by_hand.group_rows(
        records, lambda row: (row["year"], row["rodada_id"])
    ).items():
        played_rows = [row for row in rows if row["entrou_em_campo"]]
        points = by_hand.non_null_values(played_rows, "pontos_num")
        counts = {
            "n_files": len({row["file_path"] for row in rows}),
            "n_rows": len(rows),
            "n_played": len(played_rows),
        }
        expected.append(
            {
                "year": year,
                "rodada_id": round_no,
                **counts,
                "total_points": sum(points) if points else None,
            }
        )
    assert_same_rows(totals_df, expected)
    assert_same_rows(RawPanel(spark, f"{tmp_path}/out").records(), records)
    n_skipped = sum(
        parsed.status != "loaded"
        for _, _, parsed in by_hand.read_parsed_files(data_dir)
    )
    assert (
        read_versioned_table(spark, f"{tmp_path}/out/raw_panel_skipped_files").count()
        == n_skipped
    )


def test_new_files_in_directory_source_are_ingested(spark, awkward_data, tmp_path):
    files = read_table_rows(awkward_data, "round_files")
    for batch in (files[::2], files[1::2]):
        JOBS["stream_round_files"](
            spark, write_round_files(tmp_path / "root", batch), output=f"{tmp_path}/out"
        )
    assert_same_rows(
        RawPanel(spark, f"{tmp_path}/out").records(),
        by_hand.read_file_records(awkward_data),
    )


def test_market_latest_keeps_latest_record(spark, data_dir, tmp_path):
    latest_df = run_stream_with_faults(
        spark, tmp_path, "stream_market_latest", data_dir, "market_payloads", crash_at=4
    )
    assert_same_rows(latest_df, by_hand.newest_records(data_dir))
    invalid_ids = {
        row["payload_id"]
        for row in read_table_rows(data_dir, "market_payloads")
        if by_hand.parse_payload(row)[0] != "ok"
    }
    rejected_rows = collect_rows(
        read_versioned_table(spark, f"{tmp_path}/out/market_latest_rejected_payloads")
    )
    assert {row["payload_id"] for row in rejected_rows} == invalid_ids


@pytest.mark.parametrize(
    ("job", "source", "state", "arrival"),
    [
        (
            "stream_market_latest",
            "market_payloads",
            "market_latest",
            make_payload(999, [{"atleta_id": 1}], hours=999),
        ),
        ("stream_value_ranking", "player_rounds", "value_tallies", line(99_999)),
        (
            "stream_round_files",
            "round_files",
            "raw_panel_skipped_files",
            make_round_file("z/data/2024/rodada-1.csv", b""),
        ),
    ],
)
def test_small_batch_appends_only_new_rows(
    spark, awkward_data, tmp_path, job, source, state, arrival
):
    versions = []
    for rows in (read_table_rows(awkward_data, source), [arrival]):
        JOBS[job](
            spark,
            write_tables(tmp_path / "in", **{source: rows}),
            output=f"{tmp_path}/out",
        )
        versions.append(VersionedTable(spark, f"{tmp_path}/out/{state}"))
    before, after = versions
    assert (
        set(before.folders) < set(after.folders)
        and after.read_last_write(ALL_PARTITIONS).count() == 1
    )


def test_market_daily_counts_each_response_once(spark, data_dir, tmp_path):
    daily_groups = by_hand.group_rows(
        by_hand.read_market_records(data_dir),
        lambda r: (r["fetched_at"].date(), by_hand.label(r["posicao_id"])),
    )
    expected = []
    for (day, position), records in daily_groups.items():
        prices = by_hand.non_null_values(records, "preco_num")
        stat_values = (
            (min(prices), sum(prices) / len(prices), max(prices))
            if prices
            else (None, None, None)
        )
        price_stats = dict(zip(("min_price", "mean_price", "max_price"), stat_values))
        expected.append(
            {
                "market_day": day,
                "posicao_id": position,
                "n_records": len(records),
                **price_stats,
            }
        )
    assert_same_rows(
        run_stream_with_faults(
            spark,
            tmp_path,
            "stream_market_daily",
            data_dir,
            "market_payloads",
            crash_at=6,
        ),
        expected,
    )


def compute_expected_periods(data_dir):
    quotes = [
        r
        for r in by_hand.read_market_records(data_dir)
        if r["atleta_id"] is not None and r["preco_num"] is not None
    ]
    expected = []
    for athlete_id, records in by_hand.group_rows(
        quotes, lambda record: record["atleta_id"]
    ).items():
        periods = [
            list(group)
            for _, group in itertools.groupby(
                records, lambda record: record["preco_num"]
            )
        ]
        expected += [
            {
                "atleta_id": athlete_id,
                "period_no": period_no,
                "preco_num": period[0]["preco_num"],
                "valid_from": period[0]["fetched_at"],
                "valid_to": (
                    periods[period_no][0]["fetched_at"]
                    if period_no < len(periods)
                    else None
                ),
                "n_records": len(period),
            }
            for period_no, period in enumerate(periods, 1)
        ]
    return expected


def test_price_history_handles_late_arriving_data(
    spark, data_dir, tmp_path, like_a_large_run
):
    periods_df = run_stream_with_faults(
        spark, tmp_path, "stream_price_history", data_dir, "market_payloads", crash_at=6
    )
    assert_same_rows(periods_df, compute_expected_periods(data_dir))


def test_price_history_does_not_rewrite_unaffected_weeks(spark, data_dir, tmp_path):
    rows = sorted(
        read_table_rows(data_dir, "market_payloads"), key=lambda row: row["fetched_at"]
    )
    start, end = len(rows) // 2, len(rows) * 3 // 4
    on_time_rows = rows[start:end:2]
    late_rows = rows[start + 1 : end : 2]
    files_per_run = []
    for batch in (
        rows[:start],
        on_time_rows,
        rows[end:],
        [],
        late_rows + on_time_rows[:3],
    ):
        source_dir = write_tables(tmp_path / "in", market_payloads=batch)
        periods_df = JOBS["stream_price_history"](
            spark, source_dir, output=f"{tmp_path}/out"
        )
        files_per_run.append(set(periods_df.inputFiles()))
    assert_same_rows(periods_df, compute_expected_periods(data_dir))
    assert set.intersection(*files_per_run)


def test_streaming_scores_match_batch_scores(
    spark, awkward_data, saved_model, tmp_path
):
    streamed = run_stream_with_faults(
        spark,
        tmp_path,
        "stream_score_round",
        awkward_data,
        "current_round",
        2,
        model=saved_model,
    )
    streamed = collect_rows(streamed)
    played_ids = [
        row["row_id"]
        for row in read_table_rows(awkward_data, "current_round")
        if row["entrou_em_campo"]
    ]
    assert sorted(row["row_id"] for row in streamed) == sorted(played_ids)
    batch_rows = collect_rows(
        JOBS["score_current_round"](spark, awkward_data, model=saved_model).drop(
            "unseen"
        )
    )
    batch_row_ids = {row["row_id"] for row in batch_rows}
    assert len(batch_row_ids) < len(played_ids)
    assert_same_rows(
        [row for row in streamed if row["row_id"] in batch_row_ids], batch_rows
    )


@pytest.mark.parametrize("job", [name for name in JOBS if name.startswith("stream_")])
def test_stream_starts_with_empty_source(spark, saved_model, tmp_path, job):
    for table_name in (
        "player_rounds",
        "current_round",
        "round_files",
        "market_payloads",
    ):
        (tmp_path / f"{table_name}.parquet").mkdir()
    options = {"model": saved_model} if job == "stream_score_round" else {}
    assert JOBS[job](spark, str(tmp_path), **options).isEmpty()


def test_processing_time_trigger_keeps_ingesting_new_files(spark, tmp_path):
    data_dir = write_tables(tmp_path, player_rounds=[line(1)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            JOBS["stream_latest_rounds"],
            spark,
            data_dir,
            pace=TriggerConfig(interval="100 milliseconds"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            write_tables(tmp_path / "staging", player_rounds=[line(2, pontos_num=9.0)])
            [correction_file] = (tmp_path / "staging/player_rounds.parquet").iterdir()
            (tmp_path / "player_rounds.parquet/correction.parquet").hardlink_to(
                correction_file
            )
            # Call twice: the first call may return based on a directory listing that started before the file appeared.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert [
        (row["pontos_num"], row["n_deliveries"])
        for row in collect_rows(future.result())
    ] == [(9.0, 2)]
