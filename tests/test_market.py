import json
import math
import random
from unittest import mock

import pytest

from roundstats.plans import market
from roundstats.schema import CURATED_COLUMNS, MARKET_COLUMNS
from roundstats.sources.market import extract_market_records, read_payloads
from roundstats.sources.stored import read_versioned_table
from roundstats.workspace import materialize_with
from tests import by_hand
from tests.made_up import lines, make_payload
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    read_table_rows,
    write_tables,
)

JSON_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}


def finite_or_none(number):
    return number if number is not None and math.isfinite(number) else None


def test_load_market_stores_records_and_reports_rejects(spark, data_dir, tmp_path):
    assert_same_rows(
        market.load_market(spark, data_dir, output=str(tmp_path)),
        by_hand.read_market_records(data_dir),
    )
    rejected = {
        row["payload_id"]: {
            "payload_id": row["payload_id"],
            "fetched_at": row["fetched_at"],
            "status": status,
        }
        for row in read_table_rows(data_dir, "market_payloads")
        if (status := by_hand.parse_payload(row)[0]) != "ok"
    }
    assert_same_rows(
        read_versioned_table(spark, f"{tmp_path}/rejected_payloads"),
        list(rejected.values()),
    )


def test_load_market_reads_json_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        market.load_market(spark, str(tmp_path))
    (tmp_path / "mercado.json").write_text(
        '{\n "atletas": [{"atleta_id": 1, "apelido": "Zé", "clube": {"id": 2}}]\n}'
    )
    (tmp_path / "cortado.json").write_text('{"atletas": [')
    [row] = collect_rows(market.load_market(spark, str(tmp_path)))
    assert (row["atleta_id"], row["apelido"], row["clube_id"]) == (1, "Zé", 2)


def test_flattened_key_collision_keeps_last_value(spark, tmp_path):
    expected_by_record = {
        '{"clube": {"id": 1}, "clube_id": 2}': 2,
        '{"clube_id": 2, "clube": {"id": 1}}': 1,
        '{"clube_id": 1, "clube": {"id": 2}, "clube_id": 3}': 3,
        '{"clube": {"id": 1, "id": 4}}': 4,
        '{"clube_id": 5, "clube": {}}': 5,
        '{"clube_id": 5, "clube": {"id": null}}': None,
        '{"clube_id": "9007199254740993"}': 9007199254740993,
    }
    data_dir = write_tables(
        tmp_path,
        market_payloads=[
            make_payload(1, f'{{"atletas": [{", ".join(expected_by_record)}]}}')
        ],
    )
    loaded = collect_rows(market.load_market(spark, data_dir).orderBy("record_no"))
    assert [row["clube_id"] for row in loaded] == list(expected_by_record.values())


@pytest.mark.parametrize(
    "prefix", ["", "sc", "scout", "scout_", "scout_G", "scout_x_", "other"]
)
def test_prefix_filter_matches_members_regardless_of_nesting(spark, tmp_path, prefix):
    record = '{"scout": {"G": 1, "A": 2, "x_y": 3}, "scout_GS": 4, "scout_x": {"z": 5}, "scouts": 6, "s": {"c": 7}}'
    names = [
        "s_c",
        "scout_A",
        "scout_G",
        "scout_GS",
        "scout_x_y",
        "scout_x_z",
        "scouts",
    ]
    data_dir = write_tables(
        tmp_path, market_payloads=[make_payload(1, f'{{"atletas": [{record}]}}')]
    )
    members = (
        extract_market_records(read_payloads(spark, data_dir), [], prefix)
        .first()
        .members
    )
    assert sorted(member.name for member in members) == [
        name for name in names if name.startswith(prefix)
    ]


def test_extreme_values_do_not_affect_other_fields(spark, tmp_path):
    # Synthetic adversarial input: an unpaired surrogate, numeric overflow, and excessive nesting.
    record = {
        "atleta_id": 1,
        "apelido": "a" + chr(0xD800),
        "preco_num": 10**400,
        "jogos_num": "1e999999999",
    }
    data_dir = write_tables(
        tmp_path,
        market_payloads=[make_payload(1, [record]), make_payload(2, "[" * 200_000)],
    )
    [row] = collect_rows(market.load_market(spark, data_dir))
    assert (row["atleta_id"], row["apelido"], row["preco_num"], row["jogos_num"]) == (
        1,
        "a?",
        None,
        None,
    )
    assert market.flatten_market_records(spark, data_dir).count() == 4


def test_numbers_are_parsed_without_precision_loss(spark, tmp_path):
    record = f'{{"atleta_id": 9007199254740993.0, "jogos_num": {"7" * 4400}, "rodada_id": 1.4E1, "clube_id": 1e-30, '
    record += '"status_id": -0.0, "apelido": "|5|", "posicao_id": -4, "tags": [1e400, "1|", {"|": "\\"|"}]}'
    data_dir = write_tables(
        tmp_path, market_payloads=[make_payload(1, f'{{"atletas": [{record}]}}')]
    )
    [row] = collect_rows(market.load_market(spark, data_dir))
    columns = (
        "atleta_id",
        "jogos_num",
        "rodada_id",
        "clube_id",
        "status_id",
        "apelido",
        "posicao_id",
    )
    assert [row[name] for name in columns] == [
        9007199254740993,
        None,
        14,
        None,
        0,
        "|5|",
        "-4",
    ]
    [tags] = collect_rows(
        market.flatten_market_records(spark, data_dir).where("name = 'tags'")
    )
    assert tags["json_value"] == '[1e400,"1|",{"|":"\\"|"}]'


def test_malformed_body_status_matches_strict_parser(spark, tmp_path):
    # Fuzz valid JSON bodies with random insertions, replacements and truncations.
    rng = random.Random(4)
    valid_bodies = [
        '{"atletas": [{"a": -1.5e1, "b": "x\\"y"}, 10, null], "c": {}}',
        '"text"',
        "10",
        "[]",
    ]
    bodies = [
        '{"atletas": []' + suffix
        for suffix in ("}]", '}, {"end": null}', ", 1: 2}", ', "atletas": 1}')
    ]
    for _ in range(3000):
        body = rng.choices(valid_bodies, [10, 1, 1, 1])[0]
        offset = rng.randrange(len(body) + 1)
        noise = "".join(rng.choices("{}[]\"'\\,:|-+.0e \n\f/", k=rng.randrange(3)))
        bodies.append(
            body[:offset] + noise + body[offset + rng.choice([0, 0, 1, 2, 99]) :]
        )
    data_dir = write_tables(
        tmp_path,
        market_payloads=[
            make_payload(payload_id, body) for payload_id, body in enumerate(bodies)
        ],
    )
    test_audit_gives_every_response_a_status(spark, data_dir)


def test_bodies_are_parsed_once_without_python_udfs(spark, small_data):
    plan = get_executed_plan(
        extract_market_records(
            read_payloads(spark, small_data), member_prefix=""
        ).where("atleta_id > 0")
    )
    assert plan.count("from_json(ArrayType(MapType") == 1
    assert not any(operator in plan for operator in ("Python", "Pandas", "Arrow"))


def test_records_are_parsed_once(spark, small_data):
    plan = get_executed_plan(
        extract_market_records(
            read_payloads(spark, small_data), columns=(), member_prefix=""
        )
    )
    # One from_json call for the record and one for its nested objects.
    assert plan.count("from_json(MapType") == 2


def test_key_drift_skips_value_conversion(spark, small_data):
    with mock.patch(
        "roundstats.operators.market.materialize_with", side_effect=materialize_with
    ) as materialize_spy:
        market.market_key_drift(spark, small_data)
    plan = get_executed_plan(materialize_spy.call_args.args[0])
    assert "from_json" in plan
    assert not any(
        field in plan for field in ("text_value", "number_value", "json_value")
    )


def test_key_drift_counts_empty_records_but_not_empty_responses(spark, tmp_path):
    # Synthetic responses: empty, malformed, HTTP error, duplicated, and with a null id.
    unusable_payloads = [
        make_payload(1, []),
        make_payload(2, [None, 5]),
        make_payload(3, None),
        make_payload(4, "{"),
        make_payload(5, [{"a": 1}], 0, 500),
    ]
    assert market.market_key_drift(
        spark, write_tables(tmp_path, market_payloads=unusable_payloads)
    ).isEmpty()
    colliding_payload = make_payload(
        6,
        '{"atletas": [{}, {"gato_mestre": 1, "b": {}}, {"a_b": 1, "a": {"b": 2, "b": "x"}}]}',
    )
    data_dir = write_tables(
        tmp_path,
        market_payloads=[
            colliding_payload,
            colliding_payload,
            make_payload(None, [{"a": None, "": []}]),
        ],
    )
    result_df = market.market_key_drift(spark, data_dir).select(
        "name", "kind", "n_records", "n_payloads", "share"
    )
    members = [("", "array"), ("a", "null"), ("a_b", "string")]
    assert sorted(map(tuple, result_df.collect())) == [
        (*member, 1, 1, 0.25) for member in members
    ]


def test_played_flag_is_derived_from_game_count(spark, tmp_path):
    def make_record(athlete_id, round_no, games, **overrides):
        defaults = {"preco_num": 12, "variacao_num": 2, "pontos_num": 5, "media_num": 5}
        return {
            "atleta_id": athlete_id,
            "apelido": "Zé",
            "rodada_id": round_no,
            "jogos_num": games,
            **defaults,
            **overrides,
        }

    initial = [
        make_record(1, 1, 1),
        make_record(1, 2, 2),
        make_record(1, 3, 2),
        make_record(1, 5, 3),
        make_record(2, 1, None),
        make_record(2, 2, 1),
    ]
    updates = [
        make_record(1, 2, 1),
        make_record(3, 1, 1, media_num=0),
        make_record(None, 1, 1),
    ]
    data_dir = write_tables(
        tmp_path,
        market_payloads=[
            make_payload(2, updates, 5),
            make_payload(1, initial),
            make_payload(1, initial),
        ],
    )
    result_df = market.curate_market_rounds(spark, data_dir)
    selected_df = result_df.select(
        "payload_id", "record_no", "year", "apelido", "rodada_id", "benefit_ratio"
    )
    assert sorted(map(tuple, selected_df.collect())) == [
        (1, 1, 2024, "ze", 1, 0.5),
        (1, 3, 2024, "ze", 3, 0.5),
    ]
    assert result_df.columns == ["payload_id", "record_no", "year", *CURATED_COLUMNS]


def test_play_rates_use_latest_record_for_next_round(spark, tmp_path):
    initial = [
        {"atleta_id": athlete_id, "rodada_id": 1, "status_id": 7}
        for athlete_id in range(1, 6)
    ]
    corrected = [{"atleta_id": 5, "rodada_id": 1, "status_id": None}]
    panel = lines(
        {"atleta_id": 1, "rodada_id": 2, "entrou_em_campo": False},
        {"atleta_id": 1, "rodada_id": 2},
        {"atleta_id": 2, "rodada_id": 2},
        {"atleta_id": 3, "rodada_id": 2},
        {"atleta_id": 4, "rodada_id": 3},
        {"atleta_id": 5, "rodada_id": 2, "year": 2023},
    )
    current_round_rows = lines(
        {"atleta_id": 2, "rodada_id": 2, "entrou_em_campo": False}
    )
    payloads = [
        make_payload(1, initial),
        make_payload(1, initial),
        make_payload(2, corrected, 1),
    ]
    data_dir = write_tables(
        tmp_path,
        market_payloads=payloads,
        player_rounds=panel,
        current_round=current_round_rows,
    )
    result_df = market.status_play_rates(spark, data_dir).orderBy("status_id")
    assert list(map(tuple, result_df.collect())) == [
        (None, 1, 0, 0, 1, None),
        (7, 4, 2, 1, 1, 2 / 3),
    ]


def test_audit_gives_every_response_a_status(spark, data_dir):
    expected = []
    for copies in by_hand.group_rows(
        read_table_rows(data_dir, "market_payloads"), lambda row: row["payload_id"]
    ).values():
        status, elements = by_hand.parse_payload(copies[0])
        n_objects = sum(isinstance(element, dict) for element in elements)
        expected.append(
            {
                "payload_id": copies[0]["payload_id"],
                "fetched_at": copies[0]["fetched_at"],
                "n_copies": len(copies),
                "status": status,
                "n_records": n_objects if status == "ok" else None,
                "n_other": len(elements) - n_objects if status == "ok" else None,
            }
        )
    assert_same_rows(market.audit_market_payloads(spark, data_dir), expected)


def test_flattening_preserves_every_member(spark, data_dir):
    expected = [
        {
            "payload_id": record["payload_id"],
            "record_no": record["record_no"],
            "name": name,
            "kind": (kind := JSON_TYPE_NAMES[type(value)]),
            "text_value": {"string": value, "boolean": json.dumps(value)}.get(kind),
            "number_value": float(value) if kind == "number" else None,
            "json_value": json.dumps(value) if kind in ("array", "object") else None,
        }
        for record, members in by_hand.read_flattened_records(data_dir)
        for name, value in members.items()
    ]
    actual = collect_rows(market.flatten_market_records(spark, data_dir))
    normalized = [
        row
        | {
            "json_value": row["json_value"]
            and json.dumps(json.loads(row["json_value"]))
        }
        for row in actual
    ]
    assert_same_rows(normalized, expected)


def test_key_drift_counts_members_by_json_type(spark, data_dir):
    records = by_hand.read_flattened_records(data_dir)
    members = [
        record | {"key": (name, JSON_TYPE_NAMES[type(value)])}
        for record, flattened in records
        for name, value in flattened.items()
    ]
    expected = [
        {
            "name": name,
            "kind": kind,
            "n_records": len(rows),
            "n_payloads": len({row["payload_id"] for row in rows}),
            "share": len(rows) / len(records),
            "first_seen": rows[0]["fetched_at"],
            "last_seen": rows[-1]["fetched_at"],
            "picked": name in MARKET_COLUMNS,
        }
        for (name, kind), rows in by_hand.group_rows(
            members, lambda row: row["key"]
        ).items()
    ]
    assert_same_rows(market.market_key_drift(spark, data_dir), expected)


def test_scout_totals_use_only_latest_record_per_athlete(spark, data_dir):
    latest_by_athlete = {
        record["atleta_id"]: (record, members)
        for record, members in by_hand.read_flattened_records(data_dir)
    }
    scouts = [
        (by_hand.label(record["posicao_id"]), name.removeprefix("scout_"), float(value))
        for athlete_id, (record, members) in latest_by_athlete.items()
        for name, value in members.items()
        if athlete_id is not None
        and name.startswith("scout_")
        and JSON_TYPE_NAMES[type(value)] == "number"
    ]
    expected = [
        {
            "posicao_id": position,
            "action": action,
            "n_athletes": len(rows),
            "total": sum(row[2] for row in rows),
            "highest": max(row[2] for row in rows),
        }
        for (position, action), rows in by_hand.group_rows(
            scouts, lambda scout: scout[:2]
        ).items()
    ]
    assert_same_rows(market.market_scout_totals(spark, data_dir), expected)


def test_value_picks_rank_within_each_position(spark, data_dir, like_a_large_run):
    appearances = [
        row
        for row in read_table_rows(data_dir, "player_rounds")
        if row["year"] in (2023, 2024)
        and row["entrou_em_campo"]
        and finite_or_none(row["pontos_num"]) is not None
    ]
    history = by_hand.group_rows(appearances, lambda row: row["atleta_id"])
    expected = []
    for record in by_hand.newest_records(data_dir):
        points = by_hand.non_null_values(
            history.get(record["atleta_id"], []), "pontos_num"
        )
        price = record["preco_num"]
        mean = sum(points) / len(points) if points else None
        expected.append(
            {
                "atleta_id": record["atleta_id"],
                "apelido": record["apelido"],
                "posicao_id": by_hand.label(record["posicao_id"]),
                "preco_num": price,
                "appearances": len(points),
                "mean_points": mean,
                "expected_ratio": (
                    mean / price
                    if len(points) > 15 and price is not None and price > 0
                    else None
                ),
                "rank": None,
            }
        )
    rankable = [row for row in expected if row["expected_ratio"] is not None]
    for position_rows in by_hand.group_rows(
        rankable, lambda row: row["posicao_id"]
    ).values():
        for rank, row in enumerate(
            sorted(
                position_rows,
                key=lambda r: (-round(r["expected_ratio"], 9), r["atleta_id"]),
            ),
            1,
        ):
            row["rank"] = rank
    assert_same_rows(market.market_value_picks(spark, data_dir), expected)


def test_reconciliation_covers_rounds_present_in_both_sources(spark, data_dir):
    def get_latest_prices(rows):
        prices = {
            (row["atleta_id"], row["rodada_id"]): finite_or_none(row["preco_num"])
            for row in rows
        }
        return {key: price for key, price in prices.items() if None not in key}

    season_rows = [
        row for row in read_table_rows(data_dir, "player_rounds") if row["year"] == 2024
    ]
    panel_prices = get_latest_prices(
        sorted(season_rows, key=lambda row: (row["published_at"], row["row_id"]))
    )
    market_prices = get_latest_prices(by_hand.read_market_records(data_dir))
    common_rounds = {round_no for _, round_no in panel_prices} & {
        round_no for _, round_no in market_prices
    }
    expected = []
    for key in (
        key
        for key in panel_prices.keys() | market_prices.keys()
        if key[1] in common_rounds
    ):
        market_price = market_prices.get(key)
        panel_price = panel_prices.get(key)
        is_match = market_price == panel_price or (
            None not in (market_price, panel_price)
            and abs(market_price - panel_price) <= 0.005
        )
        if key in panel_prices and key in market_prices:
            status = "match" if is_match else "differs"
        else:
            status = "market_only" if key in market_prices else "panel_only"
        expected.append(
            {
                "atleta_id": key[0],
                "rodada_id": key[1],
                "market_price": market_price,
                "panel_price": panel_price,
                "status": status,
            }
        )
    assert_same_rows(market.market_panel_reconcile(spark, data_dir), expected)
