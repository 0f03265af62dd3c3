"""Test input rows. All names, numbers, files and API responses are synthetic, and many are deliberately malformed."""

import json
import math
import random
from datetime import datetime, timedelta

from roundstats.schema import FEED_COLUMNS

START_TIME = datetime(2024, 4, 1)
CSV_HEADER = ",".join(f"atletas.{name}" for name in FEED_COLUMNS)
CSV_RECORD = "Zé,1,1,262,5,12.0,2.0,5.0,1,5.0,True"

COMMON_NICKNAME = "Zé Comum"
NICKNAMES = [
    "João Pedro",
    "JOÃO PEDRO",
    "Joa\N{COMBINING TILDE}o Pedro",
    "Søren Łoß",
    "Æsir Œuf",
    " Đặng  Vũ ",
    "Жуков",
    "ルメソカ",
    'Di "Rei", Jr.',
    "nan",
    "back`tick",
    "",
    None,
    *(f"Atleta {i}" for i in range(25)),
]


def line(row_id: int, **overrides) -> dict:
    """Build a valid current-season panel row for an athlete who played, with optional column overrides."""
    defaults = {
        "row_id": row_id,
        "year": 2024,
        "apelido": "Zé",
        "atleta_id": 1,
        "rodada_id": 1,
        "clube_id": 262,
        "posicao_id": "5",
        "status_id": 7,
        "preco_num": 12.0,
        "variacao_num": 2.0,
        "media_num": 5.0,
        "jogos_num": 1,
        "pontos_num": 5.0,
        "entrou_em_campo": True,
        "published_at": START_TIME,
    }
    return defaults | overrides


def lines(*row_overrides: dict) -> list[dict]:
    return [
        line(row_id, **overrides) for row_id, overrides in enumerate(row_overrides, 1)
    ]


def make_round_file(
    path: str, content: str | bytes | None, landed_at: datetime = START_TIME
) -> dict:
    encoded = content.encode() if isinstance(content, str) else content
    return {"file_path": path, "landed_at": landed_at, "file_bytes": encoded}


def make_payload(
    payload_id: int,
    body: list | str | None,
    hours: int = 0,
    http_status: int | None = 200,
) -> dict:
    """Build an API response row from raw body text or a list of athlete records."""
    text = json.dumps({"atletas": body}) if isinstance(body, list) else body
    fetched_at = START_TIME + timedelta(hours=hours)
    return {
        "payload_id": payload_id,
        "fetched_at": fetched_at,
        "http_status": http_status,
        "body": text,
    }


def generate_edge_case_panel(n_rows: int = 4000, seed: int = 1) -> list[dict]:
    """Generate skewed panel rows with nulls, NaN, ties and duplicates.

    One nickname and one club each account for about a third of the rows.
    """
    rng = random.Random(seed)
    rows = []
    for row_id in rng.sample(range(-50, 3 * n_rows), n_rows):
        if rows and rng.random() < 0.05:
            rows.append(rng.choice(rows) | {"row_id": row_id})
        else:
            rows.append(_corrupt_row(_generate_random_panel_row(row_id, rng), rng))
    return rows


def generate_edge_case_round() -> list[dict]:
    rng = random.Random(2)
    rows = [
        _corrupt_row(
            _generate_random_panel_row(n, rng) | {"rodada_id": rng.choice([6, 14, 14])},
            rng,
        )
        for n in range(150)
    ]
    new_athlete_rows = [
        line(200, apelido="Novato", atleta_id=900, clube_id=901, posicao_id="9"),
        line(
            201,
            apelido=COMMON_NICKNAME,
            atleta_id=902,
            clube_id=90,
            rodada_id=0,
            variacao_num=-0.0,
            pontos_num=0.0,
        ),
    ]
    return rows + new_athlete_rows


def generate_edge_case_files() -> list[dict]:
    reversed_columns_csv = "\n".join(
        ",".join(reversed(text.split(","))) for text in (CSV_HEADER, CSV_RECORD)
    )
    long_name = 'longo, ""muito"" ' * 5000
    contents = {
        "a/data/2023/rodada-1.csv": f"{CSV_HEADER}\n{CSV_RECORD}\n{CSV_RECORD}\n",
        "a/data/2023/rodada-2.csv": reversed_columns_csv,
        "a/data/2023/rodada-3.csv": "apelido,atleta_id\nLéo,7\n",
        "a/data/2023/rodada-5.csv": b"",
        "a/data/2023/rodada-6.csv": f"{CSV_HEADER}\n{CSV_RECORD}\n{CSV_RECORD},\n",
        "a/data/2023/rodada-7.csv": f"{CSV_HEADER}\nCurto,2\n \n,\n",
        "a/data/2023/rodada-8.csv": f"{CSV_HEADER}\n{CSV_RECORD}\n".encode("latin-1"),
        "a/data/2023/rodada-9.csv": f'{CSV_HEADER}\n{CSV_RECORD},,\n"Cortado, no ""meio""',
        "a/data/2023/rodada-10.csv": None,
        "a/data/2023/rodada-11.csv": CSV_HEADER,
        "a/data/2023/rodada-12.csv": "\r\n\n".encode("utf-8-sig"),
        "a/data/2023/rodada-13.csv": f"\r\n{CSV_HEADER}\r\n\r\n{CSV_RECORD}\r\n{CSV_RECORD}".encode(
            "utf-8-sig"
        ),
        "a/data/2023/rodada-14.csv": f'{CSV_HEADER}\n"Em duas\nlinhas",1\n',
        "a/data/2023/rodada-38.csv": f'{CSV_HEADER}\n"{long_name}",3\nO"Neil,4\n"NA",5\n" NA",6\n',
        "a/data/2024/rodada-1.csv": f',{CSV_HEADER},resumo.atletas.nota,G,G,atletas.\n0,{CSV_RECORD}," x ",NaN,2,z\n1,Zé\n',
        "a/data/2024/rodada-2.csv": "\n".join(
            [
                CSV_HEADER,
                '"a ""b"", c",1.0,2.0,"262",5.0,NA,"7,25",inf,1.5,-,1.0',
                "None,99999999999999999999,-3,?,4 ,1e2,.5,1e999,1.00,1d,tRuE",
                '"",,N/A,null,ATA,-0.0,nan,NULL,5e0,0x10,yes',
                "5.0,1,1,1,1,1,1,1,1,1,0.0",
            ]
        ),
        "a/data/2024/rodada-3.csv": "apelido,Apelido,atletas.apelido, atleta_id\num,dois,três,4\n",
        "a/data/2024/rodada-14.csv": f"{CSV_HEADER}\n{CSV_RECORD}\nZero,2,14,1,1,5,0,1.5,1,1,1\nZERO,2,13,1,1,5,0,-1.5,1,1,1\n",
        "b/c/data/2024/rodada-14.csv": f"{CSV_HEADER}\nBanco,3,14,1,1,5,0,1,1,1,False\n,,14,,,5,5,0,1,1,TRUE\n",
        "b/c/data/2022/rodada-20.csv": "outra coisa\nqualquer\n",
        "a/data/2021/rodada-1.csv": f"{CSV_HEADER}\n{CSV_RECORD}\n",
        "a/data/2024/rodada-39.csv": f"{CSV_HEADER}\n{CSV_RECORD}\n",
        "a/data/2024/rodada-07.csv": f"{CSV_HEADER}\n{CSV_RECORD}\n",
        "a/data/2024/Rodada-4.csv": f"{CSV_HEADER}\n{CSV_RECORD}\n",
        "a/data/2024/rodada-3 copia+100%.csv": f"{CSV_HEADER}\n{CSV_RECORD}\n",
        "a/data/2024/notas.txt": "lembrete\nrever a rodada\n",
        "a/data/2024/velho/rodada-4.csv": f"{CSV_HEADER}\n{CSV_RECORD}\n",
        "d/metadata/2024/rodada-4.csv": None,
    }
    first_landed_at = datetime(2023, 9, 25)
    return [
        make_round_file(path, content, first_landed_at + timedelta(days=n))
        for n, (path, content) in enumerate(contents.items())
    ]


def generate_edge_case_payloads() -> list[dict]:
    rng = random.Random(3)
    bodies = [
        None,
        "",
        "<html>503</html>",
        '{"atletas": [{"atleta_id": 1',
        '{"atletas": []} and more',
        '{"atletas": [{"preco_num": NaN}]}',
        "{'atletas': []}",
        "null",
        '[{"atletas": []}]',
        '{"Atletas": [], "mercado": {"atletas": []}}',
        '{"atletas": "[]"}',
        '{"atletas": null}',
        '{"atletas": []}',
        ' {\n "atletas" : [ null, 1, "{}", [{}], {} ] } ',
        '{"atletas": [{"apelido": "João", "atleta_id": "2", "preco_num": "7.5", "jogos_num": 3.0}]}',
        '{"atletas": [{"clube": {"id": 1}, "clube_id": 2}, {"clube_id": 2, "clube": {"id": null}}]}',
        [
            {
                "atleta_id": 3,
                "scout": {},
                "tags": [1, "a"],
                "extra": {"fundo": {"y": 1}, "vazio": {}, "sim": True},
            },
            {
                "atleta_id": 4,
                "gato_mestre": 1,
                "outro": {"gato_mestre": 2},
                "Preco_num": 1,
                "scout_G": 9,
            },
            {
                "atleta_id": 4.5,
                "apelido": 10,
                "posicao_id": 1.5,
                "preco_num": True,
                "jogos_num": "s/d",
            },
            {
                "atleta_id": 2**63,
                "apelido": ["x"],
                "media_num": "inf",
                "pontos_num": "1e1",
                "rodada_id": "5.0",
            },
        ],
    ]
    rows = [
        make_payload(payload_id, body, hours=400 + payload_id)
        for payload_id, body in enumerate(bodies, 1)
    ]
    for payload_id in range(100, 160):
        status = rng.choice([200] * 8 + [399, 400, None])
        rows.append(
            make_payload(
                payload_id,
                [_generate_random_record(rng) for _ in range(12)],
                12 * rng.randrange(30),
                status,
            )
        )
    return rows + rng.sample(rows, 15) + [rows[-1]] * 20


def _generate_random_panel_row(row_id: int, rng: random.Random) -> dict:
    athlete_id = rng.randrange(60)
    year = rng.choice(
        [2021, 2022, 2023, 2023, 2023]
        + ([2024, 2024, 2024, 2025] if athlete_id % 7 else [])
    )
    nickname = NICKNAMES[athlete_id % len(NICKNAMES)]
    is_renamed = year < 2024 and rng.random() < 0.1
    price = round(rng.uniform(1, 20), 2)
    price_change = round(rng.gauss(0, 1), 2)
    points = round(rng.gauss(price / 3, 2) + (30 if rng.random() < 0.01 else 0), 1)
    return line(
        row_id,
        year=year,
        apelido=(
            f"ATLETA {athlete_id // 2}"
            if is_renamed
            else COMMON_NICKNAME if athlete_id >= 40 else nickname
        ),
        atleta_id=athlete_id,
        rodada_id=rng.choice([0, 1, 2, 3, 4, 6, 7, 8, 38, 55]),
        clube_id=(
            999
            if year < 2024 and rng.random() < 0.1
            else rng.choice([90, 90, 262, 1371, -4, 7])
        ),
        posicao_id=["1", "2", "3", "4", "mei", "5", "ATA", "7", "4 "][athlete_id % 9],
        preco_num=price_change if rng.random() < 0.02 else price,
        variacao_num=price_change,
        media_num={15: 0.0, 16: None, 45: 0.0}.get(
            athlete_id, round(rng.gauss(price / 3, 1), 2)
        ),
        pontos_num={17: 0.0, 18: 0.0, 19: None}.get(athlete_id, points),
        entrou_em_campo=rng.random() < 0.85,
        published_at=START_TIME + timedelta(days=rng.randrange(4)),
    )


def _corrupt_row(row: dict, rng: random.Random) -> dict:
    for column, dtype in FEED_COLUMNS.items():
        if rng.random() < 0.02:
            row[column] = (
                rng.choice([None, math.nan, math.inf, -math.inf])
                if dtype == "double"
                else None
            )
    return row


def _generate_random_record(rng: random.Random) -> dict:
    athlete_id = rng.choice([1] * 20 + [None, 700] + list(range(2, 45)))
    return {
        "atleta_id": athlete_id,
        "apelido": rng.choice(NICKNAMES),
        "rodada_id": rng.choice([3, 4, 5, None]),
        "clube_id": 262,
        "posicao_id": rng.choice([1, 1, 1, 4, "mei", 7, None]),
        "preco_num": rng.choice([5.0, 5.0, 5.0, 5.0, 6.5, 0, -1, None, "s/d"]),
        "scout": rng.choice(
            [None, {}, {"G": rng.randrange(5), "g": 1, "A": "2"}, {"DS": 1.5}]
        ),
    }
