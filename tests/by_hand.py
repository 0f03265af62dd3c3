"""Pure-Python reference parsers for round files and market responses, used to verify the Spark readers."""

import csv
import json
import math
import re
from dataclasses import dataclass, field

from roundstats.schema import FEED_COLUMNS, MARKET_COLUMNS, POSITION_LABELS
from tests.support import read_table_rows

ROUND_FILE_PATTERN = r"/data/(202[234])/rodada-([1-9]|[12][0-9]|3[0-8])\.csv$"
NULL_MARKERS = {None, "", "NA", "N/A", "NaN", "nan", "NULL", "null", "None"}


@dataclass
class ParsedFile:
    status: str
    header: list[str] = field(default_factory=list)
    records: list[list[str]] = field(default_factory=list)

    def cell(self, record: list[str], column: str) -> str | None:
        index = self.header.index(column) if column in self.header else len(record)
        return record[index] if index < len(record) else None


def parse_file(content: bytes | None) -> ParsedFile:
    if content is None:
        return ParsedFile("unread")
    try:
        lines = [
            line for line in re.split(r"\r?\n", content.decode("utf-8-sig")) if line
        ]
    except UnicodeDecodeError:
        return ParsedFile("undecodable")
    if not lines:
        return ParsedFile("empty")
    # An unclosed quote makes the CSV reader merge the next line into the same record.
    if any(len(list(csv.reader([line, "next"]))) == 1 for line in lines):
        return ParsedFile("unclosed_quote")
    header, *records = csv.reader(lines)
    if any(len(record) > len(header) for record in records):
        return ParsedFile("too_many_fields")
    columns = [
        name.replace("atletas.", "") or f"Unnamed: {index}"
        for index, name in enumerate(header)
    ]
    return ParsedFile("loaded", columns, records)


def read_parsed_files(
    data_dir: str, pattern: str = ROUND_FILE_PATTERN
) -> list[tuple[dict, int, ParsedFile]]:
    matches = (
        (row, re.search(pattern, row["file_path"]))
        for row in read_table_rows(data_dir, "round_files")
    )
    return [
        (row, int(match[1]), parse_file(row["file_bytes"]))
        for row, match in matches
        if match
    ]


def cast_cell(column: str, text: str | None):
    if text in NULL_MARKERS:
        return None
    data_type = FEED_COLUMNS[column]
    normalized = text.removesuffix(".0")
    try:
        if data_type == "bigint":
            return int(normalized) if abs(int(normalized)) < 2**63 else None
        if data_type == "double":
            return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None
    if data_type == "boolean":
        return {"1": True, "true": True, "0": False, "false": False}.get(
            normalized.lower()
        )
    return text if column == "apelido" else normalized


def read_file_records(data_dir: str, pattern: str = ROUND_FILE_PATTERN) -> list[dict]:
    return [
        {"file_path": row["file_path"], "record_no": record_no, "year": year}
        | {
            column: cast_cell(column, parsed_file.cell(record, column))
            for column in FEED_COLUMNS
        }
        for row, year, parsed_file in read_parsed_files(data_dir, pattern)
        for record_no, record in enumerate(parsed_file.records, 1)
    ]


def parse_payload(row: dict) -> tuple[str, list]:
    if row["http_status"] is None or row["http_status"] >= 400:
        return "no_response" if row["http_status"] is None else "http_error", []
    try:
        document = json.loads(row["body"])
        json.dumps(document, allow_nan=False)
    except (TypeError, ValueError):
        return "bad_json", []
    has_list = isinstance(document, dict) and isinstance(document.get("atletas"), list)
    return ("ok", document["atletas"]) if has_list else ("no_list", [])


def read_flattened_records(data_dir: str) -> list[tuple[dict, dict]]:
    """Return a (typed row, flattened fields) pair for each record, after deduplicating responses by `payload_id`."""
    records = []
    for row in {
        row["payload_id"]: row for row in read_table_rows(data_dir, "market_payloads")
    }.values():
        for record_no, element in enumerate(parse_payload(row)[1], 1):
            if isinstance(element, dict):
                flat_fields = {}
                for name in (name for name in element if name != "gato_mestre"):
                    value = element[name]
                    if isinstance(value, dict):
                        flat_fields.update(
                            {
                                f"{name}_{nested_name}": nested_value
                                for nested_name, nested_value in value.items()
                            }
                        )
                    else:
                        flat_fields[name] = value
                key_fields = {
                    "payload_id": row["payload_id"],
                    "record_no": record_no,
                    "fetched_at": row["fetched_at"],
                }
                typed_fields = {
                    name: _cast_field(data_type, flat_fields.get(name))
                    for name, data_type in MARKET_COLUMNS.items()
                }
                records.append((key_fields | typed_fields, flat_fields))
    return sorted(
        records,
        key=lambda pair: (
            pair[0]["fetched_at"],
            pair[0]["payload_id"],
            pair[0]["record_no"],
        ),
    )


def read_market_records(data_dir: str) -> list[dict]:
    """Return the typed market records, oldest first."""
    return [record for record, _ in read_flattened_records(data_dir)]


def newest_records(data_dir: str) -> list[dict]:
    return list(
        {
            r["atleta_id"]: r
            for r in read_market_records(data_dir)
            if r["atleta_id"] is not None
        }.values()
    )


def label(position: str | None) -> str | None:
    return POSITION_LABELS.get(position, position)


def group_rows(rows, key_func) -> dict:
    groups = {}
    for row in rows:
        groups.setdefault(key_func(row), []).append(row)
    return groups


def non_null_values(rows: list[dict], column: str) -> list:
    return [row[column] for row in rows if row[column] is not None]


def _cast_field(data_type: str, value):
    if type(value) not in (int, float, str):
        return None
    if data_type == "string":
        return None if isinstance(value, float) else str(value)
    try:
        number = float(value)
    except ValueError:
        return None
    if data_type == "double":
        return number if math.isfinite(number) else None
    return int(number) if number.is_integer() and abs(number) < 2**63 else None
