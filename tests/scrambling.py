"""Build a copy of an input folder with synthetic data corruption for testing.

Only the feed guarantees are preserved: ingestion metadata is never null, and rows that share an ID are exact duplicates.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from govlake import defaults
from govlake.model.feeds import (
    ASSESSMENT_FEED,
    CARD_DELIVERIES,
    EXPORTED_TABLES,
    GOVERNANCE_FEED,
)
from govlake.model.tables import Table
from tests.building import write_parquet

NON_NULL_COLUMNS = {
    CARD_DELIVERIES: {
        "ingested_at",
        "ingestion_run_id",
        "source_file_path",
        "source_system",
    },
    ASSESSMENT_FEED: {"ingested_at", "risk_assessment_id"},
    GOVERNANCE_FEED: {"ingested_at"},
}
EDGE_CASE_VALUES = {
    str: ["", " ", "\U0001f600", "～", "_a/b%20=+", "a\tb"],
    Decimal: [
        Decimal(text)
        for text in (
            "99999999.99",
            "-99999999.99",
            "-0.01",
            "4.00",
            "7.00",
            "9.00",
            "-3.33",
        )
    ],
    datetime: [
        datetime(1500, 3, 1, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, timezone.utc),
        datetime(9999, 12, 1, tzinfo=timezone.utc),
        defaults.FEBRUARY_START,
        defaults.MID_MARCH,
        defaults.QUARTER_END,
    ],
}
EDGE_CASE_JSON_VALUES = [None] * 5 + [
    "word",
    "",
    " ",
    "true",
    "a\nb ",
    7,
    -3,
    2.5,
    True,
    [],
    {},
    [1, None],
    {"b": 1, "a": "x"},
]


def _scramble_json(value, rng: random.Random):
    def scramble_child(child):
        return (
            rng.choice(EDGE_CASE_JSON_VALUES)
            if rng.random() < 0.06
            else _scramble_json(child, rng)
        )

    if isinstance(value, dict):
        return {
            key: scramble_child(value[key])
            for key in rng.sample(list(value), len(value))
            if rng.random() > 0.02
        }
    if isinstance(value, list):
        duplicates = value[:1] if rng.random() < 0.2 else []
        return [scramble_child(item) for item in value + duplicates]
    return value


def _scramble_cell(
    column: str, value, sampled_value, nullable: bool, rng: random.Random
):
    draw = rng.random()
    if column.endswith("_json_text"):
        try:
            document = _scramble_json(json.loads(value), rng)
        except (TypeError, ValueError):
            return value
        return (
            value
            if draw < 0.4
            else json.dumps(
                document, ensure_ascii=draw < 0.7, indent=rng.choice([None, 1])
            )
        )
    if draw < 0.05 and nullable:
        return None
    if draw < 0.10:
        return sampled_value
    if draw < 0.13:
        return rng.choice(EDGE_CASE_VALUES.get(type(value), [value]))
    if draw < 0.6 and isinstance(value, datetime):
        return value.replace(
            day=1 + (value.day - 1) // 5 * 5, hour=0, minute=0, second=0, microsecond=0
        )
    return value


def _scramble_table(table: Table, rows: list[dict], rng: random.Random) -> list[dict]:
    is_feed = table in NON_NULL_COLUMNS
    id_column = table.columns[0] if is_feed else None
    rows = (
        list({row[id_column]: row for row in rows}.values())
        if is_feed
        else rows + rows[::3]
    )

    def scramble_value(column, value):
        if column == id_column:
            return value
        nullable = column not in NON_NULL_COLUMNS.get(table, ())
        return _scramble_cell(column, value, rng.choice(rows)[column], nullable, rng)

    scrambled = [
        {column: scramble_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    scrambled += scrambled[::10]
    return rng.sample(scrambled, len(scrambled))


def write_scrambled_copy(source: str, target: Path, seed: int) -> None:
    rng = random.Random(seed)
    for table in (*NON_NULL_COLUMNS, *EXPORTED_TABLES):
        rows = _scramble_table(
            table, pq.read_table(f"{source}/{table.name}.parquet").to_pylist(), rng
        )
        for part in range(3):
            write_parquet(
                target / f"{table.name}.parquet" / f"part-{part}.parquet",
                table,
                rows[part::3],
            )
