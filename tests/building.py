"""Builders for small test inputs. All agents, people and addresses in the tests are fictional."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from govlake.model.tables import Table


def day(day_number: float) -> datetime:
    """Convert a day number to a timestamp, where day 1 is 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(days=day_number - 1)


def _to_arrow_table(schema: StructType, rows: Iterable) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.fieldNames(), row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, table_or_ddl: Table | str, rows: Iterable
) -> DataFrame:
    """Create a DataFrame from tuples or dicts using a table or DDL schema. Missing dict keys become null."""
    schema = (
        table_or_ddl.schema
        if isinstance(table_or_ddl, Table)
        else StructType.fromDDL(table_or_ddl)
    )
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_parquet(path: Path, table: Table, rows: Iterable) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table.schema, rows), path)


def make_delivery(
    ingest_id: str, ingest_day: float, payload: dict | str | None, source: str = "north"
) -> dict:
    return {
        "ingest_id": ingest_id,
        "source_system": source,
        "source_file_path": f"drop/{source}/{ingest_id}.json",
        "payload_json_text": (
            json.dumps(payload) if isinstance(payload, dict) else payload
        ),
        "ingestion_run_id": "run-1",
        "ingested_at": day(ingest_day),
    }


def make_card(
    ingest_id: str, ingest_day: float, agent: str = "a", source: str = "north", **fields
) -> dict:
    return make_delivery(ingest_id, ingest_day, {"agent_id": agent, **fields}, source)


def make_revision(
    ingest_id: str, ingest_day: float, assessment: str, agent: str | None, **columns
) -> dict:
    ids = {
        "ingest_id": ingest_id,
        "risk_assessment_id": assessment,
        "agent_internal_id": agent,
    }
    return {**ids, "ingested_at": day(ingest_day), **columns}


def make_event(
    event_id: str, event_day: float | None, agent: str | None = "x", **columns
) -> dict:
    timestamps = {
        "event_ts": None if event_day is None else day(event_day),
        "ingested_at": day(event_day or 1),
    }
    return {
        "governance_event_id": event_id,
        "agent_internal_id": agent,
        **timestamps,
        **columns,
    }


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]):
    """Temporarily override `spark.sql.*` settings, restoring them on exit."""
    original_values = {name: spark.conf.get(f"spark.sql.{name}") for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(f"spark.sql.{name}", value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(f"spark.sql.{name}", value)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_at(monkeypatch, target, method_name: str, predicate=lambda *args: True):
    """Temporarily patch a method to raise `SimulatedCrash` instead of running when `predicate` matches the call."""
    original = getattr(target, method_name)

    def maybe_crash(*args, **kwargs):
        if predicate(*args):
            raise SimulatedCrash
        return original(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(target, method_name, maybe_crash)
        yield
