"""Helpers for comparing results as multisets of rows."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value


def row_multiset(rows, *columns: str) -> Counter:
    """Return the rows of a DataFrame, Arrow table or list as a multiset of tuples, with timestamps in UTC."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).toArrow()
    if isinstance(rows, pa.Table):
        rows = (rows.select(columns) if columns else rows).to_pylist()
    return Counter(map(_normalize_value, rows))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: pa.Table, sql: str, data_dir: str, all_columns: bool = True
) -> None:
    expected = run_sql(sql, data_dir)
    if all_columns:
        assert result.column_names == expected.column_names
    actual_rows = row_multiset(result, *expected.column_names)
    expected_rows = row_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:2]}; {len(missing)} missing: {missing[:2]}"
