"""Compact the small files that frequent loads leave in daily partitions, and report compaction statistics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    flatten,
    input_file_name,
    lit,
    size,
)

from govlake.functions.times import utc_day
from govlake.model.tables import Table
from govlake.operators.frames import union_all
from govlake.operators.joins import null_safe_join
from govlake.session import run_concurrently
from govlake.sources.lake import TARGET_FILE_BYTES, Lake
from govlake.sources.scratch import Scratch

LOAD_INTERVAL_SECONDS = 6 * 3600


def compact(
    lake: Lake, tables: Sequence[Table], target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact the tables concurrently without changing any rows. Rerunning completes an interrupted compaction."""
    run_concurrently(
        lake.spark, [partial(lake.compact, table, target_bytes) for table in tables]
    )


def _get_daily_file_stats(lake: Lake, table: Table) -> DataFrame:
    load_interval = expr(
        f"coalesce(floor(unix_seconds({table.day_of}) / {LOAD_INTERVAL_SECONDS}), 0) AS load"
    )
    files = lake.read(table).select(
        utc_day(table.day_of).alias("day"),
        load_interval,
        input_file_name().alias("file"),
    )
    file_size = (
        lit(0).cast("long") if lake.is_unused(table) else col("_metadata.file_size")
    )
    return (
        files.withColumn("size", file_size)
        .groupBy("day", "file", "size")
        .agg(collect_set("load").alias("loads"))
        .groupBy(lit(table.name).alias("table_name"), "day")
        .agg(
            size(array_distinct(flatten(collect_set("loads")))).alias("load_count"),
            count("*").alias("files_before"),
            F.sum("size").alias("bytes_before"),
        )
    )


def _get_daily_content_stats(lake: Lake, table: Table) -> DataFrame:
    return (
        lake.read(table)
        .select(table.columns[0], table.day_of, input_file_name().alias("file"))
        .groupBy(
            lit(table.name).alias("table_name"), utc_day(table.day_of).alias("day")
        )
        .agg(
            count_distinct("file").alias("files_after"),
            count("*").alias("row_count"),
            count_distinct(table.columns[0]).alias("id_count"),
            F.min(table.day_of).alias("first_ts"),
            F.max(table.day_of).alias("last_ts"),
        )
    )


def compact_and_report(
    lake: Lake, tables: Sequence[Table], target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact day-partitioned tables and return statistics for each non-empty partition.

    Six-hour load intervals, files and bytes are counted before compaction. The file count, row count, distinct count
    of the first column and timestamp range are read from storage afterwards.
    """
    stats_before = Scratch(lake.spark).keep(
        union_all(_get_daily_file_stats(lake, table) for table in tables)
    )
    compact(lake, tables, target_bytes)
    return null_safe_join(
        stats_before,
        union_all(_get_daily_content_stats(lake, table) for table in tables),
        ["table_name", "day"],
    )
