"""Read and write day-partitioned Parquet tables under a single storage root."""

from __future__ import annotations

import json
import logging
import secrets
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import accumulate, groupby
from math import ceil
from threading import Lock

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    expr,
    lit,
    posexplode,
    spark_partition_id,
    split,
    unhex,
)
from pyspark.sql.types import StructType

from govlake.functions.hashing import record_hash
from govlake.functions.times import as_utc, timestamp_literal, utc_day
from govlake.model.tables import Table, build_schema
from govlake.operators.frames import conform_to_schema, create_empty_df, union_all
from govlake.operators.joins import anti_join, semi_join
from govlake.operators.repeats import deduplicate_new_rows, split_possible_duplicates
from govlake.sources.folders import EMPTY_PARTITION, Folder, TemporaryFolder
from govlake.sources.scratch import Scratch

log = logging.getLogger(__name__)

DAY = "p_day"
UNDATED = EMPTY_PARTITION
TARGET_FILE_BYTES = 128 * 2**20
# Below this size, shuffling a batch is cheaper than the extra passes needed to avoid the shuffle.
LARGE_BATCH_BYTES = 16 * 2**20

_COMPACTION_FILE_THRESHOLD = 4
_MIN_AVG_FILE_BYTES = 4 * 2**20
_FILE = "p_file"
_FILES_PER_REWRITE = 128


def _day_partition_value(table: Table) -> Column:
    """Return each row's partition value. An unpartitioned table is treated as a single `UNDATED` partition."""
    undated = lit(UNDATED)
    return (
        coalesce(utc_day(table.day_of).cast("string"), undated)
        if table.day_of
        else undated
    )


def collect_partition_days(table: Table, df: DataFrame) -> set[str]:
    """Collect the distinct partition days in `df`. The result size is bounded by the date range, not the row count."""
    return {
        day for (day,) in df.select(_day_partition_value(table)).distinct().collect()
    }


def find_differing_days(table: Table, left: DataFrame, right: DataFrame) -> set[str]:
    """Return the days on which two DataFrames differ, counting duplicates. Shuffles row hashes instead of full rows."""
    digest_columns = [
        _day_partition_value(table).alias("day"),
        unhex(record_hash(*table.columns)).alias("digest"),
    ]
    signed_df = left.select(*digest_columns, lit(1).alias("sign")).union(
        right.select(*digest_columns, lit(-1))
    )
    unmatched_df = (
        signed_df.groupBy("day", "digest")
        .agg(F.sum("sign").alias("net"))
        .filter("net != 0")
    )
    return {day for (day,) in unmatched_df.select("day").distinct().collect()}


@dataclass(frozen=True)
class BatchLayout:
    """A batch's partition days, uncompressed size in bytes, and output file count if written without a shuffle."""

    days: frozenset[str]
    size: int
    files: int

    @classmethod
    def of(cls, table: Table, df: DataFrame) -> BatchLayout:
        size_exprs = [
            f"coalesce(octet_length(`{name}`), 0L)" if dtype == "string" else "8"
            for name, dtype in df.dtypes
        ]
        row_size = expr(" + ".join(size_exprs)).alias("size")
        sizes_df = df.select(
            _day_partition_value(table).alias("day"),
            spark_partition_id().alias("task"),
            row_size,
        )
        stats = (
            sizes_df.groupBy("day")
            .agg(F.sum("size").alias("size"), count_distinct("task").alias("files"))
            .collect()
        )
        return cls(
            frozenset(row.day for row in stats),
            sum(row.size for row in stats),
            sum(row.files for row in stats),
        )

    @property
    def is_large(self) -> bool:
        return self.size >= LARGE_BATCH_BYTES

    @property
    def needs_gathering(self) -> bool:
        """Whether to rebalance the batch by day before writing.

        False for a large batch that already produces few or large enough files, such as one in arrival order.
        """
        max_files = max(
            _COMPACTION_FILE_THRESHOLD * len(self.days),
            self.size // _MIN_AVG_FILE_BYTES,
        )
        return not self.is_large or self.files > max_files


def _rebalance_by_day(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance by day, so a small partition is written by one task and a large one is split across tasks."""
    return df.withColumn(DAY, utc_day(table.day_of)).hint("rebalance", DAY)


def _assign_output_files(
    table: Table, stored_df: DataFrame, target_bytes: int
) -> DataFrame:
    """Assign each stored row to a compacted output file without shuffling the rows.

    Each day's cumulative file size is split into equal byte ranges, one per output file. The rows of an input file
    that crosses a boundary are distributed over the ranges it overlaps.
    """
    file_columns = {
        "_day": _day_partition_value(table),
        "_path": col("_metadata.file_path"),
        "_size": col("_metadata.file_size"),
    }
    indexed_df = stored_df.withColumns(
        {**file_columns, "_row": col("_metadata.row_index")}
    )
    day_window = Window.partitionBy("_day")
    offset_columns = {
        "_end": F.sum("_size").over(day_window.orderBy("_path")),
        "_total": F.sum("_size").over(day_window),
    }
    offsets_df = (
        indexed_df.select(*file_columns)
        .distinct()
        .withColumns(offset_columns)
        .drop("_day", "_size")
    )
    file_index = expr(
        f"floor((_end - 1 - pmod(xxhash64(_row), _size)) / _total * ceil(_total / {target_bytes}))"
    )
    file_id = concat_ws("-", "_day", file_index)
    return indexed_df.join(broadcast(offsets_df), "_path").select(
        *table.columns, file_id.alias(_FILE)
    )


def _read_staged_partitions(
    table: Table, folder: Folder, dir_names: Sequence[str]
) -> DataFrame:
    """Read each staged directory as one Spark partition, shuffling only if there are too many scans for one plan."""
    spark = folder.spark
    if len(dir_names) > 2 * _FILES_PER_REWRITE:
        staged_df = spark.read.schema(
            StructType([*table.schema, *build_schema(_FILE)])
        ).parquet(folder.uri)
        task_ids_df = spark.range(1).select(
            posexplode(split(lit("/".join(dir_names)), "/")).alias("_task", "_name")
        )
        assigned_df = staged_df.join(
            broadcast(task_ids_df), concat(lit(f"{_FILE}="), _FILE) == col("_name")
        )
        return assigned_df.select(*table.columns, "_task").repartitionById(
            len(dir_names), "_task"
        )
    dfs = [
        spark.read.schema(table.schema).parquet(f"{folder.uri}/{name}").coalesce(1)
        for name in dir_names
    ]
    while len(dfs) > 1:
        dfs = [union_all(dfs[start : start + 2]) for start in range(0, len(dfs), 2)]
    # Spark runs a union of single-partition inputs as one task. Adding an empty multi-partition input prevents that.
    return dfs[0].union(
        conform_to_schema(
            spark.range(0, 2, 1, 2).filter("id < 0").select(), table.schema
        )
    )


class Lake:
    """Parquet tables stored at `<root>/<layer>/<table>/p_day=<UTC day>`, for use by one process at a time.

    Partition values are ISO dates. Parquet has no row-level updates, so a change rewrites the affected partitions.
    The new data is fully staged before any existing file is modified, and an interrupted rewrite is recovered from
    the staged copy the next time the table is accessed. Other processes must read through a `LakeReader`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self._catalog_names: dict[Table, str] = {}
        self._locks: dict[Table, Lock] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared checkpoint directory. It is deleted when the application exits."""
        return cls(spark, Scratch(spark).uri)

    def location(self, table: Table) -> str:
        return f"{self.root.uri}/{table.layer}/{table.name}"

    def stored_days(self, table: Table) -> set[str]:
        self._finish_interrupted_rewrites(table)
        return self._listed_days(table)

    def is_unused(self, table: Table) -> bool:
        return not self.stored_days(table)

    def read(self, table: Table, days: Collection[str] | None = None) -> DataFrame:
        """Read the declared columns from all partitions, or only from `days` without listing the others' files."""
        stored_days = self.stored_days(table)
        selected_days = stored_days if days is None else stored_days.intersection(days)
        if not selected_days:
            return create_empty_df(self.spark, table.schema)
        paths = (
            [self.location(table)]
            if selected_days == stored_days
            else [self._day_path(table, day) for day in sorted(selected_days)]
        )
        return self.spark.read.schema(table.schema).parquet(*paths).drop(DAY)

    def read_range(self, table: Table, start: datetime, end: datetime) -> DataFrame:
        """Read the rows whose partition timestamp is in `[start, end)`."""
        first_day = as_utc(start).date()
        last_day = (as_utc(end) - timedelta(microseconds=1)).date()
        days = [
            day
            for day in self.stored_days(table)
            if first_day.isoformat() <= day <= last_day.isoformat()
        ]
        timestamp = col(table.day_of)
        return self.read(table, days).filter(
            (timestamp >= timestamp_literal(start))
            & (timestamp < timestamp_literal(end))
        )

    def read_around(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read the partitions containing a row that matches `keys_df`. Only key columns are scanned in the others."""
        can_prune = table.day_of and not self.is_unused(table)
        return self.read(
            table, self.days_matching(table, keys_df) if can_prune else None
        )

    def append(self, table: Table, df: DataFrame, gather: bool = True) -> None:
        """Append `df`. If `gather` is False, the rebalance shuffle is skipped and each task writes a file per day."""
        self._finish_interrupted_rewrites(table)
        # With the default attempt id, this commit would also publish orphaned files from a killed job.
        attempt_id = secrets.randbelow(2**31)
        writer = self._writer(table, df, gather).option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        writer.mode("append").save(self.location(table))
        self._update_catalog(table)

    def stored_keys(
        self, table: Table, df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Return the existing keys that rows in `df` could duplicate.

        A key must always have the same partition timestamp, so that only the batch's partitions need to be scanned.
        """
        can_prune = table.day_of and not self.is_unused(table)
        return self.read(
            table, collect_partition_days(table, df) if can_prune else None
        ).select(*keys)

    def append_new(self, table: Table, df: DataFrame, keys: list[str]) -> None:
        """Append one row per new key. Keys must be non-null, and rows that share a key must be duplicates."""
        df = conform_to_schema(df, table.schema)
        if table.day_of:
            self.land(table, df, keys)
        else:
            self.append(table, deduplicate_new_rows(df, self.read(table).select(*keys)))

    def land(
        self,
        table: Table,
        df: DataFrame,
        keys: Sequence[str],
        barred: Sequence[Table] = (),
        complete: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append one row per key to a day-partitioned table, skipping keys already in it or in any `barred` table.

        Only the batch's partitions are scanned, and the `complete` transform is applied after deduplication. In a
        large batch, only possible duplicates are shuffled by key. The remaining rows are rebalanced by day only if
        they would otherwise produce small files.
        """
        layout = BatchLayout.of(table, df)
        existing_keys = union_all(
            self.read(lookup_table, layout.days).select(*keys)
            for lookup_table in (table, *barred)
        )
        if not layout.is_large:
            self.append(table, complete(deduplicate_new_rows(df, existing_keys)))
            return
        unique_df, possible_duplicates = split_possible_duplicates(df, existing_keys)
        deduplicated_df = deduplicate_new_rows(possible_duplicates, existing_keys)
        if not layout.needs_gathering:
            deduplicated_df = _rebalance_by_day(table, deduplicated_df).drop(DAY)
        self.append(
            table,
            complete(union_all([unique_df, deduplicated_df])),
            layout.needs_gathering,
        )

    def replace_days(self, table: Table, df: DataFrame, days: Collection[str]) -> None:
        """Overwrite the given day partitions with `df`. Every row must belong to one of those partitions."""
        if self.stored_days(table).isdisjoint(days):
            self.append(table, df)
        else:
            self._rewrite(table, conform_to_schema(df, table.schema).write, days)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        keys_df: DataFrame | None = None,
        existing_df: DataFrame | None = None,
    ) -> None:
        """Replace the stored rows that match `keys_df` with `df`, or the whole table if `keys_df` is None.

        Only partitions whose content changes are rewritten, so reapplying a change writes nothing. If the matching
        rows have already been read, pass them as `existing_df` to avoid a second lookup.
        """
        if self.is_unused(table):
            self.append(table, df)
            return
        with Scratch(self.spark) as scratch:
            new_df = scratch.keep(conform_to_schema(df, table.schema))
            if existing_df is None:
                existing_df = (
                    self.read(table)
                    if keys_df is None
                    else semi_join(self.read_around(table, keys_df), keys_df)
                )
            changed_days = find_differing_days(table, new_df, existing_df)
            if changed_days:
                output_df = new_df.filter(
                    _day_partition_value(table).isin(sorted(changed_days))
                )
                if keys_df is not None:
                    output_df = output_df.union(
                        anti_join(self.read(table, changed_days), keys_df)
                    )
                self.replace_days(table, output_df, changed_days)

    def delete(self, table: Table, keys_df: DataFrame) -> None:
        """Delete the stored rows that match `keys_df`."""
        days = self.days_matching(table, keys_df)
        if days:
            self.replace_days(table, anti_join(self.read(table, days), keys_df), days)

    def compact(self, table: Table, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact each fragmented partition into files of about `target_bytes` without changing any rows.

        A partition is skipped if it has no more files than it would need at half the target size. Compaction can
        improve compression enough that a partition is still fragmented, in which case it is compacted again, into
        fewer files on each pass. Whole partitions are rewritten in batches of about a hundred output files to limit
        the size of the staged copy.
        """
        while True:
            sizes_by_day = {
                day: self.file_sizes(table, day)
                for day in sorted(self.stored_days(table))
            }
            target_counts = {
                day: ceil(sum(sizes) / target_bytes)
                for day, sizes in sizes_by_day.items()
                if len(sizes) > ceil(2 * sum(sizes) / target_bytes)
            }
            if not target_counts:
                return
            batch_by_day = {
                day: total // _FILES_PER_REWRITE
                for day, total in zip(target_counts, accumulate(target_counts.values()))
            }
            for days in [
                list(days) for _, days in groupby(batch_by_day, batch_by_day.get)
            ]:
                assigned_df = _assign_output_files(
                    table, self.read(table, days), target_bytes
                )
                self._rewrite(table, assigned_df.write.partitionBy(_FILE), days)

    def file_sizes(self, table: Table, day: str) -> list[int]:
        return Folder(self.spark, self._day_path(table, day)).sizes("*.parquet")

    def publish_as(self, table: Table, catalog_name: str) -> None:
        """Sync the stored partitions to a catalog table, now and after each write."""
        self._catalog_names[table] = catalog_name
        if self._listed_days(table):
            self._update_catalog(table)

    def days_matching(self, table: Table, keys_df: DataFrame) -> set[str]:
        return collect_partition_days(table, semi_join(self.read(table), keys_df))

    def _day_path(self, table: Table, day: str) -> str:
        return (
            f"{self.location(table)}/{DAY}={day}"
            if table.day_of
            else self.location(table)
        )

    def _listed_days(self, table: Table) -> set[str]:
        names = Folder(self.spark, self.location(table)).names()
        visible_names = [name for name in names if not name.startswith(("_", "."))]
        return {
            name.removeprefix(f"{DAY}=") if table.day_of else UNDATED
            for name in visible_names
        }

    def _writer(self, table: Table, df: DataFrame, gather: bool) -> DataFrameWriter:
        df = conform_to_schema(df, table.schema)
        writer = df.write
        if table.day_of:
            df = (
                _rebalance_by_day(table, df)
                if gather
                else df.withColumn(DAY, utc_day(table.day_of))
            )
            writer = df.write.partitionBy(DAY)
        return writer.format("parquet").option("compression", "snappy")

    def _rewriting(self, table: Table) -> Lock:
        """Return the per-table lock that prevents concurrent jobs from publishing the same rewrite twice."""
        return self._locks.setdefault(table, Lock())

    def _staging(self, table: Table) -> Folder:
        return self.root.child(f"staging/{table.name}")

    def _rewrite(
        self, table: Table, writer: DataFrameWriter, days: Collection[str]
    ) -> None:
        staging_dir = TemporaryFolder(self.spark, self._staging(table).uri)
        staging_dir.write_text("days.json", json.dumps(sorted(days)))
        writer.parquet(f"{staging_dir.uri}/rows", compression="zstd")
        with self._rewriting(table):
            staging_dir.write_text("READY")
            self._publish(table, staging_dir)
            staging_dir.remove_entry("READY")
            staging_dir.remove()

    def _staged(self, table: Table, staging_dir: Folder) -> DataFrame:
        return (
            self.spark.read.schema(table.schema)
            .parquet(f"{staging_dir.uri}/rows")
            .drop(_FILE)
        )

    def _publish(self, table: Table, staging_dir: Folder) -> None:
        staged_df = self._staged(table, staging_dir)
        data_dir = staging_dir.child("rows")
        file_partitions = [
            name for name in data_dir.names() if name.startswith(f"{_FILE}=")
        ]
        output_df = (
            _read_staged_partitions(table, data_dir, file_partitions)
            if file_partitions
            else staged_df
        )
        writer = self._writer(table, output_df, gather=not file_partitions).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").save(self.location(table))
        if table.day_of:
            # Dynamic partition overwrite skips partitions with no new rows, so truncate those explicitly.
            emptied_days = set(
                json.loads(staging_dir.read_text("days.json"))
            ) - collect_partition_days(table, staged_df)
            for day in sorted(emptied_days & self._listed_days(table)):
                staged_df.limit(0).write.parquet(
                    self._day_path(table, day), mode="overwrite", compression="snappy"
                )
        self._update_catalog(table)

    def _unfinished_rewrites(self, table: Table) -> Iterator[Folder]:
        staging_root = self._staging(table)
        for staging_dir in map(staging_root.child, staging_root.names()):
            markers = staging_dir.names()
            if "READY" in markers and "DONE" not in markers:
                yield staging_dir

    def _finish_interrupted_rewrites(self, table: Table) -> None:
        with self._rewriting(table):
            for staging_dir in self._unfinished_rewrites(table):
                self._publish(table, staging_dir)
                staging_dir.write_text("DONE")
                log.warning(
                    "Finished an interrupted rewrite of %s; %s is no longer needed.",
                    table.name,
                    staging_dir.uri,
                )

    def _update_catalog(self, table: Table) -> None:
        catalog_name = self._catalog_names.get(table)
        if catalog_name is None:
            return
        days = self._listed_days(table) if table.day_of else ()
        values = ["NULL" if day == UNDATED else f"'{day}'" for day in sorted(days)]
        if values:
            partitions = " ".join(f"PARTITION ({DAY} = {value})" for value in values)
            self.spark.sql(f"ALTER TABLE {catalog_name} ADD IF NOT EXISTS {partitions}")
        self.spark.catalog.refreshTable(catalog_name)


class LakeReader(Lake):
    """A read-only view of a lake that lets reports run concurrently with a load.

    Partitions in an unfinished rewrite are read from the staged copy. Recovery is left to the writer.
    """

    def read(self, table: Table, days: Collection[str] | None = None) -> DataFrame:
        staging_dir = next(self._unfinished_rewrites(table), None)
        if staging_dir is None:
            return super().read(table, days)
        staged_days = set(json.loads(staging_dir.read_text("days.json")))
        selected_days = (
            self._listed_days(table) | staged_days if days is None else set(days)
        )
        staged_df = self._staged(table, staging_dir)
        return (
            super()
            .read(table, selected_days - staged_days)
            .union(
                staged_df.filter(
                    _day_partition_value(table).isin(sorted(selected_days))
                )
            )
        )

    def _finish_interrupted_rewrites(self, table: Table) -> None:
        """Do nothing, since only the writer performs recovery."""

    def _refuse(self, table: Table, *_, **__) -> None:
        raise PermissionError(f"{table.name} cannot be changed through a reader.")

    append = replace_days = _rewrite = _refuse
