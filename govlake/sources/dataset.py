"""Readers for an input directory that stores each feed or exported table as `<name>.parquet`."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from govlake.model.tables import Table
from govlake.sources.folders import Folder

BYTES_PER_BATCH = 16 * 2**30


def read_stream(
    spark: SparkSession, feed: Table, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet directory or a single Parquet file using the feed's declared schema.

    Micro-batches are limited to `files_per_batch` files if set, or to `BYTES_PER_BATCH` otherwise, so a backlog
    is processed and checkpointed incrementally.
    """
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    reader = spark.readStream.schema(feed.schema).options(**rate_limit)
    if not Folder(spark, path).exists():
        # The file source requires a directory or glob, so convert a file path to a glob matching only that file.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return reader.parquet(path)


@dataclass(frozen=True)
class Dataset:
    """An input directory whose tables are read with their declared schemas, so missing columns are null."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def stream(self, feed: Table, files_per_batch: int | None = None) -> DataFrame:
        return read_stream(self.spark, feed, self.path(feed), files_per_batch)


def read_inputs(spark: SparkSession, input_dir: str, *tables: Table) -> list[DataFrame]:
    return [Dataset(spark, input_dir).read(table) for table in tables]
