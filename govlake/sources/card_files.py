"""Read card files from a landing directory as deliveries.

A landing directory has one subdirectory per source system: `<system>` or `source_system=<percent-encoded system>`.
As usual in Spark, empty files and names that start with `_` or `.` are skipped.

A delivery's timestamp is its file's modification time, and its ID is a hash of the path, timestamp and content.
Rereading an unchanged directory therefore produces the same deliveries, while a rewritten file produces new ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    substr,
    substring_index,
    try_url_decode,
    when,
)

from govlake.functions.hashing import record_hash, text_hash
from govlake.functions.text import is_filled
from govlake.operators.frames import number_duplicates
from govlake.sources.folders import EMPTY_PARTITION, Folder

_ENCODED_PREFIX = "source_system="


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def _as_deliveries(
    cards: DataFrame, root: str, run_id: str, *extra_id_cols: str
) -> DataFrame:
    subdir = substring_index(substr("source_file_path", lit(len(root) + 2)), "/", 1)
    encoded = regexp_replace(subdir, f"^{_ENCODED_PREFIX}({EMPTY_PARTITION}$)?", "")
    payload_hash = text_hash("payload_json_text").alias("payload_hash")
    return cards.select(
        record_hash(
            "source_file_path", "ingested_at", payload_hash, *extra_id_cols
        ).alias("ingest_id"),
        when(subdir.startswith(_ENCODED_PREFIX), _percent_decode(encoded))
        .otherwise(subdir)
        .alias("source_system"),
        "source_file_path",
        "payload_json_text",
        lit(run_id).alias("ingestion_run_id"),
        "ingested_at",
    )


def read_card_files(spark: SparkSession, landing_dir: str, run_id: str) -> DataFrame:
    """Read each file as one delivery, preserving its exact bytes."""
    root = Folder(spark, landing_dir).uri
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    cards = files.selectExpr(
        "path AS source_file_path",
        "modificationTime AS ingested_at",
        "CAST(content AS string) AS payload_json_text",
    )
    return _as_deliveries(cards, root, run_id)


def read_card_lines(spark: SparkSession, landing_dir: str, run_id: str) -> DataFrame:
    """Read each non-blank line as one delivery, keeping duplicates. Large files are split across tasks."""
    root = Folder(spark, landing_dir).uri
    lines = spark.read.text(root, recursiveFileLookup=True).select(
        _percent_decode(col("_metadata.file_path")).alias("source_file_path"),
        col("_metadata.file_modification_time").alias("ingested_at"),
        col("value").alias("payload_json_text"),
    )
    cards = number_duplicates(
        lines.filter(is_filled("payload_json_text")), "occurrence"
    )
    return _as_deliveries(cards, root, run_id, "occurrence")
