"""The document schema shared by all operators, and helpers for joining their decisions back to the input rows.

A document table has an integer `doc_id`, a `text` and any other columns. Both `doc_id` and `text` may be null or
duplicated, so the row key combines the id with a hash of the text. Other columns are nested in a struct to avoid
name collisions with an operator's columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, struct, xxhash64

from govlake.operators.joins import null_safe_join

ROW_KEY = ["doc_id", "text_key"]
BROADCAST_ROWS = 500_000

_SAMPLE_HASH_RANGE = 1 << 53
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_bytes(docs: DataFrame) -> Column:
    """Return the `text` column as UTF-8 bytes for transfer to Python workers.

    The JVM and Python both hold buffers several times the size of an Arrow batch, so this lowers the session's batch
    size limit to 4 MiB unless it is already set. A text larger than the limit is still sent intact.
    """
    if docs.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        docs.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    return text_or_empty().cast("binary").alias("text")


def row_key_columns() -> list[Column]:
    return [document_id(), xxhash64(text_or_empty()).alias("text_key")]


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Return `(doc_id, text_key, row)`. Select `row.*` to restore the original table."""
    return docs.select(*row_key_columns(), struct("*").alias("row"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count `df` and add a broadcast hint if it has at most `BROADCAST_ROWS` rows. Assumes narrow, fixed-width rows."""
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join `wrap_rows(docs)` to `decisions`, which must have at most one row per `ROW_KEY`.

    Texts are shuffled only if `decisions` is too large to broadcast.
    """
    return null_safe_join(wrap_rows(docs), broadcast_if_small(decisions), ROW_KEY, how)


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE


def bounded_sample(df: DataFrame, limit: int, *columns: Column | str) -> DataFrame:
    """Sample at most `limit` rows by a hash of the columns, prefiltering to about `2 * limit` rows before sorting."""
    sample_key = uniform(*columns)
    return (
        df.filter(sample_key < 2 * limit / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(limit)
    )
