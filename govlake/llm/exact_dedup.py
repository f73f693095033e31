"""Exact deduplication that handles heavy hitters separately to avoid skew.

Misra-Gries summaries identify every digest shared by more than `1 / (counters + 1)` of the rows. A second pass counts
those digests exactly and selects the row to keep for each. The result has at most `counters` rows and is broadcast, so
large groups are deduplicated map-side. Only the other digests are shuffled, and none of them can overload a task.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space; null is treated
as empty. Exactly one row per group is kept, the one with the smallest `doc_id`, even if that row is repeated. Null ids
sort last. Empty input gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    expr,
    first,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from govlake.llm.corpus import document_id, text_or_empty
from govlake.sources.scratch import Scratch

DEFAULT_NUM_COUNTERS = 65_536

# Matches whitespace runs other than a single space, which is by far the most common case and needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def _hash_normalized_text() -> Column:
    return unhex(
        sha2(regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " "), 256)
    ).alias("digest")


def misra_gries(
    chunks: Iterable[np.ndarray], counters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `counters` keys with counts, each underestimated by at most `1 / (counters + 1)` of the stream."""
    keys = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    for chunk in chunks:
        keys, inverse = np.unique(np.concatenate([keys, chunk]), return_inverse=True)
        counts = np.bincount(
            inverse, np.concatenate([counts, np.ones(len(chunk))])
        ).astype(np.int64)
        if len(keys) > counters:
            counts -= np.partition(counts, -counters - 1)[-counters - 1]
            keys = keys[counts > 0]
            counts = counts[counts > 0]
    return keys, counts


def _materialize_digests(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Materialize `(doc_id, digest, row_id)` so that each text is hashed once and tie-breaking row ids are stable."""
    return scratch.keep(
        docs.select(
            document_id(),
            _hash_normalized_text(),
            monotonically_increasing_id().alias("row_id"),
        )
    )


def _aggregate_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return exact `(digest, keep_id, group_size, keep_row)` for up to `counters` digests, including all heavy hitters."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = misra_gries((batch["key"].to_numpy() for batch in batches), counters)
        yield pa.record_batch(list(summary), ["key", "count"])

    keyed = digests.withColumn("key", xxhash64("digest"))
    summaries = keyed.select("key").mapInArrow(
        summarize_partition, "key long, count long"
    )
    merged = summaries.groupBy("key").agg(F.sum("count").alias("count"))
    candidates = merged.orderBy(desc("count"), "key").limit(counters)
    return (
        keyed.join(broadcast(candidates), "key", "left_semi")
        .groupBy("digest")
        .agg(
            count("*").alias("group_size"),
            expr("min(struct(doc_id IS NULL, doc_id, row_id)) AS winner"),
        )
        .filter(col("group_size") > max(digests.count() / (counters + 1), 1))
        .selectExpr(
            "digest",
            "winner.doc_id AS keep_id",
            "group_size",
            "winner.row_id AS keep_row",
        )
    )


def mark_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return `(doc_id, keep_id, group_size, kept, digest)` per row; `digest` is the SHA-256 of the normalized text."""
    scratch = Scratch(docs.sparkSession)
    digests = _materialize_digests(docs, scratch)
    heavy_hitters = broadcast(scratch.keep(_aggregate_heavy_hitters(digests, counters)))
    frequent_rows = digests.join(heavy_hitters, "digest")

    ordered_window = Window.partitionBy("digest").orderBy(
        asc_nulls_last("doc_id"), "row_id"
    )
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    infrequent_rows = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "keep_id": first("doc_id").over(group_window),
            "group_size": count("*").over(group_window),
            "keep_row": first("row_id").over(group_window),
        }
    )
    return frequent_rows.unionByName(infrequent_rows).selectExpr(
        "doc_id", "keep_id", "group_size", "row_id = keep_row AS kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return the deduplicated rows with all columns. Duplicates of heavy hitters are dropped before the shuffle."""
    scratch = Scratch(docs.sparkSession)
    digests = _materialize_digests(docs, scratch)
    heavy_hitters = scratch.keep(_aggregate_heavy_hitters(digests, counters))
    scratch.discard(digests)
    ordered_window = Window.partitionBy("digest").orderBy(asc_nulls_last("doc_id"))
    return (
        docs.select(document_id(), _hash_normalized_text(), struct("*").alias("row"))
        .join(broadcast(heavy_hitters), "digest", "left")
        .filter("group_size IS NULL OR doc_id <=> keep_id")
        .withColumn("place", row_number().over(ordered_window))
        .filter("place = 1")
        .select("row.*")
    )
