"""Deduplicate lines that occur in many documents, using a sharded minimal perfect hash index.

Each shard maps its distinct line hashes to three arrays: fingerprints, document counts and the holder (the largest
`doc_id` containing the line), at about 20 bytes per line. Lines unique to one document are not stored, since a
fingerprint mismatch identifies them. Line text is never shuffled or joined. An index that fits in `broadcast_bytes` is
broadcast and documents are trimmed map-side; otherwise their line hashes are shuffled to the shards.

Text is split on line feeds; null or empty text counts as one empty line. A line's key is the line with surrounding
ASCII whitespace stripped and A-Z lowercased. Rows that share a `doc_id` count as one document. All rows with a null
`doc_id` also count as one document, which never takes precedence as a line's holder. Each input row produces one
result, and empty input produces none.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    expr,
    inline,
    length,
    lit,
    pmod,
    struct,
    when,
)

from govlake.llm.arrays import ddl_to_arrow_schema, to_record_batch, slice_by_weight
from govlake.llm.corpus import (
    broadcast_if_small,
    document_id,
    row_key_columns,
    text_bytes,
)
from govlake.llm.perfect_hash import PerfectHash
from govlake.operators.joins import null_safe_join
from govlake.sources.scratch import Scratch

_SHARD_SCHEMA = "shard long, level_sizes array<long>, words binary, fingerprints binary, counts binary, holders binary"
_FREQUENT_LINE_SCHEMA = "text_key long, key long, fingerprint long, holder long"
_TRIMMED_SCHEMA = "text string, n_lines long, n_dropped long"
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class LineDedupConfig:
    """Settings for line deduplication.

    A line whose key has at least `min_length` code points and occurs in at least `min_documents` documents is kept
    only in the one with the largest `doc_id`. The other three settings tune performance and never affect results.
    """

    min_length: int = 40
    min_documents: int = 5
    shard_keys: int = 100_000
    probes_per_task: int = 1_000_000
    broadcast_bytes: int = 64 << 20


class _LineBatch:
    """A batch of texts split into lines. `hashes` has a `(key, fingerprint)` row per line that meets `min_length`."""

    def __init__(self, texts: pa.Array, min_length: int):
        self.lines = [text.split(b"\n") for text in texts.to_pylist()]
        positions, digests = [], []
        for row, lines in enumerate(self.lines):
            for line_number, line in enumerate(lines):
                key = line.strip().lower()
                if len(key.decode(errors="replace")) >= min_length:
                    positions.append((row, line_number))
                    digests.append(xxhash.xxh3_128_digest(key))
        self.rows, self.numbers = np.array(positions, np.int64).reshape(-1, 2).T
        self.hashes = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)

    def trimmed(
        self, doc_ids: list[int | None], holders: Mapping[int, int]
    ) -> list[tuple[str, int, int]]:
        """Drop frequent lines from all texts but their holder's. `holders` maps `hashes` indices to holder IDs."""
        dropped_by_row = [set() for _ in self.lines]
        for pos, holder in holders.items():
            if holder != doc_ids[self.rows[pos]]:
                dropped_by_row[self.rows[pos]].add(self.numbers[pos])
        results = []
        for lines, dropped in zip(self.lines, dropped_by_row):
            text = b"\n".join(
                line
                for line_number, line in enumerate(lines)
                if line_number not in dropped
            )
            results.append((text.decode(errors="replace"), len(lines), len(dropped)))
        return results


class _Shard:
    """An index shard deserialized from its stored row for lookups."""

    def __init__(self, row: Mapping):
        self.function = PerfectHash(
            row["level_sizes"], np.frombuffer(row["words"], "<u8")
        )
        self.fingerprints = np.frombuffer(row["fingerprints"], "<i8")
        self.counts = np.frombuffer(row["counts"], "<u4")
        self.holders = np.frombuffer(row["holders"], "<i8")

    def frequent(
        self, hashes: np.ndarray, min_documents: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of hashes found in at least `min_documents` documents, and each one's largest `doc_id`."""
        slots = self.function.slots(hashes.view(np.uint64))
        is_frequent = (
            (slots >= 0)
            & (self.fingerprints[slots] == hashes[:, 1])
            & (self.counts[slots] >= min_documents)
        )
        return np.flatnonzero(is_frequent), self.holders[slots[is_frequent]]


def _extract_hashes(table: pa.Table) -> np.ndarray:
    return np.column_stack([table["key"].to_numpy(), table["fingerprint"].to_numpy()])


def _iter_line_batches(
    texts: pa.Array, min_length: int
) -> Iterator[tuple[slice, _LineBatch]]:
    for row_slice in slice_by_weight(pc.binary_length(texts).to_numpy(), _SLICE_BYTES):
        yield row_slice, _LineBatch(texts[row_slice], min_length)


def _hash_lines(texts: DataFrame, id_col: str, min_length: int) -> DataFrame:
    """Return `(<id_col>, key, fingerprint)` for every line that meets `min_length`."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, lines in _iter_line_batches(batch["text"], min_length):
                yield pa.record_batch(
                    [batch[id_col][row_slice].take(lines.rows), *lines.hashes.T],
                    [id_col, "key", "fingerprint"],
                )

    return texts.select(id_col, "text").mapInArrow(
        hash_partition, f"{id_col} long, key long, fingerprint long"
    )


@dataclass(frozen=True)
class LineIndex:
    """A materialized table with one row per non-empty shard; a line's shard is its key modulo `shard_count`."""

    shards: DataFrame
    shard_count: int

    def size_in_bytes(self) -> int:
        size_expr = "sum(length(words) + length(fingerprints) + length(counts) + length(holders))"
        return self.shards.selectExpr(size_expr).first()[0] or 0


def build_line_index(
    docs: DataFrame, settings: LineDedupConfig, scratch: Scratch
) -> LineIndex:
    """Compute each line hash's document frequency and build a sharded index of those found in multiple documents."""
    schema = ddl_to_arrow_schema(_SHARD_SCHEMA)

    def build_shard(lines: pa.Table) -> pa.Table:
        hashes = _extract_hashes(lines).view(np.uint64)
        perfect_hash = PerfectHash.build(hashes)
        lines = lines.take(np.argsort(perfect_hash.slots(hashes)))
        counts = np.minimum(
            lines["documents"].to_numpy(), np.iinfo(np.uint32).max
        ).astype("<u4")
        arrays = (
            perfect_hash.words,
            lines["fingerprint"].to_numpy(),
            counts,
            lines["holder"].to_numpy(),
        )
        shard = (
            lines["shard"][0].as_py(),
            perfect_hash.level_sizes,
            *[array.tobytes() for array in arrays],
        )
        return pa.table(to_record_batch([shard], schema))

    duplicate_lines = scratch.keep(
        _hash_lines(
            docs.select(document_id(), text_bytes(docs)), "doc_id", settings.min_length
        )
        .distinct()
        .groupBy("key", "fingerprint")
        .agg(count("*").alias("documents"), F.max("doc_id").alias("holder"))
        .filter("documents > 1")
    )
    shard_count = max(ceil(duplicate_lines.count() / settings.shard_keys), 1)
    sharded = duplicate_lines.withColumn("shard", pmod("key", lit(shard_count)))
    index = LineIndex(
        scratch.keep(sharded.groupBy("shard").applyInArrow(build_shard, _SHARD_SCHEMA)),
        shard_count,
    )
    scratch.discard(duplicate_lines)
    return index


def _trim_with_local_index(index: LineIndex, settings: LineDedupConfig) -> Column:
    """Trim `text` using a broadcast copy of the full index. The caller must check that it is small enough."""
    shard_rows = {row.shard: row.asDict() for row in index.shards.collect()}
    broadcast_shards = index.shards.sparkSession.sparkContext.broadcast(shard_rows)
    shard_count = index.shard_count
    schema = ddl_to_arrow_schema(_TRIMMED_SCHEMA)

    def trim(doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
        shards = {
            shard_id: _Shard(shard)
            for shard_id, shard in broadcast_shards.value.items()
        }
        results = []
        for row_slice, lines in _iter_line_batches(texts, settings.min_length):
            holders = {}
            shard_ids = lines.hashes[:, 0] % shard_count
            for shard_id, shard in shards.items():
                line_indices = np.flatnonzero(shard_ids == shard_id)
                hit_indices, holder_ids = shard.frequent(
                    lines.hashes[line_indices], settings.min_documents
                )
                holders.update(zip(line_indices[hit_indices], holder_ids.tolist()))
            results.append(
                to_record_batch(
                    lines.trimmed(doc_ids[row_slice].to_pylist(), holders), schema
                )
            )
        return pa.concat_batches(results).to_struct_array()

    return arrow_udf(trim, _TRIMMED_SCHEMA)("doc_id", "text")


def _probe_remote_shards(
    texts: DataFrame, index: LineIndex, settings: LineDedupConfig, scratch: Scratch
) -> DataFrame:
    """Return `(text_key, frequent)`, listing the frequent lines and their holders for each text that has any.

    To handle skew, each shard is replicated in proportion to its probe count, spreading hot keys across many tasks.
    """
    schema = ddl_to_arrow_schema(_FREQUENT_LINE_SCHEMA)

    def probe(probes: pa.Table, shard: pa.Table) -> pa.Table:
        if not (probes.num_rows and shard.num_rows):
            return schema.empty_table()
        hit_indices, holders = _Shard(shard.to_pylist()[0]).frequent(
            _extract_hashes(probes), settings.min_documents
        )
        return (
            probes.select(schema.names[:-1])
            .take(hit_indices)
            .append_column("holder", pa.array(holders))
        )

    hashes = _hash_lines(texts, "text_key", settings.min_length)
    probes = scratch.keep(
        hashes.selectExpr(
            "*",
            f"pmod(key, {index.shard_count}) AS shard",
            "monotonically_increasing_id() AS turn",
        )
    )
    replica_counts = probes.groupBy("shard").agg(
        F.ceil(count("*") / settings.probes_per_task).alias("replicas")
    )
    replica_counts = broadcast_if_small(scratch.keep(replica_counts))
    salted_probes = null_safe_join(probes, replica_counts, ["shard"]).selectExpr(
        "shard",
        "pmod(xxhash64(turn), replicas) AS replica",
        "text_key",
        "key",
        "fingerprint",
    )
    replicas = index.shards.join(replica_counts, "shard").withColumn(
        "replica", expr("explode(sequence(0, replicas - 1))")
    )
    cogrouped = salted_probes.groupBy("shard", "replica").cogroup(
        replicas.groupBy("shard", "replica")
    )
    lines = collect_set(struct("key", "fingerprint", "holder")).alias("frequent")
    frequent = scratch.keep(
        cogrouped.applyInArrow(probe, _FREQUENT_LINE_SCHEMA)
        .groupBy("text_key")
        .agg(lines)
    )
    scratch.discard(probes)
    return frequent


def _trim_with_frequent_list(settings: LineDedupConfig) -> Column:
    """Trim `text` using the lines listed in the row's `frequent` column."""
    schema = ddl_to_arrow_schema(_TRIMMED_SCHEMA)

    def trim(doc_ids: pa.Array, texts: pa.Array, frequent: pa.Array) -> pa.Array:
        results = []
        for row_slice, lines in _iter_line_batches(texts, settings.min_length):
            holder_by_hash = {
                (hit["key"], hit["fingerprint"]): hit["holder"]
                for hit in frequent[row_slice].flatten().to_pylist()
            }
            hashes = enumerate(map(tuple, lines.hashes.tolist()))
            holders = {
                pos: holder_by_hash[line_hash]
                for pos, line_hash in hashes
                if line_hash in holder_by_hash
            }
            results.append(
                to_record_batch(
                    lines.trimmed(doc_ids[row_slice].to_pylist(), holders), schema
                )
            )
        return pa.concat_batches(results).to_struct_array()

    return arrow_udf(trim, _TRIMMED_SCHEMA)("doc_id", "text", "frequent")


def trim_frequent_lines(
    docs: DataFrame, settings: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return `(doc_id, text, n_lines, n_dropped, row)` with the trimmed text, line counts and original input row."""
    scratch = Scratch(docs.sparkSession)
    index = build_line_index(docs, settings, scratch)
    rows = docs.select(*row_key_columns(), text_bytes(docs), struct("*").alias("row"))
    if index.size_in_bytes() <= settings.broadcast_bytes:
        trimmed = _trim_with_local_index(index, settings)
    else:
        rows = null_safe_join(
            rows, _probe_remote_shards(rows, index, settings, scratch), ["text_key"]
        )
        trimmed = _trim_with_frequent_list(settings)
    # Wrap the UDF in a generator so that downstream filters do not cause it to be evaluated again.
    return rows.select("doc_id", inline(F.array(trimmed)), "row")


def remove_frequent_lines(
    docs: DataFrame, settings: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove frequent lines from `text` and recompute `n_chars` if that column exists.

    Rows with no lines removed are unchanged, even if their text is null. Rows left blank by the removal are dropped.
    """
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField("n_chars", length("text").cast("long"))
    trimmed = trim_frequent_lines(docs, settings)
    remaining = trimmed.filter(
        (col("n_dropped") == 0) | col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    rows = remaining.select(
        when(col("n_dropped") > 0, updated_row).otherwise(col("row")).alias("row")
    )
    return rows.select("row.*")
