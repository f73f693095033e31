"""Pack documents into training sequences by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Pieces of equal length are interchangeable, so bins are planned from the length histogram, which has at most
`capacity` entries regardless of corpus size. The plan is a short list of repeated patterns. Spark then ranks the
pieces of each length, and a piece's rank determines its sequence and offset. The result is therefore as tight as
packing the whole corpus on a single machine.

Null text is treated as empty and produces one piece containing only the end token. Every row is packed regardless of
`doc_id`: duplicate rows are packed separately, and null ids stay null. An empty table returns an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from govlake.llm.arrays import ddl_to_arrow_schema, to_record_batch, slice_by_weight
from govlake.llm.corpus import document_id, text_bytes
from govlake.llm.tokens import TOKEN_ID_BYTES, Encoder
from govlake.sources.scratch import Scratch

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_SCHEMA = (
    "length long, first_rank long, repeats long, first_sequence long, offset long"
)
_SLICE_BYTES = 3 << 20


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize documents into `(doc_id, piece, start, length, ids)`, with `ids` as little-endian uint32 token ids.

    `eos_id` is appended to each document. Only documents longer than `capacity` are split, and only their first piece
    may be shorter than `capacity`. The tokenizer file only needs to exist on the driver.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    schema = ddl_to_arrow_schema(_PIECE_SCHEMA)
    eos_bytes = eos_id.to_bytes(TOKEN_ID_BYTES, "little")

    def split_document(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        num_tokens = len(ids) // TOKEN_ID_BYTES
        for piece_index, stop in enumerate(
            range(num_tokens % capacity or capacity, num_tokens + 1, capacity)
        ):
            start = max(stop - capacity, 0)
            yield doc_id, piece_index, start, stop - start, ids[
                start * TOKEN_ID_BYTES : stop * TOKEN_ID_BYTES
            ]

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value)
        for batch in batches:
            for row_slice in slice_by_weight(
                pc.binary_length(batch["text"]).to_numpy(), _SLICE_BYTES
            ):
                encoded = zip(
                    batch["doc_id"][row_slice].to_pylist(),
                    encoder.encode(batch["text"][row_slice].to_pylist()),
                )
                yield to_record_batch(
                    [
                        piece
                        for doc_id, ids in encoded
                        for piece in split_document(doc_id, ids + eos_bytes)
                    ],
                    schema,
                )

    return docs.select(document_id(), text_bytes(docs)).mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


def solve_subset_sum(histogram: Mapping[int, int], capacity: int) -> list[int]:
    """Return the lengths from `histogram` with the largest sum that does not exceed `capacity`.

    Longer pieces are preferred so that short ones can fill gaps later. Bit s of `reachable` is set if a subset of the
    lengths considered so far sums to s.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in sorted(
        (length for length, count in histogram.items() if count and length <= capacity),
        reverse=True,
    ):
        steps.append((length, reachable))
        for _ in range(min(histogram[length], capacity // length)):
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    remaining, subset = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(steps):
        while not (prev_reachable >> remaining) & 1:
            subset.append(length)
            remaining -= length
    return subset[::-1]


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return `(piece lengths, bin count)` patterns that cover the whole length histogram.

    Each bin starts with the longest remaining piece, which must be packed anyway, and adds the subset that minimizes
    slack. That pattern stays optimal until one of its lengths runs out, so all its repeats are allocated at once.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have 1 to {capacity} tokens.")
    remaining, plan = +Counter(histogram), []
    while remaining:
        longest = max(remaining)
        pattern = [
            longest,
            *solve_subset_sum(
                {**remaining, longest: remaining[longest] - 1}, capacity - longest
            ),
        ]
        pattern_counts = Counter(pattern)
        repeats = min(
            remaining[length] // count for length, count in pattern_counts.items()
        )
        remaining -= {
            length: count * repeats for length, count in pattern_counts.items()
        }
        plan.append((pattern, repeats))
    return plan


def _iter_slots(plan: list[tuple[list[int], int]]) -> Iterator[tuple]:
    """Yield a row for each slot in each pattern, with the range of per-length piece ranks assigned to it."""
    next_rank, first_sequence = Counter(), 0
    for pattern, repeats in plan:
        offset = 0
        for length in pattern:
            yield length, next_rank[length], repeats, first_sequence, offset
            next_rank[length] += repeats
            offset += length
        first_sequence += repeats


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add or replace `sequence_id` and `offset` on rows that have a `length`. Offsets run from 0 without gaps.

    Pieces are ranked within their input partition to avoid skew when most pieces have the same length.
    """
    spark = pieces.sparkSession
    scratch = Scratch(spark)
    staged = scratch.keep(
        pieces.select(
            "length", spark_partition_id().alias("part"), struct("*").alias("row")
        )
    )
    counts = scratch.keep(staged.groupBy("length", "part").count())
    # A valid histogram has at most `capacity` rows, so collecting one more is enough to detect an invalid one.
    histogram = dict(counts.groupBy("length").sum("count").take(capacity + 1))
    slots = to_record_batch(
        list(_iter_slots(plan_bins(histogram, capacity))),
        ddl_to_arrow_schema(_SLOT_SCHEMA),
    )

    partition_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    local_rank = (
        row_number().over(Window.partitionBy("length", "part").orderBy("length")) - 1
    )
    ranked = (
        staged.join(
            counts.select("length", "part", partition_offset.alias("earlier")),
            ["length", "part"],
        )
        .withColumn("rank", col("earlier") + local_rank)
        .join(broadcast(spark.createDataFrame(pa.table(slots))), "length")
        .filter("rank >= first_rank AND rank < first_rank + repeats")
    )
    assigned_row = col("row").withField(
        "sequence_id", expr("first_sequence + rank - first_rank")
    )
    # Equal-length pieces may swap ranks on a task retry, so materialize the result before any downstream shuffle.
    packed = scratch.keep(
        ranked.select(
            assigned_row.withField("offset", col("offset")).alias("row")
        ).select("row.*")
    )
    scratch.discard(staged)
    return packed


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into `(sequence_id, length, ids, doc_ids, offsets)`.

    `doc_ids` and `offsets` hold the source document and start offset of each piece.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), pieces)
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
