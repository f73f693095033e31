"""A multi-index Hamming self-join of signatures (Norouzi, Punjani and Fleet, 2012).

Each signature is split into chunks. If two signatures differ in at most `radius` symbols, then by the pigeonhole
principle some chunk has at most `errors` mismatches. Each way of masking that many symbols in a chunk produces a bucket
key, so such a pair is guaranteed to share a bucket. Most pairs slightly beyond the radius also share one and are kept.

The join is used for clustering, so it never materializes all pairs in a bucket. Each member is first paired with one
leader. Members that remain in different clusters are then compared exhaustively in tiles, and only the pairs that pass
the sketch filters are emitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from govlake.llm.arrays import (
    binary_to_matrix,
    mark_run_starts,
    find_run_ends,
    slice_by_weight,
)
from govlake.llm.sketches import Sketcher
from govlake.operators.frames import get_shuffle_partitions, repartition_by_hash
from govlake.operators.joins import null_safe_join

_TILE_KEY = ["bucket", "low_band", "high_band"]
_CHUNK_BITS = 48
_PAIRS_PER_BATCH = 100_000


@dataclass(frozen=True)
class MultiIndex:
    """Index of `chunks` chunks of `chunk_symbols` one-byte symbols, keyed by every way to mask `errors` symbols."""

    chunks: int = 16
    chunk_symbols: int = 6
    errors: int = 1
    tile_rows: int = 512

    def __post_init__(self):
        if not 0 <= self.errors < self.chunk_symbols <= _CHUNK_BITS // 8:
            raise ValueError(
                f"A chunk has at most {_CHUNK_BITS // 8} symbols, and fewer errors than symbols."
            )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        return self.chunks * (self.errors + 1) - 1

    def masks(self) -> np.ndarray:
        """Return one boolean row per chunk mask, with True at the symbols that are retained."""
        positions = range(self.chunk_symbols)
        return np.array(
            [
                [pos not in masked for pos in positions]
                for masked in combinations(positions, self.errors)
            ]
        )

    def buckets(self, sketches: DataFrame) -> DataFrame:
        """Return `(bucket, node)`. The bucket key is the masked chunk prefixed with its (chunk, mask) table ID."""
        masks = [
            f"{int.from_bytes((mask * np.uint8(0xFF)).tobytes(), 'big')}L"
            for mask in self.masks()
        ]
        symbols_expr = (
            f"substring(sketch, chunk * {self.chunk_symbols} + 1, {self.chunk_symbols})"
        )
        table_id_expr = f"bigint(chunk * {len(masks)} + blank)"
        return (
            sketches.selectExpr(
                "node", "sketch", f"explode(sequence(0, {self.chunks - 1})) AS chunk"
            )
            .selectExpr(
                "node", "chunk", f"bigint(conv(hex({symbols_expr}), 16, 10)) AS symbols"
            )
            .selectExpr("*", f"posexplode(array({', '.join(masks)})) AS (blank, mask)")
            .selectExpr(
                f"shiftleft({table_id_expr}, {_CHUNK_BITS}) | (symbols & mask) AS bucket",
                "node",
            )
        )

    def first_shared_table(self, mismatches: np.ndarray) -> np.ndarray:
        """Return the first table in which each pair shares a bucket, given its signature mismatch mask."""
        masks = self.masks()
        has_mismatch = mismatches.reshape(-1, self.chunk_symbols) @ masks.T
        return has_mismatch.reshape(-1, self.chunks * len(masks)).argmin(axis=1)


def find_shared_buckets(sketches: DataFrame, index: MultiIndex) -> DataFrame:
    """Return `(bucket, node, leader)` for all members of non-singleton buckets. Some singletons may remain.

    Range partitioning splits skewed buckets. A task cannot tell whether the first and last buckets of a batch continue
    in another batch, so it always keeps them. Each part of a split bucket gets its own leader.
    """

    def drop_singletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            starts = np.flatnonzero(mark_run_starts(batch["bucket"].to_numpy()))
            sizes = np.diff(starts, append=len(batch))
            leaders = np.repeat(
                np.minimum.reduceat(batch["node"].to_numpy(), starts), sizes
            )
            keep_mask = sizes > 1
            keep_mask[[0, -1]] = True
            yield batch.append_column("leader", pa.array(leaders)).filter(
                np.repeat(keep_mask, sizes)
            )

    buckets = index.buckets(sketches).repartitionByRange(
        get_shuffle_partitions(sketches), "bucket", "node"
    )
    return buckets.sortWithinPartitions("bucket").mapInArrow(
        drop_singletons, "bucket long, node long, leader long"
    )


def _filter_candidate_pairs(
    index: MultiIndex,
    sketcher: Sketcher,
    sketches: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and signature mismatch masks of the pairs that pass the sketch filters."""
    indices = sketcher.may_be_similar(sketches, left, right)
    mismatches = (
        sketches["signature"][left[indices]] != sketches["signature"][right[indices]]
    )
    is_close = mismatches.sum(axis=1) <= max(index.radius, sketcher.plausible_distance)
    return indices[is_close], mismatches[is_close]


def find_leader_pairs(
    members: DataFrame, sketches: DataFrame, index: MultiIndex, sketcher: Sketcher
) -> DataFrame:
    """Return `(src, dst)` for the leader-member pairs from `find_shared_buckets` that pass the sketch filters."""

    def filter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = binary_to_matrix(
                pa.chunked_array([batch["src_sketch"], batch["dst_sketch"]]),
                sketcher.layout,
                1,
            )[:, 0]
            indices, _ = _filter_candidate_pairs(
                index, sketcher, packed, *np.arange(len(packed)).reshape(2, -1)
            )
            yield batch.select(["src", "dst"]).take(indices)

    pairs = (
        members.filter("node != leader")
        .selectExpr("leader AS src", "node AS dst")
        .distinct()
    )
    for side in ("src", "dst"):
        pairs = null_safe_join(
            pairs,
            sketches.selectExpr(f"node AS {side}", f"sketch AS {side}_sketch"),
            [side],
            "inner",
        )
    return pairs.mapInArrow(filter_pairs, "src long, dst long")


def _assign_tiles(members: DataFrame, sketches: DataFrame, tile_rows: int) -> DataFrame:
    """Split each multi-cluster bucket into tiles so that each of its cross-cluster pairs is compared once.

    A large bucket is hash-partitioned into bands, and a tile is a pair of bands. The largest cluster gets dedicated
    bands that are never paired with each other, so a huge near-duplicate cluster with a few outliers takes linear time.
    """
    bucket_stats = (
        members.groupBy("bucket", "cluster")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"), expr("max(struct(count, cluster)) AS largest")
        )
        .filter("size > largest.count")
        .selectExpr(
            "bucket",
            "largest.cluster AS largest",
            f"ceil((size - largest.count) / {tile_rows}) AS outer_bands",
            f"IF(size > {tile_rows}, ceil(largest.count / {tile_rows}), 0) AS inner_bands",
        )
    )
    band_expr = """IF(inner_bands > 0 AND cluster = largest,
        outer_bands + pmod(xxhash64(node), inner_bands), pmod(xxhash64(node), outer_bands))"""
    partner_bands_expr = (
        "sequence(0, outer_bands + IF(band < outer_bands, inner_bands, 0) - 1)"
    )
    banded = null_safe_join(members, bucket_stats, ["bucket"], "inner").withColumn(
        "band", expr(band_expr)
    )
    return (
        banded.join(sketches.select("node", "sketch"), "node")
        .selectExpr("*", f"explode({partner_bands_expr}) AS partner")
        .selectExpr(
            "bucket",
            "least(band, partner) AS low_band",
            "greatest(band, partner) AS high_band",
            "IF(band = partner, cluster, band) AS side",
            "cluster",
            "node",
            "sketch",
        )
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that no tile is split across batches."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_start = np.flatnonzero(
            mark_run_starts(*[rows[name].to_numpy() for name in _TILE_KEY])
        )[-1]
        pending = [rows[last_start:]]
        if last_start:
            yield rows[:last_start]
    yield from pending


def find_remaining_pairs(
    members: DataFrame, sketches: DataFrame, index: MultiIndex, sketcher: Sketcher
) -> DataFrame:
    """Return the distinct `(src, dst)` pairs that share a bucket, differ in `cluster` and pass the sketch filters."""

    def compare_within_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            tile_keys = [batch[name].to_numpy() for name in _TILE_KEY]
            nodes = batch["node"].to_numpy()
            clusters = batch["cluster"].to_numpy()
            tables = tile_keys[0] >> _CHUNK_BITS
            packed = binary_to_matrix(batch["sketch"], sketcher.layout, 1)[:, 0]
            # Pair each row with all rows in the same tile that have a later `side`.
            right_starts = find_run_ends(
                mark_run_starts(*tile_keys, batch["side"].to_numpy())
            )
            counts = find_run_ends(mark_run_starts(*tile_keys)) - right_starts
            for row_slice in slice_by_weight(counts, _PAIRS_PER_BATCH):
                left = np.repeat(
                    np.arange(row_slice.start, row_slice.stop), counts[row_slice]
                )
                pair_offsets = np.cumsum(counts[row_slice]) - counts[row_slice]
                right = np.arange(len(left)) + np.repeat(
                    right_starts[row_slice] - pair_offsets, counts[row_slice]
                )
                is_cross_cluster = clusters[left] != clusters[right]
                left = left[is_cross_cluster]
                right = right[is_cross_cluster]
                indices, mismatches = _filter_candidate_pairs(
                    index, sketcher, packed, left, right
                )
                indices = indices[
                    index.first_shared_table(mismatches) == tables[left[indices]]
                ]
                yield pa.record_batch(
                    [nodes[left[indices]], nodes[right[indices]]], ["src", "dst"]
                )

    tiles = repartition_by_hash(
        _assign_tiles(members, sketches, index.tile_rows), *_TILE_KEY
    ).sortWithinPartitions(*_TILE_KEY, "side")
    return tiles.mapInArrow(compare_within_tiles, "src long, dst long")
