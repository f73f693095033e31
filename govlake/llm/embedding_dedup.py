"""Detect near-duplicate embeddings using a robust-pruned flat graph built on overlapping cluster shards.

Each distinct vector is assigned to its few nearest cells, and each cell is split into shards of bounded size. A graph
is built per shard. Each graph edge is sent to all cells that contain both endpoints, where a vector's adjacency lists
are merged. Each vector then queries the shards of its cells, starting from their medoids, and follows cross-cell
edges. Matches are verified in double precision and counted within each task, so the pairs in a dense cluster are never
emitted. Recall is measured by a brute-force audit of sampled vectors against all rows, and the search is retried with
more overlap if recall is too low.

A vector that is null, empty or zero, or has a null or non-finite component, matches nothing. Vectors of different
dimensions never match. Every row counts, so duplicate rows match each other. A null `vec_id` is used as a component id
only if no member has a non-null id. Other columns are ignored, and empty input gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
)

from govlake.llm.arrays import ddl_to_arrow_schema, to_record_batch
from govlake.llm.cells import CellQuantizer
from govlake.llm.clusters import find_connected_components, find_local_components
from govlake.llm.corpus import bounded_sample, broadcast_if_small
from govlake.llm.flat_graph import build_graph, find_medoids, range_search
from govlake.operators.frames import repartition_by_hash, union_all
from govlake.operators.joins import null_safe_join
from govlake.sources.scratch import Scratch

_VECTOR_KEY = ["hash_a", "hash_b"]
_ADJACENCY_SCHEMA = "cell long, node long, hash_a long, neighbours array<long>, exits array<array<long>>"
_SEARCH_RESULT_SCHEMA = "node long, links long, root long, beyond array<long>"
_IS_VALID_VECTOR_SQL = """exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"""
# 16 bits per component are enough to build the graph. Matches are always verified against the original vectors.
_QUANTIZED_DIRECTION_SQL = """transform(array(array_max(transform(vector, x -> abs(double(x))))),
    peak -> transform(vector, x -> smallint(rint(x / peak * 32767))))[0]"""
_SAMPLES_PER_CENTROID = 128
_MIN_SAMPLES_PER_CENTROID = 8
_AUDIT_ROWS_PER_BATCH = 2048
_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Configuration for embedding deduplication.

    Vectors match at a cosine similarity of at least `threshold`. The search also traverses vectors within `slack` of
    it. Cells are fitted on at most `sample_rows` vectors, and at most `audit_rows` are audited. All rows are indexed.
    """

    threshold: float = 0.95
    slack: float = 0.03
    overlap: int = 4
    shard_rows: int = 1500
    degree: int = 24
    alpha: float = 1.2
    beam: int = 16
    sample_rows: int = 32_768
    audit_rows: int = 2048
    min_recall: float = 0.9


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row by a power of two to avoid overflow without changing cosines."""
    values = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


class _Shard:
    """A shard's members as arrays, sorted by node id. Input rows with a null vector hold the adjacency lists."""

    def __init__(self, table: pa.Table):
        is_member = pc.is_valid(table["vector"])
        self.rows = table.filter(is_member).sort_by("node")
        self.lists = table.filter(pc.invert(is_member))
        self.nodes, self.copies = (
            self.rows["node"].to_numpy(),
            self.rows["copies"].to_numpy(),
        )
        self.cells = np.asarray(pc.list_flatten(self.rows["cells"])).reshape(
            len(self.nodes), -1
        )
        self.vectors = _to_scaled_matrix(self.rows["vector"])
        self.points = _l2_normalize(self.vectors)

    def listed(self, column: str) -> tuple[np.ndarray, pa.Array]:
        """Flatten an adjacency list column into parallel arrays of source member indices and list entries."""
        adjacency = self.lists[column].combine_chunks()
        source_nodes = self.lists["node"].to_numpy()
        return (
            np.searchsorted(self.nodes, source_nodes)[
                pc.list_parent_indices(adjacency).to_numpy()
            ],
            adjacency.flatten(),
        )

    def inner_edges(self) -> np.ndarray:
        """Return the adjacency matrix of all edges within this shard, regardless of which shard produced them."""
        sources, targets = map(np.asarray, self.listed("neighbours"))
        target_indices = np.searchsorted(self.nodes, targets) % len(self.nodes)
        in_shard = self.nodes[target_indices] == targets
        edges = np.zeros((len(self.nodes), len(self.nodes)), bool)
        edges[sources[in_shard], target_indices[in_shard]] = True
        return edges


def _assign_cells(
    vectors: DataFrame, num_vectors: int, config: EmbeddingDedupConfig
) -> DataFrame:
    """Return the vectors with a `cells` column holding the ids of their nearest cells."""
    # Target half a shard per cell, so that few cells need to be split.
    num_centroids = (
        ceil(sqrt(2 * num_vectors * config.overlap / config.shard_rows))
        if num_vectors > config.shard_rows
        else 1
    )
    num_centroids = min(
        num_centroids, ceil(config.sample_rows / _MIN_SAMPLES_PER_CENTROID)
    )
    sample = bounded_sample(
        vectors,
        min(config.sample_rows, num_centroids * _SAMPLES_PER_CENTROID),
        "hash_a",
    )
    points = _l2_normalize(
        _to_scaled_matrix(sample.select("vector").toArrow()["vector"])
    )
    quantizer = CellQuantizer.fit(points, num_centroids, config.threshold)

    def add_nearest_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cell_ids = quantizer.nearest(
                _l2_normalize(_to_scaled_matrix(batch["vector"])), config.overlap
            )
            yield batch.append_column("cells", pa.array(list(cell_ids)))

    projected = vectors.select("node", "hash_a", "copies", "vector")
    return projected.mapInArrow(
        add_nearest_cells, f"{projected.schema.toDDL()}, cells array<long>"
    )


def _with_shards(df: DataFrame, oversized_cells: DataFrame) -> DataFrame:
    """Add `shards`, the shard count of each row's cell, and `shard`, its vector's shard id within that cell."""
    return (
        null_safe_join(df, oversized_cells, ["cell"])
        .fillna({"shards": 1})
        .withColumn("shard", pmod("hash_a", "shards"))
    )


def _group_by_source(sources: np.ndarray, values: pa.Array, num_nodes: int) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(sources, np.arange(num_nodes + 1)).astype(np.int32), values
    )


def _build_adjacency_lists(
    members: DataFrame, config: EmbeddingDedupConfig
) -> DataFrame:
    """Build each shard's graph and emit each vector's adjacency lists once per cell that the vector belongs to.

    `neighbours` holds the targets in that cell. `exits` holds the other targets within range, as `[node, *cells]`.
    """
    schema = ddl_to_arrow_schema(_ADJACENCY_SCHEMA)

    def build_shard_adjacency(table: pa.Table) -> pa.Table:
        shard = _Shard(table)
        sources, targets = np.nonzero(
            build_graph(shard.points, config.degree, config.alpha)
        )
        cosines = np.einsum("ij,ij->i", shard.points[sources], shard.points[targets])
        nodes_with_cells = pa.array(
            np.column_stack([shard.nodes, shard.cells]).tolist()
        )
        adjacency_tables = []
        for cell in shard.cells.T:
            in_cell = (cell[sources, None] == shard.cells[targets]).any(axis=1)
            is_cross_cell = ~in_cell & (cosines >= config.threshold - config.slack)
            neighbours = _group_by_source(
                sources[in_cell], pa.array(shard.nodes[targets[in_cell]]), len(cell)
            )
            cross_cell_targets = _group_by_source(
                sources[is_cross_cell],
                nodes_with_cells.take(targets[is_cross_cell]),
                len(cell),
            )
            adjacency_tables.append(
                pa.table(
                    [
                        cell,
                        shard.nodes,
                        shard.rows["hash_a"],
                        neighbours,
                        cross_cell_targets,
                    ],
                    schema=schema,
                )
            )
        return pa.concat_tables(adjacency_tables)

    return (
        repartition_by_hash(members, "cell", "shard")
        .groupBy("cell", "shard")
        .applyInArrow(build_shard_adjacency, _ADJACENCY_SCHEMA)
    )


def _build_index(
    vectors: DataFrame, num_vectors: int, config: EmbeddingDedupConfig, scratch: Scratch
) -> DataFrame:
    """Union every shard's members and adjacency lists. The search's shuffle co-locates them, which avoids a join."""
    assigned = scratch.keep(_assign_cells(vectors, num_vectors, config))
    members = assigned.withColumn("cell", explode("cells"))
    shard_counts = members.groupBy("cell").agg(
        F.ceil(F.count("*") / config.shard_rows).alias("shards")
    )
    oversized_cells = broadcast_if_small(
        scratch.keep(shard_counts.filter("shards > 1"))
    )
    quantized = assigned.withColumn(
        "vector", expr(_QUANTIZED_DIRECTION_SQL)
    ).withColumn("cell", explode("cells"))
    adjacency = _build_adjacency_lists(_with_shards(quantized, oversized_cells), config)
    return _with_shards(
        union_all([members, adjacency.filter("size(neighbours) + size(exits) > 0")]),
        oversized_cells,
    ).drop("hash_a")


def _find_verified_edges(
    queries: _Shard, shard: _Shard, config: EmbeddingDedupConfig
) -> np.ndarray:
    """Return a queries-by-members mask of verified matches. In a self-search, each query is also its own entry point."""
    entry_points = np.tile(find_medoids(shard.points), (len(queries.nodes), 1))
    if queries is shard:
        self_indices = np.arange(len(shard.nodes))[:, None]
        entry_points = np.hstack(
            [
                self_indices,
                np.where(entry_points == self_indices, len(self_indices), entry_points),
            ]
        )
    search_threshold = config.threshold - config.slack
    matches = range_search(
        shard.points,
        shard.inner_edges(),
        queries.points,
        entry_points,
        config.beam,
        search_threshold,
    )
    if queries is shard:
        matches |= matches.T
        np.fill_diagonal(matches, False)
    rows = np.flatnonzero(matches.any(axis=1))
    columns = np.flatnonzero(matches.any(axis=0))
    matches[np.ix_(rows, columns)] &= (
        _cosine_similarities(queries.vectors[rows], shard.vectors[columns])
        >= config.threshold
    )
    return matches


def _find_cross_cell_candidates(
    queries: _Shard, shard: _Shard, matches: np.ndarray
) -> list[list[int]]:
    """For each query, return its matches' neighbours that share no cell with it, which a per-cell search would miss."""
    sources, cross_cell_targets = shard.listed("exits")
    is_matched = matches.any(axis=0)[sources]
    members_by_target = {}
    for member, target in zip(
        sources[is_matched], cross_cell_targets.filter(is_matched).to_pylist()
    ):
        members_by_target.setdefault(tuple(target), []).append(member)
    candidates = [[] for _ in queries.nodes]
    for (node, *cells), members in members_by_target.items():
        matched_queries = np.flatnonzero(matches[:, members].any(axis=1))
        for query in matched_queries[
            ~np.isin(queries.cells[matched_queries], cells).any(axis=1)
        ]:
            candidates[query].append(node)
    return candidates


def _search_index(index: DataFrame, config: EmbeddingDedupConfig) -> DataFrame:
    """Return `(node, links, root, beyond)`: partial match counts, local component roots and unverified candidates.

    Each task compares two shards of a cell, or one shard with itself. A pair is counted only in its first shared cell.
    """
    schema = ddl_to_arrow_schema(_SEARCH_RESULT_SCHEMA)

    def search_shard_pair(key: tuple, table: pa.Table) -> pa.Table:
        cell, low, high = (part.as_py() for part in key)
        shards = [
            table.filter(pc.equal(table["shard"], shard_id))
            for shard_id in sorted({low, high})
        ]
        if not all(map(len, shards)):
            return schema.empty_table()
        shards = list(map(_Shard, shards))
        queries, shard = shards[0], shards[-1]
        matches = _find_verified_edges(queries, shard, config)
        left, right = np.nonzero(matches)
        roots = dict(
            zip(*find_local_components(queries.nodes[left], shard.nodes[right]))
        )
        for query_cells in queries.cells.T:
            already_counted = (query_cells[left] < cell) & (
                query_cells[left, None] == shard.cells[right]
            ).any(axis=1)
            left = left[~already_counted]
            right = right[~already_counted]

        results = []
        directions = [
            (queries, shard, matches, left, right),
            (shard, queries, matches.T, right, left),
        ]
        for src_shard, dst_shard, match_mask, src_indices, dst_indices in directions[
            : len(shards)
        ]:
            counts = np.bincount(
                src_indices, dst_shard.copies[dst_indices], len(src_shard.nodes)
            ).astype(np.int64)
            node_results = zip(
                src_shard.nodes,
                counts,
                _find_cross_cell_candidates(src_shard, dst_shard, match_mask),
            )
            results += [
                (node, count, roots[node], candidates)
                for node, count, candidates in node_results
                if node in roots
            ]
        return pa.table(to_record_batch(results, schema))

    shard_pairs = index.withColumn(
        "partner", expr("explode(sequence(0, shards - 1))")
    ).withColumns(
        {"low": least("shard", "partner"), "high": greatest("shard", "partner")}
    )
    return (
        repartition_by_hash(shard_pairs, "cell", "low", "high")
        .groupBy("cell", "low", "high")
        .applyInArrow(search_shard_pair, _SEARCH_RESULT_SCHEMA)
    )


def _verify_cross_cell_edges(
    search_results: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Verify cross-cell candidate pairs and return `(node, links, root)` for both endpoints of each match."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            src = _to_scaled_matrix(batch["src_vector"])
            dst = _to_scaled_matrix(batch["dst_vector"])
            cosines = (src * dst).sum(axis=1) / (
                np.linalg.norm(src, axis=1) * np.linalg.norm(dst, axis=1)
            )
            yield batch.select(["src", "dst", "src_copies", "dst_copies"]).filter(
                cosines >= threshold
            )

    candidates = search_results.selectExpr("node", "explode(beyond) AS other")
    pairs = candidates.selectExpr(
        "least(node, other) AS src", "greatest(node, other) AS dst"
    ).distinct()
    for endpoint in ("src", "dst"):
        endpoint_vectors = vectors.selectExpr(
            f"node AS {endpoint}",
            f"copies AS {endpoint}_copies",
            f"vector AS {endpoint}_vector",
        )
        pairs = null_safe_join(pairs, endpoint_vectors, [endpoint], "inner")
    edges = pairs.mapInArrow(
        verify_pairs, "src long, dst long, src_copies long, dst_copies long"
    )
    return edges.selectExpr(
        "stack(2, src, dst_copies, src, dst, src_copies, src) AS (node, links, root)"
    )


def _audit_recall(
    vectors: DataFrame, matches: DataFrame, config: EmbeddingDedupConfig
) -> float:
    """Return the lower of micro- and macro-averaged recall for sampled vectors, against brute-force ground truth."""
    sample = (
        bounded_sample(vectors, config.audit_rows, "hash_b")
        .select("node", "vector")
        .toArrow()
    )
    query_nodes = sample["node"].to_numpy()
    queries = _to_scaled_matrix(sample["vector"])

    def count_true_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(query_nodes), np.int64)
        for batch in batches:
            for start in range(0, len(batch), _AUDIT_ROWS_PER_BATCH):
                block = batch.slice(start, _AUDIT_ROWS_PER_BATCH)
                is_match = (
                    _cosine_similarities(queries, _to_scaled_matrix(block["vector"]))
                    >= config.threshold
                )
                totals += (
                    is_match & (query_nodes[:, None] != block["node"].to_numpy())
                ) @ block["copies"].to_numpy()
        yield pa.record_batch([query_nodes, totals], ["node", "due"]).filter(totals > 0)

    expected = vectors.select("node", "copies", "vector").mapInArrow(
        count_true_matches, "node long, due long"
    )
    expected = dict(expected.groupBy("node").sum("due").collect())
    if not expected:
        return 1.0
    actual = dict(
        matches.filter(col("node").isin(list(expected)))
        .groupBy("node")
        .sum("links")
        .collect()
    )
    return min(
        sum(actual.values()) / sum(expected.values()),
        sum(actual[node] / expected[node] for node in actual) / len(expected),
    )


def _find_edges_with_recall(
    vectors: DataFrame,
    num_vectors: int,
    config: EmbeddingDedupConfig,
    output_scratch: Scratch,
) -> tuple[DataFrame, float]:
    """Return materialized `(node, links, root)` rows and their audited recall for distinct vectors of equal dimension."""
    for _ in range(_MAX_ATTEMPTS):
        with Scratch(vectors.sparkSession) as scratch:
            search_results = scratch.keep(
                _search_index(
                    _build_index(vectors, num_vectors, config, scratch), config
                )
            )
            matches = output_scratch.keep(
                search_results.drop("beyond").union(
                    _verify_cross_cell_edges(search_results, vectors, config.threshold)
                )
            )
        recall = _audit_recall(vectors, matches, config)
        if recall >= config.min_recall:
            return matches, recall
        output_scratch.discard(matches)
        config = replace(config, overlap=2 * config.overlap, beam=2 * config.beam)
    raise RuntimeError(
        f"Recall is {recall:.3f} after {_MAX_ATTEMPTS} attempts; raise the overlap, degree or shard size."
    )


def mark_embedding_duplicates(
    embeddings: DataFrame, config: EmbeddingDedupConfig = EmbeddingDedupConfig()
) -> DataFrame:
    """Return `(vec_id, n_links, component_id, kept, audited_recall)` for every `(vec_id, embedding)` row.

    `n_links` counts the other rows that match directly, and `component_id` is the smallest id in the row's component.
    """
    scratch = Scratch(embeddings.sparkSession)
    hashed = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding AS vector"
    ).selectExpr(
        "*",
        f"IF({_IS_VALID_VECTOR_SQL}, xxhash64(vector), NULL) AS hash_a",
        "xxhash64(1, vector) AS hash_b",
    )
    vectors = scratch.keep(
        hashed.filter("hash_a IS NOT NULL")
        .groupBy(*_VECTOR_KEY)
        .agg(
            first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("least_id"),
        )
        .withColumns({"node": monotonically_increasing_id(), "length": size("vector")})
    )
    match_dfs = [vectors.selectExpr("node", "copies - 1 AS links", "node AS root")]
    recalls = [1.0]
    for dimension, num_vectors in (
        vectors.groupBy("length").count().filter("count > 1").collect()
    ):
        matches, recall = _find_edges_with_recall(
            vectors.filter(col("length") == dimension), num_vectors, config, scratch
        )
        match_dfs.append(matches)
        recalls.append(recall)

    matches = union_all(match_dfs)
    tree_edges = scratch.keep(
        matches.filter("node != root")
        .selectExpr("root AS src", "node AS dst")
        .distinct()
    )
    clustered = scratch.keep(
        vectors.join(
            matches.groupBy("node").agg(F.sum("links").alias("n_links")), "node"
        )
        .join(find_connected_components(tree_edges, scratch), "node", "left")
        .select(
            *_VECTOR_KEY,
            "least_id",
            "n_links",
            coalesce("cluster", "node").alias("cluster"),
        )
    )
    with_component_ids = null_safe_join(
        clustered,
        clustered.groupBy("cluster").agg(F.min("least_id").alias("component_id")),
        ["cluster"],
    )
    return (
        null_safe_join(hashed, with_component_ids, _VECTOR_KEY)
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumns(
            {
                "kept": expr("vec_id <=> component_id"),
                "audited_recall": lit(min(recalls)),
            }
        )
    )
