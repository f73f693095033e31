"""Cluster duplicates by finding the connected components of their similarity graph."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.operators.components import connected_components
from govlake.operators.joins import null_safe_join
from govlake.sources.scratch import Scratch

EDGES_PER_TASK = 1_000_000


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list and, for each node, the smallest node id in its connected component."""
    nodes, inverse = np.unique(np.concatenate([src, dst]), return_inverse=True)
    parents, (left, right) = np.arange(len(nodes)), inverse.reshape(2, -1)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        is_unmerged = parents[left] != parents[right]
        left = parents[left[is_unmerged]]
        right = parents[right[is_unmerged]]
    return nodes, nodes[parents]


def find_connected_components(
    edges: DataFrame, scratch: Scratch, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `(node, cluster)` for each node of the materialized `(src, dst)` edges.

    `cluster` is an arbitrary member of the node's component. Each task contracts a bounded chunk of edges into a
    forest. Only edges connecting trees from different chunks are passed to the iterative distributed algorithm.
    """

    def build_forest(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        chunk = pa.concat_batches(batches)
        return pa.record_batch(
            list(
                find_local_components(chunk["src"].to_numpy(), chunk["dst"].to_numpy())
            ),
            ["node", "cluster"],
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            if sum(map(len, buffer)) >= links_per_task:
                yield build_forest(buffer)
                buffer = []
            buffer.append(batch)
        if buffer:
            yield build_forest(buffer)

    num_partitions = ceil(edges.count() / links_per_task)
    partitioned = (
        edges.repartitionByRange(num_partitions, "src", "dst")
        if num_partitions > 1
        else edges.coalesce(1)
    )
    forest = scratch.keep(
        partitioned.mapInArrow(contract_partition, "node long, cluster long")
    )
    if num_partitions <= 1:
        return forest

    roots = scratch.keep(forest.groupBy("node").agg(F.min("cluster").alias("root")))
    root_edges = (
        null_safe_join(forest, roots, ["node"])
        .selectExpr("cluster AS src", "root AS dst")
        .distinct()
    )
    root_components = connected_components(root_edges, scratch).withColumnRenamed(
        "node", "root"
    )
    clusters = scratch.keep(
        null_safe_join(roots, root_components, ["root"]).selectExpr(
            "node", "coalesce(component, root) AS cluster"
        )
    )
    scratch.discard(forest)
    scratch.discard(roots)
    return clusters
