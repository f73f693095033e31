"""Detect near-duplicate documents with MinHash, a multi-index Hamming join and exact Jaccard verification.

Text is split on ASCII whitespace, with A-Z lower-cased. Each document is represented by its set of shingles of
`shingle_words` words; a shorter document forms a single shingle. Documents with identical shingle sets are
deduplicated before the search, so a group of duplicates costs the same as one document.

Null, empty or blank text has an empty shingle set, matches nothing and is always kept. Repeated rows are treated like
any other duplicates. A cluster's id is null only if every member has a null `doc_id`. An empty table returns an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, first, monotonically_increasing_id

from govlake.llm.arrays import ddl_to_arrow_schema, to_record_batch
from govlake.llm.clusters import find_connected_components
from govlake.llm.corpus import (
    ROW_KEY,
    broadcast_if_small,
    row_key_columns,
    text_bytes,
    join_decisions,
)
from govlake.llm.hamming_join import (
    MultiIndex,
    find_leader_pairs,
    find_remaining_pairs,
    find_shared_buckets,
)
from govlake.llm.sketches import Sketcher, meets_jaccard_threshold, build_shingle_set
from govlake.operators.joins import null_safe_join
from govlake.sources.scratch import Scratch

_SKETCH_SCHEMA = (
    "doc_id long, text_key long, n_shingles long, digest binary, sketch binary"
)


@dataclass(frozen=True)
class NearDedupConfig:
    """Near-deduplication settings. Two shingle sets match if their Jaccard similarity is at least `percent` per cent.

    With the default index, the false negative rate at exactly 80% similarity is about one in ten million. For a much
    lower `percent`, use an index with more chunks or more allowed errors.
    """

    shingle_words: int = 5
    percent: int = 80
    index: MultiIndex = MultiIndex()


def _compute_sketches(
    texts: DataFrame, config: NearDedupConfig, sketcher: Sketcher
) -> DataFrame:
    schema = ddl_to_arrow_schema(_SKETCH_SCHEMA)

    def sketch_text(text: pa.Scalar) -> tuple:
        shingles = build_shingle_set(text.as_py(), config.shingle_words)
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            sketcher.sketch(shingles),
        )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(
                batch["doc_id"].to_pylist(),
                batch["text_key"].to_pylist(),
                batch["text"],
            )
            yield to_record_batch(
                [
                    (doc_id, text_key, *sketch_text(text))
                    for doc_id, text_key, text in rows
                ],
                schema,
            )

    return texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _verify_candidate_pairs(
    pairs: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    config: NearDedupConfig,
    scratch: Scratch,
) -> DataFrame:
    """Materialize the pairs that meet the exact Jaccard threshold. Only texts in candidate pairs are shuffled."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = [
                meets_jaccard_threshold(
                    *[
                        build_shingle_set(text.as_py(), config.shingle_words)
                        for text in text_pair
                    ],
                    config.percent,
                )
                for text_pair in zip(batch["src_text"], batch["dst_text"])
            ]
            yield batch.select(["src", "dst"]).filter(pa.array(is_match, pa.bool_()))

    pairs = scratch.keep(pairs)
    if not pairs.count():
        return pairs
    endpoints = pairs.selectExpr("explode(array(src, dst)) AS node").distinct()
    node_keys = scratch.keep(
        nodes.join(endpoints, "node").select("node", "first.doc_id", "first.text_key")
    )
    matched_texts = null_safe_join(
        texts, broadcast_if_small(node_keys), ROW_KEY, "inner"
    ).select("node", "text")
    node_texts = scratch.keep(matched_texts.dropDuplicates(["node"]))
    for side in ("dst", "src"):
        pairs = null_safe_join(
            pairs,
            node_texts.selectExpr(f"node AS {side}", f"text AS {side}_text"),
            [side],
            "inner",
        )
    edges = scratch.keep(pairs.mapInArrow(verify_batches, "src long, dst long"))
    scratch.discard(node_texts)
    return edges


def _cluster_documents(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Cluster near-duplicates and materialize `(doc_id, text_key, n_shingles, winner)` for every row.

    `winner` identifies the cluster's canonical document and is null for an empty shingle set.
    """
    index = config.index
    sketcher = Sketcher(config.index.symbols, config.percent)
    texts = docs.select(*row_key_columns(), text_bytes(docs))
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.keep(_compute_sketches(texts, config, sketcher))
        first_doc = expr(
            "min(struct(doc_id IS NULL AS unnamed, doc_id, text_key)) AS first"
        )
        distinct_sets = (
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(first_doc, first("sketch").alias("sketch"))
        )
        nodes = scratch.keep(
            distinct_sets.withColumn("node", monotonically_increasing_id())
        )

        members = scratch.keep(find_shared_buckets(nodes, index))
        edges = _verify_candidate_pairs(
            find_leader_pairs(members, nodes, index, sketcher),
            nodes,
            texts,
            config,
            scratch,
        )
        clusters = find_connected_components(edges, scratch)

        cluster_id = coalesce("cluster", "node").alias("cluster")
        members = scratch.keep(
            members.join(clusters, "node", "left").select("bucket", "node", cluster_id)
        )
        edges = _verify_candidate_pairs(
            find_remaining_pairs(members, nodes, index, sketcher),
            nodes,
            texts,
            config,
            scratch,
        )
        if edges.count():
            clusters = find_connected_components(
                edges.union(clusters.select("cluster", "node")), scratch
            )

        nodes = scratch.keep(
            nodes.join(clusters, "node", "left").select("digest", "first", cluster_id)
        )
        canonical_docs = null_safe_join(
            nodes,
            nodes.groupBy("cluster").agg(F.min("first").alias("winner")),
            ["cluster"],
        )
        clustered_docs = null_safe_join(sketches, canonical_docs, ["digest"]).select(
            *ROW_KEY, "n_shingles", "winner"
        )
        return Scratch(docs.sparkSession).keep(clustered_docs)


def mark_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id, kept)` for every row.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if it equals `doc_id`.
    """
    component_sql = "IF(winner IS NULL, doc_id, winner.doc_id) AS component_id"
    components = _cluster_documents(docs, config).selectExpr(
        "doc_id", "n_shingles", component_sql
    )
    return components.selectExpr("*", "doc_id <=> component_id AS kept")


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest `doc_id`, preserving all columns."""
    decisions = (
        _cluster_documents(docs, config)
        .filter("winner IS NOT NULL")
        .groupBy(
            *ROW_KEY,
            expr("doc_id <=> winner.doc_id AND text_key = winner.text_key").alias(
                "wins"
            ),
        )
        .count()
    )
    duplicate_keys = Scratch(docs.sparkSession).keep(
        decisions.filter("NOT wins OR count > 1")
    )
    deduplicated = join_decisions(docs, duplicate_keys, "left_anti")
    if duplicate_keys.filter("wins").count():
        canonical_copies = join_decisions(
            docs, duplicate_keys.filter("wins"), "left_semi"
        )
        row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy("doc_id"))
        deduplicated = deduplicated.union(
            canonical_copies.withColumn("place", row_number)
            .filter("place = 1")
            .drop("place")
        )
    return deduplicated.select("row.*")
