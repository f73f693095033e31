import numpy as np

from govlake.llm.embedding_dedup import EmbeddingDedupConfig, mark_embedding_duplicates
from govlake.llm.flat_graph import build_graph, find_medoids, range_search
from tests.comparing import row_multiset
from tests.llm import brute_force
from tests.llm.building import table

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(rng, vectors: np.ndarray, cosine) -> np.ndarray:
    """Rotate each unit vector in a random direction so it has the given cosine similarity to the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def run_dedup_with_reference(spark, vectors: np.ndarray, config: EmbeddingDedupConfig):
    """Check deduplication against brute force and return the result in input order with each vector's true degree."""
    result = mark_embedding_duplicates(
        table(spark, SCHEMA, enumerate(vectors.tolist())), config
    )
    result = result.toArrow().sort_by("vec_id").to_pandas()
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = brute_force.connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert (
        result.n_links <= adjacency.sum(axis=1)
    ).all() and result.n_links.sum() % 2 == 0
    assert all(
        component_ids[row.vec_id] == component_ids[row.component_id]
        for row in result.itertuples()
    )
    return result, adjacency.sum(axis=1)


def test_graph_is_sparse_and_search_from_medoids_finds_query_neighbors():
    rng = np.random.default_rng(0)
    vectors = l2_normalize(rng.normal(size=(1200, 64)))
    vectors[:400] = rotate_to_cosine(rng, vectors[[0] * 400], 0.995)
    vectors, queries = vectors.astype(np.float32), rotate_to_cosine(
        rng, vectors[400:700], 0.96
    ).astype(np.float32)
    adjacency = build_graph(vectors, 24, 1.2)
    matches = range_search(
        vectors, adjacency, queries, np.tile(find_medoids(vectors), (300, 1)), 16, 0.95
    )
    assert adjacency.sum(axis=1).max() <= 24 and not adjacency.diagonal().any()
    assert matches[np.arange(300), np.arange(400, 700)].mean() >= 0.95


def test_recall_at_threshold_and_in_cluster_larger_than_shard(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(1200, 64)))
    neighbors = rotate_to_cosine(
        rng, base_vectors[:600], rng.uniform(0.94, 0.96, (600, 1))
    )
    dense_cluster = rotate_to_cosine(
        rng, base_vectors[[-1] * 900], rng.uniform(0.96, 0.999, (900, 1))
    )
    vectors = np.vstack([base_vectors, neighbors * 3, dense_cluster])
    result, expected_degrees = run_dedup_with_reference(
        spark, vectors, EmbeddingDedupConfig(shard_rows=300)
    )
    assert result.n_links[:600].sum() >= 0.95 * expected_degrees[:600].sum()
    assert result.n_links.sum() >= 0.99 * expected_degrees.sum()
    assert 0.9 <= result.audited_recall[0] <= 1


def test_audit_widens_search_when_recall_is_low(spark):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(300, 64)))
    vectors = np.vstack([base_vectors, rotate_to_cosine(rng, base_vectors, 0.951)])
    result, expected_degrees = run_dedup_with_reference(
        spark, vectors, EmbeddingDedupConfig(shard_rows=60, overlap=1)
    )
    assert result.n_links.sum() >= 0.9 * expected_degrees.sum()


def test_handles_edge_case_rows(spark):
    rows = [
        *[
            (1, None),
            (2, []),
            (3, [0.0, 0.0]),
            (4, [0.0, 0.0]),
            (5, [1.0, None]),
            (6, [1.0, float("nan")]),
        ],
        *[
            (7, [float("inf"), 0.0]),
            (8, [1.0, 0.0]),
            (8, [1.0, 0.0]),
            (None, [1e300, 3e299]),
            (9, [1e-300, 6e-301]),
        ],
        *[(10, [-1.0, 0.0]), (11, [1.0, 0.0, 0.0]), (None, [0.0, 1.0])],
    ]
    embeddings_df = table(spark, SCHEMA, rows).selectExpr(
        "*", "1 AS vector", "2 AS node", "3 AS kept"
    )
    assert row_multiset(
        mark_embedding_duplicates(embeddings_df),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    ) == row_multiset(
        [
            *[
                (vec_id, 0, vec_id, True)
                for vec_id in (1, 2, 3, 4, 5, 6, 7, 10, 11, None)
            ],
            *[(8, 2, 8, True), (8, 2, 8, True), (None, 3, 8, False), (9, 1, 8, False)],
        ]
    )


def test_handles_empty_input(spark):
    assert mark_embedding_duplicates(table(spark, SCHEMA, [])).collect() == []
