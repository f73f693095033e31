import random

import numpy as np
import pytest

from govlake.llm import queries
from govlake.llm.clusters import find_connected_components
from govlake.llm.hamming_join import (
    MultiIndex,
    find_remaining_pairs,
    find_shared_buckets,
)
from govlake.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from govlake.llm.sketches import Sketcher, meets_jaccard_threshold, build_shingle_set
from govlake.sources.scratch import Scratch
from tests.comparing import row_multiset, data_folder
from tests.llm import brute_force
from tests.llm.building import (
    assert_columns_intact,
    make_documents,
    prose,
    table,
    words,
)

LONG_TEXT = prose(1, 150_000)
EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " \n"),
        (3, " \n"),
        (4, "One two"),
        (5, "one\tTWO "),
        (6, "É"),
        (7, "é"),
    ],
    *[
        (9, LONG_TEXT),
        (8, f"{LONG_TEXT} end"),
        (8, f"{LONG_TEXT} end"),
        (None, LONG_TEXT),
        (None, "no id"),
        (None, "no id"),
    ],
    *[(10, prose(2, 50)), (10, prose(3, 50))],
]


def apply_random_edits(seed: int, original_words: list[str], num_edits: int) -> str:
    rng = random.Random(seed)
    edited_words = list(original_words)
    for position in rng.sample(range(len(edited_words)), num_edits):
        edited_words[position] = f"edit{rng.randrange(3)}"
    return " ".join(edited_words)


@pytest.mark.parametrize(
    "index", [MultiIndex(tile_rows=3), MultiIndex(chunks=4, chunk_symbols=5, errors=2)]
)
def test_joins_each_pair_within_hamming_radius_once(spark, index):
    rng = np.random.default_rng(0)
    sketcher = Sketcher(index.symbols, 100)
    sketches = np.zeros(120, sketcher.layout)
    signatures = sketches["signature"]
    signatures[:] = np.repeat(rng.integers(256, size=(6, index.symbols)), 20, axis=0)
    # Worst case: mismatches are spread evenly across chunks, with one chunk having one fewer than the rest.
    interleaved_positions = np.arange(index.symbols).reshape(index.chunks, -1).T.ravel()
    for row in range(1, 120):
        positions = (
            interleaved_positions[: index.radius]
            if row % 20 == 1
            else rng.permutation(index.symbols)[: index.radius // 2]
        )
        signatures[row, positions] += np.uint8(row % 20)
    sketches_df = table(
        spark, "node long, sketch binary", enumerate(row.tobytes() for row in sketches)
    )
    bucket_members_df = Scratch(spark).keep(
        find_shared_buckets(sketches_df, index).selectExpr(
            "bucket", "node", "node AS cluster"
        )
    )
    pairs_df = find_remaining_pairs(
        bucket_members_df, sketches_df, index, sketcher
    ).selectExpr("least(src, dst)", "greatest(src, dst)")
    distances = (signatures[:, None] != signatures).sum(axis=2)
    assert row_multiset(pairs_df) == row_multiset(
        np.argwhere(np.triu(distances <= index.radius, 1)).tolist()
    )


def test_sketch_filter_keeps_true_pairs_with_few_false_positives_on_templated_text():
    sketcher = Sketcher(96, 80)
    template = prose(0, 100)
    shingle_sets = [
        build_shingle_set(f"{template} {prose(seed, 20)}".encode(), 2)
        for seed in range(1, 200)
    ]
    shingle_sets += [
        build_shingle_set(f"{template} {prose(1, count)}".encode(), 2)
        for count in range(16, 20)
    ]
    sketches = np.frombuffer(
        b"".join(map(sketcher.sketch, shingle_sets)), sketcher.layout
    )
    pairs = np.triu_indices(len(shingle_sets), 1)
    true_matches = {
        i
        for i, (left, right) in enumerate(zip(*pairs))
        if meets_jaccard_threshold(shingle_sets[left], shingle_sets[right], 80)
    }
    candidates = set(sketcher.may_be_similar(sketches, *pairs))
    assert (
        true_matches
        and true_matches <= candidates
        and len(candidates - true_matches) < len(pairs[0]) / 200
    )


@pytest.mark.parametrize("width", [2, 5])
def test_clusters_near_threshold_match_brute_force(spark, width):
    chain_words = words("chain", 400)
    texts = [
        apply_random_edits(seed, words(seed % 3, 30 * width), 1 + seed % 5)
        for seed in range(240)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [" ".join(map(str, range(size + width - 1))) for size in (4, 5, 7)]
    rows = list(zip(random.Random(0).sample(range(1000), len(texts)), texts))
    marked_df = mark_near_duplicates(
        make_documents(spark, rows),
        NearDedupConfig(width, index=MultiIndex(tile_rows=16)),
    )
    expected = brute_force.near_duplicates(rows, width)
    assert 10 < sum(row[3] for row in expected) < 200
    assert row_multiset(marked_df) == row_multiset(expected)


def test_marks_edge_case_rows(spark):
    assert row_multiset(
        mark_near_duplicates(make_documents(spark, EDGE_CASE_ROWS)),
        "doc_id",
        "component_id",
        "kept",
    ) == row_multiset(
        [
            *[
                (1, 1, True),
                (2, 2, True),
                (3, 3, True),
                (3, 3, True),
                (4, 4, True),
                (5, 4, False),
            ],
            *[
                (6, 6, True),
                (7, 7, True),
                (9, 8, False),
                (8, 8, True),
                (8, 8, True),
                (None, 8, False),
            ],
            *[(None, None, True), (None, None, True), (10, 10, True), (10, 10, True)],
        ]
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_keeps_one_row_per_cluster(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr("govlake.llm.corpus.BROADCAST_ROWS", broadcast_rows)
    docs_df = make_documents(spark, EDGE_CASE_ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    assert row_multiset(deduped_df, "doc_id") == row_multiset(
        [(doc_id,) for doc_id in (1, 2, 3, 3, 4, 6, 7, 8, None, 10, 10)]
    )
    assert_columns_intact(deduped_df, docs_df)


def test_merges_connected_components_across_tasks(spark):
    rng, scratch = random.Random(0), Scratch(spark)
    edges = [tuple(rng.sample(range(150), 2)) for _ in range(80)]
    edges_df = scratch.keep(table(spark, "src long, dst long", edges))
    clusters = dict(
        find_connected_components(edges_df, scratch, links_per_task=30).collect()
    )
    assert brute_force.connected_components(
        clusters, clusters.items()
    ) == brute_force.connected_components(clusters, edges)
    assert all(clusters[src] == clusters[dst] for src, dst in edges)


def test_query_matches_brute_force(spark):
    data_dir = data_folder("sf0.001")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert row_multiset(queries.near_duplicates(spark, data_dir)) == row_multiset(
        brute_force.near_duplicates(rows, 2)
    )


def test_handles_empty_input(spark):
    assert mark_near_duplicates(make_documents(spark, [])).collect() == []
