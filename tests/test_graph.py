"""Test graph operators against pure-Python breadth-first search results."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from govlake.operators import components, graph
from govlake.operators.reach import count_by_distance, find_reachable_pairs
from govlake.sources.scratch import Scratch
from tests.building import make_df
from tests.comparing import row_multiset


def chain_edges(prefix: str, length: int) -> set:
    return {(f"{prefix}{i}", f"{prefix}{i + 1}") for i in range(length)}


def random_edges(seed: int, num_nodes: int, max_edges: int) -> set:
    rng = random.Random(seed)
    return {
        (f"n{rng.randrange(num_nodes)}", f"n{rng.randrange(num_nodes)}")
        for _ in range(max_edges)
    }


def clique_edges(prefixes: str, size: int) -> set:
    return {
        (f"{prefix}{i}", f"{prefix}{j}")
        for prefix in prefixes
        for i, j in permutations(range(size), 2)
    }


GRAPHS = {
    "empty": set(),
    "tangle": random_edges(1, 70, 105)
    | {("loop", "loop"), ("d", "d1"), ("d", "d2"), ("d1", "d3"), ("d2", "d3")},
    "dense": clique_edges("nabc", 5)
    | {
        ("n0", "a1"),
        ("a2", "b0"),
        ("b1", "a0"),
        ("b2", "c0"),
        ("c1", "d"),
        ("d", "c2"),
    },
    "long": {
        ("r200", "r0"),
        ("n40", "r7"),
        ("n250", "n240"),
        ("n100", "k0"),
        ("k1", "n90"),
    }.union(chain_edges("n", 300), chain_edges("r", 200), clique_edges("k", 4)),
}


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as folder:
        yield folder


def make_edges_df(spark, edges):
    return make_df(spark, "src string, dst string", sorted(edges))


def shortest_path_lengths(edges) -> dict:
    """Return the minimum hop count from each node to every reachable node, including itself."""
    successors = {node: [] for edge in edges for node in edge}
    for source, target in edges:
        successors[source].append(target)
    result = {}
    for start in successors:
        distances, queue = {start: 0}, [start]
        for node in queue:
            unvisited = [
                target for target in successors[node] if target not in distances
            ]
            distances.update(dict.fromkeys(unvisited, distances[node] + 1))
            queue += unvisited
        result[start] = distances
    return result


def non_singleton_components(members_df) -> Counter:
    return row_multiset(
        components.add_component_stats(members_df).filter("size > 1"),
        "node",
        "least_node",
        "size",
    )


@pytest.mark.parametrize("name", GRAPHS)
def test_nearest_origins(spark, scratch, name):
    distances = shortest_path_lengths(GRAPHS[name])
    seeds = [
        ("p", "n0"),
        ("p", "n3"),
        ("p", "n9"),
        ("p", "d"),
        ("q", "n5"),
        ("q", "alone"),
    ]
    nearest = {}
    for tag, origin in seeds:
        for node, hops in distances.get(origin, {origin: 0}).items():
            nearest[tag, node] = min(
                nearest.get((tag, node), (hops, origin)), (hops, origin)
            )
    seeds_df = make_df(
        spark,
        "tag string, node string, hops int, origin string",
        [(*seed, 0, seed[1]) for seed in seeds],
    )
    result_df = graph.find_nearest_origins(
        make_edges_df(spark, GRAPHS[name]), seeds_df, ["tag"], scratch
    )
    assert row_multiset(result_df) == row_multiset(
        [(*key, *value) for key, value in nearest.items()]
    )


@pytest.mark.parametrize("tile_rows", [1, 512])
def test_reachable_pairs_have_shortest_path_lengths(
    spark, scratch, monkeypatch, tile_rows
):
    monkeypatch.setattr("govlake.operators.joins.TILE_ROWS", tile_rows)
    edges_df = make_edges_df(spark, GRAPHS["tangle"]).filter("src != dst")
    distances = shortest_path_lengths(GRAPHS["tangle"])
    expected = [
        (origin, node, hops)
        for origin in distances
        for node, hops in distances[origin].items()
        if 0 < hops <= 4
    ]
    assert row_multiset(find_reachable_pairs(edges_df, 4, scratch)) == row_multiset(
        expected
    )


@pytest.mark.parametrize("hub_paths", [1, 6, 100, 10**6])
def test_reachability_counts_are_independent_of_hub_threshold(
    spark, scratch, hub_paths
):
    spokes = {(f"n{spoke}", "hub") for spoke in range(15)} | {
        ("hub", f"n{spoke}") for spoke in range(10, 30)
    }
    edges = {edge for edge in random_edges(2, 90, 130) | spokes if edge[0] != edge[1]}
    distances = shortest_path_lengths(edges)
    expected = Counter(
        (start, len(node), hops)
        for start in distances
        for node, hops in distances[start].items()
        if 0 < hops <= 5
    )
    result_df = count_by_distance(
        make_edges_df(spark, edges), 5, F.length("node"), scratch, hub_paths
    )
    assert row_multiset(result_df) == row_multiset(
        [(*key, count) for key, count in expected.items()]
    )


def hourglass_edges(hub: str, width: int) -> set:
    """Build a two-level fan-in to `hub` and a two-level fan-out from it. In- and out-degrees are at most `width`."""
    fan_in = {(f"{hub}<{i}", hub) for i in range(width)}
    fan_in |= {
        (f"{hub}<{i}<{j}", f"{hub}<{i}") for i in range(width) for j in range(width)
    }
    return fan_in | {
        (dst.replace("<", ">"), src.replace("<", ">")) for src, dst in fan_in
    }


@pytest.mark.parametrize("hubs, width, hub_paths", [(1, 25, 10_000), (300, 4, 400)])
def test_counts_reachability_through_hubs_without_materializing_pairs(
    spark, scratch, monkeypatch, hubs, width, hub_paths
):
    edges = set().union(*[hourglass_edges(f"h{i}", width) for i in range(hubs)])
    expected = Counter(
        (start, hops)
        for start, distances in shortest_path_lengths(edges).items()
        for hops in distances.values()
        if hops
    )
    expected = row_multiset([(*key, count) for key, count in expected.items()])
    assert (
        row_multiset(
            find_reachable_pairs(make_edges_df(spark, edges), 5, scratch)
            .groupBy("origin", "hops")
            .count()
        )
        == expected
    )

    original_keep = scratch.keep

    def materialize_with_size_check(df):
        materialized_df = original_keep(df)
        assert materialized_df.count() <= 3 * len(edges)
        return materialized_df

    monkeypatch.setattr(scratch, "keep", materialize_with_size_check)
    counts_df = count_by_distance(
        make_edges_df(spark, edges), 5, lit("any"), scratch, hub_paths
    )
    assert row_multiset(counts_df, "origin", "hops", "nodes") == expected


@pytest.mark.parametrize("name", GRAPHS)
def test_connected_components(spark, scratch, name):
    distances = shortest_path_lengths(
        GRAPHS[name] | {edge[::-1] for edge in GRAPHS[name]}
    )
    result_df = components.connected_components(
        make_edges_df(spark, GRAPHS[name]), scratch
    )
    assert non_singleton_components(result_df) == row_multiset(
        [
            (node, min(members), len(members))
            for node, members in distances.items()
            if len(members) > 1
        ]
    )


@pytest.mark.parametrize("name", GRAPHS)
def test_strongly_connected_components(spark, scratch, name):
    distances = shortest_path_lengths(GRAPHS[name])
    scc_by_node = {
        node: [other for other in distances[node] if node in distances[other]]
        for node in distances
    }
    result_df = components.strongly_connected_components(
        make_edges_df(spark, GRAPHS[name]), scratch
    )
    assert non_singleton_components(result_df) == row_multiset(
        [
            (node, min(scc), len(scc))
            for node, scc in scc_by_node.items()
            if len(scc) > 1
        ]
    )


def test_resolves_hierarchy_to_any_depth_within_scope(spark, scratch):
    links = [
        ("deep", str(depth), str(depth - 1) if depth else None) for depth in range(70)
    ]
    expected = [
        ("deep", str(depth), [str(ancestor) for ancestor in range(depth + 1)], "ROOTED")
        for depth in range(70)
    ]
    links += [("odd", "1", "0"), ("odd", "2", "1"), ("odd", "self", "self")]
    links += [("odd", "a", "b"), ("odd", "b", "a"), ("odd", "tail", "a")]
    expected += [("odd", "1", ["1"], "DANGLING"), ("odd", "2", ["1", "2"], "DANGLING")]
    expected += [("odd", node, None, "CYCLE") for node in ("self", "a", "b", "tail")]
    result_df = graph.resolve_hierarchy(
        make_df(spark, "scope string, node string, parent string", links),
        ["scope"],
        scratch,
    )
    assert row_multiset(result_df, "scope", "node", "path", "status") == row_multiset(
        expected
    )
