"""Per-shard proximity graph over unit vectors, with robust pruning and range search (Subramanya et al., 2019).

Adjacency lists are stored as a matrix with one row per point, using the number of points as the padding value.
"""

from __future__ import annotations

import numpy as np

_NUM_MEDOIDS = 8
_QUERIES_PER_BATCH = 256
# float32 cannot reliably order smaller distances, so clamp them to keep rounding errors from pruning edges.
_MIN_DISTANCE = 1e-3


def to_adjacency_lists(edges: np.ndarray) -> np.ndarray:
    """Convert a boolean adjacency matrix to padded adjacency lists."""
    rows, columns = np.nonzero(edges)
    offsets = np.arange(len(rows)) - np.searchsorted(rows, rows)
    adjacency = np.full((len(edges), offsets.max(initial=0) + 1), len(edges))
    adjacency[rows, offsets] = columns
    return adjacency


def _find_k_nearest(distances: np.ndarray, k: int) -> np.ndarray:
    k = min(k, len(distances))
    return np.argpartition(distances, k - 1, axis=1)[:, :k]


def robust_prune(
    distances: np.ndarray, candidates: np.ndarray, max_degree: int, alpha: float
) -> np.ndarray:
    """Select each point's neighbours from its row of candidates and return a boolean adjacency matrix.

    Each step selects the nearest candidate and prunes those that are `alpha` times closer to it than to the point.
    A first pass with a factor of 1 ensures edges in all directions, then a relaxed pass fills up to `max_degree`.
    """
    points = np.arange(len(candidates))
    candidates = np.take_along_axis(
        candidates, np.argsort(distances[points[:, None], candidates], axis=1), axis=1
    )
    candidate_dists = distances[points[:, None], candidates]
    edges = np.zeros(distances.shape, bool)
    degrees = np.zeros(len(points), int)
    occlusion = np.where(candidates == points[:, None], np.inf, 0).astype(np.float32)
    for factor in (1, alpha):
        active = points
        while len(
            active := active[
                (degrees[active] < max_degree)
                & (occlusion[active] <= factor).any(axis=1)
            ]
        ):
            pool = candidates[active]
            selected = pool[
                np.arange(len(active)), (occlusion[active] <= factor).argmax(axis=1)
            ][:, None]
            edges[active[:, None], selected] = True
            degrees[active] += 1
            ratios = np.where(
                pool == selected,
                np.inf,
                candidate_dists[active] / distances[selected, pool],
            )
            occlusion[active] = np.maximum(occlusion[active], ratios)
    return edges


def build_graph(points: np.ndarray, max_degree: int, alpha: float) -> np.ndarray:
    """Build the graph by pruning nearest and random candidates, adding reverse edges, and pruning again."""
    size = len(points)
    distances = np.sqrt(np.maximum(2 - 2 * (points @ points.T), _MIN_DISTANCE**2))
    random_ids = np.random.default_rng(size).integers(size, size=(size, max_degree))
    edges = robust_prune(
        distances,
        np.hstack([_find_k_nearest(distances, 2 * max_degree), random_ids]),
        max_degree,
        alpha,
    )
    edges |= edges.T
    candidates = _find_k_nearest(
        np.where(edges, distances, distances + 2), 2 * max_degree
    )
    point_ids = np.arange(size)[:, None]
    return robust_prune(
        distances,
        np.where(edges[point_ids, candidates], candidates, point_ids),
        max_degree,
        alpha,
    )


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Return the medoid indices of the whole shard and of a few well-separated regions."""
    seeds = [(points @ points.sum(axis=0)).argmax()]
    while len(seeds) < min(_NUM_MEDOIDS, len(points)):
        seeds.append((points @ points[seeds].T).max(axis=1).argmin())
    regions = (points @ points[seeds].T).argmax(axis=1) == np.arange(len(seeds))[
        :, None
    ]
    centrality = np.where(regions, (regions @ points) @ points.T, -np.inf)
    return np.union1d(seeds[:1], centrality.argmax(axis=1))


def greedy_search(
    points: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a batched best-first search from `entry_points` and return each query's top `beam` points and cosines."""
    padding = len(points)
    active = np.arange(len(queries))
    visited = np.zeros((len(queries), padding + 1), bool)
    visited[:, padding] = True
    expanded = visited.copy()
    best = np.full((len(queries), beam), padding)
    cosines = np.full((len(queries), beam), -np.inf, np.float32)
    candidates = entry_points
    while len(active):
        rows, columns = np.nonzero(~visited[active[:, None], candidates])
        visited[active[:, None], candidates] = True
        scores = np.full(candidates.shape, -np.inf, np.float32)
        scores[rows, columns] = np.einsum(
            "ij,ij->i", queries[active[rows]], points[candidates[rows, columns]]
        )
        pool = np.hstack([best[active], candidates])
        scores = np.hstack([cosines[active], scores])
        order = np.argsort(-scores, axis=1, kind="stable")[:, :beam]
        best[active], cosines[active] = np.take_along_axis(
            pool, order, 1
        ), np.take_along_axis(scores, order, 1)

        unexpanded = ~expanded[active[:, None], best[active]]
        active = active[unexpanded.any(axis=1)]
        unexpanded = unexpanded[unexpanded.any(axis=1)]
        nearest = best[active, unexpanded.argmax(axis=1)]
        expanded[active, nearest] = True
        candidates = adjacency[nearest]
    return best, cosines


def range_search(
    points: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
    min_cosine: float,
) -> np.ndarray:
    """Return a boolean queries-by-points matrix marking the points found with similarity of at least `min_cosine`.

    Greedy search finds the initial matches. An unbounded breadth-first search then expands through every point in
    range, so a query retrieves an entire dense cluster regardless of the beam width.
    """
    adjacency = to_adjacency_lists(edges)
    found = np.zeros((len(queries), len(points)), bool)
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        best, cosines = greedy_search(
            points, adjacency, queries[batch], entry_points[batch], beam
        )
        rows, columns = np.nonzero(cosines >= min_cosine)
        found[start + rows, best[rows, columns]] = True

    # If the beam has spare capacity, greedy search has already expanded every in-range point it visited.
    active = np.flatnonzero(found.sum(axis=1) >= beam // 2)
    frontier = found[active]
    undirected_edges = (edges | edges.T).astype(np.float32)
    while len(active):
        reached = (frontier.astype(np.float32) @ undirected_edges > 0) & ~found[active]
        columns = np.flatnonzero(reached.any(axis=0))
        reached[:, columns] &= queries[active] @ points[columns].T >= min_cosine
        found[active] |= reached
        active = active[reached.any(axis=1)]
        frontier = reached[reached.any(axis=1)]
    return found
