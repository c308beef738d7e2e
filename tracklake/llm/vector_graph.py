"""A flat nearest-neighbour graph over the unit vectors of one shard, built and searched in batches.

Construction, pruning and search follow Subramanya et al., "DiskANN" (2019). A graph is a matrix
with one row of neighbour indices per point, padded with ``NO_NODE``.
"""

import numpy as np

from tracklake.llm.arrays import positions_in_runs

NO_NODE = -1
NUM_MEDOIDS = 8
BATCH_SIZE = 128
PAIR_BATCH_SIZE = 8192


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length, avoiding overflow on extreme components."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cluster_centres(
    points: np.ndarray, n_clusters: int, n_iterations: int
) -> np.ndarray:
    """Compute spherical k-means centroids, initialized from the first ``n_clusters`` points."""
    centroids = points[:n_clusters]
    for _ in range(n_iterations):
        sums = centroids * 1e-3
        for start in range(0, len(points), 8 * BATCH_SIZE):
            batch = points[start : start + 8 * BATCH_SIZE]
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        centroids = l2_normalize(sums)
    return centroids


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Return the search entry points: the index of the point nearest each cluster centroid."""
    return np.unique(
        (cluster_centres(points, NUM_MEDOIDS, 2) @ points.T).argmax(axis=1)
    )


def build_graph(
    points: np.ndarray, max_degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build the graph in growing batches: search, prune the candidates, and add reverse edges."""
    graph = np.full((len(points), max_degree), NO_NODE)
    entry_points = find_medoids(points)
    start = 0
    while start < len(points):
        batch = np.arange(
            start, min(len(points), start + min(max(start, NUM_MEDOIDS), BATCH_SIZE))
        )
        nearest = greedy_search(points, graph, points[batch], entry_points, beam_width)
        graph[batch] = robust_prune(
            points, batch, np.hstack([nearest, graph[batch]]), max_degree, alpha
        )
        targets, sources = _reverse_edges(points, batch, graph[batch])
        candidates = np.hstack([graph[targets], sources])
        graph[targets] = robust_prune(points, targets, candidates, max_degree, alpha)
        start += len(batch)
    return graph


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    max_degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``max_degree`` neighbours for each node, nearest first.

    A candidate is pruned if it is ``alpha`` times closer to a selected neighbour than to the node.
    """
    candidates = np.sort(candidates, axis=1)
    eligible = (np.diff(candidates, axis=1, prepend=NO_NODE) > 0) & (
        candidates != nodes[:, None]
    )
    scores = np.where(
        eligible, _cosine_similarities(points, candidates, points[nodes]), -np.inf
    )
    rows = np.arange(len(nodes))
    order = np.argsort(-scores, axis=1, kind="stable")
    candidates, eligible, scores = (
        m[rows[:, None], order] for m in (candidates, eligible, scores)
    )
    vectors = points[candidates]
    not_occluded = (
        vectors @ vectors.transpose(0, 2, 1) < (1 - (1 - scores) / alpha**2)[:, None, :]
    )
    neighbours = np.full((len(nodes), max_degree), NO_NODE)
    for slot in range(max_degree):
        nearest = eligible.argmax(axis=1)
        neighbours[:, slot] = np.where(
            eligible[rows, nearest], candidates[rows, nearest], NO_NODE
        )
        eligible &= not_occluded[rows, nearest]
        eligible[rows, nearest] = False
    return neighbours


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the ``beam_width`` nearest points found for each query by best-first beam search."""
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, NO_NODE] = True
    result = np.full((len(queries), beam_width), NO_NODE)
    active = np.arange(len(queries))
    beam, is_open = result.copy(), np.zeros(result.shape, bool)
    scores = np.full(result.shape, -np.inf, points.dtype)
    candidates = np.broadcast_to(entry_points, (len(queries), entry_points.shape[-1]))
    while len(active):
        is_new = ~visited[active[:, None], candidates]
        visited[active[:, None], candidates] = True
        new_scores = np.where(
            is_new, _cosine_similarities(points, candidates, queries[active]), -np.inf
        )
        merged = [
            np.hstack(pair)
            for pair in ((scores, new_scores), (beam, candidates), (is_open, is_new))
        ]
        order = np.argsort(-merged[0], axis=1, kind="stable")[:, :beam_width]
        order += np.arange(len(active))[:, None] * merged[0].shape[1]
        scores, beam, is_open = (matrix.take(order) for matrix in merged)
        result[active] = beam
        has_open = is_open.any(axis=1)
        active, scores, beam, is_open = (
            m[has_open] for m in (active, scores, beam, is_open)
        )
        to_expand = np.arange(len(active)), is_open.argmax(axis=1)
        is_open[to_expand] = False
        candidates = graph[beam[to_expand]]
    return result


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray | None,
    beam_width: int,
    threshold: float,
) -> np.ndarray:
    """Return a query-by-point mask of the matches found with cosine similarity >= ``threshold``.

    A greedy search from the medoids seeds the frontier. Every point in range is then expanded
    along both incoming and outgoing edges, so the number of results is unbounded. If ``queries``
    is None, the points are used as queries and each is also seeded with itself.
    """
    adjacency = np.zeros((len(points), len(points) + 1), np.float32)
    adjacency[np.arange(len(points))[:, None], graph] = 1
    adjacency = adjacency[:, :NO_NODE] + adjacency[:, :NO_NODE].T
    entry_points = find_medoids(points)
    is_self_search = queries is None
    queries = points if is_self_search else queries
    matches = np.zeros((len(queries), len(points)), bool)
    for start in range(0, len(queries), BATCH_SIZE):
        batch = queries[start : start + BATCH_SIZE]
        seeds = np.eye(len(batch), len(points) + 1, start, bool) & is_self_search
        seeds[
            np.arange(len(batch))[:, None],
            greedy_search(points, graph, batch, entry_points, beam_width),
        ] = 1
        frontier = seeds[:, :NO_NODE]
        visited = seeds[:, :NO_NODE].copy()
        while frontier.any():
            query_idx, point_idx = np.nonzero(frontier)
            frontier[query_idx, point_idx] = (
                pair_inner_products(batch, query_idx, points, point_idx) >= threshold
            )
            matches[start : start + BATCH_SIZE] |= frontier
            to_expand = frontier.any(axis=0)
            frontier = (
                frontier[:, to_expand].astype(np.float32) @ adjacency[to_expand] > 0
            ) & ~visited
            visited |= frontier
    return matches


def pair_inner_products(
    left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute row-wise inner products of ``left[i]`` and ``right[j]``, batched to bound memory."""
    products = np.empty(len(i), left.dtype)
    for start in range(0, len(i), PAIR_BATCH_SIZE):
        batch = slice(start, start + PAIR_BATCH_SIZE)
        products[batch] = np.einsum("ij,ij->i", left[i[batch]], right[j[batch]])
    return products


def _cosine_similarities(
    points: np.ndarray, candidates: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    return (points[candidates] @ vectors[:, :, None])[:, :, 0]


def _reverse_edges(
    points: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct edge targets and, for each, the nearest source nodes linking to it."""
    row, slot = np.nonzero(neighbours != NO_NODE)
    source, target = nodes[row], neighbours[row, slot]
    order = np.lexsort((-pair_inner_products(points, source, points, target), target))
    targets, row = np.unique(target[order], return_inverse=True)
    slot = positions_in_runs(row)
    sources = np.full((len(targets), slot.max(initial=0) + 1), NO_NODE)
    sources[row, slot] = source[order]
    return targets, sources[:, : neighbours.shape[1]]
