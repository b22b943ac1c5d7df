"""Construction and search of a flat, robust-pruned graph index over one shard's unit vectors.

Implements Vamana, from Subramanya et al., "DiskANN: Fast Accurate Billion-point Nearest Neighbor
Search on a Single Node" (2019), vectorised across all nodes and queries. A graph is stored as a
matrix with one adjacency list per row, padded with ``NO_NODE``.
"""

from __future__ import annotations

import numpy as np

from costloom.llm.words import expand_runs

NO_NODE = -1
N_MEDOIDS = 8

# The first pass keeps only short edges; the second also keeps long-range edges to speed up search.
PRUNING_ALPHAS = (1.0, 1.2)


def k_means(vectors: np.ndarray, k: int, iterations: int = 6) -> np.ndarray:
    """Return unit centroids, initialised from the first ``k`` vectors. Input should be shuffled."""
    centroids = vectors[:k].copy()
    for _ in range(iterations):
        labels = (vectors @ centroids.T).argmax(axis=1)
        sums = (labels == np.arange(len(centroids))[:, None]).astype(
            vectors.dtype
        ) @ vectors
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 1e-6)
    return centroids


def find_medoids(vectors: np.ndarray) -> np.ndarray:
    """Return a shard's entry points. Using several keeps searches from stalling in one cluster."""
    return np.unique((k_means(vectors, N_MEDOIDS) @ vectors.T).argmax(axis=1))


def build_adjacency(
    sources: np.ndarray, targets: np.ndarray, n_nodes: int, max_degree: int
) -> np.ndarray:
    """Build a graph from an edge list, keeping the first ``max_degree`` edges from each node."""
    order = np.argsort(sources, kind="stable")
    nodes, cols = expand_runs(np.bincount(sources, minlength=n_nodes))
    graph = np.full((n_nodes, max_degree), NO_NODE)
    in_bounds = cols < max_degree
    graph[nodes[in_bounds], cols[in_bounds]] = targets[order][in_bounds]
    return graph


def build_graph(vectors: np.ndarray, max_degree: int, beam_width: int) -> np.ndarray:
    """Build a Vamana graph by replacing random edges with each node's pruned search results."""
    graph = np.random.default_rng(0).integers(
        len(vectors), size=(len(vectors), max_degree)
    )
    entry_points = np.tile(find_medoids(vectors), (len(vectors), 1))
    for alpha in PRUNING_ALPHAS:
        candidates, _ = greedy_search(vectors, graph, vectors, entry_points, beam_width)
        graph = robust_prune(vectors, np.hstack([candidates, graph]), alpha, max_degree)
        sources, cols = np.nonzero(graph != NO_NODE)
        reverse_graph = build_adjacency(
            graph[sources, cols], sources, len(vectors), 2 * max_degree
        )
        graph = robust_prune(
            vectors, np.hstack([graph, reverse_graph]), alpha, max_degree
        )
    return graph


def robust_prune(
    vectors: np.ndarray, candidates: np.ndarray, alpha: float, max_degree: int
) -> np.ndarray:
    """Select up to ``max_degree`` neighbours for each node using RobustPrune.

    Each step keeps the nearest remaining candidate and drops those that are at least ``alpha``
    times closer to it than to the node.
    """
    nodes = np.arange(len(vectors))
    is_eligible = (candidates != NO_NODE) & (candidates != nodes[:, None])
    # For unit vectors, cosine distance is half the squared Euclidean distance.
    distances = 1 - _masked_cosines(vectors, vectors, candidates, is_eligible)
    graph = np.full((len(vectors), max_degree), NO_NODE)
    for col in range(max_degree):
        nearest = candidates[
            nodes, np.where(is_eligible, distances, np.inf).argmin(axis=1)
        ]
        graph[:, col] = np.where(is_eligible.any(axis=1), nearest, NO_NODE)
        is_eligible &= candidates != nearest[:, None]
        is_eligible &= (
            alpha**2
            * (1 - _masked_cosines(vectors[nearest], vectors, candidates, is_eligible))
            > distances
        )
    return graph


def greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``beam_width`` nodes and their cosines, using best-first search."""
    rows = np.arange(len(queries))[:, None]
    is_seen = np.zeros((len(queries), len(vectors) + 1), bool)
    is_seen[:, NO_NODE] = True
    beam = entry_points[:, :0]
    cosines = np.zeros((len(queries), 0), np.float32)
    is_unexpanded = np.zeros((len(queries), 0), bool)
    candidates = entry_points
    while True:
        is_new = ~is_seen[rows, candidates]
        is_seen[rows, candidates] = True
        cosines = np.hstack(
            [cosines, _masked_cosines(queries, vectors, candidates, is_new)]
        )
        order = np.argsort(-cosines, axis=1)[:, :beam_width]
        beam = np.hstack([beam, np.where(is_new, candidates, NO_NODE)])[rows, order]
        cosines = cosines[rows, order]
        is_unexpanded = np.hstack([is_unexpanded, is_new])[rows, order]
        if not is_unexpanded.any():
            return beam, cosines
        cols = is_unexpanded.argmax(axis=1)[:, None]
        candidates = np.where(
            is_unexpanded[rows, cols], graph[beam[rows, cols][:, 0]], NO_NODE
        )
        is_unexpanded[rows, cols] = False


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
    min_cosine: float,
) -> np.ndarray:
    """Return a query-by-node mask of the nodes found with a similarity of at least ``min_cosine``.

    Greedy search finds the initial matches. Breadth-first search then follows the incoming and
    outgoing edges of every match, so the result can be much larger than the beam width.
    """
    beam, cosines = greedy_search(vectors, graph, queries, entry_points, beam_width)
    is_match = np.zeros((len(queries), len(vectors)), bool)
    rows, cols = np.nonzero(cosines >= min_cosine)
    is_match[rows, beam[rows, cols]] = True

    adjacency = np.zeros((len(vectors), len(vectors)), np.float32)
    sources, cols = np.nonzero(graph != NO_NODE)
    adjacency[sources, graph[sources, cols]] = adjacency[
        graph[sources, cols], sources
    ] = 1
    frontier = is_match.copy()
    is_seen = is_match.copy()
    while len(active := np.flatnonzero(frontier.any(axis=1))):
        is_candidate = (frontier[active].astype(np.float32) @ adjacency > 0) & ~is_seen[
            active
        ]
        nodes = np.broadcast_to(np.arange(len(vectors)), is_candidate.shape)
        frontier[active] = (
            _masked_cosines(queries[active], vectors, nodes, is_candidate) >= min_cosine
        )
        is_seen[active] |= is_candidate
        is_match |= frontier
    return is_match


def _masked_cosines(
    queries: np.ndarray, vectors: np.ndarray, nodes: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return each query's cosine similarity to its row of nodes, or -inf outside ``mask``."""
    rows, cols = np.nonzero(mask)
    cosines = np.full(nodes.shape, -np.inf, np.float32)
    cosines[rows, cols] = paired_cosines(queries, rows, vectors, nodes[rows, cols])
    return cosines


def paired_cosines(
    queries: np.ndarray, rows: np.ndarray, vectors: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of (query, node) pairs in batches that fit in the CPU cache."""
    cosines = np.empty(len(rows), vectors.dtype)
    batch_size = max((1 << 17) // vectors.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        cosines[batch] = np.einsum(
            "ij,ij->i", queries[rows[batch]], vectors[nodes[batch]]
        )
    return cosines
