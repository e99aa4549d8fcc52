"""Exact k-NN search within a block of vectors, and balanced partitioning of a k-NN graph."""

import numpy as np

# Number of pairwise distances computed per batch.
CELLS_AT_ONCE = 1 << 20

SMOOTHING_PASSES = 40
SWAPPING_PASSES = 10


def nearest(
    queries: np.ndarray,
    query_ids: np.ndarray,
    vectors: np.ndarray,
    vector_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's ``k`` nearest vectors, excluding itself.

    Returns query indices, vector indices and distances, ordered by query, distance and vector id.
    A matrix product selects candidates, with a tolerance for rounding error, and their exact
    distances are then computed from element-wise differences.
    """
    squared_norms = np.einsum("vd,vd->v", vectors, vectors)
    batch_size = max(CELLS_AT_ONCE // len(vectors), 1)
    results = []
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        not_self = query_ids[start : start + batch_size, None] != vector_ids
        approx_scores = np.where(
            not_self, squared_norms - 2 * batch @ vectors.T, np.inf
        )
        kth = min(k, len(vectors)) - 1
        tolerance = 1e-12 * (squared_norms.max() + np.einsum("qd,qd->q", batch, batch))
        cutoff = np.partition(approx_scores, kth)[:, kth] + tolerance
        query_idx, vector_idx = np.nonzero(
            not_self & (approx_scores <= cutoff[:, None])
        )

        squared_distances = np.zeros(len(query_idx))
        for query_coords, vector_coords in zip(batch.T, vectors.T):
            squared_distances += (
                query_coords[query_idx] - vector_coords[vector_idx]
            ) ** 2
        distances = np.sqrt(squared_distances)
        order = np.lexsort((vector_ids[vector_idx], distances, query_idx))
        order = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        results.append((start + query_idx[order], vector_idx[order], distances[order]))
    return tuple(np.concatenate(column) for column in zip(*results))


def partition_graph(
    sources: np.ndarray, targets: np.ndarray, n_nodes: int, levels: int, seed: int
) -> np.ndarray:
    """Split a graph into ``2 ** levels`` balanced partitions, heuristically minimising the edge cut.

    Each level bisects all partitions at once. Repeatedly averaging random values over neighbours
    approximates a partition's smoothest direction, which is split at the median. The cut is then
    refined by swapping equal numbers of nodes that are better connected to the other side.
    """
    rng = np.random.default_rng(seed)
    src = np.concatenate([sources, targets])
    dst = np.concatenate([targets, sources])
    partition_ids = np.zeros(n_nodes, np.int64)
    for _ in range(levels):
        is_internal = partition_ids[src] == partition_ids[dst]
        src, dst = src[is_internal], dst[is_internal]
        degree = np.bincount(src, minlength=n_nodes)
        sizes = np.bincount(partition_ids)[partition_ids]

        values = rng.normal(size=n_nodes)
        for _ in range(SMOOTHING_PASSES):
            values = (values + np.bincount(src, values[dst], n_nodes)) / (1 + degree)
            values -= np.bincount(partition_ids, values)[partition_ids] / sizes
            values /= (
                np.sqrt(np.bincount(partition_ids, values**2))[partition_ids] + 1e-300
            )
        side = _bisect_partitions(partition_ids, values)

        for _ in range(SWAPPING_PASSES):
            # Only a random half of the nodes may move per pass, to stop neighbours oscillating.
            affinity = np.bincount(src, side[dst], n_nodes) + side / 2
            side = _bisect_partitions(
                partition_ids,
                np.where(rng.random(n_nodes) < 0.5, affinity, side * np.inf),
            )
        partition_ids = 2 * partition_ids + (side > 0)
    return partition_ids


def _bisect_partitions(partition_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Split each partition at its median value: +1 for the upper half and -1 for the lower."""
    order = np.lexsort((values, partition_ids))
    sorted_ids = partition_ids[order]
    rank = np.arange(len(partition_ids)) - np.searchsorted(sorted_ids, sorted_ids)
    side = np.empty(len(partition_ids))
    side[order] = np.where(2 * rank >= np.bincount(partition_ids)[sorted_ids], 1, -1)
    return side
