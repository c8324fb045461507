"""A navigable graph over vectors, for approximate nearest neighbours.

Each vector keeps edges to a few neighbours. A new vector's neighbours are
proposed by a greedy search of the graph so far; of these, the nearest is kept,
and every other that is much nearer to a kept one than to the new vector is
pruned. The edges left point in diverse directions, so a search that always
moves on from the most promising vectors soon gets near any query.

All functions work on many vectors at once.
"""

from __future__ import annotations

import numpy as np

DEGREE = 32
BEAM = 64

# An edge is pruned if a kept neighbour is nearer to its end by this factor (of squared distances).
RELAXED = 1.4

_BLOCK = 256


def usual_exponent(vectors: np.ndarray) -> int:
    """The power of two nearest above the largest component of a usual vector."""
    return int(np.frexp(np.median(np.abs(vectors).max(axis=1)))[1])


def scaled(vectors: np.ndarray, exponent: int) -> np.ndarray:
    """Vectors divided by a power of two, so that squares of usual ones neither overflow nor vanish."""
    with np.errstate(over="ignore"):
        return np.clip(np.ldexp(vectors.astype(np.float64), -exponent), -1e300, 1e300)


def squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances of each row of ``points`` to its own row of ``vectors`` (rows x candidates x size).

    They are finite always, since a search goes on from vectors at finite distances only.
    """
    apart = vectors - points[:, None, :]
    return np.minimum(np.einsum("ijk,ijk->ij", apart, apart), np.finfo(apart.dtype).max)


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, seed: int = 0) -> np.ndarray:
    """Edges of every vector: ``degree`` row numbers, filled up with the number of rows.

    Vectors enter in random order, in blocks that grow with the graph.
    """
    count = len(vectors)
    padded = np.vstack([vectors, np.full((1, vectors.shape[1]), 1e15, vectors.dtype)])
    edges = np.full((count + 1, degree), count, np.int64)
    order = np.random.default_rng(seed).permutation(count)
    done = min(count, degree)
    start = order[:done]
    everyone = np.broadcast_to(start, (done, done)).copy()
    everyone[np.arange(done), np.arange(done)] = count
    edges[start, :done] = everyone
    while done < count:
        block = order[done : done + min(_BLOCK, max(done // 2, 1))]
        near, _ = search_graph(padded, edges, order[0], vectors[block], beam)
        # Members of one block do not see each other in the graph, but may be neighbours.
        near = np.hstack([near, np.broadcast_to(block, (len(block), len(block)))]) if len(block) <= beam else near
        edges[block] = _prune(padded, block, near, degree)
        _link_back(padded, edges, block)
        done += len(block)
    return edges[:count]


def search_graph(
    padded: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray, beam: int = BEAM
) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest vectors that a greedy search finds for each query, nearest first.

    ``padded`` has one far vector after the last; missing results have its number.
    """
    none = len(padded) - 1
    found = np.full((len(queries), beam), none)
    apart = np.full((len(queries), beam), np.inf, padded.dtype)
    opened = np.zeros((len(queries), beam), bool)
    known = np.zeros((len(queries), none + 1), bool)
    known[:, [entry, none]] = True
    found[:, 0] = entry
    apart[:, 0] = squared_distances(padded[found[:, :1]], queries)[:, 0]
    while True:
        waiting = np.where(opened, np.inf, apart)
        best = waiting.argmin(axis=1)
        rows = np.flatnonzero(np.isfinite(waiting[np.arange(len(queries)), best]))
        if not len(rows):
            return found, apart
        best = best[rows]
        opened[rows, best] = True
        fresh = edges[found[rows, best]]
        distances = squared_distances(padded[fresh], queries[rows])
        distances[known[rows[:, None], fresh]] = np.inf
        known[rows[:, None], fresh] = True
        merged = np.hstack([apart[rows], distances])
        order = np.argsort(merged, axis=1, kind="stable")[:, :beam]
        apart[rows] = np.take_along_axis(merged, order, 1)
        found[rows] = np.take_along_axis(np.hstack([found[rows], fresh]), order, 1)
        opened[rows] = np.take_along_axis(np.hstack([opened[rows], np.zeros_like(fresh, bool)]), order, 1)


def _prune(padded: np.ndarray, points: np.ndarray, near: np.ndarray, degree: int) -> np.ndarray:
    """Choose up to ``degree`` diverse neighbours of each point among its candidates."""
    none = len(padded) - 1
    distances = squared_distances(padded[near], padded[points])
    distances[(near == none) | (near == points[:, None])] = np.inf
    order = np.argsort(distances, axis=1, kind="stable")
    near, distances = np.take_along_axis(near, order, 1), np.take_along_axis(distances, order, 1)
    chosen = np.full((len(points), degree), none)
    rows = np.arange(len(points))
    vectors = padded[near]
    for slot in range(degree):
        best = distances.argmin(axis=1)
        alive = np.isfinite(distances[rows, best])
        if not alive.any():
            break
        chosen[alive, slot] = near[alive, best[alive]]
        between = squared_distances(vectors, vectors[rows, best])
        distances[(between <= distances / RELAXED) & alive[:, None]] = np.inf
        distances[rows, best] = np.inf
    return chosen


def _link_back(padded: np.ndarray, edges: np.ndarray, block: np.ndarray) -> None:
    """Let the new vectors' neighbours link back to them, pruning those with too many edges."""
    none, degree = len(padded) - 1, edges.shape[1]
    ends, starts = edges[block].ravel(), np.repeat(block, degree)
    starts, ends = starts[ends != none], ends[ends != none]
    order = np.argsort(ends, kind="stable")
    starts, ends = starts[order], ends[order]
    owners, first, counts = np.unique(ends, return_index=True, return_counts=True)
    wide = np.full((len(owners), degree + counts.max(initial=0)), none)
    wide[:, :degree] = edges[owners]
    wide[np.repeat(np.arange(len(owners)), counts), degree + np.arange(len(ends)) - np.repeat(first, counts)] = starts
    wide.sort(axis=1)
    wide[:, 1:][wide[:, 1:] == wide[:, :-1]] = none
    wide.sort(axis=1)
    full = (wide != none).sum(axis=1) > degree
    edges[owners[~full]] = wide[~full, :degree]
    crowded = np.flatnonzero(full)
    for at in range(0, len(crowded), _BLOCK):
        rows = crowded[at : at + _BLOCK]
        edges[owners[rows]] = _prune(padded, owners[rows], wide[rows], degree)
