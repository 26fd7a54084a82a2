"""Navigable small-world graphs over unit vectors, built and searched for many vectors at a time.

One graph grows by insertion.  Copies of it taken while it was small are the
upper layers: a search descends through them and enters the full graph near
its target.
"""

from __future__ import annotations

import numpy as np

DEGREE = 16
BUILD_WIDTH = 40
BATCH = 512


def beam(vectors: np.ndarray, graph: np.ndarray, q: np.ndarray, entry: np.ndarray, width: int) -> tuple:
    """(ids, similarities) of the best ``width`` nodes met from each query's entry, best first; unused: -1, -2."""
    ids = np.full((len(q), width), -1, dtype=np.int64)
    near = np.full((len(q), width), -2, dtype=np.float32)
    done = np.ones((len(q), width), dtype=bool)
    seen = np.zeros((len(q), len(vectors)), dtype=bool)
    every = np.arange(len(q))
    ids[:, 0], near[:, 0], done[:, 0] = entry, np.einsum("qd,qd->q", vectors[entry], q), False
    seen[every, entry] = True
    active = every
    while len(active):
        open_ = np.where(done[active], np.float32(-2), near[active])
        best = open_.argmax(1)
        left = open_[np.arange(len(active)), best] > -2
        active, best = active[left], best[left]
        if not len(active):
            break
        done[active, best] = True
        new = graph[ids[active, best]]
        fresh = (new >= 0) & ~seen[active[:, None], new]
        seen[np.repeat(active, fresh.sum(1)), new[fresh]] = True
        s = np.where(fresh, np.einsum("qmd,qd->qm", vectors[new], q[active]), np.float32(-2))
        s = np.concatenate([near[active], s], axis=1)
        order = np.argsort(-s, axis=1)[:, :width]
        near[active] = np.take_along_axis(s, order, 1)
        ids[active] = np.take_along_axis(np.concatenate([ids[active], new], axis=1), order, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], ~fresh], axis=1), order, 1)
    return ids, near


def diverse(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Up to DEGREE of each row's candidates: first those closer to the row's node than to one another, then the nearest."""
    order = np.argsort(-near, axis=1, kind="stable")
    ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
    some = vectors[ids]
    between = some @ some.transpose(0, 2, 1)
    closest = np.full(near.shape, -2, dtype=np.float32)
    chosen = np.zeros(near.shape, dtype=bool)
    for c in range(ids.shape[1]):
        take = (near[:, c] > -2) & (closest[:, c] < near[:, c]) & (chosen.sum(1) < DEGREE)
        chosen[:, c] = take
        closest[take] = np.maximum(closest[take], between[take, :, c])
    order = np.argsort(np.where(near > -2, ~chosen, 2), axis=1, kind="stable")[:, :DEGREE]
    out = np.full((len(ids), DEGREE), -1, dtype=np.int64)
    out[:, :order.shape[1]] = np.where(np.take_along_axis(near, order, 1) > -2, np.take_along_axis(ids, order, 1), -1)
    return out


class SmallWorld:
    """``graphs``: adjacency of the layers, smallest first; the last holds every vector."""

    def __init__(self, vectors: np.ndarray, graphs: list[np.ndarray]):
        self.vectors, self.graphs = vectors, graphs

    def search(self, q: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        entry = np.zeros(len(q), dtype=np.int64)
        for graph in self.graphs[:-1]:
            entry = beam(self.vectors[:len(graph)], graph, q, entry, 4)[0][:, 0]
        return beam(self.vectors[:len(self.graphs[-1])], self.graphs[-1], q, entry, width)


def build(vectors: np.ndarray) -> SmallWorld:
    """Insert all vectors in the given order, which should be random."""
    n, layers = len(vectors), []
    graph = np.full((n, DEGREE), -1, dtype=np.int32)
    sizes = {n >> (4 * k) for k in range(1, 8)}
    low = 1
    while low < n:
        high = min(n, low + min(BATCH, low), *[s for s in sizes if s > low])
        if low in sizes and low >= 32:
            layers.append(graph[:low].copy())
        q = vectors[low:high]
        ids, near = SmallWorld(vectors, [*layers, graph[:low]]).search(q, min(BUILD_WIDTH, low))
        # Vectors of one batch meet each other by direct comparison.
        own = q @ q.T
        np.fill_diagonal(own, -2)
        top = np.argsort(-own, axis=1)[:, :DEGREE]
        ids = np.concatenate([ids, top + low], axis=1)
        near = np.concatenate([near, np.take_along_axis(own, top, 1)], axis=1)
        graph[low:high] = diverse(vectors, np.maximum(ids, 0), near)
        _link_back(vectors, graph, low, high)
        low = high
    return SmallWorld(vectors, [*layers, graph])


def _link_back(vectors: np.ndarray, graph: np.ndarray, low: int, high: int) -> None:
    """Offer the new nodes to their neighbours, DEGREE at a time."""
    source = np.repeat(np.arange(low, high), DEGREE)
    target = graph[low:high].ravel()
    source, target = source[target >= 0], target[target >= 0]
    while len(target):
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, n = np.unique(target, return_index=True, return_counts=True)
        turn = np.arange(len(target)) - np.repeat(first, n)
        now = turn < DEGREE
        offered = np.full((len(nodes), DEGREE), -1, dtype=np.int64)
        offered[np.repeat(np.arange(len(nodes)), n)[now], turn[now]] = source[now]
        offered[(offered[:, :, None] == graph[nodes][:, None, :]).any(2)] = -1
        ids = np.concatenate([graph[nodes], offered], axis=1)
        near = np.einsum("nmd,nd->nm", vectors[ids], vectors[nodes])
        graph[nodes] = diverse(vectors, np.maximum(ids, 0), np.where(ids >= 0, near, np.float32(-2)))
        source, target = source[~now], target[~now]
