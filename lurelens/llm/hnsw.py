"""A hierarchical navigable small-world graph over one shard of vectors, as flat numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LINKS = 16
CANDIDATES = 48
BLOCK = 512
# Links back that a node keeps from the first nodes inserted; these span the data and lead into every cluster.
OLDEST = 8
# Nodes kept in view on the upper layers.
UPPER_BEAM = 24


@dataclass
class Graph:
    """Layers from the top down. ``nodes[l]`` are the vectors on layer l, ``links[l]`` their neighbours there (-1: none)."""

    nodes: list[np.ndarray]
    links: list[np.ndarray]


def fit_single(x: np.ndarray) -> tuple[np.ndarray, float]:
    """(centre, scale) that bring vectors near 0 and 1, where single precision tells them apart."""
    size = np.abs(x).max(initial=0) or 1.0
    centre = (x / size).mean(0) * size
    return centre, float(np.abs(x / size - centre / size).max(initial=0) * size) or 1.0


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def diverse(x: np.ndarray, near: np.ndarray, distance: np.ndarray, limit: int) -> np.ndarray:
    """Which of each row's candidates (nearest first) to link: those nearer to the node than to any chosen one."""
    vectors = x[near]
    square = (vectors * vectors).sum(2)
    apart = square[:, :, None] + square[:, None, :] - 2 * vectors @ vectors.transpose(0, 2, 1)
    chosen = np.zeros(near.shape, bool)
    for c in range(near.shape[1]):
        blocked = (chosen & (apart[:, c] < distance[:, c, None])).any(1)
        chosen[:, c] = ~blocked & np.isfinite(distance[:, c]) & (chosen.sum(1) < limit)
    return chosen


def layer_links(x: np.ndarray, limit: int) -> np.ndarray:
    """Neighbours of each vector: links to the nearest ones before it, as if inserted one by one, and links back."""
    n = len(x)
    sources, targets, lengths = [], [], []
    for start in range(0, n, BLOCK):
        rows = np.arange(start, min(n, start + BLOCK))
        d = squared_distances(x[rows], x[: rows[-1] + 1])
        d[np.arange(len(d))[:, None] <= np.arange(d.shape[1]) - start] = np.inf
        k = min(CANDIDATES, d.shape[1])
        near = np.argpartition(d, k - 1, axis=1)[:, :k]
        near = np.take_along_axis(near, np.argsort(np.take_along_axis(d, near, 1), axis=1), 1)
        d = np.take_along_axis(d, near, 1)
        row, column = np.nonzero(diverse(x, near, d, LINKS))
        sources.append(rows[row])
        targets.append(near[row, column])
        lengths.append(d[row, column])
    source, target, length = map(np.concatenate, (sources, targets, lengths))
    # A node keeps its own links first, then a few links back from the oldest nodes, then the shortest.
    oldest = np.lexsort((source, target))
    early = np.zeros(len(source), bool)
    early[oldest] = np.arange(len(source)) - np.searchsorted(target[oldest], target[oldest]) < OLDEST
    ends, others = np.r_[source, target], np.r_[target, source]
    order = np.lexsort((np.r_[length, length], np.r_[np.zeros(len(source), int), 2 - early], ends))
    ends, others = ends[order], others[order]
    place = np.arange(len(ends)) - np.searchsorted(ends, ends)
    links = np.full((n, limit), -1, np.int32)
    keep = place < limit
    links[ends[keep], place[keep]] = others[keep]
    return links


def build(x: np.ndarray, seed: int = 0) -> Graph:
    """Graph over the rows of ``x``; each layer holds about one in LINKS nodes of the one below."""
    level = (-np.log(1 - np.random.default_rng(seed).random(len(x))) / np.log(LINKS)).astype(int)
    nodes = [np.flatnonzero(level >= at).astype(np.int32) for at in range(level.max(), -1, -1)]
    return Graph(nodes, [layer_links(x[n], 2 * LINKS if len(n) == len(x) else LINKS) for n in nodes])


def search_layer(x: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> np.ndarray:
    """Up to ``width`` near rows of ``x`` for each query (-1: none), reached from its ``entry`` rows; all queries walk in step."""
    def distances(who: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        gap = x[nodes] - queries[who][:, None]
        return np.where(nodes >= 0, np.einsum("ijk,ijk->ij", gap, gap), np.inf)

    active = np.arange(len(queries))
    width = max(min(width, len(x)), entry.shape[1])
    more = ((0, 0), (0, width - entry.shape[1]))
    beam = np.pad(entry, more, constant_values=-1)
    reach, done = np.pad(distances(active, entry), more, constant_values=np.inf), beam < 0
    seen = np.zeros((len(queries), len(x) + 1), bool)  # the last column takes the missing ones
    seen[active[:, None], beam] = True
    while len(active):
        nearest = np.where(done[active], np.inf, reach[active]).argmin(1)
        done[active, nearest] = True
        near = links[beam[active, nearest]]
        near = np.where(seen[active[:, None], near], -1, near)
        row, column = np.nonzero(near >= 0)
        seen[active[row], near[row, column]] = True
        all_d = np.hstack([reach[active], distances(active, near)])
        order = np.argsort(all_d, axis=1, kind="stable")[:, :width]
        reach[active] = np.take_along_axis(all_d, order, 1)
        beam[active] = np.take_along_axis(np.hstack([beam[active], near]), order, 1)
        done[active] = np.take_along_axis(np.hstack([done[active], near < 0]), order, 1)
        active = active[~done[active].all(1)]
    return beam


def search(x: np.ndarray, graph: Graph, queries: np.ndarray, width: int) -> np.ndarray:
    """Up to ``width`` near rows of ``x`` for each query (-1: none), found from the top layer down."""
    found = np.full((len(queries), 1), graph.nodes[0][0], np.int64)
    for layer, (nodes, links) in enumerate(zip(graph.nodes, graph.links, strict=True), 1):
        entry = np.where(found >= 0, np.searchsorted(nodes, found), -1)
        found = search_layer(x[nodes], links, queries, entry, width if layer == len(graph.nodes) else UPPER_BEAM)
        found = np.where(found >= 0, nodes[found], -1)
    return found
