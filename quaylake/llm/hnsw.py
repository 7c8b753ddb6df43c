"""A hierarchical navigable small-world graph as flat neighbour arrays.

Nodes are numbered by falling level, so layer l consists of the first
`sizes[l]` nodes and its links are one array of that many rows. Searches and
insertions run for many vectors in lockstep, each with a beam of its own."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Links of a node in upper layers (twice as many in the lowest), and beam widths.
LINKS, BUILD_BEAM, SEARCH_BEAM = 16, 64, 160
# Most vectors inserted or searched in lockstep.
BATCH = 512
# Pairs measured, and nodes linked, at once: few enough for their vectors to stay in a processor's cache.
PAIRS, LINKED = 512, 64
# Of queries and vectors, paired by their leading dimensions: how far each pair is apart.
Measure = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass
class Graph:
    order: np.ndarray  # node -> position in the vectors given
    vectors: np.ndarray  # by node
    layers: list[np.ndarray]  # layer -> (nodes, links); -1 where there is none


def _distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Squared distances. They are summed up from differences, so short vectors
    stay apart however long others are."""
    apart = vectors - queries
    return np.einsum("...d,...d->...", apart, apart)


def by_product(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """A measure for searches by largest inner product: the product, negated."""
    return -np.einsum("...d,...d->...", vectors, queries)


def _measured(measure: Measure, queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """How far each row of `nodes` is from its query, whose number is in `own`; infinity for gaps (-1)."""
    dist = np.full(nodes.shape, np.inf)
    row, place = np.nonzero(nodes >= 0)
    met, own = nodes[row, place], own[row]
    dist[row, place] = np.concatenate([measure(queries[own[i:i + PAIRS]], vectors[met[i:i + PAIRS]])
                                       for i in range(0, len(met) or 1, PAIRS)])
    return dist


def beam_search(queries: np.ndarray, vectors: np.ndarray, links: np.ndarray, start: np.ndarray,
                width: int, measure: Measure = _distances) -> tuple[np.ndarray, np.ndarray]:
    """The `width` nearest nodes of a layer that a walk from `start` (queries,
    nodes) finds for each query, nearest by `measure` first; -1 and infinity fill gaps.

    A node is measured when a query first meets it, and a beam only changes
    when one of the nodes just met is nearer than its farthest."""
    q = len(queries)
    rows = np.arange(q)[:, None]
    seen = np.zeros((q, len(links) + 1), bool)  # the last column stands for -1
    seen[:, -1] = True
    nodes = np.full((q, width), -1)
    nodes[:, :start.shape[1]] = start[:, :width]
    dist = _measured(measure, queries, vectors, np.arange(q), nodes)
    seen[rows, nodes] = True
    ahead = dist.copy()  # infinity for nodes whose links were followed
    active = np.arange(q)
    while len(active):
        best = ahead[active].argmin(1)
        more = np.isfinite(ahead[active, best])
        active, best = active[more], best[more]
        ahead[active, best] = np.inf
        near = links[nodes[active, best]]
        near = np.where(seen[active[:, None], near], -1, near)
        seen[active[:, None], near] = True
        d = _measured(measure, queries, vectors, active, near)
        nearer = d.min(1) < dist[active].max(1)
        some, near, d = active[nearer], near[nearer], d[nearer]
        all_dist = np.concatenate([dist[some], d], 1)
        keep = np.argpartition(all_dist, width - 1, axis=1)[:, :width]
        at = np.arange(len(some))[:, None]
        dist[some] = all_dist[at, keep]
        nodes[some] = np.concatenate([nodes[some], near], 1)[at, keep]
        ahead[some] = np.concatenate([ahead[some], d], 1)[at, keep]
    by = np.argsort(dist, axis=1, kind="stable")
    nodes, dist = nodes[rows, by], dist[rows, by]
    return np.where(np.isfinite(dist), nodes, -1), dist


def spread(vectors: np.ndarray, own: np.ndarray, nodes: np.ndarray, dist: np.ndarray, most: int) -> np.ndarray:
    """Up to `most` links for each of `own` among its candidates, nearest first: a
    candidate is taken if it is nearer to the node than to all taken before
    it, so links point in different directions; places left go to the nearest others."""
    by = np.argsort(dist, axis=1, kind="stable")
    at = np.arange(len(own))
    nodes, dist = nodes[at[:, None], by], dist[at[:, None], by]
    real = np.isfinite(dist) & (nodes >= 0)
    found = vectors[nodes]
    found -= vectors[own][:, None]  # seen from the node, near candidates are short and keep their precision
    norm = np.einsum("qnd,qnd->qn", found, found)
    between = norm[:, :, None] + norm[:, None, :]
    between -= 2 * np.matmul(found, found.transpose(0, 2, 1))
    taken = np.zeros(nodes.shape, bool)
    for i in range(nodes.shape[1]):
        shadowed = (taken & (between[:, i] < dist[:, i, None])).any(1)
        taken[:, i] = real[:, i] & ~shadowed & (taken.sum(1) < most)
    rank = np.where(taken, 0, np.where(real, 1, 2))
    first = np.argsort(rank, axis=1, kind="stable")[:, :most]
    out = np.where(rank[at[:, None], first] < 2, nodes[at[:, None], first], -1)
    return np.pad(out, ((0, 0), (0, most - out.shape[1])), constant_values=-1)


def _link(layer: np.ndarray, vectors: np.ndarray, new: np.ndarray, near: np.ndarray) -> None:
    """Write the links of `new` nodes and the links back, thinning lists that overflow."""
    layer[new] = near
    src, dst = np.repeat(new, near.shape[1]), near.ravel()
    src, dst = src[dst >= 0], dst[dst >= 0]
    by = np.argsort(dst, kind="stable")
    src, dst = src[by], dst[by]
    target, first, n = np.unique(dst, return_index=True, return_counts=True)
    width = layer.shape[1]
    for some in np.array_split(np.arange(len(target)), len(target) // LINKED + 1):
        if not len(some):
            continue
        t, most = target[some], int(n[some].max())
        at = first[some, None] + np.arange(most)
        back = np.where(np.arange(most) < n[some, None], src[np.minimum(at, len(src) - 1)], -1)
        back = np.where((back[:, :, None] == layer[t][:, None, :]).any(2), -1, back)
        both = np.concatenate([layer[t], back], 1)
        dist = _measured(_distances, vectors, vectors, t, both)
        by = np.argsort(dist, axis=1, kind="stable")[:, :2 * width]
        rows = np.arange(len(t))[:, None]
        full = (both >= 0).sum(1) > width
        near = both[rows, by]
        kept = np.pad(near, ((0, 0), (0, max(0, width - near.shape[1]))), constant_values=-1)[:, :width]
        if full.any():
            kept[full] = spread(vectors, t[full], near[full], dist[rows, by][full], width)
        layer[t] = kept


def build(vectors: np.ndarray, links: int = LINKS, beam: int = BUILD_BEAM, seed: int = 11) -> Graph:
    """The graph of `vectors`. Nodes enter by falling level, a batch at a time; a
    batch is never larger than the graph it enters and also links within itself."""
    n = len(vectors)
    level = np.floor(-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(links)).astype(int)
    order = np.argsort(-level, kind="stable")
    vectors, level = np.ascontiguousarray(vectors[order], np.float64), level[order]
    sizes = [int((level >= i).sum()) for i in range(level[0] + 1)] if n else []
    layers = [np.full((s, links * (1 if i else 2)), -1) for i, s in enumerate(sizes)]
    done = min(n, 1)
    while done < n:
        end = min(n, done + min(done, BATCH), sizes[level[done]])
        new = np.arange(done, end)
        q = vectors[new]
        start = np.zeros((len(new), 1), int)
        for i in range(len(layers) - 1, -1, -1):
            top = i > level[done]
            nodes, dist = beam_search(q, vectors, layers[i], start, 1 if top else beam)
            start = nodes
            if not top:
                inside = np.concatenate([_distances(q[j:j + 4, None], q) for j in range(0, len(q), 4)])
                np.fill_diagonal(inside, np.inf)
                some = np.argsort(inside, axis=1)[:, :16]
                nodes = np.concatenate([nodes, new[some]], 1)
                dist = np.concatenate([dist, np.take_along_axis(inside, some, 1)], 1)
                near = np.concatenate([spread(vectors, new[j:j + LINKED], nodes[j:j + LINKED], dist[j:j + LINKED], links)
                                       for j in range(0, len(new), LINKED)])
                room = layers[i].shape[1] - links  # for links back in the lowest layer
                _link(layers[i], vectors, new, np.pad(near, ((0, 0), (0, room)), constant_values=-1))
        done = end
    return Graph(order, vectors, layers)


def search(graph: Graph, queries: np.ndarray, width: int = SEARCH_BEAM, measure: Measure = _distances) -> np.ndarray:
    """Positions of the `width` vectors found nearest to each query by `measure`, -1 for gaps."""
    queries = np.ascontiguousarray(queries, np.float64)
    out = []
    for q in np.array_split(queries, len(queries) // BATCH + 1):
        start = np.zeros((len(q), 1), int)
        for i in range(len(graph.layers) - 1, -1, -1):
            start, _ = beam_search(q, graph.vectors, graph.layers[i], start, width if i == 0 else 4, measure)
        out.append(np.where(start >= 0, graph.order[start], -1))
    return np.concatenate(out)
