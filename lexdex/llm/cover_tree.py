"""A cover tree over vectors, for the greatest inner products within given windows.

Every vector gets one more entry that brings all of them to the same norm, so the angle
between a node's centre and a query, with the widest angle between the centre and the
node's vectors, bounds their inner products from above and below.

Each level's centres are picked one by one, always the vector farthest from those picked,
until they cover the node within a part of its own radius.  So centres lie apart, and
every vector is within its level's radius of one.
"""

from __future__ import annotations

import heapq

import numpy as np

#: Vectors in a leaf, children of a node, and how much narrower than the node they should be.
LEAF, CHILDREN, NARROWER = 512, 32, 0.6
#: Room for rounding in angles.
SLACK = 1e-6


def _exact(vectors: np.ndarray) -> np.ndarray:
    """Whole numbers in the shortest type whose inner products are exact (below 2**53)."""
    most = float(np.abs(vectors).max(initial=0)) ** 2 * vectors.shape[1]
    return vectors.astype(np.float32 if most < 1 << 24 else np.float64)


class CoverTree:
    """Nodes over rows sorted so that each node's rows lie together.

    ``vectors`` are whole numbers; ``ids`` and ``labels`` go with them.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        real = vectors.astype(np.float64)
        squares = (real**2).sum(axis=1)
        self.norm = float(np.sqrt(squares.max(initial=0)))
        lifted = np.column_stack([real, np.sqrt(np.maximum(self.norm**2 - squares, 0))]) / (self.norm or 1.0)
        order = np.arange(len(ids))
        #: Per node: first row, row after the last, first child, child after the last, angle to its farthest vector.
        widest = np.arccos(np.clip(lifted @ lifted[0], -1, 1)).max() if len(ids) else 0.0
        self.nodes: list[list] = [[0, len(ids), 0, 0, widest]]
        self.centres = [lifted[0] if len(ids) else np.zeros(lifted.shape[1])]
        for node in self.nodes:  # grows while it is read, level by level
            start, end, _, _, radius = node
            rows = order[start:end].copy()
            if len(rows) <= LEAF or radius <= SLACK:
                continue
            centres, owner, angle = _covering(lifted[rows], radius * NARROWER)
            order[start:end] = rows[np.lexsort((angle, owner))]  # each centre comes first, to be the first one below it
            sizes = np.bincount(owner, minlength=len(centres))
            widest = np.zeros(len(centres))
            np.maximum.at(widest, owner, angle)
            node[2:4] = len(self.nodes), len(self.nodes) + len(centres)
            for size, centre, wide in zip(sizes, lifted[rows[centres]], widest):
                self.nodes.append([start, start + size, 0, 0, wide])
                self.centres.append(centre)
                start += size
        self.ids, self.labels, self.vectors = ids[order], labels[order], _exact(vectors[order])
        self.angles = np.array([n[4] for n in self.nodes])
        self.centres = np.array(self.centres)[:, :-1]

    def bounds(self, queries: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product of each query with the vectors of nodes ``first`` to ``last - 1``."""
        norms = np.linalg.norm(queries, axis=1)[:, None]
        angle = np.arccos(np.clip(queries @ self.centres[first:last].T / np.maximum(norms, 1e-300), -1, 1))
        wide = self.angles[first:last] + SLACK
        reach, room = norms * self.norm, SLACK * (1 + norms * self.norm)
        return reach * np.cos(np.minimum(angle + wide, np.pi)) - room, reach * np.cos(np.maximum(angle - wide, 0)) + room


def _covering(points: np.ndarray, radius: float) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Rows picked as centres, and for each point the nearest centre and the angle to it."""
    centres, owner = [0], np.zeros(len(points), np.int64)
    nearest = points @ points[0]
    while len(centres) < CHILDREN:
        far = int(nearest.argmin())
        if np.arccos(np.clip(nearest[far], -1, 1)) <= radius:
            break
        closeness = points @ points[far]
        closer = closeness > nearest
        closer[far] = True
        owner[closer], nearest[closer] = len(centres), closeness[closer]
        centres.append(far)
    return centres, owner, np.arccos(np.clip(nearest, -1, 1))


class Windows:
    """For each query and each of its windows of inner products, the best ``k`` rows found so far."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, queries: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same_label: bool):
        self.ids, self.labels, self.queries = ids, labels, _exact(queries)
        self.low, self.high, self.k, self.same_label = low, high, k, same_label
        self.scores = np.full((*low.shape, k), -np.inf)
        self.found = np.full((*low.shape, k), np.iinfo(np.int64).max)

    def wanted(self, rows: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
        """Which queries ``rows`` may still gain from inner products between ``lowest`` and ``highest``."""
        least = np.maximum(self.low[rows], self.scores[rows, :, -1])
        return ((highest[:, None] >= least) & (lowest[:, None] <= self.high[rows])).any(axis=1)

    def search(self, tree: CoverTree) -> None:
        """Visit the tree's nodes, best bound first, and look at the rows of leaves that may hold something."""
        waiting = [(0.0, 0, np.arange(len(self.ids)), *np.full((2, len(self.ids)), [[-np.inf], [np.inf]]))]
        while waiting:
            _, node, rows, lowest, highest = heapq.heappop(waiting)
            still = self.wanted(rows, lowest, highest)
            rows = rows[still]
            start, end, first, last, _ = tree.nodes[node]
            if not len(rows):
                continue
            if first == last:
                self._look(tree, rows, start, end)
                continue
            lows, highs = tree.bounds(self.queries[rows].astype(np.float64), first, last)
            for child in range(first, last):
                low, high = lows[:, child - first], highs[:, child - first]
                if (may := self.wanted(rows, low, high)).any():
                    heapq.heappush(waiting, (-float(high[may].max()), child, rows[may], low[may], high[may]))

    def _look(self, tree: CoverTree, rows: np.ndarray, start: int, end: int) -> None:
        """Take in the exact inner products of the queries ``rows`` with the vectors of a leaf."""
        kind = np.promote_types(self.queries.dtype, tree.vectors.dtype)
        scores = self.queries[rows].astype(kind, copy=False) @ tree.vectors[start:end].T.astype(kind, copy=False)
        least = np.maximum(self.low[rows], self.scores[rows, :, -1])
        labels_fit = (self.labels[rows, None] == tree.labels[start:end]) == self.same_label
        at, row = np.nonzero((scores >= least.min(axis=1)[:, None]) & labels_fit)
        ids, scores = tree.ids[start:end][row], scores[at, row].astype(np.float64)
        for w in range(self.low.shape[1]):
            fits = (scores >= least[at, w]) & (scores <= self.high[rows[at], w]) & (ids != self.ids[rows[at]])
            if fits.any():
                self._merge(w, rows[at[fits]], scores[fits], ids[fits])

    def _merge(self, window: int, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Keep the best ``k`` of those found before and the new ones; ties go to the smaller id."""
        changed = np.unique(rows)
        rows = np.append(np.repeat(changed, self.k), rows)
        scores = np.append(self.scores[changed, window].ravel(), scores)
        ids = np.append(self.found[changed, window].ravel(), ids)
        order = np.lexsort((ids, -scores, rows))
        starts = np.searchsorted(rows[order], changed)
        best = order[starts[:, None] + np.arange(self.k)]
        self.scores[changed, window], self.found[changed, window] = scores[best], ids[best]
