"""A cover tree that finds the largest inner products within a window of values.

Every vector gets one more component that makes all equally long.  They then lie on a sphere, where
a larger inner product with a query is a smaller angle to it.  Nodes are balls on that sphere: no
vector of a node is farther from its centre than its covering radius, which bounds all their inner products from both sides.
"""
from __future__ import annotations

import numpy as np

#: Nodes with no more vectors than this are leaves; larger ones have up to ``CHILDREN`` children.
LEAF = 256
CHILDREN = 16
#: Nodes this far below the root are leaves of any size.
DEEPEST = 24
#: Pairs of a query and a node, or of a query and a vector, that are looked at together.  This bounds the memory of a search.
PAIRS_AT_ONCE = 2 << 20


class CoverTree:
    """Vectors of whole numbers under nested balls."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        squares = np.square(vectors).sum(axis=1)
        self.length = max(float(np.sqrt(squares.max(initial=0))), 1.0)
        self.sphere = np.c_[vectors, np.sqrt(np.maximum(self.length**2 - squares, 0))] / self.length
        #: For each level: the centre and covering radius of its nodes, and where their children start on the next one.
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        nodes = [(0, np.arange(len(vectors)))]
        while True:
            radii = np.array([self._angles(centre, members).max() for centre, members in nodes])
            parts = [[node] if self._is_leaf(node[1], radius) else self._split(node, radius) for node, radius in zip(nodes, radii, strict=True)]
            self.levels.append((self.sphere[[centre for centre, _ in nodes]], radii, np.cumsum([0, *map(len, parts)])))
            below = [child for part in parts for child in part]
            if len(below) == len(nodes):
                self.leaves = [members for _, members in nodes]
                return
            nodes = below

    def _is_leaf(self, members: np.ndarray, radius: float) -> bool:
        return len(members) <= LEAF or radius < 1e-6 or len(self.levels) >= DEEPEST

    def _angles(self, centre: int, members: np.ndarray) -> np.ndarray:
        return np.arccos(np.clip(self.sphere[members] @ self.sphere[centre], -1, 1))

    def _split(self, node: tuple[int, np.ndarray], radius: float) -> list[tuple[int, np.ndarray]]:
        """Children whose centres are far apart: each new one is the vector farthest from those before it."""
        centre, members = node
        centres, nearest = [centre], self._angles(centre, members)
        owner = np.zeros(len(members), np.int64)
        while len(centres) < CHILDREN and nearest.max() > radius / 2:
            centres.append(int(members[nearest.argmax()]))
            angles = self._angles(centres[-1], members)
            closer = angles < nearest
            owner[closer], nearest[closer] = len(centres) - 1, angles[closer]
        return [(c, members[owner == i]) for i, c in enumerate(centres) if (owner == i).any()]

    def _bounds(self, unit: np.ndarray, level: int, query: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest cosine that a vector of each node can have with its query."""
        centres, radii, _ = self.levels[level]
        if len(query) * 4 > len(unit) * len(centres):
            cosines = (unit @ centres[:, :-1].T)[query, node]
        else:
            cosines = np.einsum("ij,ij->i", unit[query], centres[node, :-1])
        angle, reach = np.arccos(np.clip(cosines, -1, 1)), radii[node]
        return np.cos(np.minimum(angle + reach, np.pi)), np.cos(np.maximum(angle - reach, 0))

    def search(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, fits, names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query, vector, product)``: each query's ``k`` largest inner products from ``low`` to ``high``.

        ``fits(queries, vectors)`` says as a table which vectors a query may find.  Of equal products those with smaller
        ``names`` come first.  Queries are answered some at a time, fewer the more leaves the tree has.
        """
        step = max(1, PAIRS_AT_ONCE // max(len(self.leaves), LEAF))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for start in range(0, len(queries), step):
            some = slice(start, start + step)
            query, vector, product = self._search(queries[some], low[some], high[some], k, lambda asking, members, start=start: fits(asking + start, members), names)
            found.append((query + start, vector, product))
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    def _search(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, fits, names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nodes outside a query's window are skipped level by level; then each query takes
        its leaves from the best bound on, until no other can hold anything better."""
        lengths = np.sqrt(np.square(queries).sum(axis=1))
        unit = queries / np.maximum(lengths, 1e-300)[:, None]
        scale = lengths * self.length
        slack = 1 + scale * 1e-6  # more than rounding can move a bound
        query, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        for level, (_, _, children) in enumerate(self.levels):
            least, largest = self._bounds(unit, level, query, node)
            best = largest * scale[query] + slack[query]
            open_ = (best >= low[query]) & (least * scale[query] - slack[query] <= high[query])
            query, node, best = query[open_], node[open_], best[open_]
            if level + 1 < len(self.levels):
                n = np.diff(children)[node]
                node = np.repeat(children[node] - np.cumsum(n) + n, n) + np.arange(n.sum())
                query = np.repeat(query, n)
        order = np.lexsort((-best, query))
        query, node, best = query[order], node[order], best[order]
        turn = np.arange(len(query)) - np.searchsorted(query, query)
        found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        least, done, step = low.astype(np.float64), 0, 1
        while len(query):
            now = turn < done + step
            found = _best(k, names, found, self._products(queries, least, high, k, fits, names, query[now], node[now]))
            full = np.bincount(found[0], minlength=len(queries)) == k
            last = np.flatnonzero(np.r_[found[0][1:] != found[0][:-1], True]) if len(found[0]) else found[0]
            last = last[full[found[0][last]]]
            least[found[0][last]] = found[2][last]
            later = ~now & (best >= least[query])
            query, node, best, turn = query[later], node[later], best[later], turn[later]
            done, step = done + step, step * 2
        return found

    def _products(self, queries, least, high, k, fits, names, query, node) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` largest products within its window that each query has in each of the given leaves, computed exactly."""
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        order = np.argsort(node, kind="stable")
        for same in np.split(order, np.flatnonzero(np.diff(node[order])) + 1):
            members = self.leaves[node[same[0]]] if len(same) else same
            step = max(1, PAIRS_AT_ONCE // max(len(members), 1))
            for start in range(0, len(same), step):
                asking = query[same[start : start + step]]
                products = queries[asking] @ self.vectors[members].T
                i, j = np.nonzero((products >= least[asking, None]) & (products <= high[asking, None]) & fits(asking, members))
                found = (asking[i], members[j], products[i, j])
                out.append(_best(k, names, found) if len(i) > k * len(asking) else found)
        return tuple(map(np.concatenate, zip(*out, strict=True)))


def _best(k: int, names: np.ndarray, *found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` largest products of each query among all that were found."""
    query, vector, product = map(np.concatenate, zip(*found, strict=True))
    order = np.lexsort((names[vector], -product, query))
    query, vector, product = query[order], vector[order], product[order]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[first], vector[first], product[first]
