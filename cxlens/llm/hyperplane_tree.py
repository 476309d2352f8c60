"""A tree over whole-number vectors that splits space among several points at a time.

Every row goes to the nearest of a split's points. Each point also keeps how near and how far the rows of
every sibling are from it. A search for rows at some distances from an anchor then skips a subtree, by
the triangle inequality, as soon as one of these ranges lies outside what the anchor's own distance to
the point allows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Split:
    """Split points and what is known of the rows nearest to each of them.

    ``near[i, c]`` and ``far[i, c]`` bound the distances from point i to the rows of child c, ``small[c]``
    and ``large[c]`` those rows' squared lengths.
    """

    points: np.ndarray
    near: np.ndarray
    far: np.ndarray
    small: np.ndarray
    large: np.ndarray


def squares(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distances of each vector to each point."""
    return np.sqrt(np.maximum(squares(vectors)[:, None] + squares(points)[None] - 2 * (vectors @ points.T), 0))


def far_apart(sample: np.ndarray, ways: int) -> np.ndarray:
    """Up to ``ways`` distinct rows, each as far as possible from those before it."""
    some = sample[:50 * ways]
    chosen, nearest = [0], distances(some, some[:1])[:, 0]
    while len(chosen) < ways and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(some, some[chosen[-1:]])[:, 0])
    return some[chosen]


class HyperplaneTree:
    """Fitted on a sample; ``widen`` must see all rows before ``may_hold`` is asked."""

    def __init__(self, sample: np.ndarray, most_in_leaf: float, ways: int = 8):
        """Split until a leaf has at most ``most_in_leaf`` of the sample's rows, or only equal ones."""
        self.splits: list[Split] = []
        self.paths: list[list[tuple[int, int]]] = []
        self._children: list[list[int]] = []
        self._grow(sample, most_in_leaf, ways, [])

    def _grow(self, sample: np.ndarray, most: float, ways: int, path: list[tuple[int, int]]) -> int:
        """Number of the new split, or the complement of the new leaf's number."""
        points = far_apart(sample, ways) if len(sample) > most else sample[:0]
        if len(points) < 2:
            self.paths.append(path)
            return ~(len(self.paths) - 1)
        number, n = len(self.splits), len(points)
        self.splits.append(Split(points, np.full((n, n), np.inf), np.full((n, n), -np.inf), np.full(n, np.inf), np.full(n, -np.inf)))
        self._children.append([])
        side = distances(sample, points).argmin(1)
        for child in range(n):
            self._children[number].append(self._grow(sample[side == child], most, ways, [*path, (number, child)]))
        return number

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        found = np.zeros(len(vectors), np.int64)
        waiting = [(0, np.arange(len(vectors)))] if self.splits else []
        while waiting:
            number, rows = waiting.pop()
            side = distances(vectors[rows], self.splits[number].points).argmin(1)
            for child, below in enumerate(self._children[number]):
                there = rows[side == child]
                if below < 0:
                    found[there] = ~below
                elif len(there):
                    waiting.append((below, there))
        return found

    def widen(self, leaf: int, vectors: np.ndarray) -> None:
        """Let the ranges on the way to a leaf take in these rows of it."""
        size = squares(vectors)
        for number, child in self.paths[leaf]:
            split = self.splits[number]
            away = distances(vectors, split.points)
            split.near[:, child] = np.minimum(split.near[:, child], away.min(0))
            split.far[:, child] = np.maximum(split.far[:, child], away.max(0))
            split.small[child] = min(split.small[child], size.min())
            split.large[child] = max(split.large[child], size.max())

    def may_hold(self, leaf: int, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which anchors can have a row in the leaf whose inner product with them is from ``low`` to ``high``."""
        still = np.arange(len(anchors))
        for number, child in self.paths[leaf]:
            split = self.splits[number]
            size = squares(anchors[still])
            # The inner products wanted, as distances from the anchor.
            inner = np.sqrt(np.maximum(size + split.small[child] - 2 * high[still], 0))[:, None]
            outer = np.sqrt(np.maximum(size + split.large[child] - 2 * low[still], 0))[:, None]
            away, near, far = distances(anchors[still], split.points), split.near[:, child], split.far[:, child]
            slack = 1e-6 * (1 + away)
            meets = (np.maximum(away - outer, inner - away) <= far + slack) & (away + outer >= near - slack)
            still = still[meets.all(1) & (size + split.large[child] - 2 * low[still] >= 0)]
        return still
