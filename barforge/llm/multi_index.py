"""An inverted multi-index over one block of vectors, searched in order of certified bounds.

The two halves of the vectors have a codebook each. A pair of codes is a cell. For a query,
every code of a half has a bound on the inner product of the query's half with any member:
the product with the code's centre, plus the query's length times the code's radius. The sum
of two bounds holds for the whole cell. Cells are visited from the greatest sum down, so the
next sum says how good any vector not seen yet can be.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

CODES = 8
ROUNDS = 4


def codebook(half: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres of up to ``CODES`` clusters of the rows, each row's code, and the clusters' radii."""
    start = np.random.default_rng(seed).choice(len(half), min(CODES, len(half)), replace=False)
    centres = half[start]
    for _ in range(ROUNDS):
        codes = ((centres**2).sum(axis=1) - 2 * (half @ centres.T)).argmin(axis=1)
        held = np.unique(codes)
        centres = np.stack([half[codes == code].mean(axis=0) for code in held])
        codes = np.searchsorted(held, codes)
    far = np.sqrt(((half - centres[codes]) ** 2).sum(axis=1))
    return centres, codes, np.array([far[codes == code].max() for code in range(len(centres))])


@dataclass
class MultiIndex:
    """Vectors sorted by cell; ``values`` are whole numbers, ``starts`` the first row of each cell."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    starts: np.ndarray
    centres: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray]

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, values: np.ndarray) -> "MultiIndex":
        middle = values.shape[1] // 2
        halves = [codebook(part.astype(float), seed) for seed, part in enumerate((values[:, :middle], values[:, middle:]))]
        (left, first, near), (right, second, far) = halves
        cell = first * len(right) + second
        order = np.lexsort((ids, cell))
        starts = np.searchsorted(cell[order], np.arange(len(left) * len(right) + 1))
        return cls(ids[order], labels[order], values[order], starts, (left, right), (near, far))

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, slice]]:
        """``bound, rows`` of all cells, greatest bound first; no row has a greater product with the query."""
        middle = self.centres[0].shape[1]
        bounds = []
        for part, centres, radii in zip((query[:middle], query[middle:]), self.centres, self.radii):
            part = part.astype(float)
            length = np.sqrt(part @ part)
            bounds.append((centres @ part + length * radii) + 1e-9 * length * (radii + np.abs(centres).sum(axis=1) + 1))
        first, second = (np.argsort(-b) for b in bounds)
        left, right = bounds[0][first].tolist(), bounds[1][second].tolist()
        waiting = [(-left[0] - right[0], 0, 0)]
        while waiting:
            bound, i, j = heappop(waiting)
            if j == 0 and i + 1 < len(left):
                heappush(waiting, (-left[i + 1] - right[0], i + 1, 0))
            if j + 1 < len(right):
                heappush(waiting, (-left[i] - right[j + 1], i, j + 1))
            cell = first[i] * len(right) + second[j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound, slice(self.starts[cell], self.starts[cell + 1])


class Window:
    """The first ``count`` rows by score, then id, of those with a score from ``low`` to ``high``."""

    def __init__(self, count: int, low: float = -np.inf, high: float = np.inf):
        self.count, self.floor, self.high = count, low, high
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.floor) & (scores <= self.high)
        if fits.any():
            scores, ids = np.append(self.scores, scores[fits]), np.append(self.ids, ids[fits])
            first = np.lexsort((ids, -scores))[: self.count]
            self.scores, self.ids = scores[first], ids[first]
            if len(first) == self.count:
                self.floor = max(self.floor, self.scores[-1])

    def certified(self, bound: float) -> bool:
        """Whether no row with a score up to ``bound`` can change the result."""
        return bound < self.floor


def search(index: MultiIndex, query: np.ndarray, windows: list[Window], eligible: np.ndarray) -> None:
    """Fill the windows from the rows marked ``eligible``, visiting cells until all windows are certified."""
    for bound, rows in index.cells(query):
        if all(window.certified(bound) for window in windows):
            return
        wanted = eligible[rows]
        scores = (index.values[rows] @ query)[wanted].astype(np.int64)
        ids = index.ids[rows][wanted]
        for window in windows:
            window.add(scores, ids)
