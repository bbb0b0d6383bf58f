"""An inverted multi-index for maximum inner product search.

Based on Babenko and Lempitsky, *The Inverted Multi-Index* (2012). The two halves of a vector are
quantized separately, so two codebooks of ``K`` centroids define ``K^2`` cells. A query's distance
to a centroid is their negated inner product; its distance to a cell is the sum over both halves.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Training stops once an iteration reduces the squared error by less than this fraction.
_TOLERANCE = 1e-4
_ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class Codebooks:
    """Equal-sized sets of centroids for the ``first`` and ``second`` halves of a vector."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, num_centroids: int) -> "Codebooks":
        """Run Lloyd's k-means on each half of the pre-shuffled vectors.

        The first ``num_centroids`` vectors are used as the initial centroids.
        """
        halves = np.split(vectors, [vectors.shape[1] // 2], axis=1)
        return cls(*(_fit_kmeans(half, num_centroids) for half in halves))

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the cell that each vector is assigned to."""
        first, second = np.split(vectors, [self.first.shape[1]], axis=1)
        return _nearest_centroids(first, self.first) * len(
            self.second
        ) + _nearest_centroids(second, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all cell ids in order of increasing distance from the query.

        With each half's centroids sorted by distance, a pair can only come after its predecessor
        in the same row, so the heap holds just one pair per active row.
        """
        first, second = self._distances(query)
        rows = np.argsort(first)
        columns = np.argsort(second)
        row_dists = first[rows].tolist()
        column_dists = second[columns].tolist()
        rows = (rows * len(columns)).tolist()
        columns = columns.tolist()
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        while heap:
            _, row, column = heap[0]
            yield rows[row] + columns[column]
            if column + 1 < len(columns):
                heapq.heapreplace(
                    heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
                )
            else:
                heapq.heappop(heap)
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))

    def depths(self, query: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the number of cells a traversal must visit to reach each of ``cells``."""
        distances = np.add.outer(*self._distances(query)).ravel()
        return np.searchsorted(np.sort(distances), distances[cells], side="right")

    def _distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half_dim = self.first.shape[1]
        return -(self.first @ query[:half_dim]), -(self.second @ query[half_dim:])


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_norms = (centroids**2).sum(axis=1) / 2
    batches = np.split(points, range(_ROWS_PER_BATCH, len(points), _ROWS_PER_BATCH))
    return np.concatenate(
        [(half_norms - batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def _fit_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids, cost = points[:num_centroids], np.inf
    while True:
        labels = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        for dim, values in enumerate(points.T):
            sums[:, dim] = np.bincount(labels, values, len(centroids))
        counts = np.bincount(labels, minlength=len(centroids))[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
        previous_cost = cost
        cost = ((points - centroids[labels]) ** 2).sum()
        if not cost < previous_cost * (1 - _TOLERANCE):
            return centroids
