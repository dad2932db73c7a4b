"""An inverted multi-index over the two halves of unit vectors, with multi-probe search."""

from dataclasses import dataclass, replace

import numpy as np

_LLOYD_ITERATIONS = 12
_SAMPLES_PER_CENTROID = 16
_CALIBRATION_PAIRS = 2000


@dataclass(frozen=True)
class MultiIndex:
    """A grid of cells defined by the product of two codebooks.

    ``codebooks`` has shape (2, centroids, subvector dimension). ``probes`` is the number of cells
    probed per vector.
    """

    codebooks: np.ndarray
    probes: int = 1

    @staticmethod
    def fit(
        sample: np.ndarray, centroids: int, rng: np.random.Generator
    ) -> "MultiIndex":
        """Run k-means on each half independently, capping ``centroids`` based on the sample size."""
        subvectors = _split_subvectors(sample, (sample.shape[1] + 1) // 2)
        centroids = min(centroids, len(sample) // _SAMPLES_PER_CENTROID)
        if centroids < 2:
            return MultiIndex(np.zeros((2, 1, subvectors.shape[2])))
        return MultiIndex(
            np.array([_k_means(half, centroids, rng) for half in subvectors])
        )

    @property
    def cells(self) -> int:
        """The number of cells in the grid."""
        return self.codebooks.shape[1] ** 2

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's ``probes`` nearest cells in order, using the multi-sequence algorithm.

        With each half's centroids sorted by distance, the next cell is always on the frontier: the
        first unvisited cell of some row of the grid. Each step is vectorised across all inputs.
        """
        _, num_centroids, subvector_dim = self.codebooks.shape
        distances = np.array(
            list(
                map(
                    _relative_distances,
                    _split_subvectors(vectors, subvector_dim),
                    self.codebooks,
                )
            )
        )
        row_codes, column_codes = order = np.argsort(distances, kind="stable")[
            ..., : self.probes
        ]
        row_dists, column_dists = np.take_along_axis(distances, order, axis=2)
        column_dists = np.pad(column_dists, [(0, 0), (0, 1)], constant_values=np.inf)

        indices = np.arange(len(vectors))
        frontier = row_dists + column_dists[:, :1]
        next_column = np.zeros(row_dists.shape, np.int64)
        cells = np.empty((len(vectors), self.probes), np.int64)
        for step in range(self.probes):
            row = frontier.argmin(axis=1)
            column = next_column[indices, row]
            cells[:, step] = (
                row_codes[indices, row] * num_centroids + column_codes[indices, column]
            )
            next_column[indices, row] += 1
            frontier[indices, row] = (
                row_dists[indices, row] + column_dists[indices, column + 1]
            )
        return cells

    def itineraries(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's assigned cell, then its probed cells, with -1 for skipped probes.

        Each pair of cells is probed in only one direction, so no vector pair is compared twice. The
        direction depends on the parity of the cell ids, which balances the load across cells.
        """
        cells = self.nearest_cells(vectors)
        assigned_cell = cells[:, :1]
        is_skipped = (cells > assigned_cell) != ((cells + assigned_cell) % 2 == 1)
        return np.where(is_skipped, -1, cells)

    def meet(
        self, vectors: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return whether either vector probes the other's cell, for each pair of row indices."""
        probed_cells = self.itineraries(vectors).T
        is_candidate = np.zeros(len(left), bool)
        for cells in probed_cells:
            is_candidate |= (cells[left] == probed_cells[0, right]) | (
                cells[right] == probed_cells[0, left]
            )
        return is_candidate

    def reaching(
        self,
        target_recall: float,
        threshold: float,
        sample: np.ndarray,
        rng: np.random.Generator,
    ) -> "MultiIndex":
        """Return an index with enough probes to reach ``target_recall`` on worst-case pairs.

        These pairs have a cosine similarity of exactly ``threshold``. They are generated by
        rotating sampled vectors in random directions.
        """
        anchors = sample[:_CALIBRATION_PAIRS]
        orthogonal = rng.standard_normal(anchors.shape)
        orthogonal -= anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        vectors = np.vstack(
            [anchors, threshold * anchors + np.sqrt(1 - threshold**2) * orthogonal]
        )
        left, right = np.arange(len(vectors)).reshape(2, -1)
        index = self
        while (
            index.probes < self.cells
            and index.meet(vectors, left, right).mean() < target_recall
        ):
            index = replace(index, probes=min(self.cells, index.probes * 5 // 4 + 1))
        return index


def _split_subvectors(vectors: np.ndarray, subvector_dim: int) -> np.ndarray:
    """Split vectors into halves, zero-padding or truncating them to the fitted dimension.

    The resizing affects only cell assignment.
    """
    resized = np.zeros((len(vectors), 2 * subvector_dim))
    resized[:, : vectors.shape[1]] = vectors[:, : 2 * subvector_dim]
    return np.array(np.hsplit(resized, 2))


def _relative_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which preserves their ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centroids = rng.choice(points, k, replace=False)
    for _ in range(_LLOYD_ITERATIONS):
        labels = _relative_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=k)[:, None]
        np.add.at(sums, labels, points)
        np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids
