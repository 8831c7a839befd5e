"""The product quantization grid of an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a unit vector has its own codebook, and a cell is a pair of codewords, so two small
codebooks give a fine grid. Spark holds the inverted lists; this module only defines the grid.
"""

from dataclasses import dataclass

import numpy as np

from spanloom.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_LLOYD_PASSES = 10
_POINTS_PER_BATCH = 2_048


def _codeword_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return the squared distance to every codeword, minus each point's own squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _find_nearest_codewords(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, len(points) // _POINTS_PER_BATCH + 1)
    return np.concatenate(
        [_codeword_distances(batch, codebook).argmin(axis=1) for batch in batches]
    )


def _fit_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    codebook = points[rng.choice(len(points), n_clusters, replace=False)]
    for _ in range(_LLOYD_PASSES):
        labels = _find_nearest_codewords(points, codebook)
        sums = np.zeros_like(codebook)
        np.add.at(sums, labels, points)
        cluster_sizes = np.bincount(labels, minlength=n_clusters)[:, None]
        codebook = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), codebook
        )
    return codebook


def _split_subvectors(unit_vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(unit_vectors, 2, axis=1)


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of equal size. Cell ``i * size + j`` pairs their codewords ``i`` and ``j``."""

    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls, unit_vectors: np.ndarray, codebook_size: int, rng: np.random.Generator
    ) -> "MultiIndex":
        """Fit a separate k-means codebook to each half of the sampled vectors' dimensions."""
        return cls(
            tuple(
                _fit_kmeans(subvectors, codebook_size, rng)
                for subvectors in _split_subvectors(unit_vectors)
            )
        )

    @property
    def size(self) -> int:
        return len(self.codebooks[0])

    def _half_distances(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        return list(
            map(_codeword_distances, _split_subvectors(unit_vectors), self.codebooks)
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cell in which each vector is indexed."""
        row_codes, column_codes = map(
            _find_nearest_codewords, _split_subvectors(unit_vectors), self.codebooks
        )
        return row_codes * self.size + column_codes

    def traverse(self, unit_vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each vector's nearest cells in order, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the next cell is the first unprobed one in some
        row of the grid. The frontier holds those cells' distances for all vectors at once.
        """
        distances = self._half_distances(unit_vectors)
        row_codes, column_codes = (
            np.argsort(d, kind="stable")[:, :n_probes] for d in distances
        )
        row_dists = np.take_along_axis(distances[0], row_codes, axis=1)
        column_dists = np.take_along_axis(distances[1], column_codes, axis=1)
        column_dists = np.pad(column_dists, [(0, 0), (0, 1)], constant_values=np.inf)

        vector_idx = np.arange(len(unit_vectors))
        next_column = np.zeros(row_dists.shape, np.int64)
        frontier = row_dists + column_dists[:, :1]
        probed_cells = np.empty((len(unit_vectors), n_probes), np.int32)
        for probe in range(n_probes):
            row = frontier.argmin(axis=1)
            column = next_column[vector_idx, row]
            probed_cells[:, probe] = (
                row_codes[vector_idx, row] * self.size
                + column_codes[vector_idx, column]
            )
            next_column[vector_idx, row] = column + 1
            frontier[vector_idx, row] = (
                row_dists[vector_idx, row] + column_dists[vector_idx, column + 1]
            )
        return probed_cells

    def visits_to_reach(self, unit_vector: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return an upper bound on the probes ``unit_vector`` needs to reach each of ``cells``."""
        row_dists, column_dists = (
            distances[0] for distances in self._half_distances(unit_vector[None])
        )
        unique_cells, inverse = np.unique(cells, return_inverse=True)
        limits = (
            row_dists[unique_cells // self.size]
            + column_dists[unique_cells % self.size]
            + 1e-12
        )
        column_dists = np.sort(column_dists)
        return np.array(
            [np.searchsorted(column_dists, limit - row_dists).sum() for limit in limits]
        )[inverse]
