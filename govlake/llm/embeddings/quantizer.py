"""Inverted file index with product-quantized residuals (IVF-PQ; Jégou, Douze and Schmid, 2011).

Each unit vector is assigned to the inverted list of its nearest coarse centroid. Its residual is
split into subvectors, each encoded as the index of its nearest codeword. Queries are not quantized
(asymmetric distance computation): their dot products with all codewords are precomputed, so the dot
product with an encoded vector is a sum of table lookups.
"""

import math
from dataclasses import dataclass

import numpy as np

SUBSPACE_WIDTH = 4
CODEWORDS = 256
_KMEANS_ITERATIONS = 8
_POINT_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Quantizer:
    """IVF-PQ model: ``centroids`` is (lists, dim), ``codebooks`` is (subspaces, codewords, subspace dim)."""

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> "Quantizer":
        """Train on randomly ordered unit vectors whose dimension is a multiple of ``SUBSPACE_WIDTH``."""
        centroids = _k_means(sample, lists)
        subspaces = _split_subspaces(
            sample - centroids[_nearest_centroids(sample, centroids)]
        )
        return cls(
            centroids,
            np.stack([_k_means(subspace, CODEWORDS) for subspace in subspaces]),
        )

    @property
    def width(self) -> int:
        return self.centroids.shape[1]

    def encode(self, vectors: np.ndarray, radius: float) -> tuple[np.ndarray, ...]:
        """Return each vector's list ID, PQ codes and minimum score for queries within ``radius``.

        The distance from such a query to the reconstructed vector is at most the radius plus the
        quantization error, so filtering ``scores`` on this bound never discards a true neighbor.
        """
        list_ids = _nearest_centroids(vectors, self.centroids)
        subspaces = _split_subspaces(vectors - self.centroids[list_ids])
        codes = np.column_stack(
            [_nearest_centroids(*pair) for pair in zip(subspaces, self.codebooks)]
        )
        codewords = self.codebooks[np.arange(len(self.codebooks)), codes]
        reconstructed = self.centroids[list_ids] + codewords.reshape(vectors.shape)
        max_distance = radius + np.linalg.norm(vectors - reconstructed, axis=1)
        tolerance = 1e-4
        return (
            list_ids,
            codes.astype(np.uint8),
            (_squared_norms(reconstructed) - max_distance**2) / 2 - tolerance,
        )

    def probes(
        self, vectors: np.ndarray, list_ids: np.ndarray, margin: float
    ) -> np.ndarray:
        """Return a mask of lists to probe: those whose boundary with the vector's list is within ``margin``."""
        scores = _centroid_scores(vectors, self.centroids)
        score_gaps = np.take_along_axis(scores, list_ids[:, None], 1) - scores
        assigned = self.centroids[list_ids]
        distances = np.sqrt(
            np.maximum(
                _squared_norms(assigned)[:, None]
                - 2 * _centroid_scores(assigned, self.centroids),
                0,
            )
        )
        return score_gaps <= margin * distances

    def scores(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Return ``(|reconstructed|^2 - distance^2) / 2`` for one list, with shape (vectors, queries)."""
        lookup_tables = self.codebooks @ _split_subspaces(queries).transpose(0, 2, 1)
        scores = np.tile(
            queries @ self.centroids[list_id] - _squared_norms(queries) / 2,
            (len(codes), 1),
        )
        for table, subspace_codes in zip(lookup_tables, codes.T):
            scores += table[subspace_codes]
        return scores


def padded_width(dim: int) -> int:
    return math.ceil(dim / SUBSPACE_WIDTH) * SUBSPACE_WIDTH


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(len(vectors), -1, SUBSPACE_WIDTH).transpose(1, 0, 2)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _centroid_scores(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return points @ centroids.T - _squared_norms(centroids) / 2


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(_POINT_BATCH_SIZE, len(points), _POINT_BATCH_SIZE))
    return np.concatenate(
        [_centroid_scores(batch, centroids).argmax(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[:num_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(assignments, column, len(centroids)) for column in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
