"""Partition the unit sphere into cells with spherical k-means and assign vectors to them."""

import numpy as np
import pyarrow as pa

from shelfpulse.llm.arrays import flatten_list_array, list_parent_indices, concat_ranges

_KMEANS_ITERATIONS = 10
_CHUNK_ROWS = 512
_TOLERANCE = 1e-7


def to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert finite, non-zero vectors to L2-normalised rows, zero-padding shorter ones."""
    values, sizes = flatten_list_array(column)
    vectors = np.zeros((len(sizes), sizes.max(initial=1)))
    vectors[list_parent_indices(sizes), concat_ranges(0, sizes)] = values
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def chunk_slices(num_rows: int) -> list[slice]:
    """Split rows into fixed-size slices to bound the memory used by matrix products."""
    return [
        slice(start, start + _CHUNK_ROWS) for start in range(0, num_rows, _CHUNK_ROWS)
    ]


def spherical_kmeans(
    sample: np.ndarray, num_cells: int, threshold: float
) -> np.ndarray:
    """Fit at most ``num_cells`` unit centroids to a randomly ordered sample of unit vectors.

    Pairwise cosine similarity between centroids stays below ``threshold``, so a dense cluster of
    near-duplicates is not split across many cells.
    """
    centroids = sample[:num_cells].copy()
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for chunk in chunk_slices(len(sample)):
            np.add.at(sums, (sample[chunk] @ centroids.T).argmax(axis=1), sample[chunk])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > _TOLERANCE)
        is_duplicate = [
            np.tril(centroids[chunk] @ centroids.T >= threshold, chunk.start - 1).any(
                axis=1
            )
            for chunk in chunk_slices(len(centroids))
        ]
        centroids = (
            centroids[~np.concatenate(is_duplicate)] if is_duplicate else centroids
        )
    return centroids


def assign_cells(
    vectors: np.ndarray, centroids: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each vector's nearest cell, a core membership flag, and a mask of cells to probe.

    Two matching vectors in different cells lie on opposite sides of the hyperplane between the
    centroids, so one of them is within half their distance of it and probes the other's cell. The
    core is the region within half the threshold angle of the centroid, so all its vectors match.
    """
    dim = min(vectors.shape[1], centroids.shape[1])
    cosines = vectors[:, :dim] @ centroids[:, :dim].T
    nearest_cells = cosines.argmax(axis=1)
    centroid_distances = np.sqrt(
        np.maximum(2 - 2 * centroids[nearest_cells] @ centroids.T, 0)
    )
    radius = np.sqrt(2 - 2 * threshold) / 2
    max_cosines = cosines.max(axis=1)
    in_core = max_cosines >= np.sqrt((1 + threshold) / 2) + _TOLERANCE
    return (
        nearest_cells,
        in_core,
        max_cosines[:, None] - cosines <= radius * centroid_distances + _TOLERANCE,
    )
