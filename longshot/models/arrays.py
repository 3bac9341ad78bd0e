"""NumPy clustering routines that a task runs on one batch of points.

Centroids have shape (initializations, clusters, features), so one matrix product covers all
initializations. An empty cluster has a NaN centroid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Number of distances per block of points, small enough to fit in the CPU cache.
_BLOCK_VALUES = 80_000


def _iter_block_slices(n_points: int, values_per_point: int) -> Iterator[slice]:
    size = max(1, _BLOCK_VALUES // max(1, values_per_point))
    return (slice(start, start + size) for start in range(0, n_points, size))


def partial_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared distance minus the point's squared norm, for each initialization, cluster and point."""
    distances = (
        -2 * np.nan_to_num(centroids).reshape(-1, centroids.shape[-1]) @ points.T
    )
    distances += np.nan_to_num(np.square(centroids).sum(axis=-1), nan=np.inf).reshape(
        -1, 1
    )
    return distances.reshape(*centroids.shape[:-1], len(points))


def find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the nearest centroid's index for each initialization and point. Ties go to the lowest index."""
    *init_shape, n_clusters, n_features = centroids.shape
    # Augmenting the points with a constant 1 lets a single matrix product compute `partial_squared_distances`.
    sq_norms = np.nan_to_num(
        np.square(centroids).sum(axis=-1, keepdims=True), nan=np.finfo(float).max
    )
    coefs = np.concatenate([-2 * np.nan_to_num(centroids), sq_norms], axis=-1)
    coefs = np.moveaxis(coefs, -2, 0).reshape(n_clusters, -1, n_features + 1).copy()
    labels = np.zeros((coefs.shape[1], len(points)), np.min_scalar_type(n_clusters))
    for block in _iter_block_slices(len(points), 3 * len(labels) + n_features):
        augmented = np.ones((n_features + 1, len(points[block])))
        augmented[:-1] = points[block].T
        # Equivalent to `argmin`, which is several times slower along such a short axis.
        min_dist = coefs[0] @ augmented
        block_labels = labels[:, block]
        for cluster in range(1, n_clusters):
            dist = coefs[cluster] @ augmented
            np.maximum(
                block_labels,
                (dist < min_dist).view(np.uint8) * labels.dtype.type(cluster),
                out=block_labels,
            )
            np.minimum(min_dist, dist, out=min_dist)
    return labels.astype(np.int16).reshape(*init_shape, len(points))


def squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def membership_mask(labels: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return a boolean cluster membership mask indexed by initialization, cluster and point."""
    return labels[..., None, :] == np.arange(n_clusters, dtype=labels.dtype)[:, None]


def cluster_sums(labels: np.ndarray, n_clusters: int, terms: np.ndarray) -> np.ndarray:
    """Sum the rows of `terms` by cluster label, for each initialization."""
    sums = np.zeros((len(labels) * n_clusters, terms.shape[1]))
    for block in _iter_block_slices(len(terms), len(sums) + terms.shape[1]):
        sums += (
            membership_mask(labels[:, block], n_clusters)
            .reshape(len(sums), -1)
            .astype(terms.dtype)
            @ terms[block]
        )
    return sums.reshape(len(labels), n_clusters, -1)


def silhouette_scores(
    points: np.ndarray,
    labels: np.ndarray,
    centroids: np.ndarray,
    sizes: np.ndarray,
    costs: np.ndarray,
) -> np.ndarray:
    """Compute each point's squared-distance silhouette score from the global cluster centroids, sizes and costs.

    The mean squared distance to a cluster's points equals the squared distance to its centroid plus
    the cluster's variance, so no pairwise distances are needed.
    """
    mean_distances = (
        np.column_stack([squared_norms(points - centroid) for centroid in centroids])
        + costs / sizes
    )
    is_member = membership_mask(labels, len(sizes)).T
    with np.errstate(divide="ignore", invalid="ignore"):
        intra_dist = mean_distances[is_member] * sizes[labels] / (sizes[labels] - 1)
        inter_dist = np.where(is_member, np.inf, mean_distances).min(axis=1)
        return np.where(
            sizes[labels] > 1,
            (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
            0.0,
        )
