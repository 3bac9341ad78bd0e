"""Single-node reference implementations used to verify the distributed model computations."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pytest

from longshot.features import FEATURES


def standardize_features(
    games: pd.DataFrame,
    like: pd.DataFrame | None = None,
    features: Sequence[str] = FEATURES,
) -> np.ndarray:
    reference = (games if like is None else like)[list(features)].to_numpy(float)
    return (
        games[list(features)].to_numpy(float) - reference.mean(axis=0)
    ) / reference.std(axis=0)


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - other_points[None, :, :]) ** 2).sum(axis=2)


def cluster_means(points: np.ndarray, labels: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame(points).groupby(np.asarray(labels)).mean()


def reference_seed_band_kmeans(
    games: pd.DataFrame, n_iterations: int = 20, features: Sequence[str] = FEATURES
) -> tuple[np.ndarray, np.ndarray]:
    points = standardize_features(games, features=features)
    labels = np.minimum((games.seed_diff.to_numpy() - 2) // 3, 4)
    for _ in range(n_iterations):
        centroids = cluster_means(points, labels)
        labels = centroids.index.to_numpy()[
            squared_distances(points, centroids.to_numpy()).argmin(axis=1)
        ]
    return labels, (
        (points - cluster_means(points, labels).loc[labels].to_numpy()) ** 2
    ).sum(axis=1)


def assert_converged(points: np.ndarray, assignments: pd.DataFrame) -> None:
    """Assert that distances match the centroids, at least 99% of games are in their nearest cluster, and cluster sizes descend."""
    labels = assignments.cluster_id.to_numpy()
    distances = squared_distances(points, cluster_means(points, labels).to_numpy())
    assert assignments.sq_distance.to_numpy() == pytest.approx(
        distances[np.arange(len(labels)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert assignments.cluster_id.value_counts().sort_index().is_monotonic_decreasing


def roc_area(scores: pd.Series, labels: pd.Series) -> float:
    positives = scores[labels == 1].to_numpy()[:, None]
    negatives = scores[labels == 0].to_numpy()
    return ((positives > negatives) + (positives == negatives) / 2).mean()
