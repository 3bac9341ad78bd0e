"""Principal component analysis (PCA) of the standardized features."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from longshot.features import FEATURES
from longshot.operators.matchups import has_all_features
from longshot.operators.profiling import compute_correlation_matrix
from longshot.runtime import create_local_df


def compute_principal_components(underdog_games: DataFrame) -> DataFrame:
    """Return all principal components of the games with no missing features, by descending variance.

    The covariance matrix of the z-scores equals the feature correlation matrix, so one pass over the
    unscaled games is enough. Each component's sign is chosen so that its largest-magnitude loading
    is positive. The result is empty if every feature has zero variance.
    """
    _, correlations = compute_correlation_matrix(
        underdog_games.filter(has_all_features()), FEATURES
    )
    variances, eigenvectors = np.linalg.eigh(np.nan_to_num(correlations))
    variances = np.maximum(variances[::-1], 0)
    components = []
    if variances.any():
        shares = variances / variances.sum()
        loadings = [
            vector * np.sign(max(vector, key=abs)) for vector in eigenvectors.T[::-1]
        ]
        components = zip(
            range(1, len(FEATURES) + 1),
            variances,
            shares,
            shares.cumsum(),
            loadings,
            strict=True,
        )
    return create_local_df(
        underdog_games.sparkSession,
        components,
        "component bigint, explained_variance double, variance_share double, cumulative_share double, "
        "loadings array<double>",
    )
