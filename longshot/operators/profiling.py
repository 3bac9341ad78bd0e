"""Validate and profile features before modelling."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, LongType, NumericType

from longshot.batches import sum_batches, to_matrix
from longshot.features import CURATED_DIFFERENCES, DIFFERENCES, FEATURES
from longshot.operators.reshaping import label_features, aggregate_by_feature
from longshot.runtime import create_local_df

# A variance below this fraction of the mean square is treated as rounding error on a constant feature.
_ROUNDING_TOLERANCE = 1e-12


def _nan_as_null(games: DataFrame) -> DataFrame:
    float_cols = [
        field.name
        for field in games.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return games.withColumns(
        {name: F.expr(f"nanvl({name}, NULL)") for name in float_cols}
    )


def count_nulls(games: DataFrame, features: Sequence[str] = DIFFERENCES) -> DataFrame:
    """Count the missing values (null or NaN) for each feature."""
    counts = aggregate_by_feature(
        games, features, n_games="count(*)", n_missing="count(*) - count(value)"
    )
    return counts.withColumn("missing_share", F.try_divide("n_missing", "n_games"))


def validate_features(
    games: DataFrame, features: Sequence[str] = DIFFERENCES, target: str = "upset"
) -> DataFrame:
    """Check that the features are numeric with no missing values and that the target is a bigint 0 or 1.

    Types are read from the DataFrame's schema. Failed checks are returned as rows instead of raising.
    """
    types = {field.name: field.dataType for field in games.schema}
    is_binary = (
        f"{target} IN (0, 1)" if isinstance(types[target], LongType) else "false"
    )
    checks = {
        "no_missing_features": (
            "count(*)",
            f"count_if({' OR '.join(f'{name} IS NULL' for name in features)})",
        ),
        "numeric_features": (
            len(features),
            sum(not isinstance(types[name], NumericType) for name in features),
        ),
        "binary_target": ("count(*)", f"count(*) - count_if({is_binary})"),
    }
    check_structs = ", ".join(
        f"struct('{name}' AS check_name, bigint({n_checked}) AS n_checked, bigint({n_failing}) AS n_failing)"
        for name, (n_checked, n_failing) in checks.items()
    )
    results = (
        _nan_as_null(games)
        .agg(F.expr(f"array({check_structs}) AS checks"))
        .select(F.inline("checks"))
    )
    return results.withColumn("passed", F.col("n_failing") == 0)


def feature_means(games: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    means = label_features(
        aggregate_by_feature(
            games, features, n_values="count(value)", mean_value="avg(value)"
        )
    )
    return means.select(
        "feature", "feature_pos", "feature_label", "n_values", "mean_value"
    )


def compute_correlation_matrix(
    games: DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise-complete observation counts and Pearson correlations (NaN if either feature is constant).

    Sums four small matrix products in a single pass. This is numerically accurate for difference
    features, whose means are never large relative to their standard deviations.
    """

    def compute_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
        values = to_matrix(batch, features)
        valid_mask = (~np.isnan(values)).astype(float)
        filled = np.nan_to_num(values)
        return np.stack(
            [
                valid_mask.T @ valid_mask,
                filled.T @ valid_mask,
                np.square(filled).T @ valid_mask,
                filled.T @ filled,
            ]
        )

    counts, sums, sum_squares, cross_products = sum_batches(
        games.selectExpr(*features),
        compute_partial_sums,
        (4, len(features), len(features)),
    )
    scaled_variances = counts * sum_squares - np.square(sums)
    scaled_variances[scaled_variances <= _ROUNDING_TOLERANCE * counts * sum_squares] = (
        np.nan
    )
    correlations = np.clip(
        (counts * cross_products - sums * sums.T)
        / np.sqrt(scaled_variances * scaled_variances.T),
        -1,
        1,
    )
    np.fill_diagonal(correlations, np.sign(correlations.diagonal()))
    return counts.astype(np.int64), correlations


def feature_correlations(
    games: DataFrame,
    features: Sequence[str] = DIFFERENCES,
    curated: Sequence[str] = CURATED_DIFFERENCES,
) -> DataFrame:
    """Return the output of `compute_correlation_matrix` as a DataFrame with one row per ordered feature pair."""
    counts, correlations = compute_correlation_matrix(games, features)
    cells = zip(
        product(features, repeat=2), counts.flat, correlations.flat, strict=True
    )
    return create_local_df(
        games.sparkSession,
        [
            (a, b, n, None if np.isnan(value) else value, a in curated and b in curated)
            for (a, b), n, value in cells
        ],
        "feature_a string, feature_b string, n_pairs bigint, correlation double, both_curated boolean",
    )


def prune_collinear(
    correlations: DataFrame, ranked_features: Sequence[str], threshold: float = 0.75
) -> DataFrame:
    """Greedily select features in order, rejecting any whose absolute correlation with a selected one reaches `threshold`.

    `correlations` is the output of `feature_correlations`, whose size depends only on the number of features.
    """
    corr_by_pair = {
        (row.feature_a, row.feature_b): row.correlation
        for row in correlations.collect()
    }
    selected, results = [], []
    for rank, feature in enumerate(ranked_features, start=1):
        selected_corrs = [
            (other, corr_by_pair[feature, other])
            for other in selected
            if corr_by_pair[feature, other] is not None
        ]
        most_correlated, correlation = max(
            selected_corrs, key=lambda pair: abs(pair[1]), default=(None, None)
        )
        is_selected = correlation is None or abs(correlation) < threshold
        if is_selected:
            selected.append(feature)
        results.append((feature, rank, most_correlated, correlation, is_selected))
    schema = "feature string, turn bigint, nearest_kept string, correlation double, is_kept boolean"
    return create_local_df(correlations.sparkSession, results, schema)
