"""Feature validation and profiling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from longshot.features import CURATED_DIFFERENCES, DIFFERENCES, FEATURES
from longshot.jobs import job
from longshot.models.components import compute_principal_components
from longshot.operators import distributions, profiling
from longshot.operators.reshaping import label_features
from longshot.plans.study import Study


@job
def feature_null_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count nulls in each difference feature across the analysed matchups."""
    return profiling.count_nulls(Study.of(spark, source).contests())


@job
def model_feature_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Count the nulls that exclude underdog games from the models, per feature and with display labels."""
    return label_features(
        profiling.count_nulls(Study.of(spark, source).underdog_games(), FEATURES)
    )


@job
def validate_features(spark: SparkSession, source: str) -> DataFrame:
    """Check that difference features are non-null and numeric and the target is binary, without raising on failure."""
    return profiling.validate_features(Study.of(spark, source).contests())


@job
def feature_histograms(spark: SparkSession, source: str, bins: int = 20) -> DataFrame:
    """Compute an equal-width histogram of each winner-minus-loser difference."""
    return distributions.feature_histograms(
        Study.of(spark, source).contests(), bins=bins
    )


@job
def feature_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute the correlation matrix of all difference features, flagging the pairs used by the models."""
    return profiling.feature_correlations(Study.of(spark, source).contests())


@job
def prune_collinear_features(
    spark: SparkSession, source: str, limit: float = 0.75
) -> DataFrame:
    """Prune highly correlated difference features, prioritizing the curated ones, and report why each was dropped."""
    priority_order = list(dict.fromkeys([*CURATED_DIFFERENCES, *DIFFERENCES]))
    return profiling.prune_collinear(
        feature_correlations(spark, source), priority_order, limit
    )


@job
def feature_means(spark: SparkSession, source: str) -> DataFrame:
    """Return each model feature's label and underdog-minus-favorite mean; underdogs should mostly rank worse."""
    return profiling.feature_means(Study.of(spark, source).reframed())


@job
def feature_pca(spark: SparkSession, source: str) -> DataFrame:
    """Compute the principal components of the underdog game features and their explained variance."""
    return compute_principal_components(Study.of(spark, source).underdog_games())
