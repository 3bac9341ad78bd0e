"""Jobs that compare winning and losing underdogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from longshot.features import COMPARED_MEASURES
from longshot.jobs import job
from longshot.models import bootstrap
from longshot.operators import distributions, outcomes
from longshot.operators.cleaning import filter_seasons
from longshot.plans.study import Study
from longshot.rules import STUDY_SEASONS


@job
def outcome_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute feature summary statistics, including exact quartiles, for winning and losing underdogs."""
    return outcomes.describe_features_by_outcome(
        Study.of(spark, source).underdog_games()
    )


@job
def outcome_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Compare each feature's mean, median and standard deviation between winning and losing underdogs."""
    return outcomes.outcome_comparison(outcome_profile(spark, source))


@job
def league_outcome_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute feature summary statistics, including exact quartiles, by league and underdog outcome."""
    return distributions.describe_features(
        Study.of(spark, source).underdog_games(), by=["league_id", "upset"]
    )


@job
def approx_feature_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate feature percentiles for winning and losing underdogs, in one pass with bounded memory."""
    return distributions.estimate_percentiles(Study.of(spark, source).underdog_games())


@job
def upset_rate_by_feature_decile(spark: SparkSession, source: str) -> DataFrame:
    """Compute the upset rate by decile of each feature."""
    return distributions.upset_rate_by_decile(Study.of(spark, source).underdog_games())


@job
def feature_significance(
    spark: SparkSession, source: str, level: float = 0.05
) -> DataFrame:
    """Test each feature for a statistically significant difference between winning and losing underdogs."""
    return outcomes.feature_significance(
        Study.of(spark, source).underdog_games(), level=level
    )


@job
def bootstrap_mean_gaps(
    spark: SparkSession, source: str, resamples: int = 500, seed: int = 42
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the differences in means between winning and losing underdogs."""
    games = Study.of(spark, source).underdog_games()
    return bootstrap.bootstrap_mean_gaps(
        games, "row_id", resamples=resamples, seed=seed
    )


@job
def pick_rule_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Backtest, per season, rules that pick the underdog whenever it is better on a single metric."""
    return outcomes.pick_rule_backtest(Study.of(spark, source).underdog_games())


@job
def measure_outcome_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Compare outcomes on raw measures instead of ranks, to check whether ranking introduces bias."""
    study = Study.of(spark, source)
    raw_tables = {
        name: filter_seasons(study.raw[f"raw_{name}"], STUDY_SEASONS)
        for name in COMPARED_MEASURES
    }
    return outcomes.compute_measure_gaps(
        study.underdog_games(), outcomes.compute_measure_zscores(raw_tables)
    )
