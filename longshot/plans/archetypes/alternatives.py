"""Alternative clustering and forecasting models for underdogs, and archetype validation jobs."""

from __future__ import annotations

import logging

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.features import DIFFERENCES, LEADING_FEATURES, SEED_DIFF
from longshot.jobs import job
from longshot.models import archetypes, validation
from longshot.models.forest import (
    ForestSettings,
    calibrate_probabilities,
    evaluate_forecast,
    train_forest,
    predict_upset_probabilities,
)
from longshot.models.kmeans import KMeansSettings
from longshot.models.leagues import cluster_each_league
from longshot.models.logistic import compute_odds_ratios
from longshot.models.neighbours import find_similar_games
from longshot.operators.archetypes import compute_cluster_significance
from longshot.operators.matchups import filter_underdogs, reframe_underdog
from longshot.plans.analysis.features import prune_collinear_features
from longshot.plans.archetypes.reports import (
    ArchetypeReports,
    model_games,
    load_model_games_with_row_ids,
)
from longshot.plans.study import Study
from longshot.sources.tables import resolve_output_folder

log = logging.getLogger(__name__)


@job
def archetype_significance(
    spark: SparkSession, source: str, settings: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Test whether upset rates differ significantly between archetypes, with and without controlling for seed gap."""
    return compute_cluster_significance(
        archetypes.kmeans_clusters(model_games(spark, source), settings)
    )


@job
def choose_cluster_count(
    spark: SparkSession,
    source: str,
    settings: KMeansSettings = KMeansSettings(),
    most_clusters: int = 8,
) -> DataFrame:
    """Compare k-means cost and silhouette score for k from 2 to `most_clusters`."""
    return validation.compare_cluster_counts(
        model_games(spark, source), range(2, most_clusters + 1), settings
    )


@job
def walk_forward_backtest(
    spark: SparkSession,
    source: str,
    settings: KMeansSettings = KMeansSettings(),
    first_tested: int = 2020,
    last_tested: int = 2024,
) -> DataFrame:
    """Test whether archetypes fitted on earlier seasons predict the next season's upsets better than the base rate."""
    return validation.validate_walk_forward(
        model_games(spark, source).games, range(first_tested, last_tested + 1), settings
    )


@job
def archetype_stability(
    spark: SparkSession,
    source: str,
    settings: KMeansSettings = KMeansSettings(),
    refits: int = 20,
) -> DataFrame:
    """Refit on resampled seasons and report which archetypes are stable enough to keep their names.

    For each archetype, return its Jaccard similarity to the best-matching cluster across refits, how
    often it was recovered or dissolved, and the range of that cluster's upset rate.
    """
    reports = ArchetypeReports.of(spark, source, settings)
    stability = validation.evaluate_cluster_stability(
        reports.clustered, reports.scaling, settings, refits
    )
    return (
        reports.summary()
        .select("cluster_id", "description", "n_games", "upset_rate")
        .join(stability, "cluster_id")
    )


@job
def refine_seed_bands(spark: SparkSession, source: str, passes: int = 20) -> DataFrame:
    """Fit archetypes deterministically by initializing k-means from five seed gap bands."""
    assignments = archetypes.refine_seed_bands(model_games(spark, source), passes)
    return assignments.select("game_id", "start_cluster", "cluster_id", "sq_distance")


@job
def cluster_chosen_features(
    spark: SparkSession,
    source: str,
    settings: KMeansSettings = KMeansSettings(),
    feature_sets: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Fit archetypes on each named feature set to measure their sensitivity to feature selection.

    The default sets are 'all', 'pruned' (collinear features removed) and 'leading' (the four leading features).
    """
    available_features = [SEED_DIFF, *DIFFERENCES]
    if feature_sets is None:
        retained_features = [
            row.feature
            for row in prune_collinear_features(spark, source).collect()
            if row.is_kept
        ]
        feature_sets = {
            "all": available_features,
            "pruned": retained_features,
            "leading": list(LEADING_FEATURES),
        }
    for name, features in feature_sets.items():
        if not features or len(set(features) & set(available_features)) < len(features):
            raise ValueError(
                f"Set {name} must name different features out of {', '.join(available_features)}"
            )
    games = filter_underdogs(
        reframe_underdog(Study.of(spark, source, numbered=True).matchups(), DIFFERENCES)
    )
    return archetypes.cluster_feature_sets(games, feature_sets, settings)


@job
def league_archetypes(
    spark: SparkSession, source: str, settings: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Fit archetypes separately for each league with at least 50 distinct games."""
    return cluster_each_league(model_games(spark, source).games, settings)


@job
def similar_underdogs(spark: SparkSession, source: str, matches: int = 5) -> DataFrame:
    """Find each underdog game's nearest neighbours in earlier seasons, with their outcomes."""
    return find_similar_games(model_games(spark, source), matches)


@job
def upset_logistic(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each feature's upset odds ratio by logistic regression, controlling for the other features."""
    return compute_odds_ratios(load_model_games_with_row_ids(spark, source))


@job
def upset_forest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: ForestSettings = ForestSettings(),
    first_tested: int = 2022,
) -> DataFrame:
    """Train a random forest on earlier seasons and predict upset probabilities for the held-out seasons.

    Probabilities are calibrated, preserving their order, so that their mean matches the training upset rate.
    Writes the model (`forest`), the saved model's predictions (`forecasts`) and their metrics (`quality`) to `target`.
    """
    output = resolve_output_folder(spark, target, "forest")
    games = model_games(spark, source).games
    is_held_out = F.col("season") >= first_tested
    if model := train_forest(games.filter(~is_held_out), settings):
        model.write().overwrite().save(f"{output.path}/forest")
        model = RandomForestClassificationModel.load(f"{output.path}/forest")
    train_upset_rate = games.filter(~is_held_out).agg(F.avg("upset")).first()[0]
    predictions = calibrate_probabilities(
        predict_upset_probabilities(model, games.filter(is_held_out)), train_upset_rate
    )
    columns = ("game_id", "season", "upset", "upset_probability")
    forecasts = output.write_parquet(
        "forecasts", predictions.select(*columns, "seed_diff")
    )
    for metrics in output.write_parquet(
        "quality", evaluate_forecast(forecasts)
    ).collect():
        log.info("Held-out quality: %s", metrics.asDict())
    return forecasts.select(*columns)
