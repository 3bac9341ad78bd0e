"""Validate archetypes with cluster count comparison, walk-forward testing and bootstrap stability."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from longshot.functions.tournament import upset_aggregates
from longshot.models import kmeans
from longshot.models.kmeans import KMeansSettings, ClusteringProblem
from longshot.models.scaling import ModelGames, FeatureScaler, fit_scalers
from longshot.operators.ordering import top_n_per_group
from longshot.runtime import create_local_df

# Jaccard similarity thresholds for counting a cluster as recovered (at or above) or dissolved (at or
# below) in a refit (Hennig, "Cluster-wise assessment of cluster stability", 2007).
RECOVERY_THRESHOLD = 0.75
DISSOLUTION_THRESHOLD = 0.5


def compare_cluster_counts(
    model_games: ModelGames, k_values: Iterable[int], settings: KMeansSettings
) -> DataFrame:
    """Return the cost and mean silhouette for each k, skipping any k with too few distinct games."""
    points = kmeans.prepare_points(model_games.games)
    models = kmeans.fit(
        points,
        {k: ClusteringProblem(model_games.scaling, k) for k in k_values},
        settings,
    )
    valid_models = {
        k: model for k, model in sorted(models.items()) if len(model.sizes) == k
    }
    assignments = kmeans.assign(points, valid_models, with_silhouette=True)
    silhouettes = dict(assignments.groupBy("problem").avg("silhouette").collect())
    best_k = max(valid_models, key=silhouettes.get, default=None)
    return create_local_df(
        points.sparkSession,
        [
            (
                k,
                int(model.sizes.sum()),
                int(model.sizes.min()),
                model.costs.sum(),
                silhouettes[k],
                k == best_k,
            )
            for k, model in valid_models.items()
        ],
        "k bigint, n_games bigint, smallest_size bigint, cost double, silhouette double, is_best boolean",
    )


def validate_walk_forward(
    games: DataFrame, test_seasons: range, settings: KMeansSettings, min_games: int = 50
) -> DataFrame:
    """Return per-season Brier scores for archetype and base-rate upset forecasts trained on earlier seasons only.

    A season is tested if it has games and at least `min_games` came before it. The models for all
    seasons share the same passes over the data.
    """
    seasons = sorted(row.season for row in games.select("season").distinct().collect())
    later_seasons = F.filter(
        F.lit(list(test_seasons)), lambda test_season: test_season > F.col("season")
    )
    problems = {
        test_season: ClusteringProblem(
            scaler,
            settings.clusters,
            {season: 1 for season in seasons if season < test_season},
        )
        for test_season, scaler in fit_scalers(
            games.withColumn("tested", F.explode(later_seasons)), by="tested"
        ).items()
        if test_season in seasons and scaler.n_games >= min_games
    }
    points = kmeans.prepare_points(games, stratum="season", keep=["upset"])
    trained_models = kmeans.fit(points, problems, settings)
    scoring_models = {
        season: replace(
            model,
            anchors=model.centres,
            problem=replace(model.problem, weights={season: 1}),
        )
        for season, model in trained_models.items()
    }

    def aggregate_upsets(models: dict[int, kmeans.ClusteringResult]) -> DataFrame:
        return (
            kmeans.assign(points, models, ["upset"])
            .groupBy("problem", "cluster_id")
            .agg(*upset_aggregates())
        )

    forecasts = aggregate_upsets(trained_models).selectExpr(
        "problem",
        "cluster_id",
        "upset_rate AS forecast",
        "sum(n_games) OVER (PARTITION BY problem) AS n_train",
        "sum(n_upsets) OVER (PARTITION BY problem) / sum(n_games) OVER (PARTITION BY problem) AS base_rate",
    )
    brier_template = "sum(n_upsets * pow(1 - {0}, 2) + (n_games - n_upsets) * pow({0}, 2)) / sum(n_games)"
    return (
        aggregate_upsets(scoring_models)
        .join(forecasts, ["problem", "cluster_id"])
        .groupBy(F.col("problem").alias("season"), "n_train", "base_rate")
        .agg(
            F.sum("n_games").alias("n_test"),
            F.expr(brier_template.format("base_rate")).alias("brier_base"),
            F.expr(brier_template.format("forecast")).alias("brier_archetype"),
        )
        .select(
            "season", "n_train", "n_test", "base_rate", "brier_base", "brier_archetype"
        )
    )


def evaluate_cluster_stability(
    clustered: DataFrame,
    scaler: FeatureScaler,
    settings: KMeansSettings,
    refits: int = 20,
) -> DataFrame:
    """Measure each cluster's stability by refitting on bootstrap samples of the seasons.

    Every refit labels all games using the original scaler. Each cluster is matched to the refit
    cluster with the highest Jaccard similarity, and keeps its name if the mean similarity reaches
    `RECOVERY_THRESHOLD`.
    """
    season_counts = dict(sorted(clustered.groupBy("season").count().collect()))
    rng = np.random.default_rng(settings.seed)
    samples = [
        Counter(rng.choice(list(season_counts), len(season_counts)).tolist())
        for _ in range(refits)
    ]
    problems = {
        refit_id: ClusteringProblem(
            replace(scaler, n_games=sum(season_counts[season] for season in sample)),
            settings.clusters,
            sample,
        )
        for refit_id, sample in enumerate(samples)
    }
    models = kmeans.fit(
        kmeans.prepare_points(clustered, stratum="season"), problems, settings
    )
    scoring_models = {
        refit_id: replace(
            model,
            problem=replace(model.problem, weights=dict.fromkeys(season_counts, 1)),
        )
        for refit_id, model in models.items()
    }
    passthrough_columns = ["original", "upset"]
    points = kmeans.prepare_points(
        clustered.withColumnRenamed("cluster_id", "original"),
        "season",
        passthrough_columns,
    )
    assignments = kmeans.assign(points, scoring_models, passthrough_columns)
    overlaps = assignments.groupBy("problem", "original", "cluster_id").agg(
        *upset_aggregates()
    )

    original_window = Window.partitionBy("problem", "original")
    refit_window = Window.partitionBy("problem", "cluster_id")
    union_size = (
        F.sum("n_games").over(original_window)
        + F.sum("n_games").over(refit_window)
        - F.col("n_games")
    )
    similarities = overlaps.withColumns(
        {
            "overlap": F.col("n_games") / union_size,
            "refit_rate": F.sum("n_upsets").over(refit_window)
            / F.sum("n_games").over(refit_window),
        }
    )
    best_matches = top_n_per_group(
        similarities,
        ["problem", "original"],
        [F.desc("overlap"), "cluster_id"],
        1,
        "place",
    )
    return best_matches.groupBy(F.col("original").alias("cluster_id")).agg(
        F.count("*").alias("n_refits"),
        F.count_if(F.col("overlap") >= RECOVERY_THRESHOLD).alias("n_recovered"),
        F.count_if(F.col("overlap") <= DISSOLUTION_THRESHOLD).alias("n_dissolved"),
        F.avg("overlap").alias("mean_overlap"),
        F.min("overlap").alias("min_overlap"),
        F.min("refit_rate").alias("min_upset_rate"),
        F.max("refit_rate").alias("max_upset_rate"),
        (F.avg("overlap") >= RECOVERY_THRESHOLD).alias("keeps_name"),
    )
