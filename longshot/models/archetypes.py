"""Cluster underdogs into archetypes and assign unseen games to them."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.functions.basics import constant
from longshot.models import kmeans
from longshot.models.kmeans import KMeansSettings, ClusteringProblem, ClusteringResult
from longshot.models.lloyd import N_BANDS, LloydState
from longshot.models.scaling import (
    ModelGames,
    FeatureScaler,
    scale_games,
    materialize_games,
)
from longshot.operators.matchups import has_all_features
from longshot.sources.storage import Journal

log = logging.getLogger(__name__)


def _assign_clusters(games: DataFrame, result: ClusteringResult | None) -> DataFrame:
    if result is None:
        return kmeans.with_nearest_cluster(games, [], np.empty(0), np.empty(0))
    z_scores = result.problem.scaling.z_scores
    return kmeans.with_nearest_cluster(
        games, result.cluster_ids.tolist(), result.anchors, result.centres, z_scores
    )


def kmeans_clusters(
    model_games: ModelGames, settings: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Run k-means and add `cluster_id` (0-based, by descending cluster size) and `sq_distance` to the centroid."""
    points = kmeans.prepare_points(
        model_games.games, features=model_games.scaling.features
    )
    results = kmeans.fit(
        points, {0: ClusteringProblem(model_games.scaling, settings.clusters)}, settings
    )
    return _assign_clusters(model_games.games, results.get(0))


def cluster_feature_sets(
    underdog_games: DataFrame,
    feature_sets: Mapping[str, Sequence[str]],
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Cluster the games once per named `feature_set`, sharing passes over the data.

    Each set uses the games that have all of its features, and returns no rows if any cluster is empty.
    """
    features = list(
        dict.fromkeys(feature for subset in feature_sets.values() for feature in subset)
    )
    materialized = materialize_games(underdog_games, features)
    problems = {}
    for key, (name, subset) in enumerate(feature_sets.items()):
        scaled = scale_games(materialized, subset)
        log.info(
            "Set %s has %s and leaves out %d games",
            name,
            ", ".join(subset),
            scaled.n_left_out,
        )
        problems[key] = ClusteringProblem(scaled.scaling, settings.clusters)
    points = kmeans.prepare_points(materialized, keep=["upset"], features=features)
    results = kmeans.fit(points, problems, settings)
    valid_results = {
        key: result
        for key, result in results.items()
        if len(result.sizes) == settings.clusters
    }
    set_name = constant(list(feature_sets), "array<string>")[
        F.col("problem").cast("int")
    ]
    assigned = kmeans.assign(points, valid_results, ["game_id", "upset"])
    return assigned.select(
        set_name.alias("feature_set"), "game_id", "upset", "cluster_id", "sq_distance"
    )


def refine_seed_bands(model_games: ModelGames, max_iterations: int = 20) -> DataFrame:
    """Run deterministic k-means, using each game's seed band (`start_cluster`) as its initial assignment."""
    games = model_games.games.withColumn("start_cluster", kmeans.seed_band())
    scaler = model_games.scaling
    if not scaler.n_games:
        return _assign_clusters(games, None)
    problem = ClusteringProblem(scaler, N_BANDS)
    state = LloydState.from_bands_alone(len(scaler.features), max_iterations)
    kmeans.run(
        kmeans.prepare_points(games, features=scaler.features), {0: problem}, {0: state}
    )
    return _assign_clusters(
        games, ClusteringResult(problem, *state.cheapest(by_size=False))
    )


@dataclass(frozen=True)
class ArchetypeModel:
    """Fitted scoring parameters: the scaler, and each archetype's centroid and upset rate indexed by `cluster_id`."""

    scaling: FeatureScaler
    centres: list[list[float]]
    upset_rates: list[float]

    @classmethod
    def fit(
        cls, model_games: ModelGames, settings: KMeansSettings = KMeansSettings()
    ) -> ArchetypeModel:
        clusters = kmeans_clusters(model_games, settings).groupBy("cluster_id")
        centroid = F.array(*map(F.avg, model_games.scaling.z_scores))
        cluster_stats = sorted(
            clusters.agg(
                centroid.alias("centre"), F.avg("upset").alias("rate")
            ).collect()
        )
        return cls(
            model_games.scaling,
            [row.centre for row in cluster_stats],
            [row.rate for row in cluster_stats],
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to `model_dir` as a new version."""
        Journal(spark, model_dir).add(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ArchetypeModel | None:
        """Load the latest model version from `model_dir`, or return None if there is none."""
        saved = Journal(spark, model_dir).read()
        if not saved:
            return None
        scaler = FeatureScaler(**saved["scaling"])
        return cls(
            replace(scaler, features=tuple(scaler.features)),
            saved["centres"],
            saved["upset_rates"],
        )

    def score(self, underdog_games: DataFrame) -> DataFrame:
        """Add `cluster_id`, `sq_distance` and `past_upset_rate` to a batch or streaming DataFrame of games.

        Games with missing features are dropped.
        """
        scaled = self.scaling.standardize(
            underdog_games.filter(has_all_features(self.scaling.features))
        )
        centroids = np.array(self.centres)
        assigned = kmeans.with_nearest_cluster(
            scaled, range(len(centroids)), centroids, centroids, self.scaling.z_scores
        )
        rates = constant(self.upset_rates, "array<double>")
        return assigned.withColumn(
            "past_upset_rate", rates[F.col("cluster_id").cast("int")]
        )
