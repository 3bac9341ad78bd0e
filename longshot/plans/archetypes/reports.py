"""Jobs that cluster underdogs into archetypes and report on the clusters.

Clustering is deterministic for the same tables and settings, so separate runs of these jobs describe
the same cluster assignments. To get several reports from a single fit, use `ArchetypeReports`.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.features import Z_SCORES
from longshot.jobs import job
from longshot.models import archetypes as fitting
from longshot.models.kmeans import KMeansSettings
from longshot.models.scaling import ModelGames, standardize
from longshot.operators import archetypes
from longshot.operators.cleaning import filter_seasons
from longshot.operators.joins import skew_safe_join
from longshot.operators.ordering import add_group_row_number
from longshot.plans.study import Study
from longshot.rules import STUDY_SEASONS
from longshot.runtime import checkpoint
from longshot.sources.tables import resolve_output_folder

_SUMMARY_COLUMNS = ("n_games", "n_upsets", "upset_rate", "rate_rank", "description")


def model_games(spark: SparkSession, source: str) -> ModelGames:
    return standardize(Study.of(spark, source, numbered=True).underdog_games())


def load_model_games_with_row_ids(spark: SparkSession, source: str) -> ModelGames:
    """Load the model games with `row_id` as `game_id`, avoiding a global sort for jobs that do not output game ids."""
    return standardize(
        Study.of(spark, source).underdog_games().withColumnRenamed("row_id", "game_id")
    )


class ArchetypeReports:
    """Builds all archetype reports from a single k-means fit."""

    def __init__(self, games: ModelGames, settings: KMeansSettings):
        self.scaling = games.scaling
        self.clustered = fitting.kmeans_clusters(games, settings)

    @classmethod
    def of(
        cls, spark: SparkSession, source: str, settings: KMeansSettings
    ) -> ArchetypeReports:
        return cls(model_games(spark, source), settings)

    @cached_property
    def z_centres(self) -> DataFrame:
        return checkpoint(archetypes.compute_cluster_mean_zscores(self.clustered))

    def assignments(self) -> DataFrame:
        return self.clustered.select("game_id", "upset", "cluster_id", "sq_distance")

    def summary(self) -> DataFrame:
        return archetypes.rank_clusters(
            archetypes.build_cluster_descriptions(self.z_centres)
        ).select("cluster_id", *_SUMMARY_COLUMNS)

    def centres(self) -> DataFrame:
        centroids = self.scaling.restore_units(self.z_centres)
        return centroids.select(
            "cluster_id",
            "feature",
            "feature_pos",
            "feature_label",
            "n_games",
            "z",
            "raw_value",
        )

    def seed_means(self) -> DataFrame:
        return archetypes.compute_cluster_seed_means(self.clustered)

    def top_features(self, n: int = 5) -> DataFrame:
        ranked_features = archetypes.get_top_cluster_features(self.z_centres, n)
        return ranked_features.select(
            "cluster_id", "feature_rank", "feature", "feature_label", "z", "direction"
        )

    def examples(self, n: int = 10) -> DataFrame:
        return archetypes.get_cluster_examples(self.clustered, n)

    def importance(self) -> DataFrame:
        return archetypes.assign_importance_tiers(
            archetypes.feature_importance(self.z_centres)
        )

    def profiles(self, names: Mapping[int, str] | None = None) -> DataFrame:
        return archetypes.archetype_profiles(self.z_centres, names)


@job
def standardize_features(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Standardize the underdog game features to z-scores and write `feature_scaling` for the inverse transform."""
    scaled = model_games(spark, source)
    resolve_output_folder(spark, target, "scaling").write_parquet(
        "feature_scaling", scaled.scaling.table(spark)
    )
    return scaled.games.selectExpr("game_id", "upset", *Z_SCORES)


@job
def cluster_underdogs(
    spark: SparkSession, source: str, settings: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Cluster the underdog games into archetypes with k-means; the outcome is not used as a feature."""
    return ArchetypeReports.of(spark, source, settings).assignments()


@job
def underdog_archetypes(
    spark: SparkSession, source: str, settings: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Build the main report from the raw tables: each archetype's size, upset rate and description."""
    return ArchetypeReports.of(spark, source, settings).summary()


@job
def archetype_upset_rates(
    spark: SparkSession, source: str, settings: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Compute each archetype's game count, upset count and upset rate, including a percentage for display."""
    return archetypes.cluster_upset_rates(
        ArchetypeReports.of(spark, source, settings).clustered
    )


@job
def archetype_trends(
    spark: SparkSession, source: str, settings: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Compute each archetype's frequency and upset rate per season, to detect model drift."""
    return archetypes.compute_cluster_trends(
        ArchetypeReports.of(spark, source, settings).clustered
    )


@job
def archetype_ranking(
    spark: SparkSession,
    source: str,
    settings: KMeansSettings = KMeansSettings(),
    names: dict[int, str] | None = None,
) -> DataFrame:
    """Rank the archetypes by descending upset rate; `names` maps cluster ids to display names."""
    named_clusters = archetypes.name_clusters(
        underdog_archetypes(spark, source, settings), names
    )
    return named_clusters.select(
        "rate_rank", "cluster_id", "archetype_name", "n_games", "upset_rate"
    ).orderBy("rate_rank")


@job
def archetype_centers(
    spark: SparkSession, source: str, settings: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Return each archetype's centroid in z-scores and in the original feature units."""
    return ArchetypeReports.of(spark, source, settings).centres()


@job
def archetype_seed_means(
    spark: SparkSession, source: str, settings: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Compute each archetype's mean underdog seed, favorite seed and seed gap."""
    return ArchetypeReports.of(spark, source, settings).seed_means()


@job
def archetype_top_features(
    spark: SparkSession,
    source: str,
    settings: KMeansSettings = KMeansSettings(),
    features: int = 5,
) -> DataFrame:
    """Return each archetype's most distinctive features, with their direction."""
    return ArchetypeReports.of(spark, source, settings).top_features(features)


@job
def archetype_examples(
    spark: SparkSession,
    source: str,
    settings: KMeansSettings = KMeansSettings(),
    games: int = 10,
) -> DataFrame:
    """Return the most recent games for each archetype."""
    return ArchetypeReports.of(spark, source, settings).examples(games)


@job
def feature_importance(
    spark: SparkSession, source: str, settings: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Rank the features by how well they separate the archetypes and group them into three tiers."""
    return ArchetypeReports.of(spark, source, settings).importance()


@job
def archetype_profiles(
    spark: SparkSession,
    source: str,
    settings: KMeansSettings = KMeansSettings(),
    names: dict[int, str] | None = None,
) -> DataFrame:
    """Return chart data for each archetype's strengths and weaknesses; `names` maps cluster ids to display names."""
    return ArchetypeReports.of(spark, source, settings).profiles(names)


@job
def conference_underdog_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Rank conferences by upset rate and describe their underdogs in the same format as the archetypes."""
    ratings = filter_seasons(
        Study.of(spark, source).raw["raw_ratings"], STUDY_SEASONS
    ).filter("conf_short IS NOT NULL")
    conferences = ratings.selectExpr(
        "team_name AS dog_team", "season", "conf_short"
    ).distinct()
    games = skew_safe_join(
        load_model_games_with_row_ids(spark, source).games,
        conferences,
        ["dog_team", "season"],
        "inner",
    )
    conference_key = ("league_id", "conf_short")
    profiles = archetypes.build_cluster_descriptions(
        archetypes.compute_cluster_mean_zscores(games, conference_key),
        by=conference_key,
    )
    sort_keys = [F.desc("upset_rate"), F.desc("n_games"), "conf_short"]
    return add_group_row_number(profiles, ["league_id"], sort_keys, "rate_rank").select(
        *conference_key, *_SUMMARY_COLUMNS
    )
