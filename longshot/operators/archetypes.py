"""Profile groups of underdog games, defined by k-means clusters or by any other column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from longshot.features import SEED_DIFF, WIN_PCT_DIFF, Z_SCORES
from longshot.functions.basics import constant, round_half_even
from longshot.functions.significance import chi_square_p_value
from longshot.functions.tournament import upset_aggregates
from longshot.operators.ordering import top_n_per_group
from longshot.operators.reshaping import label_features, aggregate_by_feature

CLUSTER_KEYS = ("cluster_id",)

# Minimum variance across centroids for a feature to qualify for each tier.
IMPORTANCE_TIERS = {"Primary separator": 0.8, "Secondary separator": 0.4}
LOWEST_TIER = "Minor separator"


def _upset_rate_pct() -> Column:
    return round_half_even(F.col("upset_rate") * 100, 1).alias("upset_rate_pct")


def _is_strength() -> Column:
    """Check whether a centroid's `z` favours the underdog: a better rank, higher win rate or smaller seed gap."""
    return F.expr(
        f"CASE feature WHEN '{WIN_PCT_DIFF}' THEN z > 0 WHEN '{SEED_DIFF}' THEN z <= 0 ELSE z < 0 END"
    )


def cluster_upset_rates(clustered: DataFrame) -> DataFrame:
    return (
        clustered.groupBy(*CLUSTER_KEYS)
        .agg(*upset_aggregates())
        .select("*", _upset_rate_pct())
    )


def compute_cluster_trends(clustered: DataFrame) -> DataFrame:
    """Return the game count, upset rate and `share` of the season's games for each cluster and season."""
    season_stats = clustered.groupBy(*CLUSTER_KEYS, "season").agg(*upset_aggregates())
    return season_stats.withColumn(
        "share", F.col("n_games") / F.sum("n_games").over(Window.partitionBy("season"))
    )


def compute_cluster_seed_means(clustered: DataFrame) -> DataFrame:
    means = (
        F.avg(column).alias(f"avg_{column}")
        for column in ("dog_seed", "fav_seed", SEED_DIFF)
    )
    return clustered.groupBy(*CLUSTER_KEYS).agg(F.count("*").alias("n_games"), *means)


def get_cluster_examples(clustered: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` most recent games in each cluster."""
    recent_games = top_n_per_group(
        clustered, CLUSTER_KEYS, [F.desc("season"), "game_id"], n, "example_no"
    )
    return recent_games.select(
        *CLUSTER_KEYS,
        "example_no",
        "game_id",
        "season",
        "dog_team",
        "dog_seed",
        "fav_team",
        "fav_seed",
        "upset",
    )


def compute_cluster_mean_zscores(
    scaled: DataFrame, by: Sequence[str] = CLUSTER_KEYS
) -> DataFrame:
    """Return one labelled row per group and feature, with the mean z-score `z` and the game and upset counts."""
    centroids = aggregate_by_feature(
        scaled, Z_SCORES, by, n_games="count(*)", n_upsets="sum(upset)", z="avg(value)"
    )
    return label_features(
        centroids.withColumn("feature", F.regexp_replace("feature", "^z_", ""))
    )


def get_top_cluster_features(
    centroids: DataFrame, n: int = 5, by: Sequence[str] = CLUSTER_KEYS
) -> DataFrame:
    """Return each centroid's top `n` features by absolute z-score, with their `direction`."""
    top_features = top_n_per_group(
        centroids, by, [F.abs("z").desc(), "feature_pos"], n, "feature_rank"
    )
    return top_features.withColumn("direction", F.expr("if(z > 0, 'up', 'down')"))


def build_cluster_descriptions(
    centroids: DataFrame, n: int = 3, by: Sequence[str] = CLUSTER_KEYS
) -> DataFrame:
    """Return each group's upset rate and a `description` listing its top `n` features as strong or weak."""
    top_features = get_top_cluster_features(centroids, n, by).withColumn(
        "is_strength", _is_strength()
    )
    label_sql = f"if(feature = '{SEED_DIFF}', if(is_strength, 'Small ', 'Large '), '') || feature_label"

    def format_line(heading: str, condition: str) -> Column:
        ranked_sql = f"sort_array(collect_list(struct(feature_rank, {label_sql} AS words)) FILTER (WHERE {condition}))"
        return F.expr(
            f"'{heading}: ' || nullif(array_join({ranked_sql}.words, ', '), '')"
        )

    return top_features.groupBy(*by, "n_games", "n_upsets").agg(
        F.expr("n_upsets / n_games AS upset_rate"),
        F.concat_ws(
            "\n",
            format_line("Strong", "is_strength"),
            format_line("Weak", "NOT is_strength"),
        ).alias("description"),
    )


def rank_clusters(descriptions: DataFrame) -> DataFrame:
    """Add a 1-based `rate_rank` by descending upset rate. Expects one row per cluster."""
    rate_window = Window.orderBy(F.desc("upset_rate"), *CLUSTER_KEYS)
    return descriptions.withColumn(
        "rate_rank", F.row_number().over(rate_window).cast("bigint")
    )


def name_clusters(
    descriptions: DataFrame, names: Mapping[int, str] | None = None
) -> DataFrame:
    """Add `archetype_name` from `names`, falling back to the cluster's description on a single line."""
    custom_name = constant(dict(names or {}), "map<string,string>")[
        F.col("cluster_id").cast("string")
    ]
    default_name = F.replace("description", F.lit("\n"), F.lit(" / "))
    return descriptions.withColumn(
        "archetype_name", F.coalesce(F.nullif(custom_name, F.lit("")), default_name)
    )


def feature_importance(centroids: DataFrame) -> DataFrame:
    """Rank features by the sample variance of their z-scores across centroids, unweighted by cluster size."""
    variances = centroids.groupBy("feature", "feature_pos", "feature_label").agg(
        F.var_samp("z").alias("importance")
    )
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "feature_pos"))
    return variances.withColumn("importance_rank", rank.cast("bigint")).drop(
        "feature_pos"
    )


def assign_importance_tiers(
    importance: DataFrame, tiers: Mapping[str, float] = IMPORTANCE_TIERS
) -> DataFrame:
    """Add `tier`, the first of `tiers` whose threshold the unrounded importance meets."""
    tier_exprs = (
        F.when(F.col("importance") >= threshold, tier)
        for tier, threshold in tiers.items()
    )
    return importance.withColumn("tier", F.coalesce(*tier_exprs, F.lit(LOWEST_TIER)))


def archetype_profiles(
    centroids: DataFrame, names: Mapping[int, str] | None = None
) -> DataFrame:
    """Return every centroid's features, with the ranks used to order them in a bar chart.

    `chart_side` treats every negative z-score as a strength. `polarity_side` matches the cluster
    descriptions, where a higher win rate counts as a strength.
    """
    clusters = name_clusters(
        rank_clusters(build_cluster_descriptions(centroids)), names
    )
    importance = feature_importance(centroids).select("feature", "importance_rank")

    def label_side(is_strength: Column) -> Column:
        return F.when(is_strength, "strength").otherwise("weakness")

    return (
        centroids.join(clusters.drop("n_games", "n_upsets"), list(CLUSTER_KEYS))
        .join(importance, "feature")
        .select(
            *CLUSTER_KEYS,
            *("archetype_name", "rate_rank", "n_games", _upset_rate_pct()),
            *("feature", "feature_label", "importance_rank", "z"),
            label_side(F.col("z") < 0).alias("chart_side"),
            label_side(_is_strength()).alias("polarity_side"),
        )
    )


def compute_cluster_significance(clustered: DataFrame) -> DataFrame:
    """Compare each cluster's upset count with the counts expected from the overall rate and from its seed gaps.

    Every row includes the result of Pearson's chi-square test of cluster by outcome. The windows
    run over pre-aggregated data, with at most one row per cluster and seed gap.
    """
    gap_stats = clustered.groupBy(*CLUSTER_KEYS, SEED_DIFF).agg(*upset_aggregates())
    gap_window = Window.partitionBy(SEED_DIFF)
    cluster_stats = (
        gap_stats.withColumn(
            "gap_rate",
            F.sum("n_upsets").over(gap_window) / F.sum("n_games").over(gap_window),
        )
        .groupBy(*CLUSTER_KEYS)
        .agg(
            F.sum("n_games").alias("n_games"),
            F.sum("n_upsets").alias("n_upsets"),
            F.expr("sum(n_games * gap_rate) AS expected_by_gap"),
        )
        .selectExpr(
            "*",
            "sum(n_upsets) OVER () / sum(n_games) OVER () AS rate",
            "count(*) OVER () - 1 AS dof",
        )
        .withColumn("expected_upsets", F.expr("n_games * rate"))
    )
    chi_square_term = (
        "try_divide(pow(n_upsets - expected_upsets, 2), expected_upsets * (1 - rate))"
    )
    with_chi_square = cluster_stats.withColumn(
        "chi_square", F.expr(f"if(dof > 0, sum({chi_square_term}) OVER (), NULL)")
    )
    return with_chi_square.select(
        *CLUSTER_KEYS,
        *("n_games", "n_upsets", "expected_upsets", "expected_by_gap", "chi_square"),
        chi_square_p_value(F.col("chi_square"), F.col("dof")).alias("p_value"),
    )
