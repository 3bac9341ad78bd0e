"""Reconcile team names between the results source and the statistics provider, using exact matching."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from longshot.operators.cleaning import canonicalize_names
from longshot.operators.graphs import find_connected_components, resolve_chains
from longshot.operators.joins import skew_safe_join
from longshot.operators.reshaping import union_by_name, union_with_label
from longshot.runtime import checkpoint

NAME_COLUMNS = ("team_name", "w_team_name", "l_team_name")
SPELL_ATTRIBUTES = ("team_name", "conf_short", "coach")


def count_name_occurrences(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each `team_name` across all name columns, as `n_uses`."""
    name_cols = [column for column in NAME_COLUMNS if column in df.columns]
    names = df.select(*by, F.explode(F.array(*name_cols)).alias("team_name")).filter(
        "team_name IS NOT NULL"
    )
    return names.groupBy(*by, "team_name").agg(F.count("*").alias("n_uses"))


def unmatched_names(
    names: DataFrame, provider: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `count_name_occurrences` rows with no match in `provider` on `team_name` and any `by` columns."""
    join_keys = [*by, "team_name"]
    return names.join(
        provider.select(join_keys).distinct(), join_keys, "left_anti"
    ).select(names.columns)


def find_unmatched_by_table(
    tables: Mapping[str, DataFrame], provider: DataFrame
) -> DataFrame:
    """Return the `unmatched_names` of each table, labeled with `table_name`."""
    names = union_with_label(
        {name: count_name_occurrences(df) for name, df in tables.items()}, "table_name"
    )
    return unmatched_names(names, provider)


def crosswalk_audit(
    crosswalk: DataFrame, team_list: DataFrame, provider: DataFrame
) -> DataFrame:
    """Report whether each mapping is used, has a known target, is an identity, chains to another or merges teams."""
    team_names = team_list.select("team_name")
    names_by_role = union_with_label(
        {
            "mapped": canonicalize_names(team_names, crosswalk),
            "known": provider.select("team_name"),
            "respelled": crosswalk.filter("results_name != stats_name").selectExpr(
                "results_name AS team_name"
            ),
        },
        "role",
    )
    target_stats = names_by_role.groupBy(F.col("team_name").alias("stats_name")).agg(
        F.expr("any(role = 'known') AS target_known"),
        F.expr("any(role = 'respelled') AS is_chained"),
        F.expr("count_if(role = 'mapped') AS n_teams_on_target"),
    )
    used_names = team_names.distinct().selectExpr(
        "team_name AS results_name", "true AS is_used"
    )
    return skew_safe_join(
        crosswalk.join(used_names, "results_name", "left"), target_stats, ["stats_name"]
    ).selectExpr(
        "results_name",
        "stats_name",
        "is_used IS TRUE AS is_used",
        "target_known IS TRUE AS target_known",
        "results_name = stats_name AS is_identity",
        "is_chained IS TRUE AS is_chained",
        "coalesce(n_teams_on_target, 0) AS n_teams_on_target",
    )


def seed_source_conflicts(seeds: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return rated team-seasons whose seed differs between the two sources, which may indicate a wrong name match."""
    join_keys = ["team_name", "season"]
    results_seeds = seeds.select(*join_keys, "team_id", "seed_num")
    provider_seeds = ratings.groupBy(*join_keys).agg(
        F.max("provider_seed").alias("provider_seed")
    )
    mismatched = (
        skew_safe_join(results_seeds, provider_seeds, join_keys, "inner")
        .filter("NOT seed_num <=> provider_seed")
        .distinct()
    )
    provider_only = provider_seeds.filter("provider_seed IS NOT NULL").join(
        results_seeds.select(join_keys).distinct(), join_keys, "left_anti"
    )
    conflict_type = (
        F.when(F.isnull("seed_num"), "provider_only")
        .when(F.isnull("provider_seed"), "results_only")
        .otherwise("different")
    )
    return union_by_name([mismatched, provider_only]).withColumn(
        "conflict", conflict_type
    )


def resolve_name_chains(crosswalk: DataFrame) -> DataFrame:
    """Resolve each name to its final spelling by following crosswalk mappings transitively."""
    edges = crosswalk.selectExpr(
        "results_name",
        "nullif(stats_name, results_name) AS respelled",
        "bigint(stats_name != results_name) AS n_hops",
    )
    chains = resolve_chains(edges, "results_name", "respelled", totals=["n_hops"])
    return chains.selectExpr(
        "results_name",
        "chain_end AS final_name",
        "n_hops",
        "chain_end IS NULL AS never_ends",
    )


def resolve_team_identities(
    team_list: DataFrame, crosswalk: DataFrame, provider_teams: DataFrame
) -> DataFrame:
    """Group names connected by crosswalk mappings or shared provider ids, identifying each group by its minimum name."""
    provider_names = checkpoint(
        provider_teams.select("team_name", "provider_team_id").distinct()
    )
    # Link each name to the minimum name for its id, so connecting them takes only one edge per name.
    min_names = provider_names.groupBy("provider_team_id").agg(
        F.min("team_name").alias("anchor")
    )
    provider_edges = skew_safe_join(
        provider_names, min_names, ["provider_team_id"], "inner"
    ).select("team_name", "anchor")
    components = find_connected_components(
        provider_edges.union(crosswalk.select("results_name", "stats_name"))
    )

    crosswalk_names = crosswalk.selectExpr(
        "explode(array(results_name, stats_name)) AS team_name"
    )
    all_names = union_by_name(
        [provider_names, team_list.select("team_name"), crosswalk_names]
    ).filter("team_name IS NOT NULL")
    members = checkpoint(
        skew_safe_join(
            all_names, components.withColumnRenamed("node", "team_name"), ["team_name"]
        ).selectExpr(
            "team_name",
            "provider_team_id",
            "coalesce(root, team_name) AS identity_name",
        )
    )
    component_sizes = members.groupBy("identity_name").agg(
        F.count_distinct("team_name").alias("n_names"),
        F.count_distinct("provider_team_id").alias("n_provider_ids"),
    )
    identities = skew_safe_join(
        members.select("team_name", "identity_name").distinct(),
        component_sizes,
        ["identity_name"],
    )
    return identities.select("team_name", "identity_name", "n_names", "n_provider_ids")


def compute_team_spells(
    provider_teams: DataFrame, attributes: Sequence[str] = SPELL_ATTRIBUTES
) -> DataFrame:
    """Return the ranges of consecutive seasons in which an attribute was unchanged for a provider id."""
    teams = provider_teams.filter("provider_team_id IS NOT NULL")
    group_cols = ("provider_team_id", "attribute", "attribute_value")
    season_attributes = (
        teams.unpivot(
            ["provider_team_id", "season"],
            list(attributes),
            "attribute",
            "attribute_value",
        )
        .filter("attribute_value IS NOT NULL")
        .distinct()
    )
    # Gaps and islands: seasons are unique per window partition, so season minus row number is constant within a run.
    island_id = F.col("season") - F.row_number().over(
        Window.partitionBy(*group_cols).orderBy("season")
    )
    season_ranges = (
        season_attributes.withColumn("run", island_id)
        .groupBy(*group_cols, "run")
        .agg(
            F.min("season").alias("first_season"), F.max("season").alias("last_season")
        )
    )
    latest_seasons = teams.groupBy("provider_team_id").agg(
        F.max("season").alias("newest_season")
    )
    return skew_safe_join(
        season_ranges, latest_seasons, ["provider_team_id"]
    ).selectExpr(
        *group_cols,
        "first_season",
        "last_season",
        "last_season = newest_season AS is_current",
    )
