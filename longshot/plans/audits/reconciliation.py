"""Jobs that reconcile team names between the two sources and suggest crosswalk fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.jobs import job
from longshot.operators import names
from longshot.operators.quality import count_distinct_values
from longshot.operators.reshaping import union_with_label
from longshot.operators.spelling import suggest_matches
from longshot.plans.cleaning.steps import respelled_teams
from longshot.plans.study import Study
from longshot.rules import SIDE_PREFIXES
from longshot.runtime import create_local_df
from longshot.sources.tables import TableFolder


@job
def game_team_names(spark: SparkSession, source: str) -> DataFrame:
    """Count the occurrences of each team name in the clean games."""
    return names.count_name_occurrences(Study.of(spark, source).games)


@job
def game_distinct_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count distinct team ids, names and join keys for winners and losers in the clean games."""
    columns = [
        prefix + column
        for prefix in SIDE_PREFIXES
        for column in ("team_id", "team_name", "team_season")
    ]
    return count_distinct_values(Study.of(spark, source).games, columns)


@job
def unmatched_names(spark: SparkSession, source: str) -> DataFrame:
    """List the names in games and seeds that the provider does not know, even after the crosswalk."""
    study = Study.of(spark, source)
    tables = {"tournament_games": study.games, "tournament_seeds": study.seeds}
    return names.find_unmatched_by_table(tables, study.raw["raw_four_factors"])


@job
def mapping_distinct_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count distinct names before and after applying the crosswalk; a decrease means spellings were merged."""
    study = Study.of(spark, source)
    teams_by_column = {
        "w_team_name": study.results.selectExpr("w_team_id AS team_id", "season"),
        "l_team_name": study.results.selectExpr("l_team_id AS team_id", "season"),
        "team_name": study.seedings.select("team_id", "season"),
    }
    named_teams = union_with_label(teams_by_column, "column_name").join(
        respelled_teams(spark, source), "team_id", "left"
    )
    counts = named_teams.groupBy("column_name").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("listed_name").alias("n_before"),
        F.count_distinct("team_name").alias("n_after"),
        F.count_distinct("team_name", "season").alias("n_keys"),
    )
    return (
        create_local_df(spark, zip(teams_by_column), "column_name string")
        .join(counts, "column_name", "left")
        .fillna(0)
    )


@job
def crosswalk_audit(spark: SparkSession, source: str) -> DataFrame:
    """Flag crosswalk entries that are unused, map to an unknown name, form a chain or merge teams."""
    raw = TableFolder(spark, source)
    return names.crosswalk_audit(
        raw["name_crosswalk"], raw["team_list"], raw["raw_four_factors"]
    )


@job
def seed_source_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find team-seasons whose seed differs between the two sources."""
    study = Study.of(spark, source)
    return names.seed_source_conflicts(study.seeds, study.raw["raw_ratings"])


@job
def suggest_name_matches(
    spark: SparkSession, source: str, threshold: float = 0.5, best: int = 3
) -> DataFrame:
    """Suggest crosswalk entries by fuzzy matching each unmatched name against the provider's names."""
    provider_df = TableFolder(spark, source)["raw_four_factors"]
    return suggest_matches(unmatched_names(spark, source), provider_df, threshold, best)


@job
def resolve_name_chains(spark: SparkSession, source: str) -> DataFrame:
    """Resolve chained crosswalk entries to their final name and flag cycles."""
    return names.resolve_name_chains(TableFolder(spark, source)["name_crosswalk"])


@job
def resolve_team_identities(spark: SparkSession, source: str) -> DataFrame:
    """Group all spellings and former names of a team under one identity."""
    raw = TableFolder(spark, source)
    return names.resolve_team_identities(
        raw["team_list"], raw["name_crosswalk"], raw["raw_teams"]
    )


@job
def team_spells(spark: SparkSession, source: str) -> DataFrame:
    """Return each team's name, conference and coach history as season ranges."""
    return names.compute_team_spells(TableFolder(spark, source)["raw_teams"])
