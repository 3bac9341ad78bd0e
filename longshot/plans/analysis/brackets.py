"""Bracket-level upset analysis over all cleaned games. These jobs do not require team statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from longshot.jobs import job
from longshot.operators import upsets
from longshot.operators.cleaning import NO_SIDE_PREFIX, attach_names
from longshot.operators.upsets import ENTRANT_KEY
from longshot.plans.study import Study


@job
def upset_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute the game count, upset count and overall upset rate."""
    return upsets.upset_rate(Study.of(spark, source).seeded_games)


@job
def seed_pairing_upsets(spark: SparkSession, source: str) -> DataFrame:
    """Compute the upset rate and mean score margin for each pairing of favorite and underdog seeds."""
    return upsets.seed_pairing_upsets(Study.of(spark, source).seeded_games)


@job
def tournament_surprise(spark: SparkSession, source: str) -> DataFrame:
    """Compare each tournament's upset count with the count expected from its seed pairings."""
    return upsets.tournament_surprise(Study.of(spark, source).seeded_games)


@job
def upset_cube(spark: SparkSession, source: str) -> DataFrame:
    """Compute upset rates by league, season and round, with all subtotals and the grand total."""
    return upsets.upset_cube(Study.of(spark, source).seeded_games)


@job
def upset_gap_sensitivity(spark: SparkSession, source: str) -> DataFrame:
    """Show how upset counts and rates vary with the seed gap threshold that defines an upset."""
    return upsets.upset_gap_sensitivity(Study.of(spark, source).seeded_games)


@job
def cinderella_runs(spark: SparkSession, source: str, min_upsets: int = 2) -> DataFrame:
    """Find low seeds that upset at least `min_upsets` opponents in one tournament."""
    study = Study.of(spark, source)
    runs = upsets.cinderella_runs(study.seeded_games, min_upsets)
    return attach_names(runs, study.teams, NO_SIDE_PREFIX).select(
        *ENTRANT_KEY, "team_name", *runs.drop(*ENTRANT_KEY).columns
    )


@job
def coach_wins_over_seed(spark: SparkSession, source: str) -> DataFrame:
    """Compare each coach's tournament wins with the wins expected from their teams' seeds."""
    study = Study.of(spark, source)
    appearances = attach_names(
        upsets.count_seeded_team_wins(study.seeded_games), study.teams, NO_SIDE_PREFIX
    )
    return upsets.coach_wins_over_seed(appearances, study.raw["raw_ratings"])


@job
def elimination_chains(spark: SparkSession, source: str) -> DataFrame:
    """Trace each team's elimination chain to the champion and count the upsets along it."""
    return upsets.elimination_chains(Study.of(spark, source).seeded_games)
