"""Jobs that build matchups and expose each intermediate stage between matchups and underdog games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.features import FEATURE_SETS, FEATURES
from longshot.jobs import job
from longshot.operators.matchups import (
    MATCHUP_COLUMNS,
    RANK_DIFFERENCES,
    ROLES,
    SIDE_RANKS,
    WIN_SHARES,
    has_all_features,
    has_underdog,
    is_not_seed_pair,
    reframe_underdog,
    select_features,
)
from longshot.operators.quality import preview_rows
from longshot.operators.upsets import compute_funnel
from longshot.plans.study import Study
from longshot.rules import STUDY_SEASONS, TOURNAMENT_KEY, Seasons

_GAME_COLUMNS = ("game_id", *TOURNAMENT_KEY, "round_name")


@job
def build_matchups(
    spark: SparkSession, source: str, seasons: Seasons = STUDY_SEASONS
) -> DataFrame:
    """Join both teams' ranks and records to each cleaned game and compute winner-minus-loser differences."""
    return (
        Study.of(spark, source, numbered=True)
        .matchups(seasons)
        .selectExpr(*MATCHUP_COLUMNS)
    )


@job
def preview_matchups(spark: SparkSession, source: str, rows: int = 5) -> DataFrame:
    """Return the first `rows` matchups, ordered by game id."""
    return preview_rows(build_matchups(spark, source), ["game_id"], rows)


@job
def matchup_ranks(spark: SparkSession, source: str) -> DataFrame:
    """Return the winner's and loser's ranks for each matchup."""
    return build_matchups(spark, source).selectExpr(
        "game_id", "w_team_season", "l_team_season", *SIDE_RANKS
    )


@job
def matchup_differences(spark: SparkSession, source: str) -> DataFrame:
    """Return the winner-minus-loser rank differences for each matchup."""
    return build_matchups(spark, source).selectExpr("game_id", *RANK_DIFFERENCES)


@job
def matchup_win_shares(spark: SparkSession, source: str) -> DataFrame:
    """Return both teams' season win rates for each matchup."""
    return build_matchups(spark, source).select("game_id", *WIN_SHARES)


@job
def analysed_matchups(spark: SparkSession, source: str) -> DataFrame:
    """Return the matchups used in the analysis, which excludes play-in games between two bottom seeds."""
    return (
        Study.of(spark, source, numbered=True)
        .contests()
        .select(*_GAME_COLUMNS, "w_seed", "l_seed", "upset")
    )


@job
def reframe_matchups(
    spark: SparkSession, source: str, seasons: Seasons = STUDY_SEASONS
) -> DataFrame:
    """Convert matchup features to underdog-minus-favorite differences to prevent target leakage."""
    reframed = Study.of(spark, source, numbered=True).reframed(seasons)
    return reframed.select(
        *_GAME_COLUMNS, *ROLES, *FEATURES, has_underdog().alias("is_underdog"), "upset"
    )


@job
def underdog_games(
    spark: SparkSession, source: str, seasons: Seasons = STUDY_SEASONS
) -> DataFrame:
    """Return the reframed matchups whose seed gap is large enough to define an underdog."""
    return (
        Study.of(spark, source, numbered=True)
        .underdog_games(seasons)
        .selectExpr(*_GAME_COLUMNS, *ROLES, *FEATURES, "upset")
    )


@job
def feature_table(
    spark: SparkSession, source: str, feature_set: str = "model"
) -> DataFrame:
    """Return only the reframed features and target for `feature_set`: 'model', 'curated', 'ranks' or 'differences'."""
    games = Study.of(spark, source, numbered=True).contests()
    return select_features(
        reframe_underdog(games, FEATURE_SETS["differences"]), FEATURE_SETS[feature_set]
    )


@job
def underdog_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count games and upsets at each stage, from the cleaned games to the clustering input."""
    study = Study.of(spark, source)
    always_true = F.lit(True)
    pre_join_stages = {"clean_games": always_true, "in_range": STUDY_SEASONS.contain()}
    post_join_stages = {
        "matchups": always_true,
        "reframed": is_not_seed_pair(),
        "underdog_games": has_underdog(),
        "model_games": has_all_features(),
    }
    return compute_funnel(study.seeded_games, pre_join_stages).union(
        compute_funnel(study.matchups(), post_join_stages, len(pre_join_stages) + 1)
    )
