"""Jobs that run each cleaning step separately on the full raw tables, for tracing the lineage of clean values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from longshot.jobs import job
from longshot.operators import cleaning
from longshot.plans.study import Study
from longshot.rules import CLEAN_SEASONS, TOSS_UP_GAP, TOURNAMENT_KEY, Seasons
from longshot.schemas import PRUNED_COLUMNS
from longshot.sources.tables import TableFolder

_RESULT_ID_COLUMNS = ("row_id", *TOURNAMENT_KEY)


@job
def results_in_seasons(
    spark: SparkSession, source: str, seasons: Seasons = CLEAN_SEASONS
) -> DataFrame:
    """Filter the raw results to a range of seasons."""
    return cleaning.filter_seasons(TableFolder(spark, source)["game_results"], seasons)


@job
def pruned_stat_table(
    spark: SparkSession, source: str, table: str = "ratings"
) -> DataFrame:
    """Return a provider table without its raw measures and request metadata columns."""
    return cleaning.prune_columns(
        TableFolder(spark, source).read_as_stored(f"raw_{table}"), PRUNED_COLUMNS[table]
    )


@job
def parsed_seedings(spark: SparkSession, source: str) -> DataFrame:
    """Return each seed code with its parsed seed and region."""
    return cleaning.parse_seeds(TableFolder(spark, source)["seedings"])


@job
def respelled_teams(spark: SparkSession, source: str) -> DataFrame:
    """Return each name in the team list before and after applying the crosswalk."""
    raw = TableFolder(spark, source)
    teams = raw["team_list"].selectExpr(
        "team_id", "team_name AS listed_name", "team_name"
    )
    return cleaning.canonicalize_names(teams, raw["name_crosswalk"])


@job
def result_seeds(spark: SparkSession, source: str) -> DataFrame:
    """Return the winner's and loser's seeds for each result."""
    return Study.of(spark, source).seeded_games.select(
        *_RESULT_ID_COLUMNS, "w_team_id", "w_seed", "l_team_id", "l_seed"
    )


@job
def result_names(spark: SparkSession, source: str) -> DataFrame:
    """Return the winner's and loser's names for each result, as listed by the results source."""
    study = Study.of(spark, source)
    named_results = cleaning.attach_names(study.results, study.raw["team_list"])
    return named_results.select(
        *_RESULT_ID_COLUMNS, "w_team_id", "w_team_name", "l_team_id", "l_team_name"
    )


@job
def result_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return the join keys used to match each result's winner and loser to the provider tables."""
    study = Study.of(spark, source)
    return study.with_names(study.results).select(
        *_RESULT_ID_COLUMNS, "w_team_season", "l_team_season"
    )


@job
def result_upsets(
    spark: SparkSession, source: str, toss_up_gap: int = TOSS_UP_GAP
) -> DataFrame:
    """Flag whether each result is an upset, using `toss_up_gap` as the seed difference threshold."""
    flagged = cleaning.flag_upsets(result_seeds(spark, source), toss_up_gap)
    return flagged.select(*_RESULT_ID_COLUMNS, "w_seed", "l_seed", "seed_diff", "upset")


@job
def result_rounds(spark: SparkSession, source: str) -> DataFrame:
    """Return the round assigned to each result."""
    return Study.of(spark, source).seeded_games.select(
        *_RESULT_ID_COLUMNS, "day_num", "round_name"
    )


@job
def result_game_ids(spark: SparkSession, source: str) -> DataFrame:
    """Map each game id to its raw source row."""
    return Study.of(spark, source, numbered=True).results.select(
        "game_id", *_RESULT_ID_COLUMNS, "day_num"
    )
