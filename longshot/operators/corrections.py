"""Merge rules for applying refetched statistics and delivered files to the stored raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.functions.tournament import team_pair
from longshot.operators.merging import get_latest_by_key
from longshot.rules import STAT_KEY, TOURNAMENT_KEY
from longshot.sources.deliveries import (
    LINE_ORDER,
    RESULT_FILE_SPEC,
    TEAM_FILE_SPEC,
    filter_valid_lines,
)
from longshot.sources.responses import OBJECT_ORDER

RESULT_COLUMNS = ("league_id", *RESULT_FILE_SPEC.schema.names)
HAS_STAT_KEY = " AND ".join(f"{column} IS NOT NULL" for column in STAT_KEY)


def get_latest_stat_updates(versions: DataFrame) -> DataFrame:
    """Return the latest fetched row of a provider table for each team and season."""
    return get_latest_by_key(versions.filter(HAS_STAT_KEY), STAT_KEY, OBJECT_ORDER)


def filter_null_key_versions(versions: DataFrame) -> DataFrame:
    """Return the fetched rows that cannot be merged because their team or season is null."""
    return versions.filter(f"NOT ({HAS_STAT_KEY})")


def get_latest_team_updates(lines: DataFrame) -> DataFrame:
    """Return the latest valid line for each team from the validated lines of delivered team files."""
    return get_latest_by_key(filter_valid_lines(lines), TEAM_FILE_SPEC.key, LINE_ORDER)


def _build_result_versions(
    df: DataFrame, is_delivered: bool, arrival: str, batch: str, position: str
) -> DataFrame:
    precedence_sql = f"struct({is_delivered} AS is_line, {arrival} AS arrival, {batch} AS batch, {position} AS place)"
    return df.selectExpr(
        *RESULT_COLUMNS,
        f"{precedence_sql} AS precedence",
        "1L AS n_versions",
        f"{not is_delivered} AS was_stored",
    )


def build_stored_versions(results: DataFrame) -> DataFrame:
    """Convert rows of the results table to versioned game records."""
    return _build_result_versions(results, False, "received_at", "0L", "row_id")


def build_delivered_versions(lines: DataFrame) -> DataFrame:
    """Convert valid delivered result lines to versioned game records, which always take precedence over stored rows."""
    return _build_result_versions(filter_valid_lines(lines), True, *LINE_ORDER)


def merge_result_versions(versions: DataFrame) -> DataFrame:
    """Return the highest-precedence version of each game, with the game's total version count.

    The output can be fed back in as input, so deliveries can be merged in any order and in batches of any size.
    """
    games = versions.groupBy(*TOURNAMENT_KEY, *team_pair().values()).agg(
        F.max_by(F.struct(*RESULT_COLUMNS, "precedence"), "precedence").alias(
            "winning"
        ),
        F.sum("n_versions").alias("n_versions"),
        F.bool_or("was_stored").alias("was_stored"),
    )
    return games.select("winning.*", "n_versions", "was_stored")


def with_origin(merged_results: DataFrame) -> DataFrame:
    """Format `merge_result_versions` output for consumers, with `origin` set to 'stored', 'added' or 'replaced'."""
    origin_sql = "CASE WHEN NOT precedence.is_line THEN 'stored' WHEN was_stored THEN 'replaced' ELSE 'added' END"
    return merged_results.selectExpr(
        *RESULT_COLUMNS, "n_versions", f"{origin_sql} AS origin"
    )
