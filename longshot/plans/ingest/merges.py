"""Jobs that maintain corrected copies of the raw tables.

The first run initializes the target from the raw table, and later runs merge into that target.
A run that fails midway leaves the target table unchanged. Corrections can arrive in any order
and may be removed from the source once they are merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.jobs import job
from longshot.operators import corrections
from longshot.operators.merging import deduplicate_by_key, upsert
from longshot.operators.reshaping import union_by_name
from longshot.plans.ingest.answers import parse_ratings_responses
from longshot.rules import FETCHED_SEASONS, STAT_KEY, Seasons
from longshot.runtime import checkpoint, new_shared_path, create_local_df, store
from longshot.sources.deliveries import (
    LINE_ORDER,
    RESULT_FILE_SPEC,
    TEAM_FILE_SPEC,
    filter_invalid_lines,
    validate_lines,
)
from longshot.sources.responses import OBJECT_ORDER
from longshot.sources.tables import TableFolder
from longshot.sources.versioned import VersionedTable


def upsert_into(
    target_table: VersionedTable,
    base_df: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Upsert into `target_table`, rewriting only the affected partitions.

    Each row stores the `order_by` values of its last update, and only a later update replaces it.
    Returns all rows of the table, with `change_kind` describing the effect of this merge.
    """
    updates = updates.withColumn("precedence", F.struct(*order_by))
    base_df = base_df.withColumn(
        "precedence", F.lit(None).cast(updates.schema["precedence"].dataType)
    )
    if target_table.version:
        updates = checkpoint(updates)
        base_df = target_table.read(target_table.partitions_of(updates)).select(
            base_df.columns
        )
    target_table.replace(
        upsert(base_df, updates, key, "precedence").withColumn(
            "merge_no", F.lit(target_table.version + 1)
        )
    )
    change_kind = F.when(
        F.col("merge_no") == target_table.version, F.col("change_kind")
    ).otherwise("unchanged")
    return (
        target_table.read()
        .withColumn("change_kind", change_kind)
        .drop("merge_no", "precedence")
    )


@job
def upsert_ratings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    seasons: Seasons = FETCHED_SEASONS,
) -> DataFrame:
    """Upsert refetched ratings by team and season, keeping the latest version."""
    target = target or new_shared_path(spark, "ratings")
    versions = checkpoint(parse_ratings_responses(spark, source, seasons))
    TableFolder(spark, target).write_parquet(
        "quarantined_ratings", corrections.filter_null_key_versions(versions)
    )
    base_df = deduplicate_by_key(TableFolder(spark, source)["raw_ratings"], STAT_KEY)
    target_table = VersionedTable(spark, f"{target}/ratings", partition_by="season")
    return upsert_into(
        target_table,
        base_df,
        corrections.get_latest_stat_updates(versions),
        STAT_KEY,
        OBJECT_ORDER,
    )


@job
def upsert_team_list(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert new and renamed teams from delivered files into the team list."""
    raw = TableFolder(spark, source)
    target = target or new_shared_path(spark, "team-list")
    lines = checkpoint(validate_lines(raw["csv_drops"], TEAM_FILE_SPEC))
    TableFolder(spark, target).write_parquet(
        "quarantined_team_lines", filter_invalid_lines(lines)
    )
    target_table = VersionedTable(spark, f"{target}/team_list")
    return upsert_into(
        target_table,
        raw["team_list"],
        corrections.get_latest_team_updates(lines),
        TEAM_FILE_SPEC.key,
        LINE_ORDER,
    )


@job
def merge_result_corrections(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge resent, corrected and late-arriving results into one current row per game.

    Each run processes only the files and results not yet applied, regardless of their timestamps.
    """
    raw = TableFolder(spark, source)
    target = target or new_shared_path(spark, "results")
    games = VersionedTable(spark, f"{target}/game_results", partition_by="season")
    ledger = VersionedTable(spark, f"{target}/applied")

    empty_ledger = create_local_df(spark, [], "file_id bigint, row_id bigint")
    applied_ids = (
        ledger.read(version=games.note["ledger"]) if games.version else empty_ledger
    )

    def filter_unapplied(df: DataFrame, id_column: str) -> DataFrame:
        return df.join(applied_ids.select(id_column).dropna(), id_column, "left_anti")

    lines = checkpoint(
        validate_lines(filter_unapplied(raw["csv_drops"], "file_id"), RESULT_FILE_SPEC)
    )
    results = checkpoint(filter_unapplied(raw["game_results"], "row_id"))
    if not (games.version and results.isEmpty() and lines.isEmpty()):
        versions = corrections.build_stored_versions(results).union(
            corrections.build_delivered_versions(lines)
        )
        if games.version:
            versions = versions.union(games.read(games.partitions_of(versions)))
        store(
            filter_invalid_lines(lines),
            f"{target}/quarantined_result_lines/merge_no={games.version + 1}",
        )
        ledger.replace(
            union_by_name(
                [
                    applied_ids,
                    lines.select("file_id").distinct(),
                    results.select("row_id"),
                ]
            )
        )
        # Record the ledger version in the games commit, so both updates take effect atomically.
        games.replace(
            corrections.merge_result_versions(versions), ledger=ledger.version
        )
    return corrections.with_origin(games.read())
