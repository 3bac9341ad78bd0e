"""Audits of table completeness, key integrity and bracket validity."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.jobs import job
from longshot.operators import quality
from longshot.operators.cleaning import clean_stat_table, filter_seasons
from longshot.operators.merging import upsert
from longshot.plans.study import Study
from longshot.rules import STUDY_SEASONS, TOURNAMENT_KEY
from longshot.runtime import new_shared_path
from longshot.schemas import RAW_SCHEMAS
from longshot.sources.tables import TableFolder
from longshot.sources.versioned import VersionedTable

STAT_TABLES = ("raw_ratings", "raw_four_factors", "raw_height")
PROVIDER_TABLES = (*STAT_TABLES, "raw_teams")


def _read_raw_tables(
    spark: SparkSession, source: str, table_names: Iterable[str]
) -> dict[str, DataFrame]:
    raw = TableFolder(spark, source)
    return {name: raw[name] for name in table_names}


def _key_by_short_name(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "games" if name == "game_results" else name.removeprefix("raw_"): df
        for name, df in tables.items()
    }


@job
def raw_table_extents(spark: SparkSession, source: str) -> DataFrame:
    """Return the row count, column count and season range of each raw table."""
    return quality.summarize_tables(_read_raw_tables(spark, source, RAW_SCHEMAS))


@job
def provider_season_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each provider table's rows per season, across all leagues."""
    return quality.count_rows_by_group(
        _key_by_short_name(_read_raw_tables(spark, source, PROVIDER_TABLES))
    )


@job
def season_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each raw table's rows per league and season, and flag tournaments missing from a statistics table."""
    tables = _key_by_short_name(
        _read_raw_tables(spark, source, ("game_results", "seedings", *PROVIDER_TABLES))
    )
    lacks_stats = F.expr(
        "n_games > 0 AND least(n_ratings, n_four_factors, n_height) = 0"
    )
    return quality.count_rows_by_group(tables, by=TOURNAMENT_KEY).withColumn(
        "lacks_stats", lacks_stats
    )


@job
def metric_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Report each rank column's completeness per season, to help choose the first season to analyse."""
    return quality.metric_coverage(_read_raw_tables(spark, source, STAT_TABLES))


@job
def approx_distinct_teams(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate per-season and cumulative distinct team name counts from stored sketches.

    Sketches for the seasons in `source` are upserted into the target, leaving other seasons unchanged,
    so a new season can be added without rescanning earlier ones.
    """
    sketch_table = VersionedTable(
        spark, f"{target or new_shared_path(spark, 'sketches')}/team_name_sketches"
    )
    sketches = quality.sketch_team_names(
        _read_raw_tables(spark, source, PROVIDER_TABLES)
    )
    if sketch_table.version:
        sketches = upsert(sketch_table.read(), sketches, ["table_name", "season"]).drop(
            "change_kind"
        )
    sketch_table.replace(sketches)
    return quality.estimate_distinct_teams(sketch_table.read())


@job
def key_violations(spark: SparkSession, source: str) -> DataFrame:
    """Check the clean tables for duplicate keys, null keys and teams missing from the team list."""
    study = Study.of(spark, source)
    stat_tables = {
        **study.stat_tables,
        "teams": clean_stat_table(study.raw["raw_teams"], "teams"),
    }
    return quality.key_violations(
        study.results, study.seeds, stat_tables, study.raw["team_list"]
    )


@job
def dropped_games(spark: SparkSession, source: str) -> DataFrame:
    """List games dropped by the statistics join, with the unmatched side, the table and the reason."""
    study = Study.of(spark, source, numbered=True)
    return quality.dropped_games(
        filter_seasons(study.games, STUDY_SEASONS), study.stat_tables
    )


@job
def tournament_format_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find tournaments whose size or results make their round labels unreliable."""
    return quality.tournament_format_audit(Study.of(spark, source).results)
