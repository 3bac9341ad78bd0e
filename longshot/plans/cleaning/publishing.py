"""Jobs that publish the clean CSV files as catalog tables for analysts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.features import COMPARED_MEASURES
from longshot.jobs import job
from longshot.operators.cleaning import filter_seasons
from longshot.operators.matchups import (
    MATCHUP_COLUMNS,
    build_matchups,
    build_team_profiles,
)
from longshot.operators.reshaping import union_with_label
from longshot.plans.cleaning.tables import write_clean_tables
from longshot.rules import STUDY_SEASONS
from longshot.runtime import new_fallback_output_path, run_concurrently
from longshot.schemas import CLEAN_SCHEMAS
from longshot.sources.catalog import Database
from longshot.sources.tables import TableFolder, scan_csv

DEFAULT_DATABASE = "longshot"
PUBLISHED_TABLES = (*CLEAN_SCHEMAS, "matchups")


@job
def publish_clean_folder(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    database: str = DEFAULT_DATABASE,
    missing_ok: bool = False,
) -> DataFrame:
    """Overwrite the six catalog tables from clean CSV files, build `matchups`, and return row and key counts.

    Cleaning writes no file for an empty table; set `missing_ok` to publish missing files as empty tables.
    """
    clean = TableFolder(spark, source)
    db = Database(
        spark, database, target or new_fallback_output_path(spark, "published")
    )
    scan_tasks = {
        name: partial(
            scan_csv, spark, clean.path_of(name, "csv"), CLEAN_SCHEMAS[name], missing_ok
        )
        for name in CLEAN_SCHEMAS
    }
    tables = run_concurrently(spark, scan_tasks)
    run_concurrently(
        spark, {name: partial(db.publish, name, df) for name, df in tables.items()}
    )

    profiles = build_team_profiles(
        {name: db[name] for name in COMPARED_MEASURES}, STUDY_SEASONS
    )
    matchups = build_matchups(
        filter_seasons(db["tournament_games"], STUDY_SEASONS), profiles
    )
    db.publish("matchups", matchups.selectExpr(*MATCHUP_COLUMNS))
    if missing := set(PUBLISHED_TABLES) - db.table_names():
        raise RuntimeError(
            f"The catalog does not list {', '.join(sorted(missing))} after publishing"
        )

    def select_keys(df: DataFrame) -> DataFrame:
        key_column = "game_id" if "game_id" in df.columns else "team_season"
        return df.selectExpr("season", f"string({key_column}) AS key")

    keys_df = union_with_label(
        {name: select_keys(db[name]) for name in PUBLISHED_TABLES}, "table_name"
    )
    return keys_df.groupBy("table_name", "season").agg(
        F.count("*").alias("n_rows"), F.count_distinct("key").alias("n_keys")
    )


@job
def publish_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Clean the raw tables into `clean`, then publish them as catalog tables stored under `published`."""
    target = target or new_fallback_output_path(spark, "publish")
    write_clean_tables(
        TableFolder(spark, source), TableFolder(spark, f"{target}/clean")
    )
    return publish_clean_folder(
        spark, f"{target}/clean", f"{target}/published", database, missing_ok=True
    )
