"""Incrementally load new results into the clean games table without a full rebuild."""

from __future__ import annotations

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from longshot.jobs import job
from longshot.operators.cleaning import assign_rounds
from longshot.operators.joins import skew_safe_join
from longshot.plans.study import Study
from longshot.rules import TOURNAMENT_KEY
from longshot.runtime import checkpoint, new_shared_path, create_local_df
from longshot.schemas import CLEAN_SCHEMAS, INTEGER, schema, drop_fields
from longshot.sources.versioned import VersionedTable

DEFAULT_CUTOFFS = ("2016-03-20", "2024-03-20")

# Late-arriving rows would shift sequential game ids, so rows keep their source row_id instead.
_STORED_SCHEMA = StructType(
    [
        *schema(row_id=INTEGER),
        *drop_fields(CLEAN_SCHEMAS["tournament_games"], "game_id"),
        *schema(last_load=INTEGER, day_num=INTEGER),
    ]
)


def append_new_games(
    existing_games: DataFrame, new_games: DataFrame, batch_id: int
) -> DataFrame:
    """Append new games to the existing ones, recomputing round labels only for affected tournaments."""
    affected_keys = new_games.select(*TOURNAMENT_KEY).distinct()
    affected_games = skew_safe_join(
        existing_games, affected_keys, TOURNAMENT_KEY, "left_semi"
    )
    latest_batches = affected_games.groupBy(*TOURNAMENT_KEY).agg(
        F.max("last_load").alias("last_load")
    )
    relabelled = skew_safe_join(
        assign_rounds(affected_games.select(new_games.columns).union(new_games)),
        latest_batches,
        TOURNAMENT_KEY,
    )
    relabelled = relabelled.withColumn(
        "last_load", F.greatest("last_load", F.lit(batch_id))
    )
    return (
        skew_safe_join(existing_games, affected_keys, TOURNAMENT_KEY, "left_anti")
        .unionByName(relabelled)
        .select(existing_games.columns)
    )


@job
def incremental_clean_games(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoffs: tuple[str, ...] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Load results into the clean games table in up to `len(cutoffs) + 1` batches, split by arrival time.

    Each batch overwrites only the season partitions it has rows for and is recorded in the same commit.
    Rerunning on the same target loads all results that are not yet stored, regardless of their date.
    """
    if any(
        earlier >= later
        for earlier, later in pairwise(map(datetime.fromisoformat, cutoffs))
    ):
        raise ValueError("The cutoffs must be in rising order")
    study = Study.of(spark, source)
    table = VersionedTable(
        spark,
        f"{target or new_shared_path(spark, 'incremental')}/tournament_games",
        "season",
    )

    empty_df = create_local_df(spark, [], _STORED_SCHEMA.toDDL())
    new_results = study.results.join(
        table.read() if table.version else empty_df, "row_id", "left_anti"
    )
    cutoff_flags = (
        F.col("received_at") >= F.to_timestamp_ntz(F.lit(cutoff)) for cutoff in cutoffs
    )
    new_results = new_results.withColumn(
        "load", sum((flag.cast("int") for flag in cutoff_flags), F.lit(1))
    )
    games = checkpoint(study.with_names(study.with_seeds(new_results)))

    for batch_id, partitions in sorted(
        games.groupBy("load").agg(F.collect_set(table.partition())).collect()
    ):
        new_games = games.filter(F.col("load") == batch_id).drop("load", "received_at")
        existing_games = table.read(partitions) if table.version else empty_df
        table.replace(
            append_new_games(existing_games, new_games, batch_id), load=batch_id
        )
    return (table.read() if table.version else empty_df).drop("day_num")
