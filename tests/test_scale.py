"""Scalability tests that check skew handling, shuffles and pushdown in Spark's executed plans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from longshot.features import FEATURES
from longshot.operators import cleaning, matchups
from longshot.operators.merging import deduplicate_by_key, get_latest_by_key
from longshot.plans.ingest.answers import parse_ratings_responses
from longshot.plans.study import Study
from longshot.rules import STUDY_SEASONS
from longshot.sources.deliveries import RESULT_FILE_SPEC, validate_lines
from longshot.streaming.results_feed import stream_upset_tally
from tests.samples import make_delivery, make_raw_df, write_raw


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_partition_share(df):
    """Return the fraction of rows in the largest output partition."""
    return (
        df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .task.value_counts(normalize=True)
        .max()
    )


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with auto-broadcast disabled and skew thresholds low enough for the small test tables."""
    session = spark.newSession()
    settings = {
        "shuffle.partitions": "64",
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "maxMetadataStringLength": "2000",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


@pytest.fixture(scope="module")
def hot_games(cluster):
    """Return a skewed DataFrame in which a third of the rows are duplicates of one game."""
    return cluster.range(60_000, numPartitions=8).selectExpr(
        "id AS row_id",
        "if(id % 3 = 0, -1, id div 95) AS league_id",
        "2020L AS season",
        "1L AS day_num",
        "if(id % 3 = 0, 0, id % 997) AS w_team_id",
        "if(id % 3 = 0, 1, id % 991) AS l_team_id",
    )


def test_hot_team_key_triggers_skew_handling_in_every_join(cluster, hot_games):
    teams_df = cluster.range(1_000).selectExpr(
        "id AS team_id", "2020L AS season", "string(id) AS team_name"
    )
    keyed_df = cleaning.add_team_season_key(teams_df, cleaning.NO_SIDE_PREFIX)
    stats = {
        name: keyed_df.withColumns(dict.fromkeys(columns, F.col("team_id")))
        for name, columns in matchups.PROFILE_COLUMNS.items()
    }
    seeded_df = cleaning.attach_seeds(
        hot_games, teams_df.selectExpr("*", "team_id % 16 AS seed_num")
    )
    games_df = cleaning.add_team_season_key(cleaning.attach_names(seeded_df, teams_df))
    joined_df = matchups.join_side_stats(
        games_df, matchups.build_team_profiles(stats, STUDY_SEASONS)
    )
    plan = get_final_plan(joined_df.select(games_df.columns))
    assert plan.count("SortMergeJoin(skew=true)") == 6


def test_seedings_are_not_broadcast_regardless_of_file_size(spark, tmp_path):
    seedings_df = spark.range(200_000).selectExpr(
        "2020L AS season", "id AS team_id", "'W07' AS seed_code"
    )
    seedings_df.write.parquet(path := str(tmp_path / "seedings"))
    games_df = spark.range(10).selectExpr(
        "2020L AS season", "id AS w_team_id", "-1 - id AS l_team_id"
    )
    seeded_df = cleaning.attach_seeds(
        games_df, cleaning.parse_seeds(spark.read.parquet(path))
    )
    assert "Broadcast" not in get_final_plan(seeded_df)
    assert [(row.w_seed, row.l_seed) for row in seeded_df.collect()] == [(7, None)] * 10


def test_building_matchups_shuffles_games_three_times(cluster, hot_games):
    teams_df = cluster.range(1_000).selectExpr(
        "id AS team_id", "2020L AS season", "string(id) AS team_name"
    )
    columns = [
        column
        for table_columns in matchups.PROFILE_COLUMNS.values()
        for column in table_columns
    ]
    profiles_df = teams_df.selectExpr(
        "team_name || '_2020' AS team_season",
        *(f"team_id AS {name}" for name in columns),
    )
    entrants_df = matchups.entrants(
        teams_df.drop("season"),
        teams_df.selectExpr("*", "team_id % 16 AS seed_num"),
        profiles_df,
    )
    rounds_df = cleaning.assign_rounds(cleaning.assign_game_ids(hot_games))
    plan = get_final_plan(
        matchups.join_entrants(rounds_df, entrants_df).select(
            "game_id", "round_name", "upset", "diff_sos"
        )
    )
    # The games are the left side of every join, so every plan node listed above their scan is downstream of it.
    downstream_plan = plan.partition("Scan ExistingRDD")[0]
    assert (
        downstream_plan.count("Exchange hashpartitioning")
        == downstream_plan.count("SortMergeJoin(skew=true)")
        == 3
    )


def test_streaming_join_distributes_heavily_duplicated_game_across_tasks(
    cluster, hot_games, tmp_path
):
    seedings = [
        {"season": 2020, "team_id": team, "seed_code": "W16" if team == 0 else "W01"}
        for team in range(1_000)
    ]
    source = write_raw(tmp_path, seedings=seedings)
    hot_games.write.parquet(f"{source}/game_results.parquet")
    tally_df = stream_upset_tally(cluster, source, f"{source}/out")
    assert tally_df.where("league_id = -1").first().n_upsets == 20_000
    alerts_df = cluster.read.parquet(f"{source}/out/upset_alerts").where(
        "league_id = -1"
    )
    assert (
        alerts_df.groupBy("_metadata.file_path").count().agg(F.max("count")).first()[0]
        <= 5_000
    )


@pytest.mark.parametrize("step", [cleaning.assign_game_ids, cleaning.assign_rounds])
def test_skewed_tournament_is_sorted_across_partitions(hot_games, step):
    assert max_partition_share(step(hot_games)) < 0.2


def test_single_large_file_is_validated_across_partitions(cluster):
    csv_text = "season,w_team_id,l_team_id\n" + "".join(
        f"2020,{line_no},1\n" for line_no in range(2, 200_001)
    )
    lines_df = validate_lines(
        make_raw_df(cluster, "csv_drops", [make_delivery(1, csv_text)]),
        RESULT_FILE_SPEC,
    )
    assert lines_df.selectExpr("count(*)", "count_if(line_no = w_team_id)").first() == (
        199_999,
        199_999,
    )
    assert max_partition_share(lines_df.select("problem")) < 0.2


def test_duplicates_are_dropped_before_shuffle(hot_games):
    for deduped_df in (
        deduplicate_by_key(hot_games, ["league_id"]),
        get_latest_by_key(hot_games, ["league_id"], ["row_id"]),
    ):
        assert re.search(
            r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial",
            get_final_plan(deduped_df),
        )


def test_tables_are_scanned_once_with_predicate_pushdown_and_column_pruning(
    cluster, tiny_source
):
    plan = get_final_plan(
        Study.of(cluster, tiny_source).underdog_games().select(*FEATURES)
    )
    scans = {
        table: re.findall(rf"FileScan .*/{table}\.parquet.*", plan)
        for table in ("raw_ratings", "game_results")
    }
    assert all(
        len(nodes) == 1 and "GreaterThanOrEqual(season,2010)" in nodes[0]
        for nodes in scans.values()
    )
    read_schema = re.search("ReadSchema: struct<(.*)>", scans["raw_ratings"][0])[1]
    assert re.findall(r"(\w+):", read_schema) == [
        "team_name",
        "season",
        "wins",
        "losses",
        "rank_luck",
        "rank_sos",
    ]
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop|Broadcast", plan)


def test_api_responses_from_single_file_are_parsed_on_all_cores(spark, small_source):
    n_cores = spark.sparkContext.defaultParallelism
    assert (
        parse_ratings_responses(spark, small_source).rdd.getNumPartitions() >= n_cores
    )
