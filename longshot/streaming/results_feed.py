"""Streaming jobs that process game results as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.functions.tournament import game_sort_keys, team_pair, upset_aggregates
from longshot.jobs import job
from longshot.models.archetypes import ArchetypeModel
from longshot.operators import cleaning, matchups
from longshot.operators.merging import aggregate_latest_by_key
from longshot.operators.reshaping import unpivot_team_sides, union_by_name
from longshot.operators.upsets import ENTRANT_KEY
from longshot.plans.archetypes.scoring import saved_model
from longshot.plans.study import Study
from longshot.rules import CLEAN_SEASONS, NEW_SEASON, TOURNAMENT_KEY, Seasons
from longshot.runtime import (
    cached,
    new_shared_path,
    create_local_df,
    store,
    materialize_temp_table,
)
from longshot.streaming.plumbing import (
    KeyedTable,
    StreamConfig,
    StreamRun,
    deduplicate_stream,
)


@job
def stream_dedup_results(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Deduplicate resent and corrected results to the latest row per game, and flag games whose winner changed."""
    stream = StreamRun(spark, target or new_shared_path(spark, "stream-results"), pace)
    results = stream.watch(source, "game_results")
    pair_columns = team_pair()
    game_key = (*TOURNAMENT_KEY, *pair_columns)
    history_exprs = {
        "first_received_at": F.min("received_at"),
        "n_versions": F.count("*"),
        "was_overturned": F.min("w_team_id") != F.max("w_team_id"),
    }
    aggregates = (expr.alias(name) for name, expr in history_exprs.items())
    latest = aggregate_latest_by_key(
        results.withColumns(pair_columns),
        game_key,
        ["received_at", "row_id"],
        *aggregates,
    )
    stream.upsert_into("games", latest, game_key)
    stream.run()
    return stream.read("games").select(*results.columns, *history_exprs)


@job
def stream_upset_tally(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Append every upset to `upset_alerts` as it arrives, and maintain running totals per tournament."""
    target = target or new_shared_path(spark, "stream-upsets")
    stream = StreamRun(spark, target, pace)
    results = cleaning.filter_seasons(
        stream.watch(source, "game_results"), CLEAN_SEASONS
    )
    seeds = materialize_temp_table(
        cleaning.deduplicate_seeds(Study.of(spark, source).seedings)
    )
    count_conditions = {
        "n_games": "true",
        "n_unseeded": "seed_diff IS NULL",
        "n_upsets": "upset = 1",
    }
    aggregates = [
        *(F.sum(name).alias(name) for name in count_conditions),
        F.max("biggest_upset_gap").alias("biggest_upset_gap"),
    ]
    totals_table = KeyedTable(
        spark, f"{target}/upset_tally", TOURNAMENT_KEY, aggregates
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            cleaning.flag_upsets(cleaning.sort_merge_join_seeds(batch_df, seeds))
        ) as games:
            store(
                games.filter("upset = 1"), f"{target}/upset_alerts/batch_id={batch_id}"
            )
            game_metrics = games.withColumns(
                {
                    name: F.expr(f"bigint({condition})")
                    for name, condition in count_conditions.items()
                }
            )
            game_metrics = game_metrics.withColumn(
                "biggest_upset_gap", F.expr("if(upset = 1, seed_diff, NULL)")
            )
            totals_table.upsert(
                game_metrics.groupBy(*TOURNAMENT_KEY).agg(*aggregates), batch_id
            )

    stream.each_batch("upset_tally", results, write_batch)
    stream.run()
    schema = ", ".join(
        f"{name} bigint"
        for name in (*TOURNAMENT_KEY, *count_conditions, "biggest_upset_gap")
    )
    totals_df = (
        totals_table.read()
        if totals_table.changes.version
        else create_local_df(spark, [], schema)
    )
    return totals_df.selectExpr(
        *TOURNAMENT_KEY,
        *count_conditions,
        "n_upsets / n_games AS upset_rate",
        "biggest_upset_gap",
    )


@job
def stream_team_runs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Track each team's tournament wins and elimination status, upserting them as results arrive."""
    stream = StreamRun(spark, target or new_shared_path(spark, "stream-runs"), pace)
    results = cleaning.filter_seasons(
        stream.watch(source, "game_results"), CLEAN_SEASONS
    )

    # Each win has its own state key, so per-team state does not grow with the number of opponents.
    win_key = (*TOURNAMENT_KEY, "w_team_id", "l_team_id")
    new_wins = deduplicate_stream(results.select(*win_key, "row_id"), win_key, "row_id")
    events = union_by_name(
        [
            new_wins.selectExpr(
                *TOURNAMENT_KEY, "w_team_id AS team_id", "true AS is_new_win"
            ),
            unpivot_team_sides(results).select(
                *ENTRANT_KEY,
                "day_num",
                F.when(~F.col("won"), F.struct(*game_sort_keys(), "w_team_id")).alias(
                    "loss"
                ),
            ),
        ]
    )
    team_runs = events.groupBy(*ENTRANT_KEY).agg(
        F.count_if("is_new_win").alias("n_wins"),
        F.expr("min(loss) IS NULL AS is_alive"),
        F.expr("min(loss).w_team_id AS eliminated_by"),
        F.max("day_num").alias("last_day"),
    )
    stream.upsert_into("team_runs", team_runs, ENTRANT_KEY)
    stream.run()
    return stream.read("team_runs")


@job
def stream_archetype_scoring(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: StreamConfig = StreamConfig(),
    model: str | None = None,
    season: int = NEW_SEASON,
) -> DataFrame:
    """Score a season's incoming results with a saved archetype model, and compare live and historical upset rates.

    The first run copies the model into the target so that restarts use the same model.
    """
    target = target or new_shared_path(spark, "stream-scoring")
    season_range = Seasons(season, season)
    study = Study.of(spark, source, numbered=True)
    if ArchetypeModel.load(spark, f"{target}/model") is None:
        saved_model(spark, study, model).save(spark, f"{target}/model")
    archetype_model = ArchetypeModel.load(spark, f"{target}/model")

    stream = StreamRun(spark, target, pace)
    results = cleaning.filter_seasons(
        stream.watch(source, "game_results"), season_range
    )
    entrants = materialize_temp_table(study.entrants(season_range))
    scored = archetype_model.score(
        matchups.underdog_games(matchups.join_entrants(results, entrants))
    )
    columns = (
        "row_id",
        *TOURNAMENT_KEY,
        *matchups.ROLES,
        "cluster_id",
        "sq_distance",
        "past_upset_rate",
        "upset",
    )
    stream.append_to("scored_games", scored.select(*columns))
    stream.run()

    past_rates = create_local_df(
        spark,
        enumerate(archetype_model.upset_rates),
        "cluster_id bigint, past_upset_rate double",
    )
    live_rates = (
        stream.read("scored_games").groupBy("cluster_id").agg(*upset_aggregates())
    )
    return past_rates.join(live_rates, "cluster_id", "left").selectExpr(
        "cluster_id",
        "coalesce(n_games, 0) AS n_games",
        "coalesce(n_upsets, 0) AS n_upsets",
        "upset_rate AS live_upset_rate",
        "past_upset_rate",
    )
