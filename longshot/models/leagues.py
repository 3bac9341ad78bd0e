"""Fit archetypes per league with the same k-means algorithm as the global archetypes.

Games are grouped into blocks, and each league's k-means state is stored as a table row. Each pass
joins blocks to states and merges the block statistics by league, so one pass covers all leagues
regardless of their number or size.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.batches import to_matrix
from longshot.features import FEATURES
from longshot.models import arrays, kmeans
from longshot.models.kmeans import KMeansSettings
from longshot.models.lloyd import LloydState, merge_tallies
from longshot.models.scaling import stddev_pop_sql
from longshot.operators.joins import skew_safe_join
from longshot.operators.reshaping import union_by_name
from longshot.runtime import materialize_and_count, materialize_temp_table

GAMES_PER_BLOCK = 16_384


def _build_scaled_blocks(
    games: DataFrame, min_distinct_games: int, games_per_block: int
) -> DataFrame:
    """Standardize features per league and return one row per block with a `games` array and the league's `n_blocks`."""
    points = kmeans.prepare_points(games, stratum="league_id").withColumnRenamed(
        "stratum", "league_id"
    )
    distinct_counts = (
        points.select("league_id", *FEATURES).distinct().groupBy("league_id").count()
    )
    league_stats = points.groupBy("league_id").agg(
        F.expr(f"ceil(count(*) / {games_per_block}) AS n_blocks"),
        *(
            F.expr(
                f"struct(avg({name}) AS mean, {stddev_pop_sql(name)} AS deviation) AS of_{name}"
            )
            for name in FEATURES
        ),
    )
    league_stats = league_stats.join(
        distinct_counts.filter(F.col("count") >= min_distinct_games),
        "league_id",
        "left_semi",
    )
    z_scores = (
        f"coalesce(try_divide({name} - of_{name}.mean, of_{name}.deviation), 0D) AS {name}"
        for name in FEATURES
    )
    return (
        skew_safe_join(points, league_stats, ["league_id"], "inner")
        .withColumn("block", F.expr("pmod(xxhash64(game_id), n_blocks)"))
        .repartition("league_id", "block")
        .groupBy("league_id", "n_blocks", "block")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(game_id, band, {', '.join(z_scores)}))) AS games"
            )
        )
    )


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, LloydState, tuple[np.ndarray, ...]]]:
    """Yield (league id, block count, state, game arrays) for each block joined to its league's k-means state."""
    for batch in batches:
        for league_id, n_blocks, pickled_state, games in zip(
            *batch.select(["league_id", "n_blocks", "search", "games"])
        ):
            games = pa.RecordBatch.from_struct_array(games.values)
            game_ids = games["game_id"].to_numpy()
            bands = games["band"].to_numpy()
            game_arrays = (
                game_ids,
                bands,
                to_matrix(games, FEATURES),
                np.ones(len(games)),
            )
            yield league_id.as_py(), n_blocks.as_py(), LloydState(
                **pickle.loads(pickled_state.as_py())
            ), game_arrays


def _compute_block_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute cluster statistics per block. Single-block leagues need no merge, so they run to completion locally."""
    for league_id, n_blocks, state, game_arrays in _deserialize_blocks(batches):
        while n_blocks == 1 and not state.is_finished:
            state.advance(state.tally(*game_arrays))
        pickled_stats = pickle.dumps(
            None if state.is_finished else state.tally(*game_arrays)
        )
        yield pa.record_batch(
            {
                "league_id": [league_id],
                "search": [pickle.dumps(vars(state))],
                "tally": [pickled_stats],
            }
        )


def _update_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches)
    state = LloydState(**pickle.loads(first_batch["search"][0].as_py()))
    if not state.is_finished:
        block_stats = (
            pickle.loads(stats.as_py())
            for batch in chain([first_batch], batches)
            for stats in batch["tally"]
        )
        state.advance(reduce(merge_tallies, block_stats))
    state_columns = {
        "search": [pickle.dumps(vars(state))],
        "is_finished": [state.is_finished],
    }
    yield pa.record_batch({"league_id": first_batch["league_id"][:1], **state_columns})


def _assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for league_id, _, state, (game_ids, _, points, _) in _deserialize_blocks(batches):
        _, anchors, centres, _, _ = state.cheapest(by_size=True)
        labels = arrays.find_nearest_centroids(points, anchors).astype(np.int64)
        columns = [
            game_ids,
            np.full_like(game_ids, league_id),
            labels,
            arrays.squared_norms(points - centres[labels]),
        ]
        yield pa.record_batch(
            columns, ["game_id", "league_id", "cluster_id", "sq_distance"]
        )


def cluster_each_league(
    games: DataFrame,
    settings: KMeansSettings = KMeansSettings(),
    min_distinct_games: int = 50,
    games_per_block: int = GAMES_PER_BLOCK,
) -> DataFrame:
    """Standardize and cluster each league that has enough distinct games. Results do not depend on block size."""
    blocks = materialize_temp_table(
        _build_scaled_blocks(games, min_distinct_games, games_per_block)
    )
    initial_state = pickle.dumps(
        vars(settings.search(settings.clusters, len(FEATURES)))
    )
    active_blocks = blocks.withColumn("search", F.lit(initial_state))
    finished_states = []
    n_active = None
    while n_active != 0:
        stats = active_blocks.mapInArrow(
            _compute_block_stats, "league_id bigint, search binary, tally binary"
        ).groupBy("league_id")
        updated_states = stats.applyInArrow(
            _update_states, "league_id bigint, search binary, is_finished boolean"
        )
        states, n_active = materialize_and_count(updated_states, "NOT is_finished")
        finished_states.append(states.filter("is_finished"))
        active_blocks = skew_safe_join(
            blocks, states.filter("NOT is_finished"), ["league_id"], "inner"
        )
    fitted_blocks = skew_safe_join(
        blocks, union_by_name(finished_states), ["league_id"], "inner"
    )
    return fitted_blocks.mapInArrow(
        _assign_clusters,
        "game_id bigint, league_id bigint, cluster_id bigint, sq_distance double",
    )
