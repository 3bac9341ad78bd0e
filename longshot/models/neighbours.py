"""Approximate nearest-neighbour search for similar games in earlier seasons, without comparing all pairs.

Random-hyperplane locality-sensitive hashing (LSH) tends to put games with high cosine similarity in
the same bucket (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002).
Each bucket is searched exhaustively in one task, and the search is repeated over several hash tables.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.batches import to_matrix
from longshot.functions.basics import constant, round_half_even
from longshot.models.scaling import ModelGames, FeatureScaler
from longshot.operators.joins import skew_safe_join
from longshot.operators.ordering import top_n_per_group
from longshot.runtime import checkpoint, materialize_and_count

BUCKET_SIZE = 4_096

# Larger datasets need more hyperplanes per bucket but also have closer neighbours. The two effects
# roughly cancel, so a fixed number of hash tables works at any scale.
N_HASH_TABLES = 20

_N_HYPERPLANES = 64
_ROWS_PER_PRODUCT = 128
_DECIMAL_PLACES = 12
_MATCH_SCHEMA = pa.schema(
    {
        "first_copy": pa.int64(),
        "similar_game_id": pa.int64(),
        "similarity": pa.float64(),
        "similar_upset": pa.int64(),
    }
)


def _to_unit_vectors(
    games: pa.Table | pa.RecordBatch, scaler: FeatureScaler
) -> np.ndarray:
    scaled = scaler.standardize_array(to_matrix(games, scaler.features))
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _compute_signatures(
    games: DataFrame, scaler: FeatureScaler, seed: int
) -> DataFrame:
    """Return one row per game and hash `table`, with a `signature` of one bit per hyperplane."""
    n_dims = len(scaler.features)
    samples = np.random.default_rng(seed).standard_normal(
        (N_HASH_TABLES, math.ceil(_N_HYPERPLANES / n_dims), n_dims, n_dims)
    )
    normals = np.linalg.qr(samples).Q.reshape(N_HASH_TABLES, -1, n_dims)[
        :, :_N_HYPERPLANES
    ]

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = _to_unit_vectors(batch, scaler)
            bits = np.hstack(
                [np.packbits(unit_vectors @ planes.T > 0, axis=1) for planes in normals]
            )
            signatures = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * N_HASH_TABLES, bits.view(np.int64).ravel()
            )
            yield batch.append_column("signatures", signatures)

    with_signatures = games.mapInArrow(
        add_signatures, f"{games.schema.toDDL()}, signatures array<bigint>"
    )
    return with_signatures.select(
        *games.columns, F.posexplode("signatures").alias("table", "signature")
    )


def _assign_lsh_buckets(
    games: DataFrame, n_games: int, scaler: FeatureScaler, bucket_size: int, seed: int
) -> DataFrame:
    """Assign each game a `bucket` per hash table. Oversized buckets are split by more signature bits, then id hash."""
    n_bits = math.ceil(math.log2(max(n_games / bucket_size, 2)))
    leading_bits = F.shiftrightunsigned("signature", _N_HYPERPLANES - n_bits)
    bucketed = _compute_signatures(games, scaler, seed).withColumn(
        "bucket", F.xxhash64("table", leading_bits)
    )
    for split_key in ("signature", "xxhash64(game_id, table)"):
        oversized = (
            bucketed.groupBy("bucket").count().filter(F.col("count") > bucket_size)
        )
        sub_bucket = F.expr(
            f"pmod({split_key}, shiftleft(1L, int(ceil(log2(count / {bucket_size})))))"
        )
        bucketed = (
            skew_safe_join(bucketed, oversized, ["bucket"])
            .withColumn("bucket", F.xxhash64("bucket", sub_bucket))
            .drop("count")
        )
    return bucketed.drop("table", "signature")


def _build_brute_force_buckets(
    queries: DataFrame, games: DataFrame, bucket_size: int
) -> DataFrame:
    """Build buckets that pair every query with every game from before the latest query season."""
    n_queries, latest_season = queries.agg(F.count("*"), F.max("season")).first()
    candidates = games.filter(F.col("season") < latest_season).withColumn(
        "seeks", F.lit(False)
    )
    n_rows, n_columns = (
        math.ceil(2 * n / bucket_size) for n in (n_queries, candidates.count())
    )

    def assign_grid_buckets(
        df: DataFrame, hash_axis: str, n_blocks: int, replica_axis: str, n_replicas: int
    ) -> DataFrame:
        grid_exprs = (
            f"pmod(xxhash64(game_id), {n_blocks}) AS {hash_axis}",
            f"explode(sequence(0L, {n_replicas - 1})) AS {replica_axis}",
        )
        return df.selectExpr("*", *grid_exprs).select(
            *games.columns, F.xxhash64("row", "column").alias("bucket")
        )

    bucketed_queries = assign_grid_buckets(queries, "row", n_rows, "column", n_columns)
    return bucketed_queries.union(
        assign_grid_buckets(candidates, "column", n_columns, "row", n_rows)
    )


def _find_top_matches(
    queries: pa.Table, candidates: pa.Table, scaler: FeatureScaler, n: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's `n` most similar `candidates` from earlier seasons."""
    candidates = candidates.sort_by([("season", "ascending"), ("game_id", "ascending")])
    candidate_vectors = _to_unit_vectors(candidates, scaler)
    query_vectors = _to_unit_vectors(queries, scaler)
    candidate_ids = candidates["game_id"].to_numpy()
    upsets = candidates["upset"].to_numpy()
    query_ids = queries["game_id"].to_numpy()
    n_earlier = np.searchsorted(
        candidates["season"].to_numpy(), queries["season"].to_numpy()
    )
    for n_candidates in np.unique(n_earlier):
        query_indices = np.flatnonzero(n_earlier == n_candidates)
        for rows in np.array_split(
            query_indices, math.ceil(len(query_indices) / _ROWS_PER_PRODUCT)
        ):
            similarities = query_vectors[rows] @ candidate_vectors[:n_candidates].T
            for _ in range(min(n, n_candidates)):
                best = (np.arange(len(rows)), similarities.argmax(axis=1))
                yield pa.record_batch(
                    [
                        query_ids[rows],
                        candidate_ids[best[1]],
                        similarities[best],
                        upsets[best[1]],
                    ],
                    _MATCH_SCHEMA,
                )
                similarities[best] = -np.inf


def _search_buckets(buckets: DataFrame, scaler: FeatureScaler, n: int) -> DataFrame:
    """Return each query's top `n` matches, deduplicated across its buckets."""

    def search_bucket(games: pa.Table) -> pa.Table:
        match_batches = _find_top_matches(
            games.filter(games["seeks"]), games.filter(games["is_offered"]), scaler, n
        )
        return pa.Table.from_batches(match_batches, _MATCH_SCHEMA).combine_chunks()

    matches = (
        buckets.groupBy("bucket")
        .applyInArrow(
            search_bucket,
            "first_copy bigint, similar_game_id bigint, similarity double, similar_upset bigint",
        )
        .repartition("first_copy")
        .groupBy("first_copy", "similar_game_id", "similar_upset")
        .agg(round_half_even(F.max("similarity"), _DECIMAL_PLACES).alias("similarity"))
    )
    return top_n_per_group(
        matches,
        ["first_copy"],
        [F.desc("similarity"), "similar_game_id"],
        n,
        "match_rank",
    )


def _find_incomplete_queries(games: DataFrame, matches: DataFrame, n: int) -> DataFrame:
    """Return the queries that have fewer than `n` matches even though more earlier games are available."""
    earliest_seasons = [
        row.season for row in games.select("season").orderBy("season").take(n)
    ]
    n_expected = F.size(
        F.filter(
            constant(earliest_seasons, "array<bigint>"),
            lambda season: season < F.col("season"),
        )
    )
    match_counts = matches.groupBy(F.col("first_copy").alias("game_id")).count()
    return (
        games.filter("seeks")
        .join(match_counts, "game_id", "left")
        .filter(F.zeroifnull("count") < n_expected)
        .drop("count")
    )


def find_similar_games(
    model_games: ModelGames, n: int = 5, seed: int = 42, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Find each game's `n` nearest neighbours in earlier seasons by cosine similarity of their z-scores.

    The search is approximate but deterministic, and the reported similarities are exact. Games whose
    buckets contain too few earlier games fall back to a brute-force search.
    """
    scaler = model_games.scaling
    dedup_keys = ("season", *model_games.scaling.features)
    is_nonzero = " OR ".join(f"{name} != 0" for name in scaler.z_scores)
    games = model_games.games.filter(is_nonzero).select("game_id", "upset", *dedup_keys)

    # Only the first `n` duplicates of a game can be matched, and the first acts as the query for all of them.
    ranked = top_n_per_group(games, dedup_keys, ["game_id"], n, "copy_no")
    role_flags = {"seeks": F.col("copy_no") == 1, "is_offered": F.lit(True)}
    candidates, n_candidates = materialize_and_count(
        ranked.withColumns(role_flags).drop("copy_no"), "true"
    )
    matches = checkpoint(
        _search_buckets(
            _assign_lsh_buckets(candidates, n_candidates, scaler, bucket_size, seed),
            scaler,
            n,
        )
    )
    incomplete = _find_incomplete_queries(candidates, matches, n).withColumn(
        "is_offered", F.lit(False)
    )
    incomplete, n_incomplete = materialize_and_count(incomplete, "true")
    if n_incomplete:
        fallback_matches = _search_buckets(
            _build_brute_force_buckets(incomplete, candidates, bucket_size), scaler, n
        )
        matches = matches.join(
            incomplete.selectExpr("game_id AS first_copy"), "first_copy", "left_anti"
        ).unionByName(fallback_matches)

    queries = candidates.filter("seeks").selectExpr(
        *dedup_keys, "game_id AS first_copy"
    )
    return skew_safe_join(
        skew_safe_join(games, queries, dedup_keys, "inner"),
        matches,
        ["first_copy"],
        "inner",
    ).select("game_id", "match_rank", "similar_game_id", "similarity", "similar_upset")
