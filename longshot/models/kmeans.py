"""Distributed k-means that shares each pass over the games across all restarts of many related fits.

Spark ML's estimator fits one restart at a time, and its initialization depends on partitioning. Ten
restarts, seven values of k or twenty refits would each rescan the games, and the clusters would vary
with the file layout. Here each task computes partial aggregates for all fits at once, and only those
aggregates are collected.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshot.batches import tree_aggregate_batches, to_matrix
from longshot.features import FEATURES, SEED_DIFF, Z_SCORES
from longshot.functions.basics import constant
from longshot.models import arrays
from longshot.models.lloyd import LloydState, ClusterStats, merge_tallies
from longshot.models.scaling import FeatureScaler
from longshot.runtime import cached

log = logging.getLogger(__name__)

# Below this many games, a separate task is not worth the overhead.
MIN_GAMES_PER_TASK = 10_000

_DEFAULT_STRATUM = 0


@dataclass(frozen=True)
class KMeansSettings:
    """K-means hyperparameters. A restart converges once a pass would reassign at most a `tolerance` share of games."""

    clusters: int = 5
    starts: int = 10
    seed: int = 42
    tolerance: float = 0.005
    max_passes: int = 300

    def __post_init__(self) -> None:
        if min(self.clusters, self.starts, self.max_passes) < 1:
            raise ValueError("clusters, starts and max_passes must be at least 1")

    def search(self, n_clusters: int, n_features: int) -> LloydState:
        return LloydState.begin(
            (self.starts, n_clusters, n_features),
            self.seed,
            self.tolerance,
            self.max_passes,
        )


@dataclass(frozen=True)
class ClusteringProblem:
    """Specification of one k-means fit. `weights` maps each stratum to the sample weight of its games.

    `scaling` defines the features. Games missing any of them are excluded.
    """

    scaling: FeatureScaler
    clusters: int
    weights: Mapping[int, int] = field(default_factory=lambda: {_DEFAULT_STRATUM: 1})


@dataclass(frozen=True)
class ClusteringResult:
    """Fitted clusters. Games are assigned to the nearest of `anchors`, and `centres` are the resulting means."""

    problem: ClusteringProblem
    cluster_ids: np.ndarray
    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray


def seed_band() -> Column:
    """Bin the seed gap into five zero-based bands: 2-4, 5-7, 8-10, 11-13, and 14 or more."""
    return F.expr(f"least(({SEED_DIFF} - 2) div 3, 4)")


def prepare_points(
    games: DataFrame,
    stratum: str | None = None,
    keep: Sequence[str] = (),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Select the k-means input columns: game id, stratum, seed band, unscaled features and the `keep` columns."""
    stratum_col = (F.col(stratum) if stratum else F.lit(_DEFAULT_STRATUM)).cast(
        "bigint"
    )
    return games.select(
        "game_id",
        stratum_col.alias("stratum"),
        seed_band().alias("band"),
        *features,
        *keep,
    )


def _games_by_problem(
    batch: pa.RecordBatch,
    problems: Mapping[int, ClusteringProblem],
    keep: Sequence[str],
) -> Iterator[tuple[int, dict[str, np.ndarray], np.ndarray, np.ndarray]]:
    """Yield (problem key, `keep` columns, z-scores, weights) for each problem with games in the batch."""
    strata, stratum_indices = np.unique(
        batch["stratum"].to_numpy(), return_inverse=True
    )
    matrices = {
        features: to_matrix(batch, features)
        for features in {problem.scaling.features for problem in problems.values()}
    }
    last_scaler_params = None
    for key, problem in problems.items():
        scaler = problem.scaling
        if last_scaler_params != (scaler.features, scaler.means, scaler.deviations):
            last_scaler_params = scaler.features, scaler.means, scaler.deviations
            scaled = scaler.standardize_array(matrices[scaler.features])
            is_complete = ~np.isnan(scaled).any(axis=1)
        weights = np.array(
            [problem.weights.get(stratum, 0) for stratum in strata], dtype=float
        )[stratum_indices]
        mask = (weights > 0) & is_complete
        if mask.any():
            yield key, {name: batch[name].to_numpy()[mask] for name in keep}, scaled[
                mask
            ], weights[mask]


def _run_iteration(
    points: DataFrame,
    problems: Mapping[int, ClusteringProblem],
    states: Mapping[int, LloydState],
) -> dict[int, ClusterStats]:
    def compute_batch_stats(batch: pa.RecordBatch) -> dict[int, ClusterStats]:
        inputs = _games_by_problem(
            batch, {key: problems[key] for key in states}, ["game_id", "band"]
        )
        return {
            key: states[key].tally(*games.values(), scaled, weights)
            for key, games, scaled, weights in inputs
        }

    def merge_stats(
        left: dict[int, ClusterStats], right: dict[int, ClusterStats]
    ) -> dict[int, ClusterStats]:
        return left | {
            key: merge_tallies(left[key], stats) if key in left else stats
            for key, stats in right.items()
        }

    return tree_aggregate_batches(points, compute_batch_stats, merge_stats, {})


def run(
    points: DataFrame,
    problems: Mapping[int, ClusteringProblem],
    states: Mapping[int, LloydState],
) -> None:
    """Update `states` in place until all are finished, sharing each pass over the games across problems."""
    total_games = sum(problem.scaling.n_games for problem in problems.values())
    n_tasks = min(
        total_games // MIN_GAMES_PER_TASK,
        points.sparkSession.sparkContext.defaultParallelism,
    )
    if n_tasks > 1 and n_tasks > points.rdd.getNumPartitions():
        points = points.repartition(n_tasks, "game_id")
    with cached(points):
        while active_states := {
            key: state for key, state in states.items() if not state.is_finished
        }:
            stats = _run_iteration(points, problems, active_states)
            for key, state in active_states.items():
                state.advance(stats[key])


def fit(
    points: DataFrame,
    problems: Mapping[int, ClusteringProblem],
    settings: KMeansSettings,
) -> dict[int, ClusteringResult]:
    """Return each non-empty problem's lowest-cost restart, with clusters numbered by size, then lowest game id."""
    problems = {
        key: problem for key, problem in problems.items() if problem.scaling.n_games
    }
    states = {
        key: settings.search(problem.clusters, len(problem.scaling.features))
        for key, problem in problems.items()
    }
    run(points, problems, states)
    if any((state.n_passes >= settings.max_passes).any() for state in states.values()):
        log.warning(
            "Some k-means starts were still moving after %d passes", settings.max_passes
        )
    results = {
        key: ClusteringResult(problems[key], *state.cheapest(by_size=True))
        for key, state in states.items()
    }
    return {
        key: replace(result, cluster_ids=np.arange(len(result.sizes)))
        for key, result in results.items()
    }


def assign(
    points: DataFrame,
    results: Mapping[int, ClusteringResult],
    keep: Sequence[str] = (),
    with_silhouette: bool = False,
) -> DataFrame:
    """Return one row per fitted problem and game in it: `keep` columns, `problem`, `cluster_id` and `sq_distance`."""
    problems = {key: result.problem for key, result in results.items()}

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, games, scaled, _ in (
            inputs
            for batch in batches
            for inputs in _games_by_problem(batch, problems, keep)
        ):
            result = results[key]
            labels = arrays.find_nearest_centroids(scaled, result.anchors)
            assignments = {
                "problem": np.full(len(labels), key),
                "cluster_id": result.cluster_ids[labels],
                "sq_distance": arrays.squared_norms(scaled - result.centres[labels]),
            }
            if with_silhouette:
                assignments["silhouette"] = arrays.silhouette_scores(
                    scaled, labels, result.centres, result.sizes, result.costs
                )
            yield pa.record_batch(games | assignments)

    dtypes = dict(points.dtypes)
    fields = [
        *(f"{name} {dtypes[name]}" for name in keep),
        "problem bigint",
        "cluster_id bigint",
        "sq_distance double",
    ]
    return points.mapInArrow(
        assign_batches,
        ", ".join([*fields, "silhouette double"] if with_silhouette else fields),
    )


def with_nearest_cluster(
    scaled_games: DataFrame,
    cluster_ids: Sequence[int],
    anchors: np.ndarray,
    centres: np.ndarray,
    z_score_cols: Sequence[str] = Z_SCORES,
) -> DataFrame:
    """Add the `cluster_id` of the nearest anchor and the `sq_distance` to that cluster's centre.

    Uses only built-in expressions for a single clustering, so it needs no Python UDF and supports
    streaming DataFrames. Ties go to the first anchor. Returns no rows if there are no clusters.
    """
    if not len(anchors):
        return scaled_games.filter("false").selectExpr(
            "*", "bigint(NULL) AS cluster_id", "double(NULL) AS sq_distance"
        )

    def partial_distance_sql(anchor: list[float]) -> str:
        """Build SQL for the squared distance minus the game's squared norm, which is constant across anchors."""
        dot_product = " + ".join(
            f"{name} * {value!r}D"
            for name, value in zip(z_score_cols, anchor, strict=True)
        )
        return f"{sum(value * value for value in anchor)!r}D - 2 * ({dot_product})"

    squared_diffs = f"zip_with(array({', '.join(z_score_cols)}), _centre, (z, centre) -> (z - centre) * (z - centre))"
    return (
        scaled_games.selectExpr(
            "*",
            f"array({', '.join(map(partial_distance_sql, anchors.tolist()))}) AS _remoteness",
        )
        .selectExpr(
            "*",
            "int(array_position(_remoteness, array_min(_remoteness))) - 1 AS _place",
        )
        .withColumn(
            "_centre",
            constant(centres.tolist(), "array<array<double>>")[F.col("_place")],
        )
        .selectExpr(
            *scaled_games.columns,
            f"array({', '.join(f'{cluster_id}L' for cluster_id in cluster_ids)})[_place] AS cluster_id",
            f"aggregate({squared_diffs}, 0D, (total, gap) -> total + gap) AS sq_distance",
        )
    )
