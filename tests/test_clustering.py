from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from longshot import batches
from longshot.features import FEATURES, Z_SCORES
from longshot.models import archetypes, arrays, kmeans, validation
from longshot.models.kmeans import KMeansSettings
from longshot.models.leagues import cluster_each_league
from longshot.models.scaling import standardize
from tests.brute_force import (
    assert_converged,
    reference_seed_band_kmeans,
    standardize_features,
    squared_distances,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.samples import make_synthetic_clusters, make_underdog_df


def to_sorted_pandas(df):
    return df.toArrow().to_pandas().sort_values("game_id", ignore_index=True)


def test_scaling_uses_population_stddev_and_drops_incomplete_games(spark, caplog):
    values = np.full((5, len(FEATURES)), 0.1)
    values[:, 0] = [1, 2, 3, 10, np.nan]
    model_games = standardize(make_underdog_df(spark, values).repartition(3))
    z_scores = to_sorted_pandas(model_games.games)[list(Z_SCORES)].to_numpy()
    assert z_scores[:, 0] == pytest.approx(np.array([-3, -2, -1, 6]) / 3.5355339)
    assert not z_scores[:, 1:].any()
    assert (
        model_games.n_left_out == 1 and "1 underdog games lack a feature" in caplog.text
    )


def test_synthetic_clusters_are_recovered_and_numbered_by_size_then_first_game(spark):
    values, true_labels = make_synthetic_clusters([90, 70, 40, 40, 10])
    actual = to_sorted_pandas(
        archetypes.kmeans_clusters(standardize(make_underdog_df(spark, values)))
    )
    order = sorted(
        range(5),
        key=lambda label: (
            -(true_labels == label).sum(),
            (true_labels == label).argmax(),
        ),
    )
    assert actual.cluster_id.tolist() == [order.index(label) for label in true_labels]


def test_large_input_converges_to_same_clusters_regardless_of_partitioning(spark):
    values, _ = make_synthetic_clusters([2_500] * 8, spread=9)
    games_df = make_underdog_df(spark, values)
    baseline_df, repartitioned_df = (
        archetypes.kmeans_clusters(standardize(df))
        for df in (games_df, games_df.repartition(3, "diff_sos"))
    )
    assert_same_rows(
        *(
            df.select("game_id", "cluster_id", "sq_distance")
            for df in (baseline_df, repartitioned_df)
        )
    )
    actual = to_sorted_pandas(baseline_df)
    assert_converged(standardize_features(actual), actual)
    assert (
        actual.sq_distance.sum() <= 1.02 * reference_seed_band_kmeans(actual)[1].sum()
    )


def test_cluster_assignment_and_sums_do_not_materialize_distance_matrix():
    rng = np.random.default_rng(0)
    points = rng.integers(-3, 4, (50_001, 16)).astype(float)
    centroids = rng.integers(-1, 2, (10, 5, 16)).astype(float)
    centroids[0], centroids[1, 0], centroids[2, 3] = np.nan, np.nan, centroids[2, 1]
    tracemalloc.start()
    labels = arrays.find_nearest_centroids(points, centroids)
    sums = arrays.cluster_sums(labels, 5, points)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    distances = arrays.partial_squared_distances(points, centroids)
    assert (labels == distances.argmin(axis=1)).all()
    assert (
        sums
        == [
            [points[run_labels == cluster].sum(axis=0) for cluster in range(5)]
            for run_labels in labels
        ]
    ).all()
    assert peak_bytes < distances.nbytes / 4


def test_selects_lowest_cost_initialization(spark):
    model_games = standardize(
        make_underdog_df(spark, make_synthetic_clusters([8] * 12, spread=2)[0])
    )
    single_start, multi_start = (
        to_sorted_pandas(
            archetypes.kmeans_clusters(model_games, KMeansSettings(starts=n))
        )
        for n in (1, 10)
    )
    assert multi_start.sq_distance.sum() < single_start.sq_distance.sum()


def test_fit_is_independent_of_partition_count(spark, monkeypatch):
    monkeypatch.setattr(batches, "FAN_IN", 3)
    model_games = standardize(
        make_underdog_df(spark, make_synthetic_clusters([60] * 7, spread=3)[0])
    )
    points_df = kmeans.prepare_points(model_games.games)
    problems = {0: kmeans.ClusteringProblem(model_games.scaling, 5)}
    expected, actual = (
        kmeans.fit(points_df.repartition(n, "diff_sos"), problems, KMeansSettings())[0]
        for n in (1, 7)
    )
    assert (
        expected.sizes.tolist() == actual.sizes.tolist()
        and expected.centres == pytest.approx(actual.centres)
    )


def test_slower_converging_initialization_can_have_lowest_final_cost():
    points = make_synthetic_clusters([100] * 12, spread=4)[0]
    ids = np.arange(len(points))
    search = KMeansSettings().search(5, len(FEATURES))
    early_costs = None
    while not search.is_finished:
        search.advance(search.tally(ids, ids % 5, points, np.ones(len(ids))))
        if early_costs is None and len(search.unsettled) < 10:
            early_costs = search.costs.sum(axis=1)
    assert search.costs.sum(axis=1).argmin() != early_costs.argmin()
    assert (
        search.cheapest(by_size=True)[-1].sum()
        < search.costs[early_costs.argmin()].sum()
    )


def test_model_fit_on_feature_subset_ignores_other_features(spark, tmp_path):
    values, true_labels = make_synthetic_clusters([50, 40, 30, 20, 10], spread=0.05)
    values[:, 4:-1] = np.nan
    games_df = make_underdog_df(spark, values)
    archetypes.ArchetypeModel.fit(standardize(games_df, FEATURES[:4])).save(
        spark, str(tmp_path)
    )
    scored_df = archetypes.ArchetypeModel.load(spark, str(tmp_path)).score(games_df)
    assert to_sorted_pandas(scored_df).cluster_id.tolist() == true_labels.tolist()


def test_explicit_default_feature_set_matches_default_clustering(spark):
    values, _ = make_synthetic_clusters([60] * 4, spread=2)
    values[:, 0] = 1
    games_df = make_underdog_df(spark, values)
    actual_df = archetypes.cluster_feature_sets(
        games_df, {"default": FEATURES, "constant": FEATURES[:1]}
    ).drop("feature_set")
    assert_same_rows(
        actual_df,
        archetypes.kmeans_clusters(standardize(games_df)).select(actual_df.columns),
    )


def test_imbalanced_input_leaves_no_empty_clusters(spark):
    values, _ = make_synthetic_clusters([2_000, 1, 1, 1, 1], spread=0)
    actual = to_sorted_pandas(
        archetypes.kmeans_clusters(standardize(make_underdog_df(spark, values)))
    )
    assert actual.cluster_id.value_counts().sort_index().tolist() == [2_000, 1, 1, 1, 1]


def test_cluster_count_is_capped_by_distinct_points(spark):
    model_games = standardize(
        make_underdog_df(spark, make_synthetic_clusters([4, 2, 1], spread=0)[0])
    )
    assert collect_sorted_rows(
        archetypes.kmeans_clusters(model_games).groupBy("cluster_id").count()
    ) == [(0, 4), (1, 2), (2, 1)]
    metrics_df = validation.compare_cluster_counts(
        model_games, range(2, 9), KMeansSettings()
    )
    assert collect_sorted_rows(metrics_df, "k", "is_best") == [(2, False), (3, True)]


@pytest.mark.parametrize("passes", [2, 20])
def test_seed_band_refinement_matches_reference_lloyd_with_empty_band(spark, passes):
    values, _ = make_synthetic_clusters([40] * 5, spread=6)
    values[:, -1] = np.resize([2, 4, 8, 10, 11, 15, 30], len(values))
    actual = to_sorted_pandas(
        archetypes.refine_seed_bands(
            standardize(make_underdog_df(spark, values)), passes
        )
    )
    labels, distances = reference_seed_band_kmeans(actual, passes)
    assert set(actual.start_cluster) == {0, 2, 3, 4}
    assert actual.cluster_id.tolist() == labels.tolist()
    assert actual.sq_distance.to_numpy() == pytest.approx(distances)


def test_silhouette_matches_pairwise_reference(spark):
    model_games = standardize(
        make_underdog_df(
            spark, make_synthetic_clusters([40, 30, 20, 10, 1], spread=1)[0]
        )
    )
    metrics = (
        validation.compare_cluster_counts(model_games, range(2, 9), KMeansSettings())
        .toPandas()
        .set_index("k")
    )
    clustered = to_sorted_pandas(archetypes.kmeans_clusters(model_games))
    distance_sums = (
        pd.DataFrame(
            squared_distances(
                standardize_features(clustered), standardize_features(clustered)
            )
        )
        .groupby(clustered.cluster_id)
        .sum()
        .to_numpy()
    )
    sizes = clustered.cluster_id.value_counts().sort_index().to_numpy()

    def compute_silhouette(game_idx, cluster_id):
        if sizes[cluster_id] == 1:
            return 0
        intra_dist = distance_sums[cluster_id, game_idx] / (sizes[cluster_id] - 1)
        nearest_dist = np.delete(distance_sums[:, game_idx] / sizes, cluster_id).min()
        return (nearest_dist - intra_dist) / max(intra_dist, nearest_dist)

    assert metrics.silhouette[5] == pytest.approx(
        np.mean(
            [
                compute_silhouette(*assignment)
                for assignment in enumerate(clustered.cluster_id)
            ]
        )
    )
    assert (
        metrics.cost[5] == pytest.approx(clustered.sq_distance.sum())
        and metrics.smallest_size[5] == 1
    )
    assert (
        metrics.cost.is_monotonic_decreasing
        and metrics.is_best.idxmax() == metrics.silhouette.idxmax()
    )


def test_small_and_large_leagues_are_clustered_independently(spark):
    sizes = {1: 900, 2: 400, 3: 120, 4: 50, 5: 49}
    values = np.vstack(
        [
            make_synthetic_clusters([size], seed=league, spread=4)[0]
            for league, size in sizes.items()
        ]
    )
    leagues = np.repeat(list(sizes), list(sizes.values()))
    values = np.vstack([values, values[-49:]])
    leagues = np.append(leagues, leagues[-49:])
    games_df = make_underdog_df(spark, values, league_id=leagues)
    actual = to_sorted_pandas(
        cluster_each_league(games_df, games_per_block=500).join(
            games_df, ["game_id", "league_id"]
        )
    )
    assert set(actual.league_id) == {1, 2, 3, 4}
    for league, league_games in actual.groupby("league_id"):
        assert len(league_games) == sizes[league] and set(
            league_games.cluster_id
        ) == set(range(5))
        assert_converged(standardize_features(league_games), league_games)
        assert (
            league_games.sq_distance.sum()
            <= 1.05 * reference_seed_band_kmeans(league_games)[1].sum()
        )


def test_large_league_matches_global_fit_regardless_of_block_size(spark):
    games_df = make_underdog_df(
        spark, make_synthetic_clusters([2_000] * 6, spread=3)[0]
    )
    expected_df = archetypes.kmeans_clusters(standardize(games_df)).select(
        "game_id", "league_id", "cluster_id", "sq_distance"
    )
    for games_per_block in (5_000, 20_000):
        assert_same_rows(
            cluster_each_league(games_df, games_per_block=games_per_block), expected_df
        )


def test_walk_forward_backtest_trains_only_on_prior_seasons(spark):
    values, true_labels = make_synthetic_clusters([80] * 5)
    rng = np.random.default_rng(1)
    seasons = np.repeat([2019, 2020, 2021, 2023], [40, 120, 120, 120])
    upsets = (rng.random(400) < true_labels / 5).astype(int)
    games_df = make_underdog_df(spark, values, season=seasons, upset=upsets)
    expected = []
    for season in (2021, 2023):
        train, test = seasons < season, seasons == season
        cluster_rates, base_rate = (
            pd.Series(upsets[train]).groupby(true_labels[train]).mean().to_numpy(),
            upsets[train].mean(),
        )
        brier_scores = (
            np.mean((forecast - upsets[test]) ** 2)
            for forecast in (base_rate, cluster_rates[true_labels[test]])
        )
        expected.append(
            pytest.approx((season, train.sum(), test.sum(), base_rate, *brier_scores))
        )
    assert (
        collect_sorted_rows(
            validation.validate_walk_forward(
                games_df, range(2020, 2025), KMeansSettings()
            )
        )
        == expected
    )


def test_single_season_archetype_is_unstable(spark):
    values, true_labels = make_synthetic_clusters([200, 190, 180, 170, 12])
    seasons = np.where(true_labels == 4, 2010, 2011 + np.arange(len(true_labels)) % 10)
    model_games = standardize(make_underdog_df(spark, values, season=seasons))
    stability_df = validation.evaluate_cluster_stability(
        archetypes.kmeans_clusters(model_games), model_games.scaling, KMeansSettings()
    )
    assert collect_sorted_rows(
        stability_df, "cluster_id", "n_refits", "keeps_name"
    ) == [(cluster_id, 20, cluster_id < 4) for cluster_id in range(5)]
