"""Invariant and tolerance tests for jobs with no single expected output, run end to end on the sample tables."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pytest

from longshot.features import FEATURES, LEADING_FEATURES
from longshot.jobs import get_all_jobs
from longshot.models.bracket import compute_advance_probabilities
from longshot.rules import MAIN_DRAW
from longshot.runtime import run_concurrently
from tests.brute_force import (
    assert_converged,
    cluster_means,
    reference_seed_band_kmeans,
    standardize_features,
    squared_distances,
)
from tests.comparing import run_reference_query, collect_sorted_rows
from tests.samples import read_raw, write_raw

JOBS = """
    cluster_underdogs refine_seed_bands league_archetypes cluster_chosen_features choose_cluster_count
    walk_forward_backtest archetype_stability similar_underdogs feature_pca bootstrap_mean_gaps
    approx_feature_quantiles bracket_advance_odds upset_logistic
""".split()


@pytest.fixture(scope="module")
def results(spark, small_source):
    jobs = get_all_jobs()

    def run_job(name):
        return jobs[name](spark, small_source).toArrow().to_pandas()

    return run_concurrently(spark, {name: partial(run_job, name) for name in JOBS})


@pytest.fixture(scope="module")
def games(small_source):
    columns = ["game_id", "league_id", "season", "upset", *FEATURES]
    return run_reference_query("model_games", small_source).to_pandas()[columns]


def test_archetypes_converge_with_cost_close_to_seed_band_kmeans(results, games):
    labels, distances = reference_seed_band_kmeans(games)
    assert (
        games.merge(results["refine_seed_bands"]).cluster_id.tolist() == labels.tolist()
    )
    clustered = games.merge(results["cluster_underdogs"])
    assert_converged(standardize_features(games), clustered)
    assert clustered.sq_distance.sum() <= 1.02 * distances.sum()


def test_league_archetypes_converge_with_cost_close_to_reference(results, games):
    n_distinct = games.drop_duplicates(
        ["league_id", *FEATURES]
    ).league_id.value_counts()
    clustered = games.merge(results["league_archetypes"])
    assert len(clustered) == games.league_id.map(n_distinct).ge(50).sum()
    for _, group in clustered.groupby("league_id"):
        assert_converged(standardize_features(group), group)
        assert (
            group.cluster_id.nunique() == 5
            and group.sq_distance.sum()
            <= 1.05 * reference_seed_band_kmeans(group)[1].sum()
        )


def test_each_feature_set_is_clustered_separately(results, small_source):
    by_feature_set = dict(
        list(results["cluster_chosen_features"].groupby("feature_set"))
    )
    assert {
        name: group.cluster_id.nunique() for name, group in by_feature_set.items()
    } == {"all": 5, "pruned": 5, "leading": 5}
    underdogs = (
        run_reference_query("underdog_games", small_source)
        .to_pandas()
        .dropna(subset=list(LEADING_FEATURES))
    )
    leading = underdogs.merge(by_feature_set["leading"])
    assert len(by_feature_set["all"]) < len(by_feature_set["leading"]) == len(underdogs)
    assert_converged(standardize_features(leading, features=LEADING_FEATURES), leading)
    assert (
        leading.sq_distance.sum()
        <= 1.05
        * reference_seed_band_kmeans(leading, features=LEADING_FEATURES)[1].sum()
    )


def test_cost_decreases_with_k_and_matches_archetypes_at_five_clusters(results):
    scores_by_k = results["choose_cluster_count"].set_index("k").sort_index()
    assert (
        scores_by_k.index.tolist() == list(range(2, 9))
        and scores_by_k.cost.is_monotonic_decreasing
    )
    assert scores_by_k.cost[5] == pytest.approx(
        results["cluster_underdogs"].sq_distance.sum()
    )


def test_backtest_brier_scores_are_close_to_seed_band_kmeans(results, games):
    for row in results["walk_forward_backtest"].itertuples():
        train = games[games.season < row.season]
        test = games[games.season == row.season]
        labels = reference_seed_band_kmeans(train)[0]
        nearest = squared_distances(
            standardize_features(test, train),
            cluster_means(standardize_features(train), labels).to_numpy(),
        ).argmin(axis=1)
        brier = np.mean(
            (train.upset.groupby(labels).mean().to_numpy()[nearest] - test.upset) ** 2
        )
        assert (row.n_train, row.n_test, row.base_rate) == (
            len(train),
            len(test),
            pytest.approx(train.upset.mean()),
        )
        assert row.brier_archetype == pytest.approx(brier, abs=0.3 / np.sqrt(len(test)))


def test_stability_report_is_consistent_with_archetypes(results):
    report = results["archetype_stability"].sort_values("cluster_id")
    assert (
        report.n_games.tolist()
        == results["cluster_underdogs"].cluster_id.value_counts().sort_index().tolist()
    )
    assert (report.n_refits == 20).all() and (
        report.keeps_name == (report.mean_overlap >= 0.75)
    ).all()
    assert report.mean_overlap.between(report.min_overlap, 1).all()


def test_similar_underdogs_have_high_top_five_recall(results, games):
    vectors = standardize_features(games)
    seasons = games.season.to_numpy()
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    fifth_best = np.sort(
        np.where(seasons < seasons[:, None], vectors @ vectors.T, -np.inf), axis=1
    )[:, -5]
    matches = results["similar_underdogs"].merge(games.assign(fifth=fifth_best))
    assert (
        len(matches) == 5 * np.isfinite(fifth_best).sum()
        and (matches.similarity >= matches.fifth - 1e-9).mean() >= 0.9
    )


def test_principal_components_diagonalize_covariance(results, games):
    components = results["feature_pca"]
    loadings = np.stack(components.loadings)
    covariance = np.cov(standardize_features(games).T, bias=True)
    np.testing.assert_allclose(
        loadings @ covariance @ loadings.T,
        np.diag(components.explained_variance),
        atol=1e-6,
    )


def test_bootstrap_intervals_are_close_to_normal_approximation(results, small_source):
    std_errors = run_reference_query("feature_significance", small_source).to_pandas()[
        ["feature", "std_error"]
    ]
    intervals = results["bootstrap_mean_gaps"].merge(std_errors)
    for bound, z in ((intervals.ci_low, -1.96), (intervals.ci_high, 1.96)):
        assert (
            (bound - intervals.mean_diff) / intervals.std_error
        ).tolist() == pytest.approx([z] * len(FEATURES), abs=0.7)


def test_approximate_quantiles_are_within_one_percentile_rank(results, small_source):
    underdogs = run_reference_query("underdog_games", small_source).to_pandas()
    assert len(results["approx_feature_quantiles"]) == len(FEATURES) * 2 * 5
    for row in results["approx_feature_quantiles"].itertuples():
        values = underdogs[row.feature][underdogs.upset == row.upset].dropna()
        assert len(values) == row.n_values
        assert (
            100 * (values < row.estimate).mean() - 1
            <= row.pct
            <= 100 * (values <= row.estimate).mean() + 1
        )


def test_championship_probabilities_sum_to_one_per_bracket(results):
    odds = results["bracket_advance_odds"]
    probabilities = odds.pivot(
        index=["league_id", "team_id"], columns="round_name"
    ).win_probability
    assert probabilities.Championship.groupby(
        "league_id"
    ).sum().to_numpy() == pytest.approx(1)
    assert (np.diff(probabilities[list(MAIN_DRAW)], axis=1) <= 1e-12).all()


def test_advance_probabilities_handle_play_ins_and_byes():
    # Teams 1 and 2 meet in a play-in and the winner faces team 3. Team 4 is alone in the other half of the bracket.
    win_matrix = np.array(
        [
            [0, 0.5, 0.8, 0.5],
            [0.5, 0, 0.4, 0.5],
            [0.2, 0.6, 0, 0.25],
            [0.5, 0.5, 0.75, 0],
        ]
    )
    expected = np.array([*[[0.4, 0.2, 0.4, 1]] * 5, [0.2, 0.1, 0.1, 0.6]])
    assert compute_advance_probabilities(
        np.array([0, 0, 1, 40]), win_matrix
    ) == pytest.approx(expected)


def test_bracket_odds_match_logistic_model_and_report_excluded_seedings(
    spark, small_source, tmp_path, results, games
):
    raw = read_raw(small_source)
    seed_codes = {1: "W01", 2: "W16", 3: "X08", 4: "X09", 5: "Y02", 6: "Y15", 7: "y03"}
    seedings = [
        {"league_id": -1, "season": 2026, "team_id": -team, "seed_code": code}
        for team, code in seed_codes.items()
    ]
    same_slot_seedings = [
        {"league_id": -2, "season": 2026, "team_id": -team, "seed_code": "W01"}
        for team in (8, 9, 10)
    ]
    raw["seedings"] += seedings * 2 + same_slot_seedings
    for team, rank, wins, losses in ((1, 10, 30, 10), (2, 50, 20, 20)):
        raw["team_list"].append({"team_id": -team, "team_name": f"Made up {team}"})
        ranks = {feature.replace("diff_", "rank_"): rank for feature in FEATURES}
        for table in ("raw_ratings", "raw_four_factors", "raw_height"):
            raw[table].append(
                ranks
                | {
                    "team_name": f"Made up {team}",
                    "season": 2026,
                    "wins": wins,
                    "losses": losses,
                }
            )
    odds_df = get_all_jobs()["bracket_advance_odds"](
        spark, write_raw(tmp_path, **raw), str(tmp_path / "out"), season=2026
    )

    matchup = pd.DataFrame(
        [dict.fromkeys(FEATURES, 40) | {"diff_win_pct": -0.25, "seed_diff": 15}]
    )
    odds_ratios = results["upset_logistic"].set_index("term").odds_ratio
    upset_prob = 1 - 1 / (
        1
        + odds_ratios["intercept"]
        * np.prod(
            odds_ratios[list(FEATURES)] ** standardize_features(matchup, games)[0]
        )
    )
    expected = {
        -1: 1 - upset_prob,
        -2: upset_prob,
        -3: 0.5,
        -4: 0.5,
        -5: 1 - games.upset.mean(),
        -6: games.upset.mean(),
    }
    assert dict(
        collect_sorted_rows(
            odds_df.where("round_name = 'R64'"), "team_id", "win_probability"
        )
    ) == pytest.approx(expected)
    excluded_df = spark.read.parquet(str(tmp_path / "out/left_out_seedings.parquet"))
    assert collect_sorted_rows(excluded_df.groupBy("problem").count()) == [
        ("crowded league", 3),
        ("malformed code", 1),
    ]
