from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from longshot.features import FEATURES
from longshot.models.components import compute_principal_components
from longshot.models.forest import (
    ForestSettings,
    calibrate_probabilities,
    train_forest,
    predict_upset_probabilities,
)
from longshot.models.logistic import compute_odds_ratios
from longshot.models.neighbours import find_similar_games
from longshot.models.scaling import standardize
from longshot.plans.archetypes.alternatives import upset_forest, upset_logistic
from tests.brute_force import roc_area, standardize_features
from tests.comparing import assert_same_rows, run_reference_query, collect_sorted_rows
from tests.samples import make_synthetic_clusters, make_underdog_df


@pytest.fixture(scope="module")
def games(small_source):
    return run_reference_query("model_games", small_source).to_pandas()


def test_odds_ratios_match_newtons_method(spark, small_source, games):
    design = np.column_stack([np.ones(len(games)), standardize_features(games)])
    penalty = np.diag([0] + [0.001] * len(FEATURES))
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            design.T @ (probs - games.upset.to_numpy()) / len(games) + penalty @ weights
        )
        weights -= np.linalg.solve(
            design.T * (probs * (1 - probs)) @ design / len(games) + penalty, gradient
        )
    actual = dict(
        collect_sorted_rows(upset_logistic(spark, small_source), "term", "odds_ratio")
    )
    assert actual == pytest.approx(
        dict(zip(["intercept", *FEATURES], np.exp(weights), strict=True)), rel=1e-7
    )


def test_forest_auc_is_at_least_seed_gap_baseline_on_holdout_seasons(
    spark, small_source, games, tmp_path
):
    predictions = (
        upset_forest(spark, small_source, str(tmp_path)).toPandas().merge(games)
    )
    assert len(predictions) == (games.season >= 2022).sum()
    auc_scores = {
        "forest": roc_area(predictions.upset_probability, predictions.upset),
        "seed_gap": roc_area(-predictions.seed_diff, predictions.upset),
    }
    assert auc_scores["forest"] >= auc_scores["seed_gap"]
    assert predictions.upset_probability.mean() == pytest.approx(
        games.upset[games.season < 2022].mean(), abs=0.05
    )
    reported = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quality.parquet")), "forecast", "roc_area"
    )
    assert dict(reported) == pytest.approx(auc_scores, abs=1e-12)


def test_forest_is_independent_of_partitioning(spark):
    games_df = make_underdog_df(spark, make_synthetic_clusters([300], spread=3)[0])
    forests = (
        train_forest(df, ForestSettings(trees=5))
        for df in (games_df, games_df.repartition(3, "diff_sos"))
    )
    assert_same_rows(
        *(predict_upset_probabilities(forest, games_df) for forest in forests)
    )


def test_calibrated_mean_matches_training_rate_with_heavily_duplicated_upset(spark):
    values = make_synthetic_clusters([1_500], spread=3)[0]
    upsets = (
        np.random.default_rng(0).random(1_500)
        < 0.1 + 0.3 * (values[:, 0] > values[:, 0].mean())
    ).astype(int)
    train_labels = np.append(upsets[:1_000], [1] * 750)
    forest = train_forest(
        make_underdog_df(
            spark, np.vstack([values[:1_000], [values[0]] * 750]), upset=train_labels
        )
    )
    scored_df = predict_upset_probabilities(
        forest, make_underdog_df(spark, values[1_000:], upset=upsets[1_000:])
    )
    uncalibrated, calibrated = (
        df.toPandas()
        for df in (scored_df, calibrate_probabilities(scored_df, train_labels.mean()))
    )
    assert (
        calibrated.upset_probability.mean() == pytest.approx(train_labels.mean())
        and calibrated.upset_probability.max() <= 1
    )
    assert (
        calibrated.upset_probability.rank().tolist()
        == uncalibrated.upset_probability.rank().tolist()
    )


def test_single_class_input_gives_constant_predictions_and_no_odds_ratios(spark):
    games_df = make_underdog_df(spark, make_synthetic_clusters([30])[0], upset=0)
    scored_df = predict_upset_probabilities(
        train_forest(games_df, ForestSettings(trees=2)), games_df
    )
    assert scored_df.agg(F.max("upset_probability")).first()[0] == 0
    assert compute_odds_ratios(standardize(games_df)).isEmpty()


def test_components_are_eigenvectors_even_with_a_constant_feature(spark):
    values, _ = make_synthetic_clusters([50] * 4, spread=2)
    values[:, -1] = 5
    components = compute_principal_components(
        make_underdog_df(spark, values)
    ).toPandas()
    covariance = np.pad(np.corrcoef(values[:, :-1].T), (0, 1))
    loadings = np.stack(components.loadings)
    np.testing.assert_allclose(
        loadings @ covariance,
        np.diag(components.explained_variance) @ loadings,
        atol=1e-9,
    )
    np.testing.assert_allclose(loadings @ loadings.T, np.eye(16), atol=1e-9)
    np.testing.assert_allclose(
        components.cumulative_share, components.explained_variance.cumsum() / 15
    )
    assert (
        components.explained_variance.is_monotonic_decreasing
        and (loadings.max(axis=1) >= -loadings.min(axis=1)).all()
    )
    assert compute_principal_components(
        make_underdog_df(spark, np.ones((3, 16)))
    ).isEmpty()


def check_matches(games_df, matches):
    """Assert the similarity search invariants and return recall against the exact top five matches."""
    games_pdf = games_df.toArrow().to_pandas().sort_values("game_id", ignore_index=True)
    vectors = standardize_features(games_pdf)
    seasons = games_pdf.season.to_numpy()
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    actual = matches.to_pandas().sort_values(
        ["game_id", "similarity", "similar_game_id"], ascending=[True, False, True]
    )
    query_idx = actual.game_id.to_numpy() - 1
    match_idx = actual.similar_game_id.to_numpy() - 1

    n_candidates = np.searchsorted(np.sort(seasons), seasons)
    assert (
        np.bincount(query_idx, minlength=len(games_pdf)) == np.minimum(n_candidates, 5)
    ).all()
    assert (
        not actual.duplicated(["game_id", "similar_game_id"]).any()
        and (seasons[match_idx] < seasons[query_idx]).all()
    )
    assert (actual.match_rank == actual.groupby("game_id").cumcount() + 1).all()
    assert (actual.similar_upset == games_pdf.upset.to_numpy()[match_idx]).all()
    np.testing.assert_allclose(
        actual.similarity,
        (vectors[query_idx] * vectors[match_idx]).sum(axis=1),
        atol=1e-9,
    )
    similarities = np.where(
        seasons[None, :] < seasons[:, None], vectors @ vectors.T, -np.inf
    )
    return (
        actual.similarity
        >= np.partition(similarities, -5, axis=1)[query_idx, -5] - 1e-9
    ).mean()


def test_similarity_search_is_exact_with_few_candidates(spark):
    games_df = make_underdog_df(
        spark,
        make_synthetic_clusters([600], spread=3)[0],
        season=np.repeat([1, 2, 3, 4], [3, 1, 296, 300]),
    )
    assert (
        check_matches(games_df, find_similar_games(standardize(games_df)).toArrow())
        == 1
    )


def test_similarity_search_has_high_recall_across_buckets_and_duplicates(spark):
    values, _ = make_synthetic_clusters([4_000], spread=3)
    seasons = 2010 + np.arange(len(values)) % 15
    games_df = make_underdog_df(
        spark,
        np.vstack([values, [values[7]] * 2_000]),
        season=[*seasons, *[seasons[7]] * 2_000],
    )
    input_dfs = (games_df, games_df.repartition(3, "diff_sos"))
    matches, repartitioned_matches = (
        find_similar_games(standardize(df), bucket_size=500).toArrow()
        for df in input_dfs
    )
    assert check_matches(games_df, matches) >= 0.85
    assert_same_rows(matches, repartitioned_matches)
