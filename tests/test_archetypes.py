"""Test the archetype jobs on the sample tables against the cluster assignments they all share."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
import pytest

from longshot.definitions import build_definition_query
from longshot.features import FEATURES
from longshot.jobs import get_all_jobs
from longshot.models.archetypes import ArchetypeModel
from longshot.operators import archetypes
from longshot.operators.reshaping import label_features
from longshot.plans.archetypes.scoring import score_new_season
from longshot.runtime import run_concurrently, create_local_df
from tests.brute_force import (
    assert_converged,
    cluster_means,
    reference_seed_band_kmeans,
    standardize_features,
    squared_distances,
)
from tests.comparing import (
    assert_same_rows,
    run_reference_query,
    collect_sorted_rows,
    run_sql,
)

CLUSTER_REPORTS = (
    *(
        "cluster_underdogs",
        "underdog_archetypes",
        "archetype_centers",
        "archetype_seed_means",
    ),
    *(
        "archetype_top_features",
        "archetype_examples",
        "feature_importance",
        "archetype_profiles",
    ),
)
FEATURE_REPORTS = (
    *("feature_null_counts", "validate_features", "feature_histograms"),
    *("feature_correlations", "feature_means", "outcome_comparison"),
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("archetypes")


@pytest.fixture(scope="module")
def tables(spark, small_source, folder):
    default_jobs = (
        "archetype_upset_rates",
        "archetype_significance",
        "score_new_season",
        "bracket_cheat_sheet",
    )
    job_options = dict.fromkeys(
        (*CLUSTER_REPORTS, *default_jobs, "archetype_trends"), {}
    ) | {
        "run_analysis": {"target": str(folder / "reports")},
        "fit_archetype_model": {"model": str(folder / "model")},
        "archetype_ranking": {"names": {0: "The Many"}},
    }

    def run_job(name):
        return get_all_jobs()[name](spark, small_source, **job_options[name]).toArrow()

    return run_concurrently(
        spark, {name: partial(run_job, name) for name in job_options}
    )


@pytest.fixture(scope="module")
def reports(tables):
    return {name: table.to_pandas() for name, table in tables.items()}


@pytest.fixture(scope="module")
def games(reports, small_source):
    expected = run_reference_query("model_games", small_source).to_pandas()
    assert len(expected) == len(reports["cluster_underdogs"])
    return expected.merge(
        reports["cluster_underdogs"], on=["game_id", "upset"], how="left"
    )


@pytest.fixture(scope="module")
def centres(games):
    return cluster_means(standardize_features(games), games.cluster_id).set_axis(
        FEATURES, axis=1
    )


def index_by_cluster(report):
    return report.set_index("cluster_id").sort_index()


def test_clustering_converges_with_low_cost(games):
    assert set(games.cluster_id) == set(range(5))
    assert_converged(standardize_features(games), games)
    assert games.sq_distance.sum() <= 1.02 * reference_seed_band_kmeans(games)[1].sum()


def test_cluster_sizes_upset_rates_and_ranks(reports, games):
    expected = games.groupby("cluster_id").upset.agg(["count", "sum", "mean"])
    for name in ("underdog_archetypes", "archetype_upset_rates"):
        np.testing.assert_allclose(
            index_by_cluster(reports[name])[["n_games", "n_upsets", "upset_rate"]],
            expected,
        )
    ranking = reports["archetype_ranking"]
    assert (
        ranking.cluster_id.tolist()
        == expected["mean"].sort_values(ascending=False).index.tolist()
    )
    assert ranking.rate_rank.tolist() == [1, 2, 3, 4, 5]
    descriptions = index_by_cluster(
        reports["underdog_archetypes"]
    ).description.str.replace("\n", " / ")
    assert index_by_cluster(ranking).archetype_name.tolist() == [
        "The Many",
        *descriptions[1:],
    ]


def test_centroids_in_standardized_and_raw_units(reports, games, centres):
    actual = reports["archetype_centers"].pivot(
        index="cluster_id", columns="feature_pos"
    )
    np.testing.assert_allclose(actual.z, centres, atol=1e-9)
    np.testing.assert_allclose(
        actual.raw_value, games.groupby("cluster_id")[list(FEATURES)].mean(), atol=1e-9
    )
    np.testing.assert_allclose(
        np.stack(index_by_cluster(reports["fit_archetype_model"]).centre),
        centres,
        atol=1e-9,
    )


def test_seed_means(reports, games):
    expected = games.groupby("cluster_id")[["dog_seed", "fav_seed", "seed_diff"]].mean()
    np.testing.assert_allclose(
        index_by_cluster(reports["archetype_seed_means"]).iloc[:, 1:], expected
    )


def test_trends(reports, games):
    actual = reports["archetype_trends"].pivot(index="cluster_id", columns="season")
    np.testing.assert_allclose(
        actual.share, pd.crosstab(games.cluster_id, games.season, normalize="columns")
    )
    np.testing.assert_allclose(
        actual.upset_rate, games.pivot_table("upset", "cluster_id", "season")
    )


def test_top_features(reports, centres):
    for cluster, top in (
        reports["archetype_top_features"]
        .sort_values("feature_rank")
        .groupby("cluster_id")
    ):
        assert (
            top.feature.tolist()
            == centres.loc[cluster].abs().nlargest(5).index.tolist()
        )
        assert (top.direction == np.where(top.z > 0, "up", "down")).all()


def test_examples_are_the_most_recent_games(reports, games):
    expected = games.sort_values(
        ["cluster_id", "season", "game_id"], ascending=[True, False, True]
    )
    actual = (
        reports["archetype_examples"]
        .sort_values(["cluster_id", "example_no"])
        .drop(columns="example_no")
    )
    assert actual.to_dict("records") == expected.groupby("cluster_id").head(10)[
        actual.columns
    ].to_dict("records")


def test_importance_and_profiles(reports, games, centres):
    importance = reports["feature_importance"].sort_values("importance_rank")
    expected = centres.var().nlargest(16)
    assert importance.feature.tolist() == expected.index.tolist()
    assert importance.importance.tolist() == pytest.approx(expected.tolist())
    profiles = reports["archetype_profiles"]
    assert len(profiles) == 80
    percentages = (games.groupby("cluster_id").upset.mean() * 100).round(1)
    assert (profiles.upset_rate_pct == profiles.cluster_id.map(percentages)).all()
    assert (
        profiles.importance_rank == profiles.feature.map(expected.rank(ascending=False))
    ).all()
    assert ((profiles.chart_side == "strength") == (profiles.z < 0)).all()
    assert (
        (profiles.chart_side != profiles.polarity_side)
        == (profiles.feature == "diff_win_pct")
    ).all()


def test_significance(reports, games):
    actual = index_by_cluster(reports["archetype_significance"])
    observed = pd.crosstab(games.cluster_id, games.upset).to_numpy()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    statistic = ((observed - expected) ** 2 / expected).sum()
    np.testing.assert_allclose(actual.expected_upsets, expected[:, 1])
    np.testing.assert_allclose(actual.chi_square, statistic)
    np.testing.assert_allclose(
        actual.p_value, math.exp(-statistic / 2) * (1 + statistic / 2)
    )
    expected_by_gap = (
        games.groupby("seed_diff")
        .upset.transform("mean")
        .groupby(games.cluster_id)
        .sum()
    )
    np.testing.assert_allclose(actual.expected_by_gap, expected_by_gap)


def test_run_analysis_matches_individual_jobs(
    spark, tables, reports, games, folder, small_source
):
    manifest = reports["run_analysis"].set_index("report")
    expected = {name: tables[name] for name in CLUSTER_REPORTS}
    expected |= {
        name: run_reference_query(name, small_source) for name in FEATURE_REPORTS
    }
    assert manifest.n_rows.to_dict() == {
        name: table.num_rows for name, table in expected.items()
    }
    for name, table in expected.items():
        assert_same_rows(
            spark.read.parquet(str(folder / "reports" / f"{name}.parquet")), table
        )
    funnel = (
        run_reference_query("underdog_funnel", small_source)
        .to_pandas()
        .set_index("stage")
        .n_games
    )
    assert manifest.n_games[list(FEATURE_REPORTS)].tolist() == [funnel.reframed] * 5 + [
        funnel.underdog_games
    ]
    assert set(manifest.n_games[list(CLUSTER_REPORTS)]) == {len(games)}


def test_new_games_are_assigned_to_nearest_centroid(
    reports, games, centres, small_source
):
    new_season_query = build_definition_query("model_games").replace(
        "BETWEEN 2010 AND 2024", "= 2025"
    )
    new_games = (
        run_sql(new_season_query, small_source).to_pandas().sort_values("game_id")
    )
    distances = squared_distances(
        standardize_features(new_games, like=games), centres.to_numpy()
    )
    scored = reports["score_new_season"].sort_values("game_id")
    assert scored.game_id.tolist() == new_games.game_id.tolist() != []
    assert scored.cluster_id.tolist() == distances.argmin(axis=1).tolist()
    np.testing.assert_allclose(scored.sq_distance, distances.min(axis=1))
    np.testing.assert_allclose(
        scored.past_upset_rate,
        scored.cluster_id.map(games.groupby("cluster_id").upset.mean()),
    )


def test_cheat_sheet_clusters_match_scored_games(reports):
    picks = reports["bracket_cheat_sheet"]
    played = picks.merge(
        reports["score_new_season"], on=["dog_team", "fav_team", "seed_diff"]
    )
    assert (
        len(played) > len(picks) / 2
        and (played.cluster_id_x == played.cluster_id_y).all()
    )
    sort_keys = ["past_upset_rate", "seed_diff", "dog_team_id", "fav_team_id"]
    sorted_picks = picks.sort_values(sort_keys, ascending=[False, True, True, True])
    assert (
        sorted_picks.groupby("league_id").cumcount() + 1 == sorted_picks.pick_rank
    ).all()


def test_saved_model_scores_without_refitting(
    spark, tables, folder, small_source, monkeypatch
):
    monkeypatch.delattr(ArchetypeModel, "fit")
    assert_same_rows(
        score_new_season(spark, small_source, model=str(folder / "model")),
        tables["score_new_season"],
    )


def test_descriptions_respect_feature_polarity(spark):
    cases = {
        "Strong: Win %, Luck, Def. eFG%": dict(
            diff_win_pct=0.9, diff_defg_pct=-0.7, diff_luck=-0.7
        ),
        "Weak: Tempo, Large Seed Gap, Win %": dict(
            diff_adj_tempo=2.0, seed_diff=1.5, diff_win_pct=-1.0
        ),
        "Strong: Bench Depth, Small Seed Gap\nWeak: Luck": dict(
            diff_bench=-4, diff_luck=3, seed_diff=-2, diff_sos=1
        ),
        "Strong: Small Seed Gap\nWeak: Luck, Win %": dict(
            diff_luck=0, diff_win_pct=0, seed_diff=0
        ),
    }
    rows = [
        (cluster, 4, 1, name, z)
        for cluster, centroid in enumerate(cases.values())
        for name, z in centroid.items()
    ]
    centroids_df = create_local_df(
        spark,
        rows,
        "cluster_id long, n_games long, n_upsets long, feature string, z double",
    )
    descriptions_df = archetypes.build_cluster_descriptions(
        label_features(centroids_df)
    )
    assert collect_sorted_rows(descriptions_df, "cluster_id", "description") == list(
        enumerate(cases)
    )


def test_importance_tier_thresholds_are_inclusive(spark):
    tiers_df = archetypes.assign_importance_tiers(
        create_local_df(spark, zip([0.8, 0.79, 0.4, 0.39, None]), "importance double")
    )
    assert [row.tier.split()[0] for row in tiers_df.collect()] == [
        "Primary",
        "Secondary",
        "Secondary",
        "Minor",
        "Minor",
    ]
