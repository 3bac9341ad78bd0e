from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from longshot.models.bootstrap import bootstrap_mean_gaps
from longshot.operators import distributions, outcomes, profiling
from longshot.runtime import create_local_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.samples import make_raw_df

FEATURE_NAMES = ("ranks", "shares", "wide", "echo", "constant", "absent")


@pytest.fixture(scope="module")
def table():
    rng, n_rows = np.random.default_rng(3), 6_000
    upset = (rng.random(n_rows) < 0.3).astype("int64")
    ranks = rng.integers(-50, 51, n_rows) - 10.0 * upset
    games_pdf = pd.DataFrame(
        {
            "row_id": np.arange(n_rows),
            "upset": upset,
            "ranks": ranks,
            "shares": np.where(
                rng.random(n_rows) < 0.35, 0.25, rng.normal(0, 0.2, n_rows)
            ),
            "wide": rng.standard_cauchy(n_rows) * 1e3,
            "echo": -ranks + rng.normal(0, 5, n_rows),
            "constant": 0.1,
            "absent": np.nan,
        }
    )
    games_pdf.loc[::17, "ranks"] = np.nan
    games_pdf.loc[::23, "shares"] = np.nan
    return games_pdf


@pytest.fixture(scope="module")
def games(spark, table):
    return spark.createDataFrame(pa.Table.from_pandas(table)).repartition(4)


def test_histograms_match_numpy(games, table):
    bins = (
        distributions.feature_histograms(games, FEATURE_NAMES)
        .toPandas()
        .sort_values("bin_no")
    )
    assert set(bins.feature) == set(FEATURE_NAMES) - {"absent"}
    for feature, feature_bins in bins.groupby("feature"):
        counts, edges = np.histogram(table[feature].dropna(), bins=20)
        assert feature_bins.n_games.tolist() == counts.tolist()
        assert [*feature_bins.bin_low, feature_bins.bin_high.iloc[-1]] == pytest.approx(
            edges
        )


def test_correlations_match_pandas_and_collinear_features_are_pruned(games, table):
    correlations_df = profiling.feature_correlations(games, FEATURE_NAMES)
    matrix = correlations_df.toPandas().pivot(
        index="feature_a", columns="feature_b", values="correlation"
    )
    non_constant = list(FEATURE_NAMES[:4])
    np.testing.assert_allclose(
        matrix.loc[non_constant, non_constant], table[non_constant].corr(), atol=1e-12
    )
    assert matrix[["constant", "absent"]].isna().all(axis=None)

    pruning_results = {
        row.feature: row
        for row in profiling.prune_collinear(correlations_df, FEATURE_NAMES).collect()
    }
    assert [name for name, row in pruning_results.items() if not row.is_kept] == [
        "echo"
    ]
    assert (
        pruning_results["echo"].nearest_kept == "ranks"
        and pruning_results["echo"].correlation < -0.9
    )
    assert (
        pruning_results["ranks"].nearest_kept is None
        and pruning_results["constant"].nearest_kept is None
    )


def test_summary_statistics_match_pandas(games, table):
    summary_rows = distributions.describe_features(
        games, ["upset"], FEATURE_NAMES
    ).collect()
    assert len(summary_rows) == 10
    for upset, feature, *stats in summary_rows:
        assert stats == pytest.approx(
            table.loc[table.upset == upset, feature].describe().tolist(), abs=1e-9
        )


def test_median_is_interpolated_and_single_value_has_null_stddev(spark):
    rows = [(1, 1, None), (1, 2, None), (1, 3, None), (1, 10, None), (0, 7, None)]
    games_df = create_local_df(spark, rows, "upset long, x long, y long")
    actual = collect_sorted_rows(
        outcomes.outcome_comparison(
            outcomes.describe_features_by_outcome(games_df, ["x", "y"]), ["x", "y"]
        )
    )
    assert actual == [
        ("x", 4, 2.5, pytest.approx(4.0824829), 7, 7, None, -3, False),
        ("y", *[None] * 7, False),
    ]


def test_equal_values_share_a_decile(spark):
    games_df = create_local_df(
        spark,
        zip([0.0, -0.0, 0.0, 5.0], [1, 0, 0, 1], strict=True),
        "x double, upset bigint",
    )
    deciles_df = distributions.upset_rate_by_decile(games_df, ["x"])
    assert collect_sorted_rows(deciles_df, "decile", "n_games", "n_upsets") == [
        (1, 3, 1),
        (8, 1, 1),
    ]


def test_estimated_percentiles_are_within_one_percentile_rank(games, table):
    estimates = distributions.estimate_percentiles(games, FEATURE_NAMES).collect()
    assert len(estimates) == 5 * 2 * 5
    for feature, upset, pct, n_values, estimate in estimates:
        values = table.loc[table.upset == upset, feature].dropna()
        assert n_values == len(values)
        assert (
            100 * (values < estimate).mean() <= pct + 1
            and 100 * (values <= estimate).mean() >= pct - 1
        )


def test_nan_counts_as_missing(spark):
    games_df = create_local_df(
        spark, [(1.0, 1), (float("nan"), 2), (None, 3), (2.0, 4)], "x double, y bigint"
    )
    assert collect_sorted_rows(profiling.count_nulls(games_df, ["x", "y"])) == [
        ("x", 4, 2, 0.5),
        ("y", 4, 0, 0.0),
    ]
    assert collect_sorted_rows(profiling.count_nulls(games_df.limit(0), ["x"])) == [
        ("x", 0, 0, None)
    ]


def test_validation_failures_are_reported_without_raising(spark):
    rows = [(1.0, "a", 0), (float("nan"), "b", 2), (3.0, None, None)]
    games_df = create_local_df(spark, rows, "x double, y string, upset long")
    assert collect_sorted_rows(profiling.validate_features(games_df, ["x", "y"])) == [
        ("binary_target", 3, 2, False),
        ("no_missing_features", 3, 2, False),
        ("numeric_features", 2, 1, False),
    ]
    int_target_df = games_df.selectExpr("1 AS x", "0 AS upset")
    assert collect_sorted_rows(
        profiling.validate_features(int_target_df, ["x"]), "n_failing"
    ) == [(0,), (0,), (3,)]


def test_significance_uses_t_distribution_for_small_samples(spark):
    rows = [
        (1, 3.0, 9.0, 0.1, 1.0),
        (1, 4.0, 10.0, 0.1, None),
        (1, 5.0, 11.0, 0.1, None),
    ]
    rows += [(0, value, value, 0.7, value) for value in (1.0, 2.0, 3.0)]
    games_df = create_local_df(
        spark, rows, "upset long, near double, far double, constant double, lone double"
    )
    significance_df = outcomes.feature_significance(games_df, games_df.columns[1:])
    assert collect_sorted_rows(
        significance_df, "feature", "t_stat", "dof", "is_significant"
    ) == [
        ("constant", None, None, None),
        ("far", pytest.approx(9.797959), pytest.approx(4), True),
        ("lone", None, None, None),
        ("near", pytest.approx(2.449490), pytest.approx(4), False),
    ]


def test_measure_gaps_handle_constants_missing_values_and_conflicting_leagues(spark):
    def make_stats_df(name, league_id, **measures):
        rows = [
            dict(zip(measures, values, strict=True))
            for values in zip(*measures.values(), strict=True)
        ]
        teams = [
            {"league_id": league_id, "season": 2020, "team_name": team}
            for team in "ABC"
        ]
        return make_raw_df(
            spark,
            f"raw_{name}",
            [team | row for team, row in zip(teams, rows, strict=True)] * 2,
        )

    zscores = outcomes.compute_measure_zscores(
        {
            "ratings": make_stats_df(
                "ratings", 1, luck=[0.1, 0.1, 0.1], sos=[1.0, 3.0, float("inf")]
            ),
            "four_factors": make_stats_df(
                "four_factors", 1, adj_oe=[float("nan"), 1.0, 2.0]
            ),
            "height": make_stats_df("height", 2, bench=[30.0, 10.0, None]),
        }
    )
    game_df = create_local_df(
        spark,
        [(2020, "A", "B", 1)],
        "season long, dog_team string, fav_team string, upset long",
    )
    gaps_df = outcomes.compute_measure_gaps(game_df, zscores).where("n_games > 0")
    assert collect_sorted_rows(gaps_df, "measure", "n_games", "upset_mean") == [
        ("bench", 1, 2),
        ("luck", 1, 0),
        ("sos", 1, -2),
    ]


def test_bootstrap_intervals_match_normal_approximation_regardless_of_partitioning(
    games, table
):
    features = ["ranks", "shares", "echo", "absent"]
    intervals = bootstrap_mean_gaps(games, "row_id", features).toArrow()
    assert_same_rows(
        intervals,
        bootstrap_mean_gaps(games.repartition(3, "shares"), "row_id", features),
    )
    actual = intervals.to_pandas().set_index("feature")
    assert actual.loc["absent"].isna().all()
    for feature in features[:-1]:
        by_outcome = table.groupby("upset")[feature]
        mean_diff = by_outcome.mean().diff()[1]
        std_error = np.sqrt((by_outcome.var() / by_outcome.count()).sum())
        assert actual.mean_diff[feature] == pytest.approx(mean_diff)
        assert actual.ci_low[feature] == pytest.approx(
            mean_diff - 1.96 * std_error, abs=0.5 * std_error
        )
        assert actual.ci_high[feature] == pytest.approx(
            mean_diff + 1.96 * std_error, abs=0.5 * std_error
        )
