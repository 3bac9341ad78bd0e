"""Compare upsets with non-upsets. Input games must be reframed as underdog minus favorite."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from longshot.features import (
    COMPARED_MEASURES,
    CURATED_DIFFERENCES,
    FEATURES,
    RANK_FEATURES,
    WIN_PCT_DIFF,
)
from longshot.functions.significance import t_test_p_value
from longshot.operators.distributions import describe_features
from longshot.operators.joins import skew_safe_join
from longshot.operators.reshaping import (
    fill_missing_features,
    aggregate_by_feature,
    union_by_name,
)
from longshot.rules import TOURNAMENT_KEY
from longshot.runtime import checkpoint

OUTCOMES = {"upset": 1, "non_upset": 0}
MODELLED_MEASURES = tuple(feature.removeprefix("diff_") for feature in RANK_FEATURES)


def _split_aggregates_by_outcome(**aggregates: str) -> dict[str, str]:
    """Return a filtered version of each aggregate per outcome, named `upset_<name>` and `non_upset_<name>`."""
    return {
        f"{outcome}_{name}": f"{sql} FILTER (WHERE upset = {flag})"
        for outcome, flag in OUTCOMES.items()
        for name, sql in aggregates.items()
    }


def describe_features_by_outcome(
    games: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute summary statistics for each feature, separately for upsets and non-upsets."""
    return describe_features(games, ["upset"], features)


def outcome_comparison(
    outcome_stats: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Pivot the output of `describe_features_by_outcome` to one row per feature, with columns for each outcome."""
    aggregates = _split_aggregates_by_outcome(
        mean="max(mean_value)", median="max(median_value)", std="max(std_value)"
    )
    pivoted = outcome_stats.groupBy("feature").agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    return fill_missing_features(pivoted, features).withColumns(
        {
            "mean_diff": F.expr("upset_mean - non_upset_mean"),
            "on_rank_scale": F.col("feature").isin(*RANK_FEATURES),
        }
    )


def feature_significance(
    games: DataFrame, features: Sequence[str] = FEATURES, level: float = 0.05
) -> DataFrame:
    """Run Welch's two-sided t-test between outcomes for each feature, without multiple-testing correction."""
    aggregates = _split_aggregates_by_outcome(
        n="count(value)",
        mean="avg(value)",
        var="var_samp(value)",
        low="min(value)",
        high="max(value)",
    )
    sample_stats = (
        aggregate_by_feature(games, features, **aggregates)
        .selectExpr(
            "feature",
            "upset_mean - non_upset_mean AS gap",
            *(f"{outcome}_n AS n_{outcome}" for outcome in OUTCOMES),
            # Variance of each group's mean, forced to exactly 0 for a constant group to avoid rounding error.
            *(
                f"{outcome}_var * int({outcome}_low < {outcome}_high) / {outcome}_n AS v_{outcome}"
                for outcome in OUTCOMES
            ),
        )
        .withColumn("v", F.expr("nullif(v_upset + v_non_upset, 0D)"))
    )
    dof_denominator = " + ".join(
        f"try_divide(pow(v_{outcome}, 2), n_{outcome} - 1)" for outcome in OUTCOMES
    )
    t_tests = sample_stats.selectExpr(
        "feature",
        "n_upset",
        "n_non_upset",
        "sqrt(v) AS std_error",
        "gap / sqrt(v) AS t_stat",
        f"try_divide(v * v, {dof_denominator}) AS dof",
    )
    return t_tests.withColumn(
        "is_significant", t_test_p_value(F.col("t_stat"), F.col("dof")) < level
    )


def pick_rule_backtest(
    games: DataFrame, features: Sequence[str] = CURATED_DIFFERENCES
) -> DataFrame:
    """Backtest picking the underdog whenever it leads on a feature against always picking the favorite, by season."""
    pick_flags = games.selectExpr(
        "season",
        "upset",
        *(
            f"{name} {'>' if name == WIN_PCT_DIFF else '<'} 0 AS {name}"
            for name in features
        ),
    )
    aggregates = {
        "n_games": "count(*)",
        "n_picks": "count_if(value = 1)",
        "n_hits": "count_if(value = 1 AND upset = 1)",
    }
    season_counts = aggregate_by_feature(pick_flags, features, ["season"], **aggregates)
    return season_counts.selectExpr(
        "feature",
        "season",
        "n_games",
        "n_picks",
        "n_hits",
        "try_divide(n_hits, n_picks) AS hit_rate",
        "n_hits - (n_picks - n_hits) AS net_gain",
    ).withColumn(
        "total_gain",
        F.sum("net_gain").over(Window.partitionBy("feature").orderBy("season")),
    )


def compute_measure_zscores(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute z-scores of each team's modelled measures within its league and season, from the raw provider tables.

    Measures with zero variance score 0, and non-finite values become null. A team listed under
    different leagues across tables gets one row per league, with each measure in at most one of them.
    """

    def select_finite_measures(table_name: str) -> DataFrame:
        measures = (
            name for name in COMPARED_MEASURES[table_name] if name in MODELLED_MEASURES
        )
        finite_exprs = (
            f"if(abs({name}) < double('inf'), {name}, NULL) AS {name}"
            for name in measures
        )
        return raw_tables[table_name].selectExpr(
            *TOURNAMENT_KEY, "team_name", *finite_exprs
        )

    team_measures = checkpoint(
        union_by_name(map(select_finite_measures, COMPARED_MEASURES))
        .groupBy(*TOURNAMENT_KEY, "team_name")
        .agg(*(F.expr(f"max({name}) AS {name}") for name in MODELLED_MEASURES))
    )
    season_stats = team_measures.groupBy(*TOURNAMENT_KEY).agg(
        *(F.expr(f"avg({name}) AS mean_{name}") for name in MODELLED_MEASURES),
        *(
            F.expr(
                f"if(min({name}) < max({name}), stddev_pop({name}), 0D) AS std_{name}"
            )
            for name in MODELLED_MEASURES
        ),
    )
    zscore_exprs = (
        f"if(std_{m} > 0, ({m} - mean_{m}) / std_{m}, {m} * 0D) AS {m}"
        for m in MODELLED_MEASURES
    )
    return skew_safe_join(team_measures, season_stats, TOURNAMENT_KEY).selectExpr(
        "season", "team_name", *zscore_exprs
    )


def compute_measure_gaps(games: DataFrame, zscores: DataFrame) -> DataFrame:
    """Average the underdog-minus-favorite differences in `compute_measure_zscores` output by measure and outcome."""
    for role in ("dog", "fav"):
        role_zscores = zscores.toDF(
            "season", f"{role}_team", *(f"{role}_{name}" for name in MODELLED_MEASURES)
        )
        games = skew_safe_join(games, role_zscores, ["season", f"{role}_team"], "inner")
    diffs = games.selectExpr(
        "upset", *(f"dog_{name} - fav_{name} AS {name}" for name in MODELLED_MEASURES)
    )
    means = aggregate_by_feature(
        diffs,
        MODELLED_MEASURES,
        n_games="count(value)",
        **_split_aggregates_by_outcome(mean="avg(value)"),
    )
    return means.withColumnRenamed("feature", "measure").withColumn(
        "mean_diff", F.expr("upset_mean - non_upset_mean")
    )
