"""Feature distributions: exact quartiles, deciles, histograms and approximate percentiles.

Exact statistics are computed from value counts. Rank differences have low cardinality regardless
of the number of games, so little data is left to shuffle after the first aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from longshot.features import DIFFERENCES, FEATURES
from longshot.operators.reshaping import aggregate_by_feature
from longshot.runtime import checkpoint

# Number of log-scale buckets spanning values that differ by a factor of e.
_BUCKETS_PER_LOG_UNIT = 4


def count_values(
    games: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count games (`n`) and upsets per group, `feature` and distinct non-null `value`."""
    counts = aggregate_by_feature(
        games, features, [*by, "value"], n="count(*)", n_upsets="sum(upset)"
    )
    return counts.filter("value IS NOT NULL")


def add_cumulative_counts(counts: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add `n_below`, the count of smaller values in the group, and the group's `n_values` and `mean_value`.

    Running totals of the value counts are computed within log-scale buckets. Only a group's bucket
    totals, a few thousand at most, have to be processed by a single task.
    """
    bucket_keys = [*group_keys, "slice_no"]
    bucket_id = F.expr(
        f"floor(sign(value) * log1p(abs(value)) * {_BUCKETS_PER_LOG_UNIT})"
    )
    bucketed = checkpoint(counts).withColumn("slice_no", bucket_id)
    group_window = Window.partitionBy(*group_keys)
    bucket_totals = bucketed.groupBy(*bucket_keys).agg(
        F.sum("n").alias("n"), F.expr("sum(n * value) AS total")
    )
    offsets = bucket_totals.select(
        *bucket_keys,
        (F.sum("n").over(group_window.orderBy("slice_no")) - F.col("n")).alias(
            "n_below"
        ),
        F.sum("n").over(group_window).alias("n_values"),
        (F.sum("total").over(group_window) / F.sum("n").over(group_window)).alias(
            "mean_value"
        ),
    )
    n_below_in_bucket = F.sum("n").over(
        Window.partitionBy(*bucket_keys).orderBy("value")
    ) - F.col("n")
    return (
        bucketed.join(offsets, bucket_keys)
        .withColumn("n_below", F.col("n_below") + n_below_in_bucket)
        .drop("slice_no")
    )


def _quantile(probability: float) -> Column:
    """Return an aggregate for a linearly interpolated quantile over the output of `add_cumulative_counts`."""
    position = f"({probability}D * (n_values - 1))"
    lower, upper = (
        f"max(value) FILTER (WHERE n_below <= {round_fn}({position}))"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )


def describe_features(
    games: DataFrame, by: Sequence[str], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the count, mean, sample standard deviation, range and exact quartiles per group and non-null feature."""
    group_keys = [*by, "feature"]
    sum_squares_sql = (
        "if(min(value) = max(value), 0D, sum(n * pow(value - mean_value, 2)))"
    )
    cumulative_counts = add_cumulative_counts(
        count_values(games, features, by), group_keys
    )
    return cumulative_counts.groupBy(*group_keys).agg(
        F.sum("n").alias("n_values"),
        F.max("mean_value").alias("mean_value"),
        F.expr(f"sqrt(try_divide({sum_squares_sql}, sum(n) - 1)) AS std_value"),
        F.min("value").alias("min_value"),
        _quantile(0.25).alias("q1"),
        _quantile(0.5).alias("median_value"),
        _quantile(0.75).alias("q3"),
        F.max("value").alias("max_value"),
    )


def upset_rate_by_decile(
    games: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the upset rate per feature and decile. Ties share a decile, so some deciles may be missing."""
    cumulative_counts = add_cumulative_counts(
        count_values(games, features), ["feature"]
    )
    return cumulative_counts.groupBy(
        "feature", F.expr("10 * n_below div n_values + 1 AS decile")
    ).agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("n").alias("n_games"),
        F.sum("n_upsets").alias("n_upsets"),
        F.expr("sum(n_upsets) / sum(n) AS upset_rate"),
    )


def feature_histograms(
    games: DataFrame, features: Sequence[str] = DIFFERENCES, bins: int = 20
) -> DataFrame:
    """Count games in equal-width bins between each feature's minimum and maximum, including empty bins.

    The last bin includes its upper edge, and a constant feature gets a range of width 1 centred on its value.
    """
    counts = checkpoint(count_values(games, features))
    padding_sql = "if(min(value) = max(value), 0.5D, 0D)"
    bin_edges = (
        counts.groupBy("feature")
        .agg(
            F.expr(f"min(value) - {padding_sql} AS low"),
            F.expr(f"max(value) + {padding_sql} AS high"),
        )
        .selectExpr(
            "feature",
            "high",
            f"transform(sequence(0, {bins - 1}), i -> low + i * ((high - low) / {bins})) AS lows",
        )
    )
    bin_counts = (
        counts.join(bin_edges, "feature")
        .groupBy(
            "feature", F.expr("size(filter(lows, edge -> edge <= value)) - 1 AS bin_no")
        )
        .agg(F.sum("n").alias("n_games"))
    )
    return (
        bin_edges.selectExpr("*", "posexplode(lows) AS (bin_no, bin_low)")
        .join(bin_counts, ["feature", "bin_no"], "left")
        .selectExpr(
            "feature",
            "bigint(bin_no) AS bin_no",
            "bin_low",
            "coalesce(get(lows, bin_no + 1), high) AS bin_high",
            "coalesce(n_games, 0) AS n_games",
        )
    )


def estimate_percentiles(
    games: DataFrame,
    features: Sequence[str] = FEATURES,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate percentiles per feature and outcome using mergeable sketches, with relative rank error <= 1/`accuracy`."""
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    estimates_sql = f"approx_percentile(value, array({probabilities}), {accuracy})"
    estimates = aggregate_by_feature(
        games, features, ["upset"], n_values="count(value)", estimates=estimates_sql
    )
    pct_sql = f"array({', '.join(f'{percentile}L' for percentile in percentiles)})[place] AS pct"
    exploded = estimates.selectExpr("*", "posexplode(estimates) AS (place, estimate)")
    return exploded.selectExpr("feature", "upset", pct_sql, "n_values", "estimate")
