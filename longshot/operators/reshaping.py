"""Union DataFrames and reshape features between wide and long formats."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.features import FEATURE_LABELS
from longshot.functions.basics import constant
from longshot.runtime import create_local_df


def union_by_name(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null, keeping duplicates and skipping None."""
    input_dfs = [df for df in dfs if df is not None]
    if not input_dfs:
        raise ValueError("There is no table to combine")
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), input_dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def unpivot_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode each row into one row per feature, with a 0-based `feature_no` and a double `value` (null for NaN)."""
    values_sql = ", ".join(f"double({feature})" for feature in features)
    exploded = df.selectExpr(
        "*", f"posexplode(array({values_sql})) AS (feature_no, value)"
    )
    return exploded.withColumn("value", F.expr("nanvl(value, NULL)"))


def resolve_feature_names(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace `feature_no`, which is cheaper to group by, with the `feature` name."""
    name_expr = f"array({', '.join(map(repr, features))})[feature_no] AS feature"
    return df.selectExpr(
        *(name_expr if column == "feature_no" else column for column in df.columns)
    )


def fill_missing_features(summary: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a row with zero counts for each feature missing from a summary that has one row per `feature`.

    The summary is broadcast, as it has no more rows than there are features.
    """
    count_cols = [name for name, data_type in summary.dtypes if data_type == "bigint"]
    all_features = create_local_df(
        summary.sparkSession, zip(features), "feature string"
    )
    return all_features.join(F.broadcast(summary), "feature", "left").fillna(
        0, count_cols
    )


def aggregate_by_feature(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = (), **aggregates: str
) -> DataFrame:
    """Compute the named `aggregates`, given as SQL expressions over `value`, per group and `feature`.

    If `by` is empty, every feature gets a row even when the input is empty.
    """
    agg_exprs = (F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    summary = resolve_feature_names(
        unpivot_features(df, features).groupBy(*by, "feature_no").agg(*agg_exprs),
        features,
    )
    return summary if by else fill_missing_features(summary, features)


def label_features(
    df: DataFrame, labels: Mapping[str, str] = FEATURE_LABELS
) -> DataFrame:
    """Add each `feature`'s 0-based position in `labels` and its label, defaulting to null and the feature name."""
    feature = F.col("feature")
    return df.withColumns(
        {
            "feature_pos": F.nullifzero(
                F.array_position(constant(list(labels), "array<string>"), feature)
            )
            - 1,
            "feature_label": F.coalesce(
                constant(dict(labels), "map<string,string>")[feature], feature
            ),
        }
    )


def unpivot_team_sides(
    games: DataFrame, own: Sequence[str] = ("team_id",), opposing: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each game into two rows, one per team, with a `won` flag.

    The team's `own` columns are added without their prefix, and the other team's `opposing` columns as `opponent_<column>`.
    """

    def build_side_struct(won: bool, team_prefix: str, opponent_prefix: str) -> str:
        columns = [f"{team_prefix}{name} AS {name}" for name in own] + [
            f"{opponent_prefix}{name} AS opponent_{name}" for name in opposing
        ]
        return f"struct({won} AS won, {', '.join(columns)})"

    return games.selectExpr(
        "*",
        f"inline(array({build_side_struct(True, 'w_', 'l_')}, {build_side_struct(False, 'l_', 'w_')}))",
    )
