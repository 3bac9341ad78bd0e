"""Data quality checks for table completeness and key integrity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from longshot.functions.tournament import bracket_format, game_sort_keys, team_pair
from longshot.operators.joins import skew_safe_join
from longshot.operators.merging import deduplicate_by_key
from longshot.operators.reshaping import (
    aggregate_by_feature,
    unpivot_team_sides,
    union_by_name,
    union_with_label,
)
from longshot.rules import SIDE_PREFIXES, STAT_KEY, TOURNAMENT_KEY, UNKNOWN
from longshot.runtime import checkpoint


def preview_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    return df.orderBy(*order_by).limit(n)


def count_table_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each table, using a single query."""
    unioned = union_with_label(
        {name: df.select() for name, df in tables.items()}, "table_name"
    )
    return dict.fromkeys(tables, 0) | dict(
        unioned.groupBy("table_name").count().collect()
    )


def summarize_table(df: DataFrame) -> DataFrame:
    """Return one row with the row count, column count, and first and last season (null without a `season` column)."""
    season_expr = "season" if "season" in df.columns else "bigint(NULL)"
    return df.selectExpr(
        "count(*) AS n_rows",
        f"{len(df.columns)}L AS n_columns",
        f"min({season_expr}) AS first_season",
        f"max({season_expr}) AS last_season",
    )


def summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_with_label(
        {name: summarize_table(df) for name, df in tables.items()}, "table_name"
    )


def count_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact count of distinct non-null values in each of `columns`."""
    counts = df.agg(*(F.count_distinct(column).alias(column) for column in columns))
    return counts.unpivot([], None, "column_name", "n_distinct")


def count_rows_by_group(
    tables: Mapping[str, DataFrame], by: Sequence[str] = ("season",)
) -> DataFrame:
    """Count each table's rows per group as `n_<name>`, with 0 for groups missing from a table."""
    unioned = union_with_label(
        {name: df.select(*by) for name, df in tables.items()}, "origin"
    )
    return unioned.groupBy(*by).agg(
        *(F.expr(f"count_if(origin = '{name}') AS n_{name}") for name in tables)
    )


def metric_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the fraction of teams with a value in each rank column of the provider tables, by season."""

    def count_non_null_ranks(df: DataFrame) -> DataFrame:
        rank_cols = [column for column in df.columns if column.startswith("rank_")]
        teams = deduplicate_by_key(df.selectExpr(*STAT_KEY, *rank_cols), STAT_KEY)
        return aggregate_by_feature(
            teams, rank_cols, ["season"], n_teams="count(*)", n_filled="count(value)"
        )

    return union_with_label(
        {name: count_non_null_ranks(df) for name, df in tables.items()}, "table_name"
    ).selectExpr(
        "table_name",
        "feature AS column_name",
        "season",
        "n_teams",
        "n_filled",
        "n_filled / n_teams AS filled_share",
        "min(if(n_filled > 0, season, NULL)) OVER (PARTITION BY table_name, feature) AS first_filled_season",
    )


def sketch_team_names(
    tables: Mapping[str, DataFrame], precision: int = 14
) -> DataFrame:
    """Build a HyperLogLog sketch of team names per table and season (8 KB and about 1% error by default)."""
    names = union_with_label(
        {name: df.select("season", "team_name") for name, df in tables.items()},
        "table_name",
    )
    return names.groupBy("table_name", "season").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64("team_name"), precision).alias("sketch"),
    )


def estimate_distinct_teams(sketches: DataFrame) -> DataFrame:
    """Estimate per-season and cumulative distinct name counts using only the output of `sketch_team_names`."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("table_name").orderBy("season")
    )
    estimates = {
        "teams_in_season": F.hll_sketch_estimate("sketch"),
        "teams_to_date": F.hll_sketch_estimate(cumulative_sketch),
    }
    return sketches.withColumns(estimates).drop("sketch")


def key_violations(
    games: DataFrame,
    seeds: DataFrame,
    stat_tables: Mapping[str, DataFrame],
    team_list: DataFrame,
) -> DataFrame:
    """Report duplicate or null `team_season` keys and unknown team ids in the clean tables, with row counts."""

    def count_keys(key_dfs: Mapping[str, DataFrame]) -> DataFrame:
        unioned = union_with_label(
            {name: df.toDF("key_value") for name, df in key_dfs.items()}, "table_name"
        )
        return unioned.groupBy("table_name", "key_value").agg(
            F.count("*").alias("n_rows")
        )

    keyed_tables = {**stat_tables, "tournament_seeds": seeds}
    key_counts = count_keys(
        {name: df.select("team_season").dropna() for name, df in keyed_tables.items()}
    )
    team_id_counts = count_keys(
        {
            "tournament_seeds": seeds.select("team_id"),
            "tournament_games": games.selectExpr(
                "explode(array_distinct(array(w_team_id, l_team_id)))"
            ),
        }
    )
    violations = {
        "duplicate_key": key_counts.filter("n_rows > 1"),
        "null_key": count_keys(
            {"tournament_seeds": seeds.filter("team_season IS NULL").select("team_id")}
        ),
        "unknown_team": team_id_counts.join(
            team_list.selectExpr("team_id AS key_value"), "key_value", "left_anti"
        ),
    }
    return union_by_name(
        df.selectExpr(
            "table_name",
            f"'{violation}' AS violation",
            "string(key_value) AS key_value",
            "n_rows",
        )
        for violation, df in violations.items()
    )


def dropped_games(games: DataFrame, stat_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each side of a game that is missing from any statistics table, with `in_<table>` flags and a `reason`."""
    flag_cols = [f"in_{name}" for name in stat_tables]
    stat_keys = union_with_label(
        {name: df.select(*STAT_KEY) for name, df in stat_tables.items()}, "origin"
    )
    presence_flags = stat_keys.groupBy(*STAT_KEY).agg(
        *(F.expr(f"any(origin = '{name}') AS in_{name}") for name in stat_tables)
    )
    unmatched = (
        skew_safe_join(
            unpivot_team_sides(games, own=("team_id", "team_name", "team_season")),
            presence_flags,
            STAT_KEY,
        )
        .fillna(False, flag_cols)
        .filter(f"NOT ({' AND '.join(flag_cols)})")
    )
    known_names = stat_keys.selectExpr("team_name", "true AS is_known").distinct()
    reason_expr = "CASE WHEN team_name IS NULL THEN 'no_name' WHEN is_known THEN 'missing_season' ELSE 'unknown_name' END"
    return skew_safe_join(unmatched, known_names, ["team_name"]).selectExpr(
        "game_id",
        "if(won, 'w', 'l') AS side",
        "team_id",
        "team_season",
        *flag_cols,
        f"{reason_expr} AS reason",
    )


def tournament_format_audit(results: DataFrame) -> DataFrame:
    """Check whether each tournament's game count and results form a valid single-elimination bracket."""
    games = results.select(
        *TOURNAMENT_KEY,
        "w_team_id",
        "l_team_id",
        F.struct(*game_sort_keys()).alias("place"),
    )
    teams = checkpoint(
        unpivot_team_sides(games)
        .groupBy(*TOURNAMENT_KEY, "team_id")
        .agg(F.expr("min(place) FILTER (WHERE NOT won) AS first_loss"))
    )
    for side in SIDE_PREFIXES:
        games = skew_safe_join(
            games,
            teams.toDF(*TOURNAMENT_KEY, f"{side}team_id", f"{side}exit"),
            [*TOURNAMENT_KEY, f"{side}team_id"],
        )
    game_counts = games.groupBy(*TOURNAMENT_KEY).agg(
        F.count("*").alias("n_games"),
        F.count_distinct(*team_pair().values()).alias("n_pairs"),
        F.expr("count_if(w_exit < place OR l_exit < place) AS n_after_loss"),
    )
    team_counts = teams.groupBy(*TOURNAMENT_KEY).agg(
        F.count("*").alias("n_teams"),
        F.expr("count_if(first_loss IS NULL) AS n_unbeaten"),
    )
    return (
        game_counts.join(team_counts, list(TOURNAMENT_KEY))
        .withColumn("bracket_format", bracket_format("n_games"))
        .select(
            *TOURNAMENT_KEY,
            "n_games",
            "n_pairs",
            "n_teams",
            "bracket_format",
            "n_unbeaten",
            "n_after_loss",
        )
        .withColumn(
            "is_sound",
            F.expr(
                f"bracket_format != '{UNKNOWN}' AND n_unbeaten = 1 AND n_after_loss = 0"
            ),
        )
    )
