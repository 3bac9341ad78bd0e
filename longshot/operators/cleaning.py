"""Transformations that clean raw results, seedings and provider tables.

Each step passes unrecognized columns through. The games may be a streaming DataFrame, except in
`assign_game_ids` and `assign_rounds`, which need complete tournaments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from longshot.features import COMPARED_MEASURES
from longshot.functions.tournament import (
    bracket_format,
    main_draw_round,
    game_sort_keys,
    seed_number,
    seed_region,
    team_season,
)
from longshot.operators.joins import skew_safe_join
from longshot.operators.ordering import add_global_row_number, add_running_total
from longshot.rules import (
    BRACKET_FORMATS,
    SIDE_PREFIXES,
    TOSS_UP_GAP,
    TOURNAMENT_KEY,
    Seasons,
)
from longshot.schemas import PRUNED_COLUMNS

# Team column prefix for tables with a single team per row.
NO_SIDE_PREFIX = ("",)


def filter_seasons(
    df: DataFrame, seasons: Seasons, column: str = "season"
) -> DataFrame:
    return df.filter(seasons.contain(column))


def prune_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop `columns`. Raise if any is missing, since that means the source schema has changed."""
    missing_columns = [column for column in columns if column not in df.columns]
    if missing_columns:
        raise ValueError(f"Columns to drop are absent: {', '.join(missing_columns)}")
    return df.drop(*columns)


def parse_seeds(seedings: DataFrame) -> DataFrame:
    """Add `seed_num` and `region` from `seed_code`. A part that cannot be parsed is null."""
    return seedings.withColumns(
        {"seed_num": seed_number("seed_code"), "region": seed_region("seed_code")}
    )


def canonicalize_names(
    df: DataFrame, crosswalk: DataFrame, columns: Sequence[str] = ("team_name",)
) -> DataFrame:
    """Map names to the provider's spelling with a single exact-match lookup. Unmapped names are unchanged."""
    output_columns = df.columns
    for column in columns:
        joined = df.join(
            crosswalk.withColumnRenamed("results_name", column), column, "left"
        )
        df = joined.withColumn(column, F.coalesce("stats_name", column)).select(
            output_columns
        )
    return df


def attach_names(
    df: DataFrame, teams: DataFrame, sides: Sequence[str] = SIDE_PREFIXES
) -> DataFrame:
    """Add each side's `team_name`, or null if unmatched. `teams` must have one row per `team_id`."""
    for side in sides:
        team_names = teams.selectExpr(
            f"team_id AS {side}team_id", f"team_name AS {side}team_name"
        )
        df = df.join(team_names, f"{side}team_id", "left")
    return df


def add_team_season_key(
    df: DataFrame, sides: Sequence[str] = SIDE_PREFIXES
) -> DataFrame:
    """Add each side's `team_season`, the join key for the provider's tables."""
    return df.withColumns(
        {f"{side}team_season": team_season(f"{side}team_name") for side in sides}
    )


def deduplicate_seeds(seeds: DataFrame) -> DataFrame:
    """Return one row per `season` and `team_id`, with the maximum parsed seed number as `seed`."""
    return seeds.groupBy("season", "team_id").agg(F.max("seed_num").alias("seed"))


def attach_seeds(games: DataFrame, seeds: DataFrame) -> DataFrame:
    """Add `w_seed` and `l_seed` from parsed seedings, deduplicated first to prevent join fan-out."""
    return sort_merge_join_seeds(games, deduplicate_seeds(seeds))


def sort_merge_join_seeds(games: DataFrame, seeds: DataFrame) -> DataFrame:
    """Join both teams to the output of `deduplicate_seeds`, forcing a sort-merge join, which can spill.

    Seedings compress to about two bytes per row. Based on file size, Spark would mistake millions
    of rows for a small table and broadcast it.
    """
    for side in SIDE_PREFIXES:
        side_seeds = seeds.toDF("season", f"{side}team_id", f"{side}seed").hint("merge")
        games = skew_safe_join(games, side_seeds, ["season", f"{side}team_id"])
    return games


def flag_upsets(games: DataFrame, toss_up_gap: int = TOSS_UP_GAP) -> DataFrame:
    """Add `seed_diff` and `upset`: 1 if the winner was seeded worse by more than `toss_up_gap`, else 0."""
    seed_gap = F.col("w_seed") - F.col("l_seed")
    return games.withColumns(
        {
            "seed_diff": F.abs(seed_gap),
            "upset": F.when(seed_gap > toss_up_gap, 1).otherwise(0).cast("bigint"),
        }
    )


def assign_game_ids(
    games: DataFrame, tie_break: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Add a consecutive, 1-based `game_id`, ordered by league, season and playing order."""
    return add_global_row_number(
        games, [*TOURNAMENT_KEY, *game_sort_keys(tie_break)], "game_id"
    )


def assign_season_game_ids(
    games: DataFrame, seasons: Seasons, tie_break: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return the games in `seasons`, with the ids that `assign_game_ids` would assign over all `games`.

    To avoid sorting the other games, each of their tournaments is collapsed into one placeholder
    row that reserves an id per game.
    """
    other_games = games.filter(~F.coalesce(seasons.contain("season"), F.lit(False)))
    placeholders = other_games.groupBy(*TOURNAMENT_KEY).agg(
        F.count("*").alias("_n_games")
    )
    selected_games = filter_seasons(games, seasons).withColumn("_n_games", F.lit(1))
    combined = selected_games.unionByName(placeholders, allowMissingColumns=True)
    numbered = add_running_total(
        combined, [*TOURNAMENT_KEY, *game_sort_keys(tie_break)], "_n_games", "game_id"
    )
    return filter_seasons(numbered, seasons).drop("_n_games")


def assign_rounds(
    games: DataFrame, tie_break: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Add `round_name` by counting back from each tournament's last game.

    If a tournament's size matches no bracket format, all its games are 'Unknown' and need no ordering.
    Only tournaments of a few dozen games are therefore sorted, and none if the games already have ids.
    """
    has_ids = "game_id" in games.columns
    last_id = F.max("game_id") if has_ids else F.lit(None)
    sizes = games.groupBy(*TOURNAMENT_KEY).agg(
        F.count("*").alias("_size"), last_id.alias("_last_id")
    )
    games_with_size = skew_safe_join(
        games, sizes.filter(F.col("_size").isin(*BRACKET_FORMATS)), TOURNAMENT_KEY
    )
    if has_ids:
        games_after = F.col("_last_id") - F.col("game_id")
    else:
        # Spread games from unrecognized formats across partitions by hash. A plain column among the keys
        # would let Spark reuse the join's partitioning, leaving a huge tournament in one partition.
        partition_keys = (
            F.when(F.isnull("_size"), F.xxhash64(*tie_break)).otherwise(F.col(key))
            for key in TOURNAMENT_KEY
        )
        bracket_window = Window.partitionBy(*partition_keys, "_size").orderBy(
            *game_sort_keys(tie_break)
        )
        games_after = F.col("_size") - F.row_number().over(bracket_window)
    round_name = F.coalesce(main_draw_round(games_after), bracket_format("_size"))
    return games_with_size.withColumn("round_name", round_name).drop(
        "_size", "_last_id"
    )


def clean_stat_table(
    raw_stats: DataFrame, table_name: str, keep_new_measures: bool = False
) -> DataFrame:
    """Prune a provider table to its rank and identifier columns, and add the `team_season` key.

    Columns newly added by the provider pass through, but raw values of new measures require `keep_new_measures`.
    """
    pruned = prune_columns(raw_stats, PRUNED_COLUMNS[table_name])
    if table_name in COMPARED_MEASURES and not keep_new_measures:
        pruned = pruned.drop(
            *(column for column, data_type in pruned.dtypes if data_type == "double")
        )
    return add_team_season_key(pruned, NO_SIDE_PREFIX)
