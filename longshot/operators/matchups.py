"""Build matchup features from clean games: join both teams' statistics and compute underdog-minus-favorite differences.

Every step accepts games as a batch or streaming DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshot.features import (
    COMPARED_MEASURES,
    CURATED_DIFFERENCES,
    FEATURES,
    MEASURES,
    WIN_PCT_DIFF,
)
from longshot.operators.cleaning import flag_upsets
from longshot.operators.joins import skew_safe_join
from longshot.operators.merging import deduplicate_by_key
from longshot.rules import (
    BOTTOM_SEED,
    SIDE_PREFIXES,
    TOSS_UP_GAP,
    TOURNAMENT_KEY,
    Seasons,
)
from longshot.schemas import CLEAN_SCHEMAS

# Columns selected from each clean table to build a team profile.
PROFILE_COLUMNS = {
    table: [f"rank_{measure}" for measure in measures]
    for table, measures in COMPARED_MEASURES.items()
}
PROFILE_COLUMNS["ratings"] += ["wins", "losses"]

SIDE_RANKS = tuple(
    f"{side}rank_{measure}"
    for measures in COMPARED_MEASURES.values()
    for side in SIDE_PREFIXES
    for measure in measures
)
RANK_DIFFERENCES = tuple(f"diff_{measure}" for measure in MEASURES)
WIN_SHARES = ("w_win_pct", "l_win_pct", WIN_PCT_DIFF)
MATCHUP_COLUMNS = (
    *CLEAN_SCHEMAS["tournament_games"].names,
    *SIDE_RANKS,
    *RANK_DIFFERENCES,
    *WIN_SHARES,
)
ROLES = ("fav_seed", "dog_seed", "fav_team", "dog_team")


def build_team_profiles(
    stat_tables: Mapping[str, DataFrame], seasons: Seasons
) -> DataFrame:
    """Return the compared ranks and win-loss record for each `team_season` present in all three clean tables.

    Each table is shuffled once: deduplication leaves it partitioned and sorted for the join.
    """
    deduplicated_dfs = (
        deduplicate_by_key(
            stat_tables[table]
            .filter(seasons.contain())
            .selectExpr("team_season", *columns),
            ["team_season"],
        )
        for table, columns in PROFILE_COLUMNS.items()
    )
    return reduce(
        lambda left, right: left.join(right.hint("merge"), "team_season"),
        deduplicated_dfs,
    )


def join_side_stats(games: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join both teams' profiles to each game, dropping games where either is missing."""
    for side in SIDE_PREFIXES:
        side_profiles = profiles.toDF(*(side + name for name in profiles.columns))
        games = skew_safe_join(games, side_profiles, [f"{side}team_season"], "inner")
    return games


def add_diff_features(
    games: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Add `diff_<measure>`, the winner's rank minus the loser's."""
    return games.selectExpr(
        "*",
        *(
            f"w_rank_{measure} - l_rank_{measure} AS diff_{measure}"
            for measure in measures
        ),
    )


def win_pct(games: DataFrame) -> DataFrame:
    """Add each team's season win percentage (null if it played no games) and the difference between the two."""
    win_pct_exprs = (
        f"try_divide({side}wins, {side}wins + {side}losses) AS {side}win_pct"
        for side in SIDE_PREFIXES
    )
    return games.selectExpr("*", *win_pct_exprs).withColumn(
        WIN_PCT_DIFF, F.expr("w_win_pct - l_win_pct")
    )


def build_matchups(games: DataFrame, profiles: DataFrame) -> DataFrame:
    """Inner join games to both teams' statistics and add the winner-minus-loser differences."""
    return win_pct(add_diff_features(join_side_stats(games, profiles)))


def entrants(teams: DataFrame, seeds: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build a lookup of team name, `team_season`, profile and nullable `seed`, keyed by `season` and `team_id`.

    Seeds for all seasons are collected into an array per team so the wide profiles are joined only once.
    Sort-merge joins are forced because seeds compress so well that Spark would broadcast millions of them.
    """
    seed_history = (
        seeds.groupBy("team_id")
        .agg(F.collect_set(F.struct("season", "seed_num")).alias("seed"))
        .hint("merge")
    )
    season = F.substring_index("team_season", "_", -1)
    team_name = F.substring(
        "team_season", F.lit(1), F.length("team_season") - F.length(season) - 1
    )
    keyed_profiles = profiles.withColumns(
        {"season": season.cast("bigint"), "team_name": team_name}
    )
    season_seed = F.expr(
        "array_max(filter(seed, held -> held.season = season).seed_num)"
    )
    return keyed_profiles.join(
        teams.join(seed_history, "team_id", "left").hint("merge"), "team_name"
    ).withColumn("seed", season_seed)


def join_entrants(results: DataFrame, entrants: DataFrame) -> DataFrame:
    """Build matchups directly from results, with one join per side instead of separate seed, name and profile joins."""
    for side in SIDE_PREFIXES:
        side_entrants = entrants.toDF(
            *(name if name == "season" else side + name for name in entrants.columns)
        )
        results = skew_safe_join(
            results, side_entrants, ["season", f"{side}team_id"], "inner"
        )
    return win_pct(add_diff_features(flag_upsets(results)))


def is_not_seed_pair(seed: int = BOTTOM_SEED) -> Column:
    """Return a predicate that is false only if both teams have `seed`: a play-in game with no possible upset."""
    return ~(F.col("w_seed").eqNullSafe(seed) & F.col("l_seed").eqNullSafe(seed))


def drop_seed_pair(matchups: DataFrame, seed: int = BOTTOM_SEED) -> DataFrame:
    return matchups.filter(is_not_seed_pair(seed))


def reframe_underdog(
    matchups: DataFrame, diff_cols: Sequence[str] = CURATED_DIFFERENCES
) -> DataFrame:
    """Convert `diff_cols` to underdog minus favorite so their signs do not leak the outcome.

    The winner is treated as the favorite if the seeds are equal, and the loser if either seed is null.
    """

    def select_by_winner(if_favorite: str, if_underdog: str) -> Column:
        return F.expr(f"if(w_seed <= l_seed, {if_favorite}, {if_underdog})")

    return matchups.withColumns(
        {
            "fav_seed": select_by_winner("w_seed", "l_seed"),
            "dog_seed": select_by_winner("l_seed", "w_seed"),
            "fav_team": select_by_winner("w_team_name", "l_team_name"),
            "dog_team": select_by_winner("l_team_name", "w_team_name"),
            "seed_diff": F.expr("abs(w_seed - l_seed)"),
            **{name: select_by_winner(f"0 - {name}", name) for name in diff_cols},
        }
    )


def has_underdog(toss_up_gap: int = TOSS_UP_GAP) -> Column:
    """Return a predicate that is true if both seeds are known and differ by more than `toss_up_gap`. Never null."""
    return F.isnotnull("seed_diff") & (F.col("seed_diff") > toss_up_gap)


def filter_underdogs(games: DataFrame, toss_up_gap: int = TOSS_UP_GAP) -> DataFrame:
    return games.filter(has_underdog(toss_up_gap))


def underdog_games(matchups: DataFrame) -> DataFrame:
    """Return the matchups that have an underdog, reframed as underdog minus favorite."""
    return filter_underdogs(reframe_underdog(matchups))


def has_all_features(features: Sequence[str] = FEATURES) -> Column:
    """Return a predicate that is true if all model features of a reframed game are non-null."""
    return F.expr(" AND ".join(f"{feature} IS NOT NULL" for feature in features))


def select_features(
    games: DataFrame, features: Sequence[str] = FEATURES, target: str = "upset"
) -> DataFrame:
    """Select the model input columns: game id, features and target."""
    return games.select("game_id", *features, target)


def build_opening_pairings(seedings: DataFrame) -> DataFrame:
    """Derive the main bracket's first-round games from parsed seedings, with the better seed in the winner columns.

    Within a region, seed 1 plays seed 16, seed 2 plays seed 15, and so on; both play-in teams on a
    seed line get a pairing. Teams that share a full seed code are ambiguous and excluded, so a seed
    line has at most one team per code.
    """
    unambiguous_seeds = (
        seedings.groupBy(*TOURNAMENT_KEY, "seed_code", "region", "seed_num")
        .agg(
            F.min("team_id").alias("team_id"),
            F.expr("min(team_id) = max(team_id) AS is_sole_holder"),
        )
        .filter("is_sole_holder")
    )
    region_key = (*TOURNAMENT_KEY, "region")
    opponent_seed = f"{BOTTOM_SEED + 1} - seed_num"
    favorites = unambiguous_seeds.selectExpr(
        *region_key, "seed_num AS w_seed", "team_id AS w_team_id"
    )
    underdogs = unambiguous_seeds.selectExpr(
        *region_key,
        f"{opponent_seed} AS w_seed",
        "seed_num AS l_seed",
        "team_id AS l_team_id",
    )
    return favorites.join(underdogs.filter("w_seed < l_seed"), [*region_key, "w_seed"])
