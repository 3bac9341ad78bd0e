"""Column expressions for seed codes, join keys and games."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from longshot.functions.basics import constant, matches
from longshot.rules import BRACKET_FORMATS, MAIN_DRAW, UNKNOWN

# A region letter, a seed number from 01 to 16, and an optional play-in suffix, e.g. W01 or X16a.
SEED_CODE = "[W-Z](0[1-9]|1[0-6])[ab]?"


def seed_number(code: str) -> Column:
    """Parse characters 2 and 3 of a seed code as a number, returning null if they are not digits."""
    seed_digits = f"substring({code}, 2, 2)"
    return F.expr(
        f"CASE WHEN {matches(seed_digits, '[0-9]+')} THEN try_cast({seed_digits} AS BIGINT) END"
    )


def seed_region(code: str) -> Column:
    """Return the region (first character) of a seed code, or null if the code is null or empty."""
    return F.nullif(F.substring(code, 1, 1), F.lit(""))


def is_seed_code(code: str) -> Column:
    return F.expr(f"coalesce({matches(code, SEED_CODE)}, false)")


def team_season(name_col: str, season_col: str = "season") -> Column:
    """Build the join key shared by both sources, e.g. `Alpha_2025`. A null team name gives a null key."""
    return F.concat(name_col, F.lit("_"), F.col(season_col).cast("string"))


def game_sort_keys(tiebreak_cols: Sequence[str] = ("row_id",)) -> list[Column]:
    """Return ascending sort keys that order a tournament's games by day, with nulls last."""
    return [F.isnull("day_num"), F.col("day_num"), *map(F.col, tiebreak_cols)]


def team_pair() -> dict[str, Column]:
    """Return a game's team IDs in canonical order, so correcting the winner does not change the game's key."""
    return {
        "low_team_id": F.least("w_team_id", "l_team_id"),
        "high_team_id": F.greatest("w_team_id", "l_team_id"),
    }


def bracket_format(n_games: str) -> Column:
    """Map a game count to the name of its bracket format."""
    cases = " ".join(
        f"WHEN {size} THEN '{name}'" for size, name in BRACKET_FORMATS.items()
    )
    return F.expr(f"CASE {n_games} {cases} ELSE '{UNKNOWN}' END")


def main_draw_round(n_later_games: Column) -> Column:
    """Return a game's round given the number of later games, or null if it precedes the main draw."""
    rounds_reversed = [
        name for name, n_games in reversed(MAIN_DRAW.items()) for _ in range(n_games)
    ]
    return F.get(constant(rounds_reversed, "array<string>"), n_later_games.cast("int"))


def upset_aggregates() -> list[Column]:
    """Return the `n_games`, `n_upsets` and `upset_rate` aggregates. The rate is null if there are no games."""
    return [
        F.expr("count(*) AS n_games"),
        F.expr("count_if(upset = 1) AS n_upsets"),
        F.expr("try_divide(count_if(upset = 1), count(*)) AS upset_rate"),
    ]
