"""Domain rules for the competition and the study: seasons, brackets and upsets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Seasons:
    """An inclusive range of seasons, open-ended if `last_season` is None."""

    first_season: int
    last_season: int | None = None

    def contain(self, column: str = "season") -> Column:
        if self.last_season is None:
            return F.col(column) >= self.first_season
        return F.col(column).between(self.first_season, self.last_season)


# The provider's statistics begin in 2002, and all of its measures are available from 2010.
FETCHED_SEASONS = Seasons(2002, 2025)
CLEAN_SEASONS = Seasons(2002)
STUDY_SEASONS = Seasons(2010, 2024)
NEW_SEASON = 2025

# Each league has one tournament per season.
TOURNAMENT_KEY = ("league_id", "season")

# The provider's natural key for a team's season, across all leagues. Rows with the same key are duplicates.
STAT_KEY = ("team_name", "season")

# Column prefixes of a game's winner and loser.
SIDE_PREFIXES = ("w_", "l_")

# Games within this seed difference, such as 8 against 9, are toss-ups: there is no underdog and no upset.
TOSS_UP_GAP = 1
BOTTOM_SEED = 16

# Number of games in each round of the main draw.
MAIN_DRAW = {"R64": 32, "R32": 16, "S16": 8, "E8": 4, "F4": 2, "Championship": 1}

# Bracket formats by number of games. Games before the main draw use the format as their round name.
BRACKET_FORMATS = {63: "Plain", 64: "Play-In", 66: "First Four", 67: "First Four"}
UNKNOWN = "Unknown"
