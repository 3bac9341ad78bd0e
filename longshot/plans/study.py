"""The shared pipeline of derived tables, from raw inputs to underdog games."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from longshot.features import COMPARED_MEASURES
from longshot.operators import cleaning, matchups
from longshot.operators.cleaning import NO_SIDE_PREFIX
from longshot.rules import CLEAN_SEASONS, STUDY_SEASONS, Seasons
from longshot.schemas import CLEAN_SCHEMAS
from longshot.sources.tables import TableFolder


class Study:
    """The tables derived from one set of raw tables.

    All of them are lazy plans, from which Spark prunes the joins and columns that a job does not
    use. The exception is `game_id`: it requires a global sort of the results, so it is only added
    when `numbered` is set.
    """

    def __init__(
        self,
        raw: TableFolder | Mapping[str, DataFrame],
        numbered: bool = False,
        tie_break: Sequence[str] = ("row_id",),
    ):
        self.raw = raw
        self._numbered = numbered
        self._tie_break = tie_break

    @classmethod
    def of(cls, spark: SparkSession, source: str, numbered: bool = False) -> Study:
        return cls(TableFolder(spark, source), numbered)

    @cached_property
    def teams(self) -> DataFrame:
        """The team list with names normalized to the provider's spelling."""
        team_list = self.raw["team_list"].select("team_id", "team_name")
        return cleaning.canonicalize_names(team_list, self.raw["name_crosswalk"])

    @cached_property
    def seedings(self) -> DataFrame:
        return cleaning.parse_seeds(
            cleaning.filter_seasons(self.raw["seedings"], CLEAN_SEASONS)
        )

    @cached_property
    def seeds(self) -> DataFrame:
        """The clean seeds table."""
        named_seeds = cleaning.attach_names(self.seedings, self.teams, NO_SIDE_PREFIX)
        return cleaning.add_team_season_key(named_seeds, NO_SIDE_PREFIX).select(
            CLEAN_SCHEMAS["tournament_seeds"].names
        )

    @cached_property
    def results(self) -> DataFrame:
        results = cleaning.filter_seasons(self.raw["game_results"], CLEAN_SEASONS)
        if self._numbered:
            return cleaning.assign_game_ids(
                results.drop("received_at"), self._tie_break
            )
        return results

    def with_seeds(self, results: DataFrame) -> DataFrame:
        """Add both teams' seeds and the upset flag to batch or streaming results."""
        return cleaning.flag_upsets(cleaning.attach_seeds(results, self.seedings))

    def with_names(self, results: DataFrame) -> DataFrame:
        """Add both teams' names and team-season keys to batch or streaming results."""
        return cleaning.add_team_season_key(cleaning.attach_names(results, self.teams))

    @cached_property
    def seeded_games(self) -> DataFrame:
        """The clean games without team names."""
        return self.with_seeds(cleaning.assign_rounds(self.results, self._tie_break))

    @cached_property
    def games(self) -> DataFrame:
        return self.with_names(self.seeded_games)

    @cached_property
    def stat_tables(self) -> dict[str, DataFrame]:
        """The clean provider tables used for rank comparisons."""
        return {
            name: cleaning.clean_stat_table(self.raw[f"raw_{name}"], name)
            for name in COMPARED_MEASURES
        }

    def entrants(self, seasons: Seasons = STUDY_SEASONS) -> DataFrame:
        seeds = cleaning.filter_seasons(self.seedings, seasons)
        return matchups.entrants(
            self.teams, seeds, matchups.build_team_profiles(self.stat_tables, seasons)
        )

    def matchups(self, seasons: Seasons = STUDY_SEASONS) -> DataFrame:
        results = cleaning.assign_rounds(
            cleaning.filter_seasons(self.results, seasons), self._tie_break
        )
        return matchups.join_entrants(results, self.entrants(seasons))

    def contests(self, seasons: Seasons = STUDY_SEASONS) -> DataFrame:
        """Return the matchups to analyse, excluding those between two bottom seeds."""
        return matchups.drop_seed_pair(self.matchups(seasons))

    def reframed(self, seasons: Seasons = STUDY_SEASONS) -> DataFrame:
        return matchups.reframe_underdog(self.contests(seasons))

    def underdog_games(self, seasons: Seasons = STUDY_SEASONS) -> DataFrame:
        return matchups.underdog_games(self.matchups(seasons))

    def numbered_underdog_games(self, seasons: Seasons) -> DataFrame:
        """Return the underdog games in `seasons` with their `game_id`, without sorting other seasons."""
        results = cleaning.filter_seasons(self.raw["game_results"], CLEAN_SEASONS).drop(
            "received_at"
        )
        results_with_ids = cleaning.assign_rounds(
            cleaning.assign_season_game_ids(results, seasons, self._tie_break)
        )
        return matchups.underdog_games(
            matchups.join_entrants(results_with_ids, self.entrants(seasons))
        )
