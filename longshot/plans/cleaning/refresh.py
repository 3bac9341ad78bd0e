"""Resumable end-to-end pipeline from newly landed API responses and files to the upset report."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.functions.tournament import upset_aggregates
from longshot.jobs import job
from longshot.operators import corrections, matchups
from longshot.operators.cleaning import filter_seasons
from longshot.operators.merging import deduplicate_by_key, upsert
from longshot.operators.quality import count_table_rows
from longshot.operators.reshaping import union_with_label
from longshot.plans.cleaning.tables import TOURNAMENT_INPUTS
from longshot.plans.study import Study
from longshot.rules import FETCHED_SEASONS, STAT_KEY, STUDY_SEASONS, TOURNAMENT_KEY
from longshot.runtime import checkpoint, new_shared_path, run_concurrently
from longshot.schemas import CLEAN_SCHEMAS
from longshot.sources import responses
from longshot.sources.deliveries import (
    RESULT_FILE_SPEC,
    TEAM_FILE_SPEC,
    filter_invalid_lines,
    validate_lines,
)
from longshot.sources.storage import Journal
from longshot.sources.tables import TableFolder

log = logging.getLogger(__name__)

Tables = dict[str, DataFrame]

REFETCHED_TABLES = {
    "ratings": "raw_ratings",
    "four-factors": "raw_four_factors",
    "height": "raw_height",
}
REPORTED_FEATURES = ("diff_sos", "diff_adj_oe", "diff_bench")


class RefreshStages:
    """Run and track the stages of a refresh. A stage is complete only once its row counts are in the journal.

    Resumes the target's latest refresh if it is incomplete. Otherwise starts a new refresh in a
    separate folder, so the tables from the last completed refresh remain readable throughout.
    """

    def __init__(self, spark: SparkSession, target: str, final_stage: str):
        self._spark = spark
        self._journal = Journal(spark, f"{target}/journal")
        self._state = self._journal.read() or {"refresh": 1, "stages": {}}
        if final_stage in self._state["stages"]:
            self._state = {"refresh": self._state["refresh"] + 1, "stages": {}}
        self._folder = f"{target}/refresh-{self._state['refresh']}"

    def run(self, stage: str, write_tables: Callable[[TableFolder], Tables]) -> Tables:
        """Return a stage's stored tables, calling `write_tables` to create them unless the stage is complete."""
        output = TableFolder(self._spark, f"{self._folder}/{stage}")
        if stage in self._state["stages"]:
            log.info("Stage %s has already finished", stage)
            return {
                name: output.read_as_stored(name)
                for name in self._state["stages"][stage]
            }
        tables = write_tables(output)
        self._state["stages"][stage] = count_table_rows(tables)
        self._journal.add(self._state)
        log.info("Stage %s wrote %s", stage, self._state["stages"][stage])
        return tables


def merge_stage(raw: TableFolder, output: TableFolder) -> Tables:
    """Write copies of the raw tables with updates merged in, and quarantine records that cannot be merged."""
    api_responses = responses.filter_responses(
        raw["api_responses"], REFETCHED_TABLES, FETCHED_SEASONS
    )
    incoming = {
        endpoint: responses.extract_row_versions(api_responses, endpoint)
        for endpoint in REFETCHED_TABLES
    }
    incoming |= {
        spec.name: validate_lines(raw["csv_drops"], spec)
        for spec in (RESULT_FILE_SPEC, TEAM_FILE_SPEC)
    }
    incoming = run_concurrently(
        raw.spark, {name: partial(checkpoint, df) for name, df in incoming.items()}
    )
    result_lines = incoming.pop(RESULT_FILE_SPEC.name)
    team_lines = incoming.pop(TEAM_FILE_SPEC.name)

    versions = corrections.build_stored_versions(raw["game_results"]).union(
        corrections.build_delivered_versions(result_lines)
    )
    null_key_rows = {
        name: corrections.filter_null_key_versions(df) for name, df in incoming.items()
    }
    tables = {
        **{
            name: upsert(
                deduplicate_by_key(raw[name], STAT_KEY),
                corrections.get_latest_stat_updates(incoming[endpoint]),
                STAT_KEY,
            )
            for endpoint, name in REFETCHED_TABLES.items()
        },
        "game_results": corrections.with_origin(
            corrections.merge_result_versions(versions)
        ),
        "team_list": upsert(
            raw["team_list"],
            corrections.get_latest_team_updates(team_lines),
            TEAM_FILE_SPEC.key,
        ),
        "quarantined_answers": responses.validate_responses(api_responses)
        .filter("problem IS NOT NULL")
        .drop("n_objects"),
        "quarantined_objects": union_with_label(null_key_rows, "endpoint").select(
            "endpoint", "response_id", "item_no"
        ),
        "quarantined_lines": filter_invalid_lines(result_lines).union(
            filter_invalid_lines(team_lines)
        ),
    }
    return output.write_all(tables)


def clean_stage(
    raw: TableFolder, merged: Mapping[str, DataFrame], output: TableFolder
) -> Tables:
    """Write the clean tables. Merging loses file order, so team ids break ties between games on the same day."""
    inputs = {
        **merged,
        "seedings": raw["seedings"],
        "name_crosswalk": raw["name_crosswalk"],
    }
    study = Study(inputs, numbered=True, tie_break=("w_team_id", "l_team_id"))
    games = study.games.select(CLEAN_SCHEMAS["tournament_games"].names)
    return output.write_all(
        {
            "tournament_games": games,
            "tournament_seeds": study.seeds,
            **study.stat_tables,
        }
    )


def feature_stage(clean: Mapping[str, DataFrame], output: TableFolder) -> Tables:
    games = filter_seasons(clean["tournament_games"], STUDY_SEASONS)
    matchups_df = matchups.build_matchups(
        games, matchups.build_team_profiles(clean, STUDY_SEASONS)
    )
    return output.write_all(
        {"matchups": matchups_df.selectExpr(*matchups.MATCHUP_COLUMNS)}
    )


def report_stage(stored_matchups: DataFrame, output: TableFolder) -> Tables:
    games = matchups.underdog_games(stored_matchups)
    mean_exprs = (
        F.avg(feature).alias(f"mean_{feature}") for feature in REPORTED_FEATURES
    )
    return output.write_all(
        {
            "upset_report": games.groupBy(*TOURNAMENT_KEY).agg(
                *upset_aggregates(), *mean_exprs
            )
        }
    )


@job
def refresh_end_to_end(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge and clean newly landed data, build the matchups, and report on each tournament's underdogs.

    Rerunning on the same target after an interruption resumes from the first incomplete stage.
    """
    raw = TableFolder(spark, source)
    raw.require(
        "api_responses", "csv_drops", *TOURNAMENT_INPUTS, *REFETCHED_TABLES.values()
    )
    stages = RefreshStages(
        spark, target or new_shared_path(spark, "refresh"), final_stage="report"
    )
    merged = stages.run("merge", partial(merge_stage, raw))
    clean = stages.run("clean", partial(clean_stage, raw, merged))
    features = stages.run("features", partial(feature_stage, clean))
    return stages.run("report", partial(report_stage, features["matchups"]))[
        "upset_report"
    ]
