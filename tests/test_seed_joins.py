"""Check that no job broadcasts the seedings, which compress so well that millions of rows look like a small table."""

from __future__ import annotations

import re
from itertools import takewhile

import pytest
from pyspark.sql import DataFrameWriter

from longshot.jobs import get_all_jobs
from longshot.schemas import RAW_SCHEMAS
from tests.samples import result, write_raw

SEEDED_JOBS = [
    "result_upsets",
    "underdog_funnel",
    "upset_rate",
    "seed_pairing_upsets",
    "cinderella_runs",
    "elimination_chains",
    "coach_wins_over_seed",
    "tournament_surprise",
    "upset_gap_sensitivity",
    "incremental_clean_games",
    "upset_cube",
    "clean_games",
    "publish_tables",
    "run_cleaning",
    "refresh_end_to_end",
]


def get_broadcast_plan_nodes(df):
    """Yield the nodes of the DataFrame's physical plan that feed a BroadcastExchange."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    nodes = [
        (len(indent), node)
        for indent, node in re.findall(r"^([ :+-]*)(.+)", plan, re.MULTILINE)
    ]
    for i, (depth, node) in enumerate(nodes):
        if node.startswith("BroadcastExchange"):
            yield from (
                descendant
                for _, descendant in takewhile(
                    lambda x, root_depth=depth: x[0] > root_depth, nodes[i + 1 :]
                )
            )


def check_plan(df):
    assert not [
        node
        for node in get_broadcast_plan_nodes(df)
        if node.startswith("FileScan") and "seed_code" in node
    ]
    return df


@pytest.fixture
def one_game(tmp_path):
    """Write synthetic raw tables with one game between two seeded teams and return the source path."""
    team = {"league_id": 1, "season": 2020}
    tables = {
        "game_results": [result(1, 1, 2)],
        "seedings": [
            team | {"team_id": 1, "seed_code": "W16"},
            team | {"team_id": 2, "seed_code": "W01"},
        ],
        "team_list": [
            {"team_id": 1, "team_name": "Alpha"},
            {"team_id": 2, "team_name": "Beta"},
        ],
        "name_crosswalk": [{"results_name": "Beta", "stats_name": "Beta St."}],
    }
    return write_raw(tmp_path, **dict.fromkeys(RAW_SCHEMAS, ()) | tables)


@pytest.mark.parametrize("name", SEEDED_JOBS)
def test_job_never_broadcasts_seedings(spark, one_game, monkeypatch, name):
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, path, **options):
        check_plan(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(check_plan(df))
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)
    check_plan(get_all_jobs()[name](spark, one_game))
