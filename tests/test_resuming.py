"""Tests for idempotency, incremental loads and crash recovery in jobs that persist state in their target."""

from __future__ import annotations

from datetime import datetime

import pytest

from longshot.plans.audits.completeness import PROVIDER_TABLES, approx_distinct_teams
from longshot.plans.cleaning import refresh
from longshot.plans.cleaning.incremental import incremental_clean_games
from longshot.plans.ingest.merges import (
    merge_result_corrections,
    upsert_ratings,
    upsert_team_list,
)
from longshot.sources.storage import Journal
from longshot.sources.versioned import VersionedTable
from tests.comparing import assert_same_rows, run_reference_query, collect_sorted_rows
from tests.samples import make_response, make_delivery, read_raw, result, write_raw


class SimulatedCrash(Exception):
    pass


def crash_before_journal_write(monkeypatch, should_crash):
    """Simulate a crash after a job writes its data but before it journals the first entry matching `should_crash`."""
    original_add = Journal.add

    def add_or_crash(journal, entry):
        if should_crash(entry):
            raise SimulatedCrash
        original_add(journal, entry)

    monkeypatch.setattr(Journal, "add", add_or_crash)


def test_ratings_upsert_is_idempotent_and_preserves_unaffected_partitions(
    spark, tmp_path
):
    team = {"league_id": 1, "team_name": "A", "wins": 1, "coach": "X"}
    existing_rows = [
        team | {"season": season, "request_year": season} for season in (2019, 2020)
    ]
    responses = [
        make_response(
            2,
            [
                {"team_name": "A", "season": 2020, "wins": 5},
                {"team_name": "B", "season": 2020},
                {"wins": 9},
            ],
        ),
        make_response(1, [{"team_name": "A", "season": 2020, "wins": 3}]),
    ]
    source = write_raw(
        tmp_path / "raw", raw_ratings=existing_rows * 2, api_responses=responses
    )
    target = str(tmp_path / "out")
    columns = ("team_name", "season", "wins", "coach", "change_kind")
    first_run = collect_sorted_rows(upsert_ratings(spark, source, target), *columns)
    assert first_run == [
        ("A", 2019, 1, "X", "unchanged"),
        ("A", 2020, 5, None, "updated"),
        ("B", 2020, None, None, "inserted"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{target}/quarantined_ratings.parquet"),
        "response_id",
        "item_no",
    ) == [(2, 2)]

    partitions_before = VersionedTable(spark, f"{target}/ratings").parts
    assert collect_sorted_rows(upsert_ratings(spark, source, target), *columns) == [
        (*row[:-1], "unchanged") for row in first_run
    ]
    assert (
        VersionedTable(spark, f"{target}/ratings").parts["19"]
        == partitions_before["19"]
    )


def test_team_list_upsert_is_idempotent(spark, tmp_path):
    files = [
        make_delivery(1, 'team_id,team_name\n1,"A, B"\n2,New\nx,Bad', file_kind="teams")
    ]
    source = write_raw(
        tmp_path,
        team_list=[{"team_id": 1, "league_id": 1, "team_name": "A"}],
        csv_drops=files,
    )
    runs = [
        collect_sorted_rows(
            upsert_team_list(spark, source, f"{tmp_path}/out"),
            "team_name",
            "change_kind",
        )
        for _ in range(2)
    ]
    assert runs == [
        [("A, B", "updated"), ("New", "inserted")],
        [("A, B", "unchanged"), ("New", "unchanged")],
    ]


def test_stale_records_do_not_overwrite_newer_versions(spark, tmp_path):
    for version, name in ((2, "New"), (1, "Old")):
        source = write_raw(
            tmp_path / name,
            raw_ratings=[],
            team_list=[],
            api_responses=[
                make_response(
                    version, [{"team_name": "A", "season": 2020, "coach": name}]
                )
            ],
            csv_drops=[
                make_delivery(
                    version, f"team_id,team_name\n1,{name}", file_kind="teams"
                )
            ],
        )
        ratings = collect_sorted_rows(
            upsert_ratings(spark, source, str(tmp_path / "out")), "coach", "change_kind"
        )
        teams = collect_sorted_rows(
            upsert_team_list(spark, source, str(tmp_path / "out")),
            "team_name",
            "change_kind",
        )
    assert ratings == teams == [("New", "unchanged")]


@pytest.mark.parametrize("job", [incremental_clean_games, merge_result_corrections])
def test_late_arriving_rows_are_not_dropped(spark, tmp_path, job):
    first_row = result(5, 1, 2)
    target = str(tmp_path / "out")
    source = write_raw(
        tmp_path,
        game_results=[first_row],
        seedings=[],
        team_list=[],
        name_crosswalk=[],
        csv_drops=[],
    )
    job(spark, source, target)
    late_rows = [
        result(6, 3, 4, received_at=first_row["received_at"]),
        result(4, 5, 6, received_at=datetime(2012, 1, 1)),
    ]
    write_raw(tmp_path, game_results=[first_row, *late_rows])
    resumed_df = job(spark, source, target)
    assert resumed_df.count() == 3
    assert_same_rows(resumed_df, job(spark, source))


def test_out_of_order_result_files_are_merged_exactly_once_despite_crash(
    spark, tiny_source, tmp_path, monkeypatch
):
    raw = read_raw(tiny_source)
    target = str(tmp_path / "out")
    newest_first = sorted(
        raw["csv_drops"], key=lambda file: file["landed_at"], reverse=True
    )
    early_results = [
        game
        for game in raw["game_results"]
        if game["received_at"] < datetime(2021, 1, 1)
    ]
    assert 0 < len(early_results) < len(raw["game_results"])
    partial_source = write_raw(
        tmp_path, game_results=early_results, csv_drops=newest_first[:10]
    )
    merge_result_corrections(spark, partial_source, target)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_journal_write(patch, lambda entry: "ledger" in entry["note"])
        merge_result_corrections(spark, tiny_source, target)
    for _ in range(2):
        merged_df = merge_result_corrections(spark, tiny_source, target)
        assert_same_rows(
            merged_df, run_reference_query("merge_result_corrections", tiny_source)
        )
    assert VersionedTable(spark, f"{target}/game_results").version == 2


def test_late_arriving_game_reassigns_rounds_only_in_its_tournament(
    spark, tmp_path, monkeypatch
):
    def make_bracket(first_row_id, **tournament):
        common_fields = {"received_at": datetime(2015, 4, 1), **tournament}
        return [
            result(first_row_id + i, i, 100, day_num=i, **common_fields)
            for i in range(63)
        ]

    games = (
        make_bracket(0, season=2014)
        + make_bracket(100, season=2015)
        + make_bracket(200, season=2015, league_id=2)
    )
    games.append(
        result(999, 1, 2, season=2015, day_num=99, received_at=datetime(2016, 3, 20))
    )
    source = write_raw(
        tmp_path, game_results=games, seedings=[], team_list=[], name_crosswalk=[]
    )
    target = str(tmp_path / "out")

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_journal_write(patch, lambda entry: entry["note"]["load"] == 2)
        incremental_clean_games(spark, source, target)
    first_load = VersionedTable(spark, f"{target}/tournament_games")
    assert collect_sorted_rows(
        first_load.read().filter("row_id = 100"), "round_name"
    ) == [("R64",)]

    for _ in range(2):
        cleaned_df = incremental_clean_games(spark, source, target)
        assert collect_sorted_rows(
            cleaned_df.filter("row_id IN (100, 200)"), "round_name", "last_load"
        ) == [("Play-In", 2), ("R64", 1)]
    final_load = VersionedTable(spark, f"{target}/tournament_games")
    assert final_load.version == 2 and final_load.parts["14"] == first_load.parts["14"]

    write_raw(tmp_path, game_results=[*games, result(1_000, 3, 4, season=2014)])
    assert_same_rows(
        incremental_clean_games(spark, source, target),
        run_reference_query("incremental_clean_games", source),
    )


def test_refresh_resumes_from_first_incomplete_stage(
    spark, tiny_source, tmp_path, monkeypatch
):
    source = tiny_source
    target = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_journal_write(patch, lambda entry: "features" in entry["stages"])
        refresh.refresh_end_to_end(spark, source, target)
    # Simulate a partial file left by an interrupted write.
    (
        tmp_path / "out/refresh-1/features/matchups.parquet/part-broken.parquet"
    ).write_text("half a file")

    for completed_stage in ("merge_stage", "clean_stage"):
        monkeypatch.setattr(
            refresh,
            completed_stage,
            lambda *_: pytest.fail("A finished stage ran again"),
        )
    assert_same_rows(
        refresh.refresh_end_to_end(spark, source, target),
        run_reference_query("refresh_end_to_end", source),
    )
    stages = Journal(spark, f"{target}/journal").read()["stages"]
    assert list(stages) == ["merge", "clean", "features", "report"]
    assert (
        stages["merge"]["game_results"]
        == run_reference_query("merge_result_corrections", source).num_rows
    )


def test_new_season_sketches_are_merged_with_stored_sketches(spark, tmp_path):
    def estimate_distinct_teams(season, teams):
        rows = [{"season": season, "team_name": f"Team {team}"} for team in teams]
        source = write_raw(
            tmp_path / str(season),
            **dict.fromkeys(PROVIDER_TABLES, ()) | {"raw_teams": rows * 2},
        )
        return collect_sorted_rows(
            approx_distinct_teams(spark, source, str(tmp_path / "out"))
        )

    estimate_distinct_teams(2020, range(20_000))
    assert estimate_distinct_teams(2021, range(15_000, 30_000)) == [
        (
            "raw_teams",
            2020,
            40_000,
            pytest.approx(20_000, rel=0.03),
            pytest.approx(20_000, rel=0.03),
        ),
        (
            "raw_teams",
            2021,
            30_000,
            pytest.approx(15_000, rel=0.03),
            pytest.approx(30_000, rel=0.03),
        ),
    ]
