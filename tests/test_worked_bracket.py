"""Test jobs against hand-calculated results for two small synthetic tournaments.

2020: D (seed 12) beats A (1), B (2) beats C (7), D beats B (duplicate record), and D beats E (13).
2021: A (1) beats D (12), and F beats a team missing from the team list; F and its opponent are both unseeded.
"""

from __future__ import annotations

from functools import partial

import pytest

from longshot.jobs import get_all_jobs
from longshot.runtime import run_concurrently
from longshot.schemas import RAW_SCHEMAS
from tests.comparing import collect_sorted_rows
from tests.samples import make_response, result, write_raw

# Team name, season, team ID, seed, provider seed, rank (same for all metrics), wins out of 40, conference, coach.
ENTRANTS = [
    ("A", 2020, 1, 1, 1, 10, 30, "Big", "Ash"),
    ("B", 2020, 2, 2, 3, 20, 20, "Big", "Birch"),
    ("C", 2020, 3, 7, None, 30, 10, "Mid", None),
    ("D", 2020, 4, 12, 12, 15, 25, "Small", "Dale"),
    ("E", 2020, 5, 13, 13, 40, 5, "Small", "Ash"),
    ("A", 2021, 1, 1, 1, 10, 30, "Big", "Birch"),
    ("D", 2021, 4, 12, 12, 15, 25, "Small", "Dale"),
]

# Job name -> (filter condition, space-separated columns to compare, expected rows).
EXPECTED = {
    "build_matchups": (
        "true",
        "game_id l_team_name diff_sos diff_win_pct",
        [
            (1, "A", 5, -0.125),
            (2, "C", -10, 0.25),
            (3, "B", -5, 0.125),
            (4, "B", -5, 0.125),
            (6, "D", -5, 0.125),
        ],
    ),
    "cinderella_runs": ("true", "*", [(1, 2020, 4, "D", 12, 3, 2, 1, "Unknown", True)]),
    "coach_wins_over_seed": (
        "true",
        "*",
        [("Ash", 2, 0, 0.5, 0), ("Birch", 2, 2, 1.5, 2 / 1.5), ("Dale", 2, 3, 3, 1)],
    ),
    "elimination_chains": (
        "season = 2020",
        "team_id eliminated_by champion_id n_steps n_upsets",
        [
            (1, 4, 4, 1, 1),
            (2, 4, 4, 1, 1),
            (3, 2, 4, 2, 1),
            (4, None, 4, 0, 0),
            (5, 4, 4, 1, 0),
        ],
    ),
    "upset_cube": (
        "league_id IS NULL AND round_name = 'Unknown'",
        "season n_games n_underdog_games n_upsets upset_rate dog_win_rate",
        [
            (None, 7, 5, 3, 3 / 7, 0.6),
            (2020, 5, 4, 3, 0.6, 0.75),
            (2021, 2, 1, 0, 0, 0),
        ],
    ),
    "upset_gap_sensitivity": (
        "min_gap IN (1, 2, 11, 12)",
        "*",
        [
            (1, 6, 3, 0.5, 3 / 7),
            (2, 5, 3, 0.6, 3 / 7),
            (11, 2, 1, 0.5, 1 / 7),
            (12, 0, 0, None, 0),
        ],
    ),
    "seed_pairing_upsets": (
        "true",
        "*",
        [(1, 12, 2, 1, 0.5, 0), (2, 7, 1, 0, 0, -10), (2, 12, 2, 2, 1, 10)],
    ),
    "tournament_surprise": (
        "true",
        "*",
        [(1, 2020, 4, 3, 2.5, 1), (1, 2021, 1, 0, 0.5, -1)],
    ),
    "dropped_games": (
        "true",
        "*",
        [
            (5, "l", 5, "E_2020", True, True, False, "missing_season"),
            (7, "l", 9, None, False, False, False, "no_name"),
            (7, "w", 6, "F_2021", False, False, False, "unknown_name"),
        ],
    ),
    "key_violations": (
        "true",
        "*",
        [
            ("ratings", "duplicate_key", "A_2020", 2),
            ("tournament_games", "unknown_team", "9", 1),
        ],
    ),
    "tournament_format_audit": (
        "true",
        "*",
        [
            (1, 2020, 5, 4, 5, "Unknown", 1, 1, False),
            (1, 2021, 2, 2, 4, "Unknown", 2, 0, False),
        ],
    ),
    "crosswalk_audit": (
        "true",
        "*",
        [
            ("B St", "B", True, True, False, False, 1),
            ("C", "C", True, True, True, False, 1),
            ("Old", "B St", False, False, False, True, 0),
        ],
    ),
    "seed_source_conflicts": (
        "true",
        "*",
        [("B", 2020, 2, 2, 3, "different"), ("C", 2020, 3, 7, None, "results_only")],
    ),
    "metric_coverage": (
        "column_name = 'rank_ncsos'",
        "season n_teams n_filled filled_share first_filled_season",
        [(2020, 5, 0, 0, 2021), (2021, 2, 2, 1, 2021)],
    ),
    "fetch_outcomes": (
        "true",
        "page_key n_responses n_usable current_response_id n_objects outcome",
        [
            ("a", 2, 1, 2, 2, "fresh"),
            ("b", 2, 1, 3, 0, "stale"),
            ("c", 1, 0, None, None, "refused"),
            ("d", 1, 0, None, None, "failed"),
        ],
    ),
    "pick_rule_backtest": (
        "feature = 'diff_sos'",
        "season n_games n_picks n_hits hit_rate net_gain total_gain",
        [(2020, 4, 2, 2, 1, 2, 2), (2021, 1, 0, 0, None, 0, 2)],
    ),
    "conference_underdog_profiles": (
        "true",
        "conf_short n_games n_upsets upset_rate rate_rank",
        [("Mid", 1, 0, 0, 2), ("Small", 4, 3, 0.75, 1)],
    ),
}


def write_tournaments(output_dir) -> str:
    rank_columns = {
        column
        for schema in RAW_SCHEMAS.values()
        for column in schema.names
        if column.startswith("rank_")
    }
    stats, seedings = [], []
    for (
        name,
        season,
        team_id,
        seed,
        provider_seed,
        rank,
        wins,
        conference,
        coach,
    ) in ENTRANTS:
        seedings.append(
            {
                "league_id": 1,
                "season": season,
                "team_id": team_id,
                "seed_code": f"W{seed:02}",
            }
        )
        details = {
            "provider_seed": provider_seed,
            "wins": wins,
            "losses": 40 - wins,
            "conf_short": conference,
        }
        details |= dict.fromkeys(rank_columns, rank) | {
            "rank_ncsos": rank if season == 2021 else None
        }
        stats.append(
            {
                "league_id": 1,
                "team_name": name,
                "season": season,
                "coach": coach,
                **details,
            }
        )
    games = [
        (4, 1, 2020, 1),
        (2, 3, 2020, 1),
        (4, 2, 2020, 2),
        (4, 2, 2020, 2),
        (4, 5, 2020, 3),
    ]
    games += [(1, 4, 2021, 1), (6, 9, 2021, 1)]
    responses = [
        ("a", "[", 200),
        ("a", [{}, {}], 200),
        ("b", [], 200),
        ("b", [], 500),
        ("c", [], 404),
        ("d", None, None),
    ]
    crosswalk = {"B St": "B", "Old": "B St", "C": "C"}
    return write_raw(
        output_dir,
        game_results=[
            result(i, winner, loser, season=season, day_num=day)
            for i, (winner, loser, season, day) in enumerate(games, 1)
        ],
        seedings=seedings,
        team_list=[
            {"team_id": i, "team_name": name}
            for i, name in enumerate(["A", "B St", *"CDEF"], 1)
        ],
        name_crosswalk=[
            {"results_name": results_name, "stats_name": stats_name}
            for results_name, stats_name in crosswalk.items()
        ],
        raw_ratings=[*stats, stats[0]],
        raw_four_factors=stats,
        raw_height=[row for row in stats if row["team_name"] != "E"],
        raw_teams=stats,
        api_responses=[
            make_response(i, body, page_key=key, http_status=status)
            for i, (key, body, status) in enumerate(responses, 1)
        ],
    )


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    source = write_tournaments(tmp_path_factory.mktemp("worked"))
    jobs = get_all_jobs()

    def collect_job_rows(name):
        condition, columns, _ = EXPECTED[name]
        return collect_sorted_rows(
            jobs[name](spark, source).filter(condition), *columns.split()
        )

    return run_concurrently(
        spark, {name: partial(collect_job_rows, name) for name in EXPECTED}
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(found, name):
    assert found[name] == EXPECTED[name][-1]
