"""Raw test tables with synthetic examples of every data quality issue the jobs must handle."""

from __future__ import annotations

import random
from pathlib import Path

from tests.samples import make_response, make_delivery, read_raw, result, write_raw

NON_NULL_COLUMNS = {
    *(
        "row_id",
        "league_id",
        "season",
        "w_team_id",
        "l_team_id",
        "received_at",
        "team_id",
        "request_year",
    ),
    *(
        "results_name",
        "stats_name",
        "response_id",
        "endpoint",
        "page_key",
        "attempt",
        "fetched_at",
    ),
    *("file_id", "file_kind", "landed_at"),
}
DUPLICATE_KEY_COLUMNS = {
    "seedings": "team_id",
    **dict.fromkeys(
        ("raw_ratings", "raw_four_factors", "raw_height", "raw_teams"), "team_name"
    ),
}
EDGE_CASE_NAMES = (
    ' Spaced, "Quoted" ',
    "Back\\slash_2020",
    "Łąka 🏀 Élite",
    "Line\r\nBreak",
    "#1",
)


def _inject_nulls_and_duplicates(
    table_name: str, rows: list[dict], rng: random.Random
) -> list[dict]:
    key = DUPLICATE_KEY_COLUMNS.get(table_name)
    if key:
        rows = list({(row[key], row["season"]): row for row in rows}.values())
    non_nullable = NON_NULL_COLUMNS | {key}
    rows = [
        {
            c: None if c not in non_nullable and rng.random() < 0.01 else value
            for c, value in row.items()
        }
        for row in rows
    ]
    return (
        rows + rng.choices(rows, k=20) + [rows[0]] * (len(rows) // 2) if key else rows
    )


def _rename_teams(tables: dict[str, list[dict]]) -> None:
    rated_names = {row["team_name"] for row in tables["raw_ratings"]}
    common_names = sorted(
        rated_names & {row["team_name"] for row in tables["team_list"]}
    )
    name_mapping = dict(zip(common_names, EDGE_CASE_NAMES, strict=False))
    for rows in tables.values():
        for row in rows:
            if row.get("team_name") in name_mapping:
                row["team_name"] = name_mapping[row["team_name"]]


def write_edge_case_tables(source: str, folder: Path) -> str:
    """Copy the `source` tables, adding nulls, duplicates, edge-case text, conflicts and skew (one game is a third of all results)."""
    rng = random.Random(7)
    tables = {
        name: _inject_nulls_and_duplicates(name, rows, rng)
        for name, rows in read_raw(source).items()
    }
    _rename_teams(tables)

    games = tables["game_results"]
    duplicated_game = next(game for game in games if 2010 <= game["season"] <= 2024)
    games += [duplicated_game | {"row_id": 100_000 + i} for i in range(len(games) // 2)]
    conflicting_results = [
        (1, 2, 1),
        (2, 3, None),
        (3, 1, 1),
        (3, 4, 2),
        (5, 5, 3),
        (6, 7, 3),
    ]
    games += [
        result(200_000 + i, winner, loser, league_id=99, day_num=day)
        for i, (winner, loser, day) in enumerate(conflicting_results)
    ]
    name_pairs = [
        ("loop a", "loop b"),
        ("loop b", "loop a"),
        ("into loop", "loop a"),
        ("same", "same"),
        ("", "same"),
    ]
    tables["name_crosswalk"] += [
        {"results_name": old, "stats_name": new} for old, new in name_pairs
    ]
    tables["raw_ratings"][5] |= {
        "luck": float("nan"),
        "sos": float("inf"),
        "wins": 0,
        "losses": 0,
    }

    mistyped_record = {
        "team_name": 12,
        "season": "2020",
        "wins": 3.0,
        "losses": "N/A",
        "adj_em": "1e2",
        "coach": True,
    }
    bodies = [
        "[]",
        "[{}]",
        "[{}] and more",
        "{}",
        "[1]",
        "[null]",
        "null",
        '[{"team_name": "Cut',
        [mistyped_record],
    ]
    tables["api_responses"] += [
        make_response(
            900_000 + 100 * endpoint_index + i,
            body,
            endpoint=endpoint,
            page_key=f"page {i % 5}",
        )
        for endpoint_index, endpoint in enumerate(
            ["ratings", "teams", "pointdist", "Ratings"]
        )
        for i, body in enumerate(bodies)
    ]
    csv_contents = [
        "\nseason,w_team_id,l_team_id\n2020",
        'season,"open\n2020,1',
        'season,season,w_team_id,l_team_id,note\r\n2020,x,1,2,say "hi"\r\n2020,,1,2,"open\r\n\r\n-0,,"3",4,""\r',
        "season,w_team_id,l_team_id\n2020,1234567890123456789,2\n2020, 1,2\n2020,١,2\n,,\n",
    ]
    tables["csv_drops"] += [
        make_delivery(9_000 + i, text) for i, text in enumerate(csv_contents)
    ]
    return write_raw(folder, **tables)
