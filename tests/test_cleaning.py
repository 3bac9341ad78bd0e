from __future__ import annotations

import random

import pytest

from longshot.operators import cleaning, matchups
from longshot.operators.ordering import add_global_row_number, add_group_row_number
from longshot.operators.reshaping import label_features, union_by_name
from longshot.rules import STUDY_SEASONS, Seasons
from longshot.runtime import create_local_df
from tests.comparing import collect_sorted_rows
from tests.samples import make_raw_df, result

MAIN_DRAW = (
    ["R64"] * 32
    + ["R32"] * 16
    + ["S16"] * 8
    + ["E8"] * 4
    + ["F4"] * 2
    + ["Championship"]
)
ROUNDS_BY_SIZE = {
    1: ["Unknown"],
    63: MAIN_DRAW,
    64: ["Play-In", *MAIN_DRAW],
    65: ["Unknown"] * 65,
    66: ["First Four"] * 3 + MAIN_DRAW,
    67: ["First Four"] * 4 + MAIN_DRAW,
    500: ["Unknown"] * 500,
}


@pytest.fixture(scope="module")
def tournaments(spark):
    """Build one shuffled tournament per size. w_team_id is the expected position; the last games have null day_num."""
    games = []
    for size in ROUNDS_BY_SIZE:
        for position in range(size):
            day = position // 5
            row_id = 10_000 * size - 10 * day + position % 5
            games.append(
                result(
                    row_id,
                    position,
                    -1,
                    league_id=size,
                    day_num=day if day < (size - 1) // 5 else None,
                )
            )
    random.Random(1).shuffle(games)
    return make_raw_df(spark, "game_results", games).repartition(5)


@pytest.mark.parametrize("numbered", [False, True])
def test_assigns_rounds_by_tournament_size_and_game_order(tournaments, numbered):
    games_df = cleaning.assign_rounds(
        cleaning.assign_game_ids(tournaments) if numbered else tournaments
    )
    expected = [
        (size, position, name)
        for size, names in ROUNDS_BY_SIZE.items()
        for position, name in enumerate(names)
    ]
    assert (
        collect_sorted_rows(games_df, "league_id", "w_team_id", "round_name")
        == expected
    )


def test_game_ids_have_no_gaps(tournaments):
    games = collect_sorted_rows(
        cleaning.assign_game_ids(tournaments), "league_id", "w_team_id", "game_id"
    )
    assert [game_id for *_, game_id in games] == list(range(1, sum(ROUNDS_BY_SIZE) + 1))


@pytest.mark.parametrize(
    "seasons", [Seasons(2019, 2019), Seasons(2020, 2021), Seasons(1990, 1990)], ids=str
)
def test_season_game_ids_match_global_game_ids(spark, seasons):
    session = spark.newSession()
    rng = random.Random(2)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    choices = {
        "league_id": [1, 1, 1, 2, 3, 4],
        "season": [None, 2018, 2019, 2020, 2021],
        "day_num": [None, 1, 2],
    }
    rows = [
        result(
            i, 1, 2, **{name: rng.choice(values) for name, values in choices.items()}
        )
        for i in range(400)
    ]
    games_df = make_raw_df(session, "game_results", rows).repartition(5)
    expected_df = cleaning.filter_seasons(cleaning.assign_game_ids(games_df), seasons)
    actual_df = cleaning.assign_season_game_ids(games_df, seasons)
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(actual_df, "row_id", "game_id") == collect_sorted_rows(
        expected_df, "row_id", "game_id"
    )


def test_row_numbers_are_contiguous_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = (
        session.range(1_000)
        .selectExpr("id", "if(id < 700, 0, id div 100) AS team")
        .repartition(7)
    )
    assert collect_sorted_rows(add_global_row_number(df, ["id"], "n"), "id", "n") == [
        (i, i + 1) for i in range(1_000)
    ]
    ranks = [
        rank
        for _, rank in collect_sorted_rows(
            add_group_row_number(df, ["team"], ["id"], "n"), "id", "n"
        )
    ]
    assert ranks == [*range(1, 701), *list(range(1, 101)) * 3]


def test_upset_requires_seed_gap_above_toss_up_threshold(spark):
    games_df = create_local_df(
        spark,
        [(9, 8), (10, 8), (1, 16), (None, 3), (16, None)],
        "w_seed bigint, l_seed bigint",
    )
    flagged = [tuple(row)[2:] for row in cleaning.flag_upsets(games_df).collect()]
    assert flagged == [(1, 0), (2, 1), (15, 0), (None, 0), (None, 0)]
    assert cleaning.flag_upsets(games_df, toss_up_gap=0).first().upset == 1


def test_duplicate_and_missing_seedings_keep_one_row_per_game(spark):
    games_df = make_raw_df(
        spark, "game_results", [result(1, 10, 11), result(2, 10, 11, season=2021)]
    )
    seedings_df = make_raw_df(
        spark,
        "seedings",
        [{"league_id": 7, "season": 2020, "team_id": 10, "seed_code": "W12"}] * 3,
    )
    seeded_df = cleaning.attach_seeds(games_df, cleaning.parse_seeds(seedings_df))
    assert collect_sorted_rows(seeded_df, "row_id", "w_seed", "l_seed") == [
        (1, 12, None),
        (2, None, None),
    ]


def test_name_canonicalization_is_exact_match_and_non_transitive(spark):
    crosswalk_df = create_local_df(
        spark, [("A", "B"), ("B", "C")], "results_name string, stats_name string"
    )
    teams_df = create_local_df(
        spark, enumerate(["A", "B", "a", "A ", None]), "id int, team_name string"
    )
    assert [
        name
        for _, name in collect_sorted_rows(
            cleaning.canonicalize_names(teams_df, crosswalk_df)
        )
    ] == ["B", "C", "a", "A ", None]


def test_season_range_is_inclusive(spark):
    seasons_df = create_local_df(spark, zip([2009, 2010, 2024, 2025]), "season bigint")
    assert collect_sorted_rows(cleaning.filter_seasons(seasons_df, STUDY_SEASONS)) == [
        (2010,),
        (2024,),
    ]


def test_clean_stat_table_keeps_extra_columns_and_raises_on_missing_columns(spark):
    raw_df = make_raw_df(spark, "raw_teams", []).selectExpr("*", "1 AS mascot")
    assert cleaning.clean_stat_table(raw_df, "teams").columns[-2:] == [
        "mascot",
        "team_season",
    ]
    with pytest.raises(ValueError, match="coach, arena_city"):
        cleaning.clean_stat_table(raw_df.drop("coach", "arena_city"), "teams")


def test_union_aligns_columns_by_name(spark):
    first_df = create_local_df(spark, [(1, 2)] * 2, "a int, b int")
    second_df = create_local_df(spark, [(3, 4)], "c int, a int")
    assert collect_sorted_rows(union_by_name([first_df, None, second_df])) == [
        (1, 2, None),
        (1, 2, None),
        (4, None, 3),
    ]


def test_win_pct_is_null_without_games(spark):
    schema = "w_wins long, w_losses long, l_wins long, l_losses long"
    records_df = create_local_df(spark, [(35, 5, 18, 18), (0, 0, 1, 3)], schema)
    assert collect_sorted_rows(matchups.win_pct(records_df), *matchups.WIN_SHARES) == [
        (None, 0.25, None),
        (0.875, 0.5, 0.375),
    ]


def test_only_games_between_two_bottom_seeds_are_dropped(spark):
    games_df = create_local_df(
        spark,
        [(16, 16), (11, 11), (16, None), (None, None)],
        "w_seed bigint, l_seed bigint",
    )
    assert collect_sorted_rows(matchups.drop_seed_pair(games_df)) == [
        (None, None),
        (11, 11),
        (16, None),
    ]


def test_reframed_features_do_not_leak_outcome(spark):
    games_df = create_local_df(
        spark,
        [
            (2, "Big", 15, "Small", -40),
            (15, "Small", 2, "Big", 40),
            (11, "A", 11, "B", -40),
            (None, "A", 3, "B", -40),
        ],
        "w_seed bigint, w_team_name string, l_seed bigint, l_team_name string, diff_sos bigint",
    )
    reframed_df = matchups.reframe_underdog(games_df, ["diff_sos"])
    assert reframed_df.select(
        "dog_team", "fav_team", "seed_diff", "diff_sos", matchups.has_underdog()
    ).collect() == [
        ("Small", "Big", 13, 40, True),
        ("Small", "Big", 13, 40, True),
        ("B", "A", 0, 40, False),
        ("A", "B", None, -40, False),
    ]


def test_opening_pairings_include_play_in_teams_and_skip_ambiguous_seed_codes(spark):
    codes = [(1, "W01"), (1, "W01"), (2, "W16a"), (3, "W16b")]
    codes += [(4, "W02"), (5, "W15"), (6, "W15"), (7, "X16"), (8, None)]
    rows = [
        {"league_id": 1, "season": 2025, "team_id": team, "seed_code": code}
        for team, code in codes
    ]
    pairings_df = matchups.build_opening_pairings(
        cleaning.parse_seeds(make_raw_df(spark, "seedings", rows))
    )
    assert collect_sorted_rows(
        pairings_df, "w_team_id", "l_team_id", "w_seed", "l_seed"
    ) == [(1, 2, 1, 16), (1, 3, 1, 16)]


def test_feature_label_falls_back_to_feature_name(spark):
    features_df = create_local_df(
        spark, zip(["diff_luck", "other", "seed_diff"]), "feature string"
    )
    labels = collect_sorted_rows(
        label_features(features_df), "feature_pos", "feature_label"
    )
    assert labels == [(None, "other"), (0, "Luck"), (15, "Seed Gap")]
