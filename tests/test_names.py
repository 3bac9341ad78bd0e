from __future__ import annotations

import random
from string import ascii_lowercase, ascii_uppercase

import pytest

from longshot.operators import names, spelling
from longshot.operators.graphs import find_connected_components
from longshot.operators.spelling import suggest_matches
from longshot.runtime import create_local_df
from tests.comparing import collect_sorted_rows
from tests.samples import make_raw_df

CROSSWALK_SCHEMA = "results_name string, stats_name string"


def test_name_chains_of_any_length_match_sequential_traversal(spark):
    rng = random.Random(5)
    crosswalk = {f"r{i}": f"r{rng.randrange(220)}" for i in range(200)}
    crosswalk |= {f"chain{i}": f"chain{i + 1}" for i in range(130)}
    crosswalk |= {f"ring{i}": f"ring{(i + 1) % 8}" for i in range(8)} | {
        "tail": "ring0",
        "self": "self",
    }

    def resolve_chain(start):
        path = [start]
        while crosswalk.get(path[-1], path[-1]) != path[-1]:
            if crosswalk[path[-1]] in path:
                return start, None, None, True
            path.append(crosswalk[path[-1]])
        return start, path[-1], len(path) - 1, False

    resolved_df = names.resolve_name_chains(
        create_local_df(spark, crosswalk.items(), CROSSWALK_SCHEMA)
    )
    assert collect_sorted_rows(resolved_df) == list(
        map(resolve_chain, sorted(crosswalk))
    )


def test_connected_components_match_disjoint_set_reference(spark):
    rng = random.Random(9)
    path = rng.sample(range(1_000, 1_100), 100)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(90)]
    edges += [
        *zip(path, path[1:], strict=False),
        *((5_000, leaf) for leaf in range(2_000, 2_100)),
        (7_000, 7_000),
    ]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_rows(
            find_connected_components(create_local_df(spark, edges * 2, "a int, b int"))
        )
        == expected
    )


def test_names_sharing_only_a_trigram_or_common_suffix_are_rarely_candidate_pairs(
    spark,
):
    rng = random.Random(3)
    stems = ["".join(rng.choices("abcdefghijklmnop", k=12)) for _ in range(3_000)]
    rows = [
        (role, f"{stem} {suffix}")
        for stem in stems
        for role, suffix in (("name", "st"), ("candidate", "state"))
    ]
    trigram_sets_df = spelling._build_trigram_sets(
        create_local_df(spark, rows, "role string, form string")
    )
    assert (
        len(stems)
        <= spelling.generate_candidate_pairs(trigram_sets_df, 0.5).distinct().count()
        < 4 * len(stems)
    )


@pytest.mark.parametrize("threshold", [0.5, 0.3])
def test_suggestions_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(2)

    def generate_names(count):
        tokens = ["ab", "ba", "c", "É", "é", "🏀", " ", "A"]
        return ["".join(rng.choices(tokens, k=rng.randint(1, 7))) for _ in range(count)]

    long_name = "".join(rng.choices(ascii_lowercase, k=400))
    query_names = [*generate_names(120), "", long_name, "abcd"]
    candidate_names = [
        *generate_names(400),
        long_name[150:],
        "abcd",
        "ABCD",
        " abcd",
        "Abcd ",
        "abcdef",
    ]

    def get_trigrams(name):
        normalized = name.strip(" ").translate(
            str.maketrans(ascii_uppercase, ascii_lowercase)
        )
        return {normalized[start : start + 3] for start in range(len(normalized) - 2)}

    def jaccard_similarity(left, right):
        return len(get_trigrams(left) & get_trigrams(right)) / len(
            get_trigrams(left) | get_trigrams(right)
        )

    expected = []
    for name in sorted(filter(get_trigrams, set(query_names))):
        scored = [
            (-jaccard_similarity(name, candidate), candidate)
            for candidate in set(candidate_names)
        ]
        top_matches = enumerate(sorted(scored)[:3], start=1)
        expected += [
            (name, rank, candidate, -score)
            for rank, (score, candidate) in top_matches
            if -score >= threshold
        ]
    input_dfs = (
        create_local_df(spark, zip([*team_names, None]), "team_name string")
        for team_names in (query_names, candidate_names)
    )
    assert collect_sorted_rows(suggest_matches(*input_dfs, threshold)) == expected


def test_name_from_another_season_is_unmatched_only_when_season_is_a_join_key(spark):
    schema = "season long, w_team_name string, l_team_name string"
    games_df = create_local_df(spark, [(2020, "A", "B"), (2020, "B", None)], schema)
    provider_df = create_local_df(
        spark, [(2019, "A"), (2020, "b")], "season long, team_name string"
    )
    assert collect_sorted_rows(
        names.unmatched_names(names.count_name_occurrences(games_df), provider_df)
    ) == [("B", 2)]
    by_season_df = names.unmatched_names(
        names.count_name_occurrences(games_df, ["season"]), provider_df, ["season"]
    )
    assert collect_sorted_rows(by_season_df) == [(2020, "A", 1), (2020, "B", 2)]


def test_team_spells_split_on_gaps_and_overlap_when_a_season_has_two_values(spark):
    history = [
        (2001, "Ann"),
        (2002, "Ann"),
        (2002, "Bo"),
        (2003, None),
        (2004, "Ann"),
        (2004, "Ann"),
    ]
    rows = [
        {"provider_team_id": 1, "season": season, "coach": coach}
        for season, coach in history
    ]
    teams_df = make_raw_df(spark, "raw_teams", rows)
    assert collect_sorted_rows(
        names.compute_team_spells(teams_df),
        "attribute_value",
        "first_season",
        "last_season",
        "is_current",
    ) == [
        ("Ann", 2001, 2002, False),
        ("Ann", 2004, 2004, True),
        ("Bo", 2002, 2002, False),
    ]
