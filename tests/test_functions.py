from __future__ import annotations

import csv
import json
import math
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from longshot.functions.basics import constant, round_half_even
from longshot.functions.csv_text import split_fields, split_lines
from longshot.functions.json_text import (
    JSON_OBJECT_TYPE,
    count_objects,
    deduplicate_map_keys,
    parse_objects,
    cast_json_value,
)
from longshot.functions.significance import chi_square_p_value, t_test_p_value
from longshot.functions.tournament import (
    is_seed_code,
    seed_number,
    seed_region,
    team_season,
)
from longshot.runtime import create_local_df
from longshot.schemas import INTEGER, NUMBER


def evaluate(spark, column, values, data_type="string"):
    return [
        row[0]
        for row in create_local_df(spark, zip(values), f"x {data_type}")
        .select(column)
        .collect()
    ]


def test_seed_codes_are_parsed_without_trimming_or_range_checks(spark):
    cases = {
        "W01": (1, "W", True),
        "X16a": (16, "X", True),
        "X17": (17, "X", False),
        "w07": (7, "w", False),
        "Y5": (5, "Y", False),
        "Wxx": (None, "W", False),
        "W-1": (None, "W", False),
        "W1\n": (None, "W", False),
        "W٠١": (None, "W", False),
        " W01": (None, " ", False),
        "": (None, None, False),
        None: (None, None, False),
    }
    parsed_seed = F.struct(seed_number("x"), seed_region("x"), is_seed_code("x"))
    assert evaluate(spark, parsed_seed, cases) == list(cases.values())


def test_team_season_key_is_null_for_null_name(spark):
    teams_df = create_local_df(
        spark, [("Alpha", 2025), (None, 2025), ("", 2025)], "name string, season bigint"
    )
    assert [row[0] for row in teams_df.select(team_season("name")).collect()] == [
        "Alpha_2025",
        None,
        "_2025",
    ]


def test_constant_preserves_special_characters(spark):
    texts = ["it's", 'a "b"', "back\\slash", "${x}", "line\nbreak", "🏀"]
    assert evaluate(spark, constant(texts, "array<string>"), [""]) == [texts]


def test_rounding_matches_numpy(spark):
    values = [0.125, 1.005, -0.001, 2.675, 0.375]
    rounded = evaluate(spark, round_half_even(F.col("x"), 2), values, "double")
    assert rounded == np.round(values, 2).tolist()
    assert math.copysign(1, rounded[2]) == 1


def reference_object_count(text):
    def reject_constant(token):
        raise ValueError(token)

    try:
        items = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return (
        len(items)
        if isinstance(items, list) and all(isinstance(item, dict) for item in items)
        else None
    )


def test_only_valid_json_arrays_of_objects_are_accepted(spark):
    # Deliberately corrupt a synthetic payload with truncations and single-character edits at every position.
    body = '[{"a": 1.5, "b": "x\\"y"}, {"c": [null, {"d": true}]}]'
    texts = [body[:end] for end in range(len(body) + 1)]
    edits = product(range(len(body) + 1), ["", *'[]{},":x0'], (0, 1))
    texts += [
        body[:pos] + inserted + body[pos + n_removed :]
        for pos, inserted, n_removed in edits
    ]
    texts += [
        "[]",
        " [ ] \n",
        "{}",
        "[[]]",
        '[""]',
        "[null]",
        "null",
        "[{'a': 1}]",
        '[{"a": NaN}]',
    ]
    texts += [
        "<html>",
        "[{}],[]",
        "[{}],null]}",
        '[{}],null],"x":[0',
        '[],null],"parts":[[{}]',
    ]
    counts = dict(zip(texts, evaluate(spark, count_objects("x"), texts), strict=True))
    assert counts == {text: reference_object_count(text) for text in texts}


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.dictionaries(st.text(), st.none() | st.text()), min_size=3),
    st.booleans(),
)
def test_json_strings_round_trip(spark, objects, escaped):
    assert evaluate(
        spark,
        parse_objects("x", JSON_OBJECT_TYPE),
        [json.dumps(objects, ensure_ascii=escaped)],
    ) == [objects]


def test_duplicate_map_key_keeps_last_value(spark):
    body_df = create_local_df(
        spark, [('[{"a": 1, "b": 2, "a": 3, "A": 4, "b": null}]',)], "x string"
    )
    parsed_df = body_df.select(parse_objects("x", JSON_OBJECT_TYPE)[0].alias("item"))
    assert parsed_df.select(F.map_entries(deduplicate_map_keys("item"))).first()[0] == [
        ("a", "3"),
        ("A", "4"),
        ("b", None),
    ]


def test_invalid_casts_return_null(spark):
    cases = {
        "12": (12, 12.0),
        "-3": (-3, -3.0),
        "1.0": (None, 1.0),
        "1E2": (None, 100.0),
        "9" * 20: (None, 1e20),
        **dict.fromkeys(
            ["N/A", "", " 1", "1\n", "+1", "007", ".5", "1d", "NaN", "true", None],
            (None, None),
        ),
    }
    assert evaluate(
        spark,
        F.struct(cast_json_value("x", INTEGER), cast_json_value("x", NUMBER)),
        cases,
    ) == list(cases.values())


def test_split_fields_matches_csv_module(spark):
    def parse_with_csv_reader(line):
        records = list(csv.reader([line + "\n", "next\n"]))
        return records[0] if len(records) == 2 else None

    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"', repeat=length)
    ]
    assert evaluate(spark, split_fields("x"), lines) == list(
        map(parse_with_csv_reader, lines)
    )


def test_split_fields_handles_very_long_lines(spark):
    (fields,) = evaluate(
        spark, split_fields("x"), ['"' + 'a""' * 50_000 + '",' + '"b",' * 20_000]
    )
    assert fields == ['a"' * 50_000, *["b"] * 20_000, ""]


def test_split_lines_splits_only_on_lf_or_crlf(spark):
    assert evaluate(spark, split_lines("x"), ["\ufeffa\r\nb\rc\n\n\ufeffd\r"]) == [
        ["a", "b\rc", "", "\ufeffd\r"]
    ]


def test_p_values_match_statistical_tables(spark):
    chi_square = evaluate(
        spark,
        chi_square_p_value(F.col("x"), F.lit(4)),
        [0.0, 9.487729, 1e6, None],
        "double",
    )
    assert chi_square == pytest.approx([1, 0.05, 0, None], abs=1e-7)
    t = evaluate(
        spark,
        t_test_p_value(F.col("x"), F.lit(10)),
        [0.0, 2.228139, -3.169273, None],
        "double",
    )
    assert t == pytest.approx([1, 0.05, 0.01, None], abs=1e-7)
    normal_limit = evaluate(
        spark, t_test_p_value(F.lit(1.959964), F.col("x")), [1e10], "double"
    )
    assert normal_limit == pytest.approx([0.05], abs=1e-5)
