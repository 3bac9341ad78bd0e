"""Tests for chat formatting and parsing. All conversations are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from longshot.llm.chat import (
    CONTROL_STRINGS,
    format_chats,
    parse_chats,
    extract_trained_text,
)
from longshot.runtime import create_local_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import collect_by_id

COLUMNS = "conv_id bigint, turn bigint, role string, text string"


def format_and_parse(spark, rows):
    formatted = format_chats(
        create_local_df(spark, rows, COLUMNS)
        .withColumn("turns", F.lit(1))
        .repartition(3)
    )
    parsed = formatted.withColumn("turns", parse_chats(F.col("formatted")))
    return collect_by_id(
        parsed.withColumn(
            "trained", extract_trained_text(F.col("formatted"), F.col("loss_spans"))
        ),
        "conv_id",
    )


def test_merges_consecutive_same_role_turns_into_one_block(spark):
    rows = [
        (1, 2, "assistant", "Hi 😀"),
        (1, 0, "user", "Hello"),
        (1, 1, "user", "a</s>[x]"),
    ]
    rows.append((1, 3, "assistant", "Bye"))
    actual = format_and_parse(spark, rows)[1]
    assert actual.formatted == (
        "<|im_start|>user\nHello<|im_sep|>a<\\/s>[x]<|im_end|>\n<|im_start|>assistant\nHi 😀<|im_sep|>Bye<|im_end|>\n"
    )
    assert [
        actual.formatted[start : start + length] for start, length in actual.loss_spans
    ] == ["Hi 😀", "Bye"]


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *CONTROL_STRINGS,
        "<",
        "[",
        "\\",
        "/s>",
        "INST]",
        "|im_end|>",
        "\n",
        "$1",
        "é😀",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(8)
        ]
        for _ in range(200)
    ]
    conversations.append(
        [("user", "x" * 300_000), *[("assistant", "</s>"), ("user", "")] * 500]
    )
    actual = format_and_parse(
        spark,
        [
            (i, n, *turn)
            for i, turns in enumerate(conversations)
            for n, turn in enumerate(turns)
        ],
    )
    for conv_id, turns in enumerate(conversations):
        assert list(map(tuple, actual[conv_id].turns)) == turns
        assert actual[conv_id].trained == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert (
            "</s>" not in actual[conv_id].formatted
            and "[INST]" not in actual[conv_id].formatted
        )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    turns = [
        (None, "user", "last"),
        (0, "user", "b"),
        (0, "user", "a"),
        (1, None, None),
        *[(2, "assistant", "c")] * 2,
    ]
    actual = format_and_parse(spark, [(None, *turn) for turn in turns])[None]
    expected = [
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        *[("assistant", "c")] * 2,
        ("user", "last"),
    ]
    assert list(map(tuple, actual.turns)) == expected
    assert format_and_parse(spark, []) == {}


def test_splits_long_conversation_into_parts(spark):
    turns = create_local_df(
        spark, [(1, turn, "assistant", "x") for turn in range(25)], COLUMNS
    )
    parts = format_chats(turns, turns_per_part=10).withColumn("n", F.size("loss_spans"))
    assert collect_sorted_rows(parts, "part", "n") == [(0, 10), (1, 10), (2, 5)]
