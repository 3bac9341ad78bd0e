from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import cut_repeated_passages
from longshot.llm.repeats import (
    RepeatSettings,
    left_diverse_intervals,
    remove_repeats,
    find_repeat_groups,
)
from longshot.llm.reports import repeated_passages
from longshot.runtime import create_local_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, generate_text


def brute_force_repeats(
    texts: list[str | None], window: int
) -> list[tuple[int, int, bytes]]:
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + window] for data in encoded for i in range(len(data) - window + 1)
    )
    results = []
    for doc_id, data in enumerate(encoded):
        repeat_mask = [False] * len(data)
        for i in range(len(data) - window + 1):
            if window_counts[data[i : i + window]] > 1:
                repeat_mask[i : i + window] = [True] * window
        kept_bytes = bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )
        results.append(
            (
                doc_id,
                sum(is_repeat for is_repeat, _ in groupby(repeat_mask)),
                kept_bytes,
            )
        )
    return results


@pytest.mark.parametrize(
    "settings",
    [RepeatSettings(), RepeatSettings(24), RepeatSettings(60, max_key_bytes=100)],
    ids=str,
)
def test_removed_bytes_match_brute_force(spark, settings):
    window = settings.min_bytes
    shared = generate_text(1, 400)
    rng = random.Random(0)
    texts = [
        None,
        "",
        "short",
        "short",
        "x" * window,
        "y" * (window + 1),
        "\0" * 5000,
        "ab" * 3000,
        "é€ " * 500,
    ]
    texts += [f"{seed}{generate_text(2, 200)[: window - 1]}{seed}" for seed in range(3)]
    texts += [f"{seed}{generate_text(3, 200)[:window]}{seed}" for seed in range(3)]
    texts += [
        generate_text(4, 200)[: window // 2],
        generate_text(4, 200)[window // 2 : window],
        generate_text(4, 200),
    ]
    texts += [
        generate_text(10 + i, i)
        + shared[rng.randrange(900) :][: rng.randrange(900)]
        + generate_text(i, 9)
        for i in range(60)
    ]
    texts += [
        generate_text(5, 150) + "." + generate_text(5, 150),
        generate_text(6, 20_000) + shared,
        "".join(rng.choices("ab", k=9000)),
    ]
    result_df = remove_repeats(documents(spark, texts), settings).withColumn(
        "n_spans", F.size("removed_spans")
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "n_spans", "kept_bytes"
    ) == brute_force_repeats(texts, window)


def test_pipeline_removes_repeats_over_fifty_words_regardless_of_word_length(spark):
    def generate_digits(seed: int, n_words: int) -> str:
        return " ".join(random.Random(seed).choices("0123456789", k=n_words))

    text_51 = generate_digits(1, 51)
    text_90 = generate_digits(2, 90).replace(" ", "\n")
    text_50 = generate_digits(3, 50)
    text_60 = generate_digits(4, 60)
    expected_by_input = {
        f"é {text_51} a": "é  a",
        f"b {text_51}": "b ",
        f"{text_90} c {text_90}": " c ",
    }
    # Two overlapping 40-word repeats do not count as one 60-word repeat.
    unchanged = [
        f"d {text_50} e",
        f"f {text_50} g",
        text_60,
        text_60[:79],
        text_60[-79:],
        text_51[:49],
        text_51[50:],
        "",
        None,
    ]
    result_df = cut_repeated_passages(
        spark, documents(spark, [*expected_by_input, *unchanged, text_51]), ""
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == list(
        enumerate([*expected_by_input.values(), *unchanged])
    )


def test_report_flags_repeats_over_fifty_words_below_removal_threshold(spark, tmp_path):
    # All texts are synthetic test data.
    passage = generate_text(1, 55)
    long_text = generate_text(2, 300)
    duplicate = generate_text(3, 60)
    text_51, text_50 = (
        " ".join(map(str, range(start, end))) for start, end in ((100, 151), (200, 250))
    )
    assert len(text_51) < 250 < len(passage) < 400
    cases = [(f"<{passage}>", len(passage)), (f"é[{passage}]", len(passage))]
    cases += [
        (f"a {text_51} b", len(text_51)),
        (f"c {text_51} d", len(text_51)),
        (f"e {text_50} f", 0),
        (text_50, 0),
    ]
    cases += [
        (f"<{long_text}>", len(long_text)),
        (f"[{long_text}]{passage}", len(long_text + passage)),
        (f"({long_text[500:820]})", 320),
    ]
    cases += [
        (generate_text(4, 300), 0),
        ("", 0),
        (None, 0),
        (duplicate, len(duplicate)),
        (duplicate, len(duplicate)),
    ]
    ids = [*range(len(cases) - 1), len(cases) - 2]
    texts = [text for text, _ in cases]
    docs = create_local_df(spark, zip(ids, texts), "doc_id bigint, text string")
    docs = docs.selectExpr(
        "*", "'aa' AS lang", "'a' AS source", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    expected = []
    for doc_id, (text, n_repeated), (_, n_spans, kept_bytes) in zip(
        ids, cases, brute_force_repeats(texts, 400)
    ):
        n_bytes = len((text or "").encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                n_spans,
                sha256(kept_bytes).hexdigest(),
                n_repeated,
                n_repeated > 0,
            )
        )
    removal_columns = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert (
        collect_sorted_rows(
            repeated_passages(spark, str(tmp_path)),
            *removal_columns,
            "n_passage_bytes",
            "has_repeated_passage",
        )
        == expected
    )


def test_only_left_diverse_intervals_are_maximal():
    # Sorted suffixes of "banana": a, ana, anana, banana, na, nana.
    lcp = [1, 3, 0, 0, 2, 0]
    preceding_symbols = [*b"nnb", 1, *b"aa"]
    assert left_diverse_intervals(lcp, preceding_symbols, 1) == [(3, 1, 3), (1, 0, 3)]
    assert left_diverse_intervals(lcp, preceding_symbols, 2) == [(3, 1, 3)]


def test_reports_full_repeat_with_all_occurrences(spark):
    passage = generate_text(1, 400)
    suffix = generate_text(2, 10)
    texts = [
        f"A{passage}1{suffix}X",
        f"BB{passage}1{suffix}Y",
        f"CCC{passage}2",
        passage,
        generate_text(3, 300),
    ]
    repeats_df = find_repeat_groups(documents(spark, texts), RepeatSettings(100))
    groups_df = repeats_df.groupBy("repeat_id", "length").agg(
        F.expr("sort_array(collect_list(array(doc_id, start))) AS at")
    )
    assert (len(passage), [[0, 1], [1, 2], [2, 3], [3, 0]]) in collect_sorted_rows(
        groups_df, "length", "at"
    )
    for length, occurrences in collect_sorted_rows(groups_df, "length", "at"):
        (repeat,) = {
            texts[doc_id][start : start + length] for doc_id, start in occurrences
        }
        assert len(occurrences) == sum(text.count(repeat) for text in texts)


def brute_force_maximal_repeats(
    texts: list[str], min_length: int
) -> list[tuple[int, list[list[int]]]]:
    """Extend repeated substrings byte by byte and return those that are both left- and right-maximal."""
    encoded = [
        [-1 - doc_id, *text.encode(), -1 - doc_id] for doc_id, text in enumerate(texts)
    ]
    repeats = []
    stack = [
        (
            0,
            [
                [doc_id, i]
                for doc_id, data in enumerate(encoded)
                for i in range(len(data) - 2)
            ],
        )
    ]
    while stack:
        (length, occurrences), by_next_byte = stack.pop(), defaultdict(list)
        for doc_id, start in occurrences:
            by_next_byte[encoded[doc_id][start + length + 1]].append([doc_id, start])
        if (
            length >= min_length
            and len(by_next_byte) > 1
            and len({encoded[doc_id][start] for doc_id, start in occurrences}) > 1
        ):
            repeats.append((length, occurrences))
        stack += [
            (length + 1, group) for group in by_next_byte.values() if len(group) > 1
        ]
    return sorted(repeats)


@pytest.mark.parametrize(
    "settings", [RepeatSettings(12), RepeatSettings(60, max_key_bytes=100)], ids=str
)
def test_groups_match_brute_force_maximal_repeats(spark, settings):
    shared = generate_text(1, 80)
    rng = random.Random(0)
    duplicate = f"{generate_text(2, 60)} é {shared} {generate_text(3, 60)}"
    texts = [
        f"A{duplicate}B",
        f"CC{duplicate}D",
        duplicate,
        *(f"{seed}{shared}{seed}" for seed in range(3)),
    ]
    texts += [
        generate_text(10 + i, i)
        + shared[rng.randrange(200) :][: rng.randrange(300)]
        + generate_text(i, 9)
        for i in range(20)
    ]
    texts += [
        "",
        "x" * 150,
        "abcdefg" * 330,
        f"<{'abcdefg' * 40}>",
        "".join(rng.choices("ab", k=600)),
    ]
    grouped_repeats = find_repeat_groups(documents(spark, texts), settings).groupBy(
        "repeat_id", "length", "n_occurrences"
    )
    groups = grouped_repeats.agg(
        F.expr("sort_array(collect_list(array(doc_id, start))) AS at")
    ).collect()
    assert sorted(
        (group.length, group.at) for group in groups
    ) == brute_force_maximal_repeats(texts, settings.min_bytes)
    assert all(group.n_occurrences == len(group.at) for group in groups)


def test_handles_duplicate_rows_null_ids_partial_utf8_and_column_name_collisions(spark):
    text_a = generate_text(1, 20)
    text_b = generate_text(2, 20)
    rows = [
        (1, text_a),
        (1, text_a),
        (None, f"<{text_b}é>"),
        (None, f"[{text_b}è]"),
        (2, None),
    ]
    docs = create_local_df(spark, rows, "doc_id bigint, text string")
    result_df = remove_repeats(
        docs.withColumns({"kept_text": F.lit(0), "row_key": F.lit(7)}),
        RepeatSettings(30),
    )
    assert collect_sorted_rows(result_df, "doc_id", "kept_text", "row_key") == [
        (None, "<>", 7),
        (None, "[]", 7),
        (1, "", 7),
        (1, "", 7),
        (2, None, 7),
    ]


def test_empty_input_returns_no_repeats(spark):
    assert (
        remove_repeats(documents(spark, [])).count()
        == find_repeat_groups(documents(spark, [])).count()
        == 0
    )
