from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from longshot.llm import jaccard
from longshot.llm.jaccard import (
    JaccardSettings,
    drop_near_duplicates,
    signatures,
    find_near_duplicate_groups,
)
from longshot.runtime import create_local_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, generate_words, generate_text


def brute_force_components(
    texts: list[str | None], width: int, percent: int
) -> list[tuple[int, int, int]]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width, 0) + 1)
            if words
        }
        for words in tokenized
    ]
    components = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= percent * len(
            shingles[a] | shingles[b]
        ):
            min_id, max_id = sorted((components[a], components[b]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return [
        (doc_id, len(shingles[doc_id]), component)
        for doc_id, component in enumerate(components)
    ]


def replace_random_words(words: list[str], seed: int, n_edits: int) -> str:
    edit_positions = set(random.Random(seed).sample(range(len(words)), n_edits))
    return " ".join(
        f"edit{seed}" if position in edit_positions else word
        for position, word in enumerate(words)
    )


@given(
    st.integers(1, 3000),
    st.floats(0, 1),
    st.sampled_from([50, 80, 90]),
    st.integers(0, 2**32),
)
@settings(deadline=None, max_examples=300)
def test_sets_at_threshold_share_a_signature(n_common, left_fraction, percent, seed):
    n_different = n_common * 100 // percent - n_common
    shingles = np.random.default_rng(seed).integers(
        0, 2**64, n_common + n_different, np.uint64
    )
    n_left_only = round(left_fraction * n_different)
    set_ids, keys = signatures(
        [shingles[: n_left_only + n_common], shingles[n_left_only:]],
        JaccardSettings(5, percent),
    )
    assert not n_different or set(keys[set_ids == 0]) & set(keys[set_ids == 1])


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 60)])
def test_groups_match_brute_force(spark, width, percent):
    boilerplate = generate_text(1, 60)
    chain_words = generate_words(2, 400)
    long_doc = generate_words(3, 30_000)
    texts = [
        None,
        "",
        " \n",
        None,
        "Few Words",
        "few\twords",
        "few words more",
        "É",
        "é",
        "a b c d e",
    ]
    texts += ["a " * 50, "a " * 7]
    texts += [
        replace_random_words(generate_words(size, size), seed, seed % 5)
        for size in (9, 40, 100, 230)
        for seed in range(25)
    ]
    texts += [f"{boilerplate} {generate_text(100 + seed, seed)}" for seed in range(40)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [" ".join(chain_words[-size:]) for size in range(5, 16)] + [
        replace_random_words(long_doc, 1, 300),
        replace_random_words(long_doc, 2, 300),
    ]
    random.Random(0).shuffle(texts)
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), JaccardSettings(width, percent)
    )
    assert collect_sorted_rows(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_components(texts, width, percent)


def test_multi_block_group_near_threshold_matches_brute_force(spark):
    texts = [
        replace_random_words(generate_words(7, 120), seed, seed % 6)
        for seed in range(1500)
    ]
    groups_df = find_near_duplicate_groups(documents(spark, texts))
    assert collect_sorted_rows(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_components(texts, 5, 80)


def test_large_near_duplicate_group_is_resolved_in_leader_pass(spark, monkeypatch):
    def spy_links(members_df, *args):
        probe_counts.append(
            members_df.filter("seeks").select("node").distinct().count()
        )
        return original_links(members_df, *args)

    probe_counts, original_links = [], jaccard._links
    monkeypatch.setattr(jaccard, "_links", spy_links)
    texts = [
        replace_random_words(generate_words(7, 200), seed, 1) for seed in range(1500)
    ] + [generate_text(8, 50)] * 500
    groups_df = find_near_duplicate_groups(documents(spark, texts))
    assert set(collect_sorted_rows(groups_df, "component_id", "group_size")) == {
        (0, 1500),
        (1500, 500),
    }
    assert probe_counts[1] == 0


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a = generate_text(1, 80)
    text_b = generate_text(2, 80)
    text_c = generate_text(3, 80)
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (9, text_a + " more"),
        (9, text_b),
        (None, text_c),
        (7, None),
        (7, None),
    ]
    docs = create_local_df(spark, rows, "doc_id bigint, text string").withColumns(
        {"row_key": F.lit(1), "doc": F.lit(2)}
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, text_c),
        (5, text_a),
        (7, None),
        (7, None),
        (9, text_b),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
