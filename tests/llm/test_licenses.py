from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from longshot.llm.licenses import (
    LICENSE_NAME_PHRASES,
    LicenseSettings,
    Notice,
    scan_licenses,
)
from longshot.runtime import create_local_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import collect_by_id, documents, generate_text


def words_of(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def test_finds_all_exact_phrase_matches(spark):
    fragments = [
        "under the",
        "MIT",
        "mİt",
        "license",
        "Apache_License,",
        "version 2",
        "2.0",
        "CC",
        "by-nc",
        "by",
        "é",
    ]
    texts = [
        " ".join(random.Random(seed).choices(fragments, k=400)) for seed in range(40)
    ]
    texts += [None, "", "cc", "cc by nc", "cc by nc cc by nc", "under the MIT"]
    texts.append(generate_text(1, 50_000) + " under the MIT license")
    results = collect_by_id(
        scan_licenses(documents(spark, texts), LicenseSettings(LICENSE_NAME_PHRASES))
    )
    for doc_id, words in enumerate(map(words_of, texts)):
        phrases = [
            (words_of(notice.text), notice.label) for notice in LICENSE_NAME_PHRASES
        ]
        expected = [
            (i, label)
            for i in range(len(words))
            for phrase, label in phrases
            if words[i : i + len(phrase)] == phrase
        ]
        assert [
            (span.first_word, span.label) for span in results[doc_id].spans
        ] == expected
        assert results[doc_id].n_words == len(words)


def test_neighbouring_diagonals_are_merged_and_spans_verified(spark):
    words = [f"w{position}" for position in range(20)]
    texts = {
        "verbatim twice": words * 2,
        "two words inserted": ["x", *words[:10], "x", "y", *words[10:]],
        "one word dropped": words[:7] + words[8:],
        "half of it": words[:10],
        "halves far apart": [*words[:10], *["x"] * 30, *words[10:]],
        "halves swapped": words[10:] + words[:10],
    }
    settings = LicenseSettings([Notice("mine", " ".join(words))])
    results = collect_by_id(
        scan_licenses(documents(spark, map(" ".join, texts.values())), settings)
    )
    spans = [
        [(span.first_word, span.last_word, span.score) for span in results[i].spans]
        for i in range(len(texts))
    ]
    assert spans == [
        [(0, 19, 1.0), (20, 39, 1.0)],
        [(1, 22, 20 / 22)],
        [(0, 18, 19 / 20)],
        [],
        [],
        [],
    ]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, "CC BY-NC"),
        (1, "CC BY-NC"),
        (1, "nothing"),
        (None, "All rights reserved."),
    ]
    docs = create_local_df(spark, rows, "doc_id bigint, text string").withColumns(
        {"words": F.lit(1), "label": F.lit(2)}
    )
    assert collect_sorted_rows(scan_licenses(docs), "doc_id", "spans.label") == [
        (None, ["all-rights-reserved"]),
        (1, []),
        *[(1, ["cc-by-nc"])] * 2,
    ]


def test_accepts_empty_input_and_rejects_short_notice(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            documents(spark, []), LicenseSettings([Notice("short", "two words")])
        )
