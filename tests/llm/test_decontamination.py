from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from longshot.llm.decontamination import (
    ContaminationSettings,
    drop_contaminated,
    find_contamination,
)
from longshot.runtime import create_local_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import collect_by_id, documents, generate_words, generate_text


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def brute_force_contamination(
    texts: list[str | None], items: list[tuple]
) -> list[tuple]:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    results = []
    for doc_id, words in enumerate(map(tokenize, texts)):
        hit_positions, matched_ids = set(), set()
        for item_id, item_words in (
            (item_id, tokenize(text)) for item_id, text in items
        ):
            ngram_size = min(13, len(item_words))
            ngrams = {
                tuple(item_words[i : i + ngram_size])
                for i in range(len(item_words) - ngram_size + 1)
                if item_words
            }
            for i in range(len(words) - ngram_size + 1):
                if tuple(words[i : i + ngram_size]) in ngrams:
                    hit_positions.update(range(i, i + ngram_size))
                    matched_ids.add(item_id)
        item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                item_ids,
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return results


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_contamination_matches_brute_force(spark, block_bytes):
    item_words = generate_words(1, 40)
    items = [
        (2, " ".join(item_words)),
        (2, " ".join(item_words)),
        (10, " ".join(item_words[20:]) + " end"),
        (3, "Two, words!"),
    ]
    items += [(4, None), (5, "..."), (None, generate_text(2, 15)), (6, "la " * 20)]
    texts = [None, "", "two", "words", "TWO-WORDS", "la " * 12, "la " * 40]
    texts += [generate_text(2, 15), generate_text(3, 20_000) + " two words"]
    texts += [
        f"{generate_text(n, 5 * n)} {', '.join(item_words[-n:]).upper()} end"
        for n in (11, 12, 13, 14, 30, 40)
    ]
    texts += [" ".join(item_words[:13] + ["other"] * padding) for padding in (247, 248)]
    settings = ContaminationSettings(block_bytes=block_bytes)
    actual = find_contamination(
        documents(spark, texts), benchmark(spark, items), settings
    )
    assert collect_sorted_rows(
        actual, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == brute_force_contamination(texts, items)


def test_reports_each_match_once_at_full_length(spark):
    item_words = generate_words(1, 40)
    docs = documents(
        spark,
        [" ".join(["first", "second", *item_words[5:30], "gap", *item_words[:13]])],
    )
    (row,) = collect_by_id(
        find_contamination(docs, benchmark(spark, [(7, " ".join(item_words))]))
    ).values()
    assert list(map(tuple, row.matches)) == [(2, 25, "7", 5), (28, 13, "7", 0)]


def test_preserves_clean_rows_with_duplicates_null_ids_and_column_name_collisions(
    spark,
):
    docs = create_local_df(
        spark,
        [(1, "fine"), (1, "fine"), (None, None), (None, "a leak")],
        "doc_id bigint, text string",
    )
    docs = docs.withColumns({"matches": F.lit(1), "contaminated": F.lit(True)})
    items = benchmark(spark, [(1, "leak")])
    assert collect_sorted_rows(drop_contaminated(docs, items)) == [
        (None, None, 1, True),
        *[(1, "fine", 1, True)] * 2,
    ]
    assert find_contamination(docs, items).filter("contaminated").count() == 1


def test_empty_inputs_return_no_matches(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, "leak")])
        ).collect()
        == []
    )
    assert collect_sorted_rows(
        find_contamination(documents(spark, ["a b"]), benchmark(spark, [])),
        "n_words",
        "n_hit",
    ) == [(2, 0)]
