from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from longshot.llm import exchange
from longshot.llm.arrays import rebatch_by_key
from longshot.llm.exchange import pack_blocks, find_duplicate_keys, unpack_blocks
from longshot.llm.frames import Scratch
from longshot.llm.suffix_array import SuffixArray
from longshot.llm.words import WHITESPACE_UNCASED, PUNCTUATION_UNCASED, TokenizedTexts
from longshot.sources.storage import Location
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents

TEXTS = st.lists(st.none() | st.text("aB 1_,\t\nÉK ", max_size=12), max_size=6)


@pytest.mark.parametrize(
    ("alphabet", "pattern"),
    [
        (WHITESPACE_UNCASED, rb"[^\x20\x09-\x0D]+"),
        (PUNCTUATION_UNCASED, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
)
@given(texts=TEXTS)
@settings(deadline=None)
def test_tokenization_matches_regex(alphabet, pattern, texts):
    tokenized = TokenizedTexts.of(
        pa.array(["cut off", *texts], pa.string())[1:], alphabet
    )
    token_ids, vocabulary = tokenized.encoded()
    actual = [
        vocabulary.take(token_ids[start:end]).to_pylist()
        for start, end in pairwise(tokenized.text_bounds)
    ]
    assert actual == [
        re.findall(pattern, (text or "").encode().lower()) for text in texts
    ]


@given(st.lists(st.lists(st.integers(0, 2), max_size=70), min_size=1, max_size=4))
@settings(deadline=None)
def test_suffix_array_is_sorted_with_correct_lcp_lengths(texts):
    texts = texts * 2
    index = SuffixArray(np.array(sum(texts, []), int), np.cumsum([0, *map(len, texts)]))
    symbols = index.symbols.tolist()
    assert index.order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    for (left, right), n in zip(
        pairwise(index.order), index.common_prefixes(index.order[:-1], index.order[1:])
    ):
        assert symbols[left : left + n] == symbols[right : right + n]
        assert symbols[left + n : left + n + 1] != symbols[right + n : right + n + 1]


@given(
    st.lists(
        st.tuples(
            st.integers(0, 3),
            st.integers(-(2**63), 2**63 - 1),
            st.integers(0, 2**31 - 1),
        )
    )
)
@settings(deadline=None)
def test_pack_unpack_round_trip_preserves_order_within_shards(entries):
    shards, int64_values, int32_values = np.array(entries, np.int64).reshape(-1, 3).T
    unpacked = unpack_blocks(
        pack_blocks(shards, int64_values, int32_values.astype(np.int32))["block"],
        [np.int64, np.int32],
    )
    assert list(zip(*unpacked)) == [
        entry[1:] for entry in sorted(entries, key=lambda entry: entry[0])
    ]


def test_rebatching_never_splits_a_key_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1, 2], [2], [], [2, 3, 4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1, 1],
        [2, 2, 2, 3],
        [4],
    ]


@pytest.mark.parametrize(
    ("between_owners", "blocks_per_batch"), [(False, 1024), (True, 1024), (True, 4)]
)
def test_finds_duplicate_keys_within_and_across_batches(
    spark, monkeypatch, between_owners, blocks_per_batch
):
    monkeypatch.setattr(exchange, "MAX_BLOCKS_PER_BATCH", blocks_per_batch)

    def extract_entries(batch):
        pairs = [
            (row["doc_id"], int(key))
            for row in batch.to_pylist()
            for key in row["text"].split()
        ]
        return tuple(np.array(pairs, np.int64).reshape(-1, 2).T)

    texts = ["2 4 6 6", "2 8", "4 10", "", *["2"] * 30]
    expected = {
        (0, 2),
        (1, 2),
        (0, 4),
        (2, 4),
        *((doc_id, 2) for doc_id in range(4, 34)),
    }
    actual = set(
        collect_sorted_rows(
            find_duplicate_keys(
                documents(spark, texts), extract_entries, 40, between_owners
            )
        )
    )
    assert actual == (expected if between_owners else expected | {(0, 6)})


def test_temp_tables_are_deleted_on_context_exit(spark):
    with Scratch(spark) as store:
        materialized_df, total = store.keep_and_measure(
            spark.range(5).filter(F.col("id") > 1), "sum(id)"
        )
        files = materialized_df.inputFiles()
        assert (materialized_df.count(), total) == (3, 9)
    assert files and not any(Location(spark, file).exists() for file in files)
