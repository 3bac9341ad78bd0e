from __future__ import annotations

import math
import random
from collections import Counter
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from longshot.llm.string_kernel import LandmarkIndex, SubsequenceKernel, WordMarginCache
from longshot.llm.toxicity import fit_documents
from longshot.runtime import create_local_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import collect_by_id, documents, generate_words

# The toxic texts are synthetic test data.
INSULTS = ("idiot", "stupid", "worthless", "moron")


def sentences(seed: int, n_words: int, *extra_words: str) -> str:
    words = generate_words(seed, n_words)
    for word in extra_words:
        words.insert(random.Random(f"{seed}{word}").randrange(len(words)), word)
    return " ".join(" ".join(sentence) + "." for sentence in batched(words, 9))


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        sentences(
            seed, 80, *random.Random(seed).sample(INSULTS, seed % 3 * (seed < 90))
        )
        for seed in range(400)
    ]
    label_rows = [(seed, int(seed < 90 and seed % 3 > 0)) for seed in range(400)]
    label_rows += [(1, 0), (None, 1), (3, None), (400, 0)]
    return fit_documents(documents(spark, [*texts, None]), labels(spark, label_rows))


def test_kernel_equals_sum_over_common_subsequences():
    kernel = SubsequenceKernel()

    def extract_features(word: str) -> dict:
        padded, weights = f"^{word}$", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            if k - i - 2 <= kernel.max_skipped:
                weights[padded[i] + padded[j] + padded[k]] += kernel.decay ** (
                    k - i - 2
                )
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    def compute_similarity(left: str, right: str) -> float:
        return (
            sum(
                weight * extract_features(right).get(key, 0)
                for key, weight in extract_features(left).items()
            )
            ** kernel.power
        )

    landmarks = LandmarkIndex(["banana", "bandana", "é", "aaaaaa"])
    words = ["banana", "bxanana", "", "aaa", "é", "zzz"]
    expected = [
        [compute_similarity(word, landmark) for landmark in landmarks.words]
        for word in words
    ]
    assert landmarks.similarities(pa.array(words), np.eye(4)) == pytest.approx(
        np.array(expected), abs=1e-5
    )
    whitened = landmarks.similarities(pa.array(landmarks.words), landmarks.whitening())
    assert (whitened @ whitened.T)[0, 1] == pytest.approx(
        compute_similarity("banana", "bandana"), abs=1e-4
    )


@pytest.mark.parametrize("max_bytes", [0, 2_000, 1 << 20])
def test_margins_are_independent_of_cache_size(max_bytes):
    landmarks = LandmarkIndex(sorted(set(generate_words(0, 200)))[:20])
    weights = np.linspace(-1, 1, 20)
    margin_cache = WordMarginCache(landmarks, weights, max_bytes)
    for seed, n_words in (1, 150), (2, 0), (1, 150), (3, 400), (3, 500):
        words = pa.array(generate_words(seed, n_words), "string")
        assert margin_cache.of(words) == pytest.approx(
            landmarks.similarities(words, weights[:, None])[:, 0], abs=1e-9
        )
    assert margin_cache.words.nbytes <= max_bytes


def test_classifies_unseen_documents(spark, model):
    texts = [
        sentences(1000 + seed, 100, *INSULTS[seed % 4 :][: seed % 2 * 2])
        for seed in range(100)
    ]
    assert collect_sorted_rows(
        model.score(documents(spark, texts)), "doc_id", "predicted"
    ) == [(i, i % 2) for i in range(100)]


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "i d i o t",
        "s.t.u.p.i.d",
        "MO-RON",
        "wortxhless",
        "stuupid",
        "idiiot",
        "worthlesss",
    ]
    scores = collect_by_id(
        model.score(
            documents(
                spark,
                [f"ba de {word} fi." for word in [*obfuscated, "studio", "morning"]],
            )
        )
    )
    assert [scores[doc_id].predicted for doc_id in range(len(scores))] == [1] * len(
        obfuscated
    ) + [0, 0]


def test_scores_each_row_independently_on_full_text(spark, model):
    long_toxic_text = sentences(1, 30_000) + " You stupid idiot." * 30
    rows = [
        (1, None),
        (2, ""),
        (3, "x" * 100_000),
        (4, long_toxic_text),
        (None, "moron"),
        (None, "moron"),
    ]
    docs = create_local_df(spark, rows, "doc_id bigint, text string").withColumn(
        "score", F.lit("mine")
    )
    scored_df = model.score(docs).filter("score BETWEEN 0 AND 1")
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [
        (None, 1),
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
    ]


@pytest.mark.parametrize(
    "marks", [[], [(0, 0)], [(0, 1)]], ids=["none", "clean", "toxic"]
)
def test_training_on_zero_or_one_label_returns_usable_model(spark, marks):
    docs = documents(spark, ["some words", None])
    model = fit_documents(docs, labels(spark, marks))
    assert model.score(docs).filter("score BETWEEN 0 AND 1").count() == 2
    assert model.score(documents(spark, [])).collect() == []
