from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from longshot.llm import exchange, kneser_ney
from longshot.llm.frames import Scratch
from longshot.llm.kneser_ney import KneserNey, discounts
from longshot.llm.quality import drop_low_quality, score_quality
from longshot.runtime import create_local_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import collect_by_id, generate_text

COLUMNS = "doc_id bigint, text string, lang string"


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney for a single language."""

    def __init__(self, texts: list[str]):
        word_counts = Counter(word for text in texts for word in text.split())
        self.known = {word for word, n in word_counts.items() if n > 1}
        self.n_unknown = len(word_counts) - len(self.known) + 1
        counts, self.followers, self.discounts = (
            Counter(ngram for text in texts for ngram in self.trigrams(text)),
            {},
            {},
        )
        for order in (3, 2, 1):
            self.discounts[order] = discounts(
                np.array([list(counts.values()).count(n) for n in (1, 2, 3, 4)])
            )
            self.followers[order] = defaultdict(Counter)
            for ngram, n in counts.items():
                self.followers[order][ngram[:-1]][ngram[-1]] = n
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text: str) -> list[tuple]:
        words = ["<edge>", "<edge>", *text.split()]
        repeat_mask = [
            len(set(trigram)) == 1 for trigram in zip(words, words[1:], words[2:])
        ]
        tokens = [
            word if word in self.known and not is_repeat else "<?>"
            for word, is_repeat in zip(words[2:], repeat_mask)
        ]
        padded = ["<edge>", "<edge>", *tokens, "<edge>"]
        return list(zip(padded, padded[1:], padded[2:]))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.known) + 2)
        counts = self.followers[len(ngram)][ngram[:-1]]
        discount = self.discounts[len(ngram)]
        if not counts:
            return self.probability(ngram[1:])
        backoff_mass = sum(discount[min(n, 3)] for n in counts.values())
        return (
            counts[ngram[-1]]
            - discount[min(counts[ngram[-1]], 3)]
            + backoff_mass * self.probability(ngram[1:])
        ) / counts.total()

    def log_perplexity(self, text: str) -> float:
        probs = [
            self.probability(ngram) / (self.n_unknown if ngram[2] == "<?>" else 1)
            for ngram in self.trigrams(text)
        ]
        return -sum(map(math.log, probs)) / len(probs)


def test_discounts_match_published_estimate():
    assert discounts(np.array([100, 50, 20, 10])) == pytest.approx([0, 0.5, 1.4, 2.0])
    assert discounts(np.array([3, 0, 0, 0])).tolist() == [0, 0.5, 1.0, 1.5]


@pytest.mark.parametrize("as_if_huge", [False, True])
def test_sharded_perplexity_matches_reference_model(spark, monkeypatch, as_if_huge):
    if as_if_huge:
        monkeypatch.setattr(kneser_ney, "TOKENS_PER_TASK", 50)
        monkeypatch.setattr(exchange, "MAX_BLOCKS_PER_BATCH", 8)
    train_texts = [generate_text(seed, 200) for seed in range(60)]
    reference = ReferenceKneserNeyModel(train_texts)
    vocabulary = {*reference.known, "<?>", "<edge>"}
    assert sum(
        reference.probability(("ba", "de", word)) for word in vocabulary
    ) == pytest.approx(1)

    texts = [
        train_texts[0],
        generate_text(100, 5000),
        "ba",
        "never seen",
        "de de de de\nba ba",
    ]
    rows = [(doc_id, text, "aa") for doc_id, text in enumerate(texts)]
    with Scratch(spark) as store:
        model = KneserNey.fit(
            create_local_df(
                spark, [(0, text, "aa") for text in train_texts], COLUMNS
            ).repartition(3),
            store,
        )
        scores = collect_by_id(
            model.score(
                create_local_df(
                    spark, [*rows, rows[2], (7, None, "aa"), (8, "ba", "zz")], COLUMNS
                )
            )
        )
    for doc_id, text in enumerate(texts):
        assert scores[doc_id].n_tokens == len(text.split()) + 1
        assert scores[doc_id].log_perplexity == pytest.approx(
            reference.log_perplexity(text), abs=1e-5
        )
    assert scores[7].log_perplexity is None and scores[8].log_perplexity is None


def test_sliced_scoring_matches_single_pass(spark, monkeypatch):
    docs = create_local_df(
        spark, [(seed, generate_text(seed, 100), "aa") for seed in range(40)], COLUMNS
    ).repartition(4)
    with Scratch(spark) as store:
        model = KneserNey.fit(docs.filter("doc_id < 20"), store)
        expected = collect_by_id(model.score(docs))
        original_lookup = kneser_ney._look_up
        slice_sizes = []

        def spy_lookup(slice_df, *args):
            slice_sizes.append(slice_df.count())
            return original_lookup(slice_df, *args)

        monkeypatch.setattr(kneser_ney, "PORTIONS_PER_SLICE", 2)
        monkeypatch.setattr(kneser_ney, "_look_up", spy_lookup)
        assert collect_by_id(model.score(docs)) == expected
    assert slice_sizes == [2, 2]


def test_words_seen_twice_stay_in_vocabulary_when_one_language_has_millions_of_words(
    spark,
):
    # 2.2 million distinct words (too many for 21-bit IDs), each occurring twice.
    text_expr = "concat_ws(' ', transform(sequence(0, 999), i -> concat('w', id % 2200 * 1000 + i)))"
    large_vocab_df = spark.range(4400).selectExpr(
        "id AS doc_id", f"{text_expr} AS text", "'bb' AS lang"
    )
    train_texts = [generate_text(seed, 200) for seed in range(20)]
    texts = {-1: train_texts[0], -2: generate_text(100, 300), -3: "never seen"}
    eval_rows = [(doc_id, text, "aa") for doc_id, text in texts.items()]
    with Scratch(spark) as store:
        model = KneserNey.fit(
            large_vocab_df.union(
                create_local_df(
                    spark, [(0, text, "aa") for text in train_texts], COLUMNS
                )
            ),
            store,
        )
        scores = collect_by_id(
            model.score(
                large_vocab_df.filter("doc_id < 2200").union(
                    create_local_df(spark, eval_rows, COLUMNS)
                )
            ).drop("text")
        )
    (train_log_perplexity,) = {scores[doc_id].log_perplexity for doc_id in range(2200)}
    assert train_log_perplexity is not None

    def compute_surprisal(n_predecessors: int, n_successors: int) -> float:
        """Return the surprisal of a token seen after `n_predecessors` distinct tokens, in a context with `n_successors` equally likely next tokens."""
        d_unigram = model.unigram_discounts
        d_bigram = model.bigram_discounts[1]
        d_trigram = model.trigram_discounts[2] / 2
        unigram_prob = (
            n_predecessors
            - d_unigram[min(n_predecessors, 3)]
            + (2_200_000 * d_unigram[1] + d_unigram[3]) / 2_200_002
        ) / 2_202_200
        return -math.log(
            (1 - d_trigram) / n_successors
            + d_trigram * ((1 - d_bigram) / n_successors + d_bigram * unigram_prob)
        )

    expected = (
        compute_surprisal(1, 2200)
        + 999 * compute_surprisal(1, 1)
        + compute_surprisal(2200, 1)
    ) / 1001
    assert train_log_perplexity == pytest.approx(expected, abs=1e-5)

    # Discounts are shared across languages, so reuse the fitted ones in the reference model.
    reference = ReferenceKneserNeyModel(train_texts)
    reference.discounts = {
        1: model.unigram_discounts,
        2: model.bigram_discounts,
        3: model.trigram_discounts,
    }
    for doc_id, text in texts.items():
        assert scores[doc_id].log_perplexity == pytest.approx(
            reference.log_perplexity(text), abs=1e-5
        )


def test_low_quality_text_is_rejected_by_per_language_threshold(spark):
    def generate_lang_text(seed: int, lang: str | None) -> str:
        return generate_text(seed, 150) if lang else generate_text(seed, 150)[::-1]

    rows = [
        (seed, generate_lang_text(seed, lang), lang)
        for seed, lang in zip(range(400), ["aa", None] * 200)
    ]
    # Synthetic, deliberately corrupted texts.
    noise = "".join(random.Random(0).choices("qxz#$ ", k=600))
    corrupted_texts = [
        noise,
        generate_text(1, 99).upper(),
        "ba " * 200,
        generate_lang_text(2, None),
        "",
        None,
    ]
    rows += [(1000 + i, text, "aa") for i, text in enumerate(corrupted_texts)] + [
        (2000, "no model", "zz")
    ]
    scores = collect_by_id(
        score_quality(
            create_local_df(spark, rows, COLUMNS), spark.range(300).toDF("doc_id")
        )
    )
    assert sum(scores[doc_id].keep for doc_id in range(300, 400)) >= 95
    assert not any(scores[1000 + i].keep for i in range(len(corrupted_texts)))
    assert scores[0].threshold != scores[1].threshold
    assert (scores[2000].keep, scores[2000].perplexity) == (True, None)


def test_non_blank_rows_pass_through_without_training_data(spark):
    docs = create_local_df(
        spark,
        [(1, "a", "aa"), (1, "a", "aa"), (None, "b", None), (2, " ", "aa")],
        COLUMNS,
    )
    filtered_df = drop_low_quality(
        docs.withColumn("keep", F.lit("mine")), spark.range(0).toDF("doc_id")
    )
    assert collect_sorted_rows(filtered_df) == [
        (None, "b", None, "mine"),
        (1, "a", "aa", "mine"),
        (1, "a", "aa", "mine"),
    ]


def test_empty_input_returns_no_scores(spark):
    assert (
        score_quality(
            create_local_df(spark, [], COLUMNS), spark.range(3).toDF("doc_id")
        ).count()
        == 0
    )
