"""A toxicity classifier robust to insults obfuscated with spaces, punctuation or extra letters.

Sentences are classified by a support vector machine (SVM). Its kernel sums the subsequence kernel of
`string_kernel.py` over all pairs of two sentences' unique words, and is approximated with Nystroem
landmarks (Williams and Seeger, 2001). A sentence's margin is then a sum over its words, so a task
compares each unique word with the landmarks about once. A small logistic regression model converts
a document's aggregated sentence margins into a probability.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshot.llm.arrays import is_run_start, find_run_offsets
from longshot.llm.frames import Scratch
from longshot.llm.string_kernel import (
    PIECE_LENGTH,
    LandmarkIndex,
    SubsequenceKernel,
    WordMarginCache,
)
from longshot.llm.words import WHITESPACE_UNCASED, TokenizedTexts, apply_text_udf
from longshot.operators.merging import get_latest_by_key

MAX_SENTENCE_WORDS = 40
MAX_CUE_CANDIDATES = 4096
MIN_CUE_GAIN = 5.0
_N_EVIDENCE = 3


@dataclass(frozen=True)
class ToxicitySettings:
    """Training uses at most `max_documents` labelled texts and `max_sentences` per class, sampled by hash."""

    max_documents: int = 20_000
    max_sentences: int = 12_000
    n_landmarks: int = 256
    kernel: SubsequenceKernel = SubsequenceKernel()
    ridge: float = 0.5


@dataclass(frozen=True)
class _Sentences:
    """Unique (sentence, word) pairs: sentence `numbers[i]` contains the word `spellings[places[i]]`."""

    spellings: pa.Array
    places: np.ndarray
    numbers: np.ndarray
    text_bounds: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Sentences:
        """Split texts into sentences of lowercase alphanumeric words, merging runs of 3 or more single-byte tokens."""
        words = TokenizedTexts.of(texts, WHITESPACE_UNCASED)
        is_single_byte = np.diff(words.edges) == 1
        continues_run = is_single_byte & ~is_run_start(
            is_single_byte, words.text_numbers()
        )
        words = words.glued(
            continues_run & (np.roll(continues_run, 1) | np.roll(continues_run, -1))
        )

        word_ids, raw_vocab = words.encoded()
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(raw_vocab.cast(pa.large_string())), r"[^\pL\pN]+", ""
        )
        normalized = normalized.cast(pa.string()).dictionary_encode()

        after_eos = np.isin(
            np.frombuffer(words.letters, np.uint8)[words.edges[:-1] - 1],
            list(b".!?"),
            kind="table",
        )
        position = np.arange(len(word_ids))
        is_start = is_run_start(words.text_numbers()) | words.opens_line | after_eos
        is_start = (
            position - np.maximum.accumulate(position * is_start)
        ) % MAX_SENTENCE_WORDS == 0
        pairs = np.sort(
            (np.cumsum(is_start) - 1) << 32 | normalized.indices.to_numpy()[word_ids],
            kind="stable",
        )
        pairs = pairs[is_run_start(pairs)]
        text_bounds = np.flatnonzero(is_start).searchsorted(words.text_bounds)
        return cls(
            normalized.dictionary,
            pairs & 0xFFFFFFFF,
            pairs >> 32,
            text_bounds,
            words.counts,
        )


def _apply_utf8_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    return apply_text_udf(func, result_type, F.make_valid_utf8("text"))


def split_sentences() -> Column:
    """Split `text` into sentences, each represented as a sorted array of its unique words."""

    def split(texts: pa.Array) -> pa.Array:
        parsed = _Sentences.of(texts)
        sentences = pa.ListArray.from_arrays(
            find_run_offsets(parsed.numbers), parsed.spellings.take(parsed.places)
        )
        return pa.ListArray.from_arrays(parsed.text_bounds, sentences)

    return F.transform(
        _apply_utf8_text_udf(split, "array<array<string>>"),
        lambda words: F.sort_array(words),
    )


@dataclass(frozen=True)
class ToxicityModel:
    landmarks: LandmarkIndex
    weights: np.ndarray
    bias: float
    calibration: tuple[float, ...] = (2.0, 0.0, 0.0, 0.0)

    def evidence(self) -> Column:
        """Compute calibration features from the clipped sentence margins of `text`.

        These are the maximum margin, the sum of positive margins, and that sum per 100 words (smoothed).
        The last two are log-scaled.
        """
        margin_cache = WordMarginCache(self.landmarks, self.weights)

        def extract_features(texts: pa.Array) -> pa.Array:
            parsed = _Sentences.of(texts)
            word_margins = margin_cache.of(parsed.spellings)
            margins = np.clip(
                np.bincount(parsed.numbers, word_margins[parsed.places]) + self.bias,
                -1,
                1,
            )
            text_indices = np.repeat(np.arange(len(texts)), np.diff(parsed.text_bounds))
            max_margin = np.full(len(texts), -1.0)
            np.maximum.at(max_margin, text_indices, margins)
            pos_sum = np.bincount(text_indices, np.maximum(margins, 0), len(texts))
            features = np.column_stack(
                [
                    max_margin,
                    np.log1p(pos_sum),
                    np.log1p(100 * pos_sum / (parsed.n_words + 20)),
                ]
            )
            return pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * _N_EVIDENCE, features.round(4).ravel()
            )

        return _apply_utf8_text_udf(extract_features, "array<double>")

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the document's `text` is toxic, and `predicted`, 1 if `score` >= 0.5.

        Scores depend only on the text, so duplicate rows get the same score. Null or empty text scores like text
        with only clean sentences. Existing output columns are overwritten, and empty input returns empty output.
        """
        *coefs, intercept = self.calibration
        log_odds = sum(
            (F.col("score")[i] * coef for i, coef in enumerate(coefs)), F.lit(intercept)
        )
        scored = docs.withColumn("score", self.evidence()).withColumn(
            "score", 1 / (1 + F.exp(-log_odds))
        )
        return scored.withColumn("predicted", F.expr("int(score >= 0.5)"))


def _fit_linear(
    features: np.ndarray,
    labels: np.ndarray,
    loss: Callable[[np.ndarray], tuple[np.ndarray, ...]],
    ridge: float,
) -> np.ndarray:
    """Fit weights and a bias to -1/+1 `labels` using the damped Newton method.

    `loss` maps signed margins to loss values and their first and second derivatives.
    The ridge penalty shrinks the bias towards -1, so a model with no training examples always predicts clean.
    """
    design = np.column_stack(
        [features, np.ones(len(features), features.dtype)]
    ) * labels[:, None].astype(features.dtype)
    weights = prior = np.append(np.zeros(features.shape[1]), -1.0)

    def evaluate_objective(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        losses, gradients, curvatures = loss(design @ params.astype(design.dtype))
        return (
            losses.sum(dtype=float) + ridge / 2 * np.sum((params - prior) ** 2),
            gradients,
            curvatures,
        )

    for _ in range(50):
        cost, gradients, curvatures = evaluate_objective(weights)
        hessian = (design.T * curvatures) @ design + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradients @ design + ridge * (weights - prior))
        while (
            evaluate_objective(weights - step)[0] > cost and np.abs(step).max() > 1e-4
        ):
            step = step / 2
        weights = weights - step
        if np.abs(step).max() <= 1e-4:
            break
    return weights


def _squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, ...]:
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack, 2 * np.sign(slack)


def _logistic(margins: np.ndarray) -> tuple[np.ndarray, ...]:
    error_prob = np.exp(-np.logaddexp(0, margins))
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def _collect_examples(
    sample: DataFrame, features: Column, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a bounded sample as a feature matrix and -1/+1 labels, sorted by (`pick`, `toxic`) for determinism."""
    table = sample.select("pick", "toxic", features.alias("features")).toArrow()
    order = pc.sort_indices(
        table, [("pick", "ascending"), ("toxic", "ascending")]
    ).to_numpy()
    matrix = (
        pc.list_flatten(table["features"]).to_numpy().reshape(len(table), n_features)
    )
    return matrix[order], 2 * table["toxic"].to_numpy()[order] - 1


def _sample_sentences(sentences: DataFrame, n: int) -> DataFrame:
    """Sample the `n` distinct sentences with the smallest hashes per class. Only hashes are shuffled to find them."""
    hashed = sentences.select("words", "toxic", F.xxhash64("words").alias("pick"))
    keys = hashed.select("toxic", "pick").distinct()
    clean_keys, toxic_keys = (
        keys.filter(F.col("toxic") == label).orderBy("pick").limit(n)
        for label in (0, 1)
    )
    return hashed.join(
        F.broadcast(clean_keys.union(toxic_keys)), ["toxic", "pick"], "semi"
    ).distinct()


def fit_sentences(
    sentences: DataFrame,
    landmarks: LandmarkIndex,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train the SVM on `sentences` with columns `words` (from `split_sentences`) and `toxic` (0 or 1)."""
    whitening = landmarks.whitening()

    def embed(words):
        encoded = words.flatten().dictionary_encode()
        rows = pc.list_parent_indices(words).to_numpy() - words.offset
        word_ids = encoded.indices.to_numpy()
        sums = np.zeros((len(words), whitening.shape[1]), np.float32)
        for chunk in np.array_split(np.arange(len(rows)), len(rows) // 10_000 + 1):
            uniques, inverse = np.unique(word_ids[chunk], return_inverse=True)
            np.add.at(
                sums,
                rows[chunk],
                landmarks.similarities(encoded.dictionary.take(uniques), whitening)[
                    inverse
                ],
            )
        return pa.ListArray.from_arrays(
            np.arange(len(words) + 1) * sums.shape[1], sums.ravel()
        )

    sample = _sample_sentences(sentences, settings.max_sentences).repartition(8, "pick")
    examples = _collect_examples(
        sample, F.arrow_udf(embed, "array<float>")("words"), whitening.shape[1]
    )
    params = _fit_linear(*examples, _squared_hinge, settings.ridge)
    return ToxicityModel(landmarks, whitening @ params[:-1], float(params[-1]))


def _select_cue_words(
    word_stats: DataFrame, toxic_rate: float, n_cues: int
) -> list[str]:
    """Select the words that best cover the toxic texts, among those strongly overrepresented in them.

    Selection is greedy, and a text is down-weighted for each selected cue it contains. Otherwise
    the words of one heavily duplicated text would outrank the actual insults.
    """
    rate = "n_toxic / n"
    surprise_sql = f"n_toxic * ln({rate} / {toxic_rate}) + if({rate} < 1, (n - n_toxic) * ln(1 - {rate}), 0)"
    candidates = (
        word_stats.filter(f"n_toxic >= 2 AND {rate} > (1 + {toxic_rate}) / 2")
        .withColumn("surprise", F.expr(surprise_sql))
        .orderBy(F.desc("surprise"), "word")
        .limit(MAX_CUE_CANDIDATES)
        .toArrow()
    )
    word_indices = pc.list_parent_indices(candidates["toxic_texts"]).to_numpy()
    text_hashes, text_indices = np.unique(
        pc.list_flatten(candidates["toxic_texts"]).to_numpy(), return_inverse=True
    )
    gain_per_text = candidates["surprise"].to_numpy() / candidates["n_toxic"].to_numpy()
    cue_counts, cues = np.zeros(len(text_hashes)), []
    while len(cues) < min(n_cues, len(candidates)):
        gains = gain_per_text * np.bincount(
            word_indices, 1 / np.sqrt(1 + cue_counts[text_indices])
        )
        best = gains.argmax()
        if gains[best] < MIN_CUE_GAIN:
            break
        cues.append(candidates["word"][best].as_py())
        cue_counts[text_indices[word_indices == best]] += 1
        gain_per_text[best] = 0
    return cues


def _perturb_cue_words(cues: list[str]) -> Column:
    """Insert one duplicated or arbitrary letter into each cue in `words`, chosen deterministically by hash."""

    def insert_letter(word: Column) -> Column:
        def hash_to_bucket(salt: int, n_buckets: Column | int) -> Column:
            return F.pmod(F.hash(F.col("words"), word, F.lit(salt)), F.lit(n_buckets))

        pos = hash_to_bucket(0, F.length(word)) + 1
        letter = F.when(hash_to_bucket(1, 2) == 0, F.substring(word, pos, 1)).otherwise(
            F.char(ord("a") + hash_to_bucket(2, 26))
        )
        return F.when(word.isin(cues), F.overlay(word, letter, pos, 0)).otherwise(word)

    return F.transform("words", insert_letter)


def fit_documents(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on `docs` (`doc_id`, `text`) with document-level `labels` (`doc_id`, `toxic`).

    Every sentence of a clean text is a negative example. In a toxic text, sentences with a cue word
    are positive examples, each augmented with a copy that has a letter inserted into every cue; the
    other sentences are dropped. The landmarks are the cues and the most frequent words.

    Labels other than 0 and 1 are ignored, and conflicting labels resolve to toxic. Texts are
    deduplicated, and an id with multiple texts keeps the last in sort order. Without toxic examples
    the model always predicts clean.
    """
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id")).limit(
        settings.max_documents
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    texts = (
        get_latest_by_key(texts, ["doc_id"], ["text"])
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    with Scratch(docs.sparkSession) as temp_store:
        sample, toxic_rate = temp_store.keep_and_measure(
            texts.withColumns(
                {"pick": F.xxhash64("text"), "sentences": split_sentences()}
            ),
            "avg(toxic)",
        )
        word_stats = temp_store.keep(
            sample.selectExpr(
                "pick", "toxic", "explode(array_distinct(flatten(sentences))) AS word"
            )
            .filter(F.length("word").between(1, PIECE_LENGTH))
            .groupBy("word")
            .agg(
                F.count("*").alias("n"),
                F.expr("collect_list(if(toxic = 1, pick, NULL)) AS toxic_texts"),
            )
            .withColumn("n_toxic", F.size("toxic_texts"))
            .filter("n >= 2")
        )
        cues = (
            _select_cue_words(word_stats, toxic_rate, settings.n_landmarks * 3 // 4)
            if toxic_rate
            else []
        )
        frequent_words = word_stats.filter(~F.col("word").isin(cues)).orderBy(
            F.desc("n"), "word"
        )
        background = [
            row.word
            for row in frequent_words.select("word").take(
                settings.n_landmarks - len(cues)
            )
        ]
        sentences = sample.selectExpr("toxic", "explode(sentences) AS words")
        examples = sentences.filter(
            (F.col("toxic") == 0) | F.exists("words", lambda word: word.isin(cues))
        )
        examples = examples.union(
            examples.filter("toxic = 1").withColumn("words", _perturb_cue_words(cues))
        )
        model = fit_sentences(
            examples, LandmarkIndex(cues + background, settings.kernel), settings
        )
        calibration = _fit_linear(
            *_collect_examples(sample, model.evidence(), _N_EVIDENCE),
            _logistic,
            ridge=1.0,
        )
    return replace(model, calibration=tuple(calibration.tolist()))
