"""Per-language word trigram models with interpolated modified Kneser-Ney smoothing.

Smoothing follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998): three discounts per order, and continuation counts below the highest order.

The vocabulary includes every word that occurs at least twice in its language's trusted text,
regardless of corpus size. Words and their probabilities are stored in a table keyed by a hash of
language and word, which is joined with the distinct words of each text chunk (`portion`). Bigram and
trigram counts are never pruned; they are sharded by the word preceding the predicted one, so a single
shard holds all counts needed for a prediction. Frequent words are salted across several shards by
their preceding word. To score a text, its trigrams are joined with their shards, which return the
context's adjustment to the unigram log probabilities.

Both joins process large inputs in a few slices, so only one slice's shuffle files are on disk at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from longshot.batches import sum_batches
from longshot.llm.arrays import (
    sizes_to_offsets,
    expand_group_indices,
    lists,
    is_run_start,
    find_sorted_indices,
    chunk_by_size,
    find_run_offsets,
    mix64,
)
from longshot.llm.exchange import (
    BLOCK_SCHEMA,
    Entries,
    choose_shard_count,
    pack_blocks,
    route_to_shards,
    unpack_blocks,
)
from longshot.llm.frames import Scratch, count_text_bytes, join_results
from longshot.llm.words import (
    WHITESPACE_CASED,
    TokenizedTexts,
    byte_lengths,
    text_portions,
)
from longshot.operators.joins import skew_safe_join
from longshot.operators.ordering import add_global_row_number
from longshot.runtime import create_local_df

TOKENS_PER_TASK = 30_000_000
PORTIONS_PER_SLICE = 24
MAX_WORD_SLICES = 4
MAX_TRIGRAM_SLICES = 2
_MAX_BLOCK_BYTES_PER_CHUNK = 2 << 20
_TRIGRAMS, _BIGRAMS, _REQUESTS = range(3)
_SYMBOL_SCHEMA = "language bigint, key bigint, symbol bigint, n_spellings bigint"
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        _document_key().alias("owner"), F.xxhash64("lang").alias("language"), "text"
    )


def _document_key() -> Column:
    return F.xxhash64(F.format_string("%s:%s", "doc_id", F.xxhash64("lang")), "text")


def _hash_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's (language, word) hash and the index of its text."""
    words = TokenizedTexts.of(batch["text"], WHITESPACE_CASED)
    text_indices = words.text_numbers()
    return (
        words.hashes().view(np.int64) ^ batch["language"].to_numpy()[text_indices],
        text_indices,
    )


def _pack_single_block(*columns: np.ndarray) -> pa.Array:
    """Pack all entries into a single block. Empty input produces no block."""
    return pack_blocks(np.zeros(len(columns[0]), np.uint8), *columns)["block"]


def _flatten_struct_fields(column: pa.ListArray) -> list[np.ndarray]:
    """Flatten a list-of-structs column into one array per field."""
    return [field.to_numpy() for field in column.flatten().flatten()]


def _fixed_point_surprisal(probs: np.ndarray) -> np.ndarray:
    """Return negative log probabilities in integer millionths, so that sums are order-independent."""
    return np.rint(-1e6 * np.log(probs)).astype(np.int64)


def _sum_ngram_counts(*columns: np.ndarray) -> list[np.ndarray]:
    """Given symbol columns followed by a count column, return the sorted distinct n-grams and their total counts."""
    *symbols, counts = columns
    ngram_keys = np.zeros(len(counts), np.int64)
    for column in symbols:
        base = int(column.max(initial=0)) + 1
        if ngram_keys.max(initial=0) >= np.iinfo(np.int64).max // base:
            ngram_keys = np.unique(ngram_keys, return_inverse=True)[1]
        ngram_keys = ngram_keys * base + column
    order = np.argsort(ngram_keys)
    starts = find_run_offsets(ngram_keys[order])[:-1]
    return [
        *(column[order[starts]] for column in symbols),
        np.add.reduceat(counts[order].astype(np.int64), starts),
    ]


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Return the discounts for counts of 0, 1, 2 and 3+, given how many n-grams occur 1 to 4 times."""
    n, k = counts_of_counts, np.arange(1, 4)
    if n.all():
        estimate = k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (estimate > 0).all():
            return np.append(0, estimate)
    return np.append(0, _FALLBACK_DISCOUNTS)


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def _estimate_discounts(ngrams: DataFrame) -> np.ndarray:
    return discounts(
        np.array(
            ngrams.agg(
                *(F.count_if(F.col("n") == count) for count in range(1, 5))
            ).first()
        )
    )


class _NgramTrie:
    """Discounted probabilities and per-context backoff weights for one n-gram order in one shard.

    Each entry in `levels` lists the trie nodes at that depth, keyed by parent index and symbol.
    """

    def __init__(
        self,
        symbols: list[np.ndarray],
        counts: np.ndarray,
        discount: np.ndarray,
        n_symbols: int,
    ):
        self.n_symbols = n_symbols
        self.levels = []
        nodes = np.zeros(len(counts), np.int64)
        for column in symbols:
            level, nodes = np.unique(nodes * n_symbols + column, return_inverse=True)
            self.levels.append(level)
        self.order = np.argsort(nodes)
        counts = counts[self.order].astype(np.int64)
        ngram_discounts = discount[np.minimum(counts, 3)]
        offsets = find_run_offsets(level // n_symbols)
        totals = np.add.reduceat(counts, offsets[:-1])
        self.shares = np.append(
            (counts - ngram_discounts) / np.repeat(totals, np.diff(offsets)), 0
        )
        self.passed_down = np.append(
            np.add.reduceat(ngram_discounts, offsets[:-1]) / totals, 1
        )

    def find(self, *symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram indices into `shares` and context indices into `passed_down` (the last index if unseen)."""
        nodes = np.zeros(len(symbols[0]), np.int64)
        for level, column in zip(self.levels, symbols, strict=True):
            parents = nodes
            nodes = find_sorted_indices(level, nodes * self.n_symbols + column)
        return nodes, parents


@dataclass(frozen=True)
class _SymbolLayout:
    """Symbol and sharding metadata needed by every task: a few values per language and per shard.

    Language `i` uses symbol `2i` for text boundaries and `2i + 1` for unknown words. Vocabulary words
    follow in descending frequency, and the last entry of `n_splits` applies to all remaining symbols.
    """

    languages: np.ndarray
    n_symbols: int
    n_splits: np.ndarray
    n_shards: int

    @property
    def dtype(self) -> type:
        return np.int32 if self.n_symbols <= np.iinfo(np.int32).max else np.int64

    def splits(self, middle: np.ndarray) -> np.ndarray:
        return self.n_splits.take(middle, mode="clip")

    def shard(self, middle: np.ndarray, split: np.ndarray) -> np.ndarray:
        return (
            mix64(middle) % self.n_shards + split % self.splits(middle)
        ) % self.n_shards

    def trigrams(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        """For each encoded chunk, yield the document key and trigram of every word and end-of-text token."""
        for chunk in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            doc_keys, boundary_symbols, sizes, _ = _flatten_struct_fields(
                chunk["texts"]
            )
            (symbols,) = unpack_blocks(chunk["block"], [self.dtype])
            sequence = np.repeat(boundary_symbols.astype(self.dtype), sizes + 3)
            text_indices, positions = expand_group_indices(sizes + 3)
            sequence[(positions >= 2) & (positions < sizes[text_indices] + 2)] = symbols
            targets = np.flatnonzero(positions >= 2)
            yield [
                doc_keys[text_indices[targets]],
                sequence[targets - 2],
                sequence[targets - 1],
                sequence[targets],
            ]


def _tokenize_documents(docs: DataFrame) -> DataFrame:
    """Return one row per chunk: distinct `words` sorted by key, non-empty `texts`, and token indices into `words`.

    Materialize the result before use so that the `portion` IDs are stable.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_portions(batches):
            keys, text_indices = _hash_words(batch)
            if not len(keys):
                continue
            encoded = pc.dictionary_encode(keys)
            offsets = find_run_offsets(text_indices)
            order = np.argsort(encoded.dictionary.to_numpy())
            ranks = np.empty(len(order), np.int32)
            ranks[order] = np.arange(len(order))
            word_indices = ranks[encoded.indices.to_numpy()]
            nonempty = batch.drop_columns("text").take(text_indices[offsets[:-1]])
            languages = np.empty(len(order), np.int64)
            languages[word_indices] = batch["language"].to_numpy()[text_indices]
            words = {
                "language": languages,
                "key": encoded.dictionary.take(order),
                "n": np.bincount(word_indices),
            }
            texts = {
                "owner": nonempty["owner"],
                "language": nonempty["language"],
                "size": np.diff(offsets),
            }
            columns = [
                lists(sizes_to_offsets([len(languages)]), **words),
                lists(sizes_to_offsets([len(nonempty)]), **texts),
            ]
            yield pa.record_batch(
                [*columns, _pack_single_block(word_indices)],
                ["words", "texts", "block"],
            )

    words_schema = "words array<struct<language: bigint, key: bigint, n: bigint>>"
    texts_schema = "texts array<struct<owner: bigint, language: bigint, size: bigint>>"
    chunks = _select_keyed_texts(docs).mapInArrow(
        tokenize, f"{words_schema}, {texts_schema}, block binary"
    )
    return chunks.withColumns(
        {"portion": F.monotonically_increasing_id(), "n_keys": F.size("words")}
    )


def _build_vocabulary(
    split: DataFrame, temp_store: Scratch
) -> tuple[DataFrame, _SymbolLayout]:
    """Build the symbol table (`_SYMBOL_SCHEMA`) and its layout. Boundary and unknown symbols have null keys."""
    counts, n_tokens = temp_store.keep_and_measure(
        split.select(F.inline("words"))
        .groupBy("language", "key")
        .agg(F.sum("n").alias("n")),
        "sum(n)",
    )
    in_vocab = F.col("n") > 1
    by_language = counts.groupBy("language").agg(
        F.count_if(~in_vocab).alias("rare"), F.max("n").alias("n")
    )
    languages, singleton_counts, _ = (
        column.to_numpy()
        for column in by_language.filter(in_vocab).toArrow().sort_by("language")
    )
    special_rows = [
        (language, None, 2 * index + is_unknown, 1 + is_unknown * n_singletons)
        for index, (language, n_singletons) in enumerate(
            zip(languages.tolist(), singleton_counts.tolist(), strict=True)
        )
        for is_unknown in range(2)
    ]
    vocab = add_global_row_number(counts.filter(in_vocab), [F.desc("n"), "key"], "rank")
    words = vocab.selectExpr(
        "language",
        "key",
        f"rank - 1 + {len(special_rows)} AS symbol",
        "1L AS n_spellings",
    )
    symbols, n_symbols = temp_store.keep_and_measure(
        words.union(create_local_df(split.sparkSession, special_rows, _SYMBOL_SCHEMA))
    )

    # At most eight words per shard are frequent enough to need salting.
    n_shards = choose_shard_count(n_tokens)
    splits = F.least(
        F.lit(n_shards), 1 + F.floor(8 * n_shards * (F.col("n") / max(n_tokens, 1)))
    )
    frequent_words = (
        vocab.select("rank", splits.alias("splits"))
        .filter("splits > 1")
        .toArrow()
        .sort_by("rank")
    )
    n_splits = np.concatenate(
        [np.full(len(special_rows), n_shards), frequent_words["splits"].to_numpy(), [1]]
    )
    return symbols, _SymbolLayout(
        languages, n_symbols, n_splits.astype(np.uint64), n_shards
    )


def _replace_words_with_keys(split: DataFrame) -> DataFrame:
    return split.withColumn("keys", F.col("words.key")).drop("words")


def _choose_slice_count(n_chunks: int, max_slices: int) -> int:
    return min(max_slices, max(1, n_chunks // PORTIONS_PER_SLICE))


def _look_up(
    split: DataFrame, symbols: DataFrame, n_ranges: int, dtype: type
) -> DataFrame:
    """Look up `symbols` (-1 if unknown) and surprisals (`surprises`) for each chunk (`asker`) and key `range`.

    The keys are sorted hashes, so they are partitioned into equal-width ranges and shuffled as one array per range.
    """

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, chunk_keys in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            ranges = (chunk_keys.values.to_numpy() >> 32) * n_ranges >> 32
            offsets = find_run_offsets(ranges)
            keys = pa.ListArray.from_arrays(offsets.astype(np.int32), chunk_keys.values)
            yield pa.record_batch(
                {
                    "asker": [chunk_id.as_py()] * len(keys),
                    "range": ranges[offsets[:-1]],
                    "keys": keys,
                }
            )

    def look_up_range(requests: pa.Table, vocab: pa.Table) -> pa.Table:
        vocab = vocab.sort_by("key")
        keys = requests["keys"].combine_chunks()
        indices = find_sorted_indices(
            vocab["key"].to_numpy(), keys.flatten().to_numpy()
        )
        offsets = sizes_to_offsets(keys.value_lengths().to_numpy()).astype(np.int32)
        lookups = {
            "symbols": np.append(vocab["symbol"].to_numpy(), -1).astype(dtype),
            "surprises": np.append(
                _fixed_point_surprisal(vocab["chance"].to_numpy()), -1
            ).astype(np.int32),
        }
        results = {
            name: pa.ListArray.from_arrays(offsets, values[indices])
            for name, values in lookups.items()
        }
        return pa.table(
            {"asker": requests["asker"], "range": requests["range"], **results}
        )

    requests = split.select("portion", "keys").mapInArrow(
        partition_keys, "asker bigint, range bigint, keys array<bigint>"
    )
    key_range = F.shiftright(F.shiftright("key", 32) * n_ranges, 32).alias("own_range")
    vocab = symbols.filter("key IS NOT NULL").select(
        key_range, "key", "symbol", "chance"
    )
    result_schema = f"symbols array<{'int' if dtype is np.int32 else 'bigint'}>, surprises array<int>"
    cogrouped = requests.groupBy("range").cogroup(vocab.groupBy("own_range"))
    return cogrouped.applyInArrow(
        look_up_range, f"asker bigint, range bigint, {result_schema}"
    )


def _encode(
    split: DataFrame,
    symbols: DataFrame,
    layout: Broadcast[_SymbolLayout],
    special_probs: np.ndarray,
    store: Scratch,
) -> DataFrame:
    """Encode each chunk's words as a `block` of symbols, dropping texts whose language has no model.

    Each entry in `texts` gets the total unigram surprisal (`surprise`) of its words and end-of-text token,
    computed from `chance` in `symbols` and from `special_probs` for boundary and unknown symbols.
    The result is materialized in `store`.
    """
    texts_schema = "texts array<struct<owner: bigint, edge: bigint, size: bigint, surprise: bigint>>"

    def encode_chunk(chunk: pa.Table, lookups: pa.Table) -> pa.Table:
        doc_keys, languages, sizes = _flatten_struct_fields(
            chunk["texts"].combine_chunks()
        )
        (word_indices,) = unpack_blocks(chunk["block"], [np.int32])
        sorted_lookups = lookups.sort_by("range").select(["symbols", "surprises"])
        word_symbols, word_surprisals = (
            pc.list_flatten(column).to_numpy().astype(np.int64)
            for column in sorted_lookups
        )
        boundary_symbols = 2 * find_sorted_indices(layout.value.languages, languages)
        has_model = boundary_symbols < len(special_probs)
        word_indices = word_indices[np.repeat(has_model, sizes)]
        doc_keys = doc_keys[has_model]
        boundary_symbols = boundary_symbols[has_model]
        sizes = sizes[has_model]
        text_indices = np.repeat(np.arange(len(sizes)), sizes)
        sequence = word_symbols[word_indices]
        surprisals = word_surprisals[word_indices]
        is_repeat = ~is_run_start(text_indices, word_indices)
        unknown = np.flatnonzero((sequence < 0) | (is_repeat & np.roll(is_repeat, 1)))
        sequence[unknown] = boundary_symbols[text_indices[unknown]] + 1
        surprisals[unknown] = _fixed_point_surprisal(special_probs)[sequence[unknown]]
        totals = (
            np.add.reduceat(surprisals, sizes_to_offsets(sizes)[:-1])
            + _fixed_point_surprisal(special_probs)[boundary_symbols]
        )
        texts = lists(
            sizes_to_offsets([len(sizes)]),
            owner=doc_keys,
            edge=boundary_symbols,
            size=sizes,
            surprise=totals,
        )
        block = _pack_single_block(sequence.astype(layout.value.dtype))
        return pa.table({"texts": texts[: len(block)], "block": block})

    n_chunks, max_chunk_id, n_keys = (
        split.agg(F.count("*"), F.max("portion"), F.sum("n_keys")).fillna(0).first()
    )
    n_slices = _choose_slice_count(n_chunks, MAX_WORD_SLICES)
    encoded_slices = []
    n_ranges = choose_shard_count(n_keys // n_slices + layout.value.n_symbols)
    # Chunks with nearby IDs are stored in the same files, so each slice can skip the other slices' files.
    for start, end in pairwise(
        (max_chunk_id + 1) * slice_id // n_slices for slice_id in range(n_slices + 1)
    ):
        slice_df = split.filter(F.col("portion").between(start, end - 1))
        lookups = _look_up(slice_df, symbols, n_ranges, layout.value.dtype)
        cogrouped = (
            slice_df.select("portion", "texts", "block")
            .groupBy("portion")
            .cogroup(lookups.groupBy("asker"))
        )
        encoded_slices.append(
            store.keep(
                cogrouped.applyInArrow(encode_chunk, f"{texts_schema}, block binary")
            )
        )
    return reduce(DataFrame.union, encoded_slices)


def _count_trigrams(encoded: DataFrame, layout: Broadcast[_SymbolLayout]) -> DataFrame:
    """Return one block of (trigram, count) entries per shard, along with the shard's token count."""
    dtypes = [*[layout.value.dtype] * 3, np.int32]

    def emit_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
        for doc_keys, *symbols in layout.value.trigrams(batches):
            first, middle, last, counts = _sum_ngram_counts(
                *symbols, np.ones_like(doc_keys)
            )
            yield layout.value.shard(
                middle, mix64(first)
            ), first, middle, last, counts.astype(np.int32)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = unpack_blocks([], dtypes)
        for batch in batches:
            for chunk in chunk_by_size(
                byte_lengths(batch["block"]), 4 * _MAX_BLOCK_BYTES_PER_CHUNK
            ):
                columns = _sum_ngram_counts(
                    *map(
                        np.append, columns, unpack_blocks(batch["block"][chunk], dtypes)
                    )
                )
        shard = np.full(len(columns[0]), batch["shard"][0].as_py())
        yield pack_blocks(shard, *columns).append_column(
            "n_tokens", pa.array([columns[-1].sum()])
        )

    blocks = route_to_shards(
        encoded, emit_partial_counts, dtypes, layout.value.n_shards
    )
    return blocks.groupBy("shard").applyInArrow(
        merge_counts, f"{BLOCK_SCHEMA}, n_tokens bigint"
    )


def _read_trigrams(block: pa.Array, dtype: type) -> tuple[list[np.ndarray], np.ndarray]:
    *symbols, counts = unpack_blocks(block, [dtype, dtype, dtype, np.int64])
    return symbols, counts


def _iter_shard_trigrams(
    batch: pa.RecordBatch, dtype: type
) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    return (
        _read_trigrams(batch["block"][row : row + 1], dtype)
        for row in range(len(batch))
    )


def _count_continuations(trigrams: DataFrame, dtype: type) -> DataFrame:
    """Count the distinct words (`n`) that precede each bigram (`middle`, `last`)."""

    def count_per_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, middle, last), counts in (
            shard for batch in batches for shard in _iter_shard_trigrams(batch, dtype)
        ):
            columns = _sum_ngram_counts(
                middle.astype(np.int64), last.astype(np.int64), np.ones_like(counts)
            )
            yield pa.record_batch(columns, ["middle", "last", "n"])

    partial_counts = trigrams.mapInArrow(
        count_per_shard, "middle bigint, last bigint, n bigint"
    )
    return partial_counts.groupBy("middle", "last").agg(F.sum("n").alias("n"))


def _with_unigram_probabilities(symbols: DataFrame, discount: np.ndarray) -> DataFrame:
    """Compute unigram probabilities from continuation counts `n`, interpolated with a per-language uniform model."""
    capped_count = F.least("n", F.lit(3)).cast("int")
    mean_discount = sum(
        F.count_if(capped_count == n) * amount
        for n, amount in enumerate(discount.tolist())
    ) / F.count("*")
    totals = symbols.groupBy("language").agg(
        F.sum("n").alias("total"), mean_discount.alias("freed")
    )
    prob = (
        F.col("n") - F.lit(discount.tolist())[capped_count] + F.col("freed")
    ) / F.col("total")
    return symbols.join(F.broadcast(totals), "language").select(
        "key", "symbol", "n_spellings", prob.alias("chance")
    )


@dataclass(frozen=True)
class KneserNey:
    """Fitted per-language models. Text is tokenized on ASCII whitespace, preserving case and punctuation.

    Runs of one word are highly predictable but are not prose, so a word is treated as unknown from
    its third consecutive occurrence.
    """

    layout: Broadcast[_SymbolLayout]
    unigrams: DataFrame
    special_chances: np.ndarray
    unigram_discounts: np.ndarray
    bigram_discounts: np.ndarray
    trigram_discounts: np.ndarray
    counts: DataFrame
    tokens_per_byte: np.ndarray
    tables: Scratch

    @classmethod
    def fit(cls, trusted: DataFrame, store: Scratch) -> KneserNey:
        """Fit on all of `trusted` (`doc_id`, `text`, `lang`), materializing the counts in `store`.

        A null `lang` is treated as its own language. Languages in which no word occurs twice get no model.
        """
        spark = trusted.sparkSession
        byte_count_metric = Observation()
        with Scratch(spark) as temp_store:
            tokenized = temp_store.keep(
                _tokenize_documents(
                    trusted.observe(
                        byte_count_metric, F.expr("sum(octet_length(text)) AS n")
                    )
                )
            )
            symbols, local_layout = _build_vocabulary(tokenized, temp_store)
            layout = spark.sparkContext.broadcast(local_layout)
            dtype = local_layout.dtype
            n_special = 2 * len(local_layout.languages)
            placeholder_unigrams = symbols.withColumn("chance", F.lit(1.0))
            encoded = _encode(
                _replace_words_with_keys(tokenized),
                placeholder_unigrams,
                layout,
                np.ones(n_special),
                temp_store,
            )
            trigrams = store.keep(_count_trigrams(encoded, layout))
            bigrams = temp_store.keep(_count_continuations(trigrams, dtype))
            continuation_counts = bigrams.groupBy(F.col("last").alias("symbol")).agg(
                F.count("*").alias("n")
            )
            symbols = temp_store.keep(
                symbols.join(continuation_counts, "symbol", "left").fillna(0, "n")
            )
            lower_order_discounts = _estimate_discounts(symbols), _estimate_discounts(
                bigrams
            )
            unigrams = store.keep(
                _with_unigram_probabilities(symbols, lower_order_discounts[0])
            )

            def replicate_bigrams(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[Entries]:
                for batch in batches:
                    last, middle, n, probs = (column.to_numpy() for column in batch)
                    rows, salts = expand_group_indices(
                        layout.value.splits(middle).astype(np.int64)
                    )
                    shards = layout.value.shard(middle[rows], salts.astype(np.uint64))
                    yield shards, *(
                        column.astype(dtype)[rows] for column in (middle, last, n)
                    ), probs[rows]

            bigrams = bigrams.join(
                unigrams.selectExpr("symbol AS last", "chance"), "last"
            )
            bigram_blocks = store.keep(
                route_to_shards(
                    bigrams,
                    replicate_bigrams,
                    [*[dtype] * 3, np.float64],
                    local_layout.n_shards,
                )
            )
        counts_of_counts = sum_batches(
            trigrams,
            lambda batch: sum(
                _counts_of_counts(n) for _, n in _iter_shard_trigrams(batch, dtype)
            ),
            (4,),
        )
        shards, n_tokens = (
            column.to_numpy()
            for column in trigrams.select("shard", "n_tokens").toArrow()
        )
        counts = trigrams.selectExpr("shard", "block", f"{_TRIGRAMS} AS kind")
        counts = counts.union(bigram_blocks.withColumn("kind", F.lit(_BIGRAMS)))
        tokens_per_byte = np.bincount(shards, n_tokens, local_layout.n_shards) / (
            byte_count_metric.get["n"] if len(shards) else 1
        )
        special_probs = unigrams.filter(F.col("symbol") < n_special).selectExpr(
            "symbol", "chance / n_spellings AS chance"
        )
        special_probs = special_probs.toArrow().sort_by("symbol")["chance"].to_numpy()
        return cls(
            layout,
            unigrams,
            special_probs,
            *lower_order_discounts,
            discounts(counts_of_counts),
            counts,
            tokens_per_byte,
            store,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `n_tokens` (words plus end-of-text) and `log_perplexity` to `docs` (`doc_id`, `text`, `lang`).

        Both are null if the text has no words or its language has no model. The unknown-word probability
        is divided among as many word types as occurred exactly once in the trusted text.
        """
        layout = self.layout
        dtype = self.layout.value.dtype
        request_dtypes = [np.int64, dtype, dtype, dtype]
        bigram_discounts = self.bigram_discounts
        trigram_discounts = self.trigram_discounts
        # Replicate hot shards, such as those holding a very common word pair, across several tasks.
        n_replicas = (
            self.tokens_per_byte * count_text_bytes(docs) // TOKENS_PER_TASK
        ).astype(np.int64) + 1
        task_offsets = docs.sparkSession.sparkContext.broadcast(
            sizes_to_offsets(n_replicas)
        )

        def replicate_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shards = batch["shard"].to_numpy()
                rows, replica = expand_group_indices(
                    np.diff(task_offsets.value)[shards]
                )
                tasks = task_offsets.value[shards[rows]] + replica
                for chunk in chunk_by_size(
                    byte_lengths(batch["block"])[rows], _MAX_BLOCK_BYTES_PER_CHUNK
                ):
                    yield batch.take(rows[chunk]).set_column(
                        0, "shard", pa.array(tasks[chunk])
                    )

        def emit_requests(
            shard_mask: np.ndarray, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[Entries]:
            for doc_keys, first, middle, last in layout.value.trigrams(batches):
                shards = layout.value.shard(middle, mix64(first)).astype(np.int64)
                selected = np.flatnonzero(shard_mask[shards])
                shards, doc_keys, first, middle, last = (
                    column[selected]
                    for column in (shards, doc_keys, first, middle, last)
                )
                tasks = task_offsets.value[shards] + doc_keys % (
                    task_offsets.value[shards + 1] - task_offsets.value[shards]
                )
                yield tasks, doc_keys, first, middle, last

        def score_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for trigram_blocks, bigram_blocks, requests in _iter_shard_inputs(batches):
                trigrams = _NgramTrie(
                    *_read_trigrams(trigram_blocks, dtype),
                    trigram_discounts,
                    layout.value.n_symbols,
                )
                *symbols, counts, probs = unpack_blocks(
                    bigram_blocks, [dtype, dtype, dtype, np.float64]
                )
                bigrams = _NgramTrie(
                    symbols, counts, bigram_discounts, layout.value.n_symbols
                )
                # For an unseen bigram both `shares` are 0, so the ratio does not depend on the unigram probability.
                probs = np.append(probs[bigrams.order], 1)
                for blocks in requests:
                    doc_keys, first, middle, last = unpack_blocks(
                        blocks, request_dtypes
                    )
                    ngram_indices, context_indices = bigrams.find(middle, last)
                    unigram_probs = probs[ngram_indices]
                    ratio = (
                        bigrams.shares[ngram_indices] / unigram_probs
                        + bigrams.passed_down[context_indices]
                    )
                    ngram_indices, context_indices = trigrams.find(first, middle, last)
                    ratio = (
                        trigrams.shares[ngram_indices] / unigram_probs
                        + trigrams.passed_down[context_indices] * ratio
                    )
                    starts = find_run_offsets(doc_keys)[:-1]
                    totals = np.add.reduceat(_fixed_point_surprisal(ratio), starts)
                    yield pa.record_batch(
                        {"row_key": doc_keys[starts], "surprise": totals}
                    )

        with Scratch(docs.sparkSession) as temp_store:
            tokenized = temp_store.keep(
                _replace_words_with_keys(_tokenize_documents(docs))
            )
            encoded = _encode(
                tokenized, self.unigrams, layout, self.special_chances, self.tables
            )
        unigram_scores = encoded.select(F.inline("texts")).selectExpr(
            "owner AS row_key", "surprise", "1 AS ends", "size + 1 AS n"
        )
        n_slices = _choose_slice_count(encoded.count(), MAX_TRIGRAM_SLICES)
        adjustments = []
        for slice_id in range(n_slices):
            shard_mask = np.arange(layout.value.n_shards) % n_slices == slice_id
            requests = route_to_shards(
                encoded,
                partial(emit_requests, shard_mask),
                request_dtypes,
                n_replicas.sum(),
            )
            responses = (
                self.counts.filter(F.col("shard") % n_slices == slice_id)
                .mapInArrow(replicate_counts, self.counts.schema)
                .union(requests.withColumn("kind", F.lit(_REQUESTS)))
                .repartition("shard")
                .sortWithinPartitions("shard", "kind")
                .mapInArrow(score_requests, "row_key bigint, surprise bigint")
            )
            adjustments.append(
                self.tables.keep(
                    responses.groupBy("row_key").agg(
                        F.sum("surprise").alias("surprise")
                    )
                )
            )
        scores = (
            reduce(DataFrame.union, adjustments)
            .unionByName(unigram_scores, allowMissingColumns=True)
            .groupBy("row_key")
            .agg(
                F.expr("sum(n) DIV sum(ends) AS n_tokens"),
                F.expr("sum(surprise) / sum(n) / 1e6 AS log_perplexity"),
            )
        )
        return join_results(docs, scores, _document_key())


def _iter_shard_inputs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list, list, Iterator[pa.Array]]]:
    """Yield each shard's trigram blocks, bigram blocks and request iterator from rows sorted by shard and kind."""

    def iter_chunks() -> Iterator[tuple[tuple[int, int], pa.Array]]:
        for batch in batches:
            shards = batch["shard"].to_numpy()
            kinds = batch["kind"].to_numpy()
            chunk_ids = (
                np.cumsum(byte_lengths(batch["block"])) // _MAX_BLOCK_BYTES_PER_CHUNK
            )
            for start, end in pairwise(find_run_offsets(shards, kinds, chunk_ids)):
                yield (shards[start], kinds[start]), batch["block"][start:end]

    for _, shard_chunks in groupby(iter_chunks(), lambda chunk: chunk[0][0]):
        count_blocks = [], []
        for kind, kind_chunks in groupby(shard_chunks, lambda chunk: chunk[0][1]):
            arrays = (blocks for _, blocks in kind_chunks)
            if kind == _REQUESTS:
                yield *count_blocks, arrays
            else:
                count_blocks[kind].extend(chain.from_iterable(arrays))
