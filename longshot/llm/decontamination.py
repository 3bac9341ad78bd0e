"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards of a few megabytes and builds a word-level suffix array per shard.
Every suffix of every benchmark item is then looked up by binary search, extending one word at a time,
to find the longest verbatim match at each position. The corpus is read once and is not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshot.llm.arrays import expand_group_indices, lists, to_struct_array
from longshot.llm.frames import Scratch, count_text_bytes, with_struct_fields
from longshot.llm.suffix_array import FIRST_SYMBOL, SuffixArray
from longshot.llm.words import PUNCTUATION_UNCASED, TokenizedTexts, apply_text_udf

_MATCH_RESULT_SCHEMA = "n_words bigint, matches array<struct<start: bigint, length: bigint, item_id: string, item_start: bigint>>"
_ABSENT = -1


@dataclass(frozen=True)
class ContaminationSettings:
    """Thresholds and broadcast size for contamination detection.

    A match must span at least `window` words, or the entire item if it is shorter. A text is
    contaminated when matches cover at least `percent` percent of its words.

    A benchmark larger than `block_bytes` is broadcast in blocks, with one pass over the corpus per block.
    """

    window: int = 13
    percent: int = 5
    block_bytes: int = 8 << 20


def _find_maximal_matches(
    index: SuffixArray, item_tokens: TokenizedTexts, symbols: np.ndarray, window: int
) -> Iterator[np.ndarray]:
    """Yield arrays with one (shard suffix, length, item index, item offset) column per maximal match.

    `symbols` holds the items' words encoded with the shard's vocabulary. Each item suffix tracks the range
    of shard suffixes that match it so far. The depth at which a suffix leaves the range is its match length.
    """
    item_indices, item_starts = expand_group_indices(item_tokens.counts)
    suffix_lengths = item_tokens.counts[item_indices] - item_starts
    min_lengths = np.minimum(item_tokens.counts[item_indices], window)
    prev_symbols = np.where(item_starts > 0, np.roll(symbols, 1), _ABSENT)
    active = np.flatnonzero(suffix_lengths >= min_lengths)
    low = np.zeros_like(active)
    high = np.full_like(active, len(index.order))
    for depth in count():
        targets = np.where(
            depth < suffix_lengths[active],
            np.append(symbols, _ABSENT)[active + depth],
            _ABSENT,
        )
        next_low = index.first_at_least(low, high, depth, targets)
        next_high = index.first_at_least(next_low, high, depth, targets + 1)
        for range_starts, range_ends in ((low, next_low), (next_high, high)):
            range_indices, offsets = expand_group_indices(
                (range_ends - range_starts) * (depth >= min_lengths[active])
            )
            shard_suffixes = index.order[range_starts[range_indices] + offsets]
            item_suffixes = active[range_indices]
            candidates = np.stack(
                [
                    shard_suffixes,
                    np.full_like(shard_suffixes, depth),
                    item_indices[item_suffixes],
                    item_starts[item_suffixes],
                ]
            )
            yield candidates[
                :, index.symbols[shard_suffixes - 1] != prev_symbols[item_suffixes]
            ]
        still_matching = next_low < next_high
        if not still_matching.any():
            return
        active = active[still_matching]
        low = next_low[still_matching]
        high = next_high[still_matching]


def _match_benchmark_block(block_df: DataFrame, window: int) -> Column:
    """Return a struct column with each text's word count and its matches against one block of benchmark items."""
    table = block_df.toArrow()
    block_tokens = TokenizedTexts.of(
        table["text"].combine_chunks(), PUNCTUATION_UNCASED
    )
    encoded_block = (
        table["item_id"].combine_chunks(),
        block_tokens,
        *block_tokens.encoded(),
    )
    block_broadcast = block_df.sparkSession.sparkContext.broadcast(encoded_block)

    def search_shard(texts: pa.Array) -> pa.Array:
        item_ids, item_tokens, item_token_ids, item_vocab = block_broadcast.value
        shard_tokens = TokenizedTexts.of(texts, PUNCTUATION_UNCASED)
        shard_token_ids, shard_vocab = shard_tokens.encoded()
        index = SuffixArray(shard_token_ids, shard_tokens.text_bounds)
        symbols = (
            pc.add(pc.index_in(item_vocab, shard_vocab), FIRST_SYMBOL)
            .fill_null(_ABSENT)
            .to_numpy()
        )
        raw_matches = np.hstack(
            list(
                _find_maximal_matches(
                    index, item_tokens, symbols[item_token_ids], window
                )
            )
        )
        shard_suffixes, lengths, item_indices, item_starts = raw_matches[
            :, np.argsort(raw_matches[0])
        ]
        text_indices, starts = index.locate(shard_suffixes)
        offsets = text_indices.searchsorted(np.arange(len(texts) + 1))
        matches = lists(
            offsets,
            start=starts,
            length=lengths,
            item_id=item_ids.take(item_indices),
            item_start=item_starts,
        )
        return to_struct_array(n_words=shard_tokens.counts, matches=matches)

    return apply_text_udf(search_shard, _MATCH_RESULT_SCHEMA, "text")


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. `matches` must be sorted by start offset."""

    def accumulate_coverage(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        return F.struct(
            (acc["n"] + end - F.greatest(acc["end"], match["start"])).alias("n"),
            end.alias("end"),
        )

    return F.aggregate(
        matches, F.expr("struct(0L AS n, 0L AS end)"), accumulate_coverage
    )["n"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Match the `text` column of `docs` against the `benchmark` items (`item_id`, `text`).

    Text is split into words on non-alphanumeric ASCII characters, with A-Z lowercased. Adds `n_words`,
    `matches` (`start`, `length` and `item_start` in words, plus `item_id` as a string), `n_hit`
    (words covered by a match), `item_ids` (sorted) and `contaminated`.

    Null or empty text on either side never matches. Duplicate items count once, and duplicate
    documents get the same result. Items with a null ID can match but are omitted from `item_ids`.
    Texts are never truncated, and existing columns with the added names are overwritten. If the
    benchmark is empty, no document is flagged.
    """
    items_df = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    n_blocks = count_text_bytes(items_df) // settings.block_bytes + 1
    matches_df = docs.withColumn("matches", F.array())
    for block_index in range(n_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_index
        )
        previous_df = (
            Scratch(docs.sparkSession).keep(matches_df) if block_index else matches_df
        )
        block_matches_df = previous_df.withColumn(
            "n_hit", _match_benchmark_block(block_df, settings.window)
        )
        matches_df = with_struct_fields(
            block_matches_df,
            F.expr(
                "struct(n_hit.n_words, sort_array(matches || n_hit.matches) AS matches)"
            ),
        )
    return (
        matches_df.withColumn("n_hit", _count_covered_words(F.col("matches")))
        .withColumn(
            "item_ids",
            F.expr("sort_array(array_distinct(array_compact(matches.item_id)))"),
        )
        .withColumn(
            "contaminated",
            F.expr(f"n_hit > 0 AND 100 * n_hit >= {settings.percent} * n_words"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination`, leaving the rest unchanged."""
    wrapped_df = docs.select(F.struct("*").alias("doc"), "text")
    return (
        find_contamination(wrapped_df, benchmark, settings)
        .filter("NOT contaminated")
        .select("doc.*")
    )
