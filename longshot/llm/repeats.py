"""Find and remove long duplicate substrings using enhanced suffix arrays.

A corpus is too large for one suffix array, so its suffixes are partitioned by content:

1. Every window of `min_bytes` selects an anchor by minimum hash (a minimizer), and the bytes at the anchor
   form its key. Identical windows have identical keys. Consecutive windows with the same key form a segment.
2. A segment whose key occurs nowhere else cannot contain a repeat and is dropped before the shuffle.
   Identical segments are deduplicated and shuffled once, with their count.
3. A hot key, shared by too many distinct segments, is split by re-segmenting those segments with a
   longer key. The longest key is the whole window.

Each task then sorts the suffixes of its segments, adds their longest common prefix (LCP) lengths and
preceding bytes, and traverses the LCP interval tree with a stack (Abouelhoda, Kurtz and Ohlebusch,
"Replacing Suffix Trees with Enhanced Suffix Arrays", 2004). A left-diverse interval, whose suffixes are
not all preceded by the same byte, is a maximal repeat, and its members are all the occurrences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from longshot.llm.arrays import (
    GOLDEN_GAMMA,
    expand_group_indices,
    lists,
    is_run_start,
    chunk_by_size,
    find_run_offsets,
    mix64,
    to_struct_array,
    rebatch_by_key,
)
from longshot.llm.exchange import find_duplicate_keys
from longshot.llm.frames import (
    Scratch,
    row_key,
    count_text_bytes,
    with_struct_fields,
    join_results,
)
from longshot.llm.suffix_array import FIRST_SYMBOL, SEPARATOR, SuffixArray
from longshot.llm.words import (
    WHITESPACE_CASED,
    byte_lengths,
    concat_text_bytes,
    text_portions,
)
from longshot.operators.joins import skew_safe_join
from longshot.operators.reshaping import union_by_name

# A repeat counts as a passage if it reaches either threshold.
MIN_PASSAGE_BYTES = 250
MIN_PASSAGE_WORDS = 51

MAX_WINDOWS_PER_SEGMENT = 1024
_WINDOWS_PER_CHUNK = 1 << 15
_BYTES_PER_SUFFIX_ARRAY = 1 << 17
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class RepeatSettings:
    """`min_bytes` is the minimum repeat length. A key is split if its distinct segments exceed `max_key_bytes`."""

    min_bytes: int = 400
    max_key_bytes: int = 1 << 20

    def __post_init__(self) -> None:
        if self.min_bytes < 8:
            raise ValueError("A repeat must have at least 8 bytes")

    def key_lengths(self) -> list[int]:
        return sorted({max(8, self.min_bytes * sixths // 6) for sixths in (2, 5, 6)})


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def find_segments(
    texts: pa.Array, window: int, key_length: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's text index, start, end, anchor count and key. Each window is in exactly one segment."""
    data, bounds = concat_text_bytes(texts)
    n_windows = len(data) - window + 1
    n_candidates = window - key_length + 1
    if n_windows <= 0:
        return tuple(np.empty((5, 0), np.int64))
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    anchor_changes, anchors = [], []
    for chunk_start in range(0, n_windows, _WINDOWS_PER_CHUNK):
        chunk_end = min(chunk_start + _WINDOWS_PER_CHUNK, n_windows) + n_candidates - 1
        hash_and_pos = (
            uint64_view[chunk_start:chunk_end] * GOLDEN_GAMMA
        ) >> 32 << 32 | np.arange(chunk_start, chunk_end, dtype=np.uint64)
        minimizers = _sliding_minimum(hash_and_pos, n_candidates)
        run_starts = np.flatnonzero(is_run_start(minimizers))
        anchor_changes.append(chunk_start + run_starts)
        anchors.append(minimizers[run_starts].astype(np.uint32))
    anchor_changes = np.concatenate(anchor_changes)
    anchors = np.concatenate(anchors)

    starts = np.union1d(anchor_changes, bounds[bounds < n_windows])
    text_ids = bounds.searchsorted(starts, "right") - 1
    in_bounds = starts + window <= bounds[text_ids + 1]
    starts = starts[in_bounds]
    text_ids = text_ids[in_bounds]
    anchors = anchors[anchor_changes.searchsorted(starts, "right") - 1]
    keys = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, key_length - 8, 8), key_length - 8):
        keys = mix64(keys + uint64_view[anchors + offset])

    # In periodic text, the anchor changes constantly while the key stays the same.
    offset_in_run = starts - np.maximum.accumulate(
        starts * is_run_start(text_ids, keys)
    )
    is_segment_start = is_run_start(
        text_ids, keys, offset_in_run // MAX_WINDOWS_PER_SEGMENT
    )
    n_anchors = np.add.reduceat(
        is_segment_start | is_run_start(anchors),
        np.flatnonzero(is_segment_start),
        dtype=np.int64,
    )
    starts = starts[is_segment_start]
    text_ids = text_ids[is_segment_start]
    keys = keys[is_segment_start]
    ends = np.minimum(
        np.append(starts[1:], len(data))[: len(starts)] + window - 1,
        bounds[text_ids + 1],
    )
    return (
        text_ids,
        starts - bounds[text_ids],
        ends - bounds[text_ids],
        n_anchors,
        keys.view(np.int64) & ~1,
    )


def _extract_candidate_segments(
    texts: DataFrame, n_bytes: int, window: int, key_length: int
) -> DataFrame:
    """Extract the segments whose key occurs at least twice from `texts` (`row_key`, `start`, binary `text`)."""

    def extract_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        text_ids, _, _, n_anchors, keys = find_segments(
            batch["text"], window, key_length
        )
        copy_counts = np.minimum(n_anchors, 2)
        return np.repeat(batch["owner"].to_numpy()[text_ids], copy_counts), np.repeat(
            keys, copy_counts
        )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_portions(batches):
            segment_arrays = find_segments(batch["text"], window, key_length)
            has_duplicate_key = np.isin(
                segment_arrays[-1], batch["keys"].flatten().to_numpy()
            )
            text_ids, starts, ends, _, keys = (
                column[has_duplicate_key] for column in segment_arrays
            )
            full_texts = batch["text"].to_pylist()
            segment_texts = [
                full_texts[text_id][start:end]
                for text_id, start, end in zip(text_ids, starts, ends, strict=True)
            ]
            columns = [
                batch["row_key"].take(text_ids),
                batch["start"].to_numpy()[text_ids] + starts,
                keys,
            ]
            yield pa.record_batch(
                [*columns, pa.array(segment_texts, "binary")],
                ["row_key", "start", "key", "text"],
            )

    keyed_texts = texts.withColumn("owner", F.xxhash64("row_key", "start"))
    n_segments = 2 * n_bytes // (window - key_length + 2)
    duplicate_keys = find_duplicate_keys(
        keyed_texts.select("owner", "text"),
        extract_keys,
        n_segments,
        between_owners=False,
    )
    candidates = skew_safe_join(
        keyed_texts,
        duplicate_keys.groupBy("owner").agg(F.collect_set("key").alias("keys")),
        ["owner"],
        "inner",
    )
    segments = candidates.mapInArrow(
        extract_segments, "row_key binary, start bigint, key bigint, text binary"
    )
    return segments.withColumn("segment", F.unhex(F.md5("text")))


def _partition_segments(
    docs: DataFrame, settings: RepeatSettings, temp_store: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct candidate segments, partitioned and sorted by key, and the locations where each occurs."""
    texts = docs.filter(F.octet_length("text") >= settings.min_bytes).select(
        row_key().alias("row_key"),
        F.lit(0).cast("long").alias("start"),
        F.col("text").cast("binary"),
    )
    n_bytes = count_text_bytes(texts)
    segment_dfs = []
    location_dfs = []
    for key_length in settings.key_lengths():
        segments = temp_store.keep(
            _extract_candidate_segments(texts, n_bytes, settings.min_bytes, key_length)
        )
        sizes = segments.groupBy("key", "segment").agg(
            F.max(F.length("text")).alias("size"), F.count("*").alias("n")
        )
        hot_keys, n_bytes = temp_store.keep_and_measure(
            sizes.groupBy("key")
            .agg(F.sum("size").alias("size"), F.expr("sum(size * n) AS n_bytes"))
            .filter(F.col("size") > settings.max_key_bytes),
            "sum(n_bytes)",
        )
        is_last = not n_bytes or key_length == settings.min_bytes
        finalized = segments if is_last else segments.join(hot_keys, "key", "anti")
        segment_dfs.append(
            finalized.groupBy("key", "segment", "text").agg(
                F.count("*").alias("n_copies")
            )
        )
        location_dfs.append(finalized.select("segment", "row_key", "start"))
        if is_last:
            break
        texts = segments.join(hot_keys, "key", "semi").select(
            "row_key", "start", "text"
        )
    partitioned = (
        temp_store.keep(union_by_name(segment_dfs))
        .repartition("key")
        .sortWithinPartitions("key")
    )
    return partitioned, union_by_name(location_dfs)


def left_diverse_intervals(
    lcp: list[int], prev_symbols: list[int], min_length: int
) -> list[tuple[int, int, int]]:
    """Return (length, start, end) for each suffix interval that is a maximal repeat, innermost first.

    `lcp[i]` is the common prefix length of suffix `i` and the next suffix (0 for the last), and
    `prev_symbols[i]` is the symbol preceding it. A preceding `SEPARATOR` is treated as distinct from
    every symbol, and also marks an interval as left-diverse.
    """
    intervals, stack = [], [[0, 0, SEPARATOR]]
    for i, (length, symbol) in enumerate(zip(lcp, prev_symbols, strict=True)):
        start = i
        while length < stack[-1][0]:
            depth, start, interval_symbol = stack.pop()
            symbol = symbol if symbol == interval_symbol else SEPARATOR
            if symbol == SEPARATOR and depth >= min_length:
                intervals.append((depth, start, i + 1))
        if length > stack[-1][0]:
            stack.append([length, start, symbol])
        elif symbol != stack[-1][2]:
            stack[-1][2] = SEPARATOR
    return intervals


@dataclass(frozen=True)
class _MaximalRepeats:
    """Maximal repeats in a batch of segments. Each interval is a range of `numbers` (segment indices) and `offsets`."""

    segments: pa.RecordBatch
    numbers: np.ndarray
    offsets: np.ndarray
    intervals: list[tuple[int, int, int]]

    @classmethod
    def of(cls, segments: pa.RecordBatch, window: int) -> _MaximalRepeats:
        data, bounds = concat_text_bytes(segments["text"])
        index = SuffixArray(np.frombuffer(data, np.uint8), bounds)
        segment_ids, offsets = index.locate(index.order)
        lengths = np.diff(bounds)[segment_ids] - offsets
        # Drop suffixes shorter than a window, and include the suffixes of duplicated segments twice.
        copy_counts = (lengths >= window) * np.minimum(
            segments["n_copies"].to_numpy(), 2
        )[segment_ids]
        suffixes, segment_ids, offsets, lengths = np.repeat(
            [index.order, segment_ids, offsets, lengths], copy_counts, axis=1
        )
        lcp = np.append(lengths[:-1], 0)
        run_ends = np.flatnonzero(suffixes[:-1] != suffixes[1:])
        lcp[run_ends] = np.minimum(
            lengths[run_ends],
            index.common_prefixes(suffixes[run_ends], suffixes[run_ends + 1]),
        )
        lcp[lcp < window] = 0
        prev_symbols = index.symbols[suffixes - 1]

        # Most subtrees lie inside a longer repeat and have a single preceding byte, so the scan can skip them.
        subtrees = np.cumsum(np.append(0, lcp[:-1] == 0))
        is_left_diverse = (lcp > 0) & (
            (prev_symbols != np.roll(prev_symbols, -1)) | (prev_symbols == SEPARATOR)
        )
        scan_mask = np.isin(subtrees, subtrees[is_left_diverse], kind="table")
        intervals = left_diverse_intervals(
            lcp[scan_mask].tolist(), prev_symbols[scan_mask].tolist(), window
        )
        return cls(segments, segment_ids[scan_mask], offsets[scan_mask], intervals)

    def _longest(self) -> np.ndarray:
        """Return the length of the longest repeat starting at each suffix, or 0 if there is none."""
        max_lengths = np.zeros(len(self.numbers), np.int64)
        for length, start, end in reversed(self.intervals):
            max_lengths[start:end] = length
        return max_lengths

    def covered(self) -> pa.RecordBatch:
        """Return the merged spans of each segment that are covered by a repeat."""
        segment_ids, starts, ends = merge_spans(
            self.numbers, self.offsets, self.offsets + self._longest()
        )
        return pa.record_batch(
            {
                "segment": self.segments["segment"].take(segment_ids),
                "first": starts,
                "end": ends,
            }
        )

    def pieces(self) -> pa.RecordBatch:
        """Return the span of the longest repeat at each segment offset where a repeat starts."""
        max_lengths = self._longest()
        columns = [
            self.segments["segment"].take(self.numbers),
            self.offsets,
            self.offsets + max_lengths,
        ]
        return pa.record_batch(columns, ["segment", "first", "end"]).filter(
            max_lengths > 0
        )


def _scan_for_repeats(
    window: int,
    report: Callable[[_MaximalRepeats], pa.RecordBatch],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "key"):
        bounds = find_run_offsets(batch["key"].to_numpy())
        for key_range in chunk_by_size(
            np.add.reduceat(byte_lengths(batch["text"]), bounds[:-1]),
            _BYTES_PER_SUFFIX_ARRAY,
        ):
            yield report(
                _MaximalRepeats.of(
                    batch[bounds[key_range.start] : bounds[key_range.stop]], window
                )
            )


def _find_short_repeats(
    docs: DataFrame, n_words: int, byte_limit: int, temp_store: Scratch
) -> DataFrame:
    """Return (`row_key`, `start`, `end`) for each duplicate n-gram of `n_words` words shorter than `byte_limit`."""

    def hash_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_portions(batches):
            data, bounds = concat_text_bytes(batch["text"])
            is_word_byte = np.frombuffer(
                data.translate(WHITESPACE_CASED), np.uint8
            ) != ord(" ")
            starts, ends = (
                np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T
            )
            ends = ends[n_words - 1 :]
            short_ngram_ids = np.flatnonzero(ends - starts[: len(ends)] < byte_limit)
            for chunk_start in range(0, len(short_ngram_ids), _WINDOWS_PER_CHUNK):
                ngram_ids = short_ngram_ids[
                    chunk_start : chunk_start + _WINDOWS_PER_CHUNK
                ]
                text_ids = bounds.searchsorted(starts[ngram_ids], "right") - 1
                in_bounds = ends[ngram_ids] <= bounds[text_ids + 1]
                ngram_ids = ngram_ids[in_bounds]
                text_ids = text_ids[in_bounds]
                spans = zip(
                    starts[ngram_ids].tolist(), ends[ngram_ids].tolist(), strict=True
                )
                hashes = pa.array(
                    [xxhash.xxh3_128_digest(data[start:end]) for start, end in spans],
                    "binary",
                )
                columns = [
                    batch["row_key"].take(text_ids),
                    starts[ngram_ids] - bounds[text_ids],
                    ends[ngram_ids] - bounds[text_ids],
                ]
                yield pa.record_batch(
                    [*columns, hashes], ["row_key", "start", "end", "passage"]
                )

    # Append a space so the last word of one text does not merge with the first word of the next.
    texts = docs.select(
        row_key().alias("row_key"), F.concat("text", F.lit(" ")).alias("text")
    )
    ngrams = temp_store.keep(
        texts.mapInArrow(
            hash_ngrams, "row_key binary, start bigint, end bigint, passage binary"
        )
    )
    duplicates = ngrams.groupBy("passage").count().filter("count > 1")
    return skew_safe_join(ngrams, duplicates, ["passage"], "inner").select(
        "row_key", "start", "end"
    )


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each group. The result is sorted."""
    starts, ends = (
        np.sort(group_ids.astype(np.int64) << 32 | offsets)
        for offsets in (starts, ends)
    )
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts, ends = np.append(starts[:1], starts[gaps + 1]), np.append(
        ends[gaps], ends[-1:]
    )
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def _remove_spans(texts: pa.Array, covered: pa.Array) -> pa.Array:
    text_ids = np.repeat(
        np.arange(len(texts)), pc.list_value_length(covered).fill_null(0).to_numpy()
    )
    text_ids, starts, ends = merge_spans(
        text_ids, *(field.to_numpy() for field in covered.flatten().flatten())
    )
    bounds = text_ids.searchsorted(np.arange(len(texts) + 1))
    kept_bytes, kept_texts = [], []
    for text, (lo, hi) in zip(texts, pairwise(bounds), strict=True):
        data = text.as_py() or b""
        kept_ranges = zip([0, *ends[lo:hi]], [*starts[lo:hi], None], strict=True)
        fragments = [data[start:stop] for start, stop in kept_ranges]
        kept_bytes.append(b"".join(fragments))
        kept_texts.append(
            "".join(fragment.decode(errors="ignore") for fragment in fragments)
        )
    spans = lists(bounds, start=starts, end=ends)
    return to_struct_array(
        spans=spans,
        kept_bytes=pa.array(kept_bytes, "binary"),
        kept_text=pa.array(kept_texts, "string"),
    )


def _build_removal_result(udf_result: Column) -> Column:
    """Build the result struct for `remove_repeats`. Unchanged texts are not sent to Python, so use the input text."""
    is_unchanged = F.size(udf_result["spans"]) == 0
    original_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return F.struct(
        udf_result["spans"].alias("removed_spans"),
        F.when(is_unchanged, original_bytes)
        .otherwise(udf_result["kept_bytes"])
        .alias("kept_bytes"),
        F.when(is_unchanged, F.col("text"))
        .otherwise(udf_result["kept_text"])
        .alias("kept_text"),
    )


def _find_spans_to_remove(
    docs: DataFrame, settings: RepeatSettings, min_words: int | None
) -> DataFrame:
    """Return `removed_spans` for each `row_key` that contains a repeat. Spans are unsorted and may overlap."""
    if min_words is not None and min_words < 1:
        raise ValueError("A repeat must have at least one word")
    with Scratch(docs.sparkSession) as temp_store:
        segments, locations = _partition_segments(docs, settings, temp_store)
        scan = partial(_scan_for_repeats, settings.min_bytes, _MaximalRepeats.covered)
        spans = locations.join(
            segments.mapInArrow(scan, "segment binary, first bigint, end bigint"),
            "segment",
        )
        spans = spans.selectExpr(
            "row_key", "start + first AS start", "start + end AS end"
        )
        if min_words is not None:
            spans = spans.union(
                _find_short_repeats(docs, min_words, settings.min_bytes, temp_store)
            )
        spans_agg = F.expr("collect_set(struct(start, end)) AS removed_spans")
        return Scratch(docs.sparkSession).keep(spans.groupBy("row_key").agg(spans_agg))


def remove_repeats(
    docs: DataFrame,
    settings: RepeatSettings = RepeatSettings(),
    min_words: int | None = None,
) -> DataFrame:
    """Remove every occurrence of every repeat from the UTF-8 bytes of `docs` (`doc_id`, `text`).

    Adds `removed_spans` (the merged removed ranges, as byte offsets), `kept_bytes`, and `kept_text`,
    which omits characters split by a span boundary. Repeats may overlap or occur within one document,
    never cross document boundaries, and are detected on the original input. Duplicate rows count as
    repeats of each other. A null text has no bytes and stays null. Texts are never truncated, existing
    columns with the added names are overwritten, and empty input gives empty output.

    If `min_words` is set, repeats of that many whole words are also removed, regardless of their byte
    length. Words are split on ASCII whitespace.
    """
    spans = _find_spans_to_remove(docs, settings, min_words)
    remove_spans_udf = F.arrow_udf(
        _remove_spans, f"spans {_SPANS_TYPE}, kept_bytes binary, kept_text string"
    ).asNondeterministic()
    affected_text = F.when(
        F.col("removed_spans").isNotNull(), F.col("text").cast("binary")
    )
    result = join_results(docs, spans).withColumn(
        "removed_spans", remove_spans_udf(affected_text, "removed_spans")
    )
    return with_struct_fields(result, _build_removal_result(F.col("removed_spans")))


def count_repeated_bytes(
    docs: DataFrame,
    settings: RepeatSettings = RepeatSettings(),
    min_words: int | None = None,
) -> DataFrame:
    """Count the bytes that `remove_repeats` would remove, without rewriting any text.

    Returns one `n_repeated` row per `row_key` that contains a repeat, so null and empty texts have no row.
    """
    n_repeated_sql = """aggregate(
        sort_array(removed_spans),
        struct(0L AS reached, 0L AS n),
        (seen, span) -> struct(
            greatest(seen.reached, span.end) AS reached,
            seen.n + greatest(span.end - greatest(seen.reached, span.start), 0) AS n
        )
    ).n AS n_repeated"""
    return _find_spans_to_remove(docs, settings, min_words).selectExpr(
        "row_key", n_repeated_sql
    )


def _extract_prefix_keys(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each span in `pieces`, yield its first window's hash, its preceding byte and the end of its merged span."""
    for batch in text_portions(batches):
        data, bounds = concat_text_bytes(batch["text"])
        text_ids = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["pieces"]).to_numpy()
        )
        starts, ends = (
            field.to_numpy() for field in batch["pieces"].flatten().flatten()
        )
        merged_text_ids, merged_starts, ends = merge_spans(text_ids, starts, ends)
        ends = ends[
            (merged_text_ids << 32 | merged_starts).searchsorted(
                text_ids << 32 | starts, "right"
            )
            - 1
        ]
        positions = bounds[text_ids] + starts
        prefix_hashes = pa.array(
            [xxhash.xxh3_128_digest(data[pos : pos + window]) for pos in positions],
            "binary",
        )
        prev_symbols = (
            np.frombuffer(data, np.uint8)[positions - 1].astype(np.int64) + FIRST_SYMBOL
        )
        columns = [
            batch["row_key"].take(text_ids),
            starts,
            ends,
            prefix_hashes,
            np.where(starts > 0, prev_symbols, SEPARATOR),
        ]
        yield pa.record_batch(columns, ["row_key", "start", "end", "head", "before"])


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    return int(
        np.append(
            np.frombuffer(left, np.uint8, size) != np.frombuffer(right, np.uint8, size),
            True,
        ).argmax()
    )


def _find_maximal_repeats(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each maximal repeat with the suffixes it prefixes, given distinct suffixes sorted by `head` and `text`."""

    def iter_repeat_suffixes() -> Iterator[tuple[str, int, bytes]]:
        rows = (row for batch in text_portions(batches) for row in batch.to_pylist())
        for _, group in groupby(rows, itemgetter("head")):
            suffixes, lcp, prev_symbols, prev_text = [], [], [], b""
            for row in group:
                # Include a duplicated suffix twice.
                for _ in range(min(row["n_copies"], 2)):
                    suffixes.append(row["suffix"])
                    lcp.append(_common_prefix_length(prev_text, row["text"]))
                    prev_symbols.append(row["before"])
                    prev_text = row["text"]
            for length, start, end in left_diverse_intervals(
                [*lcp[1:], 0], prev_symbols, window
            ):
                repeat_id = xxhash.xxh3_128_hexdigest(
                    suffixes[start] + length.to_bytes(8)
                )
                yield from (
                    (repeat_id, length, suffix)
                    for suffix, _ in groupby(suffixes[start:end])
                )

    for rows in batched(iter_repeat_suffixes(), _WINDOWS_PER_CHUNK):
        yield pa.record_batch(
            list(map(pa.array, zip(*rows, strict=True))),
            ["repeat_id", "length", "suffix"],
        )


def find_repeat_groups(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Return each maximal repeat (`repeat_id`, `length`, `n_occurrences`), with a row per `doc_id` and byte `start`.

    Each task sees only fragments of a long repeat, but every occurrence starts where a fragment does,
    with a left-diverse window. The suffixes at those positions, truncated where the repeated text
    ends, are sorted and scanned in a second pass to recover the full lengths. Periodic text has a
    maximal repeat for every number of periods, so its row count grows quadratically with its length.
    """
    window = settings.min_bytes
    prev_symbol_agg = F.expr(
        f"if(min(before) = max(before), min(before), {SEPARATOR}) AS before"
    )
    with Scratch(docs.sparkSession) as temp_store:
        segments, locations = _partition_segments(docs, settings, temp_store)
        fragments = segments.mapInArrow(
            partial(_scan_for_repeats, window, _MaximalRepeats.pieces),
            "segment binary, first bigint, end bigint",
        )
        fragments_agg = F.expr(
            "collect_set(struct(start + first AS start, start + end AS end)) AS pieces"
        )
        texts = docs.select(
            row_key().alias("row_key"), "doc_id", F.col("text").cast("binary")
        )
        texts = temp_store.keep(
            texts.join(
                locations.join(fragments, "segment")
                .groupBy("row_key")
                .agg(fragments_agg),
                "row_key",
            )
        )

        prefix_schema = (
            "row_key binary, start bigint, end bigint, head binary, before bigint"
        )
        prefixes = temp_store.keep(
            texts.mapInArrow(partial(_extract_prefix_keys, window), prefix_schema)
        )
        left_diverse_prefixes = (
            prefixes.groupBy("head")
            .agg(prev_symbol_agg)
            .filter(F.col("before") == SEPARATOR)
            .select("head")
        )
        starts = F.expr("collect_set(struct(start, end, head, before)) AS starts")
        starts = (
            skew_safe_join(prefixes, left_diverse_prefixes, ["head"], "inner")
            .groupBy("row_key")
            .agg(starts)
        )
        suffixes = temp_store.keep(
            skew_safe_join(texts, starts, ["row_key"], "inner")
            .select("doc_id", "text", F.inline("starts"))
            .withColumn("text", F.expr("substring(text, start + 1, end - start)"))
            .withColumn("suffix", F.unhex(F.md5("text")))
        )

        distinct_suffixes = suffixes.groupBy("head", "suffix", "text").agg(
            prev_symbol_agg, F.count("*").alias("n_copies")
        )
        sorted_suffixes = distinct_suffixes.repartition("head").sortWithinPartitions(
            "head", "text"
        )
        repeat_suffixes = sorted_suffixes.mapInArrow(
            partial(_find_maximal_repeats, window),
            "repeat_id string, length bigint, suffix binary",
        )
        occurrences = temp_store.keep(
            suffixes.join(repeat_suffixes, "suffix").select(
                "repeat_id", "length", "doc_id", "start"
            )
        )
        occurrences = skew_safe_join(
            occurrences,
            occurrences.groupBy("repeat_id").agg(F.count("*").alias("n_occurrences")),
            ["repeat_id"],
        )
        return Scratch(docs.sparkSession).keep(
            occurrences.select(
                "repeat_id", "length", "n_occurrences", "doc_id", "start"
            )
        )
