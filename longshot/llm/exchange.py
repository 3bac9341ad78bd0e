"""Shuffle billions of small numeric values as compressed blocks.

The overhead of a Spark row is several times the size of the one or two numbers in a fingerprint.
Tasks therefore pack all their entries for a shard into a single row before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.llm.arrays import chunk_by_size, find_run_offsets, mix64
from longshot.llm.words import CHUNK_BYTES, byte_lengths, text_portions

BLOCK_SCHEMA = "shard bigint, block binary"

ENTRIES_PER_SHARD = 2_000_000
MIN_SHARDS = 32
MAX_BLOCKS_PER_BATCH = 1024

# Parallel arrays: shard IDs, followed by the data columns.
Entries = tuple[np.ndarray, ...]


def choose_shard_count(n_entries: int) -> int:
    """Return a shard count that fits each shard in task memory and keeps small inputs parallel."""
    return max(MIN_SHARDS, -(-n_entries // ENTRIES_PER_SHARD))


def _count_byte_planes(dtype: np.dtype) -> int:
    """Return the byte plane count. Narrow columns hold small values, which compress best with high bytes split out."""
    return dtype.itemsize if dtype.itemsize < 8 else 1


def pack_blocks(shards: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Compress entries into one `BLOCK_SCHEMA` row per target shard, preserving their order."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    offsets = find_run_offsets(shards[order])
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = []
    for start, end in pairwise(offsets):
        parts = [column[order[start:end]] for column in columns]
        frame = compressor.compressobj(sum(part.nbytes for part in parts))
        planes = (
            plane.tobytes()
            for part in parts
            for plane in part.view(np.uint8)
            .reshape(-1, _count_byte_planes(part.dtype))
            .T
        )
        chunks = [
            frame.compress(plane) + frame.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        blocks.append(b"".join([*chunks, frame.flush()]))
    return pa.record_batch(
        {
            "shard": shards[order[offsets[:-1]]].astype(np.int64),
            "block": pa.array(blocks, "binary"),
        }
    )


def unpack_blocks(
    blocks: pa.Array | pa.ChunkedArray, dtypes: Sequence[type]
) -> list[np.ndarray]:
    """Decompress `blocks` into one array per column. `dtypes` must match the types used to pack them."""
    column_dtypes = list(map(np.dtype, dtypes))
    end_offsets = np.cumsum([dtype.itemsize for dtype in column_dtypes])
    decompressor = zstandard.ZstdDecompressor()
    columns = [[np.empty(0, dtype)] for dtype in column_dtypes]
    for block in blocks:
        raw = np.frombuffer(decompressor.decompress(block.as_buffer()), np.uint8)
        for column, dtype, part in zip(
            columns,
            column_dtypes,
            np.split(raw, end_offsets[:-1] * (len(raw) // end_offsets[-1])),
            strict=True,
        ):
            column.append(
                np.column_stack(tuple(part.reshape(_count_byte_planes(dtype), -1)))
                .ravel()
                .view(dtype)
            )
    return list(map(np.concatenate, columns))


def route_to_shards(
    df: DataFrame,
    generate_entries: Callable[[Iterator[pa.RecordBatch]], Iterator[Entries]],
    dtypes: Sequence[type],
    n_shards: int,
) -> DataFrame:
    """Apply `generate_entries` to each partition of `df` and pack the output into `BLOCK_SCHEMA` rows.

    With a very high shard count, a batch would hold only one or two entries per shard. In that case,
    entries are shuffled by shard range and repacked in stages until each range is a single shard.
    """
    range_widths = [1]
    while range_widths[-1] * MAX_BLOCKS_PER_BATCH < n_shards:
        range_widths.append(range_widths[-1] * MAX_BLOCKS_PER_BATCH)

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
        for batch in batches:
            for chunk in chunk_by_size(byte_lengths(batch["block"]), CHUNK_BYTES):
                yield unpack_blocks(batch["block"][chunk], [np.uint32, *dtypes])

    def pack_batches(
        source: Callable, width: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for shards, *columns in source(batches):
            yield (
                pack_blocks(shards // width, shards.astype(np.uint32), *columns)
                if width > 1
                else pack_blocks(shards, *columns)
            )

    blocks = df.mapInArrow(
        partial(pack_batches, generate_entries, range_widths.pop()), BLOCK_SCHEMA
    )
    for width in reversed(range_widths):
        rebalanced = blocks.hint("rebalance", "shard").sortWithinPartitions("shard")
        blocks = rebalanced.mapInArrow(
            partial(pack_batches, unpack_batches, width), BLOCK_SCHEMA
        )
    return blocks


def find_duplicate_keys(
    df: DataFrame,
    generate_entries: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    n_entries: int,
    between_owners: bool,
    cut: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = text_portions,
) -> DataFrame:
    """Return the (`owner`, `key`) entries whose key occurs more than once.

    `cut` splits `df` into batches, and `generate_entries` returns 64-bit owners and even 64-bit keys for each.
    `n_entries` is the estimated total. With `between_owners`, a key must occur under different owners.

    To limit skew, a key that is duplicated within a batch is flagged in its lowest bit and sent to
    its shard only once, while its other entries are spread over arbitrary shards. Even a hot key
    therefore sends just one entry per batch to its own shard.
    """
    n_shards = choose_shard_count(n_entries)

    def flag_duplicates(
        owners: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: entries with a duplicate key, and one representative entry per key."""
        order = np.argsort(keys)
        sorted_keys = keys[order]
        sorted_owners = owners[order]
        offsets = find_run_offsets(sorted_keys >> 1)
        run_starts = offsets[:-1]
        run_lengths = np.diff(offsets)
        has_multiple_owners = np.minimum.reduceat(
            sorted_owners, run_starts
        ) != np.maximum.reduceat(sorted_owners, run_starts)
        is_flagged = (sorted_keys[offsets[1:] - 1] & 1).astype(bool)
        is_duplicate, is_representative = np.zeros((2, len(keys)), bool)
        is_duplicate[order] = np.repeat(
            is_flagged | (has_multiple_owners if between_owners else run_lengths > 1),
            run_lengths,
        )
        is_representative[order[run_starts]] = True
        return is_duplicate, is_representative

    def map_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
        for batch in cut(batches):
            owners, keys = generate_entries(batch)
            is_duplicate, is_representative = flag_duplicates(owners, keys)
            shards = (
                mix64(
                    np.where(
                        is_representative, keys, owners + np.arange(len(keys)) // 64
                    )
                )
                % n_shards
            )
            should_emit = is_duplicate | is_representative
            yield shards[should_emit], owners[should_emit], (keys | is_duplicate)[
                should_emit
            ]

    def reduce_shard(blocks: pa.Table) -> pa.Table:
        owners, keys = unpack_blocks(blocks["block"], [np.int64, np.int64])
        is_duplicate, _ = flag_duplicates(owners, keys)
        return pa.table({"owner": owners[is_duplicate], "key": keys[is_duplicate] & ~1})

    # An entry's shard depends on its batch, so a retried task must produce the same batches.
    blocks = route_to_shards(
        df.sortWithinPartitions(F.xxhash64(*df.columns)),
        map_to_shards,
        [np.int64, np.int64],
        n_shards,
    )
    return blocks.groupBy("shard").applyInArrow(
        reduce_shard, "owner bigint, key bigint"
    )
