"""Vectorized tokenization of Arrow text columns, without allocating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from longshot.llm.arrays import sizes_to_offsets, chunk_by_size

CHUNK_BYTES = 4 << 20
_SPACE_BYTE = ord(" ")


def _build_translation_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a translation table that maps bytes in the character class `separators` to spaces."""
    table = re.sub(separators, b" ", bytes(range(256)))
    return table.lower() if lower_case else table


WHITESPACE_CASED = _build_translation_table(rb"[\x20\x09-\x0D]", lower_case=False)
WHITESPACE_UNCASED = _build_translation_table(rb"[\x20\x09-\x0D]", lower_case=True)
PUNCTUATION_UNCASED = _build_translation_table(
    rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", lower_case=True
)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def text_portions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with a few megabytes of `text` each, to bound task memory usage."""
    for batch in batches:
        for chunk in chunk_by_size(byte_lengths(batch["text"]), CHUNK_BYTES):
            yield batch[chunk]


def apply_text_udf(
    func: Callable[..., pa.Array], result_type: str, *texts: Column | str
) -> Column:
    """Apply `func` to text columns as an Arrow UDF, in chunks of a few megabytes.

    The UDF is marked nondeterministic so that Spark does not re-evaluate it for a filter on its result.
    """

    def apply_in_chunks(*columns):
        chunks = chunk_by_size(sum(map(byte_lengths, columns)), CHUNK_BYTES)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return F.arrow_udf(apply_in_chunks, result_type).asNondeterministic()(*texts)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts in a flat buffer. Word `i` is `letters[edges[i]:edges[i + 1]]`."""

    letters: bytes
    edges: np.ndarray
    text_bounds: np.ndarray
    opens_line: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
        raw, offsets = concat_text_bytes(texts)
        data = raw.translate(translation_table)
        in_word = np.frombuffer(data, np.uint8) != _SPACE_BYTE
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        is_line_start = np.frombuffer(raw, np.uint8)[starts - 1] == ord("\n")
        return cls(
            data.translate(None, b" "),
            sizes_to_offsets(ends + 1 - starts),
            starts.searchsorted(offsets),
            is_line_start,
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.text_bounds)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def glued(self, merge_mask: np.ndarray) -> TokenizedTexts:
        """Merge each word flagged in `merge_mask` into the preceding word, which must be in the same text."""
        starts = np.flatnonzero(~merge_mask)
        offsets = np.append(self.edges[starts], len(self.letters))
        return TokenizedTexts(
            self.letters,
            offsets,
            starts.searchsorted(self.text_bounds),
            self.opens_line[starts],
        )

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the vocabulary."""
        buffers = [None, pa.py_buffer(self.edges), pa.py_buffer(self.letters)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self.edges) - 1, buffers
        ).dictionary_encode()
        return words.indices.to_numpy(), words.dictionary

    def hashes(self) -> np.ndarray:
        word_ids, vocab = self.encoded()
        vocab_bytes = vocab.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[word_ids]
