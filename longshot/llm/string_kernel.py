"""A gap-weighted subsequence kernel between words.

Based on Lodhi et al., "Text Classification using String Kernels" (2002). Each word is padded with
boundary markers and represented by its three-character subsequences, each weighted by a factor of
`decay` per skipped character. Inserting a character therefore down-weights a word's features rather
than removing them. The kernel is the cosine similarity of two feature vectors, raised to `power`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from longshot.llm.arrays import (
    sizes_to_offsets,
    expand_group_indices,
    is_run_start,
    find_sorted_indices,
)
from longshot.llm.words import concat_text_bytes

# Longer words, e.g. in scripts without spaces, are split into pieces of this length and the results summed.
PIECE_LENGTH = 24
_WORD_START, _WORD_END = 0x110000, 0x110001
_WORDS_PER_CHUNK = 1024


@dataclass(frozen=True)
class SubsequenceKernel:
    decay: float = 0.7
    max_skipped: int = 2
    power: int = 3

    def describe(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield word indices, subsequence features and L2-normalized weights for each chunk of equal-length pieces."""
        code_points = np.frombuffer(
            concat_text_bytes(words)[0].decode().encode("utf-32-le"), np.uint32
        )
        lengths = pc.utf8_length(words).to_numpy()
        word_indices, piece_indices = expand_group_indices(-(-lengths // PIECE_LENGTH))
        starts = sizes_to_offsets(lengths)[word_indices] + piece_indices * PIECE_LENGTH
        sizes = np.minimum(
            lengths[word_indices] - piece_indices * PIECE_LENGTH, PIECE_LENGTH
        )
        for size in np.unique(sizes):
            triples = np.array(list(combinations(range(size + 2), 3)))
            triples = triples[triples[:, 2] - triples[:, 0] - 2 <= self.max_skipped]
            gap_weights = (self.decay ** (triples[:, 2] - triples[:, 0] - 2)).astype(
                np.float32
            )
            same_size = np.flatnonzero(sizes == size)
            for chunk in np.split(
                same_size, range(_WORDS_PER_CHUNK, len(same_size), _WORDS_PER_CHUNK)
            ):
                padded = np.empty((len(chunk), size + 2), np.int64)
                padded[:, 0], padded[:, -1] = _WORD_START, _WORD_END
                padded[:, 1:-1] = code_points[starts[chunk, None] + np.arange(size)]
                features = (
                    padded[:, triples[:, 0]] << 42
                    | padded[:, triples[:, 1]] << 21
                    | padded[:, triples[:, 2]]
                )
                yield word_indices[chunk], features, gap_weights / _compute_row_norms(
                    features, gap_weights
                )[:, None]


def _compute_row_norms(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row after summing the weights of duplicate features."""
    order = np.argsort(features, axis=1)
    rows = np.repeat(np.arange(len(features)), features.shape[1])
    starts = np.flatnonzero(
        is_run_start(rows, np.take_along_axis(features, order, axis=1).ravel())
    )
    return np.sqrt(
        np.bincount(rows[starts], np.add.reduceat(weights[order].ravel(), starts) ** 2),
        dtype=np.float32,
    )


class LandmarkIndex:
    """A small set of landmark words, indexed by subsequence for bulk similarity queries."""

    def __init__(
        self, words: Sequence[str], kernel: SubsequenceKernel = SubsequenceKernel()
    ):
        self.words, self.kernel = list(words), kernel
        chunks = list(kernel.describe(pa.array(self.words, "string")))
        self._features = np.unique(
            np.concatenate(
                [np.empty(0, np.int64), *(keys.ravel() for _, keys, _ in chunks)]
            )
        )
        self._weights = np.zeros((len(self._features) + 1, len(self.words)), np.float32)
        for word_indices, features, weights in chunks:
            np.add.at(
                self._weights,
                (self._features.searchsorted(features), word_indices[:, None]),
                weights,
            )
        self._weights /= np.linalg.norm(self._weights, axis=0)

    def similarities(self, words: pa.Array, projection: np.ndarray) -> np.ndarray:
        """Return the kernel matrix between `words` and the landmarks, multiplied by the `projection` matrix."""
        result = np.zeros((len(words), projection.shape[1]))
        for word_indices, features, weights in self.kernel.describe(words):
            indices = find_sorted_indices(self._features, features.ravel()).reshape(
                features.shape
            )
            # Process words in small blocks so that their rows of the weight matrix stay in the CPU cache.
            blocks = (
                slice(start, start + 16) for start in range(0, len(word_indices), 16)
            )
            cosines = np.concatenate(
                [
                    weights[b, None] @ self._weights.take(indices[b], axis=0)
                    for b in blocks
                ]
            )
            np.add.at(
                result,
                word_indices,
                np.prod([cosines[:, 0]] * self.kernel.power, axis=0) @ projection,
            )
        return result

    def whitening(self) -> np.ndarray:
        """Return the Nystroem projection from kernel values to features whose inner products approximate the kernel."""
        eigvals, eigvecs = np.linalg.eigh(
            self.similarities(pa.array(self.words, "string"), np.eye(len(self.words)))
        )
        return eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])


class WordMarginCache:
    """Per-task cache of word margins (kernel values times `weights`), to avoid recomputing recurring words.

    The cache stops growing at `max_bytes`, by which point it holds the frequent words. Others are recomputed each time.
    """

    def __init__(
        self, landmarks: LandmarkIndex, weights: np.ndarray, max_bytes: int = 16 << 20
    ):
        self._landmarks = landmarks
        self._weights = weights
        self._max_bytes = max_bytes
        self.words = pa.array([], "string")
        self._margins = np.empty(0)

    def of(self, words: pa.Array) -> np.ndarray:
        indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        margins = np.full(len(words), np.nan)
        margins[indices[indices >= 0]] = self._margins[indices >= 0]
        is_miss = np.isnan(margins)
        misses = words.filter(is_miss)
        margins[is_miss] = self._landmarks.similarities(misses, self._weights[:, None])[
            :, 0
        ]
        if self.words.nbytes + misses.nbytes <= self._max_bytes:
            self.words, self._margins = pa.concat_arrays(
                [self.words, misses]
            ), np.append(self._margins, margins[is_miss])
        return margins
