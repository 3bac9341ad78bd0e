"""Poisson bootstrap confidence intervals, computed in a single pass over the games.

Each game gets a Poisson(1) weight in each resample. This approximates sampling with replacement
and lets every task resample its own partition independently.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.batches import sum_batches, to_matrix
from longshot.features import FEATURES
from longshot.runtime import create_local_df

_ROWS_PER_PRODUCT = 1_000

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _build_poisson_table() -> np.ndarray:
    """Build an inverse-CDF lookup table that maps 16-bit random integers to Poisson(1) samples."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    return np.searchsorted(cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def _generate_random_uint16(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate `count` pseudorandom 16-bit integers per seed, determined only by that seed."""
    increment, mult1, mult2 = map(np.uint64, _SPLITMIX)
    state = seeds.astype(np.uint64)[:, None] + increment * np.arange(
        1, math.ceil(count / 4) + 1, dtype=np.uint64
    )
    state = (state ^ (state >> 30)) * mult1
    state = (state ^ (state >> 27)) * mult2
    return (state ^ (state >> 31)).view(np.uint16)[:, :count]


def bootstrap_mean_gaps(
    games: DataFrame,
    key_col: str,
    features: Sequence[str] = FEATURES,
    resamples: int = 500,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Compute each feature's difference in means (upsets minus other games) with a percentile confidence interval.

    Each game's weights are seeded by its unique `key_col` value, so they are stable across retries and partitionings.
    """
    poisson_table = _build_poisson_table()

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        values = to_matrix(batch, features)
        upset = to_matrix(batch, ["upset"])
        not_null = ~np.isnan(values)
        filled = np.nan_to_num(values)
        terms = np.hstack(
            [
                filled * upset,
                not_null * upset,
                filled * (1 - upset),
                not_null * (1 - upset),
            ]
        )
        seeds = batch["draw_seed"].to_numpy()
        resampled = np.zeros((resamples, terms.shape[1]))
        for start in range(0, len(batch), _ROWS_PER_PRODUCT):
            chunk = slice(start, start + _ROWS_PER_PRODUCT)
            resampled += (
                poisson_table[_generate_random_uint16(seeds[chunk], resamples)]
                .astype(float)
                .T
                @ terms[chunk]
            )
        return np.vstack([terms.sum(axis=0), resampled])

    seeded = games.select(
        F.xxhash64(key_col, F.lit(seed)).alias("draw_seed"), "upset", *features
    )
    sums = sum_batches(seeded, aggregate_batch, (1 + resamples, 4 * len(features)))
    upset_totals, upset_counts, other_totals, other_counts = np.hsplit(sums, 4)
    with np.errstate(invalid="ignore"):
        mean_diffs = upset_totals / upset_counts - other_totals / other_counts

    def with_confidence_interval(
        estimate: float, *replicates: float
    ) -> tuple[float | None, ...]:
        if np.isnan(estimate):
            return None, None, None
        return estimate, *np.nanquantile(
            replicates, [(1 - confidence) / 2, (1 + confidence) / 2]
        )

    rows = [
        (feature, *with_confidence_interval(*mean_diffs[:, i]))
        for i, feature in enumerate(features)
    ]
    return create_local_df(
        games.sparkSession,
        rows,
        "feature string, mean_diff double, ci_low double, ci_high double",
    )
