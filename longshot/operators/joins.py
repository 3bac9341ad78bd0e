"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

_UNREACHABLE_COUNT = 1 << 30


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, which may have a skewed key, to a `lookup` table with one row per key.

    Spark broadcasts the lookup table only if it estimates it to be small. Otherwise adaptive query
    execution splits a skewed partition of `df` across tasks, but only if both sides come directly from
    a shuffle, which a table just grouped by the join key does not. Coalescing to more partitions than
    exist moves no data but discards the known output partitioning, which allows the split.
    """
    return df.join(lookup.coalesce(_UNREACHABLE_COUNT), list(on), how)
