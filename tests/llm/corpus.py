"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from longshot.runtime import create_local_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate random words of one to four syllables; short words repeat far more often than long ones."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.choice((1, 1, 2, 2, 3, 4))))
        for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with sequential ids starting at 0."""
    return create_local_df(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(3, "doc_id")


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
