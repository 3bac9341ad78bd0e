"""Detect license notices by n-gram matching and diagonal voting, using only DataFrame operations.

The hashes of all word n-grams (n = `gram_words`) in a text are joined with those of the notices. Each
match votes for a diagonal: its position in the text minus its position in the notice. A verbatim notice
puts all its votes on one diagonal, and each inserted or deleted word shifts the remaining votes to an
adjacent one. Nearby diagonals are merged into a span, which is verified by the fraction of its words
that match the notice in order.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from longshot.llm.frames import row_key
from longshot.runtime import create_local_df

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Notice(NamedTuple):
    """Reference text that identifies a license. If `exact` is set, it must match word for word."""

    label: str
    text: str
    exact: bool = False


# Short phrases that explicitly name a license.
LICENSE_NAME_PHRASES = (
    Notice("mit", "under the MIT License", exact=True),
    Notice("apache-2", "Apache License, Version 2", exact=True),
    Notice("cc-by-nc", "CC BY-NC", exact=True),
)

# Standard wording from the headers and texts of common licenses.
STANDARD_NOTICES = (
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    Notice(
        "apache-2",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
    ),
    Notice(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Notice("gpl", "licensed under the GNU General Public License"),
    Notice("gpl", "terms of the GNU General Public License", exact=True),
    Notice("lgpl", "GNU Lesser General Public License", exact=True),
    Notice("agpl", "GNU Affero General Public License", exact=True),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial", exact=True),
    Notice("cc-by-sa", "Creative Commons Attribution-ShareAlike", exact=True),
    Notice("cc-by-sa", "CC BY-SA", exact=True),
    Notice(
        "public-domain",
        "This is free and unencumbered software released into the public domain",
    ),
    Notice("all-rights-reserved", "All rights reserved", exact=True),
)


@dataclass(frozen=True)
class LicenseSettings:
    """Diagonals up to `max_shift` apart are merged. `min_score` is a span's minimum fraction of matching words."""

    notices: Sequence[Notice] = LICENSE_NAME_PHRASES + STANDARD_NOTICES
    gram_words: int = 3
    max_shift: int = 3
    min_score: float = 0.75


def _build_notice_ngrams(docs: DataFrame, settings: LicenseSettings) -> DataFrame:
    rows, k = [], settings.gram_words
    for notice_id, notice in enumerate(settings.notices):
        words = re.findall(_WORD, notice.text.encode().lower().decode())
        if len(words) < k:
            raise ValueError(f"A notice needs at least {k} words: {notice.text!r}")
        # Back-to-back occurrences are one notice length apart and must not be merged.
        shift, min_score = (
            (0, 1.0)
            if notice.exact
            else (min(settings.max_shift, len(words) // 2), settings.min_score)
        )
        notice_fields = notice_id, notice.label, len(words), shift, min_score
        rows += [
            (*notice_fields, pos, words[pos : pos + k])
            for pos in range(len(words) - k + 1)
        ]
    schema = "notice int, label string, length int, shift int, min_score double, place int, gram array<string>"
    ngrams = create_local_df(docs.sparkSession, rows, schema)
    return ngrams.withColumn(
        "hash", F.xxhash64(*(F.col("gram")[offset] for offset in range(k)))
    )


def _chain_matches(votes: Column, k: int) -> Column:
    """Chain a span's votes in text order, counting the matched words of those that also advance in the notice."""

    def extend_chain(acc: Column, vote: Column) -> Column:
        advance = F.least(
            vote["start"] - acc["start"], vote["place"] - acc["place"], F.lit(k)
        )
        extended = F.struct(
            vote["start"], vote["place"], (acc["matched"] + advance).alias("matched")
        )
        return F.when(advance > 0, extended).otherwise(acc)

    return F.aggregate(
        votes,
        F.expr(f"struct(-{k} AS start, -{k} AS place, 0 AS matched)"),
        extend_chain,
    )


def scan_licenses(
    docs: DataFrame, settings: LicenseSettings = LicenseSettings()
) -> DataFrame:
    """Return `doc_id`, `n_words` and the `spans` of matched notices for each row of `docs` (`doc_id`, `text`).

    Text is split on non-alphanumeric ASCII characters, with A-Z lower-cased. Spans are sorted and
    contain `first_word` and `last_word` (zero-based), the index of the `notice` in the settings,
    its `label`, and a `score` that is 1 for a verbatim match.

    A null text has no words and no spans. Overlapping notices are all reported, and duplicate rows get
    identical results. Other columns are ignored, and empty input gives empty output. Texts of any
    length are read once, and only votes are shuffled.
    """
    k = settings.gram_words
    lowercase_text = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowercase_text, F.lit(_WORD), 0)
    tokenized = docs.select("doc_id", row_key().alias("row_key"), words.alias("words"))
    ngram = [F.get("words", F.col("start") + offset) for offset in range(k)]
    doc_cols = "row_key", "doc_id", "n_words"
    # Start -1 is a sentinel with no n-gram. It preserves each row through the aggregations, even without votes.
    votes = (
        tokenized.withColumn("n_words", F.size("words").cast("long"))
        .withColumn(
            "start", F.expr(f"explode(sequence(-1, greatest(size(words) - {k}, -1)))")
        )
        .withColumn("hash", F.when(F.col("start") >= 0, F.xxhash64(*ngram)))
        .join(F.broadcast(_build_notice_ngrams(docs, settings)), "hash", "left")
        .filter(
            (F.col("start") < 0)
            | (F.col("notice").isNotNull() & (F.col("gram") == F.array(*ngram)))
        )
    )
    notice_cols = "notice", "label", "length", "min_score"
    diagonals = votes.groupBy(
        *doc_cols, *notice_cols, "shift", F.expr("start - place AS diagonal")
    ).agg(
        F.collect_set(F.struct("start", "place")).alias("votes"),
        F.expr("count_if(start < 0) AS n_rows"),
    )
    diagonal_window = Window.partitionBy("row_key", "notice").orderBy("diagonal")
    spans = (
        diagonals.repartition("row_key")
        .withColumn(
            "apart",
            F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
            > F.col("shift"),
        )
        .withColumn("span", F.count_if("apart").over(diagonal_window))
        .groupBy(*doc_cols, *notice_cols, "span")
        .agg(
            F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"),
            F.sum("n_rows").alias("n_rows"),
        )
        .withColumn("chain", _chain_matches(F.col("votes"), k))
        .selectExpr(
            "*",
            "bigint(votes[0].start) AS first_word",
            f"bigint(chain.start + {k - 1}) AS last_word",
            "try_divide(chain.matched, greatest(length, last_word - first_word + 1)) AS score",
        )
    )
    verified_span_sql = "if(score >= min_score, struct(first_word, last_word, notice, label, score), NULL)"
    return (
        spans.groupBy(*doc_cols)
        .agg(
            F.expr(f"sort_array(collect_list({verified_span_sql})) AS spans"),
            F.sum("n_rows").alias("n_rows"),
        )
        .selectExpr(
            "doc_id", "n_words", "spans", "explode(sequence(1, n_rows)) AS copy"
        )
        .drop("copy")
    )
