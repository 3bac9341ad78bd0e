"""Exact fuzzy name matching by trigram Jaccard similarity, using prefix filtering to avoid a cross join."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.operators.joins import skew_safe_join
from longshot.operators.ordering import top_n_per_group
from longshot.operators.reshaping import union_with_label
from longshot.runtime import checkpoint

# A code point needs 21 bits, so a trigram packs into one 64-bit integer without hashing.
_TRIGRAMS = """array_distinct(transform(
    sequence(2, size(points) - 1), i -> shiftleft(points[i - 2], 42) | shiftleft(points[i - 1], 21) | points[i]
))"""

# Floating-point tolerance, so that pairs exactly at the threshold are not pruned.
_EPSILON = 1e-9

NAMES_PER_CHUNK = 64


def _forms(names: DataFrame) -> DataFrame:
    """Return each distinct `team_name` with its normalized `form` (trimmed, ASCII letters lowercased)."""
    normalized_name = F.translate(F.trim("team_name"), ascii_uppercase, ascii_lowercase)
    return (
        names.select("team_name")
        .distinct()
        .withColumn("form", normalized_name)
        .filter("length(form) >= 3")
    )


def _build_trigram_sets(normalized_names: DataFrame) -> DataFrame:
    """Return the `trigrams` of each `role` and `form`, sorted by ascending frequency."""
    trigrams = (
        normalized_names.select("role", "form")
        .distinct()
        .withColumn(
            "points",
            F.expr("transform(split(form, ''), letter -> bigint(ascii(letter)))"),
        )
        .selectExpr("role", "form", f"explode({_TRIGRAMS}) AS trigram")
    )
    frequencies = trigrams.groupBy("trigram").agg(F.count("*").alias("frequency"))
    sorted_trigrams = F.expr(
        "sort_array(collect_list(struct(frequency, trigram))).trigram AS trigrams"
    )
    return (
        skew_safe_join(trigrams, frequencies, ["trigram"])
        .groupBy("role", "form")
        .agg(sorted_trigrams)
    )


def _build_blocking_keys(
    trigram_sets: DataFrame, role: str, min_similarity: float
) -> DataFrame:
    """For each form with the given role, emit one blocking `key` per pair of its rarest trigrams.

    If two sets overlap enough, their two rarest shared trigrams fall within the standard prefix
    extended by one (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012). Sets small enough
    to match on a single trigram also pair each trigram with itself. `reach` is an upper bound on
    the overlap, assuming the key holds the first shared trigrams.
    """
    min_overlap = f"int(ceil({min_similarity}D * size(trigrams)))"
    return (
        trigram_sets.filter(F.col("role") == role)
        .selectExpr(
            "*",
            f"posexplode(slice(trigrams, 1, size(trigrams) - {min_overlap} + 2)) AS (place, second)",
        )
        .selectExpr(
            "*", f"explode(slice(trigrams, 1, place + int({min_overlap} = 1))) AS first"
        )
        .selectExpr(
            "xxhash64(first, second) AS key",
            f"form AS {role}_form",
            f"size(trigrams) AS {role}_size",
            f"size(trigrams) - place + int(first != second) AS {role}_reach",
        )
    )


def generate_candidate_pairs(trigram_sets: DataFrame, threshold: float) -> DataFrame:
    """Return the name and candidate forms that could reach `threshold`, one row per shared blocking key.

    Hot keys are salted explicitly because Spark does not detect skew caused by join fan-out.
    """
    min_similarity = threshold - _EPSILON
    names, candidates = (
        _build_blocking_keys(trigram_sets, role, min_similarity)
        for role in ("name", "candidate")
    )
    salt_counts = names.groupBy("key").agg(
        F.expr(f"ceil(count(*) / {NAMES_PER_CHUNK}) AS n_portions")
    )
    names = skew_safe_join(names, salt_counts, ["key"]).withColumn(
        "portion", F.expr("pmod(xxhash64(name_form), n_portions)")
    )
    candidates = skew_safe_join(candidates, salt_counts, ["key"], "inner")
    candidates = candidates.withColumn(
        "portion", F.expr("explode(sequence(0, n_portions - 1))")
    )
    max_overlap = "least(name_reach, candidate_reach)"
    could_match = f"{max_overlap} / (name_size + candidate_size - {max_overlap}) >= {min_similarity}D"
    pairs = names.join(candidates, ["key", "portion"]).filter(could_match)
    return pairs.select("name_form", "candidate_form")


def _find_similar_forms(trigram_sets: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of name and candidate forms with a Jaccard similarity of at least `threshold`."""
    pairs = generate_candidate_pairs(trigram_sets, threshold).distinct()
    for role in ("name", "candidate"):
        role_sets = trigram_sets.filter(F.col("role") == role).selectExpr(
            f"form AS {role}_form", f"trigrams AS {role}_set"
        )
        pairs = pairs.join(role_sets, f"{role}_form")
    similarity = "size(array_intersect(name_set, candidate_set)) / size(array_union(name_set, candidate_set))"
    scored_pairs = pairs.selectExpr(
        "name_form", "candidate_form", f"{similarity} AS similarity"
    )
    return scored_pairs.filter(F.col("similarity") >= threshold)


def suggest_matches(
    names: DataFrame, candidates: DataFrame, threshold: float = 0.5, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` candidates for each `team_name` in `names`, ranked by trigram Jaccard similarity."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    # Candidates with the same form always tie on similarity, so only the first `top_n` by name can be returned.
    eligible_candidates = top_n_per_group(
        _forms(candidates), ["form"], ["team_name"], top_n, "place"
    ).drop("place")
    normalized_names = checkpoint(
        union_with_label(
            {"name": _forms(names), "candidate": eligible_candidates}, "role"
        )
    )

    def select_names(role: str, alias: str) -> DataFrame:
        return normalized_names.filter(F.col("role") == role).selectExpr(
            f"form AS {role}_form", f"team_name AS {alias}"
        )

    similar_forms = _find_similar_forms(
        checkpoint(_build_trigram_sets(normalized_names)), threshold
    )
    matches = similar_forms.join(
        select_names("candidate", "candidate"), "candidate_form"
    )
    ranked = top_n_per_group(
        matches, ["name_form"], [F.desc("similarity"), "candidate"], top_n, "match_rank"
    )
    suggestions = select_names("name", "team_name").join(ranked, "name_form")
    return suggestions.select("team_name", "match_rank", "candidate", "similarity")
