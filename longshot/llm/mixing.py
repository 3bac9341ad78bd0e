"""Mix sources to target word counts by entropy balancing (Hainmueller, 2012).

Each document gets a sampling rate, its expected number of copies. Among all rates that meet every
source's target and stay within a limit, the mix uses those closest in relative entropy to sampling every
document once. They are `min(limit, exp(tilt * size))`, with one tilt per source that minimises the
convex dual. Newton's method solves for all tilts at once, one aggregation per step, and the rates are
then rounded to integer copy counts. Only DataFrame operations are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from longshot.llm.frames import Scratch, join_results
from longshot.operators.joins import skew_safe_join
from longshot.operators.ordering import add_global_row_number

MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class MixSettings:
    """The mix targets `epochs` times the corpus word count, with at most `max_copies` copies per document.

    Newton's method stops once every source's expected word count is within a relative `tolerance` of its target.
    """

    epochs: float = 1.5
    max_copies: int = 2
    tolerance: float = 1e-3
    seed: int = 0


def assign_round_robin_weights(
    docs: DataFrame, pattern: Sequence[float] = (3.0, 1.0, 2.0)
) -> DataFrame:
    """Assign the weights in `pattern` round-robin to the sources of `docs`, in code point order with null last."""
    sources = add_global_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    weight = F.lit(list(pattern))[F.expr(f"int((place - 1) % {len(pattern)})")]
    return sources.select("source", weight.alias("weight"))


def _allocate_word_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate the word budget by `weight`. Any excess over a source's capacity is redistributed, also by weight."""
    capacity = F.col("source_size") * settings.max_copies
    budget = settings.epochs * (sources.agg(F.sum("source_size")).first()[0] or 0)
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = capacity < words_per_weight * F.col("weight")
        agg_exprs = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        n_capped, capped_words, uncapped_weight = sources.agg(*agg_exprs).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target",
                F.least(capacity.cast("double"), words_per_weight * F.col("weight")),
            )
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped


def _sampling_rate_sql(settings: MixSettings) -> str:
    return f"least({settings.max_copies}D, exp(least(tilt * size, 700D)))"


def _solve_tilts(
    size_counts: DataFrame,
    targets: DataFrame,
    settings: MixSettings,
    temp_store: Scratch,
) -> DataFrame:
    """Solve for each source's `tilt`, given its document count (`n`) for each `size`.

    The dual's gradient is the expected word count minus the target, and its curvature sums `size^2 * rate`
    over the documents below the limit. `low` and `high` bracket the solution, and a Newton step that would
    leave the bracket falls back to bisection.
    """
    max_copies = settings.max_copies
    state = targets.selectExpr(
        "*",
        f"""CASE WHEN target >= {max_copies} * source_size THEN double('Infinity')
                 WHEN target = 0 THEN double('-Infinity') ELSE 0D END AS tilt""",
        "least(ln(try_divide(target, source_size)), 0D) - 1 AS low",
        f"ln({max_copies}) + 1 AS high",
    )
    expected_words = F.expr(f"n * size * {_sampling_rate_sql(settings)}")
    curvature = F.when(
        F.expr(_sampling_rate_sql(settings)) < max_copies,
        expected_words * F.col("size"),
    )
    for _ in range(MAX_NEWTON_STEPS):
        source_totals = (
            skew_safe_join(size_counts, state, ["source_key"], "inner")
            .groupBy(*state.columns)
            .agg(
                F.sum(expected_words).alias("taken"),
                F.sum(curvature).alias("curvature"),
            )
        )
        next_state = source_totals.withColumns(
            {
                "open": F.expr(f"abs(taken - target) > {settings.tolerance} * target"),
                "low": F.expr("if(taken < target, tilt, low)"),
                "high": F.expr("if(taken > target, tilt, high)"),
                "newton": F.expr("tilt - try_divide(taken - target, curvature)"),
            }
        ).withColumn(
            "tilt",
            F.expr(
                "if(open, if(low < newton AND newton < high, newton, (low + high) / 2), tilt)"
            ),
        )
        next_state, n_unconverged = temp_store.keep_and_measure(
            next_state, "count_if(open)"
        )
        state = next_state.select(*state.columns)
        if not n_unconverged:
            return state
    raise ArithmeticError(
        f"The rates did not reach a tolerance of {settings.tolerance}"
    )


def _round_to_copies(doc_rates: DataFrame, n_documents: int, seed: int) -> DataFrame:
    """Round rates down, then round documents up in random order until their source is closest to its target.

    The order follows Pareto sampling (Rosen, 1997), so a document's probability of being rounded up is
    roughly the fractional part of its rate. Documents are bucketed into about `sqrt(n_documents)` slices, so
    that neither the running sum across slices nor the one within a slice needs a whole source in one task.
    Near-integer rates concentrate in the first and last slices, so those two are subdivided to avoid skew.
    """
    n_slices = math.isqrt(n_documents) + 1
    draws = doc_rates.selectExpr(
        "*",
        "floor(rate) AS whole",
        "rate - whole AS part",
        f"(pmod(xxhash64(row_key, {seed}), {2**52}) + 0.5D) / {2**52} AS draw",
    ).selectExpr(
        "*",
        "draw * (1 - part) / (draw * (1 - part) + (1 - draw) * part) AS turn",
        f"if(turn BETWEEN 1D / {n_slices} AND 1 - 1D / {n_slices}, floor(turn * {n_slices}),"
        f" floor((draw + sign(turn - 0.5)) * {n_slices})) AS slice",
        "if(part > 0, n_rows * size, 0) AS extra",
    )
    source_window = Window.partitionBy("source_key")
    slice_offsets = (
        draws.groupBy("source_key", "slice")
        .agg(
            F.sum("extra").alias("extra"), F.expr("sum(n_rows * size * whole) AS sure")
        )
        .withColumn("so_far", F.sum("extra").over(source_window.orderBy("slice")))
        .withColumn(
            "before",
            F.sum("sure").over(source_window) + F.col("so_far") - F.col("extra"),
        )
        .select("source_key", "slice", "before")
    )
    slice_window = Window.partitionBy("source_key", "slice").orderBy("turn", "row_key")
    midpoint = F.col("before") + F.sum("extra").over(slice_window) - F.col("extra") / 2
    should_round_up = (F.col("extra") > 0) & (midpoint <= F.col("target"))
    return draws.join(slice_offsets, ["source_key", "slice"]).withColumn(
        "copies", F.col("whole") + should_round_up.cast("long")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute a copy count for each row of `docs` (`doc_id`, `text`, `source`), given `weights` (`source`, `weight`).

    Adds `size` (word count, split on ASCII whitespace), `source_size`, the source's `target`, `rate`,
    `copies` and `taken` (size times copies). A source's sampled word count differs from its target by
    at most the tolerance or half a document, and the mix is deterministic for the same rows.

    Null is treated as its own source. A source with a missing, null or negative weight is not sampled,
    and multiple weights for a source are summed. A null or blank text has size 0 and is not sampled.
    Duplicate rows are all counted and rounded identically, and ties are broken by a hash of the row.
    Existing columns with the added names are overwritten, and empty input gives empty output.
    """
    row_hash = F.unhex(
        F.md5(
            F.format_string(
                "%s:%s:%s", "doc_id", F.xxhash64("source"), F.xxhash64("text")
            )
        )
    )
    source_key = F.expr("coalesce('=' || source, '') AS source_key")
    word_count = F.expr(
        r"bigint(coalesce(regexp_count(text, r'[^\x20\x09-\x0D]+'), 0)) AS size"
    )
    with Scratch(docs.sparkSession) as temp_store:
        distinct_docs = docs.groupBy(
            row_hash.alias("row_key"), source_key, word_count
        ).agg(F.count("*").alias("n_rows"))
        distinct_docs, n_documents = temp_store.keep_and_measure(distinct_docs)
        size_counts = temp_store.keep(
            distinct_docs.groupBy("source_key", "size").agg(F.sum("n_rows").alias("n"))
        )
        source_weights = weights.groupBy(source_key).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = size_counts.groupBy("source_key").agg(
            F.expr("sum(n * size) AS source_size")
        )
        sources = sources.join(source_weights, "source_key", "left")
        targets = _allocate_word_targets(
            temp_store.keep(
                sources.withColumn("weight", F.expr("greatest(weight, 0D)"))
            ),
            settings,
        )
        doc_rates = skew_safe_join(
            distinct_docs,
            _solve_tilts(size_counts, targets, settings, temp_store),
            ["source_key"],
        )
        doc_rates = doc_rates.withColumn(
            "rate", F.expr(f"if(size > 0, {_sampling_rate_sql(settings)}, 0D)")
        )
        plan = _round_to_copies(doc_rates, n_documents, settings.seed).selectExpr(
            "row_key",
            "size",
            "source_size",
            "target",
            "rate",
            "copies",
            "size * copies AS taken",
        )
        return join_results(docs, Scratch(docs.sparkSession).keep(plan), row_hash)


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Replicate each row of `docs` according to `plan_mix`, adding a zero-based `copy` index."""
    wrapped = docs.select("doc_id", "text", "source", F.struct("*").alias("doc"))
    sampled = plan_mix(wrapped, weights, settings).filter("copies > 0")
    sampled = sampled.selectExpr("doc", "explode(sequence(0, copies - 1)) AS copy")
    return sampled.select(
        F.col("doc").withField("copy", F.col("copy")).alias("doc")
    ).select("doc.*")
