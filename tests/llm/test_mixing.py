from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from longshot.llm.mixing import mix_sources, plan_mix, assign_round_robin_weights
from longshot.runtime import create_local_df
from tests.comparing import collect_sorted_rows

COLUMNS = "doc_id bigint, text string, source string"


def weights(spark, rows):
    return create_local_df(spark, rows, "source string, weight double")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = ["B"] * 60 + ["a"] * 1500 + ["é"] * 900 + [None] * 1000
    rows = [
        (i, "w " * int(rng.lognormvariate(3, 1)), source)
        for i, source in enumerate(sources)
    ]
    return create_local_df(
        spark, [*rows, (-1, None, "a"), (-2, "w\n" * 20_000, "a")], COLUMNS
    ).repartition(3)


@pytest.fixture(scope="module")
def plan(docs):
    return (
        plan_mix(docs, assign_round_robin_weights(docs))
        .toPandas()
        .fillna({"source": "null"})
        .set_index("doc_id")
    )


def test_round_robin_weights_follow_code_point_order_with_nulls_last(docs):
    assert dict(assign_round_robin_weights(docs).collect()) == {
        "B": 3,
        "a": 1,
        "é": 2,
        None: 3,
    }


def test_capped_source_shortfall_is_redistributed(plan):
    sources = plan.groupby("source")[["source_size", "target"]].first()
    assert sources.target.sum() == pytest.approx(1.5 * plan["size"].sum())
    is_capped = sources.target == 2 * sources.source_size
    assert (
        is_capped["B"]
        and not is_capped["a"]
        and (sources.target <= 2 * sources.source_size).all()
    )
    for source, weight in {"é": 2, "null": 3}.items():
        expected_target = min(
            weight * sources.target["a"], 2 * sources.source_size[source]
        )
        assert sources.target[source] == pytest.approx(expected_target)


def test_sampling_rates_are_exponentially_tilted_and_copies_meet_targets(plan):
    assert (
        plan.copies.between(0, 2).all() and ((plan.copies - plan.rate).abs() < 1).all()
    )
    assert plan.loc[-1, ["size", "copies"]].tolist() == [0, 0]
    for _, group in plan.groupby("source"):
        target = group.target.iloc[0]
        uncapped = group[(group.rate < 2) & (group.rate > 1e-100)]
        assert (group.rate * group["size"]).sum() == pytest.approx(target, rel=1e-3)
        assert abs(group.taken.sum() - target) <= max(uncapped["size"], default=0) / 2
        assert (uncapped.rate.map(math.log) / uncapped["size"]).round(9).nunique() <= 1


def test_mix_is_independent_of_partitioning(docs, plan):
    mixed_df = mix_sources(
        docs.repartition(7, "text"), assign_round_robin_weights(docs)
    )
    assert collect_sorted_rows(mixed_df, "doc_id", "copy") == sorted(
        (i, copy) for i, n in plan.copies.items() for copy in range(n)
    )


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (2, "d e f", "unweighted"),
        (3, "g", "y"),
        (4, "", "z"),
    ]
    docs = create_local_df(spark, rows, COLUMNS).withColumns(
        {"size": F.lit("mine"), "weight": F.lit(9)}
    )
    plan_df = plan_mix(
        docs,
        weights(
            spark, [("x", 1.0), ("x", 1.0), ("y", None), ("z", 5.0), ("absent", 1.0)]
        ),
    )
    assert collect_sorted_rows(
        plan_df, "doc_id", "size", "target", "taken", "weight"
    ) == [
        (None, 1, 10.0, 2, 9),
        *[(1, 2, 10.0, 4, 9)] * 2,
        (2, 3, 0.0, 0, 9),
        (3, 1, 0.0, 0, 9),
        (4, 0, 0.0, 0, 9),
    ]


def test_empty_input_returns_empty_mix(spark):
    docs = create_local_df(spark, [], COLUMNS)
    assert mix_sources(docs, assign_round_robin_weights(docs)).count() == 0
