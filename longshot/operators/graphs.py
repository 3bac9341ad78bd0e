"""Resolve chains and connected components of any size in a logarithmic number of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.operators.joins import skew_safe_join
from longshot.operators.reshaping import union_by_name
from longshot.runtime import materialize_and_count


def resolve_chains(
    edges: DataFrame,
    node_column: str,
    successor_column: str,
    totals: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `chain_end`, the terminal node of each node's successor chain, and sum `totals` along the chain.

    `edges` must have one row per node in each `within` group. A chain ends at a node that has
    no successor or no row. If it reaches a cycle, its end and totals are null.

    Uses pointer jumping: in each iteration, an unresolved node adopts its target's pointer and adds
    its totals, doubling the distance covered. Once an iteration resolves no nodes, only cycles and
    the paths leading into them remain.
    """
    initial_state = edges.selectExpr(
        "*",
        f"coalesce({successor_column}, {node_column}) AS chain_end",
        f"{successor_column} IS NULL AS arrived",
    )
    state, n_unresolved = materialize_and_count(initial_state, "NOT arrived")
    resolved_dfs, prev_n_unresolved = [], None
    while n_unresolved not in (0, prev_n_unresolved):
        pointers = union_by_name([*resolved_dfs, state]).selectExpr(
            *within,
            f"struct(chain_end, arrived, {', '.join(totals)}) AS onward",
            f"{node_column} AS chain_end",
        )
        next_state = skew_safe_join(
            state.filter("NOT arrived"), pointers, [*within, "chain_end"]
        ).withColumns(
            {
                "chain_end": F.coalesce("onward.chain_end", "chain_end"),
                "arrived": F.expr("coalesce(onward.arrived, true)"),
                **{
                    total: F.expr(f"{total} + coalesce(onward.{total}, 0)")
                    for total in totals
                },
            }
        )
        resolved_dfs.append(state.filter("arrived"))
        prev_n_unresolved = n_unresolved
        state, n_unresolved = materialize_and_count(
            next_state.drop("onward"), "NOT arrived"
        )
    null_if_unresolved = {
        name: F.when(F.col("arrived"), F.col(name)) for name in ("chain_end", *totals)
    }
    return (
        union_by_name([*resolved_dfs, state])
        .withColumns(null_if_unresolved)
        .drop("arrived")
    )


def _with_min_neighbour(edges: DataFrame, node_column: str) -> DataFrame:
    """Add `least`, the minimum neighbour of the node in `node_column`, or null if it has no smaller neighbour."""
    min_neighbours = edges.groupBy(F.col("high").alias(node_column)).agg(
        F.min("low").alias("least")
    )
    return skew_safe_join(edges, min_neighbours, [node_column])


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to its `root`, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until no edge changes. Neither step adds edges or collects a node's
    neighbours in a single task.
    """
    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    state, n_changed = materialize_and_count(
        oriented_edges.filter("high != low").distinct(), "true"
    )
    while n_changed:
        large_star = _with_min_neighbour(state, "low").selectExpr(
            "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
        )
        small_star = (
            _with_min_neighbour(large_star, "high")
            .selectExpr(
                "if(low = least, high, low) AS high",
                "least AS low",
                "moved OR low != least AS moved",
            )
            .groupBy("high", "low")
            .agg(F.bool_or("moved").alias("moved"))
        )
        state, n_changed = materialize_and_count(small_star, "moved")
    return state.selectExpr("high AS node", "low AS root")
