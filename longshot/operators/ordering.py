"""Row numbers, running totals and top-N queries that avoid moving a whole table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from longshot.functions.basics import constant
from longshot.operators.joins import skew_safe_join
from longshot.runtime import checkpoint

Order = Sequence[Column | str]

# Number of low bits in which `monotonically_increasing_id` stores a row's offset within its partition.
_ROW_OFFSET_BITS = 33


def _range_partition(
    df: DataFrame, order_by: Order, id_col: str
) -> tuple[DataFrame, Column]:
    """Range-partition and sort the rows. Return them with an increasing `id_col`, plus a partition id expression.

    The checkpoint fixes the partition boundaries, which Spark would otherwise resample for every action.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = checkpoint(
        sorted_df.withColumn(id_col, F.monotonically_increasing_id())
    )
    return partitioned, F.shiftright(id_col, _ROW_OFFSET_BITS).cast("int")


def _compute_partition_offset(
    partitioned: DataFrame, partition_id: Column, agg_expr: Column
) -> Column:
    """Return the sum of `agg_expr` over all preceding partitions. Collects one value per partition to the driver."""
    totals = dict(partitioned.groupBy(partition_id).agg(agg_expr).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    return constant(list(offsets), "array<bigint>")[partition_id]


def add_global_row_number(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add consecutive 1-based row numbers across all rows. `order_by` must have no ties."""
    partitioned, partition_id = _range_partition(df, order_by, output_col)
    offset = _compute_partition_offset(partitioned, partition_id, F.count("*"))
    return partitioned.withColumn(
        output_col, offset + F.col(output_col) % (1 << _ROW_OFFSET_BITS) + 1
    )


def add_running_total(
    df: DataFrame, order_by: Order, count_col: str, output_col: str
) -> DataFrame:
    """Add a running total of `count_col`, which must contain non-null integers. `order_by` must have no ties."""
    partitioned, partition_id = _range_partition(df, order_by, output_col)
    offset = _compute_partition_offset(partitioned, partition_id, F.sum(count_col))
    return partitioned.withColumn(
        output_col,
        offset
        + F.sum(count_col).over(Window.partitionBy(partition_id).orderBy(output_col)),
    )


def add_group_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add 1-based row numbers within each group. Scales to groups of any size."""
    numbered = add_global_row_number(df, [*group_cols, *order_by], output_col)
    group_starts = numbered.groupBy(*group_cols).agg(F.min(output_col).alias("_first"))
    return (
        skew_safe_join(numbered, group_starts, group_cols)
        .withColumn(output_col, F.col(output_col) - F.col("_first") + 1)
        .drop("_first")
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int, output_col: str
) -> DataFrame:
    """Return the first `n` rows of each group, with 1-based row numbers in `output_col`.

    Intended for `n` up to 1,000. Spark also applies such a limit before the shuffle, so each task
    emits at most `n` rows per group and the window never has to process a large group in full.
    """
    ranked = df.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked.filter(f"{output_col} <= {n}").withColumn(
        output_col, F.expr(f"bigint({output_col})")
    )
