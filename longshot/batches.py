"""Matrix operations on a DataFrame's Arrow batches, for sums that would need hundreds of SQL aggregates."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import longshot

# Pickle task functions by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(longshot)

T = TypeVar("T")

# Approximate limit on partial results merged per task, and the maximum collected to the driver.
FAN_IN = 64


def to_matrix(batch: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert the given columns to a matrix of doubles, with nulls as NaN."""
    return np.column_stack(
        [batch[name].to_numpy(zero_copy_only=False) for name in columns]
    ).astype(float, copy=False)


def build_nullable_batch(
    columns: Mapping[str, pa.Array], schema: pa.Schema
) -> pa.RecordBatch:
    """Build a record batch with `schema`, filling fields missing from `columns` with nulls."""
    n_rows = len(next(iter(columns.values())))
    arrays = [
        columns[field.name] if field.name in columns else pa.nulls(n_rows, field.type)
        for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)


def sum_batches(
    df: DataFrame,
    map_batch: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `map_batch` to each batch of `df` and sum the resulting arrays of the given `shape`.

    Each task computes a partial sum and Spark aggregates these, so only one array is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(map_batch, batches), np.zeros(shape))
        yield pa.record_batch({"place": np.arange(total.size), "total": total.ravel()})

    sums = (
        df.mapInArrow(sum_partition, "place bigint, total double")
        .groupBy("place")
        .sum("total")
        .toArrow()
    )
    result = np.zeros(shape)
    result.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return result


def tree_aggregate_batches(
    df: DataFrame,
    map_batch: Callable[[pa.RecordBatch], T],
    merge: Callable[[T, T], T],
    zero_value: T,
) -> T:
    """Apply `map_batch` to each batch of `df`, merge within partitions, then tree-reduce across partitions.

    Results must contain only built-in and NumPy types.
    """

    def reduce_partitions(
        input_df: DataFrame, get_values: Callable[[pa.RecordBatch], list[T]]
    ) -> DataFrame:
        def reduce_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            merged = reduce(
                merge,
                (value for batch in batches for value in get_values(batch)),
                zero_value,
            )
            yield pa.record_batch({"result": [pickle.dumps(merged)]})

        return input_df.mapInArrow(reduce_batches, "result binary")

    partials_df, n_partitions = (
        reduce_partitions(df, lambda batch: [map_batch(batch)]),
        df.rdd.getNumPartitions(),
    )
    while n_partitions > FAN_IN:
        n_partitions = -(-n_partitions // FAN_IN)
        repartitioned_df = partials_df.withColumn(
            "task", F.spark_partition_id()
        ).repartition(n_partitions, "task")
        partials_df = reduce_partitions(
            repartitioned_df,
            lambda batch: list(map(pickle.loads, batch["result"].to_pylist())),
        )
    return reduce(
        merge, (pickle.loads(row.result) for row in partials_df.collect()), zero_value
    )
