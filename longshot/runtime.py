"""Helpers for materializing intermediate results and running independent steps concurrently.

Intermediate data is written to the shared folder set by `spark.checkpoint.dir`, so it survives
executor loss.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from longshot.sources.storage import Location

log = logging.getLogger(__name__)

T = TypeVar("T")

MAX_CONCURRENT_STEPS = 8
TARGET_TASKS_PER_CORE = 4


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions may leave it unconfigured."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="longshot-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for jobs without an explicit target."""
    return f"{get_shared_folder(spark)}/longshot/{prefix}-{uuid.uuid4().hex}"


def new_fallback_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a `new_shared_path` for persistent output, warning that checkpoint cleanup will delete it."""
    folder = new_shared_path(spark, prefix)
    log.warning(
        "No folder was given, so %s is used; it goes whenever checkpoints are cleared",
        folder,
    )
    return folder


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize `frame` and truncate its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def store(frame: DataFrame, path: str) -> DataFrame:
    """Write `frame` as Parquet, overwriting existing output, and read it back."""
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_temp_table(frame: DataFrame) -> DataFrame:
    """Truncate lineage by writing a temporary table that is deleted when the application exits.

    Use this in iterative algorithms: a written table has accurate size statistics, whereas a
    checkpoint inherits an estimate that is squared by every self-join.
    """
    path = new_shared_path(frame.sparkSession, "scratch")
    materialized_df = store(frame, path)
    Location(frame.sparkSession, path).remove_on_exit()
    return materialized_df


def materialize_and_count(frame: DataFrame, condition: str) -> tuple[DataFrame, int]:
    """Materialize one iteration in the shared folder, counting rows matching `condition` in the same pass."""
    observation = Observation()
    materialized_df = materialize_temp_table(
        frame.observe(observation, F.expr(f"count_if({condition}) AS n"))
    )
    return materialized_df, observation.get["n"]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` for the duration of a `with` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def ensure_parallelism(frame: DataFrame, partition_key: str) -> DataFrame:
    """Repartition CPU-intensive input across all cores, unless the scan already has enough partitions.

    Spark sizes input partitions by compressed bytes, and a few compressed megabytes can hold a
    large amount of text to parse.
    """
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    n_partitions = 0 if frame.isStreaming else frame.rdd.getNumPartitions()
    return (
        frame
        if n_partitions >= TARGET_TASKS_PER_CORE * n_cores
        else frame.repartition(max(n_cores, n_partitions), partition_key)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of parameters or model output without launching any Spark tasks."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent steps concurrently, so straggler tasks in one step do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}
