"""Shared streaming infrastructure: the file source, query execution and idempotent sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from longshot.operators.merging import get_latest_by_key
from longshot.runtime import cached, run_concurrently, create_local_df, store
from longshot.schemas import RAW_SCHEMAS
from longshot.sources.storage import Location
from longshot.sources.versioned import VersionedTable

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Number of salt buckets per key in the first deduplication stage.
_NUM_SALT_BUCKETS = 64

# A keyed table is compacted once it has this many change batches.
MAX_CHANGE_FOLDERS = 24


@dataclass(frozen=True)
class StreamConfig:
    """Streaming job settings. A job processes the available data and exits unless `poll_seconds` is set.

    `state_partitions` is fixed by a job's first run on a target. Every batch checkpoints every state
    partition, so the default is one per core unless the session sets its shuffle partitions explicitly.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None
    state_partitions: int | None = None


@contextmanager
def _override_state_partitions(
    spark: SparkSession, wanted: int | None
) -> Iterator[None]:
    """Temporarily override the shuffle partition count. Queries started in this block keep a copy of the setting."""
    previous = spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
    spark.conf.set(
        _SHUFFLE_PARTITIONS_KEY,
        wanted or previous or spark.sparkContext.defaultParallelism,
    )
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)
        else:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, previous)


def deduplicate_stream(df: DataFrame, key: Sequence[str], id_column: str) -> DataFrame:
    """Deduplicate a stream by key over its entire lifetime.

    Streaming deduplication has no map-side aggregation, so a hot key would overload a single task.
    Salting by `id_column` in the first stage leaves only a few duplicates for the second.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(id_column), F.lit(_NUM_SALT_BUCKETS))
    )
    return (
        salted.dropDuplicates([*key, "_salt"]).drop("_salt").dropDuplicates(list(key))
    )


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a log of micro-batch changes.

    An upsert appends only the batch's changes, so its cost does not grow with the table. Reads return
    the latest change per key or, if `totals` is given, apply those aggregates to all of the key's
    changes. The change log is compacted periodically.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        totals: Sequence[Column] = (),
        max_change_folders: int = MAX_CHANGE_FOLDERS,
    ):
        self.changes = VersionedTable(spark, folder)
        self._key = key
        self._totals = totals
        self._max_change_folders = max_change_folders

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.changes.note.get("batch_id", -1):
            # The batch is already committed, but Spark only saves its state if it is fully consumed.
            batch_df.write.mode("overwrite").format("noop").save()
            return
        self.changes.append(
            batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
            batch_id=batch_id,
        )
        if len(self.changes.parts) >= self._max_change_folders:
            self.changes.replace(self._folded(), batch_id=batch_id)

    def _folded(self) -> DataFrame:
        changes_df = self.changes.read()
        if len(self.changes.parts) == 1:
            return changes_df
        if self._totals:
            return changes_df.groupBy(*self._key).agg(
                *self._totals, F.max("batch_id").alias("batch_id")
            )
        return get_latest_by_key(changes_df, self._key, ["batch_id"]).select(
            changes_df.columns
        )

    def read(self) -> DataFrame:
        return self._folded().drop("batch_id")


class StreamRun:
    """Manages a job's streaming queries. Register the sinks, call `run`, then `read` their output."""

    def __init__(self, spark: SparkSession, target: str, pace: StreamConfig):
        self._spark = spark
        self._target = target
        self._pace = pace
        self._writers: dict[str, DataStreamWriter] = {}
        self._readers: dict[str, Callable[[], DataFrame]] = {}

    def watch(self, source: str, table: str) -> DataFrame:
        """Read a raw table as a stream using its declared schema."""
        if not Location(self._spark, f"{source}/{table}.parquet").exists():
            raise FileNotFoundError(f"Missing input in {source}: {table}.parquet")
        reader = self._spark.readStream.schema(RAW_SCHEMAS[table])
        if self._pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._pace.files_per_batch)
        # A glob lets the path match either a single file or a folder. Raise maxFileAge because by
        # default Spark ignores files more than a week older than the latest one.
        return reader.option("maxFileAge", "36500d").parquet(
            f"{source}/{{{table}}}.parquet"
        )

    def upsert_into(
        self, name: str, aggregated_df: DataFrame, key: Sequence[str]
    ) -> None:
        """Upsert the latest value for each key of a streaming aggregation into table `name`."""
        table = KeyedTable(self._spark, f"{self._target}/{name}", key)
        self._writers[name] = aggregated_df.writeStream.outputMode(
            "update"
        ).foreachBatch(table.upsert)
        self._readers[name] = lambda: (
            table.read()
            if table.changes.version
            else self._no_rows(aggregated_df.schema)
        )

    def append_to(self, name: str, df: DataFrame) -> None:
        """Append every row to table `name` exactly once."""
        path = f"{self._target}/{name}"
        self._writers[name] = df.writeStream.format("parquet").option("path", path)
        self._readers[name] = lambda: self._spark.read.schema(df.schema).parquet(path)

    def each_batch(
        self, name: str, df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Register a foreachBatch sink, in which Spark can split skewed join keys. `write_batch` must be idempotent."""
        self._writers[name] = df.writeStream.foreachBatch(write_batch)

    def fan_out(
        self,
        name: str,
        df: DataFrame,
        route: Callable[[DataFrame], dict[str, DataFrame]],
    ) -> None:
        """Read the stream once and append to each of the tables returned by `route`.

        Each batch writes to its own partition in every table and overwrites it on replay.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                batch_df.count()
                outputs = {
                    f"{self._target}/{table}/batch_id={batch_id}": output
                    for table, output in route(batch_df).items()
                }
                run_concurrently(
                    batch_df.sparkSession,
                    {
                        path: partial(store, output, path)
                        for path, output in outputs.items()
                    },
                )

        def read_table(table: str, schema: StructType) -> DataFrame:
            path = f"{self._target}/{table}"
            if not Location(self._spark, path).exists():
                return self._no_rows(schema)
            return self._spark.read.schema(schema).parquet(path).select(schema.names)

        self.each_batch(name, df, write_batch)
        self._readers |= {
            table: partial(read_table, table, output.schema)
            for table, output in route(df).items()
        }

    def _no_rows(self, schema: StructType) -> DataFrame:
        return create_local_df(self._spark, [], schema.toNullable().toDDL())

    def run(self) -> None:
        """Start all queries and await termination. If one fails, stop the others and raise its error."""
        poll_seconds = self._pace.poll_seconds
        trigger = (
            {"processingTime": f"{poll_seconds} seconds"}
            if poll_seconds
            else {"availableNow": True}
        )
        queries = []
        try:
            with _override_state_partitions(self._spark, self._pace.state_partitions):
                for name, writer in self._writers.items():
                    checkpoint_path = f"{self._target}/checkpoints/{name}"
                    queries.append(
                        writer.option("checkpointLocation", checkpoint_path)
                        .trigger(**trigger)
                        .start()
                    )
            running = queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()

    def read(self, name: str) -> DataFrame:
        return self._readers[name]()
