"""DataFrame helpers for pipeline steps that process full document text."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from longshot.functions.basics import quoted
from longshot.runtime import new_shared_path
from longshot.sources.storage import Location

# Applied while writing a temp table. The table survives executor loss, so its shuffle files can be
# deleted immediately. Small Arrow batches leave memory headroom for Python when the JVM heap is full.
_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def row_key() -> Column:
    """Return a 16-byte key that distinguishes documents even when `doc_id` is null or duplicated."""
    return F.unhex(F.md5(F.format_string("%s:%s", "doc_id", F.xxhash64("text"))))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` as top-level columns, replacing columns with the same names."""
    field_names = df.select(struct_col.alias("result")).select("result.*").columns
    passthrough_cols = map(quoted, df.drop(*field_names).columns)
    return df.select(
        F.struct(*passthrough_cols).alias("given"), struct_col.alias("result")
    ).select("given.*", "result.*")


def join_results(
    docs: DataFrame, results: DataFrame, join_key: Column | None = None
) -> DataFrame:
    """Left join `results`, which must have one row per `row_key`, onto the documents."""
    passthrough_cols = map(quoted, docs.drop(*results.drop("row_key").columns).columns)
    keyed_docs = docs.select(
        (row_key() if join_key is None else join_key).alias("row_key"),
        F.struct(*passthrough_cols).alias("given"),
    )
    return keyed_docs.join(results, "row_key", "left").select(
        "given.*", *results.drop("row_key").columns
    )


def count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class Scratch:
    """Intermediate tables in a new folder of their own under `spark.checkpoint.dir`.

    The folder goes at the end of a `with` block, or else when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_shared_path(spark, "scratch")
        self._n_tables = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        Location(self._spark, self._folder).remove()

    def keep(self, df: DataFrame) -> DataFrame:
        self._n_tables += 1
        path = f"{self._folder}/{self._n_tables}"
        with _override_conf(self._spark, _WRITE_CONF):
            df.write.parquet(path, compression="zstd")
        Location(self._spark, self._folder).remove_on_exit()
        return self._spark.read.schema(df.schema).parquet(path)

    def keep_and_measure(
        self, df: DataFrame, agg_expr: str = "count(*)"
    ) -> tuple[DataFrame, Any]:
        """Materialize `df` and compute the SQL aggregate `agg_expr` during the write. A null result becomes 0."""
        observation = Observation()
        materialized = self.keep(
            df.observe(observation, F.expr(agg_expr).alias("value"))
        )
        return materialized, observation.get["value"] or 0
