"""Versioned Parquet tables with atomic commits, for jobs that merge into their own previous output."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from longshot.runtime import create_local_df
from longshot.sources.storage import Journal, Location


class VersionedTable:
    """A table backed by a journal that lists the data folders of each version.

    New rows are always written to a new folder and become visible only once it is committed to the
    journal, so an interrupted write leaves the previous version intact. Each version has a `note`,
    commit metadata that lets a job record its progress atomically with the data. Folders of earlier
    versions are never deleted.

    `partition_by` names an integer column such as the season. Rows are partitioned by its value
    modulo 100, which caps the table at 100 partitions regardless of the input values.
    """

    def __init__(
        self, spark: SparkSession, folder: str, partition_by: str | None = None
    ):
        self._spark = spark
        self._folder = folder
        self.partition_by = partition_by
        self._journal = Journal(spark, f"{folder}/journal")
        self._current = self._journal.read()

    @property
    def version(self) -> int:
        """The number of committed writes; 0 if the table does not exist yet."""
        return self._journal.length

    @property
    def note(self) -> dict:
        return self._current.get("note", {})

    @property
    def parts(self) -> dict[str, str]:
        """The current version's data folders, keyed by partition value or by the version that wrote them."""
        return self._current.get("parts", {})

    def read(
        self, partitions: Iterable[int] | None = None, version: int | None = None
    ) -> DataFrame:
        entry = self._current if version is None else self._journal.read(version)
        if not entry:
            raise FileNotFoundError(f"No table has been written to {self._folder}")
        schema = StructType.fromJson(entry["schema"])
        parts = entry["parts"]
        selected = (
            parts.keys() if partitions is None else parts.keys() & map(str, partitions)
        )
        if not selected:
            return create_local_df(self._spark, [], schema.toDDL())
        return self._spark.read.schema(schema).parquet(
            *(f"{self._folder}/{parts[part]}" for part in sorted(selected))
        )

    def partition(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return F.pmod(self.partition_by, F.lit(100))

    def partitions_of(self, df: DataFrame) -> list[int] | None:
        """Return the distinct partition values in `df`, or None (read everything) if the table is unpartitioned."""
        if self.partition_by is None:
            return None
        return [row[0] for row in df.select(self.partition()).distinct().collect()]

    def replace(self, df: DataFrame, **note: object) -> None:
        """Overwrite the partitions present in `df`, or the whole table if it is unpartitioned."""
        existing_parts = self.parts if self.partition_by else {}
        self._commit(df, existing_parts | self._write(df), note)

    def append(self, df: DataFrame, **note: object) -> None:
        if self.partition_by:
            raise ValueError("A partitioned table changes by replacing partitions")
        self._commit(df, self.parts | self._write(df), note)

    def _write(self, df: DataFrame) -> dict[str, str]:
        folder = f"data/{self.version + 1}-{uuid.uuid4().hex}"
        path = f"{self._folder}/{folder}"
        if self.partition_by is None:
            df.write.parquet(path)
            return {str(self.version + 1): folder}
        # Rebalance so that small partitions get a single file and large ones are split across tasks.
        df.withColumn("part", self.partition()).hint("rebalance", "part").write.parquet(
            path, partitionBy="part"
        )
        partition_dirs = (
            child
            for child in Location(self._spark, path).children()
            if child.startswith("part=")
        )
        return {
            child.removeprefix("part="): f"{folder}/{child}" for child in partition_dirs
        }

    def _commit(self, df: DataFrame, parts: dict[str, str], note: dict) -> None:
        entry = {
            "schema": df.schema.toNullable().jsonValue(),
            "parts": parts,
            "note": note,
        }
        self._journal.add(entry)
        self._current = entry
