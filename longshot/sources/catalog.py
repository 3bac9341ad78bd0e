"""Named tables in the session's catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from longshot.sources.storage import Location


class Database:
    """A catalog database whose tables are stored as Parquet under `folder`."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self._spark = spark
        self._name = name
        self._folder = Location(spark, folder).qualified()
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER({name}) LOCATION {folder}",
            name=name,
            folder=self._folder,
        )

    def __getitem__(self, table: str) -> DataFrame:
        return self._spark.table(f"{self._name}.{table}")

    def publish(self, table: str, df: DataFrame) -> None:
        """Create or replace a table."""
        df.write.saveAsTable(
            f"{self._name}.{table}",
            "parquet",
            "overwrite",
            path=f"{self._folder}/{table}",
        )

    def table_names(self) -> set[str]:
        tables = self._spark.sql("SHOW TABLES IN IDENTIFIER({name})", name=self._name)
        return {table.tableName for table in tables.collect() if not table.isTemporary}
