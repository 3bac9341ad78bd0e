"""Folders of tables, each stored as `<name>.parquet`, `<name>.csv` or both."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from longshot.runtime import (
    new_shared_path,
    run_concurrently,
    create_local_df,
    ensure_parallelism,
    store,
)
from longshot.schemas import DECLARED_SCHEMAS
from longshot.sources.storage import Location

log = logging.getLogger(__name__)

FORMATS = ("parquet", "csv")

# Quotes are escaped by doubling, and spaces and carriage returns are preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Cap the file size, because CSV files with quoted line breaks cannot be split across tasks.
_CSV_ROWS_PER_FILE = 1_000_000


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    missing_ok: bool = False,
) -> DataFrame:
    """Read CSV files, resolving columns by header name.

    Columns in `schema` get their declared types regardless of position, and others remain strings.
    Without a schema, all types are inferred. A malformed value fails the read. A missing path also
    fails, unless `missing_ok` is set and a schema is given, in which case an empty DataFrame is returned.
    """
    if not Location(spark, path).exists():
        if missing_ok and schema is not None:
            log.warning("%s is missing and is read as empty", path)
            return create_local_df(spark, [], schema.toDDL())
        raise FileNotFoundError(f"Missing input: {path}")
    reader = spark.read.options(
        **_CSV_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    if schema is None:
        return reader.csv(path, inferSchema=True)
    header_schema = reader.csv(path).schema
    typed_fields = [
        schema[field.name] if field.name in schema.names else field
        for field in header_schema
    ]
    return reader.csv(path, schema=StructType(typed_fields))


@dataclass(frozen=True)
class SavedTable:
    """A table read back after writing, with its size in each format. Sizes are 0 if the write was skipped."""

    rows: DataFrame
    parquet_bytes: int = 0
    csv_bytes: int = 0

    @property
    def was_written(self) -> bool:
        return self.parquet_bytes > 0


class TableFolder:
    """The tables under one path. `folder["seedings"]` reads a table's declared columns."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def path_of(self, name: str, file_format: str = "parquet") -> str:
        return f"{self.path}/{name}.{file_format}"

    def _find(self, name: str) -> str | None:
        """Return a table's path, if any. Also try without the `raw_` prefix, which ingest omits for provider tables."""
        paths = (
            self.path_of(candidate, file_format)
            for candidate in (name, name.removeprefix("raw_"))
            for file_format in FORMATS
        )
        return next(
            (path for path in paths if Location(self.spark, path).exists()), None
        )

    def require(self, *names: str) -> None:
        """Fail fast if any tables are missing, listing all of them in the error."""
        missing = [name for name in names if self._find(name) is None]
        if missing:
            raise FileNotFoundError(
                f"Missing input in {self.path}: {', '.join(missing)}"
            )

    def __getitem__(self, name: str) -> DataFrame:
        path = self._find(name)
        if path and path.endswith(".parquet"):
            # Check for missing declared columns, which Spark would silently read as null.
            stored_columns = (
                Location(self.spark, path).parquet_columns()
                or DECLARED_SCHEMAS[name].names
            )
            if missing_columns := sorted(
                set(DECLARED_SCHEMAS[name].names) - set(map(str.lower, stored_columns))
            ):
                raise ValueError(f"{path} has no column {', '.join(missing_columns)}")
            df = self.spark.read.schema(DECLARED_SCHEMAS[name]).parquet(path)
        else:
            df = self.read_as_stored(name).select(DECLARED_SCHEMAS[name].names)
        return ensure_parallelism(df, "response_id") if name == "api_responses" else df

    def read_as_stored(self, name: str, file_format: str | None = None) -> DataFrame:
        """Read a table with the columns stored in its files, preferring Parquet if no format is given."""
        self.require(name)
        path = self.path_of(name, file_format) if file_format else self._find(name)
        if path.endswith(".parquet"):
            return self.spark.read.parquet(path)
        return scan_csv(self.spark, path, DECLARED_SCHEMAS.get(name))

    def write_parquet(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, even if `df` is empty, and read it back."""
        return store(df, self.path_of(name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write multiple tables concurrently with `write_parquet`."""
        writes = {
            name: partial(self.write_parquet, name, df) for name, df in tables.items()
        }
        return run_concurrently(self.spark, writes)

    def write_csv_parquet(
        self, name: str, df: DataFrame, made_from: DataFrame | None = None
    ) -> SavedTable:
        """Overwrite a table in both Parquet and CSV. If `df` is empty, skip the write and keep existing files.

        The CSV is written from the Parquet output, so `df` is computed once and the two are consistent.
        If `df` has one row per row of a DataFrame that is cheaper to compute, pass that as `made_from`
        to use it for the emptiness check instead.
        """
        if (df if made_from is None else made_from).isEmpty():
            log.warning("%s has no rows and was not written", name)
            return SavedTable(df.limit(0))
        parquet_df = self.write_parquet(name, df)
        writer = parquet_df.write.options(
            **_CSV_DIALECT,
            lineSep="\n",
            emptyValue="",
            maxRecordsPerFile=_CSV_ROWS_PER_FILE,
        )
        writer.mode("overwrite").csv(self.path_of(name, "csv"))
        saved = SavedTable(
            parquet_df,
            *(
                Location(self.spark, self.path_of(name, file_format)).size_in_bytes()
                for file_format in FORMATS
            ),
        )
        log.info(
            "Wrote %s/%s: %d bytes of Parquet, %d of CSV",
            self.path,
            name,
            saved.parquet_bytes,
            saved.csv_bytes,
        )
        return saved


def resolve_output_folder(
    spark: SparkSession, target: str | None, prefix: str
) -> TableFolder:
    """Return a job's output folder: `target` if given, otherwise a new path in the shared folder."""
    return TableFolder(spark, target or new_shared_path(spark, prefix))
