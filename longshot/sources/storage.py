"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession


class Location:
    """A path on local disk, HDFS or an object store, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def parquet_columns(self) -> set[str] | None:
        """Return the first data file's columns, including partition columns, or None if there are no data files."""
        files = self._files.listFiles(self._path, True)
        root = self.qualified()
        while files.hasNext():
            status = files.next()
            parts = status.getPath().toString().removeprefix(root).split("/")
            if not any(part.startswith(("_", ".")) for part in parts):
                reader = getattr(
                    self._spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
                )
                footer = reader.readFooter(
                    self._spark._jsc.hadoopConfiguration(), status
                )
                schema_text = footer.getFileMetaData().getSchema().toString()
                partition_columns = (
                    part.partition("=")[0] for part in parts if "=" in part
                )
                return {
                    *re.findall(r"^  \w+ \S+ ([^\s;]+)", schema_text, re.MULTILINE),
                    *partition_columns,
                }
        return None

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(
                f"Another writer has already made {self._path.toString()}"
            )

    def remove_on_exit(self) -> None:
        """Delete the path on exit. Use only for a uniquely named temporary folder just created by this run."""
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the path recursively. Use only for a uniquely named temporary folder created by this run."""
        self._files.delete(self._path, True)


class Journal:
    """An append-only log of JSON entries in a folder, numbered from 1. Each append is atomic.

    Only one writer is supported at a time: an append fails if another writer has appended since
    the journal was opened.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        upper_bound = 1
        while self._entry(upper_bound).exists():
            upper_bound *= 2
        self.length = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda entry_no: not self._entry(entry_no).exists(),
        )

    def _entry(self, entry_no: int) -> Location:
        return Location(self._spark, f"{self._folder}/{entry_no:010d}.json")

    def read(self, entry_no: int | None = None) -> dict:
        """Read an entry, defaulting to the latest. Return an empty dictionary if the journal is empty."""
        entry_no = self.length if entry_no is None else entry_no
        return json.loads(self._entry(entry_no).read_text()) if entry_no else {}

    def add(self, entry: dict) -> None:
        self._entry(self.length + 1).create_text(json.dumps(entry))
        self.length += 1
