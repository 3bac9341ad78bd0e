"""Line-by-line parsing and validation of CSV files delivered by the results source.

A delivery is one row containing an entire file. Column order varies between files, so each is
parsed using its own header.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from longshot.functions.basics import matches
from longshot.functions.csv_text import (
    CSV_INTEGER,
    CSV_NUMBER,
    split_fields,
    split_lines,
)
from longshot.schemas import INTEGER, RAW_SCHEMAS, drop_fields

LINE_ORDER = ("landed_at", "file_id", "line_no")
LINES_PER_CHUNK = 5_000


@dataclass(frozen=True)
class FileSpec:
    """The expected schema and non-nullable key columns for one kind of file."""

    name: str
    schema: StructType
    key: tuple[str, ...]


RESULT_FILE_SPEC = FileSpec(
    "results",
    drop_fields(RAW_SCHEMAS["game_results"], "row_id", "league_id", "received_at"),
    ("season", "w_team_id", "l_team_id"),
)
TEAM_FILE_SPEC = FileSpec(
    "teams", drop_fields(RAW_SCHEMAS["team_list"], "league_id"), ("team_id",)
)


def _split_into_chunks(deliveries: DataFrame) -> DataFrame:
    """Split files into chunks of `lines`, each with its `lines_before` offset and its file's `header_line`.

    Chunks are repartitioned so that multiple tasks can validate one very large file.
    """
    offsets_sql = f"sequence(0, size(lines) - 1, {LINES_PER_CHUNK})"
    chunk_sql = f"struct(start AS lines_before, slice(lines, start + 1, {LINES_PER_CHUNK}) AS lines)"
    metadata_columns = deliveries.drop("file_text").columns
    return (
        deliveries.filter("file_text IS NOT NULL")
        .withColumn("lines", split_lines("file_text"))
        .selectExpr(
            *metadata_columns,
            "lines[0] AS header_line",
            f"inline(transform({offsets_sql}, start -> {chunk_sql}))",
        )
        .repartition("file_id", "lines_before")
        .withColumn("header", split_fields("header_line"))
    )


def _explode_lines(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per non-empty line, with a 1-based `line_no`, `line_text` and `fields`."""
    return (
        chunks.selectExpr("*", "posexplode_outer(lines) AS (line_no, line_text)")
        .filter("line_text != ''")
        .withColumns(
            {
                "line_no": F.expr("lines_before + line_no + 1L"),
                "fields": split_fields("line_text"),
            }
        )
    )


def validate_lines(deliveries: DataFrame, spec: FileSpec) -> DataFrame:
    """Validate each non-empty data line, returning its text and either its typed values or a `problem`.

    The problem is 'shape' for an unclosed quote or a wrong field count, 'type' for a non-integer in an
    integer column, and 'key' for an empty key column. Empty fields and missing columns are null.
    """
    names = spec.schema.names
    positions_sql = ", ".join(
        f"int(array_position(header, '{name}')) - 1 AS {name}" for name in names
    )
    metadata_columns = ("file_id", "league_id", "landed_at")
    chunks = _split_into_chunks(deliveries.filter(F.col("file_kind") == spec.name))
    untyped_lines = (
        _explode_lines(
            chunks.selectExpr(
                "*", "array_size(header) AS width", f"struct({positions_sql}) AS places"
            )
        )
        .filter("line_no > 1")
        .selectExpr(
            "*",
            *(f"nullif(get(fields, places.{name}), '') AS {name}" for name in names),
        )
    )
    has_type_error = " OR ".join(
        f"NOT {matches(field.name, CSV_INTEGER)}"
        for field in spec.schema
        if field.dataType == INTEGER
    )
    has_null_key = " OR ".join(f"{name} IS NULL" for name in spec.key)
    problem = F.expr(
        "CASE WHEN (array_size(fields) = width) IS NOT TRUE THEN 'shape' "
        f"WHEN {has_type_error} THEN 'type' WHEN {has_null_key} THEN 'key' END"
    )
    cast_exprs = (
        f"CASE WHEN problem IS NULL THEN try_cast({field.name} AS {field.dataType.simpleString()}) END AS {field.name}"
        for field in spec.schema
    )
    return untyped_lines.withColumn("problem", problem).selectExpr(
        *metadata_columns, "line_no", "line_text", *cast_exprs, "problem"
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("problem IS NULL").drop("line_text", "problem")


def filter_invalid_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("problem IS NOT NULL").select(
        "file_id", "line_no", "league_id", "line_text", "problem"
    )


def infer_columns(deliveries: DataFrame) -> DataFrame:
    """Return one row per file and column, with the narrowest type that fits all well-formed lines."""
    is_well_formed = "header_line != '' AND array_size(fields) = array_size(header)"
    # Include the header line with null values, so header-only files still report their columns.
    cells = (
        _explode_lines(_split_into_chunks(deliveries))
        .selectExpr(
            "*", f"posexplode(if({is_well_formed}, fields, NULL)) AS (place, text)"
        )
        .withColumn("value", F.expr("if(line_no > 1, nullif(text, ''), NULL)"))
    )
    return cells.groupBy(
        "file_id",
        F.expr("place + 1L AS column_no"),
        F.expr("header[place] AS column_name"),
    ).agg(
        F.expr("count(value) AS n_values"),
        F.expr("count_if(line_no > 1 AND value IS NULL) AS n_empty"),
        F.expr(
            f"CASE WHEN every({matches('value', CSV_INTEGER)}) THEN 'bigint' "
            f"WHEN every({matches('value', CSV_NUMBER)}) THEN 'double' "
            "WHEN count(value) > 0 THEN 'string' END AS inferred_type"
        ),
    )
