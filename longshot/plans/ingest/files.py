"""Jobs that ingest CSV files from the results source and export tables for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from longshot.jobs import job
from longshot.operators.reshaping import union_by_name, union_with_label
from longshot.runtime import checkpoint
from longshot.sources import deliveries
from longshot.sources.deliveries import RESULT_FILE_SPEC, TEAM_FILE_SPEC, FileSpec
from longshot.sources.tables import FORMATS, TableFolder, resolve_output_folder


def _load_files(
    spark: SparkSession, source: str, target: str | None, spec: FileSpec
) -> DataFrame:
    output = resolve_output_folder(spark, target, "deliveries")
    lines = checkpoint(
        deliveries.validate_lines(TableFolder(spark, source)["csv_drops"], spec)
    )
    tables = {
        f"delivered_{spec.name}": deliveries.filter_valid_lines(lines),
        f"quarantined_{spec.name}": deliveries.filter_invalid_lines(lines),
    }
    written_lines = union_by_name(output.write_all(tables).values())
    return written_lines.select(
        "file_id", "line_no", "league_id", *spec.schema.names, "problem"
    )


@job
def load_result_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate each line of the result files; write and return `delivered_results` and `quarantined_results`."""
    return _load_files(spark, source, target, RESULT_FILE_SPEC)


@job
def load_team_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate each line of the team files; write and return `delivered_teams` and `quarantined_teams`."""
    return _load_files(spark, source, target, TEAM_FILE_SPEC)


@job
def infer_file_schemas(spark: SparkSession, source: str) -> DataFrame:
    """Infer the column types of every delivered file from all of its values."""
    return deliveries.infer_columns(TableFolder(spark, source)["csv_drops"])


@job
def write_csv_parquet(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    table: str = "raw_teams",
) -> DataFrame:
    """Write a table as CSV and Parquet, and return the rows read back from each format.

    The only difference between the copies is that CSV cannot distinguish empty strings from nulls.
    """
    output = resolve_output_folder(spark, target, "export")
    result = output.write_csv_parquet(
        table, TableFolder(spark, source).read_as_stored(table)
    )
    dfs_by_format = {
        fmt: output.read_as_stored(table, fmt) if result.was_written else result.rows
        for fmt in FORMATS
    }
    return union_with_label(dfs_by_format, "file_format")


@job
def export_crosswalk(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the current name crosswalk as `team_name_mapping` to record lineage for the clean tables."""
    output = resolve_output_folder(spark, target, "export")
    return output.write_csv_parquet(
        "team_name_mapping", TableFolder(spark, source)["name_crosswalk"]
    ).rows
