"""Jobs that ingest and inspect landed JSON responses from the statistics provider's API."""

from __future__ import annotations

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.functions.json_text import cast_json_value
from longshot.jobs import job
from longshot.operators import feed
from longshot.operators.quality import summarize_table, summarize_tables
from longshot.operators.reshaping import union_with_label
from longshot.rules import FETCHED_SEASONS, Seasons
from longshot.runtime import checkpoint, run_concurrently, materialize_temp_table
from longshot.schemas import NUMBER
from longshot.sources import responses
from longshot.sources.responses import (
    ENDPOINTS,
    PAGE_KEY_COLUMNS,
    REQUEST_METADATA_COLUMNS,
    STAT_ENDPOINTS,
)
from longshot.sources.tables import TableFolder, resolve_output_folder

log = logging.getLogger(__name__)


def read_responses(
    spark: SparkSession, source: str, endpoints: Collection[str], seasons: Seasons
) -> DataFrame:
    return responses.filter_responses(
        TableFolder(spark, source)["api_responses"], endpoints, seasons
    )


def _read_current_responses(
    spark: SparkSession, source: str, endpoint: str, seasons: Seasons
) -> DataFrame:
    return responses.get_current_responses(
        responses.validate_responses(read_responses(spark, source, [endpoint], seasons))
    )


def ingest_endpoints(
    spark: SparkSession,
    source: str,
    target: str | None,
    endpoints: Collection[str],
    seasons: Seasons,
    new_fields: bool = False,
) -> dict[str, DataFrame]:
    """Write one table per endpoint from each page's current response, plus a `skipped_responses` table.

    Returns the endpoint tables read back from storage. Nothing is written for an endpoint with no rows.
    Current responses are selected from validation metadata only, to avoid materializing response bodies.
    """
    output = resolve_output_folder(spark, target, "ingest")
    api_responses = read_responses(spark, source, endpoints, seasons)
    validated = materialize_temp_table(
        responses.validate_responses(api_responses).drop("body")
    )
    current_responses = materialize_temp_table(
        responses.get_current_responses(validated).filter("n_objects > 0")
    )

    def write_table(endpoint: str) -> DataFrame:
        endpoint_responses = current_responses.filter(F.col("endpoint") == endpoint)
        df = responses.build_endpoint_table(
            api_responses.join(endpoint_responses, "response_id", "left_semi"),
            endpoint,
            new_fields,
        )
        return output.write_csv_parquet(
            ENDPOINTS[endpoint], df, made_from=endpoint_responses
        ).rows

    def report_skipped() -> None:
        skipped = validated.filter("problem IS NOT NULL").select(
            "response_id", *PAGE_KEY_COLUMNS, "http_status", "problem"
        )
        for problem, count in (
            output.write_parquet("skipped_responses", skipped)
            .groupBy("problem")
            .count()
            .collect()
        ):
            log.warning("Skipped %d responses: %s", count, problem)

    tasks = {
        ENDPOINTS[endpoint]: partial(write_table, endpoint) for endpoint in endpoints
    }
    results = run_concurrently(spark, {**tasks, "skipped": report_skipped})
    return {name: results[name] for name in tasks}


@job
def ingest_stat_endpoints(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    seasons: Seasons = FETCHED_SEASONS,
) -> DataFrame:
    """Write the four statistics tables, and count their rows and distinct teams per league and year."""
    tables = ingest_endpoints(spark, source, target, STAT_ENDPOINTS, seasons)
    combined_df = union_with_label(
        {
            name: df.select(*REQUEST_METADATA_COLUMNS, "team_name")
            for name, df in tables.items()
        },
        "table_name",
    )
    return combined_df.groupBy("table_name", *REQUEST_METADATA_COLUMNS).agg(
        F.count("*").alias("n_rows"), F.count_distinct("team_name").alias("n_teams")
    )


@job
def ingest_team_directory(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    seasons: Seasons = FETCHED_SEASONS,
) -> DataFrame:
    """Write and return the table of teams with their conferences, coaches and arenas."""
    teams = ingest_endpoints(spark, source, target, ["teams"], seasons)["teams"]
    log.info(
        "teams has %s rows and %s columns, seasons %s to %s",
        *summarize_table(teams).first(),
    )
    return teams


@job
def run_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    seasons: Seasons = FETCHED_SEASONS,
    new_fields: bool = False,
) -> DataFrame:
    """Write the tables for all five endpoints, and return each table's size and season range.

    If `new_fields` is set, JSON keys the provider has added to a documented endpoint also become columns.
    """
    return summarize_tables(
        ingest_endpoints(spark, source, target, ENDPOINTS, seasons, new_fields)
    )


@job
def parse_ratings_responses(
    spark: SparkSession, source: str, seasons: Seasons = FETCHED_SEASONS
) -> DataFrame:
    """Parse all valid ratings responses into typed rows, each tagged with its source response."""
    return responses.extract_row_versions(
        read_responses(spark, source, ["ratings"], seasons), "ratings"
    )


@job
def current_endpoint_rows(
    spark: SparkSession,
    source: str,
    endpoint: str = "ratings",
    seasons: Seasons = FETCHED_SEASONS,
) -> DataFrame:
    """Preview the table that ingestion would produce for one endpoint, without writing it."""
    return responses.build_endpoint_table(
        _read_current_responses(spark, source, endpoint, seasons), endpoint
    )


@job
def point_dist_table(
    spark: SparkSession, source: str, seasons: Seasons = FETCHED_SEASONS
) -> DataFrame:
    """Union all seasons of the undocumented `pointdist` endpoint by field name, inferring one column per field."""
    return responses.build_endpoint_table(
        checkpoint(_read_current_responses(spark, source, "pointdist", seasons)),
        "pointdist",
    )


@job
def union_point_dist(
    spark: SparkSession, source: str, seasons: Seasons = FETCHED_SEASONS
) -> DataFrame:
    """Return `pointdist` in long format (one row per object and known field), so new fields never change the schema."""
    objects = checkpoint(
        responses.parse_untyped_objects(
            _read_current_responses(spark, source, "pointdist", seasons)
        )
    )
    # Salt the objects and replicate the fields to every bucket, so neither side has to be small enough to broadcast.
    n_buckets = spark.sparkContext.defaultParallelism
    fields = responses.count_field_types(objects).selectExpr("key AS field_name")
    fields = fields.withColumn("share", F.expr(f"explode(sequence(1, {n_buckets}))"))
    salted_objects = objects.withColumn(
        "share", F.expr(f"pmod(hash(response_id, item_no), {n_buckets}) + 1")
    )
    return salted_objects.join(fields, "share").select(
        "response_id",
        "item_no",
        *REQUEST_METADATA_COLUMNS,
        F.col("item")["team_name"].alias("team_name"),
        "field_name",
        cast_json_value("item[field_name]", NUMBER).alias("field_value"),
    )


@job
def fetch_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Classify each requested page as fresh, stale, refused or failed, to identify pages to refetch."""
    return feed.fetch_outcomes(
        responses.validate_responses(TableFolder(spark, source)["api_responses"])
    )


@job
def response_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Report the JSON keys and value types returned by each endpoint per year."""
    return feed.compute_schema_drift(TableFolder(spark, source)["api_responses"])
