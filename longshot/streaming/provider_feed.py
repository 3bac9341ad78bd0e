"""Streaming jobs that process the provider's API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.jobs import job
from longshot.operators import feed
from longshot.operators.corrections import HAS_STAT_KEY
from longshot.operators.merging import aggregate_latest_by_key
from longshot.operators.reshaping import union_by_name
from longshot.rules import FETCHED_SEASONS, STAT_KEY, Seasons
from longshot.runtime import new_shared_path, ensure_parallelism
from longshot.sources import responses
from longshot.sources.responses import ENDPOINTS, OBJECT_ORDER, PAGE_KEY_COLUMNS
from longshot.streaming.plumbing import StreamConfig, StreamRun, deduplicate_stream

TRACKED_RATINGS = ("wins", "losses", "adj_em", "rank_adj_em", "rank_sos", "rank_luck")


def _route_responses(assessed: DataFrame) -> dict[str, DataFrame]:
    valid = assessed.filter("problem IS NULL")
    return {
        **{
            table: responses.extract_row_versions(valid, endpoint)
            for endpoint, table in ENDPOINTS.items()
        },
        "quarantine": assessed.filter("problem IS NOT NULL").drop("n_objects"),
        "answers": assessed.select(
            "response_id", *PAGE_KEY_COLUMNS, "fetched_at", "n_objects"
        ),
    }


@job
def stream_ingest_responses(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: StreamConfig = StreamConfig(),
    seasons: Seasons = FETCHED_SEASONS,
) -> DataFrame:
    """Append each response's objects to its endpoint's table exactly once, and quarantine invalid responses.

    Responses redelivered under a different id are deduplicated by a hash of all other columns.
    Returns response, quarantine and row counts per endpoint and year.
    """
    stream = StreamRun(spark, target or new_shared_path(spark, "stream-ingest"), pace)
    incoming = responses.filter_responses(
        stream.watch(source, "api_responses"), ENDPOINTS, seasons
    )
    content = F.array(
        *(
            F.col(name).cast("string")
            for name in incoming.columns
            if name != "response_id"
        )
    )
    deduplicated = deduplicate_stream(
        incoming.withColumn("digest", F.sha2(F.to_json(content), 256)),
        ["digest"],
        "response_id",
    )
    stream.fan_out(
        "answers",
        responses.validate_responses(deduplicated.drop("digest")),
        _route_responses,
    )
    stream.run()

    outputs = [
        stream.read("answers").selectExpr(
            "endpoint", "request_year", "'answers' AS kind"
        ),
        stream.read("quarantine").selectExpr(
            "endpoint", "request_year", "'quarantined' AS kind"
        ),
        *(
            stream.read(table).selectExpr(
                f"'{endpoint}' AS endpoint", "request_year", "'rows' AS kind"
            )
            for endpoint, table in ENDPOINTS.items()
        ),
    ]
    counts = (
        F.expr(f"count_if(kind = '{kind}') AS n_{kind}")
        for kind in ("answers", "quarantined", "rows")
    )
    return union_by_name(outputs).groupBy("endpoint", "request_year").agg(*counts)


@job
def stream_latest_ratings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: StreamConfig = StreamConfig(),
    seasons: Seasons = FETCHED_SEASONS,
) -> DataFrame:
    """Upsert the latest rating for each team and season; a late-arriving older version never overwrites it."""
    stream = StreamRun(spark, target or new_shared_path(spark, "stream-ratings"), pace)
    incoming = responses.filter_responses(
        stream.watch(source, "api_responses"), ["ratings"], seasons
    )
    versions = responses.extract_row_versions(
        ensure_parallelism(incoming, "response_id"), "ratings"
    ).filter(HAS_STAT_KEY)
    ratings = versions.select(*STAT_KEY, *OBJECT_ORDER, *TRACKED_RATINGS)
    latest = aggregate_latest_by_key(
        ratings, STAT_KEY, OBJECT_ORDER, F.count("*").alias("n_versions")
    )
    columns = (*STAT_KEY, "response_id", "fetched_at", *TRACKED_RATINGS, "n_versions")
    stream.upsert_into("latest_ratings", latest.select(*columns), STAT_KEY)
    stream.run()
    return stream.read("latest_ratings")


@job
def stream_fetch_health(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Maintain hourly counts of timeouts, rejected requests, malformed bodies and retries per endpoint."""
    stream = StreamRun(spark, target or new_shared_path(spark, "stream-health"), pace)
    validated = responses.validate_responses(
        ensure_parallelism(stream.watch(source, "api_responses"), "response_id")
    )
    stream.upsert_into(
        "fetch_health",
        feed.compute_hourly_health(validated),
        ["endpoint", "hour_start"],
    )
    stream.run()
    return stream.read("fetch_health")
