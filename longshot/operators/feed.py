"""Monitor the provider's feed: page fetch outcomes, response health and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.functions.json_text import (
    tag_strings,
    get_tagged_value_type,
    strip_string_tag,
)
from longshot.runtime import checkpoint
from longshot.sources.responses import (
    RESPONSE_ORDER,
    PAGE_KEY_COLUMNS,
    parse_untyped_objects,
)

_VALUE_TYPES = ("null", "number", "string", "other")


def fetch_outcomes(classified_responses: DataFrame) -> DataFrame:
    """Return each page's latest usable response and its `outcome`: 'fresh', 'stale', 'refused' or 'failed'."""
    order_sql = ", ".join(RESPONSE_ORDER)
    pages = classified_responses.groupBy(*PAGE_KEY_COLUMNS).agg(
        F.count("*").alias("n_responses"),
        F.count("n_objects").alias("n_usable"),
        F.expr(
            f"max(struct({order_sql}, n_objects)) FILTER (WHERE problem IS NULL) AS newest_usable"
        ),
        F.expr(f"max(struct({order_sql}, problem)).problem AS last_problem"),
    )
    return pages.selectExpr(
        *PAGE_KEY_COLUMNS,
        "n_responses",
        "n_usable",
        "newest_usable.response_id AS current_response_id",
        "newest_usable.n_objects",
        "CASE WHEN last_problem IS NULL THEN 'fresh' WHEN n_usable > 0 THEN 'stale' "
        "WHEN last_problem = 'refused' THEN 'refused' ELSE 'failed' END AS outcome",
    )


def compute_hourly_health(classified_responses: DataFrame) -> DataFrame:
    """Count responses by outcome for each endpoint and clock hour. Supports streaming DataFrames."""
    hour_start = F.expr(
        "timestampadd(HOUR, hour(fetched_at), to_timestamp_ntz(date(fetched_at))) AS hour_start"
    )
    return classified_responses.groupBy("endpoint", hour_start).agg(
        F.count("*").alias("n_responses"),
        F.expr("count_if(problem = 'timeout') AS n_timeouts"),
        F.expr("count_if(problem = 'refused') AS n_refused"),
        F.expr("count_if(problem = 'broken') AS n_broken"),
        F.expr("count_if(problem IS NULL) AS n_usable"),
        F.expr("count_if(attempt > 1) AS n_retries"),
    )


def compute_schema_drift(responses: DataFrame) -> DataFrame:
    """Count objects by value type, per request year, for every field an endpoint has ever returned."""
    # Append a null sentinel entry to each object so that one pass counts both objects and their keys.
    entries = parse_untyped_objects(
        responses.withColumn("body", tag_strings("body"))
    ).selectExpr(
        "endpoint",
        "request_year",
        "explode(array_append(map_entries(item), NULL)) AS entry",
    )
    type_counts = checkpoint(
        entries.withColumn("kind", get_tagged_value_type("entry.value"))
        .groupBy(
            "endpoint",
            "request_year",
            strip_string_tag("entry.key").alias("field_name"),
        )
        .agg(
            F.count("*").alias("n"),
            *(
                F.expr(f"count_if(kind = '{kind}') AS n_{kind}")
                for kind in _VALUE_TYPES
            ),
        )
    )
    object_counts = type_counts.filter("field_name IS NULL").selectExpr(
        "endpoint", "request_year", "n AS n_objects"
    )
    fields = type_counts.select("endpoint", "field_name").dropna().distinct()
    join_keys = ["endpoint", "request_year", "field_name"]
    return (
        fields.join(object_counts, "endpoint")
        .join(type_counts, join_keys, "left")
        .fillna(0)
        .selectExpr(
            *join_keys,
            "n_objects",
            "n_objects - n AS n_absent",
            *(f"n_{kind}" for kind in _VALUE_TYPES),
        )
    )
