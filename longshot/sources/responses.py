"""Parsing of raw API responses from the statistics provider into typed rows.

A response is *valid* if its status is 200 and its body is a complete JSON array of objects. The
*current* response for a page is its latest valid one. Apart from `get_current_responses` and schema
inference, everything here also supports streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from longshot.functions.basics import constant, matches
from longshot.functions.json_text import (
    JSON_OBJECT_TYPE,
    JSON_NUMBER,
    count_objects,
    deduplicate_map_keys,
    parse_objects,
    quote_decimals,
    cast_json_value,
)
from longshot.operators.merging import get_latest_by_key
from longshot.rules import Seasons
from longshot.schemas import INTEGER, NUMBER, RAW_SCHEMAS, TEXT, schema, drop_fields

# Mapping of provider endpoints to target tables.
STAT_ENDPOINTS = {
    "ratings": "ratings",
    "four-factors": "four_factors",
    "height": "height",
    "pointdist": "point_dist",
}
ENDPOINTS = {**STAT_ENDPOINTS, "teams": "teams"}
DOCUMENTED_ENDPOINTS = tuple(
    endpoint for endpoint, table in ENDPOINTS.items() if f"raw_{table}" in RAW_SCHEMAS
)

PAGE_KEY_COLUMNS = ("league_id", "endpoint", "request_year", "page_key")
RESPONSE_ORDER = ("fetched_at", "response_id")
OBJECT_ORDER = (*RESPONSE_ORDER, "item_no")

# Columns that come from the request, and fields that every endpoint returns.
REQUEST_METADATA_COLUMNS = ("league_id", "request_year")
COMMON_FIELDS = {"team_name": TEXT, "season": INTEGER, "data_through": TEXT}
UNDOCUMENTED_BASE_SCHEMA = schema(
    league_id=INTEGER, **COMMON_FIELDS, request_year=INTEGER
)

HTTP_OK = 200


def get_declared_schema(endpoint: str) -> StructType | None:
    """Return the schema of an endpoint's table, or None if the endpoint is undocumented."""
    return RAW_SCHEMAS.get(f"raw_{ENDPOINTS[endpoint]}")


def filter_responses(
    responses: DataFrame, endpoints: Collection[str], seasons: Seasons
) -> DataFrame:
    """Filter responses by endpoint and requested season."""
    return responses.filter(
        F.col("endpoint").isin(*endpoints) & seasons.contain("request_year")
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add `n_objects` for valid responses, or a `problem` for invalid ones: 'timeout', 'refused' or 'broken'."""
    status = F.col("http_status")
    problem = (
        F.when(status.isNull(), "timeout")
        .when(status != HTTP_OK, "refused")
        .when(F.isnull("n_objects"), "broken")
    )
    # Wrap the count in a generator so it is evaluated only once, even if downstream filters reference it.
    n_objects = F.explode(F.array(F.when(status == HTTP_OK, count_objects("body"))))
    return responses.withColumn("n_objects", n_objects).withColumn("problem", problem)


def get_current_responses(validated_responses: DataFrame) -> DataFrame:
    """Return the latest valid response for each page from the output of `validate_responses`."""
    return get_latest_by_key(
        validated_responses.filter("problem IS NULL"), PAGE_KEY_COLUMNS, RESPONSE_ORDER
    )


def _explode_objects(responses: DataFrame, object_type: str) -> DataFrame:
    objects = F.posexplode(parse_objects("body", object_type)).alias("item_no", "item")
    ok_responses = responses.filter(F.col("http_status") == HTTP_OK).withColumn(
        "body", quote_decimals("body")
    )
    exploded_df = ok_responses.select("*", objects).drop("body")
    return exploded_df.withColumn("item_no", F.col("item_no").cast("bigint"))


def parse_typed_objects(
    responses: DataFrame, table_schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse valid responses into one `table_schema` row per object, preceded by the response columns in `keep`.

    `keep` may include `item_no`, the object's array index. A value that cannot be cast to its
    column's type becomes null and the row is retained.
    """
    payload_fields = drop_fields(table_schema, *REQUEST_METADATA_COLUMNS).names
    columns = [
        (
            cast_json_value(f"item.{field.name}", field.dataType).alias(field.name)
            if field.name in payload_fields
            else field.name
        )
        for field in table_schema
    ]
    string_fields_ddl = ", ".join(f"{name}: string" for name in payload_fields)
    return _explode_objects(responses, f"struct<{string_fields_ddl}>").select(
        *keep, *columns
    )


def parse_untyped_objects(responses: DataFrame) -> DataFrame:
    """Parse valid responses into one row per object, with its index `item_no` and a string map `item`."""
    return _explode_objects(responses, JSON_OBJECT_TYPE).withColumn(
        "item", deduplicate_map_keys("item")
    )


def _common_fields() -> list[Column]:
    """Return typed columns for the `COMMON_FIELDS` of a row from `parse_untyped_objects`."""
    return [
        cast_json_value(f"item['{name}']", data_type).alias(name)
        for name, data_type in COMMON_FIELDS.items()
    ]


def count_field_types(
    objects: DataFrame, known_fields: Collection[str] = tuple(COMMON_FIELDS)
) -> DataFrame:
    """Count non-null, numeric and integer values per unknown `key` in the output of `parse_untyped_objects`."""
    return (
        objects.select(F.explode("item"))
        .filter(~F.col("key").isin(*known_fields))
        .groupBy("key")
        .agg(
            F.count("value").alias("n_values"),
            F.expr(f"count_if({matches('value', JSON_NUMBER)}) AS n_numbers"),
            F.count(cast_json_value("value", INTEGER)).alias("n_integers"),
        )
    )


def infer_fields(
    objects: DataFrame, known_fields: Collection[str], numeric_share: float
) -> dict[str, DataType]:
    """Infer the type of each unknown field. A field is numeric if at least `numeric_share` of its values are."""
    return {
        key: (
            TEXT
            if n_numbers < numeric_share * n_values
            else INTEGER if 0 < n_numbers == n_integers else NUMBER
        )
        for key, n_values, n_numbers, n_integers in sorted(
            count_field_types(objects, known_fields).collect()
        )
    }


def _resolve_column_names(keys: Sequence[str], reserved: Collection[str]) -> list[str]:
    """Return column names for JSON keys, appending underscores to resolve case-insensitive collisions."""
    used_names = {"", "team_season", *reserved}
    names = []
    for name in keys:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names.append(name)
    return names


def flatten_objects(
    objects: DataFrame,
    declared_schema: StructType,
    extra_fields: Mapping[str, DataType],
) -> DataFrame:
    """Flatten the output of `parse_untyped_objects` into the declared columns plus one per extra field.

    Each extra column stores its original JSON `key` in its metadata.
    """
    columns = [
        (
            cast_json_value(f"item['{field.name}']", field.dataType).alias(field.name)
            if field.name not in REQUEST_METADATA_COLUMNS
            else field.name
        )
        for field in drop_fields(declared_schema, "request_year")
    ]
    for index, (key, name) in enumerate(
        zip(
            extra_fields,
            _resolve_column_names(list(extra_fields), declared_schema.names),
            strict=True,
        )
    ):
        columns.append(
            cast_json_value(f"item[keys[{index}]]", extra_fields[key]).alias(
                name, metadata={"key": key}
            )
        )
    objects_with_keys = objects.withColumn(
        "keys", constant(list(extra_fields), "array<string>")
    )
    return objects_with_keys.select(
        *columns, *{"request_year"}.intersection(declared_schema.names)
    )


def build_inferred_table(objects: DataFrame) -> DataFrame:
    """Flatten objects into one column per field, using an inferred schema.

    A column is numeric if at least half its values are, so an occasional "N/A" does not make it a string.
    """
    return flatten_objects(
        objects,
        UNDOCUMENTED_BASE_SCHEMA,
        infer_fields(objects, COMMON_FIELDS, numeric_share=0.5),
    )


def build_endpoint_table(
    responses: DataFrame, endpoint: str, evolve_schema: bool = False
) -> DataFrame:
    """Combine all objects from one endpoint by field name, using its declared or inferred schema.

    With `evolve_schema`, keys missing from a declared schema become columns of a type that fits all their values.
    """
    responses = responses.filter(F.col("endpoint") == endpoint)
    declared_schema = get_declared_schema(endpoint)
    if declared_schema is None:
        return build_inferred_table(parse_untyped_objects(responses))
    extra_fields = (
        infer_fields(
            parse_untyped_objects(responses), declared_schema.names, numeric_share=1
        )
        if evolve_schema
        else {}
    )
    return (
        flatten_objects(parse_untyped_objects(responses), declared_schema, extra_fields)
        if extra_fields
        else parse_typed_objects(responses, declared_schema)
    )


def extract_row_versions(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return all row versions from an endpoint, including superseded ones, with their source metadata.

    Schema inference is not possible on a stream, so an undocumented endpoint gets two map columns:
    `numbers` for numeric values, and `other_values` for the rest as strings.
    """
    endpoint_responses = responses.filter(F.col("endpoint") == endpoint)
    metadata_columns = ("response_id", "item_no", "fetched_at")
    if declared_schema := get_declared_schema(endpoint):
        schema_with_year = drop_fields(declared_schema, "request_year").add(
            "request_year", INTEGER
        )
        return parse_typed_objects(
            endpoint_responses, schema_with_year, keep=metadata_columns
        )
    is_number = matches("value", JSON_NUMBER)
    numbers_sql = f"transform_values(map_filter(own, (key, value) -> {is_number}), (key, value) -> double(value))"
    return (
        parse_untyped_objects(endpoint_responses)
        .withColumn(
            "own", F.map_filter("item", lambda key, _: ~key.isin(*COMMON_FIELDS))
        )
        .select(
            *metadata_columns,
            *REQUEST_METADATA_COLUMNS,
            *_common_fields(),
            F.expr(f"{numbers_sql} AS numbers"),
            F.expr(f"map_filter(own, (key, value) -> NOT {is_number}) AS other_values"),
        )
    )
