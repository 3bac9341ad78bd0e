"""Strict parsing of JSON arrays of objects, with lenient casting of their values.

Every function accepts a column name or any SQL expression.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from longshot.schemas import INTEGER, NUMBER, TEXT

JSON_INTEGER = "-?(?:0|[1-9][0-9]*)"
JSON_NUMBER = JSON_INTEGER + r"(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
JSON_OBJECT_TYPE = "map<string,string>"

_SENTINEL = f"seal_{uuid.uuid4().hex}"
# The closing quote is optional so that a truncated string is scanned once, not once per embedded quote.
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
# Decimals in values nested beyond this depth are also quoted.
_MAX_NESTING_DEPTH = 8
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_objects(text: str, object_type: str) -> Column:
    """Parse `text` as an array of `object_type`, returning null unless it is a well-formed array of objects.

    `from_json` alone would accept a single object, trailing content or the parseable prefix of truncated
    input. To reject these, the text is wrapped in an object where a random sentinel key must directly follow it.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":{{"text":'),
        F.expr(text),
        F.lit(f',"{_SENTINEL}":null}}}}'),
    )
    document = F.from_json(
        wrapped,
        f"{_SENTINEL} map<string,array<{object_type}>>, broken string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_objects_if_valid(parsed: Column) -> Column:
        objects = parsed[_SENTINEL]["text"]
        is_well_formed = parsed["broken"].isNull() & (
            F.map_keys(parsed[_SENTINEL]) == F.lit(["text", _SENTINEL])
        )
        return F.when(is_well_formed & F.forall(objects, F.isnotnull), objects)

    # Pass the document through a single-element array so it is parsed once instead of once per reference.
    return F.transform(F.array(document), extract_objects_if_valid)[0]


def quote_decimals(text: str) -> Column:
    """Quote decimal values in an array of objects, since the parser would lose precision reading them as doubles.

    Each regex match resumes where the previous one ended and skips strings and nested values, so
    those are left unchanged and invalid JSON stays invalid.
    """
    string_pattern = r'"(?:[^"\\]++|\\.)*+"'
    nested_pattern = string_pattern
    for _ in range(_MAX_NESTING_DEPTH):
        nested_pattern = (
            rf'(?:{string_pattern}|[\[{{](?:[^"\[\]{{}}]++|{nested_pattern})*+[\]}}])'
        )
    decimal_pattern = rf"(?={JSON_INTEGER}[.eE]){JSON_NUMBER}"
    skip_pattern = rf'(?:[^":]++|{string_pattern}|:\s*+(?:{nested_pattern}|(?!{decimal_pattern})))*+'
    return F.regexp_replace(
        F.expr(text), rf"\G({skip_pattern}:\s*+)({decimal_pattern})", '$1"$2"'
    )


def count_objects(text: str) -> Column:
    """Return the length of the array in `text`, or null unless it is a well-formed array of objects."""
    return F.array_size(parse_objects(text, "struct<unused:string>")).cast("bigint")


def cast_json_value(text: str, data_type: DataType) -> Column:
    """Cast a JSON value's text to `data_type`. Quoted numbers are accepted; invalid values become null."""
    if data_type == TEXT:
        return F.expr(text)
    pattern = {INTEGER: JSON_INTEGER, NUMBER: JSON_NUMBER}[data_type]
    return F.expr(
        rf"try_cast(regexp_extract({text}, r'\A({pattern})\z') AS {data_type.simpleString()})"
    )


def deduplicate_entries_sql(entries: str) -> str:
    """Build SQL that deduplicates an array of (key, value) `entries`, keeping the last entry for each key."""
    later_keys = f"slice(keys, place + 2, size({entries}))"
    deduplicated = f"filter({entries}, (entry, place) -> NOT array_contains({later_keys}, entry.key))"
    return f"transform(array({entries}.key), keys -> if(size(array_distinct(keys)) = size(keys), {entries}, {deduplicated}))[0]"


def deduplicate_map_keys(map_expr: str) -> Column:
    """Deduplicate the keys of a JSON object parsed as a map, keeping the last value for each key."""
    keys = f"map_keys({map_expr})"
    return F.expr(
        f"CASE WHEN size(array_distinct({keys})) = size({keys}) THEN {map_expr} "
        f"ELSE map_from_entries({deduplicate_entries_sql(f'map_entries({map_expr})')}) END"
    )


def tag_strings(text: str) -> Column:
    """Prefix every key and string value with `s`, so that `"12"` and `12` are distinguishable after parsing."""
    return F.regexp_replace(F.expr(text), _JSON_STRING, '"s$1')


def strip_string_tag(text: str) -> Column:
    return F.expr(f"substring({text}, 2)")


def get_tagged_value_type(value: str) -> Column:
    """Classify a value parsed from the output of `tag_strings` as 'null', 'string', 'number' or 'other'."""
    return F.expr(
        f"CASE WHEN {value} IS NULL THEN 'null' WHEN startswith({value}, 's') THEN 'string' "
        f"WHEN left({value}, 1) IN ('t', 'f', '[', '{{') THEN 'other' ELSE 'number' END"
    )
