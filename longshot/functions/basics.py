"""General-purpose expression helpers."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(value: object, data_type: str) -> Column:
    """Convert a list or dict to a single literal of `data_type`. Safe for arbitrary string contents."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return f"`{name.replace('`', '``')}`"


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even for display, matching NumPy. Adding 0.0 normalizes negative zero."""
    return F.rint(value * 10**decimals) / 10**decimals + 0.0


def matches(text: str, pattern: str) -> str:
    """Build a SQL predicate that checks whether the expression `text` fully matches the regex `pattern`."""
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"
