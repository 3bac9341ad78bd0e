"""Expressions for splitting CSV text stored in a column, where each file has its own header."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from longshot.functions.basics import matches

# Up to 18 digits always fit in a 64-bit integer.
CSV_INTEGER = "-?[0-9]{1,18}"
CSV_NUMBER = CSV_INTEGER + r"(?:\.[0-9]+)?"

_INSIDE_QUOTES = '(?:[^"]++|"")*+'
_FIELD_AND_COMMA = f'("{_INSIDE_QUOTES}"[^,]*+|[^",][^,]*+|),'
_QUOTED_FIELD = f'(?s)"({_INSIDE_QUOTES})"(.*)'


def split_lines(text: str) -> Column:
    """Strip the byte-order mark and split file contents into lines. LF or CRLF always ends a line."""
    return F.split(F.regexp_replace(text, "\\A\ufeff", ""), "\r?\n")


def split_fields(line: str) -> Column:
    """Split a line into fields and unquote them, returning null if a quoted field is unterminated.

    Inside a quoted field, a doubled quote is an escaped quote. Elsewhere, quotes are literal characters.
    """
    terminated_line = f"concat({line}, ',')"
    unquoted_field = (
        f"""replace(regexp_extract(field, r'{_QUOTED_FIELD}', 1), '""', '"')"""
        f" || regexp_extract(field, r'{_QUOTED_FIELD}', 2)"
    )
    return F.expr(f"""CASE
            WHEN NOT contains({line}, '"') THEN split({line}, ',')
            WHEN {matches(terminated_line, f"(?:{_FIELD_AND_COMMA})*+")} THEN transform(
                regexp_extract_all({terminated_line}, r'{_FIELD_AND_COMMA}', 1),
                field -> if(startswith(field, '"'), {unquoted_field}, field)
            )
        END""")
