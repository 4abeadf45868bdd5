"""Splitting one CSV line into fields with Spark's regular expressions.

A field is either quoted (``"..."``, a doubled quote inside standing for one
quote, commas allowed) or unquoted (no comma, not starting with a quote).
A line is well formed when it is a comma-separated sequence of such fields;
otherwise a quoted field was left open. Everything runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

FIELD = r'"[^"]*+(?:""[^"]*+)*+"|(?:[^,"][^,]*+)?+'
WELL_FORMED = rf"\A(?:,(?:{FIELD}))++\z"
SPLIT = rf",({FIELD})"

INTEGER = r"\A[+-]?[0-9]+\z"
DOUBLE = r"\A[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))\z"
BOOLEAN = r"\A(?i:true|false)\z"


def _led(line: Column) -> Column:
    """The line with a comma in front, so that every field follows one."""
    return F.concat(F.lit(","), line)


def quotes_closed(line: Column) -> Column:
    return _led(line).rlike(WELL_FORMED)


def unquote(field: Column) -> Column:
    """The field's text: quotes removed and doubled quotes made single."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def split_fields(line: Column) -> Column:
    """Array of the line's field texts (only meaningful when ``quotes_closed``)."""
    return F.transform(F.regexp_extract_all(_led(line), F.lit(SPLIT), 1), unquote)
