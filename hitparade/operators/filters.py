"""Row filters and masks. All are narrow: no shuffle, pushed to the scan where possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from hitparade.functions.missing import is_floating, is_missing
from hitparade.functions.names import col


def project(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*[col(c) for c in cols])


def above(df: DataFrame, column: str, threshold) -> DataFrame:
    """Rows whose value is present and strictly above ``threshold`` (NaN never passes)."""
    c = col(column)
    cond = c > F.lit(threshold)
    if is_floating(df.schema[column].dataType):
        cond = cond & ~F.isnan(c)
    return df.where(cond)


def matching(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose value equals ``value`` exactly (case, spaces and Unicode form included)."""
    return df.where(col(column) == F.lit(value))


def missing_mask(df: DataFrame, key: str, cols: Sequence[str] | None = None) -> DataFrame:
    """``key`` plus, per column, True where the cell is missing; never NULL."""
    cols = list(cols or [c for c in df.columns if c != key])
    return df.select(col(key), *[is_missing(col(c), df.schema[c].dataType).alias(c) for c in cols])


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Remove rows with a missing value (NULL, or NaN in float columns) in ``cols``."""
    cols = list(cols or df.columns)
    keep = F.lit(True)
    for c in cols:
        keep = keep & ~is_missing(col(c), df.schema[c].dataType)
    return df.where(keep)
