"""Frequency tables: how often each value, or each whole row, occurs within a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from hitparade.functions.names import col
from hitparade.operators.ordering import number_rows


def value_counts(df: DataFrame, by: str, value: str, count_name: str = "n",
                 position: str | None = "position") -> DataFrame:
    """Rows per (``by``, ``value``), leaving out rows missing either.

    With ``position``, values are numbered within each ``by`` group by count
    descending, ties by value ascending (binary order), without gaps.
    """
    counts = (df.where(col(by).isNotNull() & col(value).isNotNull())
                .groupBy(col(by), col(value)).agg(F.count("*").alias(count_name)))
    if position is None:
        return counts
    return number_rows(counts, [by], [F.col(count_name).desc(), F.col(value).asc()], position)


def row_counts(df: DataFrame, cols: Sequence[str], count_name: str = "n") -> DataFrame:
    """Rows per distinct combination of ``cols``; rows with a NULL in any are left out.

    Every row may be its own group, so the result can be as large as the
    input; it stays distributed and unsorted.
    """
    cols = list(cols)
    complete = F.lit(True)
    for c in cols:
        complete = complete & col(c).isNotNull()
    return (df.where(complete).groupBy(*[col(c) for c in cols])
              .agg(F.count("*").alias(count_name)))
