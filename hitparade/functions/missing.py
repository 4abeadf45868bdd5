"""What counts as a missing value.

Chart CSV files mark a missing cell with one of the usual spreadsheet and
dataframe tokens; loaded tables use SQL NULL, and float columns may also hold
NaN. These helpers give one type-aware definition for every operator.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

# The 19 text tokens read as a missing value in a CSV field (the default
# missing-value markers of the pandas CSV reader), in their usual order.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)


def null_tokens(col: Column, tokens=MISSING_TOKENS) -> Column:
    """The text value, or NULL when it is one of the missing-value tokens."""
    return F.when(~col.isin(*tokens), col)


def is_floating(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def is_missing(col: Column, dtype: DataType) -> Column:
    """True when the cell is NULL, or NaN in a float column; never NULL.

    ``isnan`` is only applied to float columns: on text it would fail under
    ANSI mode, and it is meaningless on integers.
    """
    if is_floating(dtype):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def is_finite(col: Column) -> Column:
    """True for a present, finite float; NULL, NaN and +/-infinity are not."""
    return (col.isNotNull() & ~F.isnan(col)
            & (col != F.lit(float("inf"))) & (col != F.lit(float("-inf"))))
