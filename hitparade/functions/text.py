"""Text normal forms used to find spelling variants.

Spark has no Unicode normalization function, so the normal form is computed
by a vectorized pandas UDF. Callers apply it to distinct values only (after
an aggregation), never to every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def normal_form(text: str | None) -> str | None:
    """NFC, full Unicode case folding, outer white space removed, inner runs made one space."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).casefold().split())


@F.pandas_udf(StringType())
def normal_form_udf(values: pd.Series) -> pd.Series:
    return values.map(normal_form, na_action="ignore")
