"""Column expressions shared by the operators (all built-in Spark functions)."""

from hitparade.functions.dates import chart_day, is_iso_date, iso_week_start, month_start, dmy_date
from hitparade.functions.missing import MISSING_TOKENS, is_missing, is_finite, null_tokens

__all__ = [
    "MISSING_TOKENS", "chart_day", "dmy_date", "is_finite", "is_iso_date", "is_missing",
    "iso_week_start", "month_start", "null_tokens",
]
