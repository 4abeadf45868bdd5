"""Reading chart days from the text ``chart_date``.

Chart rows carry their day as text. The normal form is ``YYYY-MM-DD``; some
deliveries write ``DD/MM/YYYY``. Anything else (surrounding spaces, other
layouts, impossible calendar days) is unreadable and gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DMY_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def is_iso_date(text: Column) -> Column:
    """True when the text is a real calendar day written exactly YYYY-MM-DD."""
    return F.coalesce(text.rlike(ISO_PATTERN)
                      & F.try_to_date(text, "yyyy-MM-dd").isNotNull(), F.lit(False))


def dmy_date(text: Column) -> Column:
    """The day of a text written exactly DD/MM/YYYY, else NULL."""
    return F.when(text.rlike(DMY_PATTERN), F.try_to_date(text, "dd/MM/yyyy"))


def chart_day(text: Column) -> Column:
    """The chart day as a DATE: ISO first, then DD/MM/YYYY, else NULL."""
    return F.when(text.rlike(ISO_PATTERN), F.try_to_date(text, "yyyy-MM-dd")) \
            .otherwise(dmy_date(text))


def month_start(day: Column) -> Column:
    """First day of the day's calendar month."""
    return F.trunc(day, "month")


def iso_week_start(day: Column) -> Column:
    """The Monday that starts the ISO week of the day."""
    return F.date_trunc("week", day).cast("date")
