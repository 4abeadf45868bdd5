"""Column references that survive dots, spaces and backticks in names."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def col(name: str) -> Column:
    """Reference a top-level column by its exact name."""
    return F.col("`" + name.replace("`", "``") + "`")
