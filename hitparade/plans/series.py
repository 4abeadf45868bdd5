"""Series jobs over ``listener_series``: selection, smoothing, masks and long form for charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hitparade.operators import filters, profiling
from hitparade.operators import series as ops
from hitparade.sources.tables import SERIES_COLUMNS, listener_series


def _finite(c: str) -> str:
    return f"CASE WHEN isfinite({c}) THEN {c} END"


def _rolling_sql(c: str, n: int = 7) -> str:
    return (f"CASE WHEN count({_finite(c)}) OVER w = {n} THEN avg({_finite(c)}) OVER w END")


_WINDOW = "WINDOW w AS (ORDER BY pos RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"

SERIES_ROLLING_MEAN_SQL = f"""
SELECT pos, {', '.join(f'{_rolling_sql(c)} AS {c}' for c in SERIES_COLUMNS)}
FROM listener_series {_WINDOW}
"""


def series_rolling_mean(spark: SparkSession, data_dir: str, n: int = 7,
                        block_size: int = 1 << 17) -> DataFrame:
    """7-row rolling mean of every series, missing unless all seven values are finite."""
    return ops.rolling_mean(listener_series(spark, data_dir), SERIES_COLUMNS, "pos", n, block_size)


SERIES_LONG_FORM_SQL = "\nUNION ALL\n".join(
    f"SELECT pos, '{c}' AS series, {c} AS value FROM listener_series" for c in SERIES_COLUMNS)


def series_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.to_long(listener_series(spark, data_dir), "pos", SERIES_COLUMNS)


SERIES_MISSING_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) AS n_missing, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c})) AS n_present FROM listener_series"
    for c in SERIES_COLUMNS).replace("SELECT 'series_a'", "SELECT 'pos' AS column_name, "
    "count(*) FILTER (WHERE pos IS NULL) AS n_missing, count(pos) AS n_present FROM listener_series\n"
    "UNION ALL\nSELECT 'series_a'", 1)


def series_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing (NULL or NaN) and present values per column; infinity is present."""
    return profiling.missing_counts(listener_series(spark, data_dir))


MISSING_CELL_MASK_SQL = f"""
SELECT pos, {', '.join(f'({c} IS NULL OR isnan({c})) AS {c}' for c in SERIES_COLUMNS)}
FROM listener_series
"""


def missing_cell_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.missing_mask(listener_series(spark, data_dir), "pos", SERIES_COLUMNS)


DROP_INCOMPLETE_ROWS_SQL = f"""
SELECT * FROM listener_series
WHERE {' AND '.join(f'{c} IS NOT NULL AND NOT isnan({c})' for c in SERIES_COLUMNS)}
"""


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.drop_incomplete(listener_series(spark, data_dir), SERIES_COLUMNS)


SERIES_SMOOTHING_VIEW_SQL = SERIES_LONG_FORM_SQL


def series_smoothing_view(spark: SparkSession, data_dir: str,
                          names: Sequence[str] | None = None, smooth: bool = False,
                          n: int = 7) -> DataFrame:
    """Chosen series, optionally smoothed (incomplete positions dropped), as long rows."""
    names = list(names) if names else list(SERIES_COLUMNS)
    chosen = ops.select_series(listener_series(spark, data_dir), "pos", names)
    return ops.to_long(ops.smooth(chosen, names, "pos", smooth, n), "pos", names)


SMOOTHED_SERIES_VIEW_SQL = f"""
SELECT pos, series, value FROM (
  SELECT pos, {', '.join(f'{_rolling_sql(c)} AS {c}' for c in SERIES_COLUMNS)}
  FROM listener_series {_WINDOW})
UNPIVOT (value FOR series IN ({', '.join(SERIES_COLUMNS)}))
WHERE pos NOT IN (SELECT pos FROM (
  SELECT pos, {', '.join(f'{_rolling_sql(c)} AS {c}' for c in SERIES_COLUMNS)}
  FROM listener_series {_WINDOW})
  WHERE {' OR '.join(f'{c} IS NULL' for c in SERIES_COLUMNS)})
"""


def smoothed_series_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart view with smoothing switched on, for all four series."""
    return series_smoothing_view(spark, data_dir, smooth=True)


_PIXELS = "SELECT pos, (pos - min(pos) OVER ()) * 1000 // (max(pos) OVER () - min(pos) OVER () + 1) AS pixel, {0} AS value FROM listener_series"

SERIES_LINE_POINTS_SQL = "\nUNION ALL\n".join(f"""
SELECT pos, '{c}' AS series, CAST(pixel AS INTEGER) AS pixel, value FROM ({_PIXELS.format(c)}) WHERE isfinite(value)
QUALIFY row_number() OVER (PARTITION BY pixel ORDER BY pos) = 1 OR row_number() OVER (PARTITION BY pixel ORDER BY pos DESC) = 1
  OR row_number() OVER (PARTITION BY pixel ORDER BY value, pos) = 1 OR row_number() OVER (PARTITION BY pixel ORDER BY value DESC, pos) = 1
""" for c in SERIES_COLUMNS)


def series_line_points(spark: SparkSession, data_dir: str, width: int = 1000) -> DataFrame:
    """The few points of each series that draw the same line, at a width in pixels, as all of them."""
    return ops.line_points(listener_series(spark, data_dir), SERIES_COLUMNS, width)
