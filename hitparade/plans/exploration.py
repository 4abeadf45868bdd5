"""Exploration queries over the chart table as stored.

Shape, column profile, missing and distinct counts, two filters, two
frequency tables and previews of both ends of the table. They read the table
as delivered: repeated rows count, nothing is cleaned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitparade.operators import filters, frequency, ordering, profiling
from hitparade.sources.tables import CHART_ENTRY_COLUMNS, CHART_FIELDS, chart_entries

CHART_SHAPE_SQL = """
SELECT count(*) AS n_rows, CAST(12 AS INTEGER) AS n_cols FROM chart_entries
"""


def chart_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.shape(chart_entries(spark, data_dir))


def _per_column_sql(template: str) -> str:
    return "\nUNION ALL\n".join(template.format(i=i, c=c) for i, c in enumerate(CHART_ENTRY_COLUMNS))


_DTYPES = dict(entry_id="bigint", chart_date="string", region="string", chart="string",
               rank="int", title="string", artist="string", track_url="string",
               trend="string", streams="bigint", file_id="bigint", loaded_at="timestamp_ntz")

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS column_name, '{_DTYPES[c]}' AS dtype, "
    f"count({c}) AS non_null FROM chart_entries" for i, c in enumerate(CHART_ENTRY_COLUMNS))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile(chart_entries(spark, data_dir))


NULL_COUNTS_SQL = _per_column_sql(
    "SELECT '{c}' AS column_name, count(*) - count({c}) AS n_null FROM chart_entries")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(chart_entries(spark, data_dir))


DISTINCT_COUNTS_SQL = _per_column_sql(
    "SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct FROM chart_entries")


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_counts(chart_entries(spark, data_dir))


STREAMS_ABOVE_THRESHOLD_SQL = "SELECT * FROM chart_entries WHERE streams > 2000000"


def streams_above_threshold(spark: SparkSession, data_dir: str,
                            threshold: int = 2_000_000) -> DataFrame:
    return filters.above(chart_entries(spark, data_dir), "streams", threshold)


TITLE_EXACT_MATCH_SQL = "SELECT * FROM chart_entries WHERE title = 'Midnight Rain'"


def title_exact_match(spark: SparkSession, data_dir: str,
                      title: str = "Midnight Rain") -> DataFrame:
    return filters.matching(chart_entries(spark, data_dir), "title", title)


TITLE_COUNTS_BY_CHART_SQL = """
SELECT chart, title, n,
       CAST(row_number() OVER (PARTITION BY chart ORDER BY n DESC, title COLLATE "C") AS INTEGER)
         AS position
FROM (SELECT chart, title, count(*) AS n FROM chart_entries
      WHERE chart IS NOT NULL AND title IS NOT NULL GROUP BY chart, title)
"""


def title_counts_by_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency.value_counts(chart_entries(spark, data_dir), "chart", "title")


WHOLE_ROW_COUNTS_BY_TITLE_SQL = f"""
SELECT {', '.join(CHART_FIELDS)}, count(*) AS n FROM chart_entries
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in CHART_FIELDS)}
GROUP BY ALL
"""


def whole_row_counts_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency.row_counts(chart_entries(spark, data_dir), CHART_FIELDS)


CHART_HEAD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY entry_id) AS INTEGER) AS position, *
FROM chart_entries ORDER BY entry_id LIMIT 5
"""


def chart_head(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return ordering.head(chart_entries(spark, data_dir), ["entry_id"], n)


CHART_TAIL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY entry_id) AS INTEGER) AS position, * FROM
(SELECT * FROM chart_entries ORDER BY entry_id DESC LIMIT 5)
"""


def chart_tail(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return ordering.tail(chart_entries(spark, data_dir), ["entry_id"], n)
