"""Streaming jobs run over the chart tables of a data folder.

Each job reads its table as a file stream (the table's file named by a
glob), processes everything available and returns the final result. A
job's checkpoint and state live in a new folder below the work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitparade.plans import charts, dashboard, delivery, history
from hitparade.plans.sqlparts import ONE_PER_ENTRY, day_sql
from hitparade.session import new_folder
from hitparade.sources.tables import chart_entries
from hitparade.streaming import jobs


def table_glob(data_dir: str, name: str) -> str:
    """A glob naming one table file, usable as a file-stream source."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


STREAMING_ENTRY_DEDUP_SQL = ONE_PER_ENTRY


def streaming_entry_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.entry_dedup(spark, table_glob(data_dir, "chart_entries"),
                            new_folder(spark, "streaming_entry_dedup"))


STREAMING_NEW_TOP10_ALERTS_SQL = """
SELECT DISTINCT entry_id, chart_date, region, rank, title, artist, track_url, loaded_at
FROM chart_entries WHERE chart = 'top' AND trend = 'NEW_ENTRY' AND rank BETWEEN 1 AND 10
"""


def streaming_new_top10_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.new_top10_alerts(spark, table_glob(data_dir, "chart_entries"),
                                 new_folder(spark, "streaming_new_top10_alerts"))


STREAMING_OVERVIEW_SQL = dashboard.DASHBOARD_OVERVIEW_SQL


def streaming_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.live_overview(spark, table_glob(data_dir, "chart_entries"),
                              new_folder(spark, "streaming_overview"))


STREAMING_DAILY_REGION_STREAMS_SQL = f"""
SELECT region, day,
       CAST(coalesce(sum(streams) FILTER (WHERE on_time), 0) AS BIGINT) AS total_streams,
       count(*) FILTER (WHERE on_time) AS n_rows, count(*) FILTER (WHERE NOT on_time) AS n_late
FROM (SELECT *, loaded_at < CAST(day + 8 AS TIMESTAMP) AS on_time FROM (
        SELECT *, {day_sql()} AS day FROM ({ONE_PER_ENTRY}))
      WHERE chart = 'top' AND region IS NOT NULL AND day IS NOT NULL)
GROUP BY region, day
"""


def streaming_daily_region_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.daily_region_streams(spark, table_glob(data_dir, "chart_entries"),
                                     new_folder(spark, "streaming_daily_region_streams"))


STREAMING_LOAD_RATE_SQL = """
SELECT date_trunc('hour', loaded_at) AS window_start, count(*) AS n_rows,
       count(DISTINCT entry_id) AS n_entries, count(DISTINCT file_id) AS n_files
FROM chart_entries GROUP BY 1
"""


def streaming_load_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.load_rate(spark, table_glob(data_dir, "chart_entries"),
                          new_folder(spark, "streaming_load_rate"))


STREAMING_CHART_INGEST_SQL = delivery.CHART_CSV_LOAD_SQL


def streaming_chart_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.chart_ingest(spark, table_glob(data_dir, "chart_lines"),
                             new_folder(spark, "streaming_chart_ingest"))


STREAMING_CORRECTIONS_MERGE_SQL = history.CHART_CORRECTIONS_MERGE_SQL


def streaming_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.corrections_merge(spark, chart_entries(spark, data_dir),
                                  table_glob(data_dir, "chart_corrections"),
                                  new_folder(spark, "streaming_corrections_merge"))


STREAMING_REGION_STREAMS_SMOOTHED_SQL = charts.REGION_DAILY_STREAMS_SMOOTHED_SQL


def streaming_region_streams_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.region_streams_smoothed(spark, table_glob(data_dir, "chart_entries"),
                                        new_folder(spark, "streaming_region_streams_smoothed"))
