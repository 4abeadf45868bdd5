"""Keeping the chart table current, and what the dashboard showed on the way."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from hitparade.operators import tile_history
from hitparade.operators.refresh import refresh
from hitparade.plans.history import CHART_CORRECTIONS_MERGE_SQL
from hitparade.plans.sqlparts import CLEAN_HISTORY, ONE_PER_ENTRY
from hitparade.session import new_folder
from hitparade.sources.day_table import ChartDayTable
from hitparade.sources.tables import chart_corrections, chart_entries


def _table_sql(before: str) -> str:
    """The chart table of what was loaded and corrected before a moment."""
    return (CHART_CORRECTIONS_MERGE_SQL.replace(ONE_PER_ENTRY, CLEAN_HISTORY)
            .replace("FROM chart_entries", f"FROM (SELECT * FROM chart_entries WHERE loaded_at < TIMESTAMP '{before}')")
            .replace("FROM chart_corrections", f"FROM (SELECT * FROM chart_corrections WHERE corrected_at < TIMESTAMP '{before}')"))


CHART_TABLE_REFRESH_SQL = f"""
WITH old AS ({_table_sql('2023-07-01')}), new AS ({_table_sql('9999-01-01')}),
days AS (
  SELECT chart_date, region, chart, count(*) FILTER (WHERE was) AS rows_before, count(*) FILTER (WHERE NOT was) AS rows_after, 0 AS added, 0 AS removed
  FROM (SELECT *, true AS was FROM old UNION ALL SELECT *, false FROM new) GROUP BY ALL
  UNION ALL SELECT chart_date, region, chart, 0, 0, count(*), 0 FROM (SELECT * FROM new EXCEPT ALL SELECT * FROM old) GROUP BY ALL
  UNION ALL SELECT chart_date, region, chart, 0, 0, 0, count(*) FROM (SELECT * FROM old EXCEPT ALL SELECT * FROM new) GROUP BY ALL)
SELECT chart_date, region, chart, CAST(sum(rows_before) AS BIGINT) AS rows_before, CAST(sum(rows_after) AS BIGINT) AS rows_after,
       CAST(sum(added) AS BIGINT) AS rows_added, CAST(sum(removed) AS BIGINT) AS rows_removed
FROM days GROUP BY chart_date, region, chart HAVING sum(added) + sum(removed) > 0
"""


def chart_table_refresh(spark: SparkSession, data_dir: str, since: datetime = datetime(2023, 7, 1), table_root: str | None = None) -> DataFrame:
    """Refresh the chart table from its state at ``since``, and report per chart-day what changed.

    The table lies below ``table_root`` (by default a new work folder), where it
    is first built if need be. A run that was stopped continues when run again;
    after a finished one, running again only returns the report.
    """
    table = ChartDayTable(spark, table_root or new_folder(spark, "chart_day_table"))
    entries, corrections = chart_entries(spark, data_dir), chart_corrections(spark, data_dir)
    if table.state() is None:
        refresh(table, entries, corrections, since)
    if table.state().since != since:
        refresh(table, entries, corrections)
    return table.changes()


DASHBOARD_TILE_HISTORY_SQL = f"""
WITH e AS ({ONE_PER_ENTRY}),
loads AS (SELECT chart_date, region, chart, file_id, min(loaded_at) AS first FROM e GROUP BY ALL),
ends AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day
         FROM (SELECT CAST(loaded_at AS DATE) AS d FROM e UNION ALL SELECT CAST(corrected_at AS DATE) FROM chart_corrections)),
rows AS (
  SELECT e.title, e.artist, e.region, e.streams, e.loaded_at AS since,
         least((SELECT min(first) FROM loads l WHERE l.chart_date = e.chart_date AND l.region = e.region AND l.chart = e.chart
                AND (l.first, l.file_id) > (own.first, own.file_id)),
               (SELECT min(corrected_at) FROM chart_corrections c WHERE c.chart_date = e.chart_date AND c.region = e.region
                AND c.chart = e.chart AND c.rank = e.rank)) AS until
  FROM e LEFT JOIN loads own ON own.chart_date = e.chart_date AND own.region = e.region AND own.chart = e.chart AND own.file_id = e.file_id
  UNION ALL
  SELECT title, artist, region, streams, corrected_at,
         (SELECT min(corrected_at) FROM chart_corrections n WHERE n.chart_date = c.chart_date AND n.region = c.region AND n.chart = c.chart
          AND n.rank = c.rank AND (n.corrected_at, n.correction_id) > (c.corrected_at, c.correction_id))
  FROM chart_corrections c WHERE action = 'upsert')
SELECT day, count(DISTINCT title) AS songs, count(DISTINCT artist) AS artists, count(DISTINCT region) AS regions,
       CAST(coalesce(sum(streams), 0) AS BIGINT) AS total_streams
FROM ends LEFT JOIN rows ON since < day + INTERVAL 1 DAY AND (until IS NULL OR until >= day + INTERVAL 1 DAY)
GROUP BY day
"""


def dashboard_tile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard tiles at the end of each day on which the chart table could change."""
    entries, corrections = chart_entries(spark, data_dir), chart_corrections(spark, data_dir)
    path = new_folder(spark, "table_changes")
    tile_history.signed_changes(tile_history.lifetimes(entries, corrections)).write.parquet(path)
    moments = entries.select(F.to_date("loaded_at").alias("day")).unionByName(corrections.select(F.to_date("corrected_at").alias("day")))
    calendar = (moments.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
                .select(F.explode(F.sequence("first", "last")).alias("day")))
    return tile_history.tiles_by_day(spark.read.parquet(path), calendar)
