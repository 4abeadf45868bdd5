"""Jobs that clean, audit and restate the loaded chart history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hitparade.functions.dates import dmy_date, is_iso_date
from hitparade.operators import corrections, history, metrics
from hitparade.plans.cleaned import clean_entries
from hitparade.plans.sqlparts import CLEAN_HISTORY, ONE_PER_ENTRY, day_sql
from hitparade.session import new_folder
from hitparade.sources.sinks import VersionedTable, write_parquet
from hitparade.sources.tables import chart_corrections, chart_entries

CHART_ENTRIES_DEDUP_SQL = CLEAN_HISTORY


def chart_entries_dedup(spark: SparkSession, data_dir: str,
                        target: str | None = None) -> DataFrame:
    """Write the clean chart history and return it as read from the written table.

    Without ``target`` the table is the shared materialized clean history
    (written once per version of the source, reused by every report);
    with ``target`` it is (also) written to that folder.
    """
    if target is None:
        return clean_entries(spark, data_dir)
    write_parquet(history.clean_history(chart_entries(spark, data_dir)), target)
    return spark.read.parquet(target)


CHART_HISTORY_AS_OF_SQL = CLEAN_HISTORY.replace(
    "FROM chart_entries",
    "FROM chart_entries WHERE loaded_at <= TIMESTAMP '2022-01-01 00:00:00'")


def chart_history_as_of(spark: SparkSession, data_dir: str,
                        as_of: str = "2022-01-01 00:00:00") -> DataFrame:
    """The clean history as it was known at ``as_of`` (later loads not yet seen)."""
    return history.clean_history(history.as_of(chart_entries(spark, data_dir), as_of))


RELOADED_CHART_DAYS_SQL = f"""
SELECT chart_date, region, chart, count(*) AS n_files,
       arg_max(file_id, (first_loaded, file_id)) AS kept_file_id, sum(n) AS n_rows,
       min(first_loaded) AS first_loaded_at, max(last_loaded) AS last_loaded_at
FROM (SELECT chart_date, region, chart, file_id, count(*) AS n, min(loaded_at) AS first_loaded,
             max(loaded_at) AS last_loaded
      FROM ({ONE_PER_ENTRY}) WHERE chart_date IS NOT NULL AND region IS NOT NULL AND chart IS NOT NULL
      GROUP BY ALL)
GROUP BY chart_date, region, chart HAVING count(*) > 1
"""


def reloaded_chart_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.reloaded_chart_days(chart_entries(spark, data_dir))


DUPLICATE_ENTRY_REPORT_SQL = """
SELECT entry_id, count(*) AS n_copies FROM chart_entries GROUP BY entry_id HAVING count(*) > 1
"""


def duplicate_entry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.duplicate_entries(chart_entries(spark, data_dir))


LATE_ENTRY_REPORT_SQL = f"""
SELECT entry_id, region, chart, day, loaded_at, delay_hours FROM (
  SELECT *, CAST(floor(epoch(loaded_at - CAST(day AS TIMESTAMP)) / 3600) AS BIGINT) AS delay_hours
  FROM (SELECT *, {day_sql()} AS day FROM ({ONE_PER_ENTRY})) WHERE day IS NOT NULL)
WHERE delay_hours > 72
"""


def late_entry_report(spark: SparkSession, data_dir: str, max_hours: int = 72) -> DataFrame:
    """Rows loaded more than ``max_hours`` whole hours after their chart day began."""
    rows = history.with_day(history.one_row_per_entry(
        chart_entries(spark, data_dir), "chart_date", "region", "chart", "loaded_at"))
    delay = F.expr("CAST(CAST(loaded_at - CAST(day AS TIMESTAMP_NTZ) AS INTERVAL HOUR) AS BIGINT)")
    return (rows.withColumn("delay_hours", delay)
            .where(F.col("delay_hours") > max_hours)
            .select("entry_id", "region", "chart", "day", "loaded_at", "delay_hours"))


BAD_CHART_DATES_SQL = f"""
SELECT entry_id, chart_date,
       CASE WHEN regexp_full_match(chart_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
            THEN CAST(try_strptime(chart_date, '%d/%m/%Y') AS DATE) END AS read_as
FROM ({ONE_PER_ENTRY})
WHERE chart_date IS NOT NULL AND NOT coalesce(
  regexp_full_match(chart_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND try_strptime(chart_date, '%Y-%m-%d') IS NOT NULL, false)
"""


def bad_chart_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose chart_date is not a valid ISO date, with the day it reads as, if any."""
    rows = history.one_row_per_entry(chart_entries(spark, data_dir), "chart_date")
    return (rows.where(F.col("chart_date").isNotNull() & ~is_iso_date(F.col("chart_date")))
            .select("entry_id", "chart_date", dmy_date(F.col("chart_date")).alias("read_as")))


_WINNERS_SQL = """
SELECT * FROM chart_corrections
QUALIFY row_number() OVER (PARTITION BY chart_date, region, chart, rank
                           ORDER BY corrected_at DESC, correction_id DESC) = 1
"""

CHART_CORRECTIONS_MERGE_SQL = f"""
WITH h AS ({ONE_PER_ENTRY}), w AS ({_WINNERS_SQL})
SELECT h.*, CAST(NULL AS BIGINT) AS correction_id FROM h
WHERE chart_date IS NULL OR region IS NULL OR chart IS NULL OR rank IS NULL
   OR NOT EXISTS (SELECT 1 FROM w WHERE w.chart_date = h.chart_date AND w.region = h.region
                  AND w.chart = h.chart AND w.rank = h.rank)
UNION ALL
SELECT CAST(NULL AS BIGINT), chart_date, region, chart, rank, title, artist, track_url, trend,
       streams, CAST(NULL AS BIGINT), corrected_at, correction_id
FROM w WHERE action = 'upsert'
"""


def chart_corrections_merge(spark: SparkSession, data_dir: str,
                            table_root: str | None = None) -> DataFrame:
    """Merge the corrections into the chart table, written as its next version.

    The table under ``table_root`` (by default a new folder in the work
    folder) is replaced by the merged rows as its next version; when it has
    no version yet, the loaded history is the table to correct. Running the
    merge again over its own output writes the same rows.
    """
    table = VersionedTable(spark, table_root or new_folder(spark, "chart_table"))
    current = (table.read() if table.current_version() is not None
               else chart_entries(spark, data_dir))
    merged = corrections.merge_corrections(current, chart_corrections(spark, data_dir))
    return table.replace(merged)


REGION_STREAMS_AFTER_CORRECTIONS_SQL = f"""
WITH b AS (SELECT region, CAST(coalesce(sum(streams), 0) AS BIGINT) AS s, count(*) AS n
           FROM ({ONE_PER_ENTRY}) WHERE region IS NOT NULL GROUP BY region),
     a AS (SELECT region, CAST(coalesce(sum(streams), 0) AS BIGINT) AS s, count(*) AS n
           FROM ({CHART_CORRECTIONS_MERGE_SQL}) WHERE region IS NOT NULL GROUP BY region)
SELECT coalesce(a.region, b.region) AS region, coalesce(b.s, 0) AS streams_before,
       coalesce(a.s, 0) AS streams_after, coalesce(a.s, 0) - coalesce(b.s, 0) AS delta,
       coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after
FROM a FULL OUTER JOIN b ON a.region = b.region
"""


def region_streams_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, streams and rows before and after merging the corrections."""
    entries = chart_entries(spark, data_dir)
    before = (history.one_row_per_entry(entries).where(F.col("region").isNotNull())
              .groupBy("region").agg(metrics.total("streams").alias("b_s"),
                                     F.count("*").alias("b_n")))
    merged = corrections.merge_corrections(entries, chart_corrections(spark, data_dir))
    after = (merged.where(F.col("region").isNotNull()).groupBy("region")
             .agg(metrics.total("streams").alias("a_s"), F.count("*").alias("a_n")))
    joined = before.join(after, "region", "full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "region", F.coalesce("b_s", zero).alias("streams_before"),
        F.coalesce("a_s", zero).alias("streams_after"),
        (F.coalesce("a_s", zero) - F.coalesce("b_s", zero)).alias("delta"),
        F.coalesce("b_n", zero).alias("rows_before"), F.coalesce("a_n", zero).alias("rows_after"))
