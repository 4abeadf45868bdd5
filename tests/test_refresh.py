"""Refreshing the chart table by chart-day."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter, functions as F

from hitparade.operators import metrics, tile_history
from hitparade.operators.refresh import refresh, table_at
from hitparade.plans.refresh import (CHART_TABLE_REFRESH_SQL, DASHBOARD_TILE_HISTORY_SQL, chart_table_refresh,
                                     dashboard_tile_history)
from hitparade.sources.day_table import ChartDayTable
from hitparade.sources.tables import chart_corrections, chart_entries
from tests.conftest import duck
from tests.rowcompare import assert_same

END = datetime(9999, 1, 1)


def test_report_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(chart_table_refresh(spark, folder).toPandas(), duck(folder, CHART_TABLE_REFRESH_SQL))


def test_nightly_refreshes_end_in_the_table_of_all_loads(spark, odd, scratch_dir):
    entries, corrections = chart_entries(spark, odd), chart_corrections(spark, odd)
    table = ChartDayTable(spark, scratch_dir)
    for upto in (datetime(2021, 1, 1), datetime(2022, 6, 1), datetime(2022, 6, 1, 1), None, None):
        refresh(table, entries, corrections, upto)
        assert_same(table.read().toPandas(), table_at(entries, corrections, upto or END).toPandas())
    assert table.changes().count() == 0


def test_one_delivery_rewrites_only_its_days(spark, odd, scratch_dir):
    entries, corrections = chart_entries(spark, odd), chart_corrections(spark, odd)
    table = ChartDayTable(spark, scratch_dir)
    refresh(table, entries, corrections)
    day = entries.where("chart_date IS NOT NULL AND region IS NOT NULL AND chart = 'top'").groupBy("chart_date", "region", "chart").count().orderBy("count").first()
    again = (entries.where((F.col("chart_date") == day.chart_date) & (F.col("region") == day.region) & (F.col("chart") == "top"))
             .withColumn("file_id", F.lit(10 ** 9).cast("bigint")).withColumn("entry_id", F.col("entry_id") + 10 ** 9)
             .withColumn("loaded_at", F.lit(datetime(2030, 1, 1))))
    refresh(table, entries.unionByName(again), corrections)
    (change,) = table.changes().collect()
    written = spark.read.parquet(f"{scratch_dir}/rows/refresh={table.state().refresh}")
    assert (change.chart_date, change.region, change.chart) == tuple(day)[:3] and written.count() == change.rows_after > 0


@pytest.mark.parametrize("writes", range(6))
def test_a_stop_before_any_write_loses_nothing(spark, odd, scratch_dir, monkeypatch, writes):
    """The run is stopped at its n-th write, once before and once after files were made, and then run again."""
    want, real, seen = duck(odd, CHART_TABLE_REFRESH_SQL), DataFrameWriter.parquet, []

    def failing(self, path, *args, **kwargs):
        seen.append(path)
        if len(seen) == writes + 1:
            real(self, path, *args, **kwargs)
            done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
            done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(done, False)
            raise RuntimeError("stopped")
        return real(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", failing)
    with pytest.raises(RuntimeError):
        chart_table_refresh(spark, odd, table_root=scratch_dir)
    assert_same(chart_table_refresh(spark, odd, table_root=scratch_dir).toPandas(), want)
    n = len(seen)
    assert_same(chart_table_refresh(spark, odd, table_root=scratch_dir).toPandas(), want)
    assert len(seen) == n
    entries, corrections = chart_entries(spark, odd), chart_corrections(spark, odd)
    assert_same(ChartDayTable(spark, scratch_dir).read().toPandas(), table_at(entries, corrections, END).toPandas())


def test_tile_history_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(dashboard_tile_history(spark, folder).toPandas(), duck(folder, DASHBOARD_TILE_HISTORY_SQL))


def test_tile_history_equals_a_recount_of_the_table(spark, odd):
    entries, corrections = chart_entries(spark, odd), chart_corrections(spark, odd)
    got = {r.day: tuple(r)[1:] for r in dashboard_tile_history(spark, odd).collect()}
    for day in (sorted(got)[n] for n in (0, len(got) // 3, len(got) // 2, -1)):
        end = datetime.combine(day, datetime.min.time()) + timedelta(1)
        assert got[day] == tuple(metrics.overview(table_at(entries, corrections, end)).first())


def test_a_value_counts_until_its_last_row_goes(spark):
    rows = [("a", "x", "r", 5, 1, 4), ("a", "y", "r", None, 2, 3), ("b", None, "r", 7, 2, 2), ("a", "x", None, 1, 6, None)]
    at = lambda n: n and datetime(2024, 1, n, 12)
    df = spark.createDataFrame([(*r[:4], at(r[4]), at(r[5])) for r in rows],
                               "title string, artist string, region string, streams long, since timestamp_ntz, until timestamp_ntz")
    days = spark.createDataFrame([(date(2024, 1, n),) for n in range(1, 8)], "day date")
    got = [tuple(r)[1:] for r in tile_history.tiles_by_day(tile_history.signed_changes(df), days).orderBy("day").collect()]
    assert got == [(1, 1, 1, 5), (1, 2, 1, 5), (1, 1, 1, 5), (0, 0, 0, 0), (0, 0, 0, 0), (1, 1, 0, 1), (1, 1, 0, 1)]


def test_the_table_at_a_moment_keeps_other_rows_in_place(spark, scratch_dir):
    """Made-up rows: one is stored twice, and one is deleted by a correction."""
    rows = spark.range(0, 2000, 1, 4).selectExpr(
        "id AS entry_id", "'2023-01-01' AS chart_date", "'r' || id % 7 AS region", "'top' AS chart", "CAST(id AS INT) AS rank", "'t' AS title",
        "'a' AS artist", "'u' AS track_url", "'NEW_ENTRY' AS trend", "id AS streams", "1L AS file_id", "timestamp_ntz '2023-01-02' AS loaded_at")
    rows.unionByName(rows.where("entry_id = 1999")).write.parquet(f"{scratch_dir}/rows")
    stored = spark.read.parquet(f"{scratch_dir}/rows")
    fix = (rows.where("entry_id = 1998").drop("entry_id", "file_id").withColumnRenamed("loaded_at", "corrected_at")
           .selectExpr("*", "'delete' AS action", "1L AS correction_id"))
    found = [r.entry_id for r in table_at(stored, fix, END).collect()]
    assert found[:1000] == [r.entry_id for r in stored.collect() if r.entry_id < 1998][:1000]
    assert sorted(found) == [n for n in range(2000) if n != 1998]
