"""The chart tables, stored as Parquet under one data folder.

Every reader returns a lazy DataFrame, so column pruning and filter pushdown
reach the Parquet scan of whatever query uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Loaded chart history, one row per delivered chart row, in stored order.
CHART_ENTRY_COLUMNS = (
    "entry_id", "chart_date", "region", "chart", "rank", "title", "artist",
    "track_url", "trend", "streams", "file_id", "loaded_at",
)

# The nine fields of a chart CSV file, as loaded (``date`` and ``url`` are
# renamed ``chart_date`` and ``track_url``).
CHART_FIELDS = ("title", "chart_date", "region", "chart", "rank", "artist",
                "track_url", "trend", "streams")

SERIES_COLUMNS = ("series_a", "series_b", "series_c", "series_d")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data folder, read lazily from Parquet."""
    return spark.read.parquet(table_path(data_dir, name))


def chart_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chart_entries")


def chart_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chart_corrections")


def chart_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chart_files")


def chart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chart_lines")


def listener_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listener_series")


def chart_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chart_exports")
