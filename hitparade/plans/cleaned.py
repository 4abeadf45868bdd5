"""The clean chart history shared by the report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitparade.operators.history import clean_history, clean_stored_history
from hitparade.session import has_work_dir
from hitparade.sources.materialized import materialize
from hitparade.sources.tables import chart_entries, table_path


def clean_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean history of ``data_dir``'s chart table, materialized once per source version.

    Without a configured work folder (``spark.checkpoint.dir``) nothing can be
    shared between jobs, and the clean history is computed as part of the
    calling job instead.
    """
    entries = chart_entries(spark, data_dir)
    if not has_work_dir(spark):
        return clean_history(entries)
    return materialize(spark, "clean_history", [table_path(data_dir, "chart_entries")], lambda: clean_stored_history(entries))
