"""Streaming jobs: many micro-batches, any arrival order, stops and restarts.

The tables are cut into several landing files; the jobs read them a file per
micro-batch. A restart is a second run over the same state folder after more
files have landed. The final tables must equal the batch definitions.
"""
from pathlib import Path

import pytest
from pyspark.sql import Window, functions as F

from hitparade.plans import  streams
from hitparade.streaming.state import BatchLog, OnceTable


def land(df, folder, n, order):
    """Write ``df`` as ``n`` files, cut by ``order`` (file i holds the i-th slice)."""
    cut = df.withColumn("_slice", F.ntile(n).over(Window.orderBy(*order)))
    for i in range(1, n + 1):
        (cut.where(F.col("_slice") == i).drop("_slice").coalesce(1)
         .write.parquet(f"{folder}/part_{i:03d}"))
    return [f"{folder}/part_{i:03d}" for i in range(1, n + 1)]


def landing(spark, parts, dest, upto):
    """Copy the first ``upto`` slices into the landing folder ``dest``."""
    for p in parts[:upto]:
        name = p.rsplit("/", 1)[1]
        spark.read.parquet(p).coalesce(1).write.mode("ignore").parquet(f"{dest}/{name}")
    return f"{dest}/*"


@pytest.fixture(scope="module")
def entries(spark, sf001):
    return spark.read.parquet(f"{sf001}/chart_entries.parquet")


def test_rows_are_shuffled_once_to_write_each_key_once(spark, scratch_dir):
    """Made-up rows: every key twice."""
    log = BatchLog(spark, scratch_dir)
    table = OnceTable(spark, f"{scratch_dir}/rows", log, ["id"], "part", "id bigint, part bigint, text string")
    rows = spark.range(0, 200, 1, 4).selectExpr("id % 100 AS id", "id % 5 AS part", "'t' || id % 100 AS text")
    assert table.arranged(rows)._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert table.add(rows, 0).count() == 100
    log.commit(0)
    assert table.add(rows, 1).count() == 0
