"""Empty tables, awkward column names and all-missing columns."""

import math

import pytest
from pyspark.sql import functions as F

from hitparade.operators import filters, frequency, metrics, profiling
from hitparade.operators import series as ops
from hitparade.operators.history import clean_history
from hitparade.sources.tables import CHART_ENTRY_COLUMNS

ENTRY_DDL = ("entry_id bigint, chart_date string, region string, chart string, rank int, "
             "title string, artist string, track_url string, trend string, streams bigint, "
             "file_id bigint, loaded_at timestamp_ntz")


def test_empty_chart_table(spark):
    empty = spark.createDataFrame([], ENTRY_DDL)
    assert metrics.overview(empty).first().asDict() == {
        "songs": 0, "artists": 0, "regions": 0, "total_streams": 0}
    assert profiling.shape(empty).first().asDict() == {"n_rows": 0, "n_cols": 12}
    assert clean_history(empty).count() == 0
    counts = {r["column_name"]: r["n_null"] for r in profiling.null_counts(empty).collect()}
    assert counts == {c: 0 for c in CHART_ENTRY_COLUMNS}


def test_awkward_column_names(spark):
    # made-up table whose column names need quoting
    df = spark.createDataFrame(
        [(1, "x", 1.0, 3), (2, None, math.nan, 4), (3, "x", None, 5)],
        "`pos` long, `a.b` string, `with space` double, `count` int")
    prof = {r["column_name"]: r["non_null"] for r in profiling.column_profile(df).collect()}
    assert prof == {"pos": 3, "a.b": 2, "with space": 2, "count": 3}
    nulls = {r["column_name"]: r["n_null"] for r in profiling.null_counts(df).collect()}
    assert nulls == {"pos": 0, "a.b": 1, "with space": 2, "count": 0}
    assert filters.drop_incomplete(df).count() == 1
    mask = filters.missing_mask(df, "pos").orderBy("pos").collect()
    assert [r["with space"] for r in mask] == [False, True, True]
    assert filters.above(df, "with space", 0.5).count() == 1
    counts = frequency.row_counts(df, ["a.b", "count"]).collect()
    assert sorted(tuple(r) for r in counts) == [("x", 3, 1), ("x", 5, 1)]
    dist = {r["column_name"]: r["n_distinct"] for r in profiling.distinct_counts(df).collect()}
    assert dist["a.b"] == 1


def test_rolling_mean_with_awkward_names(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(10)], "`p.o.s` long, `v v` double")
    out = {r["p.o.s"]: r["v v"] for r in ops.rolling_mean(df, ["v v"], "p.o.s", n=3).collect()}
    assert out[0] is None and out[1] is None and out[2] == pytest.approx(1.0)


def test_all_missing_column(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "pos long, s double")
    assert ops.smooth(df, ["s"], enabled=True).count() == 0
    assert profiling.missing_counts(df).where(F.col("column_name") == "s").first()["n_missing"] == 2
