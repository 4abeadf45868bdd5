"""Hand-written inputs with known results: a small chart CSV and a small series."""

import math

import pytest
from pyspark.sql import functions as F

from hitparade.operators import filters, frequency, metrics, ordering, profiling
from hitparade.operators import series as ops
from hitparade.sources.csv_file import read_csv, with_position

# Made-up chart rows for the test: a doubled quote, a joint credit, the
# missing-value tokens NA, None, NaN and empty fields, and a repeated row.
CHART_CSV = '''title,artist,region,chart,streams
Alpha,Ann,North,top,2500000
Alpha,Ann,North,top,2500000
Alpha,Ann,South,viral,
"Beta, ""Live""",Bo,North,top,2000000
alpha,"Ann, Bo",South,top,2000001
NA,Cy,North,top,10
Gamma,,South,,3000000
Gamma,Cy,None,viral,NaN
'''


@pytest.fixture(scope="module")
def charts(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("csv") / "charts.csv"
    path.write_text(CHART_CSV)
    return with_position(read_csv(spark, str(path))).cache()


def positions(df):
    return sorted(r["pos"] for r in df.select("pos").collect())


def test_scan_types_and_quotes(charts):
    assert dict(charts.dtypes)["streams"] == "bigint"
    assert charts.where("pos = 3").first()["title"] == 'Beta, "Live"'
    assert positions(charts) == list(range(8))


def test_shape_and_null_counts(charts):
    table = charts.drop("pos")
    assert profiling.shape(table).first().asDict() == {"n_rows": 8, "n_cols": 5}
    nulls = {r["column_name"]: r["n_null"] for r in profiling.null_counts(table).collect()}
    assert nulls == {"title": 1, "artist": 1, "region": 1, "chart": 1, "streams": 2}


def test_overview(charts):
    assert metrics.overview(charts).first().asDict() == {
        "songs": 4, "artists": 4, "regions": 2, "total_streams": 12_000_011}


def test_filters(charts):
    assert positions(filters.above(charts, "streams", 2_000_000)) == [0, 1, 4, 6]
    assert positions(filters.matching(charts, "title", "Alpha")) == [0, 1, 2]
    assert positions(filters.drop_incomplete(charts.drop("pos").join(
        charts, ["title", "artist", "region", "chart", "streams"]).select(charts.columns),
        ["title", "artist", "region", "chart", "streams"])) == [0, 0, 1, 1, 3, 4]
    assert positions(filters.drop_incomplete(charts, ["title", "artist", "region", "chart",
                                                      "streams"])) == [0, 1, 3, 4]


def test_value_counts_order(charts):
    got = [tuple(r) for r in frequency.value_counts(charts, "chart", "title")
           .orderBy("chart", "position").collect()]
    assert got == [("top", "Alpha", 2, 1), ("top", 'Beta, "Live"', 1, 2), ("top", "alpha", 1, 3),
                   ("viral", "Alpha", 1, 1), ("viral", "Gamma", 1, 2)]


def test_whole_row_counts(charts):
    cols = ["title", "artist", "region", "chart", "streams"]
    got = sorted(tuple(r) for r in frequency.row_counts(charts, cols).collect())
    assert got == sorted([("Alpha", "Ann", "North", "top", 2500000, 2),
                          ('Beta, "Live"', "Bo", "North", "top", 2000000, 1),
                          ("alpha", "Ann, Bo", "South", "top", 2000001, 1)])


def test_head_and_tail(charts):
    assert [r["pos"] for r in ordering.head(charts, ["pos"]).orderBy("position").collect()] == \
        [0, 1, 2, 3, 4]
    assert [r["pos"] for r in ordering.tail(charts, ["pos"]).orderBy("position").collect()] == \
        [3, 4, 5, 6, 7]


def series_rows(missing=None):
    rows = []
    for pos in range(20):
        x = float(pos + 1)
        y = 10.0 * x if pos != 9 else missing
        rows.append((pos, x, y))
    return rows


@pytest.fixture(scope="module")
def series(spark):
    return spark.createDataFrame(series_rows(), "pos long, x double, y double")


def test_rolling_mean_of_x(series):
    got = {r["pos"]: r["x"] for r in ops.rolling_mean(series, ["x"]).collect()}
    assert all(got[p] is None for p in range(6))
    assert all(got[p] == pytest.approx(p - 2) for p in range(6, 20))


def test_smooth_drops_incomplete_positions(series):
    assert positions(ops.smooth(series, ["x"], enabled=True)) == list(range(6, 20))
    assert positions(ops.smooth(series, ["x", "y"], enabled=True)) == [6, 7, 8, 16, 17, 18, 19]


@pytest.mark.parametrize("bad", [math.nan, math.inf, -math.inf])
def test_nan_and_infinity_are_missing(spark, bad):
    df = spark.createDataFrame(series_rows(bad), "pos long, x double, y double")
    assert positions(ops.smooth(df, ["x", "y"], enabled=True)) == [6, 7, 8, 16, 17, 18, 19]


@pytest.mark.parametrize("block", [1, 7, 8, 1000])
def test_block_size_does_not_change_results(series, block):
    got = ops.rolling_mean(series.repartition(3), ["x", "y"], block_size=block)
    want = ops.rolling_mean(series, ["x", "y"], block_size=1 << 17)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_short_series_and_smoothing_off(series):
    assert ops.smooth(series.where("pos < 6"), ["x"], enabled=True).count() == 0
    assert sorted(map(tuple, ops.smooth(series, ["x", "y"]).collect())) == \
        sorted(map(tuple, series.collect()))


def test_long_form_keeps_missing_values(series):
    long = ops.to_long(series, "pos", ["x", "y"])
    assert long.count() == 40
    assert long.where(F.col("value").isNull()).count() == 1


def test_read_csv_with_schema_and_quoted_newlines(spark, tmp_path):
    # made-up rows: a title holding a newline inside quotes, and a missing-value token
    path = tmp_path / "multi.csv"
    path.write_text('title,streams\n"Line one\nline two",5\nNA,7\n')
    df = read_csv(spark, str(path), schema="title string, streams bigint", multi_line=True)
    rows = sorted(((r["title"] or ""), r["streams"]) for r in df.collect())
    assert rows == [("", 7), ("Line one\nline two", 5)]
    assert dict(df.dtypes) == {"title": "string", "streams": "bigint"}
