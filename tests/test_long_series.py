"""Long series: wide windows, and the points that a line needs."""

import math
import random

import numpy as np
import pytest

from hitparade.operators import series as ops
from hitparade.plans import series
from tests.conftest import duck
from tests.rowcompare import assert_same


def test_line_points_match_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        assert_same(series.series_line_points(spark, folder).toPandas(), duck(folder, series.SERIES_LINE_POINTS_SQL))


@pytest.mark.parametrize("width", [1, 7, 50, 5000])
def test_points_with_ties_and_gaps(spark, width):
    rng = random.Random(9)
    rows = [(p, rng.choice([1.0, 2.0, -1.0, None, math.nan, math.inf]), None) for p in range(-20, 300) if p % 17]
    df = spark.createDataFrame(rows, "pos long, a double, value double").repartition(3)
    columns = {}
    for p, v, _ in rows:
        if v is not None and math.isfinite(v):
            columns.setdefault((p - rows[0][0]) * width // (rows[-1][0] - rows[0][0] + 1), []).append((p, v))
    want = {(p, "a", x, v) for x, found in columns.items() for p, v in (
        found[0], found[-1], min(found, key=lambda t: (t[1], t[0])), min(found, key=lambda t: (-t[1], t[0])))}
    got = [tuple(r) for r in ops.line_points(df, ["a", "value"], width).collect()]
    assert len(got) == len(want) and set(got) == want
    assert ops.line_points(df.limit(0), ["a"], width).count() == 0


@pytest.mark.parametrize("n,block", [(1, 10), (7, 64), (50, 7), (400, 16)])
def test_wide_windows_equal_short_ones(spark, n, block):
    rng = random.Random(n)
    rows = [(p, None if rng.random() < 0.5 / n else 100 + rng.random(), math.nan if p % 97 == 0 else 1.0, "kept") for p in range(900) if p != 500]
    df = spark.createDataFrame(rows, "pos long, a double, b double, other string").repartition(4)
    got = ops.wide_rolling_mean(df, ["a", "b"], "pos", n, block)
    assert_same(got.toPandas(), ops.rolling_mean(df, ["a", "b"], "pos", n).toPandas())


def test_a_window_of_a_million(spark):
    values = np.sin(np.arange(1_200_000))
    df = spark.range(1_200_000).selectExpr("id AS pos", "sin(CAST(id AS DOUBLE)) AS a")
    got = ops.rolling_mean(df, ["a"], "pos", 1_000_000).where("a IS NOT NULL").orderBy("pos").toPandas()
    sums = np.append(0, np.cumsum(values))
    assert len(got) == 200_001 and np.allclose(got["a"], (sums[1_000_000:] - sums[:200_001]) / 1_000_000, atol=1e-12)
