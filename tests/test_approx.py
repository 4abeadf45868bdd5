"""Approximate jobs stay within their stated error of the exact answers."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hitparade.operators.history import with_day
from hitparade.plans import dashboard
from hitparade.plans.cleaned import clean_entries
from hitparade.plans.sqlparts import with_clean
from tests.conftest import duck


def within(est, exact, rel):
    return abs(est - exact) <= rel * max(exact, 1)


def test_approx_overview(spark, sf01):
    est = dashboard.approx_overview(spark, sf01).first()
    exact = duck(sf01, dashboard.DASHBOARD_OVERVIEW_SQL).iloc[0]
    for k in ("songs", "artists", "regions"):
        assert within(est[k], exact[k], 0.05)
    assert est["total_streams"] == exact["total_streams"]


def test_approx_daily_distinct(spark, sf01):
    est = dashboard.approx_daily_distinct(spark, sf01).toPandas()
    est["day"] = pd.to_datetime(est["day"])
    est = est.set_index("day")
    exact = duck(sf01, with_clean(
        "SELECT day, count(*) AS entries, count(DISTINCT track_url) AS tracks, "
        "count(DISTINCT artist) AS artists FROM dated WHERE day IS NOT NULL GROUP BY day"))
    exact["day"] = pd.to_datetime(exact["day"])
    exact = exact.set_index("day")
    assert len(est) == len(exact)
    for day, row in exact.iterrows():
        got = est.loc[day]
        assert got["entries"] == row["entries"]
        assert within(got["tracks"], row["tracks"], 0.05)
        assert within(got["artists"], row["artists"], 0.05)


def test_approx_quantiles_positions(spark, sf01):
    est = {r["region"]: r for r in dashboard.approx_streams_quantiles(spark, sf01).collect()}
    values = duck(sf01, with_clean(
        "SELECT region, streams FROM clean WHERE chart = 'top' AND region IS NOT NULL "
        "AND streams IS NOT NULL"))
    for region, grp in values.groupby("region"):
        s = sorted(grp["streams"])
        n = len(s)
        assert est[region]["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = est[region][name]
            lo = next(i for i, x in enumerate(s) if x == v) + 1
            hi = max(i for i, x in enumerate(s) if x == v) + 1
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("share", [0.002, 0.005, 0.01])
def test_heavy_titles_equal_exact_counts(spark, sf01, share):
    from hitparade.operators.approx import heavy_titles
    from hitparade.operators.history import clean_history
    clean = clean_history(spark.read.parquet(f"{sf01}/chart_entries.parquet"))
    got = {r["title"]: r["est_rows"] for r in heavy_titles(clean, share).collect()}
    exact = duck(sf01, with_clean(
        f"SELECT title, count(*) AS n FROM clean WHERE title IS NOT NULL GROUP BY title "
        f"HAVING count(*) >= {share} * (SELECT count(*) FROM clean WHERE title IS NOT NULL)"))
    assert got == dict(zip(exact["title"], exact["n"]))


def test_heavy_hitters_on_a_skewed_column(spark):
    from hitparade.operators.approx import heavy_hitters
    # made-up values: one value holds a third of the rows, a few are warm, most are rare
    rows = [("hot",)] * 3000 + [(f"warm{i}",) for i in range(5) for _ in range(200)] + \
        [(f"rare{i}",) for i in range(5000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "v string").repartition(7)
    got = {r["v"]: r["est_rows"] for r in heavy_hitters(df, "v", 0.02).collect()}
    assert got == {"hot": 3000, **{f"warm{i}": 200 for i in range(5)}}


@pytest.mark.parametrize("part", [1, 3])
def test_frequent_titles_of_any_days_from_stored_summaries(spark, sf01, scratch_dir, part):
    from hitparade.operators.approx import daily_title_summaries, titles_of_days

    clean = clean_entries(spark, sf01)
    daily_title_summaries(clean).write.parquet(f"{scratch_dir}/summaries")
    days = spark.read.parquet(f"{scratch_dir}/summaries")
    stored = sorted(r.day for r in days.select("day").collect())
    first, last = stored[0], stored[len(stored) // part - 1]
    days = days.where(F.col("day").between(first, last))
    got = {r.title: r.est_rows for r in titles_of_days(days, 0.005).collect()}
    rows = with_day(clean).where(F.col("day").between(first, last) & F.col("title").isNotNull())
    exact, n = {r.title: r["count"] for r in rows.groupBy("title").count().collect()}, rows.count()
    assert {t for t, c in exact.items() if c >= 0.005 * n} <= set(got) and got
    assert all(abs(got[t] - exact[t]) <= 0.001 * n and exact[t] >= 0.003 * n for t in got)
