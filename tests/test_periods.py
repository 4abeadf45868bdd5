"""Figures of periods of days, from summaries alone."""

import datetime
import random

import pytest

from hitparade.operators import periods
from hitparade.plans.periods import PERIOD_OVERVIEW_SQL, period_overview
from tests.conftest import duck
from tests.rowcompare import assert_same

START = datetime.date(2024, 1, 30)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    pick = lambda *values: rng.choice([*values, None])
    return [(START + datetime.timedelta(rng.choice([0, 1, 2, 3, 4, 9, 10, 40, 41])), pick("a", "b", "B", "é", *map(str, range(20))), pick("x", "y", "z"),
             pick("r", "q"), pick(1, 5, 7)) for _ in range(300)]


@pytest.fixture(scope="module")
def summaries(spark, rows, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('periods')}/summaries"
    periods.write_summaries(spark.createDataFrame(rows, "day date, title string, artist string, region string, streams long"), path)
    return path


def figures(rows, first, last):
    held = [r for r in rows if first <= r[0] <= last]
    counts = {t: sum(r[1] == t for r in held) for t in {r[1] for r in held} - {None}}
    return (*(len({r[k] for r in held} - {None}) for k in (1, 2, 3)), sum(r[4] or 0 for r in held)), sorted(counts, key=lambda t: (-counts[t], t.encode()))


@pytest.mark.parametrize("first,last", [(0, 0), (0, 41), (2, 9), (5, 8), (-9, 60), (41, 41), (50, 60)])
def test_any_period_equals_a_count_of_its_rows(spark, rows, summaries, first, last):
    first, last = (START + datetime.timedelta(n) for n in (first, last))
    counts, titles = figures(rows, first, last)
    assert tuple(periods.overview_between(spark, summaries, str(first), str(last)).first()) == counts
    assert [r.title for r in periods.titles_between(spark, summaries, str(first), str(last), 4).collect()] == titles[:4]


def test_every_end_day_has_a_row(spark, rows, summaries):
    got = {(r.n_days, r.end_day): r for r in periods.moving_overview(spark, summaries, [1, 3, 30], 4).collect()}
    assert len(got) == 3 * 42
    for (n, end), r in got.items():
        counts, titles = figures(rows, end - datetime.timedelta(n - 1), end)
        assert (r.songs, r.artists, r.regions, r.total_streams) == counts and r.top_titles == titles[:4]


def test_no_rows_no_periods(spark, scratch_dir):
    periods.write_summaries(spark.createDataFrame([], "day date, title string, artist string, region string, streams long"), scratch_dir + "/s")
    assert periods.moving_overview(spark, scratch_dir + "/s", [7]).count() == 0


def test_job_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(period_overview(spark, folder).toPandas(), duck(folder, PERIOD_OVERVIEW_SQL))
