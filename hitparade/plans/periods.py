"""Dashboard figures over time: the tiles and leading titles of any period of days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hitparade.operators import periods
from hitparade.operators.history import with_day
from hitparade.plans.cleaned import clean_entries
from hitparade.plans.sqlparts import with_clean
from hitparade.session import new_folder

PERIOD_OVERVIEW_SQL = with_clean("""
, days AS (SELECT * FROM dated WHERE day IS NOT NULL),
periods AS (
  SELECT n_days, CAST(end_day AS DATE) AS end_day
  FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS end_day FROM days), (SELECT unnest([7, 28, 365]) AS n_days)),
held AS (SELECT p.n_days, p.end_day, d.* FROM periods p LEFT JOIN days d ON d.day <= p.end_day AND d.day > p.end_day - p.n_days),
titles AS (
  SELECT n_days, end_day, list(title ORDER BY place) AS top_titles
  FROM (SELECT n_days, end_day, title, row_number() OVER (PARTITION BY n_days, end_day ORDER BY count(*) DESC, title COLLATE "C") AS place
        FROM held WHERE title IS NOT NULL GROUP BY n_days, end_day, title)
  WHERE place <= 10 GROUP BY n_days, end_day)
SELECT n_days, end_day, count(DISTINCT title) AS songs, count(DISTINCT artist) AS artists, count(DISTINCT region) AS regions,
       CAST(coalesce(sum(streams), 0) AS BIGINT) AS total_streams, coalesce(any_value(top_titles), []) AS top_titles
FROM held LEFT JOIN titles USING (n_days, end_day) GROUP BY n_days, end_day
""")


def period_overview(spark: SparkSession, data_dir: str, lengths: Sequence[int] = (7, 28, 365), path: str | None = None) -> DataFrame:
    """The tiles and ten most charted titles of the last 7, 28 and 365 days, for every day.

    Everything is answered from summaries written below ``path`` (by default a
    new work folder), which serve any other period as well.
    """
    path = path or new_folder(spark, "period_summaries")
    periods.write_summaries(with_day(clean_entries(spark, data_dir)), path)
    return periods.moving_overview(spark, path, lengths)
