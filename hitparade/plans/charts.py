"""Chart reports over the clean history: tracks, artists, regions and days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from hitparade.operators import tracks, variants
from hitparade.operators.ordering import number_rows
from hitparade.operators.history import with_day
from hitparade.plans.cleaned import clean_entries
from hitparade.plans.sqlparts import with_clean


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_entries(spark, data_dir)


TOP_TITLES_BY_STREAMS_SQL = with_clean("""
SELECT region, CAST(position AS INTEGER) AS position, title, total_streams FROM (
  SELECT region, title, total_streams,
         row_number() OVER (PARTITION BY region ORDER BY total_streams DESC, title COLLATE "C") AS position
  FROM (SELECT region, title, sum(streams) AS total_streams FROM clean
        WHERE chart = 'top' AND region IS NOT NULL AND title IS NOT NULL AND streams IS NOT NULL
        GROUP BY region, title))
WHERE position <= 10
""")


def top_titles_by_streams(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most-streamed titles of each region (top chart, whole history)."""
    return tracks.top_titles_by_streams(_clean(spark, data_dir), k)


ARTIST_STREAM_SHARE_BY_REGION_SQL = with_clean("""
SELECT a.region, a.artist, a.total_streams, r.region_streams,
       CASE WHEN r.region_streams <> 0 THEN a.total_streams / r.region_streams END AS share
FROM (SELECT region, artist, sum(streams) AS total_streams FROM clean
      WHERE chart = 'top' AND region IS NOT NULL AND streams IS NOT NULL AND artist IS NOT NULL
      GROUP BY region, artist) a
JOIN (SELECT region, sum(streams) AS region_streams FROM clean
      WHERE chart = 'top' AND region IS NOT NULL AND streams IS NOT NULL GROUP BY region) r
  ON a.region = r.region
""")


def artist_stream_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist's top-chart streams and share of its region's streams."""
    return tracks.artist_stream_share(_clean(spark, data_dir))


TRACK_CHART_RUNS_SQL = with_clean("""
SELECT track_url, region, chart, min(rank) AS best_rank, arg_min(day, (rank, day)) AS best_rank_day,
       min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days_on_chart
FROM dated WHERE track_url IS NOT NULL AND region IS NOT NULL AND chart IS NOT NULL
  AND rank IS NOT NULL AND day IS NOT NULL
GROUP BY track_url, region, chart
""")


def track_chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.chart_runs(_clean(spark, data_dir))


TRACK_LONGEST_STREAK_SQL = with_clean("""
SELECT track_url, region, chart, CAST(arg_min(len, (-len, s)) AS INTEGER) AS streak_days,
       arg_min(s, (-len, s)) AS streak_start, arg_min(e, (-len, s)) AS streak_end
FROM (
  SELECT track_url, region, chart, grp, count(*) AS len, min(day) AS s, max(day) AS e FROM (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY track_url, region, chart ORDER BY day) AS INTEGER) AS grp
    FROM (SELECT DISTINCT track_url, region, chart, day FROM dated
          WHERE track_url IS NOT NULL AND region IS NOT NULL AND chart IS NOT NULL AND day IS NOT NULL))
  GROUP BY track_url, region, chart, grp)
GROUP BY track_url, region, chart
""")


def track_longest_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.longest_streaks(_clean(spark, data_dir))


NEW_ENTRIES_PER_DAY_SQL = with_clean("""
SELECT region, chart, day, count(*) AS n_rows, count(*) FILTER (WHERE trend = 'NEW_ENTRY') AS n_new
FROM dated WHERE region IS NOT NULL AND chart IS NOT NULL AND day IS NOT NULL
GROUP BY region, chart, day
""")


def new_entries_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.new_entries_per_day(_clean(spark, data_dir))


TOP10_STREAM_CONCENTRATION_SQL = with_clean("""
SELECT region, day, total_streams, top10_streams,
       CASE WHEN total_streams <> 0 THEN top10_streams / total_streams END AS share
FROM (SELECT region, day, sum(streams) AS total_streams,
             CAST(coalesce(sum(streams) FILTER (WHERE rank BETWEEN 1 AND 10), 0) AS BIGINT) AS top10_streams
      FROM dated WHERE chart = 'top' AND region IS NOT NULL AND streams IS NOT NULL AND day IS NOT NULL
      GROUP BY region, day)
""")


def top10_stream_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.top10_concentration(_clean(spark, data_dir))


RANK_STREAM_CURVE_SQL = with_clean("""
SELECT region, rank, count(*) AS n, avg(streams) AS avg_streams, min(streams) AS min_streams,
       max(streams) AS max_streams
FROM clean WHERE chart = 'top' AND region IS NOT NULL AND rank IS NOT NULL AND streams IS NOT NULL
GROUP BY region, rank
""")


def rank_stream_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.rank_stream_curve(_clean(spark, data_dir))


MONTHLY_DISTINCT_TITLES_SQL = with_clean("""
SELECT region, chart, CAST(date_trunc('month', day) AS DATE) AS month,
       count(DISTINCT title) AS songs, count(DISTINCT track_url) AS tracks,
       count(DISTINCT artist) AS artists, count(*) AS entries
FROM dated WHERE region IS NOT NULL AND chart IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
""")


def monthly_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.monthly_distinct(_clean(spark, data_dir))


def _variants_sql(col: str, norm: str, main: bool) -> str:
    main_sql = ", arg_min(v, (-n, v COLLATE \"C\")) AS main_spelling" if main else ""
    return with_clean(f"""
SELECT {norm}, count(*) AS n_spellings, list_sort(list(v)) AS spellings, sum(n) AS n_rows{main_sql}
FROM (SELECT {col} AS v, count(*) AS n,
             trim(regexp_replace(replace(replace(lower(nfc_normalize({col})), 'ς', 'σ'), 'ß', 'ss'),
                                 '\\s+', ' ', 'g')) AS {norm}
      FROM clean WHERE {col} IS NOT NULL GROUP BY {col})
GROUP BY {norm} HAVING count(*) >= 2
""")


TITLE_SPELLING_VARIANTS_SQL = _variants_sql("title", "norm_title", False)


def title_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.spelling_variants(_clean(spark, data_dir), "title", "norm_title")


REGION_SPELLING_VARIANTS_SQL = _variants_sql("region", "norm_region", True)


def region_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.spelling_variants(_clean(spark, data_dir), "region", "norm_region",
                                      with_main=True)


TRACK_IDENTITY_CONFLICTS_SQL = with_clean("""
SELECT t.track_url, n_titles, n_artists, n_rows, main_title FROM
 (SELECT track_url, count(title) AS n_titles, sum(n) AS n_rows,
         arg_min(title, (-n, title COLLATE "C")) FILTER (WHERE title IS NOT NULL) AS main_title
  FROM (SELECT track_url, title, count(*) AS n FROM clean WHERE track_url IS NOT NULL GROUP BY ALL)
  GROUP BY track_url) t
JOIN (SELECT track_url, count(DISTINCT artist) AS n_artists FROM clean
      WHERE track_url IS NOT NULL GROUP BY track_url) a ON t.track_url = a.track_url
WHERE n_titles > 1 OR n_artists > 1
""")


def track_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.identity_conflicts(_clean(spark, data_dir))


STREAMS_RANK_ORDER_VIOLATIONS_SQL = with_clean("""
SELECT entry_id, chart_date, region, rank, streams, better_min_streams FROM (
  SELECT *, min(streams) OVER (PARTITION BY chart_date, region, chart ORDER BY rank
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS better_min_streams
  FROM clean WHERE chart = 'top' AND chart_date IS NOT NULL AND region IS NOT NULL
    AND rank IS NOT NULL AND streams IS NOT NULL)
WHERE better_min_streams < streams
""")


def streams_rank_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.rank_order_violations(_clean(spark, data_dir))


REGION_COVERAGE_GAPS_SQL = with_clean("""
SELECT region, chart, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS n_days,
       CAST(max(day) - min(day) + 1 - count(DISTINCT day) AS BIGINT) AS missing_days
FROM dated WHERE region IS NOT NULL AND chart IS NOT NULL AND day IS NOT NULL
GROUP BY region, chart
""")


def region_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.coverage_gaps(_clean(spark, data_dir))


MISSING_STREAMS_REPORT_SQL = with_clean("""
SELECT region, day, count(*) FILTER (WHERE streams IS NULL) AS n_missing, count(*) AS n_rows
FROM dated WHERE chart = 'top' AND region IS NOT NULL AND day IS NOT NULL
GROUP BY region, day HAVING count(*) FILTER (WHERE streams IS NULL) > 0
""")


def missing_streams_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.missing_streams(_clean(spark, data_dir))


CHART_DAY_COMPLETENESS_SQL = with_clean("""
SELECT chart_date, region, chart, sum(n) AS n_rows,
       CAST(max(depth) - count(*) FILTER (WHERE inr) AS INTEGER) AS missing_ranks,
       CAST(count(*) FILTER (WHERE inr AND n > 1) AS INTEGER) AS duplicate_ranks,
       CAST(coalesce(sum(n) FILTER (WHERE NOT inr), 0) AS BIGINT) AS out_of_range,
       (max(depth) - count(*) FILTER (WHERE inr)) = 0 AND count(*) FILTER (WHERE inr AND n > 1) = 0
         AND coalesce(sum(n) FILTER (WHERE NOT inr), 0) = 0 AS complete
FROM (SELECT chart_date, region, chart, rank, count(*) AS n,
             CASE chart WHEN 'top' THEN 200 ELSE 50 END AS depth,
             coalesce(rank BETWEEN 1 AND CASE chart WHEN 'top' THEN 200 ELSE 50 END, false) AS inr
      FROM clean WHERE chart_date IS NOT NULL AND region IS NOT NULL AND chart IN ('top', 'viral')
      GROUP BY chart_date, region, chart, rank)
GROUP BY chart_date, region, chart
""")


def chart_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.day_completeness(_clean(spark, data_dir))


_PREV_SQL = """,
prev AS (SELECT d.*, (SELECT min(p.rank) FROM dated p WHERE p.track_url = d.track_url
                      AND p.region = d.region AND p.chart = d.chart AND p.rank IS NOT NULL
                      AND p.day = d.day - 1) AS prev_rank
         FROM dated d WHERE track_url IS NOT NULL AND region IS NOT NULL AND chart IS NOT NULL
           AND rank IS NOT NULL AND day IS NOT NULL)
"""

DAILY_RANK_MOVEMENT_SQL = with_clean(f"""{_PREV_SQL}
SELECT entry_id, day, prev_rank, prev_rank - rank AS places_up FROM prev
""")


def daily_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return (tracks.rank_movement(_clean(spark, data_dir))
            .select("entry_id", "day", "prev_rank", F.col("places_up").cast("int")))


BIGGEST_CLIMBERS_SQL = with_clean(f"""{_PREV_SQL}
SELECT region, day, CAST(position AS INTEGER) AS position, entry_id, track_url, title, rank,
       prev_rank, places_up FROM (
  SELECT *, row_number() OVER (PARTITION BY region, day ORDER BY places_up DESC, rank, entry_id) AS position
  FROM (SELECT *, prev_rank - rank AS places_up FROM prev)
  WHERE chart = 'top' AND places_up > 0)
WHERE position <= 5
""")


def biggest_climbers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return tracks.biggest_climbers(_clean(spark, data_dir), k)


TREND_CONSISTENCY_CHECK_SQL = with_clean(f"""{_PREV_SQL}
SELECT entry_id, trend AS recorded_trend, derived_trend, prev_rank FROM (
  SELECT *, CASE WHEN prev_rank IS NULL THEN 'NEW_ENTRY' WHEN prev_rank > rank THEN 'MOVE_UP'
                 WHEN prev_rank < rank THEN 'MOVE_DOWN' ELSE 'SAME_POSITION' END AS derived_trend
  FROM prev p WHERE EXISTS (SELECT 1 FROM prev q WHERE q.region = p.region AND q.chart = p.chart
                            AND q.day = p.day - 1))
WHERE trend IS NULL OR trend <> derived_trend
""")


def trend_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.trend_mismatches(_clean(spark, data_dir))


NUMBER_ONE_DAYS_SQL = with_clean("""
SELECT track_url, region, chart, count(DISTINCT day) AS days_at_one, min(day) AS first_day_at_one,
       max(day) AS last_day_at_one
FROM dated WHERE rank = 1 AND track_url IS NOT NULL AND region IS NOT NULL AND chart IS NOT NULL
  AND day IS NOT NULL
GROUP BY track_url, region, chart
""")


def number_one_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.number_one_days(_clean(spark, data_dir))


TRACK_DEBUTS_SQL = with_clean("""
SELECT track_url, region, chart, day AS debut_day, r AS debut_rank, s AS debut_streams
FROM (SELECT track_url, region, chart, day, min(rank) AS r, sum(streams) AS s FROM dated
      WHERE track_url IS NOT NULL AND region IS NOT NULL AND chart IS NOT NULL AND day IS NOT NULL
      GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY track_url, region, chart ORDER BY day) = 1
""")


def track_debuts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.debuts(_clean(spark, data_dir))


REGION_DAILY_STREAMS_SMOOTHED_SQL = with_clean("""
SELECT region, day, total_streams,
       CASE WHEN count(*) OVER w = 7 THEN avg(total_streams) OVER w END AS rolling_7d
FROM (SELECT region, day, sum(streams) AS total_streams FROM dated
      WHERE chart = 'top' AND streams IS NOT NULL AND region IS NOT NULL AND day IS NOT NULL
      GROUP BY region, day)
WINDOW w AS (PARTITION BY region ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
""")


def region_daily_streams_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.region_daily_streams(_clean(spark, data_dir))


TRACK_ROLLING_STREAMS_SQL = with_clean("""
SELECT track_url, region, day, streams,
       CASE WHEN count(*) OVER w = 7 THEN avg(streams) OVER w END AS rolling_7d
FROM (SELECT track_url, region, day, sum(streams) AS streams FROM dated
      WHERE chart = 'top' AND streams IS NOT NULL AND track_url IS NOT NULL AND region IS NOT NULL
        AND day IS NOT NULL
      GROUP BY track_url, region, day)
WINDOW w AS (PARTITION BY track_url, region ORDER BY day
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
""")


def track_rolling_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.track_rolling_streams(_clean(spark, data_dir))


WEEKLY_STREAMS_CHANGE_SQL = with_clean("""
SELECT w.track_url, w.region, w.week, w.week_streams, p.week_streams AS prev_week_streams,
       w.week_streams - p.week_streams AS change
FROM (SELECT track_url, region, CAST(date_trunc('week', day) AS DATE) AS week,
             sum(streams) AS week_streams FROM dated
      WHERE chart = 'top' AND track_url IS NOT NULL AND region IS NOT NULL AND streams IS NOT NULL
        AND day IS NOT NULL GROUP BY ALL) w
LEFT JOIN (SELECT track_url, region, CAST(date_trunc('week', day) AS DATE) AS week,
                  sum(streams) AS week_streams FROM dated
           WHERE chart = 'top' AND track_url IS NOT NULL AND region IS NOT NULL
             AND streams IS NOT NULL AND day IS NOT NULL GROUP BY ALL) p
  ON p.track_url = w.track_url AND p.region = w.region AND p.week = w.week - 7
""")


def weekly_streams_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.weekly_change(_clean(spark, data_dir))


TRACK_REGION_SPREAD_SQL = with_clean("""
SELECT track_url, count(DISTINCT region) AS n_regions, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT region) FILTER (WHERE day = fd) AS n_regions_first_day
FROM (SELECT *, min(day) OVER (PARTITION BY track_url) AS fd FROM dated
      WHERE track_url IS NOT NULL AND region IS NOT NULL AND day IS NOT NULL)
GROUP BY track_url
""")


def track_region_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.region_spread(_clean(spark, data_dir))


VIRAL_TO_TOP_LAG_SQL = with_clean("""
SELECT track_url, region, first_viral_day, first_top_day,
       CAST(first_top_day - first_viral_day AS INTEGER) AS lag_days
FROM (SELECT track_url, region, min(day) FILTER (WHERE chart = 'viral') AS first_viral_day,
             min(day) FILTER (WHERE chart = 'top') AS first_top_day
      FROM dated WHERE track_url IS NOT NULL AND region IS NOT NULL AND chart IN ('top', 'viral')
        AND day IS NOT NULL GROUP BY track_url, region)
WHERE first_viral_day IS NOT NULL AND first_top_day IS NOT NULL
""")


def viral_to_top_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.viral_to_top_lag(_clean(spark, data_dir))


ARTIST_FIRST_CHART_DAY_SQL = with_clean("""
SELECT artist, region, min(day) AS first_day, min(day) FILTER (WHERE chart = 'top') AS first_top_day,
       min(rank) FILTER (WHERE day = fd) AS best_rank_first_day
FROM (SELECT *, min(day) OVER (PARTITION BY artist, region) AS fd FROM dated
      WHERE artist IS NOT NULL AND region IS NOT NULL AND day IS NOT NULL)
GROUP BY artist, region
""")


def artist_first_chart_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.artist_first_day(_clean(spark, data_dir))


ONE_HIT_ARTISTS_SQL = with_clean("""
SELECT artist, min(track_url) AS track_url, count(*) AS n_rows, count(DISTINCT region) AS n_regions,
       count(DISTINCT day) AS days_on_chart
FROM dated WHERE chart = 'top' AND artist IS NOT NULL AND track_url IS NOT NULL
GROUP BY artist HAVING count(DISTINCT track_url) = 1
""")


def one_hit_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.one_hit_artists(_clean(spark, data_dir))


ARTIST_DAILY_POSITIONS_SQL = with_clean("""
SELECT artist, day, count(*) AS positions, count(DISTINCT region) AS regions, min(rank) AS best_rank,
       CAST(coalesce(sum(streams) FILTER (WHERE chart = 'top'), 0) AS BIGINT) AS top_streams
FROM dated WHERE artist IS NOT NULL AND day IS NOT NULL GROUP BY artist, day
""")


def artist_daily_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.artist_daily_positions(_clean(spark, data_dir))


TREND_MIX_BY_MONTH_SQL = with_clean("""
SELECT region, chart, CAST(date_trunc('month', day) AS DATE) AS month, trend, count(*) AS n
FROM dated WHERE region IS NOT NULL AND chart IS NOT NULL AND day IS NOT NULL GROUP BY ALL
""")


def trend_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.trend_mix(_clean(spark, data_dir))


ARTIST_SONG_COUNTS_SQL = with_clean("""
SELECT artist, count(DISTINCT title) AS songs, count(DISTINCT track_url) AS tracks,
       count(DISTINCT region) AS regions, count(*) AS entries,
       CAST(coalesce(sum(streams), 0) AS BIGINT) AS total_streams
FROM clean WHERE artist IS NOT NULL GROUP BY artist
""")


def artist_song_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.artist_song_counts(_clean(spark, data_dir))


def chart_day_table(spark: SparkSession, data_dir: str, region: str | None = None,
                    chart: str = "top", day: dt.date | str | None = None) -> DataFrame:
    """One chart as the dashboard shows it, in rank order (null ranks last).

    What is not given is chosen among the rows that fit what is: the latest
    day, and the market with the most rows that day (ties to the smallest name); the choice is a one-row table joined to the
    history, so nothing is collected.
    """
    rows = with_day(_clean(spark, data_dir).where(F.col("chart") == F.lit(chart)))
    if region is not None:
        rows = rows.where(F.col("region") == F.lit(region))
    if day is not None:
        rows = rows.where(F.col("day") == F.lit(day).cast("date"))
    if region is None or day is None:
        per_market = (rows.where(F.col("region").isNotNull()).groupBy("day", "region")
                      .agg(F.count("*").alias("n")))
        pick = per_market.agg(F.min(F.struct((-F.unix_date("day")).alias("d"),
                                             (-F.col("n")).alias("k"), "region", "day")).alias("p"))
        pick = pick.select(F.col("p.day").alias("_day"), F.col("p.region").alias("_region"))
        rows = rows.join(F.broadcast(pick), (F.col("day") == F.col("_day"))
                         & (F.col("region") == F.col("_region")), "left_semi")
    table = rows.select("rank", "title", "artist", "track_url", "trend", "streams", "entry_id")
    numbered = number_rows(table, [], [F.col("rank").asc_nulls_last(), F.col("entry_id").asc()])
    return numbered.select("position", "rank", "title", "artist", "track_url", "trend",
                           "streams", "entry_id")


CHART_DAY_TABLE_SQL = with_clean("""
SELECT CAST(row_number() OVER (ORDER BY rank NULLS LAST, entry_id) AS INTEGER) AS position,
       rank, title, artist, track_url, trend, streams, entry_id
FROM dated d WHERE chart = 'top' AND day IS NOT NULL AND (day, region) = (
  SELECT (day, region) FROM (
    SELECT day, region, count(*) AS n FROM dated
    WHERE chart = 'top' AND day IS NOT NULL AND region IS NOT NULL GROUP BY day, region)
  ORDER BY day DESC, n DESC, region COLLATE "C" LIMIT 1)
""")


TRACK_PEAK_STREAMS_SQL = with_clean("""
SELECT track_url, region, arg_min(day, (-s, day)) AS peak_day, max(s) AS peak_streams,
       count(*) AS days_on_chart
FROM (SELECT track_url, region, day, sum(streams) AS s FROM dated
      WHERE chart = 'top' AND track_url IS NOT NULL AND region IS NOT NULL
        AND streams IS NOT NULL AND day IS NOT NULL
      GROUP BY track_url, region, day)
GROUP BY track_url, region
""")


def track_peak_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each track's best top-chart day in each region: the day, its streams, and days charted."""
    return tracks.peak_streams(_clean(spark, data_dir))


CANONICAL_REGION_OVERVIEW_SQL = with_clean("""
, raw AS (SELECT region, count(*) AS n,
                 trim(regexp_replace(replace(replace(lower(nfc_normalize(region)), 'ς', 'σ'), 'ß', 'ss'),
                                     '\\s+', ' ', 'g')) AS norm
          FROM clean WHERE region IS NOT NULL GROUP BY region),
mains AS (SELECT norm, arg_min(region, (-n, region COLLATE "C")) AS canonical,
                 count(*) AS n_spellings FROM raw GROUP BY norm),
mapping AS (SELECT raw.region, canonical, n_spellings FROM raw JOIN mains ON raw.norm = mains.norm)
SELECT canonical AS region, any_value(n_spellings) AS n_spellings,
       count(DISTINCT title) AS songs, count(DISTINCT artist) AS artists,
       count(DISTINCT track_url) AS tracks, count(*) AS entries,
       CAST(coalesce(sum(streams), 0) AS BIGINT) AS total_streams
FROM clean JOIN mapping ON clean.region = mapping.region
GROUP BY canonical
""")


def canonical_region_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tiles per market with spelling variants of a market name folded into its main spelling.

    The value mapping has one row per distinct raw market name, so it is
    small and broadcast by adaptive execution; rows keep their other values.
    """
    clean = _clean(spark, data_dir).where(F.col("region").isNotNull())
    mapping = variants.canonical_values(clean, "region")
    folded = (clean.join(mapping, "region").drop("region")
              .withColumnRenamed("canonical", "region"))
    tiles = folded.groupBy("region").agg(
        F.max("n_spellings").alias("n_spellings"),
        F.count_distinct("title").alias("songs"), F.count_distinct("artist").alias("artists"),
        F.count_distinct("track_url").alias("tracks"), F.count("*").alias("entries"),
        F.coalesce(F.sum("streams"), F.lit(0)).cast("bigint").alias("total_streams"))
    return tiles
