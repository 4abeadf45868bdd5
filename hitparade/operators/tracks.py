"""Track and chart reports over the clean chart history.

A track is its ``track_url``; a song is a title; an artist is the artist
string as delivered. Text compares exactly. Days come from ``chart_date``
(ISO or DD/MM/YYYY); rows whose day cannot be read are left out where a day
is needed. Per-track windows are bounded by the number of chart days, and
groupings are combined map-side before any shuffle, so a very popular track
or artist does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from hitparade.functions.dates import chart_day, iso_week_start, month_start
from hitparade.operators.history import CHART_DAY, with_day
from hitparade.operators.metrics import total
from hitparade.operators.ordering import top_k

TRACK_CHART = ("track_url", "region", "chart")


def present(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def on_chart(name: str) -> Column:
    return F.col("chart") == F.lit(name)


def day_number(day: Column) -> Column:
    """Days since 1970-01-01, for calendar-day range frames."""
    return F.unix_date(day)


def dated(df: DataFrame, *required: str) -> DataFrame:
    """Rows with ``required`` present and a readable day, plus ``day`` and ``dnum``."""
    return with_day(df.where(present(*required))).withColumn("dnum", day_number(F.col("day")))


def top_titles_by_streams(clean: DataFrame, k: int = 10) -> DataFrame:
    titles = (clean.where(on_chart("top") & present("region", "title", "streams"))
              .groupBy("region", "title").agg(F.sum("streams").alias("total_streams")))
    ranked = top_k(titles, ["region"], [F.col("total_streams").desc(), F.col("title").asc()], k)
    return ranked.select("region", "position", "title", "total_streams")


def artist_stream_share(clean: DataFrame) -> DataFrame:
    rows = clean.where(on_chart("top") & present("region", "streams"))
    per_region = rows.groupBy("region").agg(F.sum("streams").alias("region_streams"))
    per_artist = (rows.where(present("artist")).groupBy("region", "artist")
                  .agg(F.sum("streams").alias("total_streams")))
    return (per_artist.join(per_region, "region")
            .select("region", "artist", "total_streams", "region_streams",
                    F.when(F.col("region_streams") != 0,
                           F.col("total_streams") / F.col("region_streams")).alias("share")))


def chart_runs(clean: DataFrame) -> DataFrame:
    rows = dated(clean, *TRACK_CHART, "rank")
    return (rows.groupBy(*TRACK_CHART)
            .agg(F.min(F.struct("rank", "day")).alias("_best"),
                 F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count_distinct("day").alias("days_on_chart"))
            .select(*TRACK_CHART, F.col("_best.rank").alias("best_rank"),
                    F.col("_best.day").alias("best_rank_day"),
                    "first_day", "last_day", "days_on_chart"))


def longest_streaks(clean: DataFrame) -> DataFrame:
    """Longest run of consecutive chart days per track, region and chart (earliest on ties)."""
    days = dated(clean, *TRACK_CHART).select(*TRACK_CHART, "day", "dnum").distinct()
    w = Window.partitionBy(*TRACK_CHART).orderBy("dnum")
    runs = (days.withColumn("_run", F.col("dnum") - F.row_number().over(w))
            .groupBy(*TRACK_CHART, "_run")
            .agg(F.count("*").cast("int").alias("streak_days"),
                 F.min("day").alias("streak_start"), F.max("day").alias("streak_end")))
    best = (runs.groupBy(*TRACK_CHART)
            .agg(F.min(F.struct((-F.col("streak_days")).alias("k"), "streak_start",
                                "streak_days", "streak_end")).alias("_b")))
    return best.select(*TRACK_CHART, "_b.streak_days", "_b.streak_start", "_b.streak_end")


def new_entries_per_day(clean: DataFrame) -> DataFrame:
    return (dated(clean, "region", "chart").groupBy("region", "chart", "day")
            .agg(F.count("*").alias("n_rows"),
                 F.count_if(F.col("trend") == "NEW_ENTRY").alias("n_new")))


def top10_concentration(clean: DataFrame) -> DataFrame:
    rows = dated(clean.where(on_chart("top")), "region", "streams")
    in_top10 = F.col("rank").between(1, 10)
    return (rows.groupBy("region", "day")
            .agg(F.sum("streams").alias("total_streams"),
                 total(F.when(in_top10, F.col("streams"))).alias("top10_streams"))
            .withColumn("share", F.when(F.col("total_streams") != 0,
                                        F.col("top10_streams") / F.col("total_streams"))))


def rank_stream_curve(clean: DataFrame) -> DataFrame:
    return (clean.where(on_chart("top") & present("region", "rank", "streams"))
            .groupBy("region", "rank")
            .agg(F.count("*").alias("n"), F.avg("streams").alias("avg_streams"),
                 F.min("streams").alias("min_streams"), F.max("streams").alias("max_streams")))


def monthly_distinct(clean: DataFrame) -> DataFrame:
    return (dated(clean, "region", "chart").withColumn("month", month_start(F.col("day")))
            .groupBy("region", "chart", "month")
            .agg(F.count_distinct("title").alias("songs"),
                 F.count_distinct("track_url").alias("tracks"),
                 F.count_distinct("artist").alias("artists"),
                 F.count("*").alias("entries")))


def identity_conflicts(clean: DataFrame) -> DataFrame:
    """Tracks delivered under several titles or artist strings."""
    rows = clean.where(present("track_url"))
    pairs = rows.groupBy("track_url", "title", "artist").agg(F.count("*").alias("n"))
    titles = (pairs.groupBy("track_url", "title").agg(F.sum("n").alias("n"))
              .groupBy("track_url")
              .agg(F.count("title").alias("n_titles"), F.sum("n").alias("n_rows"),
                   F.min(F.when(F.col("title").isNotNull(),
                                F.struct((-F.col("n")).alias("k"), "title"))).alias("_m")))
    artists = pairs.groupBy("track_url").agg(F.count_distinct("artist").alias("n_artists"))
    return (titles.join(artists, "track_url")
            .where((F.col("n_titles") > 1) | (F.col("n_artists") > 1))
            .select("track_url", "n_titles", "n_artists", "n_rows",
                    F.col("_m.title").alias("main_title")))


def rank_order_violations(clean: DataFrame) -> DataFrame:
    """Top-chart rows with more streams than some better-ranked row of their chart-day.

    Streams are first reduced to the minimum per (chart-day, rank), combined
    map-side; the running minimum over better ranks is a window over that
    small table (one row per rank), joined back to the rows. A chart-day
    with very many rows therefore never lands in one task.
    """
    rows = clean.where(on_chart("top") & present("chart_date", "region", "rank", "streams"))
    per_rank = rows.groupBy(*CHART_DAY, "rank").agg(F.min("streams").alias("_m"))
    better = (Window.partitionBy(*CHART_DAY).orderBy("rank")
              .rangeBetween(Window.unboundedPreceding, -1))
    floors = per_rank.select(*CHART_DAY, "rank", F.min("_m").over(better).alias("better_min_streams"))
    return (rows.join(floors, [*CHART_DAY, "rank"])
            .where(F.col("better_min_streams") < F.col("streams"))
            .select("entry_id", "chart_date", "region", "rank", "streams", "better_min_streams"))


def coverage_gaps(clean: DataFrame) -> DataFrame:
    return (dated(clean, "region", "chart").groupBy("region", "chart")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count_distinct("day").alias("n_days"))
            .withColumn("missing_days",
                        (F.datediff("last_day", "first_day") + 1 - F.col("n_days")).cast("bigint")))


def missing_streams(clean: DataFrame) -> DataFrame:
    return (dated(clean.where(on_chart("top")), "region").groupBy("region", "day")
            .agg(F.count_if(F.col("streams").isNull()).alias("n_missing"),
                 F.count("*").alias("n_rows"))
            .where(F.col("n_missing") > 0))


CHART_DEPTH = {"top": 200, "viral": 50}


def day_completeness(clean: DataFrame) -> DataFrame:
    """Per chart-day: missing, doubled and out-of-range ranks against the chart depth."""
    depth = F.when(on_chart("top"), 200).when(on_chart("viral"), 50)
    rows = clean.where(present(*CHART_DAY) & F.col("chart").isin("top", "viral"))
    per_rank = (rows.groupBy(*CHART_DAY, "rank").agg(F.count("*").alias("n"))
                .withColumn("_depth", depth)
                .withColumn("_in", F.coalesce(F.col("rank").between(1, F.col("_depth")), F.lit(False))))
    return (per_rank.groupBy(*CHART_DAY)
            .agg(F.sum("n").alias("n_rows"),
                 (F.first("_depth") - F.count_if("_in")).cast("int").alias("missing_ranks"),
                 F.count_if(F.col("_in") & (F.col("n") > 1)).cast("int").alias("duplicate_ranks"),
                 total(F.when(~F.col("_in"), F.col("n"))).alias("out_of_range"))
            .withColumn("complete", (F.col("missing_ranks") == 0) & (F.col("duplicate_ranks") == 0)
                        & (F.col("out_of_range") == 0)))


def with_prev_rank(clean: DataFrame) -> DataFrame:
    """Rows with track, region, chart, rank and a day, plus the track's best rank the day before.

    The best rank per track, chart and day is an aggregate (combined
    map-side) that is joined back; no window has to hold all rows of a track,
    however often it appears. Days are shifted before the aggregate, so its
    result lies where the join needs it and isn't shuffled again.
    """
    rows = dated(clean, *TRACK_CHART, "rank")
    best = (rows.withColumn("dnum", F.col("dnum") + 1)
            .groupBy(*TRACK_CHART, "dnum").agg(F.min("rank").alias("prev_rank")))
    return rows.join(best, [*TRACK_CHART, "dnum"], "left")


def rank_movement(clean: DataFrame) -> DataFrame:
    return (with_prev_rank(clean)
            .withColumn("places_up", F.col("prev_rank") - F.col("rank")))


def biggest_climbers(clean: DataFrame, k: int = 5) -> DataFrame:
    moves = rank_movement(clean).where(on_chart("top") & (F.col("places_up") > 0))
    ranked = top_k(moves, ["region", "day"],
                   [F.col("places_up").desc(), F.col("rank").asc(), F.col("entry_id").asc()], k)
    return ranked.select("region", "day", "position", "entry_id", "track_url", "title",
                         "rank", "prev_rank", "places_up")


def trend_mismatches(clean: DataFrame) -> DataFrame:
    """Rows whose recorded trend disagrees with the rank the day before.

    Only rows whose region and chart have a chart the day before are judged;
    that is a semi join against the (small) set of chart days.
    """
    rows = with_prev_rank(clean)
    chart_days = (rows.select("region", "chart", (F.col("dnum") + 1).alias("dnum"))
                  .distinct())
    judged = rows.join(chart_days, ["region", "chart", "dnum"], "left_semi")
    derived = (F.when(F.col("prev_rank").isNull(), "NEW_ENTRY")
               .when(F.col("prev_rank") > F.col("rank"), "MOVE_UP")
               .when(F.col("prev_rank") < F.col("rank"), "MOVE_DOWN")
               .otherwise("SAME_POSITION"))
    return (judged.withColumn("derived_trend", derived)
            .where(F.col("trend").isNull() | (F.col("trend") != F.col("derived_trend")))
            .select("entry_id", F.col("trend").alias("recorded_trend"), "derived_trend",
                    "prev_rank"))


def number_one_days(clean: DataFrame) -> DataFrame:
    return (dated(clean.where(F.col("rank") == 1), *TRACK_CHART).groupBy(*TRACK_CHART)
            .agg(F.count_distinct("day").alias("days_at_one"),
                 F.min("day").alias("first_day_at_one"), F.max("day").alias("last_day_at_one")))


def debuts(clean: DataFrame) -> DataFrame:
    per_day = (dated(clean, *TRACK_CHART).groupBy(*TRACK_CHART, "day")
               .agg(F.min("rank").alias("r"), F.sum("streams").alias("s")))
    return (per_day.groupBy(*TRACK_CHART).agg(F.min(F.struct("day", "r", "s")).alias("_d"))
            .select(*TRACK_CHART, F.col("_d.day").alias("debut_day"),
                    F.col("_d.r").alias("debut_rank"), F.col("_d.s").alias("debut_streams")))


def rolling_7d(daily: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Mean of ``value`` over the 7 calendar days ending on each day, when all 7 have a row."""
    w = Window.partitionBy(*keys).orderBy("dnum").rangeBetween(-6, 0)
    return daily.withColumn(
        "rolling_7d", F.when(F.count("*").over(w) == 7, F.avg(value).over(w)))


def region_daily_streams(clean: DataFrame) -> DataFrame:
    daily = (dated(clean.where(on_chart("top")), "region", "streams")
             .groupBy("region", "day", "dnum").agg(F.sum("streams").alias("total_streams")))
    return rolling_7d(daily, ["region"], "total_streams").select(
        "region", "day", "total_streams", "rolling_7d")


def track_rolling_streams(clean: DataFrame) -> DataFrame:
    daily = (dated(clean.where(on_chart("top")), "track_url", "region", "streams")
             .groupBy("track_url", "region", "day", "dnum").agg(F.sum("streams").alias("streams")))
    return rolling_7d(daily, ["track_url", "region"], "streams").select(
        "track_url", "region", "day", "streams", "rolling_7d")


def weekly_change(clean: DataFrame) -> DataFrame:
    weekly = (dated(clean.where(on_chart("top")), "track_url", "region", "streams")
              .withColumn("week", iso_week_start(F.col("day")))
              .groupBy("track_url", "region", "week")
              .agg(F.sum("streams").alias("week_streams"))
              .withColumn("wnum", day_number(F.col("week"))))
    prev = Window.partitionBy("track_url", "region").orderBy("wnum").rangeBetween(-7, -7)
    return (weekly.withColumn("prev_week_streams", F.sum("week_streams").over(prev))
            .withColumn("change", F.col("week_streams") - F.col("prev_week_streams"))
            .select("track_url", "region", "week", "week_streams", "prev_week_streams", "change"))


def region_spread(clean: DataFrame) -> DataFrame:
    per_region = (dated(clean, "track_url", "region").groupBy("track_url", "region")
                  .agg(F.min("day").alias("rmin"), F.max("day").alias("rmax")))
    per_track = Window.partitionBy("track_url")
    return (per_region.withColumn("first_day", F.min("rmin").over(per_track))
            .groupBy("track_url")
            .agg(F.count("*").alias("n_regions"), F.min("first_day").alias("first_day"),
                 F.max("rmax").alias("last_day"),
                 F.count_if(F.col("rmin") == F.col("first_day")).alias("n_regions_first_day")))


def viral_to_top_lag(clean: DataFrame) -> DataFrame:
    rows = dated(clean.where(F.col("chart").isin("top", "viral")), "track_url", "region")
    return (rows.groupBy("track_url", "region")
            .agg(F.min(F.when(on_chart("viral"), F.col("day"))).alias("first_viral_day"),
                 F.min(F.when(on_chart("top"), F.col("day"))).alias("first_top_day"))
            .where(present("first_viral_day", "first_top_day"))
            .withColumn("lag_days", F.datediff("first_top_day", "first_viral_day").cast("int")))


def artist_first_day(clean: DataFrame) -> DataFrame:
    per_day = (dated(clean, "artist", "region").groupBy("artist", "region", "day")
               .agg(F.min("rank").alias("r"), F.max(on_chart("top")).alias("top")))
    return (per_day.groupBy("artist", "region")
            .agg(F.min(F.struct("day", "r")).alias("_f"),
                 F.min(F.when(F.col("top"), F.col("day"))).alias("first_top_day"))
            .select("artist", "region", F.col("_f.day").alias("first_day"), "first_top_day",
                    F.col("_f.r").alias("best_rank_first_day")))


def one_hit_artists(clean: DataFrame) -> DataFrame:
    rows = clean.where(on_chart("top") & present("artist", "track_url"))
    return (rows.groupBy("artist")
            .agg(F.count_distinct("track_url").alias("_tracks"),
                 F.min("track_url").alias("track_url"), F.count("*").alias("n_rows"),
                 F.count_distinct("region").alias("n_regions"),
                 F.count_distinct(chart_day(F.col("chart_date"))).alias("days_on_chart"))
            .where(F.col("_tracks") == 1)
            .select("artist", "track_url", "n_rows", "n_regions", "days_on_chart"))


def artist_daily_positions(clean: DataFrame) -> DataFrame:
    """Positions per artist and day. One artist holds a large share of all rows;
    partial aggregation per task turns its rows into one row per task (and per
    region for the distinct count) before the shuffle, so the hot key ships
    little data."""
    return (dated(clean, "artist").groupBy("artist", "day")
            .agg(F.count("*").alias("positions"),
                 F.count_distinct("region").alias("regions"),
                 F.min("rank").alias("best_rank"),
                 total(F.when(on_chart("top"), F.col("streams"))).alias("top_streams")))


def trend_mix(clean: DataFrame) -> DataFrame:
    return (dated(clean, "region", "chart").withColumn("month", month_start(F.col("day")))
            .groupBy("region", "chart", "month", "trend").agg(F.count("*").alias("n")))


def artist_song_counts(clean: DataFrame) -> DataFrame:
    return (clean.where(present("artist")).groupBy("artist")
            .agg(F.count_distinct("title").alias("songs"),
                 F.count_distinct("track_url").alias("tracks"),
                 F.count_distinct("region").alias("regions"),
                 F.count("*").alias("entries"), total("streams").alias("total_streams")))


def peak_streams(clean: DataFrame) -> DataFrame:
    """Per track and region: the top-chart day with the most streams (earliest on ties)."""
    daily = (dated(clean.where(on_chart("top")), "track_url", "region", "streams")
             .groupBy("track_url", "region", "day").agg(F.sum("streams").alias("s")))
    return (daily.groupBy("track_url", "region")
            .agg(F.min(F.struct((-F.col("s")).alias("k"), "day", "s")).alias("_p"),
                 F.count("*").alias("days_on_chart"))
            .select("track_url", "region", F.col("_p.day").alias("peak_day"),
                    F.col("_p.s").alias("peak_streams"), "days_on_chart"))
