"""Dashboard figures of any period of days, from summaries that don't grow with the chart rows.

Distinct counts can't be added up over days, as a song charts on many. But
within a period each song has exactly one last day. So for every day it is enough
to know how many songs charted on it and when those charted next: the songs of a
period are those that charted on one of its days and not again before its end.
That takes one small number for each pair of days, however many songs there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from hitparade.operators.ordering import top_k

COUNTED = {"title": "songs", "artist": "artists", "region": "regions"}


def write_summaries(rows: DataFrame, path: str) -> None:
    """Summaries of chart ``rows`` (with their ``day``) below ``path``.

    ``title_days``: rows per title and day. ``day_streams``: streams per day.
    ``next_days``: by ``counted`` column and day, the number ``n`` of its values
    that occur next on ``next_day`` (null: never again).
    """
    (rows.where("title IS NOT NULL").groupBy("title", "day").agg(F.count("*").alias("n")).write.parquet(f"{path}/title_days"))
    rows.groupBy("day").agg(F.sum("streams").alias("streams")).write.parquet(f"{path}/day_streams")
    for column, name in COUNTED.items():
        days = (rows.sparkSession.read.parquet(f"{path}/title_days") if column == "title"
                else rows.where(F.col(column).isNotNull()).select(column, "day").distinct())
        following = F.lead("day").over(Window.partitionBy(column).orderBy("day"))
        (days.select("day", following.alias("next_day")).groupBy("day", "next_day").agg(F.count("*").alias("n"))
         .write.parquet(f"{path}/next_days/counted={name}"))


def overview_between(spark: SparkSession, path: str, first: str, last: str) -> DataFrame:
    """One row: songs, artists, regions and total streams from day ``first`` to day ``last``, from summaries alone."""
    inside = F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    latest = inside & (F.col("next_day").isNull() | (F.col("next_day") > F.lit(last).cast("date")))
    streams = spark.read.parquet(f"{path}/day_streams").where(inside).agg(F.coalesce(F.sum("streams"), F.lit(0))).scalar()
    return (spark.read.parquet(f"{path}/next_days").where(latest)
            .agg(*(F.coalesce(F.sum(F.when(F.col("counted") == n, F.col("n"))), F.lit(0)).alias(n) for n in COUNTED.values()))
            .withColumn("total_streams", streams))


def titles_between(spark: SparkSession, path: str, first: str, last: str, k: int = 10) -> DataFrame:
    """The k titles with the most rows from day ``first`` to day ``last``, from summaries alone."""
    days = spark.read.parquet(f"{path}/title_days").where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.groupBy("title").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "title").limit(k)


def _changes(spark: SparkSession, path: str, lengths: Column) -> DataFrame:
    """By how much each figure of a period changes when its end moves to a day."""
    gone = F.date_add("day", F.col("n_days"))  # the first end day that a day is too old for
    counted = (spark.read.parquet(f"{path}/next_days").select("*", lengths)
               .select("n_days", "day", F.least(gone, "next_day").alias("until"), F.col("counted").alias("figure"), F.col("n").alias("by")))
    streams = (spark.read.parquet(f"{path}/day_streams").where("streams IS NOT NULL").select("*", lengths)
               .select("n_days", "day", gone.alias("until"), F.lit("total_streams").alias("figure"), F.col("streams").alias("by")))
    rows = counted.unionAll(streams)
    both = F.explode(F.array(F.struct("day", "by"), F.struct(F.col("until").alias("day"), (-F.col("by")).alias("by"))))
    rows = rows.select("n_days", "figure", both.alias("change")).select("n_days", "figure", "change.*")
    figures = [*COUNTED.values(), "total_streams"]
    return rows.groupBy("n_days", "day").agg(*(F.sum(F.when(F.col("figure") == f, F.col("by"))).alias(f) for f in figures))


def _top_titles(title_days: DataFrame, lengths: Column, last_day, k: int) -> DataFrame:
    """The k titles with the most rows in each period, as ``top_titles``.

    A title's rows in a period change only when one of its days enters or
    leaves it. Between changes the number is spread over the end days, but only
    where it reaches the k-th best of the titles that lead some month.
    """
    def spread(days: DataFrame) -> DataFrame:
        both = F.explode(F.array(F.struct("day", "n"), F.struct(F.date_add("day", F.col("n_days")).alias("day"), (-F.col("n")).alias("n"))))
        changes = (days.select("*", lengths).select("title", "n_days", both.alias("c"))
                   .groupBy("title", "n_days", "c.day").agg(F.sum("c.n").alias("n")))
        by_day = Window.partitionBy("title", "n_days").orderBy("day")
        runs = changes.select("title", "n_days", "day", F.sum("n").over(by_day).alias("n"), F.lead("day").over(by_day).alias("until"))
        end = F.least(F.date_sub("until", 1), F.lit(last_day))
        return (runs.where((F.col("n") > 0) & (F.col("day") <= F.lit(last_day)))
                .select("title", "n_days", "n", F.explode(F.sequence("day", end)).alias("end_day")))

    months = title_days.groupBy(F.trunc("day", "month").alias("month"), "title").agg(F.sum("n").alias("n"))
    leaders = top_k(months, ["month"], [F.desc("n"), F.col("title")], k).select("title").distinct()
    period = ["n_days", "end_day"]
    order = [F.desc("n"), F.col("title")]
    least = (top_k(spread(title_days.join(leaders, "title", "left_semi")), period, order, k)
             .where(F.col("position") == k).select(*period, F.col("n").alias("least")))
    rows = spread(title_days).join(least, period, "left").where("least IS NULL OR n >= least")
    best = top_k(rows.select(*period, "title", "n"), period, order, k)
    return best.groupBy(*period).agg(F.transform(F.array_sort(F.collect_list(F.struct("position", "title"))), lambda t: t["title"]).alias("top_titles"))


def moving_overview(spark: SparkSession, path: str, lengths: Sequence[int], k: int = 10) -> DataFrame:
    """The figures and most charted titles of the last ``n_days`` days, for each length and every day as ``end_day``.

    Reads only what ``write_summaries`` wrote. Days without chart rows have a row as well.
    """
    days = spark.read.parquet(f"{path}/day_streams").agg(F.min("day"), F.max("day")).first()
    wanted = F.explode(F.array(*map(F.lit, lengths))).alias("n_days")
    calendar = (spark.createDataFrame([tuple(days)], "first date, last date").where("first IS NOT NULL")
                .select(F.explode(F.sequence("first", "last")).alias("day")).select("day", wanted))
    so_far = Window.partitionBy("n_days").orderBy("day")  # one row for each day of the calendar
    figures = [*COUNTED.values(), "total_streams"]
    counts = (calendar.join(_changes(spark, path, wanted), ["n_days", "day"], "left")
              .select("n_days", F.col("day").alias("end_day"), *(F.coalesce(F.sum(f).over(so_far), F.lit(0)).alias(f) for f in figures)))
    titles = _top_titles(spark.read.parquet(f"{path}/title_days"), wanted, days[1], k)
    return (counts.join(titles, ["n_days", "end_day"], "left")
            .withColumn("top_titles", F.coalesce("top_titles", F.array().cast("array<string>"))))
