"""Approximate summaries for very large chart tables.

Distinct counts use HLL sketches and quantiles use Spark's percentile
sketch: both have a fixed size per group, merge map-side, and so
ship the same small state per task however many rows a group holds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from hitparade.operators.history import with_day
from hitparade.operators.metrics import approx_distinct


# Frequency summaries are merged by a constant key, as a task without rows can't hand one on.
ONE_GROUP = "1"


def daily_distinct(clean: DataFrame, lg_k: int = 14) -> DataFrame:
    return (with_day(clean).groupBy("day")
            .agg(F.count("*").alias("entries"),
                 approx_distinct("track_url", lg_k).alias("tracks"),
                 approx_distinct("artist", lg_k).alias("artists")))


def streams_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    rows = clean.where((F.col("chart") == "top") & F.col("region").isNotNull()
                       & F.col("streams").isNotNull())
    q = F.percentile_approx("streams", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("region").agg(F.count("*").alias("n"), q.alias("_q"))
            .select("region", "n", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"),
                    F.col("_q")[2].cast("bigint").alias("p99")))


def tracked(error: float) -> int:
    """How many values a frequency summary must track to be off by at most ``error`` of all rows.

    A summary that tracks n values has room for at least 4/3 n counters, and is off by at most 3.5 / counters.
    """
    return math.ceil(0.75 * 3.5 / error)


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01,
                  count_name: str = "est_rows") -> DataFrame:
    """Values holding at least ``share`` of the rows where ``column`` is present, with exact counts.

    A frequency summary per task, of a size that depends on ``share`` alone, is
    merged to find the candidates. Its error is a tenth of ``share``, so none is
    missed and there are at most 2/share, which are broadcast and counted exactly.
    """
    present = df.where(F.col(column).isNotNull()).select(column)
    total = present.agg(F.count("*")).scalar()
    top = F.call_function("approx_top_k", F.col(column), F.lit(math.ceil(2 / share)), F.lit(tracked(share / 10)))
    candidates = present.groupBy(F.expr(ONE_GROUP).alias("_all")).agg(top.alias("_top")).select(F.explode("_top").alias("_top")).select(F.col("_top.item").alias(column))
    exact = (present.join(F.broadcast(candidates), column, "left_semi")
             .groupBy(column).agg(F.count("*").alias(count_name)))
    return exact.where(F.col(count_name) >= F.lit(share) * total)


def daily_title_summaries(clean: DataFrame, error: float = 0.001) -> DataFrame:
    """Per chart day the number ``n`` of titled rows and a mergeable ``summary`` of their most frequent titles."""
    summary = F.call_function("approx_top_k_accumulate", F.col("title"), F.lit(tracked(error)))
    return (with_day(clean).where("title IS NOT NULL").groupBy("day")
            .agg(F.count("*").alias("n"), summary.alias("summary")))


def titles_of_days(summaries: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Titles with at least ``share`` of the titled rows of some days, from the days' summaries alone.

    ``est_rows`` is off by at most ``error`` of these rows. No title with
    ``share`` of them is missed; some with up to twice ``error`` less may be returned.
    """
    merged = F.call_function("approx_top_k_combine", F.col("summary"), F.lit(tracked(error)))
    top = F.call_function("approx_top_k_estimate", F.col("summary"), F.lit(math.ceil(2 / share)))
    return (summaries.groupBy(F.expr(ONE_GROUP).alias("_all")).agg(F.sum("n").alias("n"), merged.alias("summary")).select("n", F.explode(top).alias("t"))
            .where(F.col("t.count") >= F.lit(share - error) * F.col("n")).select(F.col("t.item").alias("title"), F.col("t.count").alias("est_rows")))


def heavy_titles(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Titles holding at least ``share`` of all titled rows, with their exact row counts."""
    return heavy_hitters(clean, "title", share).select("title", "est_rows")
