"""Headline numbers of the chart dashboard.

A song is a distinct title (whoever performs it), an artist a distinct
artist string (joint credits are never split), a region a distinct market
name. Text compares exactly. All numbers come from one aggregate, so the
table is scanned once; distinct values are combined map-side before the
shuffle, so the shuffle carries distinct values, not rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def total(col: str) -> Column:
    """Sum of the present values, 0 when there are none."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def distinct_count(col: str) -> Column:
    """Exact number of different non-null values."""
    return F.count_distinct(F.col(col))


def tiles(songs: str = "title", artists: str = "artist", regions: str = "region",
          streams: str = "streams") -> list[Column]:
    return [distinct_count(songs).alias("songs"),
            distinct_count(artists).alias("artists"),
            distinct_count(regions).alias("regions"),
            total(streams).alias("total_streams")]


def overview(df: DataFrame) -> DataFrame:
    """One row: songs, artists, regions and total_streams."""
    return df.agg(*tiles())


def approx_distinct(col: str, lg_k: int = 14) -> Column:
    """Sketch estimate of the distinct non-null values (HLL, 2**lg_k buckets).

    With the default 16,384 buckets the relative standard error is about
    0.8%. Sketches have a fixed size, merge map-side, and are not changed by
    repeated rows, so memory and shuffle stay flat however many distinct
    values there are.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def approx_overview(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """The overview with sketch-based distinct counts and an exact stream total."""
    return df.agg(approx_distinct("title", lg_k).alias("songs"),
                  approx_distinct("artist", lg_k).alias("artists"),
                  approx_distinct("region", lg_k).alias("regions"),
                  total("streams").alias("total_streams"))


def grouped_tiles(df: DataFrame, keys: list[str], tracks: bool = False) -> DataFrame:
    """The tiles per group: songs, artists, [tracks,] regions, entries, total_streams."""
    aggs = [distinct_count("title").alias("songs"),
            distinct_count("artist").alias("artists")]
    if tracks:
        aggs.append(distinct_count("track_url").alias("tracks"))
    if "region" not in keys:
        aggs.append(distinct_count("region").alias("regions"))
    aggs += [F.count("*").alias("entries"), total("streams").alias("total_streams")]
    return df.groupBy(*keys).agg(*aggs)
