"""The dashboard tiles over time, while rows come, are replaced and go.

A distinct count can fall only when the last row with a value goes. So each
value's rows are counted: every row adds one on the day it enters the chart
table and takes one away on the day it leaves. A value starts to count when its
number rises above zero and stops when it is back at zero, and the tiles of a
day are the sum of all starts and stops up to it. No day's table is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from hitparade.operators.corrections import POSITION
from hitparade.operators.history import CHART_DAY, has_chart_day, one_row_per_entry

TILES = {"title": "songs", "artist": "artists", "region": "regions"}


def lifetimes(entries: DataFrame, corrections: DataFrame) -> DataFrame:
    """``title``, ``artist``, ``region``, ``streams`` of each row, with when it entered (``since``) and left (``until``).

    A loaded row leaves when a later load of its chart-day begins or its position
    is corrected; a correction's row when the position is corrected again.
    """
    rows = one_row_per_entry(entries, *POSITION, "title", "artist", "streams", "file_id", "loaded_at")
    loads = entries.where(has_chart_day(entries)).groupBy(*CHART_DAY, "file_id").agg(F.min("loaded_at").alias("first"))
    next_load = F.lead("first").over(Window.partitionBy(*CHART_DAY).orderBy("first", "file_id"))
    replaced = loads.select(*CHART_DAY, "file_id", next_load.alias("replaced")).where("replaced IS NOT NULL")
    corrected = corrections.groupBy(*POSITION).agg(F.min("corrected_at").alias("corrected"))
    loaded = (rows.join(replaced, [*CHART_DAY, "file_id"], "left").join(corrected, list(POSITION), "left")
              .select(*TILES, "streams", F.col("loaded_at").alias("since"), F.least("replaced", "corrected").alias("until")))
    next_correction = F.lead("corrected_at").over(Window.partitionBy(*POSITION).orderBy("corrected_at", "correction_id"))
    restated = (corrections.select("*", next_correction.alias("until")).where("action = 'upsert'")
                .select(*TILES, "streams", F.col("corrected_at").alias("since"), "until"))
    return loaded.unionByName(restated)


def signed_changes(rows: DataFrame) -> DataFrame:
    """By day: each row once with ``by`` 1 when it enters and once with -1 when it leaves.

    Rows that leave on the day they enter are never seen at a day's end and are left out.
    """
    since, until = F.to_date("since"), F.to_date("until")
    both = F.array(F.struct(since.alias("day"), F.lit(1).alias("by")), F.struct(until.alias("day"), F.lit(-1).alias("by")))
    return (rows.where(until.isNull() | (since < until)).select(*TILES, "streams", F.explode(both).alias("change"))
            .select(*TILES, "streams", "change.*").where("day IS NOT NULL"))


def tiles_by_day(changes: DataFrame, calendar: DataFrame) -> DataFrame:
    """The tiles at the end of each ``day`` of the calendar, from signed changes that may come in any order."""
    days = calendar.join(changes.groupBy("day").agg(F.sum(F.col("by") * F.col("streams")).alias("total_streams")), "day", "left")
    for column, name in TILES.items():
        counts = changes.where(F.col(column).isNotNull()).groupBy(column, "day").agg(F.sum("by").alias("by"))
        so_far = Window.partitionBy(column).orderBy("day")
        held = counts.select(column, "day", (F.sum("by").over(so_far) > 0).cast("int").alias("held"))
        steps = held.select("day", (F.col("held") - F.lag("held", 1, 0).over(so_far)).alias("step"))
        days = days.join(steps.groupBy("day").agg(F.sum("step").alias(name)), "day", "left")
    all_before = Window.orderBy("day")  # one row per day of the calendar
    return days.select("day", *(F.coalesce(F.sum(n).over(all_before), F.lit(0)).alias(n) for n in (*TILES.values(), "total_streams")))
