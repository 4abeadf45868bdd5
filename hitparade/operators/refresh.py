"""Bringing a chart table up to date with later loads and corrections."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, functions as F

from hitparade.operators.corrections import merge_corrections
from hitparade.operators.history import CHART_DAY, replaced_loads
from hitparade.sources.day_table import ChartDayTable, about_days


def table_at(entries: DataFrame, corrections: DataFrame, moment: datetime) -> DataFrame:
    """The clean history of what was loaded before ``moment``, with the corrections issued before it."""
    entries = entries.where(F.col("loaded_at") < F.lit(moment))
    return merge_corrections(entries, corrections.where(F.col("corrected_at") < F.lit(moment)), replaced_loads(entries))


def compared(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per chart-day that differs: rows before and after, and how many were added and removed.

    Long texts are compared by their hashes, so that they aren't shuffled.
    """
    both = (old.withColumn("before", F.lit(1)).withColumn("after", F.lit(0))
            .unionByName(new.withColumn("before", F.lit(0)).withColumn("after", F.lit(1))))
    both = both.withColumns({c: F.xxhash64(c) for c in ("title", "artist", "track_url")})
    rows = both.groupBy(*new.columns).agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    total = lambda n: F.sum(n).cast("bigint")
    return (rows.groupBy(*CHART_DAY)
            .agg(total("before").alias("rows_before"), total("after").alias("rows_after"),
                 total(F.greatest(F.col("after") - F.col("before"), F.lit(0))).alias("rows_added"),
                 total(F.greatest(F.col("before") - F.col("after"), F.lit(0))).alias("rows_removed"))
            .where("rows_added + rows_removed > 0"))


def refresh(table: ChartDayTable, entries: DataFrame, corrections: DataFrame, upto: datetime | None = None) -> None:
    """Take in what was loaded and corrected since the last refresh, and before ``upto`` (by default: all).

    Only chart-days with new loads or corrections (and a few others) are worked
    out again, and of those only the ones that differ are written.
    """
    state = table.state()
    if upto is None:
        last = [entries.agg(F.max("loaded_at")).first()[0], corrections.agg(F.max("corrected_at")).first()[0], state and state.upto]
        upto = max((t for t in last[:2] if t), default=datetime.min) + timedelta(microseconds=1)
        upto = max(upto, last[2] or upto)
    if state is None:
        table.publish(table_at(entries, corrections, upto), None, upto)
        return
    new = lambda c: (F.col(c) >= F.lit(state.upto)) & (F.col(c) < F.lit(upto))
    touched = (entries.where(new("loaded_at")).select(*CHART_DAY)
               .unionByName(corrections.where(new("corrected_at")).select(*CHART_DAY)).distinct().checkpoint())
    rows = table_at(about_days(entries, touched), about_days(corrections, touched), upto)
    table.publish(rows, compared(about_days(table.read(), touched), rows), upto)
