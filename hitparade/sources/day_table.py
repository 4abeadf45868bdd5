"""A chart table that is kept by chart-day, so that a refresh rewrites only the days that change.

Every refresh writes the rows of its chart-days to a folder of its own. A small
versioned manifest says for each chart-day which refresh wrote its current rows.
Publishing the next manifest, as the last step, puts all changes into effect at
once: a refresh that stops before has changed nothing and is simply run again.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F

from hitparade.operators.history import CHART_DAY, split
from hitparade.sources.sinks import VersionedTable


def same_day(a: str, b: str) -> Column:
    """Whether the rows ``a`` and ``b`` (aliases) have the same chart-day; nulls are equal."""
    return F.expr(" AND ".join(f"{a}.{c} <=> {b}.{c}" for c in CHART_DAY))


def about_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """All rows of the given chart-days and of a few others, which depend on ``days`` alone; no row is shuffled."""
    day = F.xxhash64(*CHART_DAY)
    return split(rows, days.select(day.alias("hash")), day)[1]


def of_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """The rows of the given chart-days."""
    return about_days(rows, days).alias("r").join(days.alias("d"), same_day("r", "d"), "left_semi")


class ChartDayTable:
    """The table below ``root``: ``rows`` and ``changes`` by refresh, and the ``manifest``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.manifest = VersionedTable(spark, f"{self.root}/manifest")

    def state(self) -> Row | None:
        """The last refresh with the moments it went from and to; None before the first."""
        if self.manifest.current_version() is None:
            return None
        return self.manifest.read().where("upto IS NOT NULL").select("refresh", "since", "upto").first()

    def days(self) -> DataFrame:
        """The current chart-days, each with the refresh that wrote it."""
        return self.manifest.read().where("upto IS NULL").select(*CHART_DAY, "refresh")

    def read(self) -> DataFrame:
        """The current rows. Only those are shuffled whose chart-day a later refresh may have written again."""
        current = self.days()
        is_current = same_day("r", "m") & F.expr("r.refresh = m.refresh")
        finished = F.broadcast(current.select("refresh").distinct())
        rows, written = (self.spark.read.parquet(f"{self.root}/{part}").join(finished, "refresh", "left_semi") for part in ("rows", "changes"))
        replaced = written.alias("r").join(current.alias("m"), is_current, "left_anti")
        load = F.xxhash64(*CHART_DAY, "refresh")
        kept, unsure = split(rows, replaced.select(load.alias("hash")), load)
        return kept.unionByName(unsure.alias("r").join(current.alias("m"), is_current, "left_semi")).drop("refresh")

    def changes(self) -> DataFrame:
        """What the last refresh changed, one row per chart-day."""
        return self.spark.read.parquet(f"{self.root}/changes/refresh={self.state().refresh}")

    def publish(self, rows: DataFrame, changes: DataFrame | None, upto: datetime) -> None:
        """Put ``rows`` in place of those of the changed chart-days.

        ``changes`` has one row per changed chart-day, with ``rows_after``; for
        the first version, which has all ``rows``, it is worked out here.
        """
        state, refresh = self.state(), uuid.uuid4().hex
        if changes is not None:
            changes.write.parquet(f"{self.root}/changes/refresh={refresh}")
            changes = self.spark.read.parquet(f"{self.root}/changes/refresh={refresh}")
            rows = of_days(rows, changes)
        rows.write.parquet(f"{self.root}/rows/refresh={refresh}")
        if changes is None:
            n, none = F.count("*"), F.lit(0).cast("bigint")
            (self.spark.read.parquet(f"{self.root}/rows/refresh={refresh}").groupBy(*CHART_DAY)
             .agg(none.alias("rows_before"), n.alias("rows_after"), n.alias("rows_added"), none.alias("rows_removed"))
             .write.parquet(f"{self.root}/changes/refresh={refresh}"))
            changes = self.spark.read.parquet(f"{self.root}/changes/refresh={refresh}")
        entries = changes.where("rows_after > 0").select(*CHART_DAY, F.lit(refresh).alias("refresh"))
        if state:
            entries = entries.unionByName(self.days().alias("r").join(changes.alias("d"), same_day("r", "d"), "left_anti"))
        last = self.spark.createDataFrame([(refresh, state and state.upto, upto)], "refresh string, since timestamp_ntz, upto timestamp_ntz")
        self.manifest.replace(entries.unionByName(last, allowMissingColumns=True))
