"""Merging restated chart rows (corrections) into the chart history.

A position is (chart_date, region, chart, rank) as stored. Per position the
latest correction wins (ties to the larger correction_id); a delete removes
the rows at the position, an upsert replaces them with one corrected row.
Applying the same corrections to the merged table changes nothing.

The winning corrections are chosen with a partial group limit (one row per
position leaves each task). Of the history only rows that may lie at a
corrected position, or may be stored twice, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hitparade.operators.history import without
from hitparade.operators.ordering import top_k
from hitparade.sources.tables import CHART_ENTRY_COLUMNS

POSITION = ("chart_date", "region", "chart", "rank")


def winning_corrections(corrections: DataFrame) -> DataFrame:
    return (top_k(corrections, list(POSITION),
                  [F.col("corrected_at").desc(), F.col("correction_id").desc()], 1)
            .drop("position"))


def merge_corrections(entries: DataFrame, corrections: DataFrame, *taken: DataFrame, once: bool = True) -> DataFrame:
    """Stored rows, each returned once however often it is stored, with the corrections applied.

    Rows that equal one of the ``taken`` tables in its columns go first. Rows added by an
    earlier merge have no entry id but a ``correction_id``, which is NULL in loaded rows.
    Without ``once``, no row is looked up for copies.
    """
    if "correction_id" not in entries.columns:
        entries = entries.withColumn("correction_id", F.lit(None).cast("bigint"))
    winners = winning_corrections(corrections)
    kept = without(entries, *taken, winners.select(*POSITION), once=once)
    upserts = winners.where(F.col("action") == "upsert").select(
        F.lit(None).cast("bigint").alias("entry_id"), "chart_date", "region", "chart", "rank",
        "title", "artist", "track_url", "trend", "streams",
        F.lit(None).cast("bigint").alias("file_id"),
        F.col("corrected_at").alias("loaded_at"), "correction_id")
    return kept.select(*CHART_ENTRY_COLUMNS, "correction_id").unionByName(upserts)
