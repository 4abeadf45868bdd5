"""Cleaning loaded chart history.

Chart rows arrive twice in two ways: a row may be stored again under the same
``entry_id`` (an identical copy), and a whole chart-day may be loaded again
from a later file with new ids. The clean history keeps one copy of each row
and, per chart-day, only the rows of the load that came last.

Both steps pre-aggregate in each task before any shuffle, so neither a row
stored very many times nor a chart-day holding a large share of the rows
lands in a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from hitparade.functions.dates import chart_day

CHART_DAY = ("chart_date", "region", "chart")

# Rows are first looked up in this many bits, one for each remainder of a hash.
BITS = 1 << 26


def has_chart_day(df: DataFrame) -> Column:
    return F.col("chart_date").isNotNull() & F.col("region").isNotNull() & F.col("chart").isNotNull()


def one_row_per_entry(entries: DataFrame, *columns: str) -> DataFrame:
    """Drop stored copies: rows sharing an ``entry_id`` are identical.

    Because copies are equal in every column, a whole-row ``distinct`` (a
    hash aggregate) does it without sorting the table. A report that needs
    only some ``columns`` names them, so that no others are read or shuffled.
    """
    return (entries.select("entry_id", *columns) if columns else entries).distinct()


def kept_loads(entries: DataFrame) -> DataFrame:
    """Per chart-day, the file whose earliest ``loaded_at`` is latest (ties: larger file_id).

    Reads only the key and load columns, and both aggregations combine
    map-side, so a chart-day holding a huge share of the rows costs one
    partial row per task; the result has one row per chart-day.
    """
    return (entries.where(has_chart_day(entries))
            .groupBy(*CHART_DAY, "file_id").agg(F.min("loaded_at").alias("_first"))
            .groupBy(*CHART_DAY)
            .agg(F.max(F.struct("_first", "file_id"))["file_id"].alias("file_id"))
            .withColumn("_kept", F.lit(True)))


def clean_history(entries: DataFrame) -> DataFrame:
    """One copy of every row, and only the latest load of each chart-day.

    Copies are identical rows, so they go with a whole-row ``distinct``,
    combined in each task before the shuffle (a row stored many times costs
    one row per task). The kept load of each chart-day is joined back on
    (chart-day, file): a left join, so rows lacking a chart-day key (NULL in
    ``chart_date``, ``region`` or ``chart``) are kept as they are. Adaptive
    execution broadcasts the kept-load table when it is small and splits
    skewed join partitions (a hot chart-day, or many rows without a key)
    when it is not.
    """
    columns = entries.columns
    joined = one_row_per_entry(entries).join(kept_loads(entries), [*CHART_DAY, "file_id"], "left")
    return (joined.where(F.coalesce(F.col("_kept"), F.lit(False)) | ~has_chart_day(joined))
            .select(*columns))


def split(rows: DataFrame, hashes: DataFrame, *keys: Column) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` none of whose ``keys`` is in the column ``hash`` of ``hashes``, and all others.

    A few rows without such a key are among the others: the more hashes there
    are, the more. What is broadcast for it is bounded however many there are.
    """
    def place(value: Column) -> tuple[Column, Column]:
        bit = F.pmod(value, F.lit(BITS))
        return F.shiftright(bit, 6), F.pmod(bit, F.lit(64)).cast("int")

    word, bit = place(F.col("hash"))
    marks = F.broadcast(hashes.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits")))
    found = rows.withColumn("_found", F.lit(False))
    for key in keys:
        word, bit = place(key)
        found = (found.withColumn("_word", word).join(marks, "_word", "left")
                 .withColumn("_found", F.col("_found") | F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))).drop("_word", "_bits"))
    return found.where("NOT _found").select(*rows.columns), found.where("_found").select(*rows.columns)


def without(rows: DataFrame, *taken: DataFrame, once: bool = False) -> DataFrame:
    """The ``rows`` of a large stored table that no row of the ``taken`` tables equals in all of its columns.

    With ``once``, rows that share an ``entry_id`` and are equal are returned once.
    Only rows that may be equal to others are shuffled. The rest stay in the task
    that reads them, in the order in which they are stored; rows without a value are never taken.
    """
    keys = [F.xxhash64(*t.columns) for t in taken]
    hashes = [t.select(key.alias("hash")) for t, key in zip(taken, keys)]
    if once:
        keys.append(F.xxhash64("entry_id"))
        hashes.append(duplicate_entries(rows).select(keys[-1].alias("hash")))
    kept, unsure = split(rows, reduce(DataFrame.unionByName, hashes), *keys)
    if once:
        unsure = unsure.distinct()
    for t in taken:
        unsure = unsure.join(t, t.columns, "left_anti")
    return kept.unionByName(unsure.select(*rows.columns))


def replaced_loads(entries: DataFrame) -> DataFrame:
    """Per chart-day, every file but the one whose earliest ``loaded_at`` is latest (ties: larger file_id).

    Reads only the key and load columns and combines them map-side, so a
    chart-day holding a huge share of the rows costs one partial row per task.
    """
    loads = (entries.where(has_chart_day(entries))
             .groupBy(*CHART_DAY, "file_id").agg(F.min("loaded_at").alias("_first")))
    latest = Window.partitionBy(*CHART_DAY).orderBy(F.col("_first").desc(), F.col("file_id").desc())
    return loads.withColumn("_n", F.row_number().over(latest)).where("_n > 1").select(*CHART_DAY, "file_id")


def clean_stored_history(entries: DataFrame) -> DataFrame:
    """The rows of ``clean_history`` for a large stored table, which is read several times instead of being shuffled.

    Few rows have a copy or belong to a replaced load. Which they may be is
    found from narrow columns first. Only those rows are shuffled whole; all
    others stay in the task that reads them, in the order in which they are stored.
    """
    return without(entries, replaced_loads(entries), once=True)


def as_of(entries: DataFrame, as_of_ts) -> DataFrame:
    """The rows known at ``as_of_ts`` (loaded at or before it)."""
    return entries.where(F.col("loaded_at") <= F.lit(as_of_ts).cast("timestamp_ntz"))


def with_day(df: DataFrame, name: str = "day") -> DataFrame:
    """Add the chart day read from ``chart_date``, dropping unreadable rows."""
    return df.withColumn(name, chart_day(F.col("chart_date"))).where(F.col(name).isNotNull())


def reloaded_chart_days(entries: DataFrame) -> DataFrame:
    """Chart-days loaded from more than one file, with the load that is kept."""
    rows = one_row_per_entry(entries, *CHART_DAY, "file_id", "loaded_at")
    per_file = (rows.where(has_chart_day(rows))
                .groupBy(*CHART_DAY, "file_id")
                .agg(F.count("*").alias("n_rows"),
                     F.min("loaded_at").alias("first_loaded"),
                     F.max("loaded_at").alias("last_loaded")))
    return (per_file.groupBy(*CHART_DAY)
            .agg(F.count("*").alias("n_files"),
                 F.max(F.struct("first_loaded", "file_id"))["file_id"].alias("kept_file_id"),
                 F.sum("n_rows").alias("n_rows"),
                 F.min("first_loaded").alias("first_loaded_at"),
                 F.max("last_loaded").alias("last_loaded_at"))
            .where(F.col("n_files") > 1))


def duplicate_entries(entries: DataFrame) -> DataFrame:
    """Entry ids stored more than once, with their number of copies."""
    return (entries.groupBy("entry_id").agg(F.count("*").alias("n_copies"))
            .where(F.col("n_copies") > 1))
