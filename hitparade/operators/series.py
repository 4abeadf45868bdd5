"""Numeric series: selection, rolling means, missing values and long form.

The series table has one row per position ``pos`` and one float column per
series. A rolling mean over the whole table has no natural partition key; a
window ordered by ``pos`` alone would run in one task. Instead positions are
cut into blocks of ``block_size`` rows, the last ``n - 1`` rows of each block
are copied into the next one as context, and the window runs per block in
parallel; the copies are dropped afterwards. The result does not depend on
the block size or on how the rows are stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from hitparade.functions.missing import is_finite
from hitparade.functions.names import col

# Windows longer than this are summed up in passing, instead of row by row.
WIDE = 1000


def select_series(df: DataFrame, pos: str = "pos", names: Sequence[str] | None = None) -> DataFrame:
    """``pos`` and the chosen series (all of them by default)."""
    names = list(names) if names else [c for c in df.columns if c != pos]
    return df.select(col(pos), *[col(n) for n in names])


def rolling_mean(df: DataFrame, cols: Sequence[str], pos: str = "pos", n: int = 7,
                 block_size: int = 1 << 17) -> DataFrame:
    """Mean of each column over positions ``pos - n + 1 .. pos``.

    A result is NULL unless all ``n`` positions exist and hold a finite
    value (NULL, NaN and +/-infinity are missing). Other columns are kept.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    if n > WIDE:
        return wide_rolling_mean(df, cols, pos, n, block_size)
    size = max(int(block_size), n)
    p = col(pos)
    block = F.floor(p / size).cast("bigint")
    in_tail = (p - block * size) >= (size - (n - 1)) if n > 1 else F.lit(False)
    spread = df.withColumn("_home", block).withColumn(
        "_block", F.explode(F.when(in_tail, F.array(block, block + 1)).otherwise(F.array(block))))
    w = Window.partitionBy("_block").orderBy(p).rangeBetween(-(n - 1), 0)
    out = spread
    for c in cols:
        finite = F.when(is_finite(col(c)), col(c))
        out = out.withColumn(c, F.when(F.count(finite).over(w) == n, F.avg(finite).over(w)))
    return out.where(F.col("_block") == F.col("_home")).drop("_block", "_home")


def wide_rolling_mean(df: DataFrame, cols: Sequence[str], pos: str = "pos", n: int = 1_000_000, block_size: int = 1 << 17) -> DataFrame:
    """``rolling_mean`` in a time that doesn't depend on ``n``, which may be longer than a block.

    Every value is added at its own position and taken away again n positions
    later, so a running sum is the sum of the window. The sum runs within blocks;
    the totals of all blocks before, one small row each, are added to it.
    """
    finite = [F.when(is_finite(col(c)), col(c)) for c in cols]
    steps = [*(F.coalesce(v, F.lit(0.0)) for v in finite), *(v.isNotNull().cast("long") for v in finite)]
    names = [f"_step{k}" for k in range(len(steps))]
    enter = df.select(F.struct(*map(col, df.columns)).alias("_row"), col(pos).alias("_at"), *(s.alias(m) for s, m in zip(steps, names)))
    leave = df.select((col(pos) + n).alias("_at"), *((-s).alias(m) for s, m in zip(steps, names)))
    events = enter.unionByName(leave, allowMissingColumns=True).withColumn("_block", F.floor(F.col("_at") / block_size))
    totals = events.groupBy("_block").agg(*(F.sum(m).alias(m) for m in names))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)  # one row per block
    totals = totals.select("_block", *(F.coalesce(F.sum(m).over(before), F.lit(0)).alias(f"{m}_before") for m in names))
    within = Window.partitionBy("_block").orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    sums = (events.select("_row", "_block", *(F.sum(m).over(within).alias(m) for m in names)).where("_row IS NOT NULL")
            .join(totals, "_block").select("_row.*", *((F.col(m) + F.col(f"{m}_before")).alias(m) for m in names)))
    for c, total, count in zip(cols, names, names[len(cols):]):
        sums = sums.withColumn(c, F.when(F.col(count) == n, F.col(total) / n))
    return sums.drop(*names)


def line_points(df: DataFrame, cols: Sequence[str], width: int, pos: str = "pos") -> DataFrame:
    """The points of each series that a line chart of ``width`` pixels needs: ``pos``, ``series``, ``pixel``, ``value``.

    Each pixel column keeps its first, last, smallest and largest finite value
    (ties to the smaller position), as a line through all points touches no other
    pixel. Both passes over the rows only keep a few numbers per pixel column.
    """
    ends = df.agg(F.min(pos), F.max(pos)).first()
    if ends[0] is None:
        ends = (0, 0)
    span = F.lit(ends[1] - ends[0] + 1)
    pixel = F.call_function("div", (col(pos) - ends[0]) * F.lit(width).cast("long"), span).cast("int")
    rows = df.select(col(pos).alias("_pos"), pixel.alias("pixel"), *(F.when(is_finite(col(c)), col(c)).alias(f"_{k}") for k, c in enumerate(cols)))
    where, extremes, points, found = F.col("_pos"), [], [], []
    for k, c in enumerate(cols):
        value = F.col(f"_{k}")
        here = F.when(value.isNotNull(), where)
        first, last, least, most = (F.col(f"_{k}_{part}") for part in ("first", "last", "least", "most"))
        extremes += [F.min(here).alias(f"_{k}_first"), F.max(here).alias(f"_{k}_last"), F.min(value).alias(f"_{k}_least"), F.max(value).alias(f"_{k}_most")]
        for part, chosen in enumerate((where == first, where == last, value == least, value == most)):
            at = F.min(F.when(chosen, where)) if part > 1 else F.max(F.when(chosen, where))
            points += [at.alias(f"_{k}_{part}_pos"), F.max(F.when(chosen, value)).alias(f"_{k}_{part}_value")]
        found.append(F.array_distinct(F.array(*(F.struct(
            F.col(f"_{k}_{part}_pos").alias("pos"), F.lit(c).alias("series"), F.col(f"_{k}_{part}_value").alias("value")) for part in range(4)))))
    kept = rows.join(rows.groupBy("pixel").agg(*extremes), "pixel").groupBy("pixel").agg(*points)
    return (kept.select("pixel", F.explode(F.flatten(F.array(*found))).alias("point")).where("point.pos IS NOT NULL")
            .select("point.pos", "point.series", "pixel", "point.value"))


def smooth(df: DataFrame, cols: Sequence[str], pos: str = "pos", enabled: bool = False,
           n: int = 7, block_size: int = 1 << 17) -> DataFrame:
    """The raw series, or their rolling means with incomplete positions dropped."""
    if not enabled:
        return df
    rolled = rolling_mean(df, cols, pos, n, block_size)
    complete = F.lit(True)
    for c in cols:
        complete = complete & col(c).isNotNull()
    return rolled.where(complete)


def to_long(df: DataFrame, pos: str = "pos", cols: Sequence[str] | None = None,
            name: str = "series", value: str = "value") -> DataFrame:
    """One row per position and series; values (NULL and NaN included) unchanged."""
    cols = list(cols) if cols else [c for c in df.columns if c != pos]
    return df.unpivot([col(pos)], [col(c) for c in cols], name, value)
