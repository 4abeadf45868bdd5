"""Row order: previews of both ends of a table and dense numbering within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from hitparade.session import has_work_dir


def _orders(order: Sequence) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def _reverse(order: Sequence) -> list[Column]:
    out = []
    for o in order:
        if not isinstance(o, str):
            raise ValueError("tail needs the order given as column names")
        out.append(F.col(o).desc())
    return out


def head(df: DataFrame, order: Sequence, n: int = 5, name: str = "position") -> DataFrame:
    """The first ``n`` rows by ``order``, numbered 1..n.

    Planned as a top-n (each task keeps n rows), so no full sort happens; the
    numbering window only ever sees those n rows.
    """
    top = df.orderBy(*_orders(order)).limit(n)
    w = Window.orderBy(*_orders(order))
    return top.select(F.row_number().over(w).cast("int").alias(name), *df.columns)


def tail(df: DataFrame, order: Sequence[str], n: int = 5, name: str = "position") -> DataFrame:
    """The last ``n`` rows by ``order``, numbered 1..n in ascending order."""
    bottom = df.orderBy(*_reverse(order)).limit(n)
    w = Window.orderBy(*_orders(order))
    return bottom.select(F.row_number().over(w).cast("int").alias(name), *df.columns)


def top_k(df: DataFrame, by: Sequence[str], order: Sequence, k: int,
          name: str = "position") -> DataFrame:
    """The first ``k`` rows of every group by ``order``, numbered from 1.

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so each task sends at most k rows per group and a hot group
    costs no more than any other.
    """
    w = Window.partitionBy(*by).orderBy(*_orders(order))
    return (df.withColumn(name, F.row_number().over(w).cast("int"))
              .where(F.col(name) <= k))


def number_rows(df: DataFrame, by: Sequence[str], order: Sequence,
                name: str = "position") -> DataFrame:
    """Number every row 1, 2, 3... within its group ``by``, in ``order``.

    A window partitioned only by ``by`` would put a whole group into one
    task; a group key with few values (a chart, a region) then leaves one
    task doing all the work. Instead the rows are range-partitioned on
    (``by``, ``order``) and sorted, so a big group spans many tasks. Each
    task numbers its rows locally; a small table of per-task, per-group
    counts gives the offset of each task's first row within its group. The
    sorted rows are checkpointed so both passes see the same partitions.
    """
    keys = [*[F.col(b) for b in by], *_orders(order)]
    if not has_work_dir(df.sparkSession):
        # nowhere to checkpoint the sorted rows: number within plain window partitions
        w = Window.partitionBy(*by).orderBy(*_orders(order))
        return df.withColumn(name, F.row_number().over(w).cast("int"))
    ordered = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                 .withColumn("_part", F.spark_partition_id())
                 .withColumn("_seq", F.monotonically_increasing_id())
                 .checkpoint())
    per_task = (ordered.groupBy("_part", *by)
                .agg(F.count("*").alias("_n"), F.min("_seq").alias("_start")))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    per_task = per_task.select(
        F.col("_part").alias("_p"), *[F.col(b).alias(f"_k{i}") for i, b in enumerate(by)],
        "_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    cond = [F.col("_part") == F.col("_p")] + [
        F.col(b).eqNullSafe(F.col(f"_k{i}")) for i, b in enumerate(by)]
    joined = ordered.join(per_task, on=cond, how="inner")
    numbered = joined.withColumn(
        name, (F.col("_seq") - F.col("_start") + F.col("_before") + 1).cast("int"))
    return numbered.select(*df.columns, name)
