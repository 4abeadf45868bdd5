"""Table profiles: shape, per-column types and counts of present, missing and distinct values.

Every profile but the distinct values is one aggregate over the table (a single
scan with partial aggregation per task) whose one-row result is turned into one
row per column with ``inline``; nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from hitparade.functions.missing import is_missing
from hitparade.functions.names import col


def shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` (every row) and ``n_cols``."""
    return df.agg(F.count("*").alias("n_rows"),
                  F.lit(len(df.columns)).cast("int").alias("n_cols"))


def _per_column(df: DataFrame, values: dict, fields) -> DataFrame:
    """Aggregate ``values`` (name -> Column per input column) and emit one row per column."""
    aggs, structs = [], []
    for i, field in enumerate(df.schema.fields):
        parts = [F.lit(i).cast("int").alias("position"),
                 F.lit(field.name).alias("column_name"),
                 F.lit(field.dataType.simpleString()).alias("dtype")]
        for key, make in values.items():
            alias = f"_{key}_{i}"
            aggs.append(make(field).alias(alias))
            parts.append(F.col(alias).alias(key))
        structs.append(F.struct(*parts))
    row = df.agg(*aggs)
    return row.select(F.inline(F.array(*structs))).select(*fields)


def column_profile(df: DataFrame) -> DataFrame:
    """Position, name, SQL type and count of non-null values of every column."""
    return _per_column(df, {"non_null": lambda f: F.count(col(f.name))},
                       ["position", "column_name", "dtype", "non_null"])


def null_counts(df: DataFrame) -> DataFrame:
    """Missing cells per column, zeros included (NaN is missing in float columns)."""
    return _per_column(df, {"n_null": lambda f: F.count_if(is_missing(col(f.name), f.dataType))},
                       ["column_name", "n_null"])


def missing_counts(df: DataFrame) -> DataFrame:
    """Missing and present cells per column; they add up to the row count."""
    return _per_column(df, {
        "n_missing": lambda f: F.count_if(is_missing(col(f.name), f.dataType)),
        "n_present": lambda f: F.count_if(~is_missing(col(f.name), f.dataType)),
    }, ["column_name", "n_missing", "n_present"])


def distinct_counts(df: DataFrame) -> DataFrame:
    """Number of different non-null values of each column, counted exactly.

    Every column is read and counted by itself: a task then holds the values of
    one column, where a common aggregate would hold a whole row for each.
    """
    counts = [df.agg(F.count_distinct(col(f.name)).alias("n_distinct")).select(F.lit(f.name).alias("column_name"), "n_distinct")
              for f in df.schema.fields]
    return reduce(DataFrame.unionByName, counts)
