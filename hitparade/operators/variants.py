"""Spelling variants: raw values that share a normal form (case, spacing, Unicode form).

The table is first reduced to one row per distinct raw value with its row
count (a map-side combined aggregation); only those distinct values go
through the Python normal form, then they are grouped by normal form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hitparade.functions.text import normal_form_udf


def spelling_variants(df: DataFrame, column: str, norm_name: str,
                      with_main: bool = False) -> DataFrame:
    raw = (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
             .withColumn(norm_name, normal_form_udf(F.col(column))))
    aggs = [F.count("*").alias("n_spellings"),
            F.sort_array(F.collect_list(column)).alias("spellings"),
            F.sum("n").alias("n_rows")]
    if with_main:
        aggs.append(F.min(F.struct((-F.col("n")).alias("k"), F.col(column).alias("v")))["v"]
                    .alias("main_spelling"))
    return raw.groupBy(norm_name).agg(*aggs).where(F.col("n_spellings") >= 2)


def canonical_values(df: DataFrame, column: str) -> DataFrame:
    """Map each raw value to the main spelling of its normal form.

    The main spelling is the raw value with the most rows, ties to the
    smallest in code point order. The result has one row per distinct raw
    value (``column``, ``canonical``, ``n_spellings``).
    """
    raw = (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
             .withColumn("_norm", normal_form_udf(F.col(column))))
    mains = (raw.groupBy("_norm")
             .agg(F.min(F.struct((-F.col("n")).alias("k"), F.col(column).alias("v")))["v"]
                  .alias("canonical"),
                  F.count("*").alias("n_spellings")))
    return raw.join(mains, "_norm").select(column, "canonical", "n_spellings")
