"""Intermediate tables, written below the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hitparade.session import new_folder


def stored(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Cuts the lineage: a lost executor costs a re-read of files that every
    executor can reach, not a recomputation.
    """
    path = new_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
