"""Writing tables: plain Parquet folders and versioned chart tables.

A versioned table keeps each full rewrite in its own ``version=N`` folder and
reads the newest finished one (Spark writes ``_SUCCESS`` last). Replacing the
table is therefore atomic for readers, a failed write leaves the previous
version current, and the new version may be computed from the old one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, the path object, and the JVM gateway."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath, _ = filesystem(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = filesystem(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small marker file (fails if it already exists)."""
    fs, hpath, _ = filesystem(spark, path)
    out = fs.create(hpath, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


class VersionedTable:
    """A Parquet table under ``root`` whose full rewrites become new versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        found = []
        for name in list_dirs(self.spark, self.root):
            m = re.fullmatch(r"version=(\d+)", name)
            if m and exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                found.append(int(m.group(1)))
        return sorted(found)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self) -> DataFrame:
        v = self.current_version()
        if v is None:
            raise FileNotFoundError(f"no finished version under {self.root}")
        return self.spark.read.parquet(f"{self.root}/version={v}")

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and return the table read from it.

        A version that a stopped write left unfinished keeps its number and is never read.
        """
        names = [re.fullmatch(r"version=(\d+)", name) for name in list_dirs(self.spark, self.root)]
        nxt = 1 + max((int(m.group(1)) for m in names if m), default=0)
        write_parquet(df, f"{self.root}/version={nxt}")
        return self.read()
