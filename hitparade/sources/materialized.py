"""Derived tables written once to the shared work folder and reused.

Many reports start from the same derived table (the clean chart history).
Computing it in every job re-reads and re-shuffles the source each time, and
a job that uses it twice would compute it twice. ``materialize`` writes it
once per version of its inputs: the folder name is a fingerprint of the
input files (path, size, modification time), so a changed input gets a new
table and a stale one is never served. The table is written to a private
folder and renamed into place, so readers only ever see finished tables.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hitparade.session import work_dir
from hitparade.sources.sinks import filesystem, exists


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """A digest of the files under ``paths``: names, sizes and modification times."""
    digest = hashlib.sha1()
    for path in paths:
        fs, hpath, _ = filesystem(spark, path)
        files = fs.listFiles(hpath, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
        for line in sorted(entries):
            digest.update(line.encode("utf-8"))
    return digest.hexdigest()[:20]


def materialize(spark: SparkSession, name: str, inputs: Sequence[str],
                build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``name`` built from ``inputs``, written on first use and read afterwards."""
    target = f"{work_dir(spark)}/materialized/{name}/{fingerprint(spark, inputs)}"
    if not exists(spark, f"{target}/_SUCCESS"):
        staging = f"{work_dir(spark)}/materialized/_staging/{uuid.uuid4().hex}"
        build().write.parquet(staging)
        fs, src, jvm = filesystem(spark, staging)
        dst = jvm.org.apache.hadoop.fs.Path(target)
        fs.mkdirs(dst.getParent())
        if not fs.rename(src, dst) and not exists(spark, f"{target}/_SUCCESS"):
            raise RuntimeError(f"could not publish {target}")
    return spark.read.parquet(target)
