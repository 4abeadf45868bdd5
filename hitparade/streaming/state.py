"""Idempotent per-batch outputs for ``foreachBatch`` sinks.

``BatchLog`` records which micro-batches finished (a marker file per batch,
written last). ``OnceTable`` is an append-only keyed table whose rows are
written at most once: each batch writes only keys not yet present, into its
own folder, and readers see committed batches only. The table is
partitioned by a caller-chosen column so the key lookup of a batch reads
only the partitions the batch touches (dynamic partition pruning).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hitparade.sources.sinks import filesystem, exists, list_dirs, write_text


class BatchLog:
    """The finished micro-batches, each with the attempt that finished it.

    Tables keep what an attempt wrote apart by its name, so rows of an attempt
    that was stopped before its commit are never read, and the batch can be run again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.attempt = uuid.uuid4().hex[:8]

    def done(self, batch_id: int) -> bool:
        return batch_id in self.committed()

    def commit(self, batch_id: int) -> None:
        write_text(self.spark, f"{self.root}/_commits/{batch_id:012d}-{self.attempt}", str(batch_id))

    def committed(self) -> dict[int, str]:
        """Batch -> attempt, in order."""
        fs, hpath, _ = filesystem(self.spark, f"{self.root}/_commits")
        if not fs.exists(hpath):
            return {}
        names = sorted(s.getPath().getName() for s in fs.listStatus(hpath))
        return {int(n[:12]): n[13:] for n in names}


class OnceTable:
    """Rows keyed by ``keys``, each written once, partitioned by ``part``."""

    def __init__(self, spark: SparkSession, root: str, log: BatchLog, keys: Sequence[str],
                 part: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = log
        self.keys = list(keys)
        self.part = part
        self.schema = schema

    def _compaction(self) -> tuple[int, str] | None:
        """The newest finished compaction: (last batch it covers, its folder)."""
        fs, hpath, _ = filesystem(self.spark, f"{self.root}/_compacted")
        if not fs.exists(hpath):
            return None
        names = sorted(st.getPath().getName() for st in fs.listStatus(hpath))
        if not names:
            return None
        upto = int(names[-1])
        return upto, f"{self.root}/batch={upto:012d}-compact"

    def _folders(self) -> list[str]:
        done = self.log.committed()
        compacted = self._compaction()
        upto, out = (compacted[0], [compacted[1]]) if compacted else (-1, [])
        for name in list_dirs(self.spark, self.root):
            if name.startswith("batch=") and not name.endswith("-compact"):
                batch, attempt = name[6:].split("-")
                if done.get(int(batch)) == attempt and int(batch) > upto:
                    out.append(f"{self.root}/{name}")
        return out

    def compact(self) -> None:
        """Merge every committed batch folder into one folder; readers switch to it.

        The merged folder is published by a marker written after it is
        complete, so a stop in between leaves the old folders in use. Old
        folders are left in place.
        """
        done = self.log.committed()
        if not done:
            return
        upto = max(done)
        current = self._compaction()
        if current and current[0] >= upto:
            return
        folder = f"{self.root}/batch={upto:012d}-compact"
        if not exists(self.spark, f"{folder}/_SUCCESS"):
            self.read().write.mode("overwrite").partitionBy(self.part).parquet(folder)
        write_text(self.spark, f"{self.root}/_compacted/{upto:012d}", folder)

    def columns(self) -> list[str]:
        return [c.strip().split(" ")[0] for c in self.schema.split(",")]

    def read(self) -> DataFrame:
        folders = self._folders()
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(self.schema + ", batch string")
                .option("basePath", self.root).parquet(*folders).select(*self.columns()))

    def arranged(self, rows: DataFrame) -> DataFrame:
        """One row per key, in the order of partition and key, so that each task writes to few folders.

        Rows of one key are in one partition, so the same shuffle also brings them together.
        """
        order = list(dict.fromkeys([self.part, *self.keys]))
        return rows.select(*self.columns()).repartitionByRange(*order).dropDuplicates(order)

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write the rows whose keys are new; returns them (as written).

        Keys that an earlier batch may have written are looked up only where there is one.
        """
        if self._folders():
            touched = rows.select(self.part).distinct()
            present = self.read().join(touched, self.part, "left_semi").select(*self.keys)
            rows = rows.join(present, self.keys, "left_anti")
        folder = f"{self.root}/batch={batch_id:012d}-{self.log.attempt}"
        self.arranged(rows).write.partitionBy(self.part).parquet(folder)
        return (self.spark.read.schema(self.schema).option("basePath", folder).parquet(folder)
                .select(*self.columns()))
