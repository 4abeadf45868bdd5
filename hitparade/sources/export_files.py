"""Exported chart CSV files: written one by one, and read back with their header names.

Quoted fields may run over several lines; see ``split_csv`` for how such a file
is read by many tasks. Every file names its fields in its own order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hitparade.functions.csvfields import INTEGER
from hitparade.functions.missing import null_tokens
from hitparade.session import new_folder
from hitparade.sources.chart_lines import HEADER_NAMES
from hitparade.sources.csv_file import infer_types
from hitparade.sources.sinks import filesystem
from hitparade.sources.split_csv import read_records

EXPORT_ORDER = ("title", "rank", "date", "artist", "url", "region", "chart", "trend", "streams")
WHOLE_NUMBERS = ("rank", "streams")


def write_files(exports: DataFrame, path: str) -> None:
    """Write each ``content`` to a file of its own, in a folder named for its ``export_id``."""
    exports.select("export_id", "content").write.partitionBy("export_id").text(path)


def write_one_file(rows: DataFrame, path: str) -> None:
    """Write all rows with their column names to the one CSV file ``path``, which must be new.

    In a work folder that is a shared disk, every task writes its rows to their
    own place in the file. ``rows`` are read twice for it, first to measure, and
    must come in the same partitions both times, as those of a stored table do.
    Other storage takes a file from one writer only.
    """
    spark, folder = rows.sparkSession, new_folder(rows.sparkSession, "one_file")
    fs, source, jvm = filesystem(spark, folder)
    options = {"quoteAll": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    if fs.getScheme() == "file":
        written = jvm.org.apache.hadoop.fs.Path(source, "all.csv")
        fs.mkdirs(source)
        _write_in_places(rows.select(F.to_csv(F.struct("*"), options).alias("line")), ",".join(f'"{c}"' for c in rows.columns),
                         written.toUri().getPath())
    else:
        rows.repartition(1).write.options(header=True, **options).csv(folder)
        (written,) = [s.getPath() for s in fs.listStatus(source) if s.getPath().getName().startswith("part-")]
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(written, target):
        raise FileExistsError(path)


def _write_in_places(lines: DataFrame, header: str, file: str) -> None:
    """Write the header and all ``lines`` to the new ``file``, each partition behind the one before."""
    with open(file, "xb") as out:
        at = out.write(f"{header}\n".encode())
    sizes = lines.groupBy(F.spark_partition_id().alias("part")).agg(F.sum(F.octet_length("line") + 1).alias("size"))
    places = {}
    for part, size in sorted(sizes.collect()):
        places[part] = (at, at + size)
        at += size

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, end = places.get(TaskContext.get().partitionId(), (0, 0))
        with open(file, "r+b") as out:
            out.seek(start)
            for batch in batches:
                text = "".join(f"{line}\n" for line in batch.column(0).to_pylist()).encode()
                if out.tell() + len(text) > end:
                    raise RuntimeError("the rows came in other partitions when read again")
                out.write(text)
            if out.tell() != end and end:
                raise RuntimeError("the rows came in other partitions when read again")
        yield from ()

    lines.mapInArrow(write, "line string").collect()


def named_fields(records: DataFrame, unclosed: DataFrame) -> DataFrame:
    """``file``, ``pos`` (from 0, without the header), the nine fields as text with missing-value tokens nulled, and ``rejected``.

    A file with an unclosed quote or a record of over nine fields is rejected:
    it has one row, with the reason and no fields.
    """
    headers = records.where("pos = 0").select("file", F.col("fields").alias("header"))
    long = records.where((F.col("pos") > 0) & (F.size("fields") > len(HEADER_NAMES))).select("file").distinct()
    rows = records.where("pos > 0").join(F.broadcast(headers), "file").join(F.broadcast(long), "file", "left_anti")  # one small row per file
    value = lambda name: F.get("fields", (F.array_position("header", name) - 1).cast("int"))
    found = rows.select("file", (F.col("pos") - 1).alias("pos"), *(null_tokens(value(n)).alias(n) for n in HEADER_NAMES),
                        F.lit(None).cast("string").alias("rejected"))
    reasons = (unclosed.withColumn("rejected", F.lit("unclosed_quote"))
               .unionByName(long.withColumn("rejected", F.lit("too_many_fields"))).withColumn("pos", F.lit(0).cast("bigint")))
    return found.unionByName(reasons, allowMissingColumns=True)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of ``named_fields`` for files that ``write_files`` wrote, by ``export_id``."""
    rows = named_fields(*read_records(spark, path))
    return rows.select(F.regexp_extract("file", "export_id=(-?[0-9]+)/", 1).cast("bigint").alias("export_id"),
                       "pos", *HEADER_NAMES, "rejected")


def whole_number(name: str) -> Column:
    """The field as a number; null where it is no plain whole number."""
    return F.when(F.col(name).rlike(INTEGER), F.col(name).try_cast("bigint")).alias(name)


def typed(rows: DataFrame, *keys: str) -> DataFrame:
    """Records of accepted files; rank and streams are null where they are no plain whole number."""
    return rows.where("rejected is null").select(*keys, *(whole_number(c) if c in WHOLE_NUMBERS else c for c in EXPORT_ORDER))


def column_types(rows: DataFrame) -> DataFrame:
    """One row per field: the type that all its values have."""
    found = infer_types(rows.where("rejected is null").select(*HEADER_NAMES))
    return rows.sparkSession.createDataFrame(list(found.items()), "name string, type string")
