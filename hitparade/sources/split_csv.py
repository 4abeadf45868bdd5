"""CSV files whose quoted fields run over several lines, each read by many tasks.

Whether a line of such a file begins inside a quoted field depends on all lines
before it, so a task that starts in the middle can't know. Every split of a file
is therefore read twice. First it is summed up: in which state it ends and how
many records begin in it, for either state that it may begin in. These summaries,
one small row per split, are run through in file order, which gives each split's
true beginning. Then the lines are put together to records where they lie; only
records that cross a border between splits or batches are shuffled, to be joined.

Rules: fields are separated by commas and may be quoted; a doubled quote inside
quotes is one quote; text after the closing quote belongs to the field; a quote
inside an unquoted field, and a backslash, are ordinary characters. Lines end in
LF or CRLF, empty lines between records don't count, and a byte order mark is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hitparade.session import new_folder

INSIDE = r'[^"]*+(?:""[^"]*+)*+'
FIELD = rf'(?:"{INSIDE}"[^,]*+|[^,"][^,]*+|)'
OPENED = rf'(?:{FIELD},)*+"{INSIDE}\z'
# A line that ends inside quotes, when it begins outside and inside of them.
ENDS_OPEN = rf"\A{OPENED}"
STAYS_OPEN = rf'\A{INSIDE}(?:\z|"[^,]*+,{OPENED})'
SUMMARY = "file string, start long, open_if_closed boolean, open_if_open boolean, n_if_closed long, n_if_open long"
BEGINNING = "file string, start long, begins_open boolean, first long, unclosed boolean"
PIECE = "file string, pos long, start long, line long, text string"


def lines_of(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its file and split, whether it is empty, and whether it ends inside quotes for either beginning."""
    quoted, line = F.contains("value", F.lit('"')), F.col("value")
    return (spark.read.option("lineSep", "\n").schema("value string").text(path)
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value",
                    line.isin("", "\r", "﻿").alias("empty"), F.when(quoted, line.rlike(ENDS_OPEN)).otherwise(False).alias("if_closed"),
                    F.when(quoted, line.rlike(STAYS_OPEN)).otherwise(True).alias("if_open")))


def states(if_closed: np.ndarray, if_open: np.ndarray, begins_open: bool) -> np.ndarray:
    """Whether quotes are open before each line and after the last.

    A line leaves the state as it is, turns it round, or sets it. So the state
    follows from the last line that set it and the number of turns since then.
    """
    turns = np.cumsum(if_closed & ~if_open)
    setter = np.maximum.accumulate(np.where(if_closed == if_open, np.arange(len(turns)), -1))
    base = np.where(setter >= 0, if_closed[setter], begins_open)
    since = turns - np.where(setter >= 0, turns[setter], 0)
    return np.append(begins_open, base ^ (since % 2 == 1))


def _runs(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    """File, split and the named columns of each run of lines from one split."""
    if not batch.num_rows:
        return
    file = batch.column("file").dictionary_encode().indices.to_numpy()
    start = batch.column("start").to_numpy()
    cuts = [0, *(np.flatnonzero((file[1:] != file[:-1]) | (start[1:] != start[:-1])) + 1), len(start)]
    for a, b in zip(cuts, cuts[1:]):
        yield ((batch.column("file")[a].as_py(), int(start[a])),
               *(batch.column(c).slice(a, b - a).to_numpy(zero_copy_only=False) for c in columns))


def _summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[tuple, list] = {}
    for batch in batches:
        for split, if_closed, if_open, empty in _runs(batch, "if_closed", "if_open", "empty"):
            ends, counts = found.setdefault(split, [[False, True], [0, 0]])
            for k in (0, 1):
                state = states(if_closed, if_open, ends[k])
                counts[k] += int(np.count_nonzero(~state[:-1] & ~empty))
                ends[k] = bool(state[-1])
    yield pa.RecordBatch.from_pylist([dict(zip(("file", "start", "open_if_closed", "open_if_open", "n_if_closed", "n_if_open"),
                                               (*split, *ends, *counts))) for split, (ends, counts) in found.items()],
                                     pa.schema([("file", pa.string()), ("start", pa.int64()), ("open_if_closed", pa.bool_()),
                                                ("open_if_open", pa.bool_()), ("n_if_closed", pa.int64()), ("n_if_open", pa.int64())]))


def _beginnings(splits: pd.DataFrame) -> pd.DataFrame:
    """Runs through the summaries of one file's splits."""
    is_open, first, rows = False, 0, []
    for s in splits.sort_values("start").itertuples():
        rows.append((s.file, s.start, is_open, first))
        first += s.n_if_open if is_open else s.n_if_closed
        is_open = s.open_if_open if is_open else s.open_if_closed
    return pd.DataFrame(rows, columns=["file", "start", "begins_open", "first"]).assign(unclosed=is_open)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records, and parts of those that cross a border, which have a line number to join them by."""
    at: dict[tuple, tuple[bool, int, int]] = {}  # where each split has got to: quotes open, next record, next line
    for batch in batches:
        for split, value, if_closed, if_open, empty, begins_open, first in _runs(
                batch, "value", "if_closed", "if_open", "empty", "begins_open", "first"):
            is_open, next_pos, next_line = at.get(split, (bool(begins_open[0]), int(first[0]), 0))
            state = states(if_closed, if_open, is_open)
            begins = ~state[:-1] & ~empty
            record = next_pos - 1 + np.cumsum(begins)
            at[split] = (bool(state[-1]), int(record[-1]) + 1, next_line + len(value))
            used = np.flatnonzero(begins | state[:-1])
            if not len(used):
                continue
            heads = np.flatnonzero(np.append(True, record[used][1:] != record[used][:-1]))
            tails = np.append(heads[1:], len(used))
            text = [value[used[a]] if b == a + 1 else "\n".join(value[used[a:b]]) for a, b in zip(heads, tails)]
            part = state[:-1][used[heads]] | state[1:][used[tails - 1]]
            yield pa.RecordBatch.from_arrays([
                pa.array([split[0]] * len(heads), pa.string()), pa.array(record[used[heads]], pa.int64()), pa.array([split[1]] * len(heads), pa.int64()),
                pa.array(next_line + used[heads], pa.int64(), mask=~part), pa.array(text, pa.string())], ["file", "pos", "start", "line", "text"])


def _text(field: Column) -> Column:
    """A field without its quotes, and with doubled quotes inside them made single."""
    inner = F.regexp_extract(field, rf'\A"({INSIDE})"', 1)
    rest = F.substring(field, F.length(inner) + 3, F.length(field))
    return F.when(field.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(field)


def read_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The records of all CSV files below ``path``, and the files with a quoted field that never ends.

    Records have ``file``, ``pos`` (from 0, the header included) and ``fields``;
    of the other files only ``file`` is returned. The lines' split is taken from
    Spark's reader, so both readings use the session's split size.
    """
    lines = lines_of(spark, path)
    splits = (lines.drop("value").mapInArrow(_summed_up, SUMMARY)
              .groupBy("file").applyInPandas(_beginnings, BEGINNING))
    root = new_folder(spark, "csv_records")
    splits.write.parquet(f"{root}/splits")
    splits = spark.read.parquet(f"{root}/splits")
    closed = F.broadcast(splits.where("NOT unclosed").drop("unclosed"))  # one small row per split; keeps the lines in order
    lines.join(closed, ["file", "start"]).mapInArrow(_pieces, PIECE).write.parquet(f"{root}/pieces")
    pieces = spark.read.parquet(f"{root}/pieces")
    parts = F.array_sort(F.collect_list(F.struct("start", "line", "text")))
    joined = (pieces.where("line IS NOT NULL").groupBy("file", "pos")
              .agg(F.array_join(F.transform(parts, lambda p: p["text"]), "\n").alias("text")))
    text = F.regexp_replace(F.regexp_replace("text", r"\r\z", ""), "\\A﻿", "")
    fields = F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(f",({FIELD})"), 1), _text)
    records = pieces.where("line IS NULL").select("file", "pos", "text").unionByName(joined)
    return records.select("file", "pos", fields.alias("fields")), splits.where("unclosed").select("file").distinct()
