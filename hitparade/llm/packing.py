"""Pack documents into as few fixed-size token sequences as possible.

What matters for packing is how many pieces there are of each length: at most
one number per length up to the sequence size. From that table the plan is
made: gaps are filled exactly by a single length, a pair or a triple that sums
to the gap, as often as the counts allow; what is left is packed best fit. The
plan is then dealt out to the pieces by their rank among pieces of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitparade.llm.tokens import encoder

PIECE = "doc_id long, piece int, start long, length long, ids binary, shard int, rank long"


def cut(size: int, most: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: only the first may be shorter than ``most``."""
    first = size % most or most
    return [(0, min(first, size))] + [(at, most) for at in range(first, size, most)]


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, most: int = 2048) -> DataFrame:
    """Encode whole texts, end each with ``end_id``, and cut those over ``most`` ids.

    Null texts count as empty. ``ids`` are little-endian 32-bit integers.
    ``shard`` and ``rank`` number the pieces of equal length within a task:
    write the table before ``placed`` reads it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, seen = TaskContext.get().partitionId(), [0] * (most + 1)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for name, ids in zip(part.column("doc_id").to_pylist(),
                                     encoder(tokenizer).encode([t or "" for t in part.column("text").to_pylist()])):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for number, (start, length) in enumerate(cut(len(ids), most)):
                        rows.append((name, number, start, length, ids[start:start + length].tobytes(), shard, seen[length]))
                        seen[length] += 1
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["doc_id", "piece", "start", "length", "ids", "shard", "rank"])

    return docs.select("doc_id", "text").mapInArrow(run, PIECE)


def complement(left: np.ndarray, gap: int) -> tuple[int, ...]:
    """Up to three available lengths that sum to ``gap``, longest first; empty if there are none."""
    if left[gap]:
        return (gap,)
    have = left > 0

    def pair(total: int) -> tuple[int, ...]:
        low = np.arange(1, total // 2 + 1)
        fits = low[have[low] & have[total - low] & ((2 * low < total) | (left[low] > 1))]
        return (total - int(fits[0]), int(fits[0])) if len(fits) else ()

    if two := pair(gap):
        return two
    for first in np.flatnonzero(have[:max(gap - 1, 0)])[::-1].tolist():
        left[first] -= 1
        have[first] = left[first] > 0
        two = pair(gap - first)
        left[first] += 1
        have[first] = True
        if two:
            return (first, *two)
    return ()


@dataclass(frozen=True)
class Plan:
    """Sequences by pattern; ``runs[length]`` lists first rank, first sequence and offset of equal slots."""

    sequences: int
    runs: dict[int, np.ndarray]


def plan(counts: np.ndarray) -> Plan:
    """How to pack ``counts[length]`` pieces of each length into sequences of ``len(counts) - 1`` ids."""
    left, most = counts.astype(np.int64).copy(), len(counts) - 1
    slots: dict[int, list[tuple[int, int, int]]] = {}
    used, sequences = np.zeros(most + 1, np.int64), 0

    def take(pattern: tuple[int, ...]) -> None:
        nonlocal sequences
        lengths, each = np.unique(pattern, return_counts=True)
        times = int((left[lengths] // each).min())
        offset = 0
        for length in pattern:
            slots.setdefault(length, []).append((int(used[length]), sequences, offset))
            used[length] += times
            left[length] -= times
            offset += length
        sequences += times

    for exact in (True, False):
        for length in range(most, 0, -1):
            while left[length]:
                left[length] -= 1  # the piece itself is no filler
                rest, pattern = most - length, [length]
                if exact:
                    filler = complement(left, rest) if rest else ()
                    pattern += filler
                else:
                    while rest and len(fitting := np.flatnonzero(left[:rest + 1])):  # best fit: the longest that fits
                        pattern.append(int(fitting[-1]))
                        left[pattern[-1]] -= 1
                        rest -= pattern[-1]
                    np.add.at(left, pattern[1:], 1)
                left[length] += 1
                if exact and rest and not filler:
                    break
                take(tuple(pattern))
    return Plan(sequences, {k: np.array(v, np.int64) for k, v in slots.items()})


def placed(pieces: DataFrame, most: int = 2048) -> DataFrame:
    """``pieces`` (a written table of ``token_pieces``, with or without ``ids``) with ``sequence_id`` and ``offset``."""
    by_shard = pieces.groupBy("length", "shard").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(most + 1, np.int64)
    for length, n in by_shard.groupBy("length").agg(F.sum("n")).collect():  # at most one row per length
        counts[length] = n
    packed = plan(counts)
    before = F.sum("n").over(Window.partitionBy("length").orderBy("shard")) - F.col("n")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "overall"))
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for one in np.unique(length).tolist():
                rows, runs = np.flatnonzero(length == one), packed.runs[one]
                at = np.searchsorted(runs[:, 0], rank[rows], "right") - 1
                sequence[rows], offset[rows] = runs[at, 1] + rank[rows] - runs[at, 0], runs[at, 2]
            keep = batch.drop_columns(["overall"])
            yield pa.RecordBatch.from_arrays([*keep.columns, pa.array(sequence), pa.array(offset)],
                                             [*keep.schema.names, "sequence_id", "offset"])

    ranked = (pieces.join(by_shard.select("length", "shard", before.alias("before")), ["length", "shard"])
              .select(*(c for c in pieces.columns if c not in ("shard", "rank")), (F.col("before") + F.col("rank")).alias("overall")))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "overall")
    return ranked.mapInArrow(run, f"{fields}, sequence_id long, offset long")
