"""Token ids in compressed blocks: patched frame of reference.

A block holds 128 ids: its smallest id, and the distance of each to it in a
fixed number of bits, chosen so that nine in ten fit. The others are patched
from a list of exceptions. A segment is a row of a Parquet file with the blocks
of some whole documents and an index of where each block starts, so one block
can be read without the others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitparade.llm.tokens import encoder

BLOCK, FITTING = 128, 115
SEGMENT_IDS = 1 << 19

SEGMENT = ("shard int, segment int, doc_ids array<long>, sizes array<long>, minima binary, widths binary, starts binary, "
           "packed binary, patches binary, patch_places binary, patch_values binary")


def _lanes(width: int) -> Iterator[tuple[int, int, np.uint64, np.uint64 | None]]:
    """For each id of a block: its number, word, shift, and the shift of what runs over into the next word."""
    for i in range(BLOCK):
        word, shift = divmod(i * width, 64)
        yield i, word, np.uint64(shift), np.uint64(64 - shift) if shift + width > 64 else None


def pack(ids: np.ndarray) -> dict[str, bytes]:
    """The blocks of an id array; the last one is filled up with its last id."""
    blocks = np.pad(ids, (0, -len(ids) % BLOCK), "edge" if len(ids) else "constant").reshape(-1, BLOCK).astype(np.uint64)
    minima = blocks.min(1, initial=np.iinfo(np.uint32).max)
    rest = blocks - minima[:, None]
    usual = np.partition(rest, FITTING - 1, axis=1)[:, FITTING - 1] if len(rest) else np.zeros(0, np.uint64)
    widths = np.frexp(usual.astype(np.float64))[1].astype(np.uint8)
    over = rest >> widths[:, None].astype(np.uint64) > 0
    order = np.argsort(widths, kind="stable")
    starts = np.zeros(len(widths), np.uint32)
    starts[order] = np.cumsum(2 * widths[order].astype(np.uint32)) - 2 * widths[order]
    packed = []
    for width in np.unique(widths[widths > 0]).tolist():
        values = rest[widths == width] & np.uint64((1 << width) - 1)
        words = np.zeros((len(values), 2 * width), np.uint64)
        for i, word, shift, back in _lanes(width):
            words[:, word] |= values[:, i] << shift
            if back is not None:
                words[:, word + 1] |= values[:, i] >> back
        packed.append(words.ravel())
    return {"minima": minima.astype("<u4").tobytes(), "widths": widths.tobytes(), "starts": starts.astype("<u4").tobytes(),
            "packed": np.concatenate(packed or [np.zeros(0, np.uint64)]).astype("<u8").tobytes(),
            "patches": over.sum(1).astype(np.uint8).tobytes(),
            "patch_places": np.nonzero(over)[1].astype(np.uint8).tobytes(),
            "patch_values": rest[over].astype("<u4").tobytes()}


def unpack(row: dict[str, bytes], size: int) -> np.ndarray:
    """The first ``size`` ids of packed blocks."""
    minima, widths = np.frombuffer(row["minima"], "<u4"), np.frombuffer(row["widths"], np.uint8)
    starts, packed = np.frombuffer(row["starts"], "<u4"), np.frombuffer(row["packed"], "<u8")
    rest = np.zeros((len(widths), BLOCK), np.uint64)
    for width in np.unique(widths[widths > 0]).tolist():
        at = np.flatnonzero(widths == width)
        words = packed[starts[at][:, None].astype(np.int64) + np.arange(2 * width)]
        for i, word, shift, back in _lanes(width):
            value = words[:, word] >> shift
            rest[at, i] = (value if back is None else value | words[:, word + 1] << back) & np.uint64((1 << width) - 1)
    block = np.repeat(np.arange(len(widths)), np.frombuffer(row["patches"], np.uint8))
    rest[block, np.frombuffer(row["patch_places"], np.uint8)] = np.frombuffer(row["patch_values"], "<u4")
    return (rest + minima[:, None]).ravel()[:size].astype(np.uint32)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    Null texts count as empty and hold the end id alone. Shards and segments
    are numbered in that order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number, waiting, names, held = TaskContext.get().partitionId(), 0, [], [], 0

        def segment() -> pa.RecordBatch:
            row = {"shard": shard, "segment": number, "doc_ids": names, "sizes": list(map(len, waiting))}
            return pa.RecordBatch.from_pylist([row | pack(np.concatenate(waiting))], schema=layout)

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column("text").to_pylist()]
                for name, ids in zip(part.column("doc_id").to_pylist(), encoder(tokenizer).encode(texts)):
                    waiting.append(np.append(ids, np.uint32(end_id)))
                    names.append(name)
                    held += len(waiting[-1])
                    if held >= SEGMENT_IDS:
                        yield segment()
                        number, waiting, names, held = number + 1, [], [], 0
        if waiting:
            yield segment()

    longs, blob = pa.list_(pa.int64()), pa.binary()
    layout = pa.schema([("shard", pa.int32()), ("segment", pa.int32()), ("doc_ids", longs), ("sizes", longs)]
                       + [(c, blob) for c in ("minima", "widths", "starts", "packed", "patches", "patch_places", "patch_values")])
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, SEGMENT).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document of written ids: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids`` (little-endian, 32 bits)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["sizes"])
                ids = unpack(row, int(ends[-1])).astype("<u4")
                texts = [x.tobytes() for x in np.split(ids, ends[:-1])]
                for at in range(0, len(texts), 1000):
                    part = slice(at, at + 1000)
                    n = len(texts[part])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["shard"]] * n, pa.int32()), pa.array([row["segment"]] * n, pa.int32()),
                         pa.array(row["doc_ids"][part], pa.int64()), pa.array((ends - row["sizes"])[part], pa.int64()),
                         pa.array(row["sizes"][part], pa.int64()), pa.array(texts[part], pa.binary())],
                        ["shard", "segment", "doc_id", "before", "n_tokens", "ids"])

    files = spark.read.schema(SEGMENT).parquet(path)
    sizes = files.select("shard", "segment", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n"))  # one row per written file
    earlier = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shards_before"))
    starts = (sizes.select("shard", "segment", (F.sum("n").over(Window.partitionBy("shard").orderBy("segment")) - F.col("n"))
                           .alias("segments_before"))
              .join(earlier, "shard"))
    docs = files.mapInArrow(run, "shard int, segment int, doc_id long, before long, n_tokens long, ids binary")
    return (docs.join(starts, ["shard", "segment"])
            .select("doc_id", (F.col("shards_before") + F.col("segments_before") + F.col("before")).alias("start"),
                    "n_tokens", "ids"))
