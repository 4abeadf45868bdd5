"""Fill-in-the-middle training texts, cut from seekable compressed texts.

A text is stored as zstandard frames that can be read one by one, each of whole
units (a word with the white space before it), with the number of units and
characters up to each frame's end. To move the middle of a text behind its end,
only the frames that hold a cut are decompressed; all others are put in their new
order as they are. Texts are read frame by frame, so that no copy of a long one is held.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.llm.wordhash import texts_of

FRAME_BYTES = 1 << 16
MARKS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
# The order of the parts in each form of a rearranged text.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_COMPRESSOR, _DECOMPRESSOR = zstandard.ZstdCompressor(level=3), zstandard.ZstdDecompressor()


def compress(data: bytes) -> bytes:
    return _COMPRESSOR.compress(data)


def decompress(frame: bytes) -> bytes:
    return _DECOMPRESSOR.decompress(frame)


def unit_ends(text: bytes) -> np.ndarray:
    """Where each unit ends: after every word, and after the white space that ends the text."""
    space = _SPACE[np.frombuffer(text, np.uint8)]
    return np.append(np.flatnonzero(~space[:-1] & space[1:]) + 1, [len(text)] if text else []).astype(np.int64)


def n_chars(text: bytes) -> int:
    """Code points of UTF-8 text."""
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def frames_of(text: bytes, size: int = FRAME_BYTES) -> tuple[list[int], list[int], list[bytes]]:
    """The frames of a text, and the units and characters up to the end of each.

    A frame holds as many whole units as fit in ``size`` bytes; a longer unit has one of its own.
    """
    ends, units, chars, frames, start = unit_ends(text), [], [], [], 0
    while start < len(text):
        last = int(np.searchsorted(ends, start + size, "right"))
        last = max(last, int(np.searchsorted(ends, start, "right")) + 1)
        piece = text[start:ends[last - 1]]
        units.append(last)
        chars.append(n_chars(piece) + (chars[-1] if chars else 0))
        frames.append(compress(piece))
        start += len(piece)
    return units, chars, frames


def framed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``units``, ``chars`` and ``frames`` of every whole text, and ``marked``: whether it holds a mark.

    A null text is stored as an empty one, which has no frames. Repeated rows
    stay; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(*frames_of(text), any(m.encode() in text for m in MARKS.values())) for text in texts_of(batch)]
            kinds = (pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary()), pa.bool_())
            columns = [pa.array([x[k] for x in found], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "units", "chars", "frames", "marked"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, units array<long>, chars array<long>, frames array<binary>, marked boolean")


def split(units: list[int], chars: list[int], frames: list[bytes], at: int) -> tuple[list[bytes], list[bytes], int]:
    """The frames before and after unit ``at``, and the characters before it. At most one frame is decompressed."""
    if at == 0:
        return [], frames, 0
    n = bisect_left(units, at)
    if units[n] == at:
        return frames[:n + 1], frames[n + 1:], chars[n]
    text = decompress(frames[n])
    place = int(unit_ends(text)[at - (units[n - 1] if n else 0) - 1])
    before = (chars[n - 1] if n else 0) + n_chars(text[:place])
    return [*frames[:n], compress(text[:place])], [compress(text[place:]), *frames[n + 1:]], before


def choices(doc_id: Column, n: Column, plain: Column, seed: int, percent: int, suffix_first: int) -> list[Column]:
    """``n``, ``form`` and the two cuts of a text of n units, drawn from a digest of the seed and its id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    form = (F.when(plain | (n == 0) | (drawn[2] % 100 >= percent), "plain")
            .when(drawn[3] % 100 < suffix_first, "spm").otherwise("psm"))
    cuts = [drawn[k] % (n + 1) for k in range(2)]
    return [n.alias("n"), form.alias("form"), F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second")]


def rearranged(texts: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of each stored text.

    ``texts`` is what ``framed`` returns. ``percent`` of the texts are cut in
    three at random units and put together again with a mark before each part,
    ``suffix_first`` percent of them as suffix, prefix, middle (``spm``), the
    others as prefix, suffix, middle (``psm``). The rest, empty texts and texts
    that hold a mark stay ``plain``, with null lengths. ``output`` is a list of
    frames (see ``text_of``). The draw depends on seed and id alone, so rows
    that share an id are cut by the same numbers; a null id counts as an empty one.
    """
    marks = {part: compress(mark.encode()) for part, mark in MARKS.items()}

    def output(row: dict) -> tuple[int | None, int | None, list[bytes]]:
        if row["form"] == "plain":
            return None, None, row["frames"]
        head, suffix, upto = split(row["units"], row["chars"], row["frames"], row["second"])
        units = [*row["units"][:len(head) - 1], row["second"]]
        prefix, middle, before = split(units, [*row["chars"][:len(head) - 1], upto], head, row["first"])
        parts = {"prefix": prefix, "suffix": suffix, "middle": middle}
        return before, upto - before, [frame for part in FORMS[row["form"]] for frame in (marks[part], *parts[part])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [output(row) for row in batch.to_pylist()]
            columns = [pa.array([x[k] for x in found], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.list_(pa.binary())))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "n", "form")), *columns],
                                             ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    n = F.coalesce(F.element_at(F.col("units"), F.when(F.size("units") > 0, -1)), F.lit(0))
    cut = texts.select("doc_id", "units", "chars", "frames", *choices(F.col("doc_id"), n, F.col("marked"), seed, percent, suffix_first))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return cut.mapInArrow(
        run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output array<binary>")


def text_of(frames: list[bytes]) -> str:
    """The text that frames hold."""
    return b"".join(map(decompress, frames)).decode()


def restored(output: list[bytes], form: str) -> list[bytes]:
    """The frames of the original text, from those of its rearranged form."""
    if form == "plain":
        return output
    marks = {compress(mark.encode()): part for part, mark in MARKS.items()}
    parts: dict[str, list[bytes]] = {}
    for frame in output:  # a text that holds a mark is never rearranged, so only marks look like one
        if frame in marks:
            part = parts.setdefault(marks[frame], [])
        else:
            part.append(frame)
    return parts["prefix"] + parts["middle"] + parts["suffix"]


def digests(outputs: DataFrame) -> DataFrame:
    """``rearranged`` texts with the SHA-256 digests of the output and of the text restored from it, in place of the output."""
    def digest(frames: list[bytes]) -> str:
        found = hashlib.sha256()
        for frame in frames:
            found.update(decompress(frame))
        return found.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(batch.column("output").to_pylist(), batch.column("form").to_pylist()))
            made = [digest(frames) for frames, _ in rows]
            back = [one if form == "plain" else digest(restored(frames, form)) for one, (frames, form) in zip(made, rows)]
            kept = [c for c in batch.schema.names if c != "output"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(made, pa.string()), pa.array(back, pa.string())],
                                             [*kept, "output_sha256", "restored_sha256"])

    names = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in outputs.schema if f.name != "output")
    return outputs.mapInArrow(run, f"{names}, output_sha256 string, restored_sha256 string")
