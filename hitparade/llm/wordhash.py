"""Vectorised word hashes of UTF-8 text, for functions that run inside Arrow batches."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# An odd multiplier has an inverse modulo 2**64, so a word's hash can be cut out
# of a running sum over the text.
_BASE = 0x9E3779B97F4A7C15
_SPAN = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSE = _powers(_BASE, 2 * _SPAN), _powers(pow(_BASE, -1, 1 << 64), 2 * _SPAN)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _pieces(text: bytes) -> Iterator[bytes]:
    """The text in pieces that end between words; a word too long for one stays whole and alone."""
    at = 0
    while len(text) - at > _SPAN:
        gap = re.compile(rb"[\t-\r ]").search(text, at + _SPAN)
        end = gap.start() if gap else len(text)
        if end - at >= len(_POWERS):
            start = 1 + max(text.rfind(space, at, at + _SPAN) for space in (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r"))
            if start > at:
                yield text[at:start]
                at = start
        yield text[at:end]
        at = end
    yield text[at:]


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word, with A-Z in lower case."""
    found = []
    for piece in _pieces(text):
        data = np.frombuffer(piece, np.uint8)
        if len(data) >= len(_POWERS):  # one word of 512 KiB or more
            found.append(np.array([int.from_bytes(hashlib.blake2b(piece.strip().lower(), digest_size=8).digest(), "little")], np.uint64))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[data], [True])).view(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * _POWERS[:len(data)], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * _INVERSE[starts]))
    return np.concatenate(found)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """The texts of a batch as bytes; null counts as empty."""
    for value in batch.column(column).cast(pa.large_binary()):
        yield value.as_py() or b""
