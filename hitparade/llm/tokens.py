"""Token ids of whole texts, encoded chunk by chunk with a vocabulary that is given.

White space never joins what stands before it to a token, so a text can be cut
before every white-space run and the pieces encoded on their own. Words repeat,
so most pieces are looked up instead of encoded. Works with tokenizers whose
pre-tokenizer splits in front of white space, as byte-level and word BPE do.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import batched, chain, compress, count
from pathlib import Path

import numpy as np
import pyarrow as pa

_OTHER_SPACE = re.compile(r"[^\S \n]")
# Bytes that white space other than blank and line feed has or begins with.
_SUSPECT = np.zeros(256, bool)
_SUSPECT[[9, 11, 12, 13, 28, 29, 30, 31, 0xC2, 0xE1, 0xE2, 0xE3]] = True
_REMEMBERED = 800_000
_AT_ONCE = 20_000


def tokenizer_json(path: str | None, name: str) -> str:
    """The tokenizer's definition, read where the job starts and sent to the tasks (1 to 2 MB)."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], name)).read_text(encoding="utf-8")


class _Places(dict):
    """Numbers the pieces in the order in which they are first asked for."""

    def __init__(self, pieces: Iterable[bytes] = ()) -> None:
        super().__init__(zip(pieces, count()))
        self.new: list[bytes] = []

    def __missing__(self, piece: bytes) -> int:
        self.new.append(piece)
        self[piece] = place = len(self)
        return place


def pieces_of(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts, one after the other, and how many there are up to the end of each text."""
    encoded = [t.encode() for t in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    text_ends = np.cumsum([len(t) for t in encoded], dtype=np.int64)
    gap = (data == 32) | (data == 10)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = gap[1:] & ~gap[:-1]
    for k in np.unique(np.searchsorted(text_ends, np.flatnonzero(_SUSPECT[data]), "right")).tolist():
        if _OTHER_SPACE.search(texts[k]):  # stays in one piece
            cut[text_ends[k] - len(encoded[k]):text_ends[k]] = False
    cut[text_ends] = True
    ends = np.flatnonzero(cut[1:]) + 1
    offsets = np.append(0, ends)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pieces, np.searchsorted(ends, text_ends, "right")


class ChunkEncoder:
    """Encodes texts and remembers the ids of the pieces seen."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to Spark's tasks
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.places = _Places()
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)
        self.calls = np.zeros(0, np.int64)  # in how many calls each piece occurred

    def _forget(self) -> None:
        """Keep the pieces that came again most often, at most half of what is remembered."""
        half = len(self.calls) // 2
        keep = self.calls > max(1, np.partition(self.calls, half)[half])
        self.places = _Places(compress(self.places, keep))
        sizes = np.diff(self.starts)
        self.ids = self.ids[np.repeat(keep, sizes)]
        self.starts = np.append(0, np.cumsum(sizes[keep]))
        self.calls = np.ones(int(keep.sum()), np.int64)

    def _learn(self) -> None:
        for some in batched(self.places.new, _AT_ONCE):
            found = [x.ids for x in self.tokenizer.encode_batch_fast([p.decode() for p in some], add_special_tokens=False)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))])
        self.calls = np.append(self.calls, np.zeros(len(self.places.new), np.int64))
        self.places.new = []

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, without special tokens."""
        if not texts:
            return []
        if len(self.places) > _REMEMBERED:
            self._forget()
        pieces, upto = pieces_of(texts)
        coded = pieces.dictionary_encode()  # each different piece is looked up once
        places = np.fromiter(map(self.places.__getitem__, coded.dictionary.to_pylist()), np.int64, len(coded.dictionary))
        self._learn()
        self.calls[places] += 1
        at = places[coded.indices.to_numpy()]
        first, size = self.starts[at], self.starts[at + 1] - self.starts[at]
        ends = np.append(0, np.cumsum(size))
        ids = self.ids[np.repeat(first - ends[:-1], size) + np.arange(ends[-1])]
        return np.split(ids, ends[upto[:-1]])


@lru_cache(maxsize=2)
def encoder(definition: str) -> ChunkEncoder:
    """One encoder per worker process."""
    return ChunkEncoder(definition)
