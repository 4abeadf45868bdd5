"""Probability of texts under context-tree weighting, beside a word-count baseline.

A text is coded byte by byte, each byte as eight binary choices. For every
choice and every context of up to five bytes before it, the tree holds how
often it went either way in the training texts (a Krichevsky-Trofimov
estimate), and the weight of stopping at that context against looking further
back. The prediction mixes all depths by these weights.

Documents are dealt into blocks of similar size. A block sends the byte runs
and words that it needs, each once, to the task that owns them; that task adds
up the training counts of all blocks and answers. No task or driver ever holds
the whole vocabulary. Only the nodes of contexts of up to two bytes, whose
number has a fixed bound, pass through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.llm.storage import stored
from hitparade.llm.wordhash import word_hashes

DEPTH = 5
BLOCK_BYTES = 8 << 20
_CHUNK_BYTES = 1 << 20
_END = np.uint64(1)  # the word that ends every text
_HALF = math.log(0.5)


def coded(text: str | None) -> bytes:
    """Lower-case words, a space after each, and a line end."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    return b" ".join([*words, b"\n"])


def runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte: itself below those before it, the latest on top; and where each text starts."""
    data = np.frombuffer(b"".join(b"\n" * DEPTH + t for t in texts), np.uint8).astype(np.int64)
    keys = data[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        keys |= data[DEPTH - back:len(data) - back] << (8 * (DEPTH + 1 - back))
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes + DEPTH) - sizes - DEPTH
    own = np.ones(len(keys), bool)
    for k in range(DEPTH):  # what stands before the next text is no part of this one
        own[starts[1:] - 1 - k] = False
    return keys[own], np.cumsum(sizes) - sizes


def chunks(table: pa.Table) -> Iterator[tuple[list, list[bool], list[bytes]]]:
    """Ids, training flags and coded texts, about a megabyte at a time."""
    names, flags, texts, held = [], [], [], 0
    for batch in table.to_batches(max_chunksize=500):
        for name, flag, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "learn", "text"))):
            names.append(name)
            flags.append(bool(flag))
            texts.append(coded(text))
            held += len(texts[-1])
            if held >= _CHUNK_BYTES:
                yield names, flags, texts
                names, flags, texts, held = [], [], [], 0
    if names:
        yield names, flags, texts


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order of appearance, and the place of each key among them."""
    at, found = pd.factorize(keys)
    return found, at


def tally(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of their counts."""
    found, at = distinct(np.concatenate(keys))
    order = np.argsort(found)
    return found[order], np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)[order]


def steps(keys: np.ndarray) -> bytes:
    """Keys in order as differences, which compress well."""
    return np.diff(keys, prepend=keys.dtype.type(0)).tobytes()


def owner(keys: np.ndarray, words: bool, owners: int) -> np.ndarray:
    """The task that owns a word, or a byte run by its three latest bytes of context."""
    if words:
        return (keys % np.uint64(owners)).astype(np.int64)
    return (keys >> (8 * (DEPTH - 2))) * 2654435761 % 4294967291 % owners


def needs(table: pa.Table) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """All distinct byte runs and words of a block, with their counts in training texts."""
    found = {"runs": ([], []), "words": ([], [])}
    for _, flags, texts in chunks(table):
        keys, starts = runs(texts)
        learn = np.repeat(flags, np.diff(np.append(starts, len(keys)))).astype(np.int64)
        per_text = [np.append(word_hashes(t), _END) for t in texts]
        for kind, k, n in (("runs", keys, learn), ("words", np.concatenate(per_text), np.repeat(flags, list(map(len, per_text))))):
            k, n = tally([k], [n])
            found[kind][0].append(k)
            found[kind][1].append(n)
            if len(found[kind][0]) == 6:  # merge early: most keys repeat
                k, n = tally(*found[kind])
                found[kind] = ([k], [n])
    return {kind: tally(*v) for kind, v in found.items()}


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving the argument above 8."""
    shift = np.log(x) + sum(np.log(x + k) for k in range(1, 8))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - shift


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives the seen choices."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - math.log(math.pi) - log_gamma(zeros + ones + 1.0)


def weighed(zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of a node, and the weight of stopping there."""
    own = _HALF + estimate(zeros, ones)
    total = np.logaddexp(own, _HALF + deeper)
    return total, np.exp(own - total)


def tree(keys: np.ndarray, counts: np.ndarray) -> list[dict[str, np.ndarray]]:
    """Nodes from the deepest contexts up to those of three bytes; ``up`` leads from the level below (first: from keys x 8 choices)."""
    symbol, context = keys & 255, keys >> 8
    ids = np.concatenate([context << 8 | 1 << i | symbol >> (8 - i) for i in range(8)])
    bits = np.concatenate([symbol >> (7 - i) & 1 for i in range(8)])
    zeros, ones, deeper = np.tile(counts, 8) * (1 - bits), np.tile(counts, 8) * bits, None
    levels = []
    for _ in range(DEPTH, 2, -1):
        found, up = distinct(ids)
        add = lambda x: np.bincount(up, x, len(found))
        zeros, ones = add(zeros), add(ones)
        if deeper is None:
            deeper, stop = estimate(zeros, ones), np.ones(len(found))
        else:
            deeper, stop = weighed(zeros, ones, add(deeper))
        levels.append({"ids": found, "up": up, "zeros": zeros, "ones": ones, "log": deeper, "stop": stop})
        ids = found >> 16 << 8 | found & 255
    return levels


def roots(at: np.ndarray, zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of two-byte contexts in order, each with what to add to and multiply with the deeper prediction, and what stands without one."""
    order = np.argsort(at)
    at, zeros, ones, deeper = at[order], zeros[order], ones[order], deeper[order]
    log, stop = weighed(zeros, ones, deeper)
    latest = at >> 16 << 8 | at & 255
    zeros1, ones1, deeper1 = (np.bincount(latest, x, 1 << 16).reshape(256, 256) for x in (zeros, ones, log))
    log1, stop1 = weighed(zeros1, ones1, deeper1)
    _, first = weighed(zeros1.sum(0), ones1.sum(0), log1.sum(0))
    here, none = (ones1 + 0.5) / (zeros1 + ones1 + 1), (ones1.sum(0) + 0.5) / (zeros1.sum(0) + ones1.sum(0) + 1)
    add, times = (first * none + (1 - first) * stop1 * here).ravel()[latest], ((1 - first) * (1 - stop1)).ravel()[latest]
    alone = np.where(zeros1 + ones1 > 0, first * none + (1 - first) * here, none).ravel()[latest]
    here = (ones + 0.5) / (zeros + ones + 1)
    return at, np.stack([add + times * stop * here, times * (1 - stop), np.where(zeros + ones > 0, add + times * here, alone)])


def predictions(keys: np.ndarray, counts: np.ndarray, top: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Log10 probability of each run's last byte after the others; contexts never seen leave it to the next shorter one."""
    levels = tree(keys, counts)
    at, path = np.arange(8 * len(keys)), []
    for level in levels:
        at = level["up"][at]
        path.append((level, at))
    value, known = np.full(len(at), 0.5), np.zeros(len(at), bool)
    for level, at in path:
        zeros, ones, stop = level["zeros"][at], level["ones"][at], level["stop"][at]
        here = (ones + 0.5) / (zeros + ones + 1)
        value = np.where(known, stop * here + (1 - stop) * value, here)
        known = zeros + ones > 0
    last = path[-1][0]["ids"]
    add, times, alone = top[1][:, np.searchsorted(top[0], last >> 16 << 8 | last & 255)[path[-1][1]]]
    one = np.where(known, add + times * value, alone)
    bits = np.concatenate([(keys & 255) >> (7 - i) & 1 for i in range(8)])
    return np.log10(np.where(bits == 1, one, 1 - one)).reshape(8, -1).sum(0)


def text_scores(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every whole text with what the texts marked ``learn`` teach.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those in
    the training texts), ``train_tokens``, ``base_score`` (log10 probability by
    word counts) and ``score`` (log10 probability by the tree). Null texts count
    as empty: only their end is scored. Without training texts every choice is
    even.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    dealt = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"),
                        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"))

    def ask(table: pa.Table) -> pa.Table:
        found, block = needs(table), table.column("block")[0].as_py()
        rows: dict[int, dict] = {}
        for kind, (keys, counts) in found.items():
            to = owner(keys, kind == "words", blocks)
            order = np.argsort(to, kind="stable")
            owners, starts = np.unique(to[order], return_index=True)
            for one, k, n in zip(owners.tolist(), np.split(keys[order], starts[1:]), np.split(counts[order].astype("<u4"), starts[1:])):
                row = rows.setdefault(one, {"block": block, "owner": one, "runs": b"", "runs_n": b"", "words": b"", "words_n": b""})
                row |= {kind: steps(k), f"{kind}_n": n.tobytes()}
        return pa.Table.from_pylist(list(rows.values()), pa.schema([("block", pa.int32()), ("owner", pa.int32()), *(
            (c, pa.binary()) for c in ("runs", "runs_n", "words", "words_n"))]))

    asked = stored(dealt.groupBy("block").applyInArrow(
        ask, "block int, owner int, runs binary, runs_n binary, words binary, words_n binary"), "text-runs")

    def arrays(table: pa.Table, name: str, kind: str) -> list[np.ndarray]:
        return [np.frombuffer(v, kind) for v in table.column(name).to_pylist()]

    def keys_of(table: pa.Table, name: str, kind: str) -> list[np.ndarray]:
        return [np.cumsum(x, dtype=x.dtype) for x in arrays(table, name, kind)]

    def latest(table: pa.Table) -> pa.Table:
        keys, counts = tally(keys_of(table, "runs", "<i8"), arrays(table, "runs_n", "<u4"))
        level = tree(keys, counts)[-1]
        at, up = distinct(level["ids"] >> 16 << 8 | level["ids"] & 255)
        return pa.table({"at": at, **{c: np.bincount(up, level[c], len(at)) for c in ("zeros", "ones", "log")}})

    sums = (asked.select("owner", "runs", "runs_n").groupBy("owner").applyInArrow(latest, "at long, zeros double, ones double, log double")
            .groupBy("at").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "log"))).toArrow())
    top = roots(*(sums.column(c).to_numpy() for c in ("at", "zeros", "ones", "log")))

    def answer(table: pa.Table) -> pa.Table:
        out, known = {"block": table.column("block"), "owner": table.column("owner")}, {}
        for kind, form in (("runs", "<i8"), ("words", "<u8")):
            asked_for = keys_of(table, kind, form)
            keys, counts = tally(asked_for, arrays(table, f"{kind}_n", "<u4"))
            values = predictions(keys, counts, top) if kind == "runs" else counts
            known[kind] = counts
            out[kind] = pa.array([values[np.searchsorted(keys, k)].astype("<f4" if kind == "runs" else "<i8").tobytes()
                                  for k in asked_for], pa.binary())
        n = table.num_rows
        out |= {"total": pa.array([int(known["words"].sum())] * n), "distinct": pa.array([int((known["words"] > 0).sum())] * n)}
        return pa.table(out)

    answers = stored(asked.groupBy("owner").applyInArrow(
        answer, "block int, owner int, runs binary, words binary, total long, distinct long"), "text-runs")
    per_owner = answers.groupBy("owner").agg(F.first("total").alias("total"), F.first("distinct").alias("distinct"))
    total, distinct_words = (int(x or 0) for x in per_owner.agg(F.sum("total"), F.sum("distinct")).first())

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        replies = replies.sort_by("owner")

        def looked_up(keys: np.ndarray, kind: str, form: str) -> np.ndarray:
            """What the owners answered for each key."""
            found, at = distinct(keys)
            values = np.empty(len(found), form)
            values[np.lexsort((found, owner(found, kind == "words", blocks)))] = np.concatenate(arrays(replies, kind, form))
            return values[at]

        names, byte_runs, sizes, hashes = [], [], [], []
        for some, _, texts in chunks(table):
            names += some
            byte_runs.append(runs(texts)[0])
            sizes += map(len, texts)
            hashes += [np.append(word_hashes(t), _END) for t in texts]
        n_tokens = np.array(list(map(len, hashes)))
        first, first_word = np.cumsum(sizes) - sizes, np.cumsum(n_tokens) - n_tokens
        seen = looked_up(np.concatenate(hashes), "words", "<i8")
        columns = {"doc_id": names, "n_tokens": n_tokens, "n_known": np.add.reduceat((seen > 0).astype(np.int64), first_word),
                   "base_score": np.add.reduceat(np.log10((seen + 1) / (total + distinct_words + 1)), first_word),
                   "score": np.add.reduceat(looked_up(np.concatenate(byte_runs), "runs", "<f4").astype(np.float64), first)}
        return pa.table({**{k: pa.array(v, pa.float64() if "score" in k else pa.int64()) for k, v in columns.items()},
                         "train_tokens": pa.array([total] * len(names), pa.int64())})

    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double, train_tokens long")
