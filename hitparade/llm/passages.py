"""Document quality from passages, weighed by learned attention.

A text is cut into passages; each is described by how its kinds of characters
follow each other and how its words repeat, and encoded by a small layer. Gated
attention decides how much each passage counts, and the weighed sum gives the
document's score. Only documents carry labels: which passages matter is learned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hitparade.llm.wordhash import texts_of, word_hashes

PASSAGE_BYTES = 600
HIDDEN = 24

# Labelled documents that the model learns from, at most.
LEARNED_DOCUMENTS = 3000

# Kinds of bytes: white space, a-z in five groups, A-Z, digits, non-ASCII, and
# the marks that prose, shouting, tables and noise use.
_KINDS = np.zeros(256, np.int64)
for _kind, _bytes in enumerate((b" \t\r\x0b\x0c", b"\n", b"aeiou", b"bcdfghj", b"klmnpq", b"rstvwxyz", bytes(range(65, 91)),
                                b"0123456789", bytes(range(128, 256)), b".,;:", b"!?", b"|<>", b"#*$%&", b"'\"()-")):
    _KINDS[list(_bytes)] = _kind + 1
KINDS = 15
FEATURES = KINDS * KINDS + 3


def described(text: bytes) -> np.ndarray:
    """One row of features per passage; an empty text is one passage without characters."""
    parts = max(1, -(-len(text) // PASSAGE_BYTES))
    out = np.zeros((parts, FEATURES), np.float32)
    kinds = _KINDS[np.frombuffer(text, np.uint8)]
    if len(kinds) > 1:
        part = np.arange(len(kinds) - 1) // PASSAGE_BYTES
        follow = np.bincount(part * KINDS * KINDS + kinds[:-1] * KINDS + kinds[1:], minlength=parts * KINDS * KINDS)
        out[:, :-3] = follow.reshape(parts, -1) / np.maximum(1, np.bincount(part, minlength=parts))[:, None] * 10
    words = word_hashes(text)
    if len(words) > 1:
        part = np.arange(len(words) - 1) * parts // (len(words) - 1)
        same = np.bincount(part, words[1:] == words[:-1], minlength=parts) / np.maximum(1, np.bincount(part, minlength=parts))
        out[:, -3] = same * 3
        out[:, -2] = len(np.unique(words)) / len(words)
    out[:, -1] = np.log1p(len(words)) / 5
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class PassageModel:
    """Encoder, gated attention and classifier; ``weights`` are plain arrays."""

    def __init__(self, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        shape = {"W": (FEATURES, HIDDEN), "b": (HIDDEN,), "V": (HIDDEN, HIDDEN), "U": (HIDDEN, HIDDEN), "a": (HIDDEN,),
                 "c": (HIDDEN,), "d": (1,)}
        self.weights = {k: rng.normal(0, 0.15, s) if k not in "bd" else np.zeros(s) for k, s in shape.items()}

    def forward(self, x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Scores of documents whose passages begin at ``starts`` in ``x``."""
        w = self.weights
        bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        h = np.tanh(x @ w["W"] + w["b"])
        t, g = np.tanh(h @ w["V"]), _sigmoid(h @ w["U"])
        e = (t * g) @ w["a"]
        e = np.exp(e - np.maximum.reduceat(e, starts)[bag])
        share = e / np.add.reduceat(e, starts)[bag]
        z = np.add.reduceat(share[:, None] * h, starts)
        return _sigmoid(z @ w["c"] + w["d"]), (bag, h, t, g, share, z)

    def gradient(self, x: np.ndarray, starts: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        p, (bag, h, t, g, share, z) = self.forward(x, starts)
        error = (p - label) / len(label)
        dz = (error[:, None] * w["c"])[bag]
        from_share = (dz * h).sum(1)
        de = share * (from_share - np.add.reduceat(share * from_share, starts)[bag])
        dt, dg = de[:, None] * w["a"] * g * (1 - t * t), de[:, None] * w["a"] * t * g * (1 - g)
        dh = (share[:, None] * dz + dt @ w["V"].T + dg @ w["U"].T) * (1 - h * h)
        return {"W": x.T @ dh, "b": dh.sum(0), "V": h.T @ dt, "U": h.T @ dg, "a": (t * g).T @ de,
                "c": z.T @ error, "d": error.sum(keepdims=True)}


def fit(bags: list[np.ndarray], labels: list[int], epochs: int = 30, rate: float = 0.01, seed: int = 5) -> PassageModel:
    """Learn from each document's passage features and its 0 or 1.

    Where all labels are equal every document scores as they say, without any 0.5.
    """
    model, rng = PassageModel(seed), np.random.default_rng(seed)
    if len(set(labels)) < 2:
        model.weights |= {"c": np.zeros(HIDDEN), "d": np.array([{0: -30.0, 1: 30.0}[labels[0]] if labels else 0.0])}
        return model
    y, step = np.array(labels, np.float64), 0
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second = {k: np.zeros_like(v) for k, v in model.weights.items()}
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), 64):
            part, step = order[at:at + 64], step + 1
            sizes = [len(bags[i]) for i in part]
            slopes = model.gradient(np.concatenate([bags[i] for i in part]), np.cumsum([0, *sizes[:-1]]), y[part])
            for k, slope in slopes.items():
                slope = slope + 1e-4 * model.weights[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope * slope
                model.weights[k] = model.weights[k] - rate * (first[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return model


def both_values(labels: DataFrame, label: str, most: int = LEARNED_DOCUMENTS) -> DataFrame:
    """A fixed sample of ``labels`` with up to half of ``most`` rows of each value, so that a rare value is learned too."""
    known = labels.select("doc_id", F.col(label).cast("int").alias(label)).dropDuplicates(["doc_id"])
    some = lambda value: known.filter(F.col(label) == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2)
    return some(0).union(some(1))


def labelled_bags(docs: DataFrame, labels: DataFrame, label: str, most: int = LEARNED_DOCUMENTS) -> tuple[list, list]:
    """Passage features and labels of a fixed sample of up to ``most`` labelled documents."""
    chosen = (labels.filter(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("__label"))
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("__label"),
                 pa.array([described(t).astype("<f4").tobytes() for t in texts_of(batch)], pa.binary())],
                ["doc_id", "label", "bag"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(run, "doc_id long, label int, bag binary").collect())
    rows.sort(key=lambda r: r[0])
    return [np.frombuffer(r[2], "<f4").reshape(-1, FEATURES) for r in rows], [r[1] for r in rows]


def scored(docs: DataFrame, model: PassageModel, keep: list[Column]) -> DataFrame:
    """``keep`` with ``score``, the probability of label 1, from every passage. Null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [float(model.forward(described(t), np.zeros(1, np.int64))[0][0]) for t in texts_of(batch, "__text")]
            kept = batch.drop_columns(["__text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(scores, pa.float64())], [*kept.schema.names, "score"])

    rows = docs.select(*keep, F.col("text").alias("__text"))
    return rows.mapInArrow(run, StructType([f for f in rows.schema if f.name != "__text"]).add("score", "double"))
