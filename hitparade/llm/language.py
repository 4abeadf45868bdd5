"""Language of a text from averaged subword embeddings.

Each run of three or four bytes of a lower-cased text is hashed to an embedding; the text
is their average, and a linear softmax over it names the language. Embeddings
and softmax are learned together by stochastic gradient descent. A temperature
and a least score are fitted on snippets kept out of the training, so scores
read as probabilities and doubtful texts can be told apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS, SIZE = 1 << 15, 16
SNIPPET = 240

# Labelled documents per language that the model learns from, at most.
LEARNED_PER_LANGUAGE = 500

_LETTER = re.compile(r"[^\W\d_]")


def subwords(text: bytes) -> np.ndarray:
    """Buckets of all 3- and 4-byte runs."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(b) < 4:
        b = np.pad(b, (0, 4 - len(b)), constant_values=32)
    three = (b[:-2] * np.uint32(0x9E3779B1)) ^ (b[1:-1] * np.uint32(0x85EBCA77)) ^ (b[2:] * np.uint32(0xC2B2AE3D))
    four = three[:-1] * np.uint32(31) ^ (b[3:] * np.uint32(0x27D4EB2F))
    spread = np.concatenate([three, four])
    return ((spread ^ (spread >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(17)).astype(np.int64)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """``table[bucket]`` adds to each language's score; ``accepted_from`` is the least score to rely on."""

    languages: list[str]
    table: np.ndarray
    temperature: float = 1.0
    accepted_from: float = 0.0

    def scores(self, text: bytes) -> np.ndarray:
        at = subwords(text)
        total = sum((self.table[at[i:i + 65536]].sum(0) for i in range(0, len(at), 65536)), np.zeros(self.table.shape[1]))
        return softmax(total / len(at) / self.temperature)


def fit(texts: list[tuple[str, str]], epochs: int = 4, rate: float = 4.0, seed: int = 7) -> LanguageModel:
    """Learn from snippets spread over (language, text) pairs; every fifth text only calibrates."""
    languages = sorted({lang for lang, _ in texts})
    if len(languages) < 2:
        return LanguageModel(languages or [UNDETERMINED], np.zeros((BUCKETS, max(1, len(languages))), np.float32))
    rng = np.random.default_rng(seed)
    learn, check = [], []
    for n, (lang, text) in enumerate(texts):
        raw = text.lower().encode("utf-8", "replace")
        snippets = min(8, max(1, len(raw) // SNIPPET))
        for at in np.linspace(0, max(0, len(raw) - SNIPPET), snippets, dtype=int).tolist():
            (learn if n % 5 else check).append((languages.index(lang), subwords(raw[at:at + SNIPPET])))
    vectors = rng.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32)
    weights = np.zeros((SIZE, len(languages)), np.float32)
    weights[:] = rng.normal(0, 0.1, weights.shape)
    for step, i in enumerate(np.concatenate([rng.permutation(len(learn)) for _ in range(epochs)])):
        lang, at = learn[i]
        mean = vectors[at].mean(0)
        error = softmax(mean @ weights)
        error[lang] -= 1
        pace = rate * (1 - step / (epochs * len(learn)))
        back = weights @ error
        weights -= 0.1 * pace * np.outer(mean, error)
        np.subtract.at(vectors, at, (pace / len(at)) * back)
    table = vectors @ weights
    raw = np.array([table[at].mean(0) for _, at in check or learn])
    true = np.array([lang for lang, _ in check or learn])
    loss = lambda t: -np.log(softmax(raw / t)[np.arange(len(true)), true] + 1e-12).mean()
    temperature = float(min(np.geomspace(0.02, 5, 40), key=loss))
    probability = softmax(raw / temperature)
    best, right = probability.max(1), probability.argmax(1) == true
    order = np.argsort(-best)
    precise = np.cumsum(right[order]) >= 0.99 * np.arange(1, len(order) + 1)
    accepted = float(best[order][np.flatnonzero(precise)[-1]]) if precise.any() else 1.0
    return LanguageModel(languages, table, temperature, accepted)


def labelled_texts(docs: DataFrame, per_language: int = LEARNED_PER_LANGUAGE) -> list[tuple[str, str]]:
    """A fixed sample of labelled documents, up to ``per_language`` of each language."""
    known = docs.filter("lang is not null and text is not null").select("doc_id", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= per_language).select("doc_id")
    rows = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text", "doc_id")
    return [(r[0], r[1]) for r in sorted(rows.collect(), key=lambda r: r[2]) if r[0] is not None and r[1] is not None]


def predicted(docs: DataFrame, model: LanguageModel, keep: list[Column]) -> DataFrame:
    """``keep`` with ``lang_pred``, ``score`` and ``accepted``, from whole texts.

    Texts that are null or have no letter get ``und``, score 0, not accepted.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for value in batch.column("__text"):
                text = value.as_py()
                if text is None or not _LETTER.search(text):
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                found = model.scores(text.lower().encode("utf-8", "replace"))
                names.append(model.languages[int(found.argmax())])
                scores.append(float(found.max()))
            kept = batch.drop_columns(["__text"])
            sure = [s >= model.accepted_from and n != UNDETERMINED for n, s in zip(names, scores)]
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(sure, pa.bool_())], [*kept.schema.names, "lang_pred", "score", "accepted"])

    rows = docs.select(*keep, F.col("text").alias("__text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "__text")
    return rows.mapInArrow(run, f"{fields}, lang_pred string, score double, accepted boolean")
