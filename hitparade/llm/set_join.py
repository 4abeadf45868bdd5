"""Find texts whose sets of word shingles are nearly equal, whatever their number.

Sets of similar size (a *band*) that are similar enough differ in at most k
shingles. The shingle domain is dealt over 2k + 2 partitions, so such sets
agree on k + 2 partitions or more. Each set may leave out its k + 1 emptiest
ones, ordered by content, and still shares one of the others for certain:
what both agree on has the same place in both orders. The content of each
partition kept is a signature; candidates are then compared exactly.

Equal sets are one class from the start, and in a bucket of equal signatures
every set is first compared with one pivot. Only sets that this leaves outside
the bucket's main component are compared with all others, so large groups of
near copies never turn into all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.llm.components import components
from hitparade.llm.storage import stored
from hitparade.llm.wordhash import mix, texts_of, word_hashes


# Sketches of sets have a bit per shingle or more, and at least this many; each
# set also has one folded to this length, for quick comparisons.
LEAST_BITS = 512


def shingles(text: bytes, width: int) -> np.ndarray:
    """The distinct ``width``-word shingles, hashed; shorter texts have one, texts without words none."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    joined = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + words[k:len(words) - width + 1 + k])
    return np.unique(joined)


@lru_cache(maxsize=None)
def bands(percent: int, largest: int = 1 << 40) -> tuple[np.ndarray, np.ndarray]:
    """Smallest set size of each band, and the most shingles in which linked sets of a band differ.

    A band spans twice the ratio (on a log scale) of sizes that can still link.
    """
    lows = [1]
    while lows[-1] < largest:
        lows.append(int(lows[-1] * (100 / percent) ** 2) + 1)
    lows = np.array(lows)
    return lows, 2 * (lows[1:] - 1) * (100 - percent) // (100 + percent)


def signatures(found: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set for its own band and, where larger sets can link with it, the next."""
    lows, differ = bands(percent)
    own = int(np.searchsorted(lows, len(found), "right")) - 1
    out = [np.zeros(0, np.uint64)]
    for band in range(own, own + 1 + (len(found) * 100 // percent >= lows[own + 1])):
        k = int(differ[band])
        if not len(found) or not k:  # only equal sets link
            continue
        parts = 2 * (k + 1)
        dealt = mix(found + np.uint64(band))
        part = (dealt % np.uint64(parts)).astype(np.int64)
        counts, sums = np.bincount(part, minlength=parts), np.zeros(parts, np.uint64)
        np.add.at(sums, part, dealt)
        order = np.lexsort((sums, counts))
        kept = order[k + 1:] if counts[order[k + 1]] else order  # empty partitions are equal: all or none of them
        out.append(mix(mix(sums[kept]) + kept.astype(np.uint64) * np.uint64(1 << 20) + np.uint64(band)))
    return np.concatenate(out)


def described(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: set size, a 128-bit key of the set, its signatures, and two parity sketches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, others, marks, sketches, folded = [], [], [], [], [], []
            for text in texts_of(batch):
                found = shingles(text, width)
                sizes.append(len(found))
                keys.append(int(found.sum(dtype=np.uint64).view(np.int64)))
                others.append(int(mix(found).sum(dtype=np.uint64).view(np.int64)))
                marks.append(signatures(found, percent).view(np.int64))
                bits = max(LEAST_BITS, 1 << len(found).bit_length())
                odd = np.bincount((found % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
                sketches.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
                folded.append(np.bitwise_xor.reduce(sketches[-1].reshape(-1, LEAST_BITS // 64), axis=0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(others, pa.int64()), pa.array(marks, pa.list_(pa.int64())),
                 pa.array(sketches, pa.list_(pa.int64())), pa.array(folded, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "key", "key2", "signatures", "sketch", "folded"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, key long, key2 long, signatures array<long>, sketch array<long>, folded array<long>")


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([shingles(t, width).view(np.int64) for t in texts_of(batch)],
                                                  pa.list_(pa.int64()))], ["doc_id", "found"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, found array<long>")


def linked(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` (a written table) whose sets are similar enough."""
    compared = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared")
    sets = shingle_sets(docs.join(compared, "doc_id", "left_semi"), width).dropDuplicates(["doc_id"])
    both = pairs.join(sets.toDF("a", "found_a"), "a").join(sets.toDF("b", "found_b"), "b")
    common = F.size(F.array_intersect("found_a", "found_b"))
    return both.filter(common * 100 >= (F.size("found_a") + F.size("found_b") - common) * percent).select("a", "b")


def close(x: str, y: str, differ: Column, percent: int) -> Column:
    """False where sizes, or ``differ`` bits between sketches, prove that the sets ``x`` and ``y`` are not similar enough.

    A sketch has a bit per residue class that tells whether the set holds an
    odd number of shingles there; sets that differ in n shingles differ in at
    most n of the bits.
    """
    a, b = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    return (F.least(a, b) * 100 >= F.greatest(a, b) * percent) & (differ * (100 + percent) <= (a + b) * (100 - percent))


def plausible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that their sketches do not rule out."""
    x, y = F.col("x.sketch"), F.col("y.sketch")
    length = F.least(F.size(x), F.size(y))

    def fold(sketch: Column) -> Column:  # sets of similar size have sketches of equal or double length
        halves = F.zip_with(F.slice(sketch, 1, length), F.slice(sketch, length + 1, length), lambda a, b: a.bitwiseXOR(b))
        return F.when(F.size(sketch) > length, halves).otherwise(sketch)

    differ = F.aggregate(F.zip_with(fold(x), fold(y), lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, bits: n + F.coalesce(bits, F.lit(0)))
    return (pairs.join(sketches.alias("x"), F.col("a") == F.col("x.doc_id")).join(sketches.alias("y"), F.col("b") == F.col("y.doc_id"))
            .filter(close("x", "y", differ, percent)).select("a", "b"))


def similar_texts(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents link when their sets of ``width``-word shingles overlap by
    ``percent`` of their union or more; ``component_id`` is the smallest
    ``doc_id`` reachable over links, the document's own included. Null texts
    and texts without words have no shingles and link with nothing. Rows that
    repeat a ``doc_id`` are one document: each gets its row.
    """
    sets = stored(described(docs, width, percent), "shingle-sets")
    same = sets.filter("n_shingles > 0").groupBy("key", "key2", "n_shingles").agg(F.min("doc_id").alias("class"))
    # The list of ids is written before it is joined, so that Spark knows its size and
    # shuffles the far larger other side only where it must.
    classes = stored(same.select(F.col("class").alias("doc_id")).distinct(), "classes")
    firsts = sets.join(classes, "doc_id", "left_semi").select("doc_id", F.explode("signatures").alias("signature"))
    bucket = Window.partitionBy("signature")
    members = stored(firsts.select("signature", "doc_id", F.min("doc_id").over(bucket).alias("pivot"), F.max("doc_id").over(bucket).alias("last"))
                     .filter("pivot < last").drop("last").distinct(), "shingle-buckets")
    sketches = stored(sets.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
                      .select("doc_id", "n_shingles", "sketch", "folded").dropDuplicates(["doc_id"]), "sketches")
    pairs = stored(plausible(members.filter("doc_id <> pivot").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b"))
                             .distinct(), sketches, percent), "pairs")
    starred = stored(linked(pairs, docs, width, percent), "links")
    more = stored(plausible(stragglers(members, components(starred), sketches, percent), sketches, percent), "pairs")
    links = starred.union(linked(more, docs, width, percent))
    reached = components(links).toDF("class", "component")
    return (sets.select("doc_id", "n_shingles", "key", "key2")
            .join(same, ["key", "key2", "n_shingles"], "left").join(reached, "class", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "class", "doc_id").alias("component_id")))


def stragglers(members: DataFrame, reached: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` still to compare: sets outside their bucket's main component, with all sets of other components."""
    placed = (members.select("signature", "doc_id").join(reached.toDF("doc_id", "component"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    counts = placed.groupBy("signature", "component").count()
    main = (counts.groupBy("signature").agg(F.max(F.struct("count", "component")).alias("m"), F.count(F.lit(1)).alias("n"))
            .filter("n > 1").select("signature", F.col("m.component").alias("main")))
    rows = stored(placed.join(main, "signature").join(sketches.drop("sketch"), "doc_id"), "stragglers")
    x, y = rows.filter("component <> main").alias("x"), rows.alias("y")
    differ = sum((F.bit_count(F.col("x.folded")[i].bitwiseXOR(F.col("y.folded")[i])) for i in range(LEAST_BITS // 64)), F.lit(0))
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.doc_id") < F.col("y.doc_id"))
    return (x.join(y, (F.col("x.signature") == F.col("y.signature")) & (F.col("x.component") != F.col("y.component")) & once
                   & close("x", "y", differ, percent))
            .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct())


def one_of_each(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """The documents without near copies: the smallest ``doc_id`` of each component stays."""
    copies = similar_texts(docs, percent, width).filter("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
