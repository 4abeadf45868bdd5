"""How the sources of a language differ in the words they use.

Terms are counted by sorting pointers. Within a task, every word of a shard of
texts is a pointer into the Arrow buffer that holds them; the pointers are
sorted by what they point at, eight characters at a time, and only among those
that were equal so far (multikey quicksort). Equal pointers then stand side by
side, in the order of documents and sources, so one pass over them gives each
term's occurrences per source and the documents that hold it. Spark adds up the
counts of all tasks, and compares sources from them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.llm.storage import stored

SHARD_BYTES = 1 << 23
BUCKETS = 128

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Letters A to Z, a to z and all bytes of characters beyond ASCII.
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
# The first n of eight bytes.
_FIRST = np.array([((1 << 8 * n) - 1) << 8 * (8 - n) for n in range(9)], np.uint64)


def term_pointers(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and document of every term; ``offsets`` is where documents start, and the end of the last."""
    letter = np.concatenate(([False], _LETTER[text], [False]))
    edge = letter[1:] != letter[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(text))]
    cut = np.zeros(len(text) + 1, bool)
    cut[inner] = True
    starts = np.flatnonzero((edge | cut) & letter[1:])
    ends = np.flatnonzero((edge | cut) & letter[:-1])
    return starts, ends - starts, np.searchsorted(offsets, starts, "right") - 1


def sorted_runs(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pointers in the order of their terms, equal ones as given, and where a new term begins."""
    padded = np.append(text, np.zeros(8, np.uint8))
    eight = np.ndarray(len(text) + 1, ">u8", padded, strides=(1,))  # the eight bytes at every place
    order, new = np.arange(len(starts)), np.zeros(len(starts), bool)
    new[:1] = True
    at, depth = np.arange(len(starts)), 0  # the places whose order isn't settled
    while len(at):
        own = order[at]
        run = np.cumsum(new[at])
        left = np.clip(sizes[own] - depth, 0, 8)
        key = eight[np.where(left > 0, starts[own] + depth, 0)].astype(np.uint64) & _FIRST[left]
        by = np.lexsort((key, run)) if depth else np.argsort(key, kind="stable")
        order[at], key = own[by], key[by]
        new[at[1:]] |= key[1:] != key[:-1]
        depth += 8
        firsts = np.flatnonzero(new[at])
        longest = np.maximum.reduceat(sizes[order[at]], firsts)
        at = at[np.repeat(longest > depth, np.diff(np.append(firsts, len(at))))]
    return order, new


def _counted(text: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Group, term, occurrences and documents of each term of a group. Documents come ordered by group."""
    starts, sizes, doc = term_pointers(text, offsets)
    lower = _LOWER[text]
    order, new = sorted_runs(lower, starts, sizes)
    doc = doc[order]
    new_doc = new | np.append([True], doc[1:] != doc[:-1])[:len(new)]
    new_row = np.flatnonzero(new | np.append([True], group[doc[1:]] != group[doc[:-1]])[:len(new)])
    if not len(new_row):
        return group[:0], pa.array([], pa.string()), new_row, new_row
    first = order[new_row]
    ends = np.cumsum(sizes[first])
    letters = np.repeat(starts[first] - (ends - sizes[first]), sizes[first]) + np.arange(ends[-1])
    terms = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(lower[letters]))
    return (group[doc[new_row]], terms.cast(pa.string()), np.diff(np.append(new_row, len(order))),
            np.add.reduceat(new_doc.astype(np.int64), new_row))


def _shards(texts: pa.LargeBinaryArray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of documents with about ``size`` bytes of text; a longer text is alone."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield start, end
        start = end


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``n_docs`` over all documents.

    A term is a run of letters and characters beyond ASCII, with A-Z in lower
    case. Each language and source also has a row with a null term, so that
    those without terms are known. Null text, language and source count as
    empty; repeated rows count as often as they stand there; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, sources = (batch.column(c).cast(pa.string()).dictionary_encode() for c in ("lang", "source"))
            n_sources = max(1, len(sources.dictionary))
            group = langs.indices.to_numpy().astype(np.int64) * n_sources + sources.indices.to_numpy()
            by_group = np.argsort(group, kind="stable")
            texts, group = batch.column("text").cast(pa.large_binary()).take(pa.array(by_group)), group[by_group]
            found = [(np.unique(group), None, 0, 0)]
            for start, end in _shards(texts, SHARD_BYTES):
                offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset + start:texts.offset + end + 1]
                data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
                found.append(_counted(data, offsets - offsets[0], group[start:end]))
            for groups, terms, n, n_docs in found:
                yield pa.RecordBatch.from_arrays([
                    langs.dictionary.take(pa.array(groups // n_sources)), sources.dictionary.take(pa.array(groups % n_sources)),
                    pa.nulls(len(groups), pa.string()) if terms is None else terms,
                    pa.array(np.broadcast_to(n, len(groups)), pa.int64()), pa.array(np.broadcast_to(n_docs, len(groups)), pa.int64())],
                    ["lang", "source", "term", "n", "n_docs"])

    filled = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    rows = filled.mapInArrow(run, "lang string, source string, term string, n long, n_docs long")
    return rows.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term with n of ``total`` occurrences, in billionths, rounded down, plus one."""
    whole = lambda c: c.cast("decimal(20,0)")
    return F.call_function("div", whole(n + 5) * F.lit(1_000_000_000).cast("decimal(10,0)"), whole(total) + 5 * whole(terms)) + 1


def _distances(key: tuple, terms: pa.Table, groups: pa.Table) -> pa.Table:
    """For each two sources of a language, the sum of differences over a bucket of its terms."""
    names = sorted(groups.column("source").to_pylist())
    place = {name: k for k, name in enumerate(names)}
    none = dict(zip(groups.column("source").to_pylist(), groups.column("share_of_none").to_pylist()))
    term = terms.column("term").combine_chunks().dictionary_encode()
    term = term.combine_chunks() if isinstance(term, pa.ChunkedArray) else term
    shares = np.repeat(np.array([[none[name] for name in names]], np.int64), len(term.dictionary), 0)
    shares[term.indices.to_numpy(), [place[s] for s in terms.column("source").to_pylist()]] = terms.column("share").to_numpy()
    value = np.array([np.abs(shares - shares[:, [k]]).sum(0) for k in range(len(names))], np.int64)
    return pa.table({"lang": [key[0].as_py()] * len(names) ** 2, "source": np.repeat(names, len(names)).tolist(), "item": names * len(names),
                     "value": value.ravel()}, pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())]))


def divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: how each source differs from the others of its language.

    Terms in at least ``min_docs`` documents of a language are compared, by
    their smoothed shares (see ``share``). Part ``pair`` has every other source
    of the language, with the sum of differences over all terms. Part ``term``
    has the ``top`` terms that a source uses more than its language does, with
    the difference. Highest values come first, ties in the order of UTF-8
    bytes. See ``term_counts`` for nulls and repeated rows.
    """
    counts = stored(term_counts(docs), "terms")
    common = (counts.filter("term is not null").groupBy("lang", "term")
              .agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("docs")).filter(F.col("docs") >= min_docs).drop("docs"))
    common = stored(common, "common-terms")
    kept = stored(counts.join(common, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"), "kept-terms")
    langs = common.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = (counts.filter("term is null").select("lang", "source")
              .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").na.fill(0))
    groups = stored(groups.withColumn("share_of_none", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms")))
                                      .otherwise(0)), "sources")

    shares = kept.join(groups, ["lang", "source"]).withColumn("share", share(F.col("n"), F.col("total"), F.col("terms")))
    more = (shares.withColumn("value", F.col("share") - share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).filter("value > 0")
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))

    bucket = F.pmod(F.xxhash64("term"), F.lit(BUCKETS)).alias("bucket")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(BUCKETS - 1).cast("long"))).alias("bucket")
    sums = (shares.select("lang", bucket, "source", "term", "share").groupBy("lang", "bucket")
            .cogroup(groups.select("lang", every, "source", "share_of_none").groupBy("lang", "bucket"))
            .applyInArrow(_distances, "lang string, source string, item string, value long"))
    pairs = (sums.filter("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df: df.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionByName(ranked(more).filter(F.col("rank") <= top))
