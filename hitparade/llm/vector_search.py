"""Exact search: the best-scoring vectors for each query, by comparing it with every one.

Queries are taken in blocks of bounded size, and each block reads the
candidates once, where they lie. A task turns a batch of candidates into
postings (for each component, the rows that have it and their weights),
scatters each query's weighted postings into an array with one score per row,
and selects the best from it. Only those few rows per task and query are
shuffled, to be merged; no vector is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.llm.storage import stored

FOUND = "query_id long, vec_id long, score long"


def whole_weights(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down to a whole number.

    Null where the vector is null or has a component that is null, NaN or infinite.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def postings(column: pa.ListArray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """For each component, the rows that have it and their weights; zeros are left out where they are the most."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    weights = column.flatten().to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    component = np.arange(len(weights)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = np.argsort(component, kind="stable")
    ends = np.cumsum(np.bincount(component)) if len(component) else []
    lists = []
    for at in np.split(order, ends[:-1]) if len(ends) else []:
        if 2 * np.count_nonzero(weights[at]) < len(sizes):
            at = at[weights[at] != 0]
        lists.append((slice(None) if len(at) == len(sizes) else rows[at], weights[at]))
    return lists


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores and their ids, highest first, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[scores >= least], ids[scores >= least]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _best_of_task(queries: list[tuple[int, np.ndarray]], k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
            lists = postings(batch.column("weights"))
            for n, (query_id, weights) in enumerate(queries):
                scores = np.zeros(len(ids), np.int64)
                for c in np.flatnonzero(weights[:len(lists)]):
                    rows, own = lists[c]
                    scores[rows] += weights[c] * own
                others = ids != query_id
                scores, found = best(scores[others], ids[others], k)
                kept[n] = best(np.concatenate([kept[n][0], scores]), np.concatenate([kept[n][1], found]), k)
        if queries:
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat([q for q, _ in queries], [len(s) for s, _ in kept]), pa.int64()),
                pa.array(np.concatenate([i for _, i in kept])), pa.array(np.concatenate([s for s, _ in kept]))],
                ["query_id", "vec_id", "score"])
    return run


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 10, block: int = 8192) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k best candidates.

    Both inputs have ``vec_id`` and ``weights`` (whole numbers, see
    ``whole_weights``); other columns are ignored. The score is the inner
    product; a component that one of the two lacks counts as zero. Ties go to
    the smaller id. A candidate with the query's own id is left out, and rows
    with null weights or a null id take no part. Repeated candidates are ranked
    one by one; of queries that share an id, the one with the smallest weights
    counts. With fewer than k candidates a query gets all, without any it gets
    no row. Scores are exact while they fit 64 bits. ``block`` queries at a
    time are sent to the tasks (64 components: 4 MB).
    """
    spark = queries.sparkSession
    usable = F.col("weights").isNotNull() & F.col("vec_id").isNotNull()
    queries = queries.filter(usable).groupBy("vec_id").agg(F.min("weights").alias("weights"))
    candidates = candidates.filter(usable).select("vec_id", "weights")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    results = [spark.createDataFrame([], FOUND).withColumn("rank", F.lit(0))]
    rows = queries.repartition(max(1, -(-queries.count() // block))).toLocalIterator()
    for some in batched(rows, block):
        found = candidates.mapInArrow(_best_of_task([(r.vec_id, np.array(r.weights, np.int64)) for r in some], k), FOUND)
        results.append(stored(found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k), "nearest"))
    return reduce(DataFrame.unionByName, results).select("query_id", "rank", "vec_id", "score")
