"""Find training documents that hold passages of a benchmark.

Windows of words are hashed through fixed masks that leave some positions
out, so a replaced word spoils only the windows whose mask reads it. Equal
hashes of a document and a benchmark item are seeds. They are joined without
their texts; only documents with a seed are read again. On each alignment that
the seeds give, the two texts are compared word by word, and the best stretch
(a point for an equal word, two off for a different one) must be long enough.
Of a short item four in five words must be equal instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.llm.columns import let
from hitparade.llm.storage import stored

# Positions read (1) and skipped (0) by each mask.
MASKS = ("1110111", "11010111", "110010111")

# The same for short items: of 4 to 15 words with one in five replaced, wherever
# they stand, at least one of these masks reads only equal ones.
SHORT_MASKS = ("1111", "10111", "11011", "11101")

# Shorter items occur in texts of all kinds: they are found where they are the whole text.
LEAST_PASSAGE = 4

# Points an aligned stretch needs: ten equal words, or more with some replaced.
LEAST_SCORE = 10

# Items this much longer than the least score reach it with two words replaced; shorter ones are short items.
ROOM = 6

# Hashes of documents are first looked up in this many bits (8 MB), one for each
# remainder of a benchmark hash; the few that pass go on to the join.
BITS = 1 << 26


def plain_words(text: Column) -> Column:
    """Lower-case words without punctuation; empty for null text."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+"), lambda w: w != "")


def seeds(texts: DataFrame, tokens: str, masks: tuple[str, ...]) -> DataFrame:
    """One row per word position and mask, and per very short text: ``__at`` (from 0) and ``__hash``, null past the text's end."""
    span = max(map(len, masks))
    kept = [c for c in texts.columns]
    shifted = F.arrays_zip(*(F.slice(tokens, k + 1, F.greatest(F.size(tokens) - k, F.lit(0))).alias(f"w{k}") for k in range(span)))
    rows = texts.select(*kept, F.posexplode(shifted).alias("__at", "__window"))

    def masked(mask: str) -> Column:
        read = [F.col("__window")[f"w{k}"] for k, bit in enumerate(mask) if bit == "1"]
        return F.when(read[-1].isNotNull(), F.xxhash64(F.lit(int(mask, 2)), *read))

    whole = F.when((F.col("__at") == 0) & (F.size(tokens) < LEAST_PASSAGE), F.xxhash64(F.lit(0), tokens))
    hashes = F.array(*map(masked, masks), whole)
    return rows.select(*kept, "__at", F.explode(hashes).alias("__hash"))


def occurring(known: DataFrame) -> Column:
    """Whether a benchmark hash may equal ``__hash``: always true for one that occurs, and for few others."""
    place = F.pmod("__hash", F.lit(BITS))
    word, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    marked = known.groupBy(word.alias("id")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    every = known.sparkSession.range(BITS // 64).join(marked, "id", "left")
    row = F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return F.getbit(every.agg(row["bits"]).scalar()[word.cast("int")], bit) == 1


def stretch(equal: Column) -> Column:
    """Best sum over a contiguous stretch: +1 per true, -2 per false."""
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("best"))

    def step(acc: Column, same: Column) -> Column:
        now = F.greatest(F.lit(0), acc["now"] + F.when(same, 1).otherwise(-2))
        return let(now, lambda n: F.struct(n.alias("now"), F.greatest(acc["best"], n).alias("best")))

    return F.aggregate(equal, start, step, lambda acc: acc["best"])


def contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                 text: str = "text", least_score: int = LEAST_SCORE) -> DataFrame:
    """Pairs of a document and a benchmark item that share a passage.

    Returns ``doc_id``, ``item_id`` and ``overlap`` (the best stretch's score),
    one row per pair. Items too short to reach the score with two words replaced
    count with four in five words equal. Null and empty texts share nothing;
    repeated rows count once.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), plain_words(F.col(text)).alias("__item")).distinct()
    items = items.withColumns({"__size": F.size("__item"), "__short": F.size("__item") < least_score + ROOM})
    known = stored(seeds(items.filter("not __short"), "__item", MASKS).union(seeds(items.filter("__short"), "__item", SHORT_MASKS))
                   .filter("__hash is not null")
                   .select("item_id", "__size", F.col("__at").alias("__item_at"), "__hash").distinct(), "benchmark-windows")
    texts = docs.select(F.col(doc_id).alias("doc_id"), plain_words(F.col(text)).alias("__doc"))
    shift = F.col("__at") - F.col("__item_at")
    hits = stored(seeds(texts, "__doc", MASKS + SHORT_MASKS).select("doc_id", "__at", "__hash").filter(occurring(known))
                  .join(known, "__hash").select(F.col("doc_id").alias("__id"), F.col("item_id").alias("__of"),
                                                F.col("__size").alias("__length"), shift.alias("__shift")).distinct(), "benchmark-hits")
    same_doc = F.col("doc_id").eqNullSafe(F.col("__id"))
    # the document's words beside the item's: the item may begin before the document does
    beside = F.slice("__doc", F.greatest("__shift", F.lit(0)) + 1, F.col("__length") + F.least("__shift", F.lit(0)))
    item = F.slice("__item", F.greatest(-F.col("__shift"), F.lit(0)) + 1, F.size("__item"))
    # how many words of a short item must be equal
    needed = F.when(F.col("__short"), F.ceil(F.size("__item") * 4 / 5))
    hit_docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("__text")).join(hits.select("__id").distinct(), same_doc, "left_semi")
    aligned = (hit_docs.select("doc_id", plain_words(F.col("__text")).alias("__doc")).join(hits, same_doc)
               .select("doc_id", "__of", "__length", "__shift", beside.alias("__beside"))
               .join(items, F.col("__of").eqNullSafe(F.col("item_id")) & (F.col("__length") == F.col("__size")))
               .select("doc_id", "item_id", "__beside", item.alias("__item"), needed.alias("__needed")))
    equal = F.zip_with("__beside", "__item", lambda a, b: F.coalesce(a == b, F.lit(False)))
    return (aligned.select("doc_id", "item_id", "__needed", equal.alias("__equal"))
            .select("doc_id", "item_id", stretch(F.col("__equal")).alias("overlap"),
                    (F.size(F.filter("__equal", lambda same: same)) >= F.col("__needed")).alias("__enough"))
            .filter((F.col("overlap") >= least_score) | F.col("__enough"))
            .groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark."""
    leaks = contaminated(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
