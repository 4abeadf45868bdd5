"""From crawled documents to packed training sequences.

Every stage takes the documents that its predecessor kept and returns those it
keeps itself, with their columns; the last returns token pieces and their place
in the training sequences. Between stages documents lie as Parquet below the
session's shared work folder, so a lost executor never costs earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.llm import decontamination, packing, passages, quality_rules, set_join
from hitparade.llm.storage import stored
from hitparade.llm.tokens import tokenizer_json
from hitparade.sources.tables import read_table


def good_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weighed votes of the quality rules keep."""
    return quality_rules.keep_good(docs)


def good_by_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose passages look like those of documents labelled good.

    The model learns from the whole table: the documents that reach this stage hardly hold any labelled bad.
    """
    labels = passages.both_values(read_table(spark, sf_dir, "labels"), "quality")
    model = passages.fit(*passages.labelled_bags(read_table(spark, sf_dir, "documents"), labels, "quality"))
    whole = docs.select("text", F.struct(*docs.columns).alias("document"))  # a column named score stays the document's
    return passages.scored(whole, model, [F.col("document")]).filter("score >= 0.3").select("document.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return set_join.one_of_each(docs, percent=80, width=5)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents and their place in sequences of 2048 tokens."""
    pieces = packing.token_pieces(docs, tokenizer_json(None, "byte_bpe_50k.json"), end_id=0)
    return packing.placed(stored(pieces, "pieces"))


STAGES = [
    ("quality rules", good_by_rules),
    ("quality classifier", good_by_passages),
    ("near copies", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
