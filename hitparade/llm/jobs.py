"""Complete jobs over a folder of tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.llm import (context_tree, decontamination, divergence, fill_middle, language, main_text, packing, passages, quality_rules,
                           set_join, token_blocks, vector_search)
from hitparade.llm.storage import stored
from hitparade.llm.tokens import tokenizer_json
from hitparade.session import new_folder
from hitparade.sources.tables import read_table


def fold(parts: int) -> Column:
    """A document's fold from 0 to ``parts - 1``, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and the length of the overlap."""
    return decontamination.contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies: 3-word shingle sets that overlap by 90 % or more, over any chain."""
    return set_join.similar_texts(read_table(spark, data_dir, "documents"), percent=90, width=3)


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules measure in each document, and whether their weighed votes keep it."""
    docs = read_table(spark, data_dir, "documents")
    measured = stored(quality_rules.measures(docs).select("doc_id", "measures"), "measures")
    judged = quality_rules.judged(measured, quality_rules.fit_measured(measured))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *(F.col("measures")[n].alias(n) for n in names), "base_failed", "kept", "posterior")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as compressed blocks, and read back where each document lies and its checksum."""
    path = new_folder(spark, "tokens")
    token_blocks.write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_json(None, "word_bpe_49k.json"), end_id=2)
    return token_blocks.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, and its checksum."""
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), tokenizer_json(None, "byte_bpe_50k.json"), end_id=0)
    digests = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.placed(digests).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from three of four folds of the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit(language.labelled_texts(docs.filter(fold(4) != 2)))
    return language.predicted(docs, model, [F.col("doc_id"), (fold(4) == 2).alias("held_out")])


def passage_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being good, learned from four of five folds of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = passages.fit(*passages.labelled_bags(docs, labels.filter(fold(5) != 0), "quality"))
    scores = passages.scored(docs, model, [F.col("doc_id"), (fold(5) == 0).alias("held_out")])
    return scores.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def text_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text's probability under a model of six of seven folds of the documents, beside a word-count baseline."""
    scores = context_tree.text_scores(read_table(spark, data_dir, "documents"), fold(7) != 2)
    return scores.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    costs = main_text.tag_costs(main_text.labelled_pages(pages))
    return main_text.main_texts(pages, costs, [F.col("page_id"), F.col("url")])


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors most like each hundredth one, by inner product of components in 1024ths."""
    vectors = (read_table(spark, data_dir, "embeddings")
               .select("vec_id", vector_search.whole_weights(F.col("embedding"), 1024).alias("weights")))
    return vector_search.nearest(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of the documents with their middle moved to the end, as digests of the new and the restored text."""
    texts = stored(fill_middle.framed(read_table(spark, data_dir, "documents")), "frames")
    return fill_middle.digests(fill_middle.rearranged(texts, seed=42, percent=50, suffix_first=80))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each one apart."""
    return divergence.divergence(read_table(spark, data_dir, "documents"), min_docs=30, top=50)
