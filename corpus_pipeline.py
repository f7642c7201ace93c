"""From raw documents to packed training sequences, in stages that are each stored before the next.

Language identification, toxicity and near-duplicate removal decide which documents stay, passages
that repeat across the remaining ones are cut out, and what is left is packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailboard.llm import jaccard_join, language_id, repeated_passages, slack_packing, toxicity
from trailboard.llm.batches import documents, fold
from trailboard.operators.lineage import written


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in some language; ``lang`` becomes the predicted one.

    Null texts and texts without a letter go.
    """
    model = language_id.train(docs.where(fold("doc_id", 4) != 2))
    found = docs.withColumn("_language", language_id.predicted(model, F.col("text"), spark)["lang"])
    return found.where(F.col("_language") != language_id.UNDETERMINED).withColumn("lang", F.col("_language")).select(*docs.columns)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold, by the labelled documents of ``sf_dir``."""
    model = toxicity.train(toxicity.labelled_documents(spark, sf_dir))
    return docs.where(toxicity.toxicity(model, F.col("text"), spark) < toxicity.THRESHOLD)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the least id, of each group of near duplicates; of repeated rows one stays.

    Only texts decide what is a duplicate: different texts stay if they share a ``doc_id`` or have none,
    and so do texts without a word.
    """
    numbered, _ = written(docs.withColumn("_number", F.monotonically_increasing_id()))  # stored, so that the numbers stay
    classes = jaccard_join.similar_rows(numbered, key="_number").join(numbered.select("_number", "doc_id"), "_number")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_number")).alias("least")
    first = classes.groupBy("class_id").agg(least).select("least._number")
    return numbered.join(first, "_number", "left_semi").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once; those with nothing left go.

    Characters cut in half at the edge of a passage go with it. ``n_chars`` counts what is left.
    """
    cut = repeated_passages.without_repeats(docs)
    text = F.when(F.size("removed") > 0, F.regexp_replace(F.try_validate_utf8(F.make_valid_utf8(F.col("kept").cast("string"))), "�", ""))
    left = cut.withColumn("text", F.coalesce(text, F.col("text"))).where(F.col("text") != "")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of the remaining documents in sequences of at most 4096 tokens."""
    return slack_packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``; each stage's result is stored and read back."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs, _ = written(stage(spark, docs, sf_dir))
    return docs
