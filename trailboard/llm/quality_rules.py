"""Rule-based quality filter: one table of thresholds, compiled into built-in Spark expressions.

Each rule bounds one measure of a text: its length, its share of symbols, of stop words or of repeated
words and lines. The measures are array and string functions, so
no Python runs on the rows and a text never leaves its partition.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailboard.llm.batches import documents

#: A word is a run of characters other than the ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Languages whose texts the stop words can judge.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
#: Frequent function words of these languages.
STOP_WORDS = (
    "the be to of and that have with in is it for as on was by "
    "der die das und ein eine ist nicht mit von zu in den für auf "
    "le la les de des et un une est que en du dans pour pas "
    "el los las del y que en una es por con para se no"
).split()


class Rule(NamedTuple):
    """Texts are kept while ``low <= measure <= high``; a missing bound is open."""

    measure: str
    low: float | None = None
    high: float | None = None


#: The default thresholds, over the columns that ``measured`` adds.
RULES = (
    Rule("n_words", low=50),
    Rule("repeat_word_ratio", high=0.5),
    Rule("mean_word_chars", low=2.0, high=16.0),
    Rule("symbol_ratio", high=0.1),
    Rule("stop_word_ratio", low=0.02),
    Rule("dup_line_ratio", high=0.3),
)


def measured(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and the measures of each row's text.

    A null text has no words. Words in three-word windows that occur twice or more count once each,
    the first occurrence included. Repeated lines are lines with a word that equal an earlier line.
    """
    split = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).select(
        "key",
        F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    counted = split.select(
        "key",
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).alias("n_stop_words"),
        F.sort_array(_windows("words")).alias("windows"),
    )
    repeated = counted.withColumn("at", F.sort_array(F.transform(F.filter("windows", _has_equal_neighbour), lambda w: w["at"])))
    return repeated.select(
        F.col("key").alias(key),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        _covered("at").alias("n_repeat_words"),
        *(
            F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0).alias(name)
            for name, part, whole in (
                ("mean_word_chars", "word_chars", "n_words"),
                ("symbol_ratio", "n_symbols", "word_chars"),
                ("stop_word_ratio", "n_stop_words", "n_words"),
                ("dup_line_ratio", "n_dup_lines", "n_lines"),
            )
        ),
    ).withColumn("repeat_word_ratio", F.when(F.col("n_words") > 0, F.col("n_repeat_words") / F.col("n_words")).otherwise(0.0))


def _windows(words: str) -> Column:
    """A hash and the position of every window of three words."""
    first = F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    return F.transform(
        first, lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))
    )


def _has_equal_neighbour(window: Column, i: Column) -> Column:
    before, after = F.get("windows", i - 1)["hash"], F.get("windows", i + 1)["hash"]
    return F.coalesce(window["hash"] == before, F.lit(False)) | F.coalesce(window["hash"] == after, F.lit(False))


def _covered(at: str) -> Column:
    """How many words the three-word windows starting at the sorted positions cover together."""
    own = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
    return F.aggregate(own, F.lit(0).cast("long"), lambda total, n: total + n)


def passes(rules: tuple[Rule, ...] = RULES, lang: Column | None = None) -> Column:
    """One condition over the measures that is true for texts within all thresholds.

    Texts whose language ``lang`` has no stop words here need none; those of unknown language do.
    """
    kept = F.lit(True)
    for rule in rules:
        within = F.lit(True)
        if rule.low is not None:
            within &= F.col(rule.measure) >= rule.low
        if rule.high is not None:
            within &= F.col(rule.measure) <= rule.high
        if rule.measure == "stop_word_ratio" and lang is not None:
            within |= F.coalesce(~lang.isin(*STOP_WORD_LANGUAGES), F.lit(False))
        kept &= within
    return kept


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document.

    ``base_failed`` marks texts under 50 words or with over half their words in repeated windows;
    ``kept`` is the verdict of the whole rule table, and false wherever ``base_failed`` is true.
    """
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    docs = documents(spark, folder).select(F.struct("doc_id", "lang").alias("doc"), "text")
    return measured(docs, key="doc").select(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & passes(lang=F.col("doc.lang"))).alias("kept"),
    )
