"""Frequent phrases and collocations, mined with Toivonen's algorithm.

A sample proposes phrases that may be frequent. One pass over all texts then counts exactly every phrase
whose shorter parts were all proposed: the proposals and their negative border, the phrases just beyond
them. Where the border turns out to hold frequent phrases, longer ones may have been missed, so further
passes count those, until no pass finds a frequent phrase outside the known ones.

Known phrases are kept as a bit table of fixed size. Two phrases that share a bit only cause a few more
phrases to be counted, so results don't depend on the sample or the table, only the work does.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailboard.llm import rolling
from trailboard.llm.batches import bounded_batches, documents, runs, steps, utf8
from trailboard.llm.bits import bit_table, holds
from trailboard.operators.lineage import written

#: One text in so many is in the sample, where a phrase found this often is proposed.
SAMPLE, PROPOSED = 8, 2
#: Bits of the table of known phrases (8 MB).
KNOWN_BITS = 1 << 26
#: Texts without a language count as this one.
NO_LANGUAGE = "und"
#: Groups in which the best phrases of a language are found side by side.
GROUPS = 256

# What a byte is: part of a word, a blank between words, or the end of a piece.
_WORD, _BLANK, _END = range(3)
_KINDS = np.zeros(256, np.uint8)
_KINDS[[9, 32]] = _BLANK
_KINDS[[*b".,;:!?", *range(10, 14)]] = _END
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class _Words:
    """The words of some texts in order.

    ``code`` has one number for each distinct pair of language and word, ``hash`` depends on the same
    two, and ``linked`` tells whether a word and the next one stand in the same piece.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, languages: list[str]):
        kind = _KINDS[data]
        at, words = runs(_LOWER[data], starts, kind == _WORD)
        words = words.dictionary_encode()
        self.distinct, word = words.dictionary, words.indices.to_numpy().astype(np.int64)
        text = np.searchsorted(starts, at, "right") - 1
        names, own = np.unique(np.array(languages, object), return_inverse=True)
        language = own[text]
        ends = np.searchsorted(np.flatnonzero(kind == _END), at)
        self.linked = (ends[1:] == ends[:-1]) & (text[1:] == text[:-1])
        self.code, self.word, self.text = language * max(1, len(self.distinct)) + word, word, text
        values, bounds = utf8(self.distinct)
        salt = rolling.mixed(np.array([crc32(name.encode()) + 1 for name in names], np.uint64))
        self.hash = rolling.mixed(rolling.between(rolling.prefixes(values), bounds[:-1], bounds[1:])[word] + salt[language])

    def phrases(self, at: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words from the given positions on, joined by spaces."""
        parts = [self.distinct.take(pa.array(self.word[at + k])) for k in range(size)]
        return pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())).cast(pa.large_string()).cast(pa.string())


def _longer(value: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of phrases that go on by one word each."""
    return rolling.mixed(value * np.uint64(0x9E3779B97F4A7C15) + last)


def _counted(texts: DataFrame, longest: int, known: np.ndarray | None = None, before: np.ndarray | None = None) -> DataFrame:
    """Exact counts ``lang, size, phrase, n`` of phrases of up to ``longest`` words.

    A phrase is counted if its parts that are one word shorter are ``known`` (None: all are), unless an
    earlier pass counted it because they were known ``before``. A pass that has no earlier one also counts
    all single words, and all words of each language together as size 0.
    """
    tables = texts.sparkSession.sparkContext.broadcast((known, before))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, before = tables.value
        for batch in batches:
            data, starts = utf8(batch["text"])
            languages = batch["lang"].to_pylist()
            for row, end in steps(starts):
                if starts[row] == starts[end]:
                    continue
                own = languages[row:end]
                words = _Words(data[starts[row] : starts[end]], starts[row : end + 1] - starts[row], own)
                code, value = words.code, words.hash
                wanted = np.full(len(code), before is None)
                # Which phrases of the current size, by their first word, are known with all their parts: now, and before.
                now, then = np.ones(len(code), bool), np.full(len(code), before is not None)
                if before is None and len(code):
                    first = np.unique(words.text, return_index=True, return_counts=True)
                    yield _rows(own, first[0], 0, pa.array([""] * len(first[0])), first[2])
                for size in range(1, longest + 1):
                    at = np.flatnonzero(wanted)
                    if len(at):
                        _, first, n = np.unique(code[at], return_index=True, return_counts=True)
                        yield _rows(own, words.text[at[first]], size, words.phrases(at[first], size), n)
                    if size == longest or len(code) < 2:
                        break
                    if known is not None:
                        now &= holds(known, value)
                    if before is not None:
                        then &= holds(before, value)
                    linked = words.linked[: len(code) - 1] if size == 1 else linked[:-1] & words.linked[size - 1 :]
                    now, then = now[:-1] & now[1:] & linked, then[:-1] & then[1:] & linked
                    wanted = now & ~then
                    value = _longer(value[:-1], words.hash[size:])
                    # Only phrases in question need a number of their own.
                    longer = np.full(len(now), -1)
                    at = np.flatnonzero(now)
                    longer[at] = np.unique(code[at] * (words.code.max() + 1) + words.code[size:][at], return_inverse=True)[1]
                    code = longer

    counts = texts.mapInArrow(count, "lang string, size int, phrase string, n long")
    return counts.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def _rows(languages: list[str], text: np.ndarray, size: int, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    lang = pa.array(languages, pa.string()).take(pa.array(text))
    return pa.RecordBatch.from_arrays([lang, pa.array(np.full(len(n), size, np.int32)), phrases, pa.array(n.astype(np.int64))], ["lang", "size", "phrase", "n"])


def _known_bits(phrases: DataFrame, bits: int) -> np.ndarray:
    """The bit table of known phrases, given as rows ``lang, phrase``."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = utf8(batch["phrase"])
            if not len(data):
                continue
            words = _Words(data, starts, batch["lang"].to_pylist())
            sizes = np.bincount(words.text, minlength=len(batch))
            first = np.cumsum(sizes) - sizes
            value = words.hash[first]
            for size in range(1, sizes.max()):
                longer = sizes > size
                value[longer] = _longer(value[longer], words.hash[first[longer] + size])
            yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64))], ["hash"])

    return bit_table(phrases.select("lang", "phrase").mapInArrow(hashes, "hash long"), bits)


def frequent_phrases(docs: DataFrame, least: int = 10, longest: int = 3, text: str = "text", lang: str = "lang", known_bits: int = KNOWN_BITS) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``least`` times or more in a language.

    Returns ``lang, size, phrase, n`` with exact counts; size 0 stands for all words of the language.
    A-Z count as a-z. Phrases don't cross ``.,;:!?`` or line breaks; words are parted by spaces and tabs.
    A null text has no words, a null language is ``und``, and repeated rows count each time.
    """
    bounded_batches(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLE)) == 0)
    known = _known_bits(_counted(sample, longest - 1).where((F.col("size") > 0) & (F.col("n") >= PROPOSED)), known_bits)
    before, found = None, []
    while True:
        counts = _counted(texts, longest, known, before)
        passed, _ = written(counts.where((F.col("n") >= least) | (F.col("size") == 0)))
        found.append(passed)
        wider = known | _known_bits(passed.where(F.col("size").between(1, longest - 1)), known_bits)
        if np.array_equal(wider, known):
            return reduce(DataFrame.union, found)
        before, known = known, wider


def collocations(frequent: DataFrame, top: int, share: int = 50) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most, from ``frequent_phrases``.

    A phrase that occurs ``a`` times is cut in two at the place where its parts, with ``l`` and ``r``
    occurrences, explain it best; its score is a*a / (l*r) in millionths, rounded down (ties: the first
    cut). Phrases that are found in a longer one at least ``share`` percent of the time are left out.
    """
    phrases = frequent.where("size > 1").withColumn("word", F.split("phrase", " "))
    part = frequent.where("size > 0").select("lang", "phrase", "n")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "word", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.expr("slice(word, 1, k)"), " ").alias("first"),
        F.array_join(F.expr("slice(word, k + 1, size(word) - k)"), " ").alias("rest"),
    )
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    exact = {x: F.col(x).cast("decimal(19,0)") for x in "alr"}
    score = (F.lit(1_000_000).cast("decimal(7,0)") * (exact["a"] * exact["a"])).alias("above"), (exact["l"] * exact["r"]).alias("below")
    cuts = cuts.select("*", *score).withColumn("score", F.expr("above div below"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where("size > 2").select("lang", "n", F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), i -> array_join(slice(word, i, s), ' '))))"
    )).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * longer < {share} * a"))

    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(GROUPS)).alias("group"))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "group").orderBy(*best))).where(F.col("rank") <= top)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    total = frequent.where("size = 0").select("lang", "n")
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2000 collocations of two or three words in each language of the documents."""
    return collocations(frequent_phrases(documents(spark, folder)), 2000)
