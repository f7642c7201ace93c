"""Language identification by prediction by partial matching (PPM) over bytes.

One context tree per language holds how often each byte followed each context of up to three bytes.
The statistics are frozen after training, so the code length of a byte under a language is a fixed
number: that of its share in its longest known context, or the price of the escape from that context
plus the byte's code length in the next shorter one. A text's language is the one that codes it in
the fewest bits. Only strings and contexts that occur are stored, in eight bytes each, so every byte
of every script counts however many languages there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailboard.llm.batches import bounded_batches, documents, fold, steps, utf8

ORDER = 3
UNDETERMINED = "und"
#: Documents of each language that the statistics are taken from, at most.
TRAINING_DOCS = 2000
#: The sample is taken in so many equal parts, chosen by a hash, so that no task ranks a whole language.
SLICES = 8
#: One row for each length of context: strings and contexts in order as uint32, bits as float32.
TREE_SCHEMA = "lang string, length int, strings binary, bits binary, contexts binary, escapes binary"


def _folded() -> np.ndarray:
    """Bytes with A-Z in lower case and control characters as spaces."""
    byte = np.arange(256, dtype=np.uint8)
    byte[65:91] += 32
    byte[:32] = 32
    return byte


def _grams(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each byte with the three before it, as one number whose lowest byte is the last; texts follow spaces."""
    byte = _folded()[data].astype(np.uint32)
    gram = byte.copy()
    filled = starts[:-1][np.diff(starts) > 0]
    ends = starts[1:][np.diff(starts) > 0]
    for back in range(1, ORDER + 1):
        before = np.full_like(byte, 32)
        before[back:] = byte[:-back]
        for near in range(back):
            at = filled + near
            before[at[at < ends]] = 32
        gram |= before << np.uint32(8 * back)
    return gram


def _last(gram: np.ndarray, count: int) -> np.ndarray:
    """The last ``count`` bytes of each string."""
    return gram & np.uint32((1 << 8 * count) - 1)


class ContextTree:
    """Code lengths of one language: for each length of context, known strings and the price of an escape."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]):
        self.levels = levels

    def code_lengths(self, gram: np.ndarray) -> np.ndarray:
        """Bits of the last byte of each four-byte string, given the three bytes before it."""
        total = np.full(len(gram), 8.0)  # a byte never seen at all: one of 256
        for length, (strings, bits, contexts, escapes) in enumerate(self.levels):
            at, known = _find(contexts, _last(gram >> np.uint32(8), length))
            total[known] += escapes[at[known]]
            at, known = _find(strings, _last(gram, length + 1))
            total[known] = bits[at[known]]
        return total


def _find(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number lies, and whether it is there at all."""
    at = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return at, ordered[at] == wanted


def train(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", max_docs: int = TRAINING_DOCS) -> dict[str, ContextTree]:
    """The context tree of each language, from at most ``max_docs`` of its documents, chosen by a hash of their key.

    Rows with a null text, language or key are not learned from. All rows of a chosen key are.
    """
    bounded_batches(docs.sparkSession)
    known = docs.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    hashed = known.select("key", "lang", F.xxhash64("key").alias("hash")).withColumn("slice", F.pmod("hash", F.lit(SLICES)))
    order = Window.partitionBy("lang", "slice").orderBy("hash", "key")
    chosen = hashed.withColumn("n", F.row_number().over(order)).where(F.col("n") <= -(-max_docs // SLICES))
    # At most max_docs short rows of each language.
    sample = known.join(F.broadcast(chosen.select("key").distinct()), "key", "left_semi").select("lang", "text")
    counts = sample.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # A group holds the distinct four-byte strings of one language's sample.
    levels = counts.groupBy("lang").applyInArrow(_frozen, TREE_SCHEMA).toArrow().sort_by([("lang", "ascending"), ("length", "ascending")])
    found: dict[str, list] = {}
    for row in levels.to_pylist():
        arrays = [np.frombuffer(row[name], kind) for name, kind in (("strings", np.uint32), ("bits", np.float32), ("contexts", np.uint32), ("escapes", np.float32))]
        found.setdefault(row["lang"], []).append(tuple(arrays))
    return {name: ContextTree(own) for name, own in found.items()}


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each byte with the three bytes before it, per language and step."""
    for batch in batches:
        for name in batch["lang"].unique():
            data, starts = utf8(batch.filter(pa.compute.equal(batch["lang"], name))["text"])
            for row, end in steps(starts):
                grams, n = np.unique(_grams(data[starts[row] : starts[end]], starts[row : end + 1] - starts[row]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n.astype(np.int64))],
                    ["lang", "gram", "n"],
                )


def _frozen(counts: pa.Table) -> pa.Table:
    """The code lengths of one language from its counted four-byte strings."""
    gram, n = counts["gram"].to_numpy().astype(np.uint32), counts["n"].to_numpy()
    rows, shorter_strings, shorter_shares = [], np.zeros(1, np.uint32), None
    for length in range(ORDER + 1):
        strings, own = np.unique(_last(gram, length + 1), return_inverse=True)
        seen = np.bincount(own, n)
        contexts, first = np.unique(strings >> np.uint32(8), return_index=True)
        distinct = np.diff(np.append(first, len(strings)))
        total = np.add.reduceat(seen, first) + distinct
        if shorter_shares is None:
            expected = np.full(len(strings), 1 / 256)
        else:
            expected = shorter_shares[np.searchsorted(shorter_strings, _last(strings, length))]
        # Bytes known in a context can't follow an escape from it, so the others share all of the probability.
        # UTF-8 never holds byte 255: something is always left.
        left = 1 - np.add.reduceat(expected, first)
        shares = seen / np.repeat(total, distinct)
        rows.append({
            "lang": counts["lang"][0].as_py(), "length": length,
            "strings": strings.tobytes(), "bits": (-np.log2(shares)).astype(np.float32).tobytes(),
            "contexts": contexts.tobytes(), "escapes": (-np.log2(distinct / total / left)).astype(np.float32).tobytes(),
        })
        shorter_strings, shorter_shares = strings, shares
    kinds = [pa.string(), pa.int32()] + [pa.binary()] * 4
    return pa.Table.from_pylist(rows, pa.schema(list(zip(rows[0], kinds))))


def text_bits(model: dict[str, ContextTree], data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Code length in bits of each text (rows) under each language (columns)."""
    total = np.zeros((len(starts) - 1, len(model)))
    filled = np.flatnonzero(np.diff(starts))
    if len(filled):
        distinct, which = np.unique(_grams(data, starts), return_inverse=True)
        for k, tree in enumerate(model.values()):
            total[filled, k] = np.add.reduceat(tree.code_lengths(distinct)[which], starts[filled])
    return total


def predicted(model: dict[str, ContextTree], text: Column, spark: SparkSession) -> Column:
    """A struct of ``lang`` and ``score`` (the language's share of the probability of the text, 0 to 1).

    A text that is null or has no letter is ``und`` with score 0; so is every text if nothing was learned.
    Of languages with equal code lengths the first by name counts.
    """
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model:
        return unknown
    bounded_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def best(column: pa.Array) -> pa.Array:
        languages = np.array(list(shared.value), object)
        data, starts = utf8(column)
        names, scores = [], []
        for row, end in steps(starts):
            bits = text_bits(shared.value, data[starts[row] : starts[end]], starts[row : end + 1] - starts[row])
            names.append(languages[bits.argmin(1)])
            scores.append(1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(names or [[]]), pa.string()), pa.array(np.concatenate(scores or [[]]), pa.float64())], ["lang", "score"]
        )

    best = best.asNondeterministic()  # else a filter on the result would predict once more
    return F.when(text.rlike(r"\p{L}"), best(text)).otherwise(unknown)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is held out from training."""
    docs = documents(spark, folder).select("doc_id", "text", "lang").withColumn("held_out", fold("doc_id", 4) == 2)
    model = train(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", predicted(model, F.col("text"), spark).alias("own")).select(
        "doc_id", "held_out", F.col("own.lang").alias("lang_pred"), F.col("own.score").alias("score")
    )
