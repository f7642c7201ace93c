"""Language-model scoring by context-tree weighting over bytes.

Every byte is eight binary decisions. For each decision and each context of zero to five preceding
bytes, a Krichevsky-Trofimov estimator holds the odds seen in training, and every context weighs its
own estimate against those of the contexts that extend it by how well either would have coded the
training text. A byte's code length mixes all depths with these weights.

Counting, weighing and scoring are separate passes. Tasks count distinct six-byte strings and Spark adds
them up over all texts. Contexts with the same three nearest bytes are weighed together, which also
gives what they say of each string; their sums give the decisions of shorter contexts, which are few.
No decision is left out, so what the tree knows grows with the training texts. Every task looks up the
frequent strings; the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailboard.llm.batches import bounded_batches, documents, fold, steps, utf8
from trailboard.llm.rolling import between, prefixes
from trailboard.operators.lineage import written

DEPTH = 5
END = 10
#: Nearest bytes shared by the contexts that are weighed together: a group has 1 << 24 strings at most, however long the texts.
SHARED = 3
#: Words frequent enough to be looked up in every task, at most.
FREQUENT = 1_000_000
#: The same for six-byte strings.
FREQUENT_STRINGS = 1 << 22
#: Text in which equal strings are counted or scored once.
STEP_BYTES = 2 << 20
#: Strings that are weighed at a time, if they end with a whole group.
STEP_STRINGS = 1 << 18


class Stream(NamedTuple):
    """Texts as words with single separators, and the words themselves."""

    data: np.ndarray  # lower-case words, each followed by a space or, after the last one, by END
    starts: np.ndarray
    words: np.ndarray  # hashes
    word_starts: np.ndarray


def stream(data: np.ndarray, starts: np.ndarray) -> Stream:
    """A-Z become lower case and white space counts only as the border of words; an empty text is END alone."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    data = lower[data]
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    begins = starts[:-1][np.diff(starts) > 0]
    opens[begins] = inside[begins]
    first = np.flatnonzero(opens)
    word = np.cumsum(opens) - 1
    size = np.bincount(word[inside], minlength=len(first)) if len(first) else np.zeros(0, np.int64)
    bounds = np.searchsorted(first, starts)
    empty = np.diff(bounds) == 0
    before = np.cumsum(empty) - empty  # texts without words so far, each of them one END
    text = np.repeat(np.arange(len(empty)), np.diff(bounds))
    ends = np.cumsum(size + 1)
    out = np.full(int(size.sum()) + len(first) + int(empty.sum()), 32, np.uint8)
    own = word[inside]
    out[np.arange(len(own)) + own + before[text[own]]] = data[inside]
    total = np.append(0, ends)
    out_starts = total[bounds] + np.append(before, empty.sum())
    out[out_starts[1:] - 1] = END
    return Stream(out, out_starts, between(prefixes(data), first, first + size), bounds)


def strings(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each byte with its context, the nearest byte in the highest place; END stands before a text."""
    total = data.astype(np.uint64)
    for back in range(1, DEPTH + 1):
        before = np.full(len(data), END, np.uint64)
        before[back:] = data[:-back]
        for near in range(back):
            at = starts[:-1] + near
            before[at[at < starts[1:]]] = END
        total |= before << np.uint64(8 * (DEPTH + 1 - back))
    return total


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 0.5, by Stirling's series after five steps up."""
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4))
    x = x + 5
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - shift


def _estimator(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives the counted bits."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


class Decisions(NamedTuple):
    """Binary decisions after contexts of one length, and what training saw of them."""

    key: np.ndarray  # sorted: the context, nearest byte first, then a one and the bits of the byte so far
    zeros: np.ndarray
    ones: np.ndarray
    longer: np.ndarray  # log probability that longer contexts give the counted bits

    def weighed(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chance of a one bit (NaN: never seen), weight against longer contexts and log probability of both together."""
        own, n = _estimator(self.zeros, self.ones), self.zeros + self.ones
        chance = np.where(n > 0, (self.ones + 0.5) / (n + 1), np.nan)
        return chance, 1 / (1 + np.exp(np.clip(self.longer - own, -50, 50))), np.logaddexp(own, self.longer) - np.log(2)

    def shortened(self) -> tuple[Decisions, np.ndarray]:
        """The decisions after contexts without their farthest byte, and which of them each one adds to."""
        key, group = np.unique((self.key >> np.uint64(16) << np.uint64(8)) | (self.key & np.uint64(255)), return_inverse=True)
        return Decisions(key, *(np.bincount(group, x, len(key)) for x in self[1:])), group


def _mixed(longer: np.ndarray, own: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Chance of a one bit by a context and those that extend it, as far as they were seen."""
    return np.where(np.isnan(own), longer, np.where(np.isnan(longer), own, weight * own + (1 - weight) * longer))


def _bits(text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each bit of the last byte: a one followed by the bits before it, and whether it is set."""
    byte = text & np.uint64(255)
    for bit in range(8):
        yield np.uint64(1 << bit) | (byte >> np.uint64(8 - bit)), (byte >> np.uint64(7 - bit)) & np.uint64(1) == 1


def weigh(text: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, Decisions]:
    """Chances of a one at each bit of sorted strings by contexts of ``SHARED`` bytes and more, and the decisions of the next shorter ones.

    ``n`` is how often training saw each string. All strings with the same ``SHARED`` nearest bytes must be there.
    """
    chances, shorter = np.empty((len(text), 8), np.float32), []
    for bit, (prefix, one) in enumerate(_bits(text)):
        key, at = np.unique((text & ~np.uint64(255)) | prefix, return_inverse=True)
        zeros, ones = np.bincount(at, np.where(one, 0, n), len(key)), np.bincount(at, np.where(one, n, 0), len(key))
        decisions, chance = Decisions(key, zeros, ones, _estimator(zeros, ones)), np.full(len(key), np.nan)
        group = np.arange(len(key))
        for _ in range(DEPTH, SHARED - 1, -1):
            own, weight, total = decisions.weighed()
            chance = _mixed(chance, own[group], weight[group])
            decisions, into = decisions._replace(longer=total).shortened()
            group = into[group]
        chances[:, bit] = chance[at]
        seen = decisions.zeros + decisions.ones > 0
        shorter.append([x[seen] for x in decisions])
    return chances, Decisions(*(np.concatenate(x) for x in zip(*shorter, strict=True)))


def _weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted strings with their chances, and decisions of shorter contexts as rows with ``string`` -1 - key."""

    def rows(text: np.ndarray, n: np.ndarray, uses: np.ndarray) -> Iterator[pa.RecordBatch]:
        chances, shorter = weigh(text.view(np.uint64), n)
        offsets = np.arange(len(text) + 1, dtype=np.int32) * 32
        packed = pa.Array.from_buffers(pa.binary(), len(text), [None, pa.py_buffer(offsets), pa.py_buffer(chances)])
        none = pa.nulls(len(text), pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array(text), pa.array(uses), packed, none, none, none], names)
        none = [pa.nulls(len(shorter.key), kind) for kind in (pa.int64(), pa.binary())]
        yield pa.RecordBatch.from_arrays([pa.array(-1 - shorter.key.astype(np.int64)), *none, *map(pa.array, shorter[1:])], names)

    names = ["string", "uses", "chances", "zeros", "ones", "longer"]
    held, new = [], 0
    for batch in batches:
        held.append([x.to_numpy() for x in batch.columns])
        new += len(batch)
        if new >= STEP_STRINGS:
            whole, new = [np.concatenate(x) for x in zip(*held, strict=True)], 0
            near = whole[0] >> 8 * (DEPTH + 1 - SHARED)
            cut = int(np.searchsorted(near, near[-1]))  # the last group may go on in the next batch
            if cut:
                yield from rows(*(x[:cut] for x in whole))
            held = [[x[cut:] for x in whole]]
    if held:
        yield from rows(*(np.concatenate(x) for x in zip(*held, strict=True)))


class ContextTree(NamedTuple):
    """The decisions after contexts shorter than ``SHARED`` bytes, longest first, as key, chance and weight."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, decisions: Decisions) -> ContextTree:
        """From the decisions of the longest of these contexts."""
        levels = []
        for _ in range(SHARED):
            chance, weight, total = decisions.weighed()
            levels.append((decisions.key, chance, weight))
            decisions, _ = decisions._replace(longer=total).shortened()
        return cls(levels)

    def log_probability(self, text: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each string's last byte after the others."""
        total = np.zeros(len(text))
        for bit, (prefix, is_one) in enumerate(_bits(text)):
            one = chances[:, bit].astype(float)
            for depth, (key, chance, weight) in zip(range(SHARED - 1, -1, -1), self.levels, strict=True):
                if len(key):
                    wanted = (text >> np.uint64(8 * (DEPTH + 1 - depth)) << np.uint64(8)) | prefix
                    at = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
                    one = _mixed(one, np.where(key[at] == wanted, chance[at], np.nan), weight[at])
            one = np.where(np.isnan(one), 0.5, one)
            total += np.log(np.clip(np.where(is_one, one, 1 - one), 1e-9, 1))
        return total


def _counted(batches: Iterator[pa.RecordBatch], learned: bool) -> Iterator[pa.RecordBatch]:
    """Distinct strings (kind 0) and words (kind 1) of all texts of a task, with their counts.

    ``uses`` counts all texts and ``n`` those that are learned from; words are only counted there.
    """
    held: dict[int, list] = {0: [], 1: []}

    def merged(kind: int) -> tuple[np.ndarray, np.ndarray]:
        values, n = (np.concatenate(x) for x in zip(*held[kind], strict=True))
        distinct, group = np.unique(values, return_inverse=True)
        return distinct, np.bincount(group, n, len(distinct)).astype(np.int64)

    def rows(kind: int) -> pa.RecordBatch:
        values, n = merged(kind)
        columns = [np.full(len(n), kind, np.int32), values.view(np.int64), n if learned else np.zeros_like(n), n]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["kind", "value", "n", "uses"])

    for batch in batches:
        data, starts = utf8(batch[0])
        for row, end in steps(starts, STEP_BYTES):
            own = stream(data[starts[row] : starts[end]], starts[row : end + 1] - starts[row])
            for kind, values in ((0, strings(own.data, own.starts)), (1, own.words))[: 1 + learned]:
                held[kind].append(np.unique(values, return_counts=True))
                if len(held[kind]) > 8:
                    held[kind] = [merged(kind)]
                    if len(held[kind][0][0]) > 4_000_000:  # bounds the memory of a task
                        yield rows(kind)
                        held[kind] = []
    for kind in (0, 1):
        if held[kind]:
            yield rows(kind)


def _coded(strings: DataFrame) -> tuple[DataFrame, ContextTree]:
    """The stored strings (``string, uses, chances``) of counted ones (``string, n, uses``), and the tree that completes them."""
    tasks = int(strings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = strings.repartition(tasks, F.shiftright("string", 8 * (DEPTH + 1 - SHARED))).sortWithinPartitions("string")
    rows, _ = written(near.select("string", "n", "uses").mapInArrow(_weighed, "string long, uses long, chances binary, zeros double, ones double, longer double"))
    top = rows.where("string < 0").groupBy((-1 - F.col("string")).alias("key")).agg(*(F.sum(x).alias(x) for x in Decisions._fields[1:]))
    key, *sums = (x.to_numpy() for x in top.toArrow().sort_by("key").columns)
    return rows.where("string >= 0").select("string", "uses", "chances"), ContextTree.of(Decisions(key.astype(np.uint64), *sums))


def _logs(strings: DataFrame, tree: ContextTree) -> DataFrame:
    """``string`` and the log10 probability of its last byte, ``log``."""
    shared = strings.sparkSession.sparkContext.broadcast(tree)

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = np.frombuffer(utf8(batch["chances"])[0], np.float32).reshape(-1, 8)
            logs = shared.value.log_probability(batch["string"].to_numpy().astype(np.uint64), chances) / np.log(10)
            yield pa.RecordBatch.from_arrays([batch["string"], pa.array(logs)], ["string", "log"])

    return strings.select("string", "chances").mapInArrow(complete, "string long, log double")


def scored(docs: DataFrame, training: DataFrame, text: str = "text", key: str = "doc_id", others: DataFrame | None = None) -> DataFrame:
    """Scores of the texts of ``docs`` under a tree and a word table learned from those of ``training``.

    Returns ``key, n_tokens`` (words and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word frequencies alone) and ``score`` (log10
    probability of the text by the tree). Null and empty texts are an end alone; repeated rows score alike.
    ``others`` are the rows of ``docs`` that are not in ``training``; naming them saves counting the rest twice.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    counts = [
        rows.select(text).mapInArrow(partial(_counted, learned=learned), "kind int, value long, n long, uses long")
        for rows, learned in ((training, True), (docs if others is None else others, False))
    ]
    counts, _ = written(counts[0].union(counts[1]).groupBy("kind", "value").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")))
    coded, tree = _coded(counts.where("kind = 0").select(F.col("value").alias("string"), "n", "uses"))
    size = F.floor(8 * F.log2("uses"))
    least, room = 0, FREQUENT_STRINGS
    for row in coded.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():  # a few hundred at most
        room -= row["count"]
        if room < 0:
            least = row["size"] + 1
            break
    common = _logs(coded.where(size >= least), tree).toArrow().sort_by("string")
    words = counts.where("kind = 1").select("value", "n")
    texts = training.count()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + texts, distinct + (texts > 0)  # the end of each text is a token too
    # A word at least this frequent is one of FREQUENT at most.
    frequent = words.where(F.col("n") > total / FREQUENT).toPandas().sort_values("value")
    shared = spark.sparkContext.broadcast((common["string"].to_numpy(), common["log"].to_numpy(), frequent["value"].to_numpy(np.int64), frequent["n"].to_numpy(float)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_strings, string_logs, known, n = shared.value
        string_logs = np.append(string_logs, 0)
        logs = np.append(np.log10(n + 0.5), 0)
        for batch in batches:
            data, starts = utf8(batch[2])
            for row, end in steps(starts, STEP_BYTES):
                own = stream(data[starts[row] : starts[end]], starts[row : end + 1] - starts[row])
                distinct, group = np.unique(strings(own.data, own.starts), return_inverse=True)
                at = np.searchsorted(known_strings, distinct.view(np.int64))
                found = np.append(known_strings, -1)[at] == distinct.view(np.int64)
                bits = np.add.reduceat(np.where(found, string_logs[at], 0)[group], own.starts[:-1])
                joined = np.flatnonzero(~found[group])
                rare_strings = pa.ListArray.from_arrays(pa.array(np.searchsorted(joined, own.starts), pa.int32()), pa.array(distinct.view(np.int64)[group[joined]]))
                word = own.words.view(np.int64)
                at = np.searchsorted(known, word)
                found = np.append(known, 0)[at] == word if len(known) else np.zeros(len(word), bool)
                found &= at < len(known)
                sums = np.append(0, np.cumsum(np.where(found, logs[np.where(found, at, 0)], 0)))
                seen = np.append(0, np.cumsum(found))
                bounds = own.word_starts
                rare = pa.ListArray.from_arrays(pa.array(bounds - seen[bounds], pa.int32()), pa.array(word[~found]))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch[0].slice(row, end - row),
                        batch[1].slice(row, end - row),
                        pa.array(np.diff(bounds) + 1),
                        pa.array(seen[bounds[1:]] - seen[bounds[:-1]]),
                        pa.array(sums[bounds[1:]] - sums[bounds[:-1]]),
                        pa.array(bits),
                        rare,
                        rare_strings,
                    ],
                    ["key", "row", "n_tokens", "n_known", "logs", "score", "rare", "rare_strings"],
                )

    kind = docs.schema[key].dataType.simpleString()
    keyed = docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), text)  # stored below, so it stays
    first, _ = written(keyed.mapInArrow(score, f"key {kind}, row long, n_tokens long, n_known long, logs double, score double, rare array<long>, rare_strings array<long>"))
    rare = first.select("row", F.explode("rare").alias("value")).join(words, "value")
    rare = rare.select("row", F.lit(1).alias("known"), (F.log10(F.col("n") + 0.5) - float(np.log10(0.5))).alias("logs"), F.lit(0.0).alias("score"))
    if least:
        joined = first.select("row", F.explode("rare_strings").alias("string")).join(_logs(coded.where(size < least), tree), "string")
        rare = rare.union(joined.select("row", F.lit(0), F.lit(0.0), "log"))
    rare = rare.groupBy("row").agg(F.sum("known").alias("rare_known"), F.sum("logs").alias("rare_logs"), F.sum("score").alias("rare_score"))
    end_known = int(texts > 0)
    unknown = np.log10(0.5) * F.size("rare")
    return first.join(rare, "row", "left").select(
        F.col("key").alias(key),
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + end_known).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (
            F.col("logs") + unknown + F.coalesce("rare_logs", F.lit(0.0)) + float(np.log10(texts + 0.5)) - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))
        ).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document; a fifth of the documents is held out from training."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = fold("doc_id", 5) == 1
    rows = scored(docs, docs.where(~held_out), others=docs.where(held_out))
    return rows.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
