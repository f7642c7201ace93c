"""Toxic passages by maximum-scoring segment search over word log-odds.

Training compares how many toxic and clean texts hold each word, and each word beginning (so that
inflected forms of a stem count together), as log-odds under an informative Dirichlet prior. A text
becomes a sequence of word scores, slightly negative for neutral words, and one linear scan finds
every maximal-scoring passage. Extreme-value statistics say how high a passage scores by chance in
a text of that length; what exceeds it adds up to the text's evidence, which a logistic curve
turns into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailboard.llm.batches import bounded_batches, documents, fold

#: Labelled documents that the statistics are taken from, at most.
TRAINING_DOCS = 12_000
#: Words and beginnings in fewer training texts than this are not judged.
MIN_TEXTS = 5
#: Standard errors by which log-odds must differ from zero to count.
MIN_Z = 3.0
PREFIXES = range(4, 7)
#: Weight of the prior, in word occurrences, and the score of a neutral word.
PRIOR, NEUTRAL = 1000.0, -0.1
#: A word counts again after so many words.
REPEATED = 200
#: Score from which a text is taken as toxic.
THRESHOLD = 0.3
WORDS = re.compile(r"[^\W\d_]+")


def _features(word: str) -> list[str]:
    return [word, *(f"{word[:n]}*" for n in PREFIXES if n <= len(word))]


def segments(scores: list[float], at: list[int], neutral: float = NEUTRAL) -> list[tuple[int, int, float]]:
    """First word, last word and score of all maximal-scoring passages of a text, in linear time.

    ``scores`` are those of the words at the positions ``at``; every other word scores ``neutral``. Each
    passage keeps a link to the nearest one before it whose total before is less than its own. Those
    between never join a later passage that this one can't join, so the search skips them.
    """
    found: list[tuple[float, float, int, int, int]] = []  # total before and after, first and last word, link
    total, last = 0.0, -1
    for score, position in zip(scores, at, strict=True):
        total += neutral * (position - last - 1)
        last = position
        before, total = total, total + score
        if score <= 0:
            continue
        left, right, first, near = before, total, position, len(found) - 1
        while near >= 0:
            if found[near][0] >= left:
                near = found[near][4]
            elif found[near][1] < right:  # the passages from there on join this one
                left, first, joined = found[near][0], found[near][2], near
                near = found[near][4]
                del found[joined:]
            else:
                break
        found.append((left, right, first, position, near))
    return [(first, last, right - left) for left, right, first, last, _ in found]


@dataclass
class ToxicityModel:
    """Log-odds of words and beginnings, the chance level of passages and the final curve."""

    log_odds: dict[str, tuple[float, float]] = field(default_factory=dict)  # (z, log-odds)
    decay: float = 1.0
    scale: float = 1.0
    intercept: float = -2.0
    slope: float = 0.0
    _words: dict[str, float] = field(default_factory=dict, repr=False)

    def word_score(self, word: str) -> float:
        """The most significant log-odds among a word and its beginnings; 0 if none is known."""
        score = self._words.get(word)
        if score is None:
            if len(self._words) > 100_000:
                self._words.clear()
            known = [self.log_odds[x] for x in _features(word) if x in self.log_odds]
            score = self._words[word] = max(known, key=lambda x: abs(x[0]))[1] if known else 0.0
        return score

    def passages(self, text: str | None) -> list[tuple[int, int, float]]:
        """First word, last word and score of each passage above the level that chance reaches in a text of its length.

        The score is what exceeds that level. A word says no more if it is repeated within a passage, so
        it counts again only ``REPEATED`` words after it last did.
        """
        words = WORDS.findall((text or "").lower())
        counted: dict[str, int] = {}
        scores, at = [], []
        for position, score in enumerate(map(self.word_score, words)):
            if score and position - counted.get(words[position], -REPEATED) >= REPEATED:
                counted[words[position]] = position
                scores.append(score)
                at.append(position)
        if not at:
            return []
        chance = np.log1p(self.scale * len(words)) / self.decay
        return [(first, last, score - chance) for first, last, score in segments(scores, at) if score > chance]

    def evidence(self, text: str | None) -> float:
        """What all significant passages of a text score together."""
        return float(sum(score for _, _, score in self.passages(text)))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.intercept + self.slope * np.log1p(evidence))))


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id", max_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """Fit on at most ``max_docs`` labelled rows, chosen by a hash of their key.

    Rows with a null label or text are left out. Of texts that are near copies of each other few
    are used, lest the words of one copied text look like signs of its label.
    """
    bounded_batches(labelled.sparkSession)
    known = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), (F.col(label) == 1).alias("toxic")).dropna(subset=["text", "toxic"])
    sample = known.orderBy(F.xxhash64("key"), "key").limit(max_docs)
    sample = sample.withColumn("words", F.split(F.lower("text"), r"\s+"))
    for seed in (1, 2):
        window = F.transform("words", lambda w, i: F.xxhash64(F.lit(seed), w, F.get("words", i + 1), F.get("words", i + 2)))
        sample = sample.withColumn("least", F.array_min(window)).dropDuplicates(["least"])
    sample = sample.select("text", "toxic").repartition(labelled.sparkSession.sparkContext.defaultParallelism).persist()
    try:
        size = {row.toxic: row.n for row in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
        if len(size) < 2:
            return ToxicityModel(intercept=4.0 if size.get(True) else -4.0)
        model = ToxicityModel(_log_odds(sample))
        model.decay, model.scale = _background(model, sample)
        seen = sample.mapInArrow(lambda batches: _evidence(model, batches), "evidence double, toxic boolean").toPandas()
        model.intercept, model.slope = _logistic(np.log1p(seen["evidence"].to_numpy()), seen["toxic"].to_numpy(float))
    finally:
        sample.unpersist()
    model._words.clear()
    return model


def _log_odds(sample: DataFrame) -> dict[str, tuple[float, float]]:
    """Significant log-odds; at most as many as the bounded sample has words."""
    counts = sample.mapInArrow(_count_features, "feature string, toxic long, clean long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    ).persist()
    totals = counts.where(~F.col("feature").endswith("*")).agg(F.sum("toxic"), F.sum("clean")).first()
    in_toxic, in_clean = float(totals[0] or 0), float(totals[1] or 0)
    prior = PRIOR * (F.col("toxic") + F.col("clean")) / max(in_toxic + in_clean, 1.0)

    def log_odds(count: Column, total: float) -> Column:
        return F.log((count + prior) / F.greatest(total + PRIOR - count - prior, F.lit(1.0)))

    scored = counts.where(F.col("toxic") + F.col("clean") >= MIN_TEXTS).select(
        "feature",
        (log_odds(F.col("toxic"), in_toxic) - log_odds(F.col("clean"), in_clean)).alias("odds"),
        F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior)).alias("error"),
        (F.col("toxic") + F.col("clean")).alias("n"),
    )
    # With a weak prior a word never seen in clean texts has a large error; what counts is also its number of texts.
    z = F.col("odds") / F.least(F.col("error"), 2 / F.sqrt("n"))
    found = {row.feature: (row.z, row.odds) for row in scored.withColumn("z", z).where(F.abs("z") >= MIN_Z).collect()}
    counts.unpersist()
    return found


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts of a batch each word and beginning occurs."""
    for batch in batches:
        counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            counts[toxic].update({x for word in set(WORDS.findall(text.lower())) for x in _features(word)})
        names = list(counts[True].keys() | counts[False].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), *(pa.array([counts[k][x] for x in names], pa.int64()) for k in (True, False))], ["feature", "toxic", "clean"]
        )


def _background(model: ToxicityModel, sample: DataFrame) -> tuple[float, float]:
    """Decay and scale of the chance distribution of passage scores, from the words of clean texts.

    The decay is the positive root of E[exp(decay * score)] = 1, as for any sequence of independent
    scores with a negative mean.
    """

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(round(model.word_score(w), 1) for text in batch["text"].to_pylist() for w in WORDS.findall(text.lower()))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.float64()), pa.array(list(found.values()), pa.int64())], ["score", "n"])

    seen = sample.where(~F.col("toxic")).mapInArrow(scores, "score double, n long").groupBy("score").agg(F.sum("n").alias("n")).toPandas()
    score, n = seen["score"].to_numpy(), seen["n"].to_numpy(float)
    score, n = np.append(np.where(score == 0, NEUTRAL, score), 3.0), np.append(n, 1.0)  # one chance hit, so that the root exists
    share = n / n.sum()
    low, high = 0.0, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if share @ np.exp(middle * score) < 1 else (low, middle)
    return max(low, 0.2), float(share[score > 0].sum())


def _evidence(model: ToxicityModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [model.evidence(text) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), batch["toxic"]], ["evidence", "toxic"])


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a lightly regularised logistic curve, by Newton steps."""
    design, weights = np.stack([np.ones_like(x), x], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        weights += np.clip(np.linalg.solve(hessian, design.T @ (y - p) - 0.1 * weights), -2, 2)
    return float(weights[0]), float(max(weights[1], 0))


def toxicity(model: ToxicityModel, text: Column, spark: SparkSession) -> Column:
    """Probability (0 to 1) that a text is toxic; null and empty texts get that of a text without evidence."""
    bounded_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        own = shared.value
        return pa.array(own.probability(np.array([own.evidence(x.as_py()) for x in column], float)), pa.float64())

    return score(text)


def labelled_documents(spark: SparkSession, folder: str, label: str = "toxic", max_docs: int = TRAINING_DOCS) -> DataFrame:
    """Texts of at most ``max_docs`` labelled documents outside the held-out quarter, with their label."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label).dropna().where(fold("doc_id", 4) != 2)
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    return documents(spark, folder).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # max_docs short rows


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out from training."""
    model = train(labelled_documents(spark, folder))
    docs = documents(spark, folder)
    return docs.select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), toxicity(model, F.col("text"), spark).alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
