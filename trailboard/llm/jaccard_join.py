"""Similarity join of texts on the Jaccard similarity of their word n-grams.

Texts with the same set of n-grams are one node, however many there are. MinHash values grouped into
bands propose nodes that may be similar. Each proposed pair compares its values a few at a time and
is dropped as soon as the posterior probability that it reaches the threshold falls below a small
tolerance. What is left links nodes into clusters, and within a cluster the similarity of every pair
is computed exactly from the n-grams themselves.

No row stands for a pair: a task compares the members of a group as arrays and passes on counts and
one link for each member. Large groups are cut into blocks, and each two blocks meet in a task of
their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailboard.llm.batches import bounded_batches, documents, steps, utf8
from trailboard.llm.bits import bit_table, holds
from trailboard.llm.rolling import between, mixed, prefixes
from trailboard.operators.components import connected_components
from trailboard.operators.lineage import written

WORDS, THRESHOLD = 5, 0.8
#: MinHash values: bands of ROWS values each propose pairs. A pair at the threshold is missed by all bands once in 300,000 times.
BANDS, ROWS = 24, 4
#: Posterior probability of reaching the threshold below which a pair is dropped, and the values compared at a time.
TOLERANCE, COMPARED = 1e-5, 16
#: Members of a group that meet in one task.
BLOCK = 1024
#: Bits of the table that picks the texts to compare exactly (8 MB).
CHOSEN_BITS = 1 << 26


def _lower() -> np.ndarray:
    byte = np.arange(256, dtype=np.uint8)
    byte[65:91] += 32
    return byte


def ngrams(data: np.ndarray, starts: np.ndarray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of each text and where each text's begin.

    Words are separated by ASCII white space; A-Z count as lower case. A text with fewer words than an
    n-gram has one, of all its words; a text without a word has none.
    """
    data = _lower()[data]
    gap = np.ones(len(data) + 1, bool)
    gap[:-1] = (data == 32) | ((data >= 9) & (data <= 13))
    opens = ~gap[:-1] & np.append(True, gap[:-2])[: len(data)]
    opens[starts[:-1][np.diff(starts) > 0]] |= ~gap[starts[:-1][np.diff(starts) > 0]]
    first = np.flatnonzero(opens)
    ends = np.flatnonzero(gap)
    last = ends[np.searchsorted(ends, first)]
    bounds = np.searchsorted(first, starts)
    last = np.minimum(last, np.repeat(starts[1:], np.diff(bounds)))
    word = between(prefixes(data), first, last)
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(word))  # words from here to the end of the text
    total = np.zeros(len(word), np.uint64)
    padded = np.append(word, np.zeros(words, np.uint64))
    for k in range(words):
        total += np.where(left > k, mixed(padded[k : len(word) + k] + np.uint64(k)), np.uint64(0))
    size = np.repeat(np.diff(bounds), np.diff(bounds))
    whole = (left >= words) | ((size < words) & (left == size))
    return mixed(total[whole]), np.concatenate([[0], np.cumsum(whole)])[bounds]


def _nodes(docs: DataFrame) -> DataFrame:
    """For each row its node (a hash of its set of n-grams, null without words) and MinHash values."""
    factors = np.random.default_rng(7).integers(0, 1 << 63, (2, BANDS * ROWS), np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = utf8(batch[1])
            for row, end in steps(starts):
                grams, bounds = ngrams(data[starts[row] : starts[end]], starts[row : end + 1] - starts[row])
                filled = np.flatnonzero(np.diff(bounds))
                values = np.zeros((len(filled), BANDS * ROWS), "<u2")
                if len(filled):
                    for k, (flip, factor) in enumerate(factors.T):
                        values[:, k] = mixed(np.minimum.reduceat((grams ^ flip) * factor, bounds[filled])).astype(np.uint16)
                nodes: list[int | None] = [None] * (end - row)
                signatures: list[bytes | None] = [None] * (end - row)
                for k, at in enumerate(filled):
                    nodes[at] = _set_hash(grams[bounds[at] : bounds[at + 1]])
                    signatures[at] = values[k].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [*(x.slice(row, end - row) for x in (batch[0], batch[2])), pa.array(nodes, pa.int64()), pa.array(signatures, pa.binary())],
                    ["row", "mark", "node", "values"],
                )

    return docs.select("row", "text", "mark").mapInArrow(sign, "row long, mark long, node long, values binary")


def _set_hash(grams: np.ndarray) -> int:
    """A hash of the distinct values, whatever their order."""
    distinct = np.unique(grams)
    return int(mixed(np.array([mixed(distinct).sum(dtype=np.uint64) + np.uint64(len(distinct))]))[0].view(np.int64))


@lru_cache
def needed_matches(threshold: float, compared: int) -> int:
    """Least number of equal MinHash values among ``compared`` with which a pair stays in.

    With a uniform prior the similarity has a beta posterior; its tail above the threshold is the
    chance of at most that many successes in one trial more.
    """
    tail, trials = 0.0, compared + 1
    for equal in range(compared + 1):
        tail += comb(trials, equal) * threshold**equal * (1 - threshold) ** (trials - equal)
        if tail >= TOLERANCE:
            return equal
    return compared


def _likely_pairs(values: np.ndarray, group: np.ndarray, side: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs within a group that pass all comparisons; rows are ordered by group.

    Sides 0 and 1 of a group meet each other only; members of side 2 meet all of their group.
    """
    found = [(np.zeros(0, np.int64),) * 2]
    size = np.diff(np.append(np.flatnonzero(np.append(True, np.diff(group) != 0)), len(group))) if len(group) else np.zeros(0, int)
    for apart in range(1, int(size.max(initial=0))):
        one = np.flatnonzero((group[apart:] == group[:-apart]) & ((side[apart:] != side[:-apart]) | (side[apart:] == 2)))
        equal = np.zeros(len(one), np.int64)
        for start in range(0, values.shape[1], COMPARED):
            equal += (values[one, start : start + COMPARED] == values[one + apart, start : start + COMPARED]).sum(1)
            stays = equal >= needed_matches(threshold, start + COMPARED)
            one, equal = one[stays], equal[stays]
            if not len(one):
                break
        found.append((one, one + apart))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _roots(size: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The first member of the cluster that the pairs put each member in."""
    root = np.arange(size)
    while True:
        new = root.copy()
        np.minimum.at(new, one, root[other])
        np.minimum.at(new, other, root[one])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _in_blocks(members: DataFrame, group: str) -> DataFrame:
    """Members with ``task`` and ``side``: those of a small group in one task, the blocks of a large one in pairs."""
    sizes = members.groupBy(group).agg(F.count("*").alias("_size")).where("_size > 1")
    blocks = F.ceil(F.col("_size") / BLOCK).cast("int")
    own = members.join(sizes, group).withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    return own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *members.columns,
        F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")).alias("task"),
        F.when(F.col("block") == F.col("other"), 2).otherwise((F.col("block") > F.col("other")).cast("int")).alias("side"),
    )


def _by_task(members: DataFrame, compare: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """Applies ``compare`` to the rows of some whole tasks at a time, ordered by task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            task = batch["task"].to_numpy()
            if not len(task):
                continue
            cut = int(np.searchsorted(task, task[-1]))  # the last task may go on in the next batch
            if cut or (held and held[-1]["task"][-1].as_py() != task[0]):
                yield compare(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield compare(pa.Table.from_batches(held))

    tasks = members.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return members.repartition(int(tasks), "task").sortWithinPartitions("task").mapInArrow(run, schema)


def _clusters(nodes: DataFrame, threshold: float) -> DataFrame:
    """``node, component`` for all nodes that some chain of likely pairs links to another."""
    values = nodes.select("node", "values")
    four = F.col("values")
    keys = [F.xxhash64(F.lit(band), F.substring(four, band * 2 * ROWS + 1, 2 * ROWS)) for band in range(BANDS)]
    members = _in_blocks(values.select("node", F.explode(F.array(*keys)).alias("band")), "band").join(values, "node")

    def link(table: pa.Table) -> pa.RecordBatch:
        node, side, task = (table[x].to_numpy() for x in ("node", "side", "task"))
        signature = np.frombuffer(utf8(table["values"])[0].tobytes(), "<u2").reshape(len(node), -1)
        root = _roots(len(node), *_likely_pairs(signature, task, side, threshold))
        linked = np.flatnonzero(root != np.arange(len(node)))
        return pa.RecordBatch.from_arrays([pa.array(node[root[linked]]), pa.array(node[linked])], ["a", "b"])

    return connected_components(_by_task(members.select("node", "task", "side", "values"), link, "a long, b long").distinct())


def _exact(members: DataFrame, threshold: float) -> DataFrame:
    """``node, links, a, b``: in each task, how many rows a node is linked to, and one link of its cluster."""

    def verify(table: pa.Table) -> pa.RecordBatch:
        node, n, side, task = (table[x].to_numpy() for x in ("node", "n", "side", "task"))
        grams, bounds = np.frombuffer(utf8(table["grams"])[0].tobytes(), "<u8"), utf8(table["grams"])[1] // 8
        links, root = np.zeros(len(node), np.int64), np.arange(len(node))
        edges = np.append(np.flatnonzero(np.append(True, np.diff(task) != 0)), len(task))
        for a, b in zip(edges, edges[1:], strict=False):
            common = _common(grams[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
            size, own = np.diff(bounds[a : b + 1]), side[a:b]
            similar = common >= threshold * (size[:, None] + size - common) - 1e-6
            similar &= (own[:, None] != own) | (own == 2)
            np.fill_diagonal(similar, False)
            links[a:b] = similar @ n[a:b]
            one, other = np.nonzero(np.triu(similar))
            root[a:b] = a + _roots(b - a, one, other)
        return pa.RecordBatch.from_arrays([pa.array(node), pa.array(links), pa.array(node[root])], ["node", "links", "root"])

    return _by_task(members, verify, "node long, links long, root long")


def _common(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many n-grams each two texts have in common."""
    rows = len(bounds) - 1
    _, gram, count = np.unique(grams, return_inverse=True, return_counts=True)
    text = np.repeat(np.arange(rows), np.diff(bounds))
    everywhere = int((count == rows).sum())
    shared = (count > 1) & (count < rows)
    number = np.cumsum(shared) - 1
    text, gram = text[shared[gram]], number[gram[shared[gram]]]
    order = np.argsort(gram, kind="stable")
    text, gram = text[order], gram[order]
    total, width = np.full((rows, rows), everywhere, np.float32), 4096
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(gram, [start, start + width])
        has = np.zeros((rows, min(width, int(shared.sum()) - start)), np.float32)
        has[text[a:b], gram[a:b] - start] = 1
        total += has @ has.T
    return total


def similar_rows(docs: DataFrame, text: str = "text", key: str = "doc_id", threshold: float = THRESHOLD) -> DataFrame:
    """``key, class_id, n_links`` for every row: its class and the number of other rows similar to it.

    Rows are linked if the Jaccard similarity of their sets of five-word n-grams is at least
    ``threshold``; a class is what chains of links hold together, named by its least key. Repeated
    rows and texts with equal sets are linked to each other. A row without words has no links and
    is a class of its own. Null and shared keys are no less linked, but classes of null keys alone
    have a null name.
    """
    bounded_batches(docs.sparkSession)
    texts = docs.select(F.col(key).alias("row"), F.col(text).alias("text")).withColumn("mark", F.xxhash64("text", "row"))
    signed, _ = written(_nodes(texts))
    nodes = signed.dropna(subset=["node"]).groupBy("node").agg(F.count("*").alias("n"), F.min("mark").alias("mark"), F.first("values").alias("values"))
    nodes, _ = written(nodes)
    clusters, _ = written(_clusters(nodes, threshold).join(nodes.select("node", "n", "mark"), "node"))

    # One text of each node in a cluster is needed. The table leaves out nearly all others before the join.
    table = docs.sparkSession.sparkContext.broadcast(bit_table(clusters.select("mark"), CHOSEN_BITS))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mark, first = np.unique(batch["mark"].to_numpy().view(np.uint64), return_index=True)
            chosen = batch.take(pa.array(first[holds(table.value, mark)]))
            data, starts = utf8(chosen["text"])
            for row, end in steps(starts):
                grams, bounds = ngrams(data[starts[row] : starts[end]], starts[row : end + 1] - starts[row])
                found = [np.unique(grams[a:b]).tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([chosen["mark"].slice(row, end - row), pa.array(found, pa.binary())], ["mark", "grams"])

    own_sets = texts.select("mark", "text").mapInArrow(sets, "mark long, grams binary").join(clusters.select("mark", "node"), "mark").dropDuplicates(["node"])
    members = _in_blocks(clusters.select("node", "n", "component"), "component").join(own_sets.select("node", "grams"), "node")
    members = members.select("node", "n", "grams", "task", "side")
    exact, _ = written(_exact(members, threshold))
    links = exact.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(exact.select(F.col("root").alias("a"), F.col("node").alias("b")).distinct())
    rows = signed.select("row", "node").join(nodes.select("node", "n"), "node", "left").join(links, "node", "left").join(classes, "node", "left")
    rows = rows.withColumn("class", F.coalesce("component", "node"))
    names = rows.dropna(subset=["class"]).groupBy("class").agg(F.min("row").alias("class_id"))
    return rows.join(names, "class", "left").select(
        F.col("row").alias(key),
        F.coalesce("class_id", "row").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("n", F.lit(1)) - 1).alias("n_links"),
    )


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of near duplicates of every document."""
    return similar_rows(documents(spark, folder))
