"""Packed token ids for training: best-fit-decreasing sequences written as binary rows.

Pieces are placed from the longest to the shortest, each into the sequence with the least room that
still holds it. A segment tree over the possible amounts of room finds that amount in logarithmic
time, for all sequences and all pieces of a length at once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailboard.llm.batches import documents
from trailboard.llm.sequences import Filling, placed
from trailboard.llm.word_tokens import pieces
from trailboard.operators.lineage import written

#: Tokens in a sequence.
CAPACITY = 4096


class RoomTree:
    """Which amounts of room some sequence has, with a search for the least one that is enough."""

    def __init__(self, capacity: int):
        self.leaves = 1 << (capacity + 1).bit_length()
        self.filled = [False] * (2 * self.leaves)

    def set(self, room: int, filled: bool) -> None:
        node = room + self.leaves
        self.filled[node] = filled
        while node > 1:
            node //= 2
            self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]

    def least(self, enough: int) -> int | None:
        """The least amount of room from ``enough`` on, or None."""
        node = enough + self.leaves
        while not self.filled[node]:
            while node & 1:  # right children have nothing greater beside them
                node //= 2
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last leaf of the level
                return None
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(counts: dict[int, int], capacity: int = CAPACITY) -> list[Filling]:
    """Fillings for pieces counted by length, the same as placing the pieces one by one.

    Sequences with the same content are one group. A piece goes where the least room is left, and the
    next of its length to the same sequence while it fits, so whole groups take their pieces at once.
    """
    tree, groups = RoomTree(capacity), {}  # groups by room: (sequences, copies by length)

    def add(room: int, count: int, copies: dict[int, int]) -> None:
        if count:
            groups.setdefault(room, []).append((count, copies))
            tree.set(room, True)

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = tree.least(length)
            if room is None:
                room, count, copies = capacity, -(-left // (capacity // length)), {}
            else:
                count, copies = groups[room].pop()
                if not groups[room]:
                    tree.set(room, False)
            each = room // length
            full = min(count, left // each)
            add(room - each * length, full, copies | {length: each})
            left -= full * each
            if full < count and left:  # one more sequence takes the rest
                add(room - left * length, 1, copies | {length: left})
                left, full = 0, full + 1
            if copies:
                add(room, count - full, copies)
    return [Filling(count, copies) for own in groups.values() for count, copies in own]


def matrices(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row for each packed sequence.

    ``ids``: its token ids, little-endian (16-bit if the vocabulary allows, else 32-bit);
    ``cumulative_lengths``: 0 and the end of each segment, the points at which attention and position
    ids start anew; ``keys``, ``pieces`` and ``first_positions``: where each segment comes from, so that
    documents cut for their length can be put together again without loss. Null and empty texts have a
    single end token.
    """
    own = placed(written(pieces(docs, tokenizer, capacity, ids=True, text=text, key=key))[0], lambda counts: best_fit_decreasing(counts, capacity), key)
    segment = F.struct("offset", "length", F.col(key).alias("key"), "piece", "start", "ids")
    rows = own.groupBy("sequence_id").agg(F.sort_array(F.collect_list(segment)).alias("own"))  # at most `capacity` tokens
    return rows.select(
        "sequence_id",
        F.aggregate("own", F.lit(b""), lambda all_ids, s: F.concat(all_ids, s["ids"])).alias("ids"),
        F.concat(F.array(F.lit(0)), F.transform("own", lambda s: (s["offset"] + s["length"]).cast("int"))).alias("cumulative_lengths"),
        F.col("own.key").alias("keys"),
        F.col("own.piece").alias("pieces"),
        F.col("own.start").alias("first_positions"),
    )


def document_matrices(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as packed rows of at most 4096 token ids.

    ``tokenizers`` is the folder of vocabulary files, by default that named by ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return matrices(documents(spark, folder), path)
