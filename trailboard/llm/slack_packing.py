"""Packing by minimum bin slack: every sequence is filled as fully as the remaining pieces allow.

The longest remaining piece opens a sequence. Subset sums of the other available lengths, one bit for
each reachable total, show the fullest combination that fits; it is taken as often as there are
pieces for it before the next one is looked for.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trailboard.llm.batches import documents
from trailboard.llm.sequences import Filling, placed
from trailboard.llm.word_tokens import pieces
from trailboard.operators.lineage import written

#: Tokens in a sequence.
CAPACITY = 4096


def least_slack(counts: dict[int, int], capacity: int = CAPACITY) -> list[Filling]:
    """Fillings for pieces counted by length, none longer than ``capacity``."""
    left = {length: counts[length] for length in sorted(counts, reverse=True) if counts[length]}
    fillings = []
    while left:
        longest = next(iter(left))
        copies = {longest: 1}
        for length in _fullest(left, longest, capacity - longest):
            copies[length] = copies.get(length, 0) + 1
        count = min(left[length] // n for length, n in copies.items())
        for length, n in copies.items():
            left[length] -= n * count
            if not left[length]:
                del left[length]
        fillings.append(Filling(count, copies))
    return fillings


def _fullest(left: dict[int, int], opened: int, room: int) -> list[int]:
    """Lengths of available pieces with the greatest total within ``room``; ``opened`` is one already taken."""
    reached, fits, steps = 1, (1 << (room + 1)) - 1, []
    for length, n in left.items():
        n = min(n - (length == opened), room // length)
        some = 1
        while n > 0:  # 1, 2, 4, ... pieces and the rest, so that any number of them can be made up
            some = min(some, n)
            steps.append((length, some, reached))
            reached |= (reached << (length * some)) & fits
            n -= some
            some *= 2
        if reached >> room:
            break
    total, taken = reached.bit_length() - 1, []
    for length, some, before in reversed(steps):
        if not before >> total & 1:
            taken += [length] * some
            total -= length * some
    return taken


def packed(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every piece of every document with its place: ``sequence_id`` and ``offset``.

    Null and empty texts have a single end token; repeated rows are packed as often as they occur.
    """
    return placed(written(pieces(docs, tokenizer, capacity, text=text, key=key))[0], lambda counts: least_slack(counts, capacity), key)


def document_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens.

    ``tokenizers`` is the folder of vocabulary files, by default that named by ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed(documents(spark, folder), path)
