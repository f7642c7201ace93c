"""Placing pieces of documents into sequences by a plan over piece lengths.

How well pieces pack depends only on how many there are of each length, and there are no more
lengths than tokens in a sequence. So a packing method plans on that short table, in groups of
sequences filled alike, and the pieces themselves take their places in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class Filling(NamedTuple):
    """``count`` sequences that each hold ``copies`` pieces of every length in ``copies``."""

    count: int
    copies: dict[int, int]


#: Pieces of one length are numbered in so many groups side by side.
GROUPS = 64


def placed(pieces: DataFrame, plan: Callable[[dict[int, int]], list[Filling]], key: str = "doc_id") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``plan`` turns counts by length into fillings.

    ``pieces`` has the columns ``key, piece, length`` and is read twice, so it should be a stored table.
    """
    group = F.pmod(F.xxhash64(key, "piece"), F.lit(GROUPS)).cast("int")
    grouped = pieces.withColumn("_group", group)
    # At most one row for each length and group.
    counts = grouped.groupBy("length", "_group").agg(F.count("*").alias("n")).toPandas().sort_values(["length", "_group"])
    before = counts.groupby("length")["n"].cumsum() - counts["n"]
    first = dict(zip(zip(counts["length"], counts["_group"], strict=True), before, strict=True))
    slots = _slots(plan({int(k): int(v) for k, v in counts.groupby("length")["n"].sum().items()}))
    shared = pieces.sparkSession.sparkContext.broadcast((first, slots))
    order = Window.partitionBy("length", "_group").orderBy(key, "piece")
    numbered = grouped.withColumn("_number", F.row_number().over(order) - 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, slots = shared.value
        for batch in batches:
            length, group, number = (batch[x].to_numpy() for x in ("length", "_group", "_number"))
            sequence, offset = np.empty(len(length), np.int64), np.empty(len(length), np.int64)
            for own in np.unique(length):
                rows = np.flatnonzero(length == own)
                start, ids, copies, at = slots[int(own)]
                n = number[rows] + np.array([first[int(own), int(g)] for g in group[rows]])
                k = np.searchsorted(start, n, "right") - 1
                turn = n - start[k]
                sequence[rows] = ids[k] + turn // copies[k]
                offset[rows] = at[k] + turn % copies[k] * own
            kept = batch.drop_columns(["_group", "_number"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence), pa.array(offset)], [*kept.schema.names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def _slots(fillings: list[Filling]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length, runs of places in the order in which its pieces take them.

    A run is its first piece's number, the first sequence, the copies in each sequence and their offset.
    """
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for count, copies in fillings:
        offset = 0
        for length, n in copies.items():
            runs.setdefault(length, []).append((taken.get(length, 0), sequence, n, offset))
            taken[length] = taken.get(length, 0) + n * count
            offset += n * length
        sequence += count
    return {length: tuple(np.array(x, np.int64) for x in zip(*own, strict=True)) for length, own in runs.items()}
