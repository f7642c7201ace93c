"""Sets of 64-bit hashes as bit tables of fixed size, small enough for every task to hold.

A table may take in a hash that was never added, if it shares a bit with one that was, but it never
misses one. So it can pick rows that an exact step looks at again, whatever the size of the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bit_table(hashes: DataFrame, bits: int) -> np.ndarray:
    """The table of the only column of ``hashes``; ``bits`` is a power of two. The driver gets at most ``bits / 64`` rows."""
    slot = F.col(hashes.columns[0]).bitwiseAND(bits - 1).alias("slot")
    marks = F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")
    found = hashes.select(slot).groupBy(F.expr("slot div 64").alias("at")).agg(marks).toArrow()
    table = np.zeros(bits // 64, np.uint64)
    table[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def holds(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of some unsigned hashes the table may hold."""
    slot = hashes & np.uint64(len(table) * 64 - 1)
    return (table[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
