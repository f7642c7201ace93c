"""Access to the UTF-8 bytes of Arrow text columns as numpy arrays, without Python strings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Text that one vectorised step works on; longer documents form a step of their own.
STEP_BYTES = 1 << 19


#: Rows are handed to Python in batches of about this size, so that long texts don't fill a worker's memory.
BATCH_BYTES = 4 << 20


def bounded_batches(spark: SparkSession) -> None:
    """Limit Arrow batches by their size in bytes, in this session, unless a limit is set already."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name).startswith(str((1 << 31) - 1)):  # the default: no limit
        spark.conf.set(name, str(BATCH_BYTES))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of the key's decimal text, modulo ``folds`` (a null key: fold 0)."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(0))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary array one after another, and where each value starts; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    content = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return content[starts[0] : starts[-1]], starts - starts[0]


def steps(starts: np.ndarray, limit: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts hold about ``limit`` bytes together, at least one row each."""
    row, rows = 0, len(starts) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + limit, "right")) - 1)
        yield row, end
        row = end


def runs(data: np.ndarray, starts: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Runs of the bytes marked ``inside``, none across texts: where each begins, and their content."""
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = starts[1:-1][starts[1:-1] < len(data)]
    opens[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= opens[1:] | ~inside[1:]
    at = np.flatnonzero(opens)
    offsets = np.concatenate([[0], np.cumsum(np.flatnonzero(closes) + 1 - at)])
    return at, pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
