"""Document fingerprints from closed syncmers.

A closed syncmer is a string of fixed length whose least inner substring lies at one of its edges.
Whether a string is one depends on nothing around it, so an edit changes only the anchors that it
touches and equal passages have the same anchors in any document. A fingerprint keeps the anchors
with the least hashes, each with its approximate position; two fingerprints are alike in as far as
they share anchors whose positions are shifted by about the same distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from trailboard.llm.batches import steps, utf8
from trailboard.llm.rolling import between, prefixes, sliding_minimum, windows

#: Bytes of an anchor and of its inner substrings.
ANCHOR, INNER = 16, 6
#: Anchors in a fingerprint, at most, and the bytes that one unit of position stands for.
KEPT, BLOCK = 48, 16
_ENTRY = np.dtype([("hash", ">u4"), ("block", ">u2")])


def syncmers(data: np.ndarray) -> np.ndarray:
    """Positions of the closed syncmers of a byte string."""
    inner = windows(data, INNER)
    width = ANCHOR - INNER + 1
    least = sliding_minimum(inner, width)
    return np.flatnonzero((inner[: len(least)] == least) | (inner[width - 1 :] == least))


def _fingerprint(hashes: np.ndarray, positions: np.ndarray) -> str:
    least, first = np.unique(hashes, return_index=True)
    entries = np.empty(min(KEPT, len(least)), _ENTRY)
    entries["hash"] = least[:KEPT]
    entries["block"] = (positions[first[:KEPT]] // BLOCK) & 0xFFFF
    return entries.tobytes().hex()


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """Fingerprint of a text as hexadecimal digits; equal texts have equal ones, a null or empty text an empty one.

    A text without an anchor, shorter than a few words, is its own single anchor.
    """
    data, starts = utf8(text)
    found = []
    for row, end in steps(starts):
        own, edges = data[starts[row] : starts[end]], starts[row : end + 1] - starts[row]
        at, sums = syncmers(own), prefixes(own)
        at = at[np.searchsorted(edges, at, "right") == np.searchsorted(edges, at + ANCHOR - 1, "right")]  # within one text
        hashes = (between(sums, at, at + ANCHOR) >> np.uint64(32)).astype(np.uint32)
        bounds = np.searchsorted(at, edges)
        whole = (between(sums, edges[:-1], edges[1:]) >> np.uint64(32)).astype(np.uint32)
        for k in range(end - row):
            a, b = bounds[k], bounds[k + 1]
            if a < b:
                found.append(_fingerprint(hashes[a:b], at[a:b] - edges[k]))
            else:
                found.append(_fingerprint(whole[k : k + 1], np.zeros(1, np.int64)) if edges[k] < edges[k + 1] else "")
    return pa.array(found, pa.string())


def _likeness(one: str, other: str) -> float:
    if one == other:
        return 1.0
    a, b = np.frombuffer(bytes.fromhex(one), _ENTRY), np.frombuffer(bytes.fromhex(other), _ENTRY)
    together = np.union1d(a["hash"], b["hash"])[: max(len(a), len(b))]
    _, i, j = np.intersect1d(a["hash"], b["hash"], assume_unique=True, return_indices=True)
    both = a["hash"][i] <= together[-1]
    if not both.any():
        return 0.0
    shift = a["block"][i][both].astype(int) - b["block"][j][both]
    aligned = np.abs(shift - np.median(shift)) <= max(2, len(shift) // 8)
    return float(aligned.sum() / len(together))


@F.arrow_udf(DoubleType())
def likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """Estimated share of common anchors of two texts (0 to 1) from their fingerprints; null counts as empty."""
    pairs = zip(one.to_pylist(), other.to_pylist(), strict=True)
    return pa.array([_likeness(a or "", b or "") for a, b in pairs], pa.float64())
