"""Co-occurrence and connectivity: cameras used together, players who met, player groups.

* Camera pairs: camera ids live in 0..255, so each (day, session) is reduced
  to a 256-bit set (four BIGINT words built with ``bit_or``). Each task then
  adds up the outer products of its sets as one matrix product
  (``X^T X`` over a 0/1 session-by-camera matrix, in numpy), and only the
  256 x 256 counts per task are shuffled. No per-session pair rows exist, so
  a session with many cameras or a camera in most sessions costs nothing extra.
* Player pairs: the pairs themselves are the result. Sessions are cut into
  blocks of at most ``block_size`` players, and each pair of blocks of a
  session meets in its own join key, so one very large session is spread
  over many tasks instead of producing all of its pairs in one.
* Player groups: connected components by minimum-label propagation over the
  user-session graph, repeated until no label changes. Each round's labels
  are checkpointed, which keeps the plan short and lets a lost executor
  recompute only the last round.
"""

from __future__ import annotations

from collections.abc import Iterator

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailboard.operators.components import connected_components
from trailboard.operators.lineage import checkpointed

# The batch function below runs in Python workers; sending this module by value
# means executors need numpy and pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CAMERA_SLOTS = 256
_WORDS = CAMERA_SLOTS // 64
_CHUNK = 1 << 16


def camera_sets(rows: DataFrame) -> DataFrame:
    """One row per (log_date, session_id) with its cameras as four 64-bit words ``w0..w3``."""
    bit = F.expr("shiftleft(CAST(1 AS BIGINT), CAST(camera_id % 64 AS INT))")
    word = (F.col("camera_id") / 64).cast("int")
    words = [F.bit_or(F.when(word == k, bit)).alias(f"w{k}") for k in range(_WORDS)]
    return rows.groupBy("log_date", "session_id").agg(*words).select(
        *[F.coalesce(F.col(f"w{k}"), F.lit(0).cast("long")).alias(f"w{k}") for k in range(_WORDS)]
    )


def _bits(batch: pd.DataFrame) -> np.ndarray:
    words = np.ascontiguousarray(batch[[f"w{k}" for k in range(_WORDS)]].to_numpy(dtype=np.int64))
    as_bytes = words.view(np.uint64).astype("<u8").view(np.uint8)
    return np.unpackbits(as_bytes, axis=1, bitorder="little").astype(np.float32)


def _pair_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    gram = np.zeros((CAMERA_SLOTS, CAMERA_SLOTS), dtype=np.int64)
    for batch in batches:
        for start in range(0, len(batch), _CHUNK):
            x = _bits(batch.iloc[start : start + _CHUNK])
            # float32 is exact here: every count within a chunk is at most _CHUNK < 2**24.
            gram += np.rint(x.T @ x).astype(np.int64)
    a, b = np.triu_indices(CAMERA_SLOTS, k=1)
    counts = gram[a, b]
    keep = counts > 0
    yield pd.DataFrame(
        {"camera_a": a[keep].astype(np.int16), "camera_b": b[keep].astype(np.int16), "sessions": counts[keep]}
    )


def camera_cooccurrence(rows: DataFrame) -> DataFrame:
    """Unordered camera pairs used in a common (log_date, session_id), with the number of such sessions."""
    partial = camera_sets(rows).mapInPandas(
        _pair_counts, "camera_a smallint, camera_b smallint, sessions long"
    )
    return partial.groupBy("camera_a", "camera_b").agg(F.sum("sessions").alias("sessions"))


def session_members(rows: DataFrame) -> DataFrame:
    """Distinct (session_id, user_id): a session counts once whatever the day or number of uploads."""
    return rows.select("session_id", "user_id").distinct()


def players_together(members: DataFrame, block_size: int = 512) -> DataFrame:
    """Unordered user pairs (user_a < user_b) sharing sessions, with the number of shared sessions.

    ``members`` feeds the session sizes and both sides of the block join, so it
    is checkpointed once (to the shared checkpoint folder) instead of being
    recomputed from the logs for each use.
    """
    members = checkpointed(members)
    sizes = members.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("n") / F.lit(block_size))).cast("int")
    placed = members.join(sizes, "session_id").select(
        "session_id",
        "user_id",
        blocks.alias("nb"),
        F.pmod(F.xxhash64("user_id"), blocks).cast("int").alias("block"),
    )
    # Each member meets the members of its own and every later block (left side)
    # and of its own and every earlier block (right side); the join key names the block pair.
    left = placed.select(
        "session_id",
        F.col("block").alias("bl"),
        F.explode(F.sequence(F.col("block"), F.col("nb") - 1)).alias("br"),
        F.col("user_id").alias("u"),
    )
    right = placed.select(
        "session_id",
        F.explode(F.sequence(F.lit(0), F.col("block"))).alias("bl"),
        F.col("block").alias("br"),
        F.col("user_id").alias("v"),
    )
    pairs = left.join(right, ["session_id", "bl", "br"]).where(
        (F.col("bl") < F.col("br")) | (F.col("u") < F.col("v"))
    )
    return pairs.groupBy(
        F.least("u", "v").alias("user_a"), F.greatest("u", "v").alias("user_b")
    ).agg(F.count(F.lit(1)).alias("sessions"))


def connected_groups(members: DataFrame) -> DataFrame:
    """(user_id, group_id, size): group_id is the smallest user id reachable through shared sessions."""
    first = members.groupBy("session_id").agg(F.min("user_id").alias("a"))
    links = members.join(first, "session_id").select("a", F.col("user_id").alias("b")).where("a != b").distinct()
    grouped = connected_components(links).select(F.col("node").alias("user_id"), F.col("component").alias("group_id"))
    labels = members.select("user_id").distinct().join(grouped, "user_id", "left").withColumn("group_id", F.coalesce("group_id", "user_id"))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "group_id").select("user_id", "group_id", "size")
