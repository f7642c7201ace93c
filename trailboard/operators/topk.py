"""Top-k per key with the leaderboards' total orders.

Every ranking here is ``row_number() <= k`` over a window whose order is
total (ties broken down to the session id), so the result is deterministic
and a daily top-k followed by a window top-k equals the window top-k of all
entries. Spark plans ``row_number() <= k`` with a partial WindowGroupLimit
before the shuffle: each task forwards at most k rows per key, which keeps a
hot camera or user from landing whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailboard.operators.lineage import checkpointed

CAMERA_K = 100
USER_K = 10


def _ranked(entries: DataFrame, keys: list[str], order: list[Column], k: int | None) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = entries.withColumn("rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= F.lit(k))
    return ranked


def camera_day_order() -> list[Column]:
    return [F.col("avg_pics").desc(), F.col("session_id").asc()]


def camera_window_order(as_of: dt.date | Column) -> list[Column]:
    """Average desc, then ``as_of`` before the other days, then older days first, then session."""
    today = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return [
        F.col("avg_pics").desc(),
        (F.col("log_date") == today).desc(),
        F.col("log_date").asc(),
        F.col("session_id").asc(),
    ]


def user_order() -> list[Column]:
    return [F.col("nb_pics").desc(), F.col("session_id").asc()]


def camera_daily_top(session_avg: DataFrame, k: int = CAMERA_K) -> DataFrame:
    """Per (log_date, camera_id), the k best sessions; zero averages kept."""
    return _ranked(session_avg, ["log_date", "camera_id"], camera_day_order(), k).select(
        "log_date", "camera_id", F.col("rank").cast("int").alias("rank"), "session_id", "avg_pics"
    )


def user_daily_top(session_sum: DataFrame, k: int = USER_K) -> DataFrame:
    """Per (log_date, user_id), the k sessions with the most pictures; zero sums kept."""
    return _ranked(session_sum, ["log_date", "user_id"], user_order(), k).select(
        "log_date", "user_id", F.col("rank").cast("int").alias("rank"), "session_id", "nb_pics"
    )


def camera_window_rank(
    entries: DataFrame, as_of: dt.date | Column, k: int | None = None, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Rank (camera_id, log_date, session_id, avg_pics) entries of one window per camera.

    ``keys`` adds leading partition keys, e.g. ``as_of`` when many windows are ranked at once
    (then ``as_of`` is a column).
    """
    return _ranked(entries, [*keys, "camera_id"], camera_window_order(as_of), k)


def rank_all_few_keys(entries: DataFrame, keys: list[str], order: list[Column], partitions: int | None = None) -> DataFrame:
    """Full ``row_number`` per key (column ``rank``) that stays balanced when one key holds most rows.

    ``Window.partitionBy(key)`` would sort all entries of a key in one task.
    Instead the entries are range-partitioned on (key, order) and sorted
    within each slice, so a hot key is spread over many contiguous slices.
    ``monotonically_increasing_id`` then numbers the rows of each slice in
    that order. The slices are checkpointed once (to the shared checkpoint
    folder), so the two reads below see the same slices even if an executor
    is lost. A row's rank is its position within its slice's run of the key
    plus the rows of that key in earlier slices; that offset table has one
    row per (slice, key), which with few keys (camera ids are 0..255) is
    small and broadcast. The order must be total for ranks to be
    deterministic.
    """
    spark = entries.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [*[F.col(k) for k in keys], *order]
    sliced = checkpointed(
        entries.repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .select("*", F.spark_partition_id().alias("_slice"), F.monotonically_increasing_id().alias("_pos"))
    )
    runs = sliced.groupBy("_slice", *keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(
        "_slice", *keys, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return (
        sliced.join(F.broadcast(offsets), ["_slice", *keys])
        .withColumn("rank", (F.col("_pos") - F.col("_first") + 1 + F.col("_offset")).cast("long"))
        .drop("_slice", "_pos", "_first", "_offset")
    )


def camera_window_rank_all(entries: DataFrame, as_of: dt.date | Column) -> DataFrame:
    """Every window entry ranked per camera (see :func:`rank_all_few_keys`)."""
    return rank_all_few_keys(entries, ["camera_id"], camera_window_order(as_of))


def camera_window_top(entries: DataFrame, as_of: dt.date, k: int = CAMERA_K) -> DataFrame:
    """Per camera, the first k entries with a positive average (bag union of the days)."""
    positive = entries.where(F.col("avg_pics") > 0)
    return camera_window_rank(positive, as_of, k).select(
        "camera_id", F.col("rank").cast("int").alias("rank"), "log_date", "session_id", "avg_pics"
    )


def user_window_entries(entries: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Set union of the days: equal (user, session, sum) from different days count once."""
    return entries.select(*keys, "user_id", "session_id", "nb_pics").distinct()


def user_window_rank(distinct: DataFrame, k: int = USER_K, keys: tuple[str, ...] = ()) -> DataFrame:
    """The first k of the distinct (session, sum) entries of each user; other columns stay."""
    return _ranked(distinct, [*keys, "user_id"], user_order(), k)


def user_window_top(entries: DataFrame, k: int = USER_K, keys: tuple[str, ...] = (), in_order: bool = False) -> DataFrame:
    """Per user, the first k distinct (session, sum) entries; zeros included.

    With ``in_order`` the shuffle that brings a user's entries together also deals the users out
    by (keys, user), so sorting the result, or lines made from it, needs no other shuffle.
    """
    distinct = user_window_entries(entries, keys)
    if in_order:
        distinct = distinct.repartitionByRange(*keys, "user_id")
    return user_window_rank(distinct, k, keys).select(
        *keys, "user_id", F.col("rank").cast("int").alias("rank"), "session_id", "nb_pics"
    )
