"""Report lines and the text sinks that write them.

Camera line: ``camera_id|session:avg,...,`` with exactly 100 pairs, padded
with ``nil-uuid:0,``; a camera whose averages are all 0 still gets a line of
padding only. User line: ``user_id|session:nb_pics,...,`` with up to 10
pairs. Every pair ends with a comma.

Lines are built per key from at most k ranked entries (``collect_list`` of a
bounded group), so no group ever grows with the data.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailboard.functions.fields import NIL_UUID
from trailboard.functions.text import float_text, pair_list
from trailboard.operators.topk import CAMERA_K, camera_window_rank
from trailboard.plans.storage import publish_part

CAMERA_PAD = f"{NIL_UUID}:0,"
CAMERA_REPORT_PREFIX = "camera_top100_"
USER_REPORT_PREFIX = "user_top_10_"


def camera_lines_from_ranked(ranked: DataFrame, k: int = CAMERA_K, keys: tuple[str, ...] = ()) -> DataFrame:
    """Lines from window-ranked entries (zeros included, ranked last).

    ``ranked`` holds camera_id, rank, session_id, avg_pics. Entries beyond k or
    with a zero average become padding; the camera itself always gets a line.
    """
    listed = F.when(
        (F.col("rank") <= k) & (F.col("avg_pics") > 0),
        F.struct(F.col("rank"), F.col("session_id"), F.col("avg_pics")),
    )
    grouped = ranked.where(F.col("rank") <= k).groupBy(*keys, "camera_id").agg(
        F.array_sort(F.collect_list(listed)).alias("pairs")
    )
    body = pair_list(F.col("pairs"), "session_id", lambda p: float_text(p["avg_pics"]))
    padding = F.repeat(F.lit(CAMERA_PAD), F.lit(k) - F.size("pairs"))
    return grouped.select(
        *keys,
        "camera_id",
        F.concat(F.col("camera_id").cast("string"), F.lit("|"), body, padding).alias("line"),
    )


def camera_lines(entries: DataFrame, as_of: dt.date, k: int = CAMERA_K) -> DataFrame:
    """One line per camera with an entry in the window of ``as_of``."""
    return camera_lines_from_ranked(camera_window_rank(entries, as_of, k), k)


def user_lines(top: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One line per user from its ranked window entries (user_id, rank, session_id, nb_pics)."""
    grouped = top.groupBy(*keys, "user_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "session_id", "nb_pics"))).alias("pairs")
    )
    body = pair_list(F.col("pairs"), "session_id", lambda p: p["nb_pics"].cast("string"))
    return grouped.select(*keys, "user_id", F.concat(F.col("user_id"), F.lit("|"), body).alias("line"))


def report_name(prefix: str, as_of: dt.date) -> str:
    return f"{prefix}{as_of:%Y%m%d}.txt"


def write_report(lines: DataFrame, path: str, key: str, single_file: bool) -> None:
    """Write ``line`` ascending by ``key`` as text.

    ``single_file`` suits reports with a bounded number of lines (one per camera
    id) and gives one plain file; the user report is range-partitioned by the sort
    and written as a folder of ordered part files instead, so no single task holds
    all users.
    """
    if single_file:
        parts = f"{path}-{uuid.uuid4().hex}"
        lines.repartition(1).sortWithinPartitions(key).select("line").write.text(parts)
        publish_part(lines.sparkSession, parts, path)
    else:
        lines.orderBy(key).select("line").write.mode("overwrite").text(path)


def numbered_text(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of a written report; part files form one text in the order of their names.

    Lines are numbered within each split of a file; the splits, a few for each part, give the offsets.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("_part"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_at"),
        F.col("value").alias("line"),
    )
    splits = lines.groupBy("_part", "_start").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    earlier = Window.orderBy("_part", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    line_no = (F.col("_at") - F.col("_first") + F.col("_before") + 1).alias("line_no")
    return lines.join(offsets, ["_part", "_start"]).select(line_no, "line")


def read_report(spark, path: str, key: str, key_type: str) -> DataFrame:
    """(key, line) rows of a written report; the key is the text before the first ``|``.

    Reading the report back is cheaper than ranking again, and returns
    exactly the lines that were written.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    return lines.select(F.substring_index("line", "|", 1).cast(key_type).alias(key), "line")
