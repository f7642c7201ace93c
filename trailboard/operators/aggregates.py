"""Per-day aggregates of upload rows.

All of these are plain grouped aggregations, so Spark plans them as a
partial aggregate before the shuffle and a final one after it: the shuffle
carries one row per group and task, never the raw uploads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailboard.functions.fields import NIL_UUID


def without_nil_user(rows: DataFrame) -> DataFrame:
    """The user reports leave out the nil id; camera statistics keep it."""
    return rows.where(F.col("user_id") != F.lit(NIL_UUID))


def camera_session_avg(rows: DataFrame) -> DataFrame:
    """Per (log_date, camera_id, session_id): rows, total pictures and FLOAT average.

    Uploads with 0 pictures count in ``rows``. A session in two daily logs
    gives two entries; averages are never merged across days.
    """
    return (
        rows.groupBy("log_date", "camera_id", "session_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("nb_pics").cast("long").alias("total"))
        .withColumn("avg_pics", (F.col("total") / F.col("rows")).cast("float"))
    )


def user_session_sum(rows: DataFrame) -> DataFrame:
    """Per (log_date, user_id, session_id) of a non-nil user: rows and the true picture sum."""
    return (
        without_nil_user(rows)
        .groupBy("log_date", "user_id", "session_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("nb_pics").cast("long").alias("nb_pics"))
    )


def camera_usage_daily(rows: DataFrame) -> DataFrame:
    """Per (log_date, camera_id): uploads, distinct sessions and users, pictures."""
    return rows.groupBy("log_date", "camera_id").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.sum("nb_pics").cast("long").alias("pics"),
    )


def camera_usage_rollup(rows: DataFrame) -> DataFrame:
    """Uploads and pictures at (date, camera), (date) and grand-total level, one result."""
    level = (
        F.when(F.grouping_id() == 0, F.lit("date_camera"))
        .when(F.grouping_id() == 1, F.lit("date"))
        .otherwise(F.lit("total"))
    )
    return (
        rows.rollup("log_date", "camera_id")
        .agg(
            F.count(F.lit(1)).alias("uploads"),
            F.sum("nb_pics").cast("long").alias("pics"),
            level.alias("level"),
        )
        .select("level", "log_date", "camera_id", "uploads", "pics")
    )


def camera_pics_histogram(rows: DataFrame) -> DataFrame:
    """Per camera, how many uploads reported each picture count."""
    return rows.groupBy("camera_id", "nb_pics").agg(F.count(F.lit(1)).alias("uploads"))


def session_summary(rows: DataFrame) -> DataFrame:
    """Per (log_date, session_id): uploads, players, cameras, pictures and the largest single count."""
    return rows.groupBy("log_date", "session_id").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.count_distinct("user_id").alias("players"),
        F.count_distinct("camera_id").alias("cameras"),
        F.sum("nb_pics").cast("long").alias("pics"),
        F.max("nb_pics").alias("max_pics"),
    )
