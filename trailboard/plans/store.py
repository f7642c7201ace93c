"""The daily summary store shared by runs of the two jobs.

Layout under one root folder:

* ``camera_daily/log_date=.../`` - per day and camera, the 100 best sessions;
* ``user_daily/log_date=.../``   - per day and user, the 10 best sessions;
* ``manifest/``                  - (job, log_date, committed_at) rows.

A day's summary is written with dynamic partition overwrite (only that day
is replaced), and its manifest row is appended only after the write has
committed. A crash between the two leaves the day unprocessed, so the next
run recomputes it instead of trusting a half-written summary. A day without
valid rows is stored as a marker row, so it still counts as processed and a
recompute still replaces an older, non-empty version.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from trailboard.plans.storage import overwrite_partitions, path_exists, read_table, stored_partitions

CAMERA_DAILY_SCHEMA = StructType(
    [
        StructField("camera_id", ShortType()),
        StructField("rank", IntegerType()),
        StructField("session_id", StringType()),
        StructField("avg_pics", FloatType()),
        StructField("log_date", DateType()),
    ]
)

USER_DAILY_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("rank", IntegerType()),
        StructField("session_id", StringType()),
        StructField("nb_pics", LongType()),
        StructField("log_date", DateType()),
    ]
)

MANIFEST_SCHEMA = StructType(
    [
        StructField("job", StringType()),
        StructField("log_date", DateType()),
        StructField("committed_at", TimestampType()),
    ]
)

# Per job: folder, schema, and whether a day's rows are gathered into one file.
# A camera day holds at most 256 x 100 rows, so one file per day is cheap and
# makes later reads fast; a user day holds up to 10 rows per user and grows
# with the data, so it is written straight from the tasks that ranked it.
TABLES = {
    "camera_top100": ("camera_daily", CAMERA_DAILY_SCHEMA, True),
    "user_top10": ("user_daily", USER_DAILY_SCHEMA, False),
}


class SummaryStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _table(self, job: str) -> tuple[str, StructType]:
        folder, schema, _ = TABLES[job]
        return os.path.join(self.root, folder), schema

    @property
    def manifest_path(self) -> str:
        return os.path.join(self.root, "manifest")

    def _dates_frame(self, dates) -> DataFrame:
        return self.spark.createDataFrame([(d,) for d in sorted(set(dates))], "log_date date")

    def write(self, job: str, summary: DataFrame, dates, committed_at: DataFrame | None = None) -> None:
        """Replace the summaries of ``dates`` with ``summary``, then record the dates as processed.

        ``committed_at`` optionally gives (log_date, committed_at) for the
        manifest; by default the current time is recorded.
        """
        dates = sorted(set(dates))
        if not dates:
            return
        path, schema = self._table(job)
        rows = summary.where(F.col("log_date").isin(dates)).select(*schema.fieldNames())
        overwrite_partitions(rows, path, ["log_date"], self._dates_frame(dates), cluster=TABLES[job][2])
        self.record(job, dates, committed_at)

    def record(self, job: str, dates, committed_at: DataFrame | None = None) -> None:
        """Append manifest rows; called only after the summaries committed."""
        frame = self._dates_frame(dates)
        if committed_at is None:
            frame = frame.withColumn("committed_at", F.current_timestamp())
        else:
            frame = frame.join(committed_at.select("log_date", "committed_at"), "log_date", "left").withColumn(
                "committed_at", F.coalesce(F.col("committed_at"), F.current_timestamp())
            )
        frame.select(F.lit(job).alias("job"), "log_date", "committed_at").coalesce(1).write.mode(
            "append"
        ).parquet(self.manifest_path)

    def manifest(self) -> DataFrame:
        if not path_exists(self.spark, self.manifest_path):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)

    def processed(self, job: str) -> list[dt.date]:
        """Dates of ``job`` with a committed summary that is still there (the manifest is one small row per run date).

        A day is done again by deleting its partition. Days without uploads keep theirs, with a marker row.
        """
        if not path_exists(self.spark, self.manifest_path):
            return []
        rows = self.manifest().where(F.col("job") == job).select("log_date").distinct().collect()
        stored = stored_partitions(self.spark, self._table(job)[0], "log_date")
        return sorted(r[0] for r in rows if r[0].isoformat() in stored)

    def load(self, job: str, dates) -> DataFrame:
        """Stored summary rows of ``dates``; the date filter prunes to those partitions."""
        path, schema = self._table(job)
        return read_table(self.spark, path, schema, "rank").where(F.col("log_date").isin(sorted(set(dates))))
