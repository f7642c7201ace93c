"""Both leaderboard reports of every day, kept right while log text files drop into an inbox folder.

Spark reads each new file of the folder once, so every delivery lands in a numbered folder of its own:
``<inbox>/<number>/<path of the log>``. Numbers grow with arrival; of several deliveries of one path the
last counts. A file is read whole in one micro-batch, so a version counts only with all its lines.

A batch stores small per-file sums, refreshes the daily summaries of the log dates it touched, and then
replaces the reports whose seven days hold one of these dates. All other reports stay as they are.
"""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailboard.functions.dates import WINDOW_DAYS, window_dates
from trailboard.plans import jobs
from trailboard.sources.textlogs import SCHEME, empty_files, path_key
from trailboard.streaming.leaderboard import StreamState, process_batch

_JOBS = (jobs.CAMERA, jobs.USER)


def _delivery(path: Column, arrived_at: Column, inbox: str) -> list[Column]:
    """Number, log path and arrival of a file, from its path without scheme."""
    below = F.substring(path, len(re.sub(SCHEME, "", inbox).rstrip("/")) + 2, 1 << 30)
    number = F.substring_index(below, "/", 1)
    return [number.cast("long").alias("file_id"), F.substr(below, F.length(number) + 2).alias("file_path"), arrived_at.alias("arrived_at")]


def inbox_lines(spark: SparkSession, inbox: str, files_per_batch: int = 256) -> DataFrame:
    """A stream of the lines of all files in ``inbox``, each with the delivery it belongs to."""
    lines = (
        spark.readStream.option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")  # corrected logs may keep an old modification time
        .text(inbox)
    )
    own = _delivery(path_key(F.col("_metadata.file_path"), True), F.col("_metadata.file_modification_time"), inbox)
    return lines.select(*own, F.lit(1).alias("line_no"), F.col("value").alias("line"))


class LiveReports:
    """The reports of both jobs for every day from ``start`` to ``end``, below one folder with all their state."""

    def __init__(self, spark: SparkSession, inbox: str, root: str, start: dt.date, end: dt.date):
        self.spark, self.inbox, self.start, self.end = spark, inbox, start, end
        self.state = StreamState(spark, os.path.join(root, "state"))
        self.reports, self.checkpoint = os.path.join(root, "reports"), os.path.join(root, "checkpoint")

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch and replace the reports that it changes."""
        # Empty files have no lines, so they are found in the folder itself. They count from when they are seen.
        known = self.state.files().where(F.col("batch_id") != batch_id)  # a batch may run again
        empty = empty_files(self.spark, self.inbox)
        new = empty.select(*_delivery(F.col("file_path"), F.col("arrived_at"), self.inbox)).join(known, "file_id", "left_anti")
        batch = lines.unionByName(new, allowMissingColumns=True)
        touched = process_batch(self.state, batch, batch_id, tuple(job.name for job in _JOBS), whole_files=True)
        days = sorted({d + dt.timedelta(days=k) for d in touched for k in range(WINDOW_DAYS)})
        for job in _JOBS:
            have = set(self.state.store.processed(job.name))
            whole = [d for d in days if self.start <= d <= self.end and have.issuperset(window_dates(d))]
            for k in range(0, len(whole), WINDOW_DAYS):
                lines = jobs.report_lines(self.state.store, job, whole[k : k + WINDOW_DAYS], in_order=True)
                jobs.write_reports(lines, job, self.reports)

    def run(self, files_per_batch: int = 256, available_now: bool = True) -> StreamingQuery:
        """Follow the inbox; with ``available_now`` take in what is there and stop. A restart goes on where it ended."""
        writer = inbox_lines(self.spark, self.inbox, files_per_batch).writeStream.foreachBatch(self.add).option("checkpointLocation", self.checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

    def lines(self) -> DataFrame:
        """All current reports: ``report, as_of, id, line``."""
        days = [self.start + dt.timedelta(days=k) for k in range((self.end - self.start).days + 1)]
        found = [
            jobs.read_reports(self.spark, job, self.reports, days).select(F.lit(job.name).alias("report"), "as_of", F.col(job.key).cast("string").alias("id"), "line")
            for job in _JOBS
        ]
        return found[0].unionByName(found[1])
