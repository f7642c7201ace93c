"""Leaderboards and line counts kept current while log files keep arriving.

The input is a stream of *deliveries*: for each delivered file one header
row (``line_no`` null) and one row per text line, all carrying ``file_id``,
``file_path`` and ``arrived_at``. The header row makes an empty file visible,
so a delivery with no lines still replaces an older version of its path, and
its ``line_count`` tells when all lines are there. The rows of a large
delivery may spread over several input files and micro-batches, in any order.

Each micro-batch (``foreachBatch``):

1. appends what it holds of each file (its *piece*) to a table of pieces;
2. parses the batch's lines once and stores *per-file partial aggregates*
   (camera: rows and picture total per session; user: picture sum per
   session; counts of valid and rejected lines);
3. for the log dates the batch touched, picks each path's effective version
   from all complete versions seen so far and recomputes those dates' daily summaries
   and line counts from the partials of all pieces of effective files.

Every table written by a batch is partitioned by ``log_date`` and
``batch_id``, and the batch's partitions are overwritten, so a batch replayed
after a crash rewrites the same rows instead of adding them again. A piece
delivered again in a later batch (it starts at the same line) counts once.
Together with the stream checkpoint this means a restart never counts a file
twice. Because "effective" is decided from all versions seen, the result does
not depend on the order in which files arrive.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from trailboard.functions.dates import log_date_of_path, window_dates
from trailboard.functions.fields import NIL_UUID
from trailboard.operators import topk
from trailboard.plans.jobs import CAMERA, USER
from trailboard.plans.storage import overwrite_partitions, read_table
from trailboard.plans.store import SummaryStore
from trailboard.sources.lines import classify, typed_rows

DELIVERY_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_path", StringType()),
        StructField("arrived_at", TimestampType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
        StructField("line_count", LongType()),
    ]
)

_PIECES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_path", StringType()),
        StructField("arrived_at", TimestampType()),
        StructField("log_date", DateType()),
        StructField("line_count", LongType()),
        StructField("first_line", IntegerType()),
        StructField("lines", LongType()),
        StructField("batch_id", LongType()),
    ]
)
_CAMERA_PARTS = StructType(
    [
        StructField("file_id", LongType()),
        StructField("log_date", DateType()),
        StructField("camera_id", ShortType()),
        StructField("session_id", StringType()),
        StructField("rows", LongType()),
        StructField("total", LongType()),
        StructField("batch_id", LongType()),
    ]
)
_USER_PARTS = StructType(
    [
        StructField("file_id", LongType()),
        StructField("log_date", DateType()),
        StructField("user_id", StringType()),
        StructField("session_id", StringType()),
        StructField("nb_pics", LongType()),
        StructField("batch_id", LongType()),
    ]
)
_FILE_COUNTS = StructType(
    [
        StructField("file_id", LongType()),
        StructField("log_date", DateType()),
        StructField("valid", LongType()),
        StructField("rejected", LongType()),
        StructField("batch_id", LongType()),
    ]
)
#: What a stream can keep current; each job may ask for less.
DAILY_COUNTS = "daily_counts"
RESULTS = (CAMERA.name, USER.name, DAILY_COUNTS)
DAILY_COUNTS_SCHEMA = StructType(
    [
        StructField("valid", LongType()),
        StructField("rejected", LongType()),
        StructField("log_date", DateType()),
    ]
)


def delivery_stream(spark: SparkSession, inbox: str, files_per_batch: int = 8) -> DataFrame:
    """Deliveries landing as Parquet files in ``inbox``, read as a stream."""
    return (
        spark.readStream.schema(DELIVERY_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(inbox)
    )


class StreamState:
    """Tables the streaming jobs keep under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.store = SummaryStore(spark, os.path.join(root, "store"))

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def read(self, name: str, schema: StructType, marker: str) -> DataFrame:
        return read_table(self.spark, self.path(name), schema, marker)

    def daily_counts(self) -> DataFrame:
        return self.read(DAILY_COUNTS, DAILY_COUNTS_SCHEMA, "valid")

    def files(self) -> DataFrame:
        """``(file_id, batch_id)`` of every piece of a file taken in so far."""
        return self.read("pieces", _PIECES, "file_id").select("file_id", "batch_id")

    def unfinished_files(self) -> DataFrame:
        """``(file_id, file_path, line_count, lines)`` of files with fewer or more lines than their header says.

        A file whose header is still to come has no ``line_count`` and is listed too.
        """
        pieces = _distinct_pieces(self.read("pieces", _PIECES, "file_id"))
        files = pieces.groupBy("file_id", "file_path").agg(F.max("line_count").alias("line_count"), F.sum("lines").alias("lines"))
        return files.where(~F.col("line_count").eqNullSafe(F.col("lines")))


def _write_batch_part(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into partitions (log_date, batch_id).

    A replayed batch overwrites exactly its own partitions; refreshing a date
    reads only that date's partitions, so the work per batch does not grow
    with the number of batches already processed.
    """
    overwrite_partitions(
        df.withColumn("batch_id", F.lit(batch_id).cast("long")), path, ["log_date", "batch_id"], cluster=False
    )


def process_batch(state: StreamState, batch: DataFrame, batch_id: int, results: tuple[str, ...] = RESULTS, whole_files: bool = False) -> list[dt.date]:
    """Add one micro-batch to the tables of ``state``, refresh ``results`` of the dates it touched and return these.

    With ``whole_files`` each file has all its lines in one batch, and only empty files need a header row.
    """
    named = batch.withColumn("log_date", log_date_of_path(F.col("file_path"))).where(F.col("log_date").isNotNull())
    # The micro-batch feeds several writes; keep its parsed fields, without the text, instead of reading and parsing it for each.
    parsed = classify(named).drop("line", "n_fields").persist()
    pieces = parsed.groupBy("file_id", "file_path", "arrived_at", "log_date").agg(
        (F.count("line_no") if whole_files else F.max("line_count")).alias("line_count"), F.min("line_no").alias("first_line"), F.count("line_no").alias("lines")
    )
    touched = sorted(r.log_date for r in parsed.select("log_date").distinct().collect())
    _write_batch_part(pieces, state.path("pieces"), batch_id)

    lines = parsed.where(F.col("line_no").isNotNull())
    rows = typed_rows(lines)
    if CAMERA.name in results:
        sessions = rows.groupBy("file_id", "log_date", "camera_id", "session_id").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("nb_pics").cast("long").alias("total")
        )
        _write_batch_part(sessions, state.path("camera_parts"), batch_id)
    if USER.name in results:
        sums = (
            rows.where(F.col("user_id") != NIL_UUID)
            .groupBy("file_id", "log_date", "user_id", "session_id")
            .agg(F.sum("nb_pics").cast("long").alias("nb_pics"))
        )
        _write_batch_part(sums, state.path("user_parts"), batch_id)
    if DAILY_COUNTS in results:
        counts = lines.groupBy("file_id", "log_date").agg(
            F.count(F.when(~F.col("is_empty") & F.col("reason").isNull(), 1)).alias("valid"),
            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
        )
        _write_batch_part(counts, state.path("file_counts"), batch_id)
    parsed.unpersist()
    if touched:
        _refresh_dates(state, touched, results)
    return touched


def _distinct_pieces(pieces: DataFrame) -> DataFrame:
    """Of pieces of a file that start at the same line, the longest, then the earliest."""
    best = F.max(F.struct("lines", (-F.col("batch_id")).alias("earliest"))).alias("best")
    return (
        pieces.groupBy("file_id", "file_path", "first_line")
        .agg(best, F.max("line_count").alias("line_count"))
        .select("file_id", "file_path", "line_count", F.col("best.lines").alias("lines"), (-F.col("best.earliest")).alias("batch_id"))
    )


def _effective(pieces: DataFrame) -> DataFrame:
    """(file_id, batch_id) of all ``pieces`` of each path's effective version among the complete ones seen.

    A version whose lines are not all there yet leaves the one before it in effect.
    """
    own = _distinct_pieces(pieces)
    complete = own.groupBy("file_id").agg(F.max("line_count").alias("line_count"), F.sum("lines").alias("lines")).where("lines = line_count")
    winners = pieces.join(complete, "file_id", "left_semi").groupBy("file_path").agg(F.max(F.struct("arrived_at", "file_id")).alias("v"))
    return own.select("file_id", "batch_id").join(winners.select(F.col("v.file_id").alias("file_id")), "file_id")


def _refresh_dates(state: StreamState, dates: list[dt.date], results: tuple[str, ...]) -> None:
    """Recompute ``results`` of ``dates`` from the partials of effective files.

    The list of these files is made once, before the partials are read. Its size is then known, so
    Spark sends a short list to the partials instead of shuffling them to meet it.
    """
    pieces = state.read("pieces", _PIECES, "file_id").where(F.col("log_date").isin(dates)).persist()
    eff = _effective(pieces).persist()
    try:
        eff.count()
        _refresh_results(state, eff, dates, results)
    finally:  # a later batch must not find the old list
        eff.unpersist()
        pieces.unpersist()


def _refresh_results(state: StreamState, eff: DataFrame, dates: list[dt.date], results: tuple[str, ...]) -> None:
    def partials(name: str, schema: StructType) -> DataFrame:
        return state.read(name, schema, "file_id").where(F.col("log_date").isin(dates)).join(eff, ["file_id", "batch_id"])

    if CAMERA.name in results:
        cam = (
            partials("camera_parts", _CAMERA_PARTS)
            .groupBy("log_date", "camera_id", "session_id")
            .agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
            .withColumn("avg_pics", (F.col("total") / F.col("rows")).cast("float"))
        )
        state.store.write(CAMERA.name, topk.camera_daily_top(cam), dates)
    if USER.name in results:
        usr = (
            partials("user_parts", _USER_PARTS)
            .groupBy("log_date", "user_id", "session_id")
            .agg(F.sum("nb_pics").alias("nb_pics"))
        )
        state.store.write(USER.name, topk.user_daily_top(usr), dates)
    if DAILY_COUNTS in results:
        touched = state.spark.createDataFrame([(d,) for d in dates], "log_date date")
        # Dates whose effective files are all empty count no line.
        counts = (
            touched.join(partials("file_counts", _FILE_COUNTS), "log_date", "left")
            .groupBy("log_date")
            .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("valid", "rejected")])
        )
        overwrite_partitions(counts.select("valid", "rejected", "log_date"), state.path(DAILY_COUNTS), ["log_date"], touched)


def run_stream(
    deliveries: DataFrame, state: StreamState, checkpoint: str, available_now: bool = True, results: tuple[str, ...] = RESULTS
):
    """Start the streaming job; with ``available_now`` it processes what is there and stops.

    ``results`` names what is kept current; a checkpoint and its state must always be used with the same.
    """
    writer = deliveries.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: process_batch(state, df, batch_id, results)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_lines(state: StreamState, job: str, as_of: dt.date) -> DataFrame:
    """Report lines from the streamed daily summaries; window dates without files add nothing."""
    spec = CAMERA if job == CAMERA.name else USER
    return spec.lines(state.store.load(spec.name, window_dates(as_of)), as_of)
