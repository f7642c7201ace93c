"""Read a folder of delivered text log files as the ``log_files`` / ``log_lines`` tables.

Upload nodes drop headerless text files named ``safari-sessions-YYYYMMDD.log``
into a folder tree (e.g. ``inbox/<node>/``). This source turns such a tree
into the same two tables the rest of the library reads:

* ``log_files``: one row per file, empty files included; ``file_path`` is
  the path without scheme, ``arrived_at`` the modification time and
  ``file_id`` a hash of both, so a re-delivered path is a new version;
* ``log_lines``: one row per text line (``\\n``, ``\\r\\n`` or ``\\r``), with its
  1-based ``line_no`` in the file.

Line numbers without a per-file task: a large file is read as many splits
in parallel. Within a split rows keep file order, and
``monotonically_increasing_id`` numbers them consecutively; a line's number
is its position in its split plus the line count of the file's earlier
splits. Those counts have one row per split, and the join with them is left
to the planner (broadcast when small). Delivered files are never changed in
place (a correction is a new delivery), which keeps the numbering stable
between the two reads of a file.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from trailboard.functions.dates import log_file_name
from trailboard.sources.tables import RUN_HISTORY_SCHEMA, LogTables


def _reader(spark: SparkSession, dates: Iterable[dt.date] | None) -> DataFrameReader:
    """A reader of a folder tree; with ``dates``, of the log files named for these dates alone."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if dates is None:
        return reader
    # The name of no file, "-", keeps the pattern valid when there are no dates.
    return reader.option("pathGlobFilter", "{" + ",".join(["-", *map(log_file_name, sorted(dates))]) + "}")


def _file_id(path, mtime):
    return F.xxhash64(path, mtime)


# Scheme and authority of a file URI ("file:", "file://", "hdfs://host:port").
SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?"


def path_key(uri: Column, encoded: bool) -> Column:
    """The file's path without scheme or authority, percent-decoding it when ``encoded``.

    Spark spells one file differently in its file listing (plain), in
    ``_metadata.file_path`` and in ``inputFiles()`` (URL-encoded, ``file:///``);
    this form is the same for all three. A literal ``+`` is kept.
    """
    plain = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))) if encoded else uri
    return F.regexp_replace(plain, SCHEME, "")


def _zero_length_files(spark: SparkSession, uris: list[str]) -> list[tuple[str, int]]:
    """(uri, modification time in ms) of files that Spark's scans skip because they are empty."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for uri in uris:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        out.append((uri, int(path.getFileSystem(conf).getFileStatus(path).getModificationTime())))
    return out


def empty_files(spark: SparkSession, folder: str, dates: Iterable[dt.date] | None = None) -> DataFrame:
    """(file_path, arrived_at) of the zero-length files under ``folder`` (of ``dates``), which scans leave out.

    They are the difference between a scan's list of files and the files it finds, and are stat'ed one by one.
    """
    scan = _reader(spark, dates).format("binaryFile").load(folder)
    sized = scan.select(path_key(F.col("path"), False).alias("file_path"))
    every = spark.createDataFrame([(u,) for u in scan.inputFiles()], "uri string")
    keyed = every.select("uri", path_key(F.col("uri"), True).alias("file_path"))
    uris = [r.uri for r in keyed.join(sized, "file_path", "left_anti").collect()]
    found = spark.createDataFrame(_zero_length_files(spark, uris), "uri string, mtime long")
    return found.select(path_key(F.col("uri"), True).alias("file_path"), F.timestamp_millis("mtime").alias("arrived_at"))


def list_log_files(spark: SparkSession, folder: str, dates: Iterable[dt.date] | None = None) -> DataFrame:
    """(file_id, file_path, arrived_at) for every file under ``folder`` (of ``dates``), empty files included.

    Non-empty files and their modification times come from a distributed
    listing (``binaryFile`` without its content column reads no bytes).
    Empty files are added, as an empty delivery still marks its date as delivered.
    """
    scan = _reader(spark, dates).format("binaryFile").load(folder)
    sized = scan.select(path_key(F.col("path"), False).alias("file_path"), F.col("modificationTime").alias("arrived_at"))
    listing = sized.unionByName(empty_files(spark, folder, dates))
    return listing.select(_file_id(F.col("file_path"), F.col("arrived_at")).alias("file_id"), "file_path", "arrived_at")


def read_log_lines(spark: SparkSession, folder: str, dates: Iterable[dt.date] | None = None) -> DataFrame:
    """(line_id, file_id, line_no, line) for every line of every file under ``folder`` (of ``dates``)."""
    raw = (
        _reader(spark, dates)
        .text(folder)
        .select(
            path_key(F.col("_metadata.file_path"), True).alias("file_path"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_pos"),
            F.col("value").alias("line"),
        )
        .withColumn("file_id", _file_id(F.col("file_path"), F.col("arrived_at")))
    )
    splits = raw.groupBy("file_id", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("file_id").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_id", "_split", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = raw.join(offsets, ["file_id", "_split"]).select(
        "file_id", (F.col("_pos") - F.col("_first") + 1 + F.col("_before")).cast("int").alias("line_no"), "line"
    )
    return numbered.select(F.xxhash64("file_id", "line_no").alias("line_id"), "file_id", "line_no", "line")


def load_log_folder(
    spark: SparkSession, folder: str, run_history: DataFrame | None = None, dates: Iterable[dt.date] | None = None
) -> LogTables:
    """The input tables of a folder of delivered log files.

    With ``dates``, files are chosen by name, and those of other dates are never opened.
    ``run_history`` defaults to empty: every window date then counts as
    unprocessed unless a summary store says otherwise.
    """
    history = run_history if run_history is not None else spark.createDataFrame([], RUN_HISTORY_SCHEMA)
    return LogTables(
        spark=spark,
        log_files=list_log_files(spark, folder, dates),
        log_lines=read_log_lines(spark, folder, dates),
        run_history=history,
    )
