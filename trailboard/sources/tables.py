"""Readers for the three input tables, each with a fixed schema.

``log_files`` has one row per delivered file, ``log_lines`` one row per text
line of a delivered file, ``run_history`` one row per date an earlier job run
touched. Reading with an explicit schema means no inference pass over the
data and a stable column order whatever the writer produced.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from trailboard.plans.storage import path_exists

LOG_FILES_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_path", StringType()),
        StructField("arrived_at", TimestampType()),
    ]
)

LOG_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

RUN_HISTORY_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("job", StringType()),
        StructField("as_of", DateType()),
        StructField("log_date", DateType()),
        StructField("status", StringType()),
        StructField("finished_at", TimestampType()),
    ]
)

# Above this many delivered files the file list is joined by shuffle instead
# of broadcast. One row is about 100 bytes, so the bound keeps a broadcast
# under roughly 200 MB on every executor.
MAX_BROADCAST_FILES = 2_000_000


def _table_path(spark: SparkSession, folder: str, name: str) -> str:
    path = os.path.join(folder, f"{name}.parquet")
    return path if path_exists(spark, path) else os.path.join(folder, name)


@dataclass
class LogTables:
    """The input tables of one deployment, read lazily from a folder."""

    spark: SparkSession
    log_files: DataFrame
    log_lines: DataFrame
    run_history: DataFrame
    _file_rows: int | None = field(default=None, repr=False)
    _line_splits: int | None = field(default=None, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LogTables":
        read = spark.read
        return cls(
            spark=spark,
            log_files=read.schema(LOG_FILES_SCHEMA).parquet(_table_path(spark, folder, "log_files")),
            log_lines=read.schema(LOG_LINES_SCHEMA).parquet(_table_path(spark, folder, "log_lines")),
            run_history=read.schema(RUN_HISTORY_SCHEMA).parquet(_table_path(spark, folder, "run_history")),
        )

    def file_rows(self) -> int:
        """Number of delivered files; an upper bound for every file list derived from them."""
        if self._file_rows is None:
            self._file_rows = self.log_files.count()
        return self._file_rows

    def spread(self, lines: DataFrame) -> DataFrame:
        """``lines`` spread over all cores when the scan yields fewer tasks than cores.

        A large input already has many more splits than cores and is left
        alone (no shuffle); a small table stored in one row group would
        otherwise be parsed by a single task. The spread is a range split on
        (file_id, line_no): tasks stay balanced even when one file holds most
        lines, and each task holds a contiguous run of files, so a write
        partitioned by log date opens few files per task.
        """
        cores = self.spark.sparkContext.defaultParallelism
        if self._line_splits is None:
            self._line_splits = self.log_lines.rdd.getNumPartitions()
        if self._line_splits >= cores:
            return lines
        return lines.repartitionByRange(cores, "file_id", "line_no")

    def small_file_list(self, files: DataFrame) -> DataFrame:
        """``files`` with a broadcast hint when the delivered-file count proves it small."""
        return F.broadcast(files) if self.file_rows() <= MAX_BROADCAST_FILES else files
