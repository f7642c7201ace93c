"""Shared helpers for the queries: loading, default parameters, scratch folders."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from trailboard.operators.lineage import checkpoint_root
from trailboard.sources.catalog import dated_files
from trailboard.sources.lines import session_log
from trailboard.sources.tables import LogTables


def load(spark: SparkSession, folder: str) -> LogTables:
    return LogTables.load(spark, folder)


def latest_log_date(tables: LogTables) -> dt.date:
    """The newest log date with an effective, correctly named file: the default "today"."""
    value = dated_files(tables.log_files).agg(F.max("log_date")).first()[0]
    if value is None:
        raise ValueError("no correctly named log file was delivered")
    return value


def resolve_as_of(tables: LogTables, as_of: dt.date | str | None) -> dt.date:
    if as_of is None:
        return latest_log_date(tables)
    return as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))


def window_rows(tables: LogTables, as_of: dt.date, days: int = 7):
    """Upload rows of the window ending ``as_of``; only that window's files are scanned."""
    dates = [as_of - dt.timedelta(days=i) for i in range(days)]
    return session_log(tables, dates=dates)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's store and reports, under the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
