"""The delivered-file catalog: log dates, effective versions, lateness.

A path can be delivered several times (a truncated upload replaced minutes
later, a corrected file days later). Only the *effective* version counts:
per path, the delivery with the latest ``arrived_at``, ties to the greater
``file_id``. "As known at T" applies the same rule to deliveries that had
arrived by T. The effective version is found with a grouped ``max`` over a
struct, which aggregates partially on the map side and so stays cheap even
when one path is delivered very many times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailboard.functions.dates import hours_after_day_end, log_date_of_path


def _known_at(log_files: DataFrame, known_at: dt.datetime | Column | None) -> DataFrame:
    if known_at is None:
        return log_files
    bound = known_at if isinstance(known_at, Column) else F.lit(known_at)
    return log_files.where(F.col("arrived_at") <= bound)


def effective_files(log_files: DataFrame, known_at: dt.datetime | None = None) -> DataFrame:
    """One row per path: its effective delivery (file_id, file_path, arrived_at, log_date)."""
    latest = (
        _known_at(log_files, known_at)
        .groupBy("file_path")
        .agg(F.max(F.struct("arrived_at", "file_id")).alias("v"))
    )
    return latest.select(
        F.col("v.file_id").alias("file_id"),
        "file_path",
        F.col("v.arrived_at").alias("arrived_at"),
        log_date_of_path(F.col("file_path")).alias("log_date"),
    )


def dated_files(log_files: DataFrame, known_at: dt.datetime | None = None) -> DataFrame:
    """Effective deliveries whose name carries a log date; their lines are upload rows."""
    return effective_files(log_files, known_at).where(F.col("log_date").isNotNull())


def file_catalog(log_files: DataFrame) -> DataFrame:
    """Every delivery with its log date, name check, effective flag and lateness in hours."""
    winners = effective_files(log_files).select("file_id", F.lit(True).alias("effective"))
    log_date = log_date_of_path(F.col("file_path"))
    return (
        log_files.join(winners, "file_id", "left")
        .select(
            "file_id",
            "file_path",
            log_date.isNotNull().alias("name_ok"),
            log_date.alias("log_date"),
            F.coalesce(F.col("effective"), F.lit(False)).alias("effective"),
            hours_after_day_end(log_date, F.col("arrived_at")).alias("hours_late"),
        )
    )


def dates_with_files(log_files: DataFrame) -> DataFrame:
    """Distinct log dates that have at least one effective, correctly named file."""
    return dated_files(log_files).select("log_date").distinct()
