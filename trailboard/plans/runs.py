"""Run control: what earlier runs committed, what a run still has to do, what went stale.

``run_history`` holds one row per date an earlier run touched: 'committed'
(summary stored), 'started' (crashed while writing) or 'failed' (log
missing). Only 'committed' rows make a date processed. These queries read
two small tables (run history and the delivered-file list) and never the
log lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailboard.functions.dates import WINDOW_DAYS
from trailboard.plans.context import load
from trailboard.sources.catalog import dated_files, dates_with_files
from trailboard.sources.tables import LogTables

CAMERA_JOB = "camera_top100"
USER_JOB = "user_top10"


class MissingLogsError(RuntimeError):
    """A run needs log dates that have no effective, correctly named file."""

    def __init__(self, dates: list[dt.date]):
        self.dates = sorted(dates)
        super().__init__("missing log files for " + ", ".join(d.isoformat() for d in self.dates))


def committed_dates(run_history: DataFrame, job: str) -> DataFrame:
    """(log_date, committed_at): dates with a committed row of ``job`` and their latest commit time."""
    return (
        run_history.where((F.col("job") == job) & (F.col("status") == "committed"))
        .groupBy("log_date")
        .agg(F.max("finished_at").alias("committed_at"))
    )


def window_frame(spark: SparkSession, as_of: dt.date, days: int = WINDOW_DAYS) -> DataFrame:
    """The window dates as a one-column DataFrame."""
    first = as_of - dt.timedelta(days=days - 1)
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(as_of))).alias("log_date"))


def unprocessed(tables: LogTables, job: str, as_of: dt.date, days: int = WINDOW_DAYS) -> DataFrame:
    """(log_date, has_file) for window dates without a committed row of ``job``."""
    todo = window_frame(tables.spark, as_of, days).join(
        committed_dates(tables.run_history, job), "log_date", "left_anti"
    )
    have = dates_with_files(tables.log_files).withColumn("has_file", F.lit(True))
    return todo.join(have, "log_date", "left").select(
        "log_date", F.coalesce(F.col("has_file"), F.lit(False)).alias("has_file")
    )


def missing(tables: LogTables, job: str, as_of: dt.date, days: int = WINDOW_DAYS) -> DataFrame:
    return unprocessed(tables, job, as_of, days).where(~F.col("has_file")).select("log_date")


def raise_if_missing(dates: list[dt.date]) -> None:
    """Fail a run before it writes anything when window logs are missing, naming all of them."""
    if dates:
        raise MissingLogsError(dates)


def last_run_day(tables: LogTables, job: str) -> dt.date:
    """The latest run day recorded for ``job``: the run a restart picks up."""
    value = tables.run_history.where(F.col("job") == job).agg(F.max("as_of")).first()[0]
    if value is None:
        raise ValueError(f"no run of {job} in the history")
    return value


def _job_and_day(tables: LogTables, job: str | None, as_of) -> tuple[str, dt.date]:
    job = job or CAMERA_JOB
    if as_of is None:
        return job, last_run_day(tables, job)
    return job, as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))


def unprocessed_dates(spark: SparkSession, folder: str, job: str | None = None, as_of=None) -> DataFrame:
    """Window dates the job still has to summarise, and whether a log file exists for each.

    Defaults: the camera job, at its latest run day in the history.
    """
    tables = load(spark, folder)
    job, day = _job_and_day(tables, job, as_of)
    return unprocessed(tables, job, day).orderBy("log_date")


def _run_sql(body: str, job: str = CAMERA_JOB) -> str:
    from trailboard.sources.lines import with_upload_rows

    return with_upload_rows(f"""
run_day AS (SELECT max(as_of) AS as_of FROM run_history WHERE job = '{job}'),
win AS (SELECT CAST(as_of - CAST(i AS INTEGER) AS DATE) AS log_date FROM run_day, range(7) t(i)),
done AS (SELECT DISTINCT log_date FROM run_history WHERE job = '{job}' AND status = 'committed'),
todo AS (SELECT w.log_date, w.log_date IN (SELECT log_date FROM dated_files) AS has_file
         FROM win w WHERE w.log_date NOT IN (SELECT log_date FROM done))
""" + body)


UNPROCESSED_DATES_SQL = _run_sql("SELECT log_date, has_file FROM todo")


def missing_log_dates(spark: SparkSession, folder: str, job: str | None = None, as_of=None) -> DataFrame:
    """Unprocessed window dates with no log file; a run must fail while any remains."""
    tables = load(spark, folder)
    job, day = _job_and_day(tables, job, as_of)
    return missing(tables, job, day)


MISSING_LOG_DATES_SQL = _run_sql("SELECT log_date FROM todo WHERE NOT has_file")


def stale_processed_dates(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """Committed dates with a delivery after their summary committed (default job: camera)."""
    tables = load(spark, folder)
    done = committed_dates(tables.run_history, job or CAMERA_JOB)
    # Every delivery whose path carries that date counts, superseded versions included.
    paths = dated_files(tables.log_files).select("file_path", "log_date")
    deliveries = tables.log_files.select("file_id", "arrived_at", "file_path").join(paths, "file_path")
    return done.join(deliveries, "log_date").where(F.col("arrived_at") > F.col("committed_at")).select(
        "log_date", "committed_at", "file_id", "arrived_at"
    )


STALE_PROCESSED_DATES_SQL = _run_sql(f"""
SELECT c.log_date, c.committed_at, f.file_id, f.arrived_at
FROM (SELECT log_date, max(finished_at) AS committed_at FROM run_history
      WHERE job = '{CAMERA_JOB}' AND status = 'committed' GROUP BY log_date) c
JOIN (SELECT l.file_id, l.arrived_at, d.log_date FROM log_files l JOIN dated_files d USING (file_path)) f
  ON f.log_date = c.log_date
WHERE f.arrived_at > c.committed_at
""")


def manifest_after_run(tables: LogTables, job: str, as_of: dt.date) -> DataFrame:
    """Processed dates after a run at ``as_of``: earlier commits plus, if no log is missing, the window."""
    earlier = committed_dates(tables.run_history, job).select("log_date", F.lit(False).alias("new"))
    todo = unprocessed(tables, job, as_of)
    if todo.where(~F.col("has_file")).limit(1).count() > 0:
        return earlier
    return earlier.unionByName(todo.select("log_date", F.lit(True).alias("new")))


def processed_manifest_merge(spark: SparkSession, folder: str, job: str | None = None, as_of=None) -> DataFrame:
    """Manifest of processed dates after a run (defaults: camera job, its latest run day)."""
    tables = load(spark, folder)
    job, day = _job_and_day(tables, job, as_of)
    return manifest_after_run(tables, job, day)


PROCESSED_MANIFEST_MERGE_SQL = _run_sql("""
SELECT log_date, false AS new FROM done
UNION ALL
SELECT log_date, true FROM todo WHERE NOT EXISTS (SELECT 1 FROM todo WHERE NOT has_file)
""")


def run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per job and run day: committed, failed and started counts, last commit, dates to redo."""
    history = load(spark, folder).run_history
    done = (
        history.where(F.col("status") == "committed")
        .select("job", "log_date")
        .distinct()
        .withColumn("ever_committed", F.lit(True))
    )
    rows = history.join(done, ["job", "log_date"], "left")

    def count_of(status: str):
        return F.count(F.when(F.col("status") == status, 1)).alias(status)

    return rows.groupBy("job", "as_of").agg(
        count_of("committed"),
        count_of("failed"),
        count_of("started"),
        F.max("finished_at").alias("last_finished"),
        F.array_sort(F.collect_set(F.when(F.col("ever_committed").isNull(), F.col("log_date")))).alias("redo"),
    )


RUN_OUTCOMES_SQL = """
WITH done AS (SELECT DISTINCT job, log_date FROM run_history WHERE status = 'committed')
SELECT job, as_of,
       count(*) FILTER (WHERE status = 'committed') AS committed,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'started') AS started,
       max(finished_at) AS last_finished,
       coalesce(list_sort(list_distinct(list(r.log_date) FILTER (WHERE d.log_date IS NULL))), []) AS redo
FROM run_history r LEFT JOIN done d USING (job, log_date)
GROUP BY job, as_of
"""
