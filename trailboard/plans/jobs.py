"""End-of-day leaderboard jobs and their restart, backfill and recompute variants.

A run for ``as_of``:

1. finds the window dates (as_of-6 .. as_of) without a committed summary;
2. fails, naming every such date, if one of them has no log file - before
   anything is written;
3. summarises those dates from the log lines in one pass (only their files
   are scanned) and stores one summary per date, empty days included;
4. ranks the seven stored summaries and writes the ordered text report.

The daily summaries are small (at most 100 rows per camera and 10 per user
and day), so steps 3 and 4 never move raw uploads more than once, and later
runs only read new logs.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailboard.functions.dates import log_date_of_path, window_dates
from trailboard.operators import aggregates as agg
from trailboard.operators import report, topk
from trailboard.plans.camera import CAMERA_DAILY_TOP100_SQL, CAMERA_LINES_BODY
from trailboard.plans.context import latest_log_date, load, resolve_as_of, run_folder
from trailboard.plans.runs import CAMERA_JOB, USER_JOB, MissingLogsError, committed_dates, raise_if_missing
from trailboard.plans.storage import path_exists
from trailboard.plans.store import SummaryStore
from trailboard.plans.users import USER_DAILY_TOP10_SQL, USER_LINES_BODY
from trailboard.sources.catalog import dated_files
from trailboard.sources.lines import EFFECTIVE_FILES_SQL, rows_of_files, session_log, with_upload_rows
from trailboard.sources.tables import LogTables


def _camera_daily(rows: DataFrame) -> DataFrame:
    return topk.camera_daily_top(agg.camera_session_avg(rows))


def _user_daily(rows: DataFrame) -> DataFrame:
    return topk.user_daily_top(agg.user_session_sum(rows))


def _camera_lines(entries: DataFrame, as_of, keys: tuple[str, ...] = (), in_order: bool = False) -> DataFrame:
    # There are too few cameras to prepare for the order: their finished lines are sorted at once.
    ranked = topk.camera_window_rank(
        entries.select(*keys, "camera_id", "log_date", "session_id", "avg_pics"), as_of, topk.CAMERA_K, keys
    )
    return report.camera_lines_from_ranked(ranked, topk.CAMERA_K, keys)


def _user_lines(entries: DataFrame, as_of, keys: tuple[str, ...] = (), in_order: bool = False) -> DataFrame:
    return report.user_lines(topk.user_window_top(entries, topk.USER_K, keys, in_order), keys)


@dataclass(frozen=True)
class Job:
    name: str
    key: str
    report_prefix: str
    single_file_report: bool
    daily: Callable[[DataFrame], DataFrame]
    lines: Callable[..., DataFrame]


CAMERA = Job(CAMERA_JOB, "camera_id", report.CAMERA_REPORT_PREFIX, True, _camera_daily, _camera_lines)
USER = Job(USER_JOB, "user_id", report.USER_REPORT_PREFIX, False, _user_daily, _user_lines)
JOBS = {CAMERA_JOB: CAMERA, USER_JOB: USER}


def dates_with_logs(tables: LogTables, dates) -> set[dt.date]:
    """Which of ``dates`` have an effective, correctly named file (a small metadata query)."""
    found = dated_files(tables.log_files).where(F.col("log_date").isin(sorted(set(dates))))
    return {r[0] for r in found.select("log_date").distinct().collect()}


def summarise(tables: LogTables, store: SummaryStore, job: Job, dates) -> None:
    """Compute and store the daily summaries of ``dates`` from today's effective files."""
    dates = sorted(set(dates))
    if dates:
        store.write(job.name, job.daily(session_log(tables, dates=dates)), dates)


def run_job(
    tables: LogTables,
    store: SummaryStore,
    job: Job,
    as_of: dt.date,
    report_dir: str | None = None,
    require_logs: bool = True,
) -> DataFrame:
    """One end-of-day run; returns the report lines (key, line), as written when ``report_dir`` is given.

    Raises :class:`MissingLogsError` naming every unprocessed window date
    without a log file, before anything is written. With
    ``require_logs=False`` such dates simply add nothing.
    """
    window = window_dates(as_of)
    done = set(store.processed(job.name))
    todo = [d for d in window if d not in done]
    if todo:
        have = dates_with_logs(tables, todo)
        missing = [d for d in todo if d not in have]
        if require_logs:
            raise_if_missing(missing)
        summarise(tables, store, job, [d for d in todo if d in have])
    lines = job.lines(store.load(job.name, window), as_of)
    if report_dir is None:
        return lines
    path = os.path.join(report_dir, report.report_name(job.report_prefix, as_of))
    report.write_report(lines, path, job.key, job.single_file_report)
    return report.read_report(tables.spark, path, job.key, "smallint" if job.key == "camera_id" else "string")


def files_known(log_files: DataFrame, commits: DataFrame) -> DataFrame:
    """(file_id, log_date): for each date of ``commits``, its files in effect at ``committed_at``."""
    deliveries = (
        log_files.withColumn("log_date", log_date_of_path(F.col("file_path")))
        .join(F.broadcast(commits), "log_date")
        .where(F.col("arrived_at") <= F.col("committed_at"))
    )
    latest = deliveries.groupBy("file_path", "log_date").agg(F.max(F.struct("arrived_at", "file_id")).alias("v"))
    return latest.select(F.col("v.file_id").alias("file_id"), "log_date")


def rebuild_committed(
    tables: LogTables, store: SummaryStore, job: Job, dates: list[dt.date] | None = None
) -> list[dt.date]:
    """Rebuild the store as the run history left it, for ``dates`` or for every date.

    Summaries that the store already holds stay as they are. Every other date with a committed row of the job gets the summary computed from
    the files known at its latest commit (deliveries with arrived_at <= that
    commit time), and is recorded as processed at that time. All those dates
    are summarised in one pass over their lines.
    """
    commits = committed_dates(tables.run_history, job.name)
    if dates is not None:
        commits = commits.where(F.col("log_date").isin(dates))
    if stored := store.processed(job.name):
        commits = commits.where(~F.col("log_date").isin(list(stored)))
    dates = sorted(r[0] for r in commits.select("log_date").collect())
    if not dates:
        return []
    known = files_known(tables.log_files, commits)
    store.write(job.name, job.daily(rows_of_files(tables, known)), dates, committed_at=commits)
    return dates


def restart_job(
    tables: LogTables, store: SummaryStore, job: Job, as_of: dt.date, report_dir: str | None = None
) -> DataFrame:
    """Resume after the recorded runs: reuse committed dates, compute the rest, report."""
    rebuild_committed(tables, store, job, window_dates(as_of))
    return run_job(tables, store, job, as_of, report_dir)


def backfill(
    tables: LogTables,
    store: SummaryStore,
    job: Job,
    start: dt.date,
    end: dt.date,
    report_dir: str | None = None,
    days_per_pass: int = 7,
) -> tuple[DataFrame, dict[dt.date, list[dt.date]]]:
    """Reports for every as_of in start..end sharing one store, as :func:`issue_reports` makes them."""
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    return issue_reports(tables, store, job, days, report_dir, days_per_pass)


def issue_reports(
    tables: LogTables,
    store: SummaryStore,
    job: Job,
    days: list[dt.date],
    report_dir: str | None = None,
    days_per_pass: int = 7,
) -> tuple[DataFrame, dict[dt.date, list[dt.date]]]:
    """Reports for every as_of in ``days`` sharing one store; returns (lines, failed days).

    A day whose window lacks a log file gets no report and is listed with its
    missing dates; the other days go on. Every needed date is summarised once
    (in one pass over the lines). Reports are ranked ``days_per_pass`` days at
    a time: each summary row is copied to the report days of the pass whose
    window holds it, then ranked per (as_of, key), so one shuffle never holds
    more than that many days' windows however long the backfill is.
    """
    span = {w for d in days for w in window_dates(d)}
    done = set(store.processed(job.name))
    have = dates_with_logs(tables, span) | done
    failed = {d: [w for w in window_dates(d) if w not in have] for d in days}
    failed = {d: m for d, m in failed.items() if m}
    good = [d for d in days if d not in failed]
    needed = sorted({w for d in good for w in window_dates(d)})
    summarise(tables, store, job, [d for d in needed if d not in done])
    passes = [good[i : i + days_per_pass] for i in range(0, len(good), days_per_pass)] or [[]]
    parts = []
    for chunk in passes:
        lines = report_lines(store, job, chunk, in_order=report_dir is not None)
        if report_dir is not None and chunk:
            write_reports(lines, job, report_dir)
        parts.append(lines)
    lines = parts[0]
    for part in parts[1:]:
        lines = lines.unionByName(part)
    if report_dir is not None:
        write_failed_days(tables.spark, failed, report_dir, job)
        if good:
            lines = read_reports(tables.spark, job, report_dir, good)
    return lines, failed


def read_reports(spark: SparkSession, job: Job, report_dir: str, days: list[dt.date]) -> DataFrame:
    """(as_of, key, line) of the written reports of ``days``: exactly what was written, without ranking again."""
    out = os.path.join(report_dir, job.report_prefix.rstrip("_"))
    if not path_exists(spark, out):
        return spark.createDataFrame([], f"as_of date, {job.key} string, line string")
    written = spark.read.text(out).select(F.col("as_of").cast("date").alias("as_of"), F.col("value").alias("line"))
    key_type = "smallint" if job.key == "camera_id" else "string"
    return written.where(F.col("as_of").isin(days)).select(
        "as_of", F.substring_index("line", "|", 1).cast(key_type).alias(job.key), "line"
    )


def report_lines(store: SummaryStore, job: Job, report_days: list[dt.date], in_order: bool = False) -> DataFrame:
    """(as_of, key, line) for the given report days, from the stored summaries of their windows.

    ``in_order`` prepares the lines for :func:`write_reports`.
    """
    entries = store.load(job.name, sorted({w for d in report_days for w in window_dates(d)}))
    wanted = F.array(*[F.lit(d) for d in report_days]) if report_days else F.array().cast("array<date>")
    holding = F.array_intersect(F.sequence(F.col("log_date"), F.date_add("log_date", 6)), wanted)
    return job.lines(entries.withColumn("as_of", F.explode(holding)), F.col("as_of"), ("as_of",), in_order)


def write_reports(lines: DataFrame, job: Job, report_dir: str) -> None:
    """One report folder per as_of (``as_of=YYYY-MM-DD``), lines ascending by key inside it.

    Written with dynamic partition overwrite, so each pass replaces only its
    own days. A range shuffle of finished lines would make them all twice, as
    it first samples them. So a report with few lines a day is gathered by
    day, and the user lines come in ranges already (see ``in_order`` of
    :func:`report_lines`), which the sort then keeps.
    """
    out = os.path.join(report_dir, job.report_prefix.rstrip("_"))
    if job.single_file_report:
        ordered = lines.repartition("as_of").sortWithinPartitions("as_of", job.key)
    else:
        ordered = lines.orderBy("as_of", job.key)
    (
        ordered.select("as_of", "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of")
        .text(out)
    )


def write_failed_days(spark: SparkSession, failed: dict[dt.date, list[dt.date]], report_dir: str, job: Job) -> None:
    """Store the report days that failed, each with its missing log dates, beside the reports."""
    path = os.path.join(report_dir, f"{job.name}_failed_days")
    rows = [(d, sorted(m)) for d, m in sorted(failed.items())]
    spark.createDataFrame(rows, "as_of date, missing array<date>").coalesce(1).write.mode("overwrite").parquet(path)


def force_recompute(tables: LogTables, store: SummaryStore, dates) -> None:
    """Recompute both jobs' summaries of ``dates`` from current files, replacing only those dates.

    Fails naming every given date without a file. The upload rows of the
    dates are parsed once and kept (memory, spilling to disk) for the two
    summaries.
    """
    dates = sorted(set(dates))
    have = dates_with_logs(tables, dates)
    missing = [d for d in dates if d not in have]
    if missing:
        raise MissingLogsError(missing)
    rows = session_log(tables, dates=dates).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for job in (CAMERA, USER):
            store.write(job.name, job.daily(rows), dates)
    finally:
        rows.unpersist()


# ---------------------------------------------------------------- queries


def _job_query(spark, folder, job: Job, as_of, name: str) -> DataFrame:
    tables = load(spark, folder)
    day = resolve_as_of(tables, as_of)
    root = run_folder(spark, name)
    return run_job(tables, SummaryStore(spark, os.path.join(root, "store")), job, day, os.path.join(root, "reports"))


def camera_leaderboard_job(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The camera job for ``as_of`` (default: the newest log date) from an empty store."""
    return _job_query(spark, folder, CAMERA, as_of, "camera-job")


def user_leaderboard_job(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The user job for ``as_of`` (default: the newest log date) from an empty store."""
    return _job_query(spark, folder, USER, as_of, "user-job")


def last_committed_run_day(tables: LogTables, job: str) -> dt.date:
    """The latest run day of ``job`` that committed at least one date."""
    value = (
        tables.run_history.where((F.col("job") == job) & (F.col("status") == "committed"))
        .agg(F.max("as_of"))
        .first()[0]
    )
    return value if value is not None else latest_log_date(tables)


def _restart_query(spark, folder, job: Job, as_of, name: str) -> DataFrame:
    tables = load(spark, folder)
    day = resolve_as_of(tables, as_of) if as_of is not None else last_committed_run_day(tables, job.name)
    root = run_folder(spark, name)
    store = SummaryStore(spark, os.path.join(root, "store"))
    return restart_job(tables, store, job, day, os.path.join(root, "reports"))


def camera_leaderboard_restart(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Camera job resumed from the run history (default as_of: its last committing run day)."""
    return _restart_query(spark, folder, CAMERA, as_of, "camera-restart")


def user_leaderboard_restart(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """User job resumed from the run history (default as_of: its last committing run day)."""
    return _restart_query(spark, folder, USER, as_of, "user-restart")


def _drift(spark, folder, job: Job, as_of) -> DataFrame:
    tables = load(spark, folder)
    day = resolve_as_of(tables, as_of) if as_of is not None else last_committed_run_day(tables, job.name)
    key = job.key
    schema = f"{key} {'smallint' if key == 'camera_id' else 'string'}, restart_line string, full_line string"
    try:
        resumed = _restart_query(spark, folder, job, day, f"{job.name}-drift-restart")
        full = _job_query(spark, folder, job, day, f"{job.name}-drift-full")
    except MissingLogsError:
        return spark.createDataFrame([], schema)
    a = resumed.select(key, F.col("line").alias("restart_line"))
    b = full.select(key, F.col("line").alias("full_line"))
    return a.join(b, key, "full_outer").where(~F.col("restart_line").eqNullSafe(F.col("full_line")))


def camera_restart_drift(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Cameras whose resumed-run line differs from a full recompute at the same as_of."""
    return _drift(spark, folder, CAMERA, as_of)


def user_restart_drift(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Users whose resumed-run line differs from a full recompute at the same as_of."""
    return _drift(spark, folder, USER, as_of)


def _backfill_query(spark, folder, job: Job, start, end, name: str) -> DataFrame:
    tables = load(spark, folder)
    span = dated_files(tables.log_files).agg(F.min("log_date"), F.max("log_date")).first()
    start = resolve_as_of(tables, start) if start is not None else span[0]
    end = resolve_as_of(tables, end) if end is not None else span[1]
    root = run_folder(spark, name)
    lines, _ = backfill(tables, SummaryStore(spark, os.path.join(root, "store")), job, start, end,
                        os.path.join(root, "reports"))
    return lines.select("as_of", job.key, "line")


def camera_leaderboard_backfill(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Camera reports for every as_of from start to end (default: the whole span of log dates)."""
    return _backfill_query(spark, folder, CAMERA, start, end, "camera-backfill")


def user_leaderboard_backfill(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """User reports for every as_of from start to end (default: the whole span of log dates)."""
    return _backfill_query(spark, folder, USER, start, end, "user-backfill")


def _summary_write(spark, folder, job: Job, dates, name: str) -> DataFrame:
    tables = load(spark, folder)
    if dates is None:
        dates = [r[0] for r in dated_files(tables.log_files).select("log_date").distinct().collect()]
    dates = sorted(set(dates))
    have = dates_with_logs(tables, dates)
    store = SummaryStore(spark, os.path.join(run_folder(spark, name), "store"))
    summarise(tables, store, job, [d for d in dates if d in have])
    # A date without any file stays unprocessed, so that a later run still reads a log that comes late.
    stored = store.load(job.name, dates)
    return stored.select("log_date", *[c for c in stored.columns if c != "log_date"])


def camera_daily_summary_write(spark: SparkSession, folder: str, dates=None) -> DataFrame:
    """Store the camera daily top-100 of ``dates`` (default: every date with a file); return it."""
    return _summary_write(spark, folder, CAMERA, dates, "camera-summary")


def user_daily_summary_write(spark: SparkSession, folder: str, dates=None) -> DataFrame:
    """Store the user daily top-10 of ``dates`` (default: every date with a file); return it."""
    return _summary_write(spark, folder, USER, dates, "user-summary")


def stale_dates(tables: LogTables) -> list[dt.date]:
    """Committed dates (of either job) with a delivery after their latest commit."""
    paths = dated_files(tables.log_files).select("file_path", "log_date")
    deliveries = tables.log_files.join(paths, "file_path").groupBy("log_date").agg(F.max("arrived_at").alias("last"))
    out = set()
    for job in (CAMERA_JOB, USER_JOB):
        late = committed_dates(tables.run_history, job).join(deliveries, "log_date").where(
            F.col("last") > F.col("committed_at")
        )
        out |= {r[0] for r in late.select("log_date").collect()}
    return sorted(out)


def summary_force_recompute(spark: SparkSession, folder: str, dates=None) -> DataFrame:
    """Recompute both stores for ``dates`` (default: the stale committed dates); return their rows.

    The store starts as the run history left it; dates not given keep that content.
    """
    tables = load(spark, folder)
    dates = sorted(set(dates)) if dates is not None else stale_dates(tables)
    store = SummaryStore(spark, os.path.join(run_folder(spark, "recompute"), "store"))
    for job in (CAMERA, USER):
        rebuild_committed(tables, store, job)
    force_recompute(tables, store, dates)
    cam = store.load(CAMERA_JOB, dates).select(
        F.lit("camera").alias("kind"), "log_date", "camera_id", F.lit(None).cast("string").alias("user_id"),
        "session_id", "avg_pics", F.lit(None).cast("long").alias("nb_pics"), "rank",
    )
    usr = store.load(USER_JOB, dates).select(
        F.lit("user").alias("kind"), "log_date", F.lit(None).cast("smallint").alias("camera_id"), "user_id",
        "session_id", F.lit(None).cast("float").alias("avg_pics"), "nb_pics", "rank",
    )
    return cam.unionByName(usr)


# ------------------------------------------------------- reference SQL (DuckDB)

# With the default as_of every window date has a file, so the job equals the report lines.
CAMERA_LEADERBOARD_JOB_SQL = with_upload_rows(CAMERA_LINES_BODY)
USER_LEADERBOARD_JOB_SQL = with_upload_rows(USER_LINES_BODY)
CAMERA_DAILY_SUMMARY_WRITE_SQL = CAMERA_DAILY_TOP100_SQL
USER_DAILY_SUMMARY_WRITE_SQL = USER_DAILY_TOP10_SQL


def _files_as_committed(job: str) -> str:
    """Effective files where each committed date only sees deliveries up to its latest commit."""
    named = EFFECTIVE_FILES_SQL[: EFFECTIVE_FILES_SQL.index("eff_files AS (")].strip()
    return named + f"""
commits AS (SELECT log_date, max(finished_at) AS committed_at FROM run_history
            WHERE job = '{job}' AND status = 'committed' GROUP BY log_date),
eff_files AS (
  SELECT file_id, file_path, arrived_at, log_date
  FROM (SELECT n.*, row_number() OVER (PARTITION BY file_path ORDER BY arrived_at DESC, file_id DESC) AS rn
        FROM named_files n LEFT JOIN commits c USING (log_date)
        WHERE c.committed_at IS NULL OR n.arrived_at <= c.committed_at)
  WHERE rn = 1
)
"""


def _last_committing_run(job: str) -> str:
    return f"SELECT max(as_of) AS as_of FROM run_history WHERE job = '{job}' AND status = 'committed'"


CAMERA_LEADERBOARD_RESTART_SQL = with_upload_rows(
    CAMERA_LINES_BODY, _files_as_committed(CAMERA_JOB), _last_committing_run(CAMERA_JOB)
)
USER_LEADERBOARD_RESTART_SQL = with_upload_rows(
    USER_LINES_BODY, _files_as_committed(USER_JOB), _last_committing_run(USER_JOB)
)

def _drift_sql(restart_sql: str, job: str, key: str, lines_body: str) -> str:
    """Lines of the resumed run next to a full recompute at the same day, where they differ."""
    full_sql = with_upload_rows(lines_body, today=_last_committing_run(job))
    return f"""
SELECT coalesce(a.{key}, b.{key}) AS {key}, a.line AS restart_line, b.line AS full_line
FROM ({restart_sql}) a FULL OUTER JOIN ({full_sql}) b ON a.{key} = b.{key}
WHERE a.line IS DISTINCT FROM b.line
"""


CAMERA_RESTART_DRIFT_SQL = _drift_sql(CAMERA_LEADERBOARD_RESTART_SQL, CAMERA_JOB, "camera_id", CAMERA_LINES_BODY)
USER_RESTART_DRIFT_SQL = _drift_sql(USER_LEADERBOARD_RESTART_SQL, USER_JOB, "user_id", USER_LINES_BODY)


# Report days: every date from the first to the last log date whose seven window dates all have a file.
_GOOD_DAYS_SQL = """
span AS (SELECT min(log_date) AS lo, max(log_date) AS hi FROM dated_files),
days AS (SELECT CAST(d AS DATE) AS as_of FROM span, generate_series(lo, hi, INTERVAL 1 DAY) t(d)),
good AS (SELECT as_of FROM days WHERE (SELECT count(DISTINCT log_date) FROM dated_files f
                                      WHERE f.log_date BETWEEN days.as_of - 6 AND days.as_of) = 7)
"""

CAMERA_LEADERBOARD_BACKFILL_SQL = with_upload_rows(_GOOD_DAYS_SQL + """,
avgs AS (SELECT log_date, camera_id, session_id, CAST(sum(nb_pics) / count(*) AS FLOAT) AS avg_pics
         FROM upload_rows GROUP BY ALL),
ranked AS (SELECT g.as_of, a.*, row_number() OVER (PARTITION BY g.as_of, a.camera_id
             ORDER BY a.avg_pics DESC, (a.log_date = g.as_of) DESC, a.log_date, a.session_id) AS rank
           FROM avgs a JOIN good g ON a.log_date BETWEEN g.as_of - 6 AND g.as_of),
listed AS (
  SELECT as_of, camera_id,
    string_agg(CASE WHEN avg_pics > 0 AND rank <= 100
                    THEN session_id || ':' || regexp_replace(CAST(avg_pics AS VARCHAR), '\\.0$', '') || ',' END,
               '' ORDER BY rank) AS body,
    count(CASE WHEN avg_pics > 0 AND rank <= 100 THEN 1 END) AS n
  FROM ranked GROUP BY as_of, camera_id)
SELECT as_of, camera_id, CAST(camera_id AS VARCHAR) || '|' || coalesce(body, '')
       || repeat('00000000-0000-0000-0000-000000000000:0,', CAST(100 - n AS INTEGER)) AS line
FROM listed
""")

USER_LEADERBOARD_BACKFILL_SQL = with_upload_rows(_GOOD_DAYS_SQL + """,
sums AS (SELECT log_date, user_id, session_id, sum(nb_pics) AS nb_pics FROM upload_rows
         WHERE user_id <> '00000000-0000-0000-0000-000000000000' GROUP BY ALL),
entries AS (SELECT DISTINCT g.as_of, s.user_id, s.session_id, s.nb_pics
            FROM sums s JOIN good g ON s.log_date BETWEEN g.as_of - 6 AND g.as_of),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY as_of, user_id ORDER BY nb_pics DESC, session_id)
                       AS rank FROM entries) WHERE rank <= 10)
SELECT as_of, user_id,
       user_id || '|' || string_agg(session_id || ':' || CAST(nb_pics AS VARCHAR) || ',', '' ORDER BY rank) AS line
FROM top GROUP BY as_of, user_id
""")

SUMMARY_FORCE_RECOMPUTE_SQL = with_upload_rows("""
deliveries AS (SELECT l.arrived_at, d.log_date FROM log_files l JOIN dated_files d USING (file_path)),
commits AS (SELECT job, log_date, max(finished_at) AS committed_at FROM run_history
            WHERE status = 'committed' GROUP BY ALL),
stale AS (SELECT DISTINCT c.log_date FROM commits c JOIN deliveries d USING (log_date)
          WHERE d.arrived_at > c.committed_at),
avgs AS (SELECT log_date, camera_id, session_id, CAST(sum(nb_pics) / count(*) AS FLOAT) AS avg_pics
         FROM upload_rows WHERE log_date IN (SELECT log_date FROM stale) GROUP BY ALL),
sums AS (SELECT log_date, user_id, session_id, sum(nb_pics) AS nb_pics FROM upload_rows
         WHERE user_id <> '00000000-0000-0000-0000-000000000000' AND log_date IN (SELECT log_date FROM stale)
         GROUP BY ALL)
SELECT 'camera' AS kind, log_date, camera_id, CAST(NULL AS VARCHAR) AS user_id, session_id, avg_pics,
       CAST(NULL AS BIGINT) AS nb_pics, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY log_date, camera_id ORDER BY avg_pics DESC, session_id) AS rank
      FROM avgs) WHERE rank <= 100
UNION ALL
SELECT 'user', log_date, CAST(NULL AS SMALLINT), user_id, session_id, CAST(NULL AS FLOAT), nb_pics,
       CAST(rank AS INTEGER)
FROM (SELECT *, row_number() OVER (PARTITION BY log_date, user_id ORDER BY nb_pics DESC, session_id) AS rank
      FROM sums) WHERE rank <= 10
""")
