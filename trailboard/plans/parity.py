"""Reports as the original command-line tools printed them, defects included.

Used to compare a migration against archived outputs. Differences from the
corrected jobs, all reproduced on purpose:

* a file whose first non-empty line does not have exactly four fields gives
  no rows at all (the old CSV reader took the first record's width as the
  width of every record);
* user totals are 8-bit: each day's session sum wraps modulo 256 before
  ranking;
* the user with the greatest id is left out of every daily summary and out
  of the report (the old loops never flushed their last user);
* the nil user is left out (it marked "no user yet").

The camera report is otherwise the corrected one: its ranking, padding and
number text already matched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailboard.functions.dates import window_dates
from trailboard.operators import aggregates as agg
from trailboard.operators import report, topk
from trailboard.operators.lineage import checkpointed
from trailboard.plans.context import load, resolve_as_of
from trailboard.sources.catalog import dated_files
from trailboard.sources.lines import classify, lines_of, typed_rows, with_upload_rows
from trailboard.sources.tables import LogTables


def flagged_rows(tables: LogTables, dates: list[dt.date]) -> DataFrame:
    """Upload rows of ``dates`` with ``old_reader_drops``: true for files the old reader gave no rows.

    The old CSV reader took the first record's width as the width of every
    record, so a file whose first non-empty line does not have four fields
    gave no rows at all. The per-file first width is a grouped aggregate and
    the list of such files is bounded by the file count.
    """
    files = dated_files(tables.log_files).where(F.col("log_date").isin(dates)).select("file_id", "log_date")
    classified = classify(lines_of(tables, files))
    first = (
        classified.where(~F.col("is_empty"))
        .groupBy("file_id")
        .agg(F.min_by(F.col("n_fields"), F.col("line_no")).alias("first_width"))
    )
    bad_files = first.where(F.col("first_width") != 4).select("file_id", F.lit(True).alias("_bad"))
    return (
        typed_rows(classified)
        .join(tables.small_file_list(bad_files), "file_id", "left")
        .withColumn("old_reader_drops", F.coalesce(F.col("_bad"), F.lit(False)))
        .drop("_bad")
    )


def parity_rows(tables: LogTables, dates: list[dt.date]) -> DataFrame:
    """Upload rows as the old reader produced them: files with a bad first record give none."""
    return flagged_rows(tables, dates).where(~F.col("old_reader_drops")).drop("old_reader_drops")


def _without_greatest_user(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` without the rows of the greatest user_id per ``keys`` (or overall).

    The greatest id is a grouped ``max`` (aggregated partially in every task),
    giving one row per key; ``keys`` are log dates here, so that result is
    bounded by the window length and is broadcast. No task ever sees more
    than its own share of users.
    """
    greatest = df.groupBy(*keys).agg(F.max("user_id").alias("_greatest"))
    greatest = greatest.select(*[F.col(k).alias(f"_g_{k}") for k in keys], "_greatest")
    cond = F.col("user_id") == F.col("_greatest")
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_g_{k}"))
    return df.join(F.broadcast(greatest), cond, "left_anti")


def parity_reports(tables: LogTables, as_of: dt.date, rows: DataFrame | None = None) -> DataFrame:
    """(report, key, line) for the camera and user reports of ``as_of`` as the old tools printed them.

    ``rows`` may pass the window's flagged rows (see :func:`flagged_rows`) when
    the caller already holds them.
    """
    if rows is None:
        # Both reports and the greatest-user filters read these rows; they are
        # checkpointed once so the window's lines are parsed a single time.
        rows = checkpointed(flagged_rows(tables, window_dates(as_of)))
    rows = rows.where(~F.col("old_reader_drops"))
    camera = report.camera_lines(
        agg.camera_session_avg(rows).select("camera_id", "log_date", "session_id", "avg_pics"), as_of
    ).select(F.lit("camera").alias("report"), F.col("camera_id").cast("string").alias("key"), "line")

    sums = agg.user_session_sum(rows).withColumn("nb_pics", F.pmod("nb_pics", F.lit(256)))
    daily = topk.user_daily_top(_without_greatest_user(sums, ["log_date"]))
    top = topk.user_window_top(daily)
    lines = report.user_lines(_without_greatest_user(top, []))
    user = lines.select(F.lit("user").alias("report"), F.col("user_id").alias("key"), "line")
    return camera.unionByName(user)


def corrected_reports(rows: DataFrame, as_of: dt.date) -> DataFrame:
    """(report, key, line) of the corrected jobs from all valid rows of the window."""
    entries = agg.camera_session_avg(rows).select("camera_id", "log_date", "session_id", "avg_pics")
    camera = report.camera_lines(entries, as_of).select(
        F.lit("camera").alias("report"), F.col("camera_id").cast("string").alias("key"), "line"
    )
    top = topk.user_window_top(agg.user_session_sum(rows))
    user = report.user_lines(top).select(F.lit("user").alias("report"), F.col("user_id").alias("key"), "line")
    return camera.unionByName(user)


def reference_parity_reports(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Both reports of ``as_of`` (default: the newest log date) as the old tools printed them."""
    tables = load(spark, folder)
    return parity_reports(tables, resolve_as_of(tables, as_of))


def parity_differences(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Report lines that differ between the old tools' output and the corrected jobs, per key.

    One row per (report, key) whose line differs or exists on one side only:
    the users the old tools dropped, totals that wrapped at 255, and keys of
    files the old reader rejected whole. The window's lines are parsed once
    for both sides.
    """
    tables = load(spark, folder)
    day = resolve_as_of(tables, as_of)
    rows = checkpointed(flagged_rows(tables, window_dates(day)))
    old = parity_reports(tables, day, rows).select("report", "key", F.col("line").alias("parity_line"))
    new = corrected_reports(rows.drop("old_reader_drops"), day).select(
        "report", "key", F.col("line").alias("corrected_line")
    )
    return old.join(new, ["report", "key"], "full_outer").where(
        ~F.col("parity_line").eqNullSafe(F.col("corrected_line"))
    )


# ------------------------------------------------------- reference SQL (DuckDB)

_NIL = "'00000000-0000-0000-0000-000000000000'"


def _camera_lines_sql(src: str, name: str) -> str:
    """Camera report lines (report, key, line) over the window rows held in ``src``."""
    return f"""
{name}_avgs AS (SELECT log_date, camera_id, session_id, CAST(sum(nb_pics) / count(*) AS FLOAT) AS avg_pics
                FROM {src} GROUP BY ALL),
{name}_ranked AS (SELECT a.*, row_number() OVER (PARTITION BY camera_id
                    ORDER BY avg_pics DESC, (log_date = t.as_of) DESC, log_date, session_id) AS rank
                  FROM {name}_avgs a, today t),
{name} AS (
  SELECT 'camera' AS report, CAST(camera_id AS VARCHAR) AS key,
    CAST(camera_id AS VARCHAR) || '|' || coalesce(string_agg(CASE WHEN avg_pics > 0 AND rank <= 100
        THEN session_id || ':' || regexp_replace(CAST(avg_pics AS VARCHAR), '\\.0$', '') || ',' END, '' ORDER BY rank), '')
    || repeat('00000000-0000-0000-0000-000000000000:0,',
              CAST(100 - count(CASE WHEN avg_pics > 0 AND rank <= 100 THEN 1 END) AS INTEGER)) AS line
  FROM {name}_ranked GROUP BY camera_id)"""


def _user_lines_sql(top: str, name: str) -> str:
    """User report lines (report, key, line) from ranked entries in ``top``."""
    return f"""
{name} AS (SELECT 'user' AS report, user_id AS key,
             user_id || '|' || string_agg(session_id || ':' || CAST(nb_pics AS VARCHAR) || ',', '' ORDER BY rank) AS line
           FROM {top} GROUP BY user_id)"""


# Window rows; the old reader's view drops files whose first non-empty line has not 4 fields.
# Old user side: 8-bit sums, each day's greatest user lost, the report's greatest user lost.
_PARITY_SQL = f"""
first_width AS (SELECT c.file_id, arg_min(len(c.f), c.line_no) AS w FROM classified_lines c, today t
                WHERE NOT c.is_empty AND c.log_date BETWEEN t.as_of - 6 AND t.as_of GROUP BY c.file_id),
rows_all AS (SELECT u.* FROM upload_rows u, today t WHERE u.log_date BETWEEN t.as_of - 6 AND t.as_of),
rows_old AS (SELECT * FROM rows_all WHERE file_id NOT IN (SELECT file_id FROM first_width WHERE w <> 4)),
{_camera_lines_sql("rows_old", "old_cam")},
o_sums AS (SELECT log_date, user_id, session_id, CAST(sum(nb_pics) % 256 AS BIGINT) AS nb_pics FROM rows_old
           WHERE user_id <> {_NIL} GROUP BY ALL),
o_kept AS (SELECT s.* FROM o_sums s WHERE s.user_id <> (SELECT max(m.user_id) FROM o_sums m WHERE m.log_date = s.log_date)),
o_daily AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY log_date, user_id ORDER BY nb_pics DESC, session_id)
                           AS rank FROM o_kept) WHERE rank <= 10),
o_top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY nb_pics DESC, session_id) AS rank
                         FROM (SELECT DISTINCT user_id, session_id, nb_pics FROM o_daily)) WHERE rank <= 10),
o_last AS (SELECT * FROM o_top WHERE user_id <> (SELECT max(user_id) FROM o_top)),
{_user_lines_sql("o_last", "old_usr")},
old_reports AS (SELECT * FROM old_cam UNION ALL SELECT * FROM old_usr)"""

REFERENCE_PARITY_REPORTS_SQL = with_upload_rows(_PARITY_SQL + """
SELECT report, key, line FROM old_reports
""")

PARITY_DIFFERENCES_SQL = with_upload_rows(_PARITY_SQL + f""",
{_camera_lines_sql("rows_all", "new_cam")},
c_sums AS (SELECT log_date, user_id, session_id, sum(nb_pics) AS nb_pics FROM rows_all WHERE user_id <> {_NIL} GROUP BY ALL),
c_top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY nb_pics DESC, session_id) AS rank
                         FROM (SELECT DISTINCT user_id, session_id, nb_pics FROM c_sums)) WHERE rank <= 10),
{_user_lines_sql("c_top", "new_usr")},
new_reports AS (SELECT * FROM new_cam UNION ALL SELECT * FROM new_usr)
SELECT coalesce(o.report, c.report) AS report, coalesce(o.key, c.key) AS key,
       o.line AS parity_line, c.line AS corrected_line
FROM old_reports o FULL OUTER JOIN new_reports c ON o.report = c.report AND o.key = c.key
WHERE o.line IS DISTINCT FROM c.line
""")

