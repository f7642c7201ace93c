"""User-side queries: session sums, daily and window top-10, report lines and audits.

The nil user id is left out of every user ranking. ``as_of`` defaults to the
newest log date that has a file. ``*_SQL`` constants are DuckDB reference
SQL for the same results, used as test oracles.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailboard.operators import aggregates as agg
from trailboard.operators import report, topk
from trailboard.operators.lineage import checkpointed
from trailboard.plans.camera import in_windows, window_changes
from trailboard.plans.context import load, resolve_as_of, run_folder, window_rows
from trailboard.sources.lines import session_log, with_upload_rows

_NON_NIL = "user_id <> '00000000-0000-0000-0000-000000000000'"


def user_session_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Total pictures of each user in each session on each log date (true sum, no wrap)."""
    sums = agg.user_session_sum(session_log(load(spark, folder)))
    return sums.select("log_date", "user_id", "session_id", "rows", "nb_pics")


USER_SESSION_SUM_SQL = with_upload_rows(f"""
SELECT log_date, user_id, session_id, count(*) AS rows, sum(nb_pics) AS nb_pics
FROM upload_rows WHERE {_NON_NIL} GROUP BY ALL
""")


def user_daily_top10(spark: SparkSession, folder: str) -> DataFrame:
    """Per log date and user, the 10 sessions with the most pictures."""
    return topk.user_daily_top(agg.user_session_sum(session_log(load(spark, folder))))


USER_DAILY_TOP10_SQL = with_upload_rows(f"""
sums AS (SELECT log_date, user_id, session_id, sum(nb_pics) AS nb_pics FROM upload_rows
         WHERE {_NON_NIL} GROUP BY ALL)
SELECT log_date, user_id, CAST(rank AS INTEGER) AS rank, session_id, nb_pics FROM (
  SELECT *, row_number() OVER (PARTITION BY log_date, user_id ORDER BY nb_pics DESC, session_id) AS rank
  FROM sums) WHERE rank <= 10
""")

# Distinct (user, session, sum) entries of the seven days ending as_of, ranked per user.
_USER_WINDOW_SQL = f"""
sums AS (SELECT log_date, user_id, session_id, sum(nb_pics) AS nb_pics FROM upload_rows, today
         WHERE {_NON_NIL} AND log_date BETWEEN as_of - 6 AND as_of GROUP BY ALL),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY nb_pics DESC, session_id) AS rank
                       FROM (SELECT DISTINCT user_id, session_id, nb_pics FROM sums)) WHERE rank <= 10)
"""


def user_window_sums(spark: SparkSession, folder: str, as_of=None, days: int = 7):
    tables = load(spark, folder)
    day = resolve_as_of(tables, as_of)
    return day, agg.user_session_sum(window_rows(tables, day, days))


def user_window_top10(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per user, the 10 best distinct (session, pictures) entries of the window."""
    _, sums = user_window_sums(spark, folder, as_of)
    return topk.user_window_top(sums)


USER_WINDOW_TOP10_SQL = with_upload_rows(_USER_WINDOW_SQL + """
SELECT user_id, CAST(rank AS INTEGER) AS rank, session_id, nb_pics FROM top
""")


def user_report_lines(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    """One report line per user of the window: ``user|session:pics,...,``."""
    day, sums = user_window_sums(spark, folder, as_of)
    path = os.path.join(run_folder(spark, "user-report"), report.report_name(report.USER_REPORT_PREFIX, day))
    report.write_report(report.user_lines(topk.user_window_top(sums)), path, "user_id", single_file=False)
    return report.read_report(spark, path, "user_id", "string")


USER_LINES_BODY = _USER_WINDOW_SQL + """
SELECT user_id, user_id || '|' || string_agg(session_id || ':' || CAST(nb_pics AS VARCHAR) || ',', '' ORDER BY rank) AS line
FROM top GROUP BY user_id
"""

USER_REPORT_LINES_SQL = with_upload_rows(USER_LINES_BODY)


def user_top10_changes(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    """(user, session, sum) entries that entered or left a user's top 10 from as_of - 1 to as_of."""
    day, sums = user_window_sums(spark, folder, as_of, days=8)
    tagged = in_windows(sums, [day - dt.timedelta(days=1), day])
    top = topk.user_window_top(tagged, topk.USER_K, keys=("as_of",))
    return window_changes(top, ["user_id", "session_id", "nb_pics"], day)


USER_TOP10_CHANGES_SQL = with_upload_rows(f"""
sums AS (SELECT log_date, user_id, session_id, sum(nb_pics) AS nb_pics FROM upload_rows, today
         WHERE {_NON_NIL} AND log_date BETWEEN as_of - 7 AND as_of GROUP BY ALL),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY nb_pics DESC, session_id) AS rank
      FROM (SELECT DISTINCT user_id, session_id, nb_pics FROM sums, today WHERE log_date >= as_of - 6)) WHERE rank <= 10),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY nb_pics DESC, session_id) AS rank
      FROM (SELECT DISTINCT user_id, session_id, nb_pics FROM sums, today WHERE log_date <= as_of - 1)) WHERE rank <= 10)
SELECT user_id, session_id, nb_pics, 'entered' AS change, CAST(rank AS INTEGER) AS rank
FROM b WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.user_id = b.user_id AND a.session_id = b.session_id
                                             AND a.nb_pics = b.nb_pics)
UNION ALL
SELECT user_id, session_id, nb_pics, 'left', CAST(rank AS INTEGER)
FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE a.user_id = b.user_id AND a.session_id = b.session_id
                                           AND a.nb_pics = b.nb_pics)
""")


def user_window_totals(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per user over the window: uploads, distinct sessions, active days and pictures."""
    tables = load(spark, folder)
    day = resolve_as_of(tables, as_of)
    rows = agg.without_nil_user(window_rows(tables, day))
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("log_date").alias("days"),
        F.sum("nb_pics").cast("long").alias("pics"),
    )


USER_WINDOW_TOTALS_SQL = with_upload_rows(f"""
SELECT user_id, count(*) AS uploads, count(DISTINCT session_id) AS sessions,
       count(DISTINCT log_date) AS days, sum(nb_pics) AS pics
FROM upload_rows, today WHERE {_NON_NIL} AND log_date BETWEEN as_of - 6 AND as_of GROUP BY user_id
""")


def user_cross_day_collapses(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    """(user, session, sum) entries found on two or more days: the window's set union keeps one."""
    _, sums = user_window_sums(spark, folder, as_of)
    return (
        sums.groupBy("user_id", "session_id", "nb_pics")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.min("log_date").alias("first_date"),
            F.max("log_date").alias("last_date"),
        )
        .where(F.col("days") >= 2)
    )


USER_CROSS_DAY_COLLAPSES_SQL = with_upload_rows(f"""
sums AS (SELECT log_date, user_id, session_id, sum(nb_pics) AS nb_pics FROM upload_rows, today
         WHERE {_NON_NIL} AND log_date BETWEEN as_of - 6 AND as_of GROUP BY ALL)
SELECT user_id, session_id, nb_pics, count(*) AS days, min(log_date) AS first_date, max(log_date) AS last_date
FROM sums GROUP BY ALL HAVING count(*) >= 2
""")


def user_rolling_pics(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and active day: that day's pictures and the trailing seven calendar days' total."""
    rows = agg.without_nil_user(session_log(load(spark, folder)))
    daily = rows.groupBy("user_id", "log_date").agg(F.sum("nb_pics").cast("long").alias("day_pics"))
    week = Window.partitionBy("user_id").orderBy(F.unix_date("log_date")).rangeBetween(-6, 0)
    return daily.select("user_id", "log_date", "day_pics", F.sum("day_pics").over(week).alias("week_pics"))


USER_ROLLING_PICS_SQL = with_upload_rows(f"""
daily AS (SELECT user_id, log_date, sum(nb_pics) AS day_pics FROM upload_rows WHERE {_NON_NIL} GROUP BY ALL)
SELECT d.user_id, d.log_date, d.day_pics, sum(w.day_pics) AS week_pics
FROM daily d JOIN daily w ON w.user_id = d.user_id AND w.log_date BETWEEN d.log_date - 6 AND d.log_date
GROUP BY d.user_id, d.log_date, d.day_pics
""")


def user_sum_overflow_audit(spark: SparkSession, folder: str) -> DataFrame:
    """User-session sums above 255 and the value an 8-bit total would have wrapped to."""
    sums = agg.user_session_sum(session_log(load(spark, folder)))
    return sums.where(F.col("nb_pics") > 255).select(
        "log_date", "user_id", "session_id", "nb_pics", F.pmod("nb_pics", F.lit(256)).cast("int").alias("wrapped")
    )


USER_SUM_OVERFLOW_AUDIT_SQL = with_upload_rows(f"""
SELECT log_date, user_id, session_id, sum(nb_pics) AS nb_pics, CAST(sum(nb_pics) % 256 AS INTEGER) AS wrapped
FROM upload_rows WHERE {_NON_NIL} GROUP BY ALL HAVING sum(nb_pics) > 255
""")


def user_favorite_camera(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per user, the camera used most often in the window (ties to the smaller id) and its share.

    Counting by (user, camera) first spreads a very active user over many
    groups; the second aggregation then sees at most 256 rows per user.
    """
    tables = load(spark, folder)
    day = resolve_as_of(tables, as_of)
    rows = agg.without_nil_user(window_rows(tables, day))
    per_camera = rows.groupBy("user_id", "camera_id").agg(F.count(F.lit(1)).alias("uploads"))
    best = per_camera.groupBy("user_id").agg(
        F.max(F.struct("uploads", (-F.col("camera_id")).alias("neg_camera"))).alias("best"),
        F.sum("uploads").alias("all_uploads"),
    )
    return best.select(
        "user_id",
        (-F.col("best.neg_camera")).cast("smallint").alias("camera_id"),
        F.col("best.uploads").alias("uploads"),
        (F.col("best.uploads") / F.col("all_uploads")).alias("share"),
    )


USER_FAVORITE_CAMERA_SQL = with_upload_rows(f"""
per AS (SELECT user_id, camera_id, count(*) AS uploads FROM upload_rows, today
        WHERE {_NON_NIL} AND log_date BETWEEN as_of - 6 AND as_of GROUP BY ALL)
SELECT user_id, camera_id, uploads, uploads / total AS share FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY uploads DESC, camera_id) AS rn,
         sum(uploads) OVER (PARTITION BY user_id) AS total FROM per) WHERE rn = 1
""")


def global_top_sessions(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The 100 highest single-day user-session totals of the window, over all users.

    ``orderBy().limit()`` plans as a per-partition top 100 merged once, so only
    100 rows per task cross the network.
    """
    _, sums = user_window_sums(spark, folder, as_of)
    order = [F.col("nb_pics").desc(), F.col("log_date"), F.col("user_id"), F.col("session_id")]
    top = sums.orderBy(*order).limit(100)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "log_date",
        "user_id",
        "session_id",
        "nb_pics",
    )


GLOBAL_TOP_SESSIONS_SQL = with_upload_rows(f"""
sums AS (SELECT log_date, user_id, session_id, sum(nb_pics) AS nb_pics FROM upload_rows, today
         WHERE {_NON_NIL} AND log_date BETWEEN as_of - 6 AND as_of GROUP BY ALL)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY nb_pics DESC, log_date, user_id, session_id) AS INTEGER) AS rank,
                      log_date, user_id, session_id, nb_pics FROM sums) WHERE rank <= 100
""")


def heavy_users(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 users with the most uploads over the whole input, with their share of all rows."""
    rows = session_log(load(spark, folder))
    # The per-user counts (one row per user, far fewer than lines) are written once to the
    # checkpoint folder, so the lines are parsed once for both the ranking and the total.
    per_user = checkpointed(rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("uploads")))
    total = per_user.select(F.sum("uploads")).first()[0] or 0
    order = [F.col("uploads").desc(), F.col("user_id")]
    top = per_user.orderBy(*order).limit(20)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "user_id",
        "uploads",
        (F.col("uploads") / F.lit(total)).alias("share"),
    )


HEAVY_USERS_SQL = with_upload_rows("""
per AS (SELECT user_id, count(*) AS uploads FROM upload_rows GROUP BY user_id)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY uploads DESC, user_id) AS INTEGER) AS rank, user_id, uploads,
                      uploads / (SELECT count(*) FROM upload_rows) AS share FROM per) WHERE rank <= 20
""")
