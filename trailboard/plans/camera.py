"""Camera-side queries: session averages, daily and window top-100, report lines.

Each query takes ``(spark, folder)`` (the folder holding the input tables)
plus optional parameters; ``as_of`` defaults to the newest log date that has
a file. The ``*_SQL`` constants state the same results in DuckDB SQL over
views named like the input tables and are used as test oracles.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailboard.operators import aggregates as agg
from trailboard.operators import adjusted, report, topk
from trailboard.plans.context import load, resolve_as_of, run_folder, window_rows
from trailboard.sources.lines import session_log, with_upload_rows


def camera_session_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Average pictures per upload of each camera in each session on each log date."""
    avg = agg.camera_session_avg(session_log(load(spark, folder)))
    return avg.select("log_date", "camera_id", "session_id", "rows", "total", "avg_pics")


CAMERA_SESSION_AVG_SQL = with_upload_rows("""
SELECT log_date, camera_id, session_id, count(*) AS rows, sum(nb_pics) AS total,
       CAST(sum(nb_pics) / count(*) AS FLOAT) AS avg_pics
FROM upload_rows GROUP BY ALL
""")


def camera_daily_top100(spark: SparkSession, folder: str) -> DataFrame:
    """Per log date and camera, the 100 sessions with the highest average."""
    return topk.camera_daily_top(agg.camera_session_avg(session_log(load(spark, folder))))


CAMERA_DAILY_TOP100_SQL = with_upload_rows("""
avgs AS (SELECT log_date, camera_id, session_id, CAST(sum(nb_pics) / count(*) AS FLOAT) AS avg_pics
         FROM upload_rows GROUP BY ALL)
SELECT log_date, camera_id, CAST(rank AS INTEGER) AS rank, session_id, avg_pics FROM (
  SELECT *, row_number() OVER (PARTITION BY log_date, camera_id ORDER BY avg_pics DESC, session_id) AS rank
  FROM avgs) WHERE rank <= 100
""")

# Window entries of the camera job: session averages of the seven days ending as_of.
_CAMERA_WINDOW_SQL = """
avgs AS (SELECT log_date, camera_id, session_id, CAST(sum(nb_pics) / count(*) AS FLOAT) AS avg_pics
         FROM upload_rows, today WHERE log_date BETWEEN as_of - 6 AND as_of GROUP BY ALL),
ranked AS (SELECT a.*, row_number() OVER (PARTITION BY camera_id
             ORDER BY avg_pics DESC, (log_date = t.as_of) DESC, log_date, session_id) AS rank
           FROM avgs a, today t)
"""

_CAMERA_WINDOW_POSITIVE_SQL = """
pos AS (SELECT a.*, row_number() OVER (PARTITION BY camera_id
          ORDER BY avg_pics DESC, (log_date = t.as_of) DESC, log_date, session_id) AS rank
        FROM avgs a, today t WHERE avg_pics > 0)
"""


def camera_window_entries(spark: SparkSession, folder: str, as_of: dt.date | str | None = None):
    tables = load(spark, folder)
    day = resolve_as_of(tables, as_of)
    entries = agg.camera_session_avg(window_rows(tables, day))
    return day, entries.select("camera_id", "log_date", "session_id", "avg_pics")


def camera_window_top100(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per camera, the 100 best (day, session) entries of the window by average."""
    day, entries = camera_window_entries(spark, folder, as_of)
    return topk.camera_window_top(entries, day)


CAMERA_WINDOW_TOP100_SQL = with_upload_rows(_CAMERA_WINDOW_SQL + "," + _CAMERA_WINDOW_POSITIVE_SQL + """
SELECT camera_id, CAST(rank AS INTEGER) AS rank, log_date, session_id, avg_pics FROM pos WHERE rank <= 100
""")


def camera_window_ranking_full(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Every window entry with its rank, zeros included, and whether the report lists it."""
    day, entries = camera_window_entries(spark, folder, as_of)
    ranked = topk.camera_window_rank_all(entries, day)
    return ranked.select(
        "camera_id",
        "log_date",
        "session_id",
        "avg_pics",
        F.col("rank").cast("long").alias("rank"),
        ((F.col("rank") <= topk.CAMERA_K) & (F.col("avg_pics") > 0)).alias("listed"),
    )


CAMERA_WINDOW_RANKING_FULL_SQL = with_upload_rows(_CAMERA_WINDOW_SQL + """
SELECT camera_id, log_date, session_id, avg_pics, CAST(rank AS BIGINT) AS rank,
       rank <= 100 AND avg_pics > 0 AS listed
FROM ranked
""")


def camera_report_lines(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    """One report line per camera with an entry in the window, padded to 100 pairs."""
    day, entries = camera_window_entries(spark, folder, as_of)
    path = os.path.join(run_folder(spark, "camera-report"), report.report_name(report.CAMERA_REPORT_PREFIX, day))
    report.write_report(report.camera_lines(entries, day), path, "camera_id", single_file=True)
    return report.read_report(spark, path, "camera_id", "smallint")


# DuckDB prints 2.0 for a FLOAT where the report wants 2; the regex drops a trailing .0.
CAMERA_LINES_BODY = _CAMERA_WINDOW_SQL + """,
listed AS (
  SELECT camera_id,
    string_agg(CASE WHEN avg_pics > 0 AND rank <= 100
                    THEN session_id || ':' || regexp_replace(CAST(avg_pics AS VARCHAR), '\\.0$', '') || ',' END,
               '' ORDER BY rank) AS body,
    count(CASE WHEN avg_pics > 0 AND rank <= 100 THEN 1 END) AS n
  FROM ranked GROUP BY camera_id)
SELECT camera_id, CAST(camera_id AS VARCHAR) || '|' || coalesce(body, '')
       || repeat('00000000-0000-0000-0000-000000000000:0,', CAST(100 - n AS INTEGER)) AS line
FROM listed
"""

# DuckDB prints 2.0 for a FLOAT where the report wants 2; the regex drops a trailing .0.
CAMERA_REPORT_LINES_SQL = with_upload_rows(CAMERA_LINES_BODY)


def camera_top100_changes(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Entries that entered or left a camera's top 100 from the window of as_of - 1 to as_of."""
    tables = load(spark, folder)
    day = resolve_as_of(tables, as_of)
    rows = window_rows(tables, day, days=8)
    entries = agg.camera_session_avg(rows).select("camera_id", "log_date", "session_id", "avg_pics")
    tagged = in_windows(entries.where(F.col("avg_pics") > 0), [day - dt.timedelta(days=1), day])
    top = topk.camera_window_rank(tagged, F.col("as_of"), topk.CAMERA_K, keys=("as_of",))
    return window_changes(top, ["camera_id", "log_date", "session_id"], day)


def in_windows(entries: DataFrame, days: list[dt.date], length: int = 7) -> DataFrame:
    """``entries`` with an ``as_of`` column, one copy per given window day whose window holds the entry.

    Ranking several windows then takes one scan and one aggregation of the
    input instead of one per window.
    """
    first = F.lit(length - 1)
    holding = F.filter(
        F.array(*[F.lit(d) for d in days]),
        lambda d: F.col("log_date").between(F.date_sub(d, first), d),
    )
    return entries.withColumn("as_of", F.explode(holding))


def window_changes(ranked: DataFrame, key: list[str], day: dt.date) -> DataFrame:
    """Entries ranked in exactly one of two windows: 'entered' (only in ``day``'s) or 'left'.

    ``ranked`` holds the kept entries of both windows, tagged by ``as_of``;
    an entry is unique within a window, so a grouped count of 1 marks a
    change and its only row gives the rank. No join is needed.
    """
    grouped = ranked.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"), F.min("as_of").alias("_as_of"), F.min("rank").alias("_rank")
    )
    return grouped.where(F.col("_n") == 1).select(
        *key,
        F.when(F.col("_as_of") == F.lit(day), F.lit("entered")).otherwise(F.lit("left")).alias("change"),
        F.col("_rank").cast("int").alias("rank"),
    )


CAMERA_TOP100_CHANGES_SQL = with_upload_rows("""
avgs AS (SELECT log_date, camera_id, session_id, CAST(sum(nb_pics) / count(*) AS FLOAT) AS avg_pics
         FROM upload_rows, today WHERE log_date BETWEEN as_of - 7 AND as_of GROUP BY ALL),
b AS (SELECT * FROM (SELECT a.camera_id, a.log_date, a.session_id, row_number() OVER (PARTITION BY camera_id
        ORDER BY avg_pics DESC, (log_date = t.as_of) DESC, log_date, session_id) AS rank
      FROM avgs a, today t WHERE avg_pics > 0 AND log_date >= t.as_of - 6) WHERE rank <= 100),
a AS (SELECT * FROM (SELECT a.camera_id, a.log_date, a.session_id, row_number() OVER (PARTITION BY camera_id
        ORDER BY avg_pics DESC, (log_date = t.as_of - 1) DESC, log_date, session_id) AS rank
      FROM avgs a, today t WHERE avg_pics > 0 AND log_date <= t.as_of - 1) WHERE rank <= 100)
SELECT camera_id, log_date, session_id, 'entered' AS change, CAST(rank AS INTEGER) AS rank
FROM b WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.camera_id = b.camera_id AND a.log_date = b.log_date
                                             AND a.session_id = b.session_id)
UNION ALL
SELECT camera_id, log_date, session_id, 'left', CAST(rank AS INTEGER)
FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE a.camera_id = b.camera_id AND a.log_date = b.log_date
                                           AND a.session_id = b.session_id)
""")


def camera_usage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per log date and camera: uploads, distinct sessions and users, pictures."""
    return agg.camera_usage_daily(session_log(load(spark, folder)))


CAMERA_USAGE_DAILY_SQL = with_upload_rows("""
SELECT log_date, camera_id, count(*) AS uploads, count(DISTINCT session_id) AS sessions,
       count(DISTINCT user_id) AS users, sum(nb_pics) AS pics
FROM upload_rows GROUP BY ALL
""")


def camera_usage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads and pictures by (date, camera), by date and in total."""
    return agg.camera_usage_rollup(session_log(load(spark, folder)))


CAMERA_USAGE_ROLLUP_SQL = with_upload_rows("""
SELECT CASE grouping(log_date, camera_id) WHEN 0 THEN 'date_camera' WHEN 1 THEN 'date' ELSE 'total' END AS level,
       log_date, camera_id, count(*) AS uploads, sum(nb_pics) AS pics
FROM upload_rows GROUP BY ROLLUP (log_date, camera_id)
""")


def camera_avg_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per camera and day: mean session average and its change from the previous day with data."""
    from pyspark.sql import Window

    avg = agg.camera_session_avg(session_log(load(spark, folder)))
    daily = avg.groupBy("camera_id", "log_date").agg(
        F.count(F.lit(1)).alias("sessions"), F.avg(F.col("avg_pics").cast("double")).alias("mean_avg")
    )
    w = Window.partitionBy("camera_id").orderBy("log_date")
    return daily.select(
        "camera_id",
        "log_date",
        "sessions",
        "mean_avg",
        F.lag("log_date").over(w).alias("prev_date"),
        (F.col("mean_avg") - F.lag("mean_avg").over(w)).alias("delta"),
    )


CAMERA_AVG_TREND_SQL = with_upload_rows("""
avgs AS (SELECT log_date, camera_id, session_id, CAST(sum(nb_pics) / count(*) AS FLOAT) AS avg_pics
         FROM upload_rows GROUP BY ALL),
daily AS (SELECT camera_id, log_date, count(*) AS sessions, avg(CAST(avg_pics AS DOUBLE)) AS mean_avg
          FROM avgs GROUP BY ALL)
SELECT camera_id, log_date, sessions, mean_avg,
       lag(log_date) OVER (PARTITION BY camera_id ORDER BY log_date) AS prev_date,
       mean_avg - lag(mean_avg) OVER (PARTITION BY camera_id ORDER BY log_date) AS delta
FROM daily
""")


def camera_avg_adjusted(spark: SparkSession, folder: str) -> DataFrame:
    """Average pictures per upload of each camera, adjusted for who used it."""
    return adjusted.camera_avg_adjusted(agg.without_nil_user(session_log(load(spark, folder))))


def camera_pics_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per camera, how many uploads reported each number of pictures."""
    return agg.camera_pics_histogram(session_log(load(spark, folder)))


CAMERA_PICS_HISTOGRAM_SQL = with_upload_rows("""
SELECT camera_id, nb_pics, count(*) AS uploads FROM upload_rows GROUP BY ALL
""")


def zero_average_cameras(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Cameras of the window whose every session average is 0: their line is padding only."""
    _, entries = camera_window_entries(spark, folder, as_of)
    return (
        entries.groupBy("camera_id")
        .agg(F.count(F.lit(1)).alias("entries"), F.max("avg_pics").alias("best"))
        .where(F.col("best") <= 0)
        .select("camera_id", "entries")
    )


ZERO_AVERAGE_CAMERAS_SQL = with_upload_rows(_CAMERA_WINDOW_SQL + """
SELECT camera_id, count(*) AS entries FROM avgs GROUP BY camera_id HAVING max(avg_pics) <= 0
""")
