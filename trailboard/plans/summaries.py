"""Small daily summaries of who was active, merged to answer questions about any period.

Each log date has one stored summary whose size doesn't depend on the number of uploads:

* ``active_users``: a theta sketch of the day's users. Sketches of several days can be united and
  intersected, so it tells how many users two periods share;
* ``heavy_users``: the users with at least one in ``SHARES`` of the day's uploads, with exact counts, and
  the day's total. A user left out on some days of a period misses less than one in ``SHARES`` of the
  period's uploads in all.

Questions read the summaries alone, never the logs.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailboard.functions.dates import WINDOW_DAYS, as_date
from trailboard.functions.fields import NIL_UUID
from trailboard.operators import aggregates as agg
from trailboard.operators.lineage import checkpointed
from trailboard.plans.context import load, run_folder
from trailboard.plans.storage import overwrite_partitions, read_table
from trailboard.sources.lines import session_log, with_upload_rows

#: Log2 of the entries of a sketch (128 KB a day): exact up to 16,384 users, then about 0.8 % standard error.
SKETCH_ENTRIES = 14
#: A day's summary keeps at most so many heavy users.
SHARES = 4000


class DailyActivity:
    """The stored summaries below one folder, one partition for each log date."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _store(self, name: str, summary: DataFrame) -> None:
        overwrite_partitions(summary, os.path.join(self.root, name), ["log_date"])

    def _read(self, name: str, columns: str, marker: str) -> DataFrame:
        schema = self.spark.createDataFrame([], columns).schema
        return read_table(self.spark, os.path.join(self.root, name), schema, marker)

    def add_active_users(self, rows: DataFrame) -> None:
        """Summarise the users of the log dates of ``rows``, replacing earlier summaries of these dates."""
        users = agg.without_nil_user(rows).groupBy("log_date")
        self._store("active_users", users.agg(F.theta_sketch_agg("user_id", SKETCH_ENTRIES).alias("users")))

    def add_heavy_users(self, rows: DataFrame) -> None:
        """Summarise the heavy users of the log dates of ``rows``, replacing earlier summaries of these dates."""
        counts = checkpointed(rows.groupBy("log_date", "user_id").agg(F.count("*").alias("uploads")))
        totals = counts.groupBy("log_date").agg(F.sum("uploads").alias("total"))
        heavy = counts.join(F.broadcast(totals), "log_date").where(F.col("uploads") * SHARES >= F.col("total")).drop("total")
        whole = totals.select("log_date", F.lit(None).cast("string").alias("user_id"), F.col("total").alias("uploads"))
        self._store("heavy_users", heavy.unionByName(whole))

    def weeks(self) -> list[tuple[dt.date, dt.date]]:
        """Every calendar week, Monday to Sunday, with an active user."""
        dates = self._read("active_users", "users binary, log_date date", "users").select(F.trunc("log_date", "week").alias("monday"))
        return [(r.monday, r.monday + dt.timedelta(days=6)) for r in dates.distinct().collect()]

    def shared_users(self, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
        """Estimated users active in both and in either of every two ``periods`` (first and last date)."""
        frame = self.spark.createDataFrame(sorted(set(periods)), "first date, last date")
        days = frame.select("first", "last", F.explode(F.sequence("first", "last")).alias("log_date"))
        stored = self._read("active_users", "users binary, log_date date", "users")
        united = days.join(stored, "log_date", "left").where("users IS NOT NULL").groupBy("first", "last").agg(F.theta_union_agg("users", SKETCH_ENTRIES).alias("users"))
        own = checkpointed(frame.join(united, ["first", "last"], "left"))
        a, b = (own.select(*[F.col(x).alias(f"{side}_{x}") for x in own.columns]) for side in "ab")
        pairs = a.join(b, F.struct("a_first", "a_last") < F.struct("b_first", "b_last"))
        both = F.theta_sketch_estimate(F.theta_intersection("a_users", "b_users"))
        either = F.theta_sketch_estimate(F.coalesce(F.theta_union("a_users", "b_users", SKETCH_ENTRIES), "a_users", "b_users"))
        counts = [F.coalesce(x.cast("long"), F.lit(0)) for x in (both, either)]
        return pairs.select("a_first", "a_last", "b_first", "b_last", F.least(*counts).alias("both_est"), counts[1].alias("either_est"))

    def heavy_users(self, start: dt.date, end: dt.date) -> DataFrame:
        """Users behind an unusual share of the uploads of the seven days ending on each date from ``start`` to ``end``.

        All with one in 1000 uploads are there and none with fewer than one in 2000; counts are at most one
        in 4000 uploads too low.
        """
        stored = self._read("heavy_users", "user_id string, uploads long, log_date date", "uploads")
        windows = F.expr(f"filter(sequence(log_date, date_add(log_date, {WINDOW_DAYS - 1})), d -> d BETWEEN DATE '{start}' AND DATE '{end}')")
        near = stored.where(F.col("log_date").between(F.lit(start - dt.timedelta(days=WINDOW_DAYS - 1)), F.lit(end)))
        sums = near.select(F.explode(windows).alias("as_of"), "user_id", "uploads").groupBy("as_of", "user_id").agg(F.sum("uploads").alias("uploads_est"))
        totals = sums.where("user_id IS NULL").select("as_of", F.col("uploads_est").alias("total"))
        # A count may be up to total / SHARES too low, so this finds all with total / 1000 uploads.
        enough = F.col("uploads_est") * SHARES >= F.col("total") * (SHARES // 1000 - 1)
        return sums.where("user_id IS NOT NULL").join(totals, "as_of").where(enough).select("as_of", "user_id", "uploads_est", "total")


def returning_users_estimate(spark: SparkSession, folder: str, periods: list | None = None) -> DataFrame:
    """About how many users were active in both, and in either, of every two periods.

    ``periods`` lists first and last log dates; by default every calendar week with an upload.
    """
    activity = DailyActivity(spark, run_folder(spark, "active-users"))
    activity.add_active_users(session_log(load(spark, folder)))
    chosen = activity.weeks() if periods is None else [(as_date(a), as_date(b)) for a, b in periods]
    return activity.shared_users(chosen)


#: The exact numbers that the estimates approach.
RETURNING_USERS_SQL = with_upload_rows(f"""
a AS (SELECT DISTINCT CAST(date_trunc('week', log_date) AS DATE) AS w, user_id FROM upload_rows WHERE user_id <> '{NIL_UUID}'),
n AS (SELECT w, count(*) AS n FROM a GROUP BY w),
both_weeks AS (SELECT x.w AS p, y.w AS q, count(*) AS n FROM a x JOIN a y ON x.user_id = y.user_id AND x.w < y.w GROUP BY ALL)
SELECT x.w AS a_first, CAST(x.w + 6 AS DATE) AS a_last, y.w AS b_first, CAST(y.w + 6 AS DATE) AS b_last,
       coalesce(s.n, 0) AS both_est, x.n + y.n - coalesce(s.n, 0) AS either_est
FROM n x JOIN n y ON x.w < y.w LEFT JOIN both_weeks s ON s.p = x.w AND s.q = y.w
""")


def heavy_users_by_window(spark: SparkSession, folder: str, start="2026-12-01", end="2026-12-28") -> DataFrame:
    """For the seven days ending on each date from ``start`` to ``end``, the users with an unusual share of uploads."""
    activity = DailyActivity(spark, run_folder(spark, "heavy-users"))
    activity.add_heavy_users(session_log(load(spark, folder)))
    return activity.heavy_users(as_date(start), as_date(end))
