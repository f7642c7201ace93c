"""Activity queries: daily actives, new users, sessions, and sketch-based estimates.

The estimates use mergeable sketches: ``hll_sketch_agg`` (HyperLogLog, kept
exact in its list/set modes for small groups) for distinct counts and
``percentile_approx`` (a Greenwald-Khanna summary) for quantiles. Both
aggregate partially on the map side, so a day or camera holding a large
share of the rows costs one small sketch per task, not a shuffle of its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailboard.functions.fields import NIL_UUID
from trailboard.operators import aggregates as agg
from trailboard.operators.lineage import checkpointed
from trailboard.plans.camera import camera_window_entries
from trailboard.plans.context import load
from trailboard.sources.catalog import dates_with_files
from trailboard.sources.lines import session_log, with_upload_rows

# log2 of the HLL register count: 2^14 registers give about 0.8% standard
# error, so a 5% bound sits more than six standard errors out.
HLL_LG_K = 14
# Rank accuracy of percentile_approx: relative rank error at most 1/accuracy.
QUANTILE_ACCURACY = 10_000

_NON_NIL = f"user_id <> '{NIL_UUID}'"


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per log date with a file: distinct users (nil left out), sessions, cameras, uploads, pictures.

    Dates whose files hold no valid row are kept with zero counts.
    """
    tables = load(spark, folder)
    rows = session_log(tables)
    daily = rows.groupBy("log_date").agg(
        F.count_distinct(F.when(F.col("user_id") != NIL_UUID, F.col("user_id"))).alias("users"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("camera_id").alias("cameras"),
        F.count(F.lit(1)).alias("uploads"),
        F.sum("nb_pics").cast("long").alias("pics"),
    )

    def zero(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return dates_with_files(tables.log_files).join(daily, "log_date", "left").select(
        "log_date", zero("users"), zero("sessions"), zero("cameras"), zero("uploads"), zero("pics")
    )


DAILY_ACTIVE_USERS_SQL = with_upload_rows(f"""
d AS (SELECT log_date, count(DISTINCT CASE WHEN {_NON_NIL} THEN user_id END) AS users,
             count(DISTINCT session_id) AS sessions, count(DISTINCT camera_id) AS cameras,
             count(*) AS uploads, sum(nb_pics) AS pics FROM upload_rows GROUP BY log_date)
SELECT f.log_date, coalesce(users, 0) AS users, coalesce(sessions, 0) AS sessions,
       coalesce(cameras, 0) AS cameras, coalesce(uploads, 0) AS uploads, coalesce(pics, 0) AS pics
FROM (SELECT DISTINCT log_date FROM dated_files) f LEFT JOIN d USING (log_date)
""")


def new_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per log date: users seen for the first time in the whole input, and returning users."""
    rows = agg.without_nil_user(session_log(load(spark, folder)))
    active = rows.select("user_id", "log_date").distinct()
    first = F.min("log_date").over(Window.partitionBy("user_id"))
    flagged = active.withColumn("is_new", F.col("log_date") == first)
    return flagged.groupBy("log_date").agg(
        F.count(F.when(F.col("is_new"), 1)).alias("new"),
        F.count(F.when(~F.col("is_new"), 1)).alias("returning"),
    )


NEW_USERS_DAILY_SQL = with_upload_rows(f"""
a AS (SELECT DISTINCT user_id, log_date FROM upload_rows WHERE {_NON_NIL}),
f AS (SELECT user_id, min(log_date) AS first_date FROM a GROUP BY user_id)
SELECT log_date, count(*) FILTER (WHERE log_date = first_date) AS new,
       count(*) FILTER (WHERE log_date <> first_date) AS returning
FROM a JOIN f USING (user_id) GROUP BY log_date
""")


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the users who first played on a day, how many played again each number of days later."""
    rows = agg.without_nil_user(session_log(load(spark, folder)))
    users = rows.groupBy("user_id").agg(F.collect_set("log_date").alias("days"))  # one entry a day at most
    first = F.array_min("days").alias("first_date")
    played = users.select(first, F.explode("days").alias("day")).groupBy("first_date", F.date_diff("day", "first_date").alias("days_after"))
    counted = played.agg(F.count("*").alias("users"))
    cohort = F.max("users").over(Window.partitionBy("first_date"))  # all of them played on the first day
    return counted.withColumn("cohort", cohort).withColumn("share", F.col("users") / F.col("cohort"))


USER_RETENTION_SQL = with_upload_rows(f"""
a AS (SELECT DISTINCT user_id, log_date FROM upload_rows WHERE {_NON_NIL}),
f AS (SELECT user_id, min(log_date) AS first_date FROM a GROUP BY user_id),
c AS (SELECT first_date, count(*) AS cohort FROM f GROUP BY first_date)
SELECT first_date, CAST(log_date - first_date AS INTEGER) AS days_after, count(*) AS users, any_value(cohort) AS cohort,
       count(*) / any_value(cohort) AS share
FROM a JOIN f USING (user_id) JOIN c USING (first_date) GROUP BY ALL
""")


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per log date and session: uploads, players, cameras, pictures and the largest count."""
    return agg.session_summary(session_log(load(spark, folder)))


SESSION_SUMMARY_SQL = with_upload_rows("""
SELECT log_date, session_id, count(*) AS uploads, count(DISTINCT user_id) AS players,
       count(DISTINCT camera_id) AS cameras, sum(nb_pics) AS pics, max(nb_pics) AS max_pics
FROM upload_rows GROUP BY ALL
""")


def sessions_unexpected_size(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of a day whose distinct non-nil players are not the expected ten."""
    rows = session_log(load(spark, folder))
    # Counted over all rows, so a session whose only uploads come from the nil user shows 0 players.
    real_user = F.when(F.col("user_id") != NIL_UUID, F.col("user_id"))
    players = rows.groupBy("log_date", "session_id").agg(F.count_distinct(real_user).alias("players"))
    return players.where(F.col("players") != 10)


SESSIONS_UNEXPECTED_SIZE_SQL = with_upload_rows(f"""
SELECT log_date, session_id, count(DISTINCT CASE WHEN {_NON_NIL} THEN user_id END) AS players
FROM upload_rows GROUP BY ALL HAVING count(DISTINCT CASE WHEN {_NON_NIL} THEN user_id END) <> 10
""")


def sessions_across_days(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions with valid rows in two or more daily logs (e.g. running past midnight)."""
    rows = session_log(load(spark, folder))
    per_day = rows.groupBy("session_id", "log_date").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_day.groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.min("log_date").alias("first_date"),
            F.max("log_date").alias("last_date"),
            F.sum("n").alias("uploads"),
        )
        .where(F.col("days") >= 2)
    )


SESSIONS_ACROSS_DAYS_SQL = with_upload_rows("""
SELECT session_id, count(DISTINCT log_date) AS days, min(log_date) AS first_date, max(log_date) AS last_date,
       count(*) AS uploads
FROM upload_rows GROUP BY session_id HAVING count(DISTINCT log_date) >= 2
""")


def distinct_estimate(column: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_LG_K))


def approx_users_per_camera_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per log date and camera (nil user counted)."""
    rows = session_log(load(spark, folder))
    return rows.groupBy("log_date", "camera_id").agg(distinct_estimate("user_id").alias("users_est"))


def approx_sessions_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sessions and users per log date."""
    rows = session_log(load(spark, folder))
    return rows.groupBy("log_date").agg(
        distinct_estimate("session_id").alias("sessions_est"),
        distinct_estimate("user_id").alias("users_est"),
    )


def approx_camera_avg_quantiles(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the window's session averages per camera."""
    _, entries = camera_window_entries(spark, folder, as_of)
    q = F.percentile_approx("avg_pics", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = entries.groupBy("camera_id").agg(F.count(F.lit(1)).alias("entries"), q.alias("q"))
    return per.select(
        "camera_id",
        "entries",
        F.col("q")[0].cast("float").alias("p50"),
        F.col("q")[1].cast("float").alias("p90"),
        F.col("q")[2].cast("float").alias("p99"),
    )


def user_activity_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's longest run of consecutive log dates with an upload; of equally long ones the latest.

    Dates of one run, less their position among the user's dates, give the same day.
    """
    active = agg.without_nil_user(session_log(load(spark, folder))).select("user_id", "log_date").distinct()
    position = F.row_number().over(Window.partitionBy("user_id").orderBy("log_date"))
    runs = active.withColumn("run", F.date_sub("log_date", position)).groupBy("user_id", "run").agg(
        F.count("*").cast("int").alias("days"), F.min("log_date").alias("first_date"), F.max("log_date").alias("last_date")
    )
    return runs.groupBy("user_id").agg(F.max(F.struct("days", "first_date", "last_date")).alias("longest")).select("user_id", "longest.*")


USER_ACTIVITY_STREAKS_SQL = with_upload_rows(f"""
a AS (SELECT DISTINCT user_id, log_date FROM upload_rows WHERE {_NON_NIL}),
r AS (SELECT *, log_date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY log_date) AS INTEGER) AS run FROM a),
s AS (SELECT user_id, count(*) AS days, min(log_date) AS first_date, max(log_date) AS last_date FROM r GROUP BY user_id, run)
SELECT user_id, days, first_date, last_date FROM s
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY days DESC, last_date DESC) = 1
""")


def uneven_session_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Players with more or fewer uploads than their session had trips.

    Everyone uploads once after each trip, so the most common number of uploads among a session's
    players is its number of trips (of equally common ones the greatest).
    """
    rows = agg.without_nil_user(session_log(load(spark, folder)))
    players = checkpointed(rows.groupBy("session_id", "user_id").agg(F.count("*").alias("uploads")))
    common = players.groupBy("session_id", "uploads").agg(F.count("*").alias("players"))
    trips = common.groupBy("session_id").agg(F.max(F.struct("players", "uploads")).alias("most"))
    found = players.join(trips.select("session_id", F.col("most.uploads").alias("trips")), "session_id").where("uploads <> trips")
    return found.select("session_id", "user_id", "uploads", "trips", (F.col("uploads") - F.col("trips")).alias("difference"))


UNEVEN_SESSION_UPLOADS_SQL = with_upload_rows(f"""
p AS (SELECT session_id, user_id, count(*) AS uploads FROM upload_rows WHERE {_NON_NIL} GROUP BY ALL),
t AS (SELECT session_id, uploads AS trips FROM p GROUP BY session_id, uploads
      QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY count(*) DESC, uploads DESC) = 1)
SELECT session_id, user_id, uploads, trips, uploads - trips AS difference FROM p JOIN t USING (session_id) WHERE uploads <> trips
""")
