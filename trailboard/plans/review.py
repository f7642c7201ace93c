"""Leaderboard entries to look at before the reports are published."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailboard.operators import aggregates as agg
from trailboard.operators import topk
from trailboard.operators.lineage import checkpointed
from trailboard.plans.camera import CAMERA_WINDOW_TOP100_SQL
from trailboard.plans.context import load, resolve_as_of, window_rows
from trailboard.plans.users import USER_WINDOW_TOP10_SQL
from trailboard.sources.lines import with_upload_rows

#: A trip ends when a team has this many pictures, so no upload can report more.
TEAM_PICS = 5


def suspect_leaderboard_entries(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Entries of both leaderboards of ``as_of`` that rest on at least one upload with too many pictures.

    The evidence is added up with the totals that the leaderboards rank, so no upload is looked up again.
    """
    tables = load(spark, folder)
    day = resolve_as_of(tables, as_of)
    # Both leaderboards start from these sums, which are stored once.
    sums = checkpointed(
        window_rows(tables, day).groupBy("log_date", "user_id", "session_id", "camera_id").agg(
            F.count("*").alias("uploads"), F.sum("nb_pics").alias("pics"),
            F.count_if(F.col("nb_pics") > TEAM_PICS).alias("impossible"), F.max("nb_pics").alias("max_pics"),
        )
    )
    evidence = [F.sum("uploads").alias("uploads"), F.sum("impossible").alias("impossible"), F.max("max_pics").alias("max_pics")]
    by_camera = sums.groupBy("log_date", "camera_id", "session_id").agg(*evidence, F.sum("pics").alias("pics"))
    averages = by_camera.withColumn("avg_pics", (F.col("pics") / F.col("uploads")).cast("float")).where("avg_pics > 0")
    by_user = agg.without_nil_user(sums).groupBy("log_date", "user_id", "session_id").agg(*evidence, F.sum("pics").alias("nb_pics"))
    totals = by_user.groupBy("user_id", "session_id", "nb_pics").agg(*evidence)  # equal totals of several days are one entry

    def entries(report: str, key: str, ranked: DataFrame) -> DataFrame:
        return ranked.where("impossible > 0").select(
            F.lit(report).alias("report"), F.col(key).cast("string").alias("id"), F.col("rank").cast("int").alias("rank"),
            "session_id", "uploads", "impossible", "max_pics",
        )

    cameras = entries("camera", "camera_id", topk.camera_window_rank(averages, day, topk.CAMERA_K))
    return cameras.unionByName(entries("user", "user_id", topk.user_window_rank(totals)))


SUSPECT_LEADERBOARD_ENTRIES_SQL = with_upload_rows(f"""
totals AS (SELECT log_date, user_id, session_id, sum(nb_pics) AS total FROM upload_rows, today
           WHERE log_date BETWEEN as_of - 6 AND as_of GROUP BY ALL),
based AS (
  SELECT 'camera' AS report, CAST(c.camera_id AS VARCHAR) AS id, c.rank, c.session_id, r.nb_pics
  FROM ({CAMERA_WINDOW_TOP100_SQL}) c
  JOIN upload_rows r ON r.log_date = c.log_date AND r.camera_id = c.camera_id AND r.session_id = c.session_id
  UNION ALL
  SELECT 'user', t.user_id, t.rank, t.session_id, r.nb_pics
  FROM ({USER_WINDOW_TOP10_SQL}) t
  JOIN totals d ON d.user_id = t.user_id AND d.session_id = t.session_id AND d.total = t.nb_pics
  JOIN upload_rows r ON r.log_date = d.log_date AND r.user_id = d.user_id AND r.session_id = d.session_id)
SELECT report, id, rank, session_id, count(*) AS uploads, count(*) FILTER (WHERE nb_pics > {TEAM_PICS}) AS impossible,
       max(nb_pics) AS max_pics
FROM based GROUP BY report, id, rank, session_id HAVING max(nb_pics) > {TEAM_PICS}
""")
