"""Queries over who played with whom and which cameras were used together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailboard.operators import aggregates as agg
from trailboard.operators import graph
from trailboard.plans.context import load
from trailboard.sources.lines import session_log, with_upload_rows


def camera_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of cameras used in the same session on the same day, with how many such sessions."""
    return graph.camera_cooccurrence(session_log(load(spark, folder)))


CAMERA_COOCCURRENCE_SQL = with_upload_rows("""
s AS (SELECT DISTINCT log_date, session_id, camera_id FROM upload_rows)
SELECT a.camera_id AS camera_a, b.camera_id AS camera_b, count(*) AS sessions
FROM s a JOIN s b ON a.log_date = b.log_date AND a.session_id = b.session_id AND a.camera_id < b.camera_id
GROUP BY ALL
""")


def players_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of users who shared a session (any day, a session counts once), with the count."""
    rows = agg.without_nil_user(session_log(load(spark, folder)))
    return graph.players_together(graph.session_members(rows))


PLAYERS_TOGETHER_SQL = with_upload_rows("""
m AS (SELECT DISTINCT session_id, user_id FROM upload_rows
      WHERE user_id <> '00000000-0000-0000-0000-000000000000')
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS sessions
FROM m a JOIN m b ON a.session_id = b.session_id AND a.user_id < b.user_id
GROUP BY ALL
""")


def player_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of users linked through shared sessions: smallest id of the group and its size."""
    rows = agg.without_nil_user(session_log(load(spark, folder)))
    return graph.connected_groups(graph.session_members(rows))


# Connected groups by recursive reachability: each user collects the smaller ids that reach it.
# Quadratic in group size, so it suits small tables only; the Spark query propagates labels instead.
PLAYER_GROUPS_SQL = with_upload_rows("""
m AS (SELECT DISTINCT session_id, user_id FROM upload_rows WHERE user_id <> '00000000-0000-0000-0000-000000000000'),
e AS (SELECT DISTINCT a.user_id AS u, b.user_id AS v FROM m a JOIN m b USING (session_id)),
reach(u, label) AS (
  SELECT u, u FROM e WHERE u = v
  UNION
  SELECT e.v, r.label FROM reach r JOIN e ON e.u = r.u WHERE r.label < e.v),
g AS (SELECT u AS user_id, min(label) AS group_id FROM reach GROUP BY u)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS size FROM g
""").replace("WITH ", "WITH RECURSIVE ", 1)

