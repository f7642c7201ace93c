"""Daily summaries, streaks, uneven sessions and samples against counts over all uploads, on logs made up for the tests."""

import collections
import datetime as dt
import tempfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from builders import Tables, day, line, uid
from oracle import assert_same
from trailboard.functions.fields import NIL_UUID
from trailboard.plans import activity, summaries


def test_shared_users_of_large_periods_are_close(spark):
    users = spark.range(60_000).select(F.format_string("u%d", "id").alias("user_id"), F.col("id"))
    days = [(day(1), 0, 40_000), (day(2), 20_000, 50_000), (day(8), 30_000, 60_000)]
    rows = None
    for d, low, high in days:
        own = users.where(F.col("id").between(low, high - 1)).select("user_id", F.lit(d).alias("log_date"))
        rows = own if rows is None else rows.union(own)
    stored = summaries.DailyActivity(spark, tempfile.mkdtemp(prefix="run-"))
    stored.add_active_users(rows)
    stored.add_active_users(rows.where(F.col("log_date") == F.lit(day(2))))  # a day done again counts once
    periods = [(day(1), day(2)), (day(8), day(9)), (day(1), day(1)), (day(20), day(21))]
    got = {(r.a_first.day, r.a_last.day, r.b_first.day): (r.both_est, r.either_est) for r in stored.shared_users(periods).collect()}
    exact = {(1, 1, 1): (40_000, 50_000), (1, 1, 8): (10_000, 60_000), (1, 2, 8): (20_000, 60_000), (1, 1, 20): (0, 40_000), (1, 2, 20): (0, 50_000), (8, 9, 20): (0, 30_000)}
    assert got.keys() == exact.keys()
    assert all(abs(g - e) <= 0.05 * exact[k][1] for k, own in got.items() for g, e in zip(own, exact[k], strict=True))


def test_heavy_users_keep_their_bounds(spark):
    # One user has half of all uploads, some have one in 1000 to 2000 of them, and most have one or two.
    uploads_of = {"half": 20_000, **{f"near{k}": 10 + 2 * k for k in range(30)}, **{f"few{k}": 1 + k % 2 for k in range(14_000)}}
    each = [(user, n * (1 + d % 2) // 2, day(d)) for user, n in uploads_of.items() for d in (1, 2, 5, 9)]
    rows = spark.createDataFrame([x for x in each if x[1]], "user_id string, n long, log_date date").withColumn("copy", F.explode(F.expr("sequence(1, n)")))
    stored = summaries.DailyActivity(spark, tempfile.mkdtemp(prefix="run-"))
    stored.add_heavy_users(rows)
    got = collections.defaultdict(dict)
    for r in stored.heavy_users(day(1), day(12)).collect():
        got[r.as_of][r.user_id] = r.uploads_est, r.total
    for as_of in (day(d) for d in range(1, 13)):
        true = collections.Counter()
        for user, n, d in each:
            if as_of - dt.timedelta(days=6) <= d <= as_of:
                true[user] += n
        total = true.total()
        assert {t for _, t in got[as_of].values()} == {total}
        assert {u for u, n in true.items() if 1000 * n >= total} <= got[as_of].keys()
        assert all(2000 * true[u] >= total and 2000 * abs(true[u] - n) <= total for u, (n, _) in got[as_of].items())


def folder(spark):
    t = Tables()
    active = {1: [1, 2, 3, 7, 8, 9, 20], 2: [5], 3: [28, 30, 31], 4: [2, 4, 6]}
    for d in range(1, 32):
        if d != 8:
            t.day_file(day(d), [line(uid(u), uid(d, kind=1), 1, 0) for u, own in active.items() if d in own] + [line(NIL_UUID, uid(d, kind=1), 1, 1)])
    t.day_file(dt.date(2027, 1, 1), [line(uid(3), uid(99, kind=1), 1, 1)] * 2)
    # Trips of three sessions: one upload of user 12 is lost, user 13 sent one twice; the last has two common numbers.
    for session, own in {40: {11: 3, 12: 2, 13: 4, 14: 3}, 41: {11: 2, 12: 2}, 42: {11: 1, 12: 2}}.items():
        t.day_file(day(15), [line(uid(u), uid(session, kind=1), 2, 1) for u, n in own.items() for _ in range(n)], node=f"node-{session}")
    return t.write(spark)


def test_streaks_and_uneven_sessions(spark):
    where = folder(spark)
    got = {int(r.user_id[-2:], 16): (r.days, r.first_date, r.last_date) for r in activity.user_activity_streaks(spark, where).collect()}
    # No log of day 8 parts the first user's days; the third user's streak goes on into the new year.
    assert {u: got[u] for u in range(1, 5)} == {1: (3, day(1), day(3)), 2: (1, day(5), day(5)), 3: (3, day(30), dt.date(2027, 1, 1)), 4: (1, day(6), day(6))}
    assert_same(activity.user_activity_streaks(spark, where), activity.USER_ACTIVITY_STREAKS_SQL, where)
    uneven = {(int(r.session_id[-2:], 16), int(r.user_id[-2:], 16)): (r.trips, r.difference) for r in activity.uneven_session_uploads(spark, where).collect()}
    assert uneven == {(40, 12): (3, -1), (40, 13): (3, 1), (42, 11): (2, -1)}
    assert_same(activity.uneven_session_uploads(spark, where), activity.UNEVEN_SESSION_UPLOADS_SQL, where)
    assert_same(summaries.returning_users_estimate(spark, where), summaries.RETURNING_USERS_SQL, where)
