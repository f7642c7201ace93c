"""Small fixed cases: window dates, grouped sums and the order of a ranked list."""

import datetime as dt

from trailboard.functions.dates import window_dates
from trailboard.operators import aggregates as agg
from trailboard.operators import topk


def U(n: int) -> str:
    """The UUID whose integer value is ``n``, in canonical form."""
    h = f"{n:032x}"
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def test_window_dates_are_seven_distinct_ascending_ending_today():
    as_of = dt.date(2026, 3, 1)
    dates = window_dates(as_of)
    assert len(set(dates)) == 7
    assert dates == sorted(dates) and dates[-1] == as_of and dates[0] == dt.date(2026, 2, 23)


def test_group_sum_per_user_and_session(spark):
    rows = [(1, 100, 3), (2, 200, 2), (3, 100, 0), (2, 200, 1), (1, 100, 2), (1, 500, 4)]
    df = spark.createDataFrame(
        [(dt.date(2026, 1, 1), U(u), U(s), p) for u, s, p in rows],
        "log_date date, user_id string, session_id string, nb_pics smallint",
    )
    got = sorted((r.user_id, r.session_id, r.nb_pics) for r in agg.user_session_sum(df).collect())
    assert got == [(U(1), U(100), 5), (U(1), U(500), 4), (U(2), U(200), 3), (U(3), U(100), 0)]


def test_ranked_list_is_descending(spark):
    df = spark.createDataFrame(
        [(dt.date(2026, 1, 1), 1, U(n), float(n)) for n in (1, 2, 3)],
        "log_date date, camera_id smallint, session_id string, avg_pics float",
    )
    got = [(r.session_id, r.avg_pics) for r in topk.camera_daily_top(df).orderBy("rank").collect()]
    assert got == [(U(3), 3.0), (U(2), 2.0), (U(1), 1.0)]


def test_single_entry_is_the_maximum(spark):
    df = spark.createDataFrame(
        [(dt.date(2026, 1, 1), 1, U(42), 2.0)], "log_date date, camera_id smallint, session_id string, avg_pics float"
    )
    top = topk.camera_window_top(df, dt.date(2026, 1, 1)).collect()
    assert [(r.rank, r.session_id, r.avg_pics) for r in top] == [(1, U(42), 2.0)]
