"""Rankings, tie-breaks, zero averages, padding and the cross-day rules.

The logs are small and made up for the tests; each expectation is worked
out by hand or by a plain Python ranking of the same entries.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import Tables, day, line, uid
from trailboard.functions.fields import NIL_UUID
from trailboard.functions.text import float_text
from trailboard.operators import topk
from trailboard.plans import activity, camera, users

AS_OF = day(7)
PAD = f"{NIL_UUID}:0,"


def s(n):
    return uid(n, kind=1)


def u(n):
    return uid(n)


@pytest.fixture(scope="module")
def folder(spark):
    t = Tables()
    lines = {d: [] for d in range(1, 8)}
    # Camera 1: equal averages on different days and sessions.
    lines[3] += [line(u(1), s(30), 1, 2)]           # avg 2 on an older day
    lines[7] += [line(u(1), s(20), 1, 2)]           # avg 2 today: ranks before the older days
    lines[5] += [line(u(1), s(10), 1, 2)]           # avg 2 on day 5
    lines[5] += [line(u(2), s(11), 1, 1), line(u(3), s(11), 1, 2)]  # avg 1.5
    lines[6] += [line(u(2), s(12), 1, 1)] * 2 + [line(u(3), s(12), 1, 0)]  # avg 0.6666667
    lines[6] += [line(u(4), s(13), 1, 0)]           # avg 0: never listed
    # Camera 0: every upload reports 0 pictures; the camera still gets a padding-only line.
    lines[7] += [line(u(5), s(40), 0, 0), line(u(6), s(41), 0, 0)]
    # Camera 2: one session on two days keeps two entries, never a merged average.
    lines[6] += [line(u(7), s(50), 2, 4)]
    lines[7] += [line(u(7), s(50), 2, 1)]
    # Users: the same (session, sum) on two days counts once; a different sum stays twice.
    lines[1] += [line(u(8), s(60), 5, 3)]
    lines[2] += [line(u(8), s(60), 5, 3)]
    lines[3] += [line(u(8), s(60), 5, 1), line(u(8), s(60), 5, 1)]
    lines[4] += [line(u(8), s(61), 5, 0)]          # zero sums are listed
    lines[4] += [line(u(8), s(62 + i), 5, 200) for i in range(12)]  # 12 sessions, ties at the cut
    lines[4] += [line(u(8), s(63), 5, 100)]        # 300 in one session: no 8-bit wrap
    lines[2] += [line(NIL_UUID, s(70), 5, 9)]      # the nil user is never ranked
    lines[1] += [line("f" * 8 + u(9)[8:], s(71), 5, 1)]  # the greatest user id is listed too
    for d, ls in lines.items():
        t.day_file(day(d), ls)
    return t.write(spark)


def _lines(df, key):
    return {getattr(r, key): r.line for r in df.collect()}


def test_camera_window_order_and_cut(spark, folder):
    top = camera.camera_window_top100(spark, folder, as_of=AS_OF).where("camera_id = 1").orderBy("rank").collect()
    assert [(r.rank, r.log_date, r.session_id) for r in top] == [
        (1, day(7), s(20)),
        (2, day(3), s(30)),
        (3, day(5), s(10)),
        (4, day(5), s(11)),
        (5, day(6), s(12)),
    ]
    assert top[4].avg_pics == pytest.approx(2 / 3)


def test_camera_lines_padding_and_number_text(spark, folder):
    lines = _lines(camera.camera_report_lines(spark, folder, as_of=AS_OF), "camera_id")
    assert lines[0] == "0|" + PAD * 100
    assert lines[1] == (
        f"1|{s(20)}:2,{s(30)}:2,{s(10)}:2,{s(11)}:1.5,{s(12)}:0.6666667," + PAD * 95
    )
    # Same session on two days: two entries, today's first only when averages tie.
    assert lines[2] == f"2|{s(50)}:4,{s(50)}:1," + PAD * 98
    assert all(line.count(",") == 100 for line in lines.values())


def test_zero_average_cameras(spark, folder):
    rows = camera.zero_average_cameras(spark, folder, as_of=AS_OF).collect()
    assert [(r.camera_id, r.entries) for r in rows] == [(0, 2)]


def test_full_ranking_matches_window_row_number(spark, folder):
    full = camera.camera_window_ranking_full(spark, folder, as_of=AS_OF)
    got = sorted((r.camera_id, r.log_date, r.session_id, r.rank, r.listed) for r in full.collect())
    entries = camera.camera_window_entries(spark, folder, AS_OF)[1]
    ranked = topk.camera_window_rank(entries, AS_OF)
    want = sorted(
        (r.camera_id, r.log_date, r.session_id, r.rank, r.rank <= 100 and r.avg_pics > 0) for r in ranked.collect()
    )
    assert got == want


def test_user_window_set_union_and_cut(spark, folder):
    top = users.user_window_top10(spark, folder, as_of=AS_OF).where(F.col("user_id") == u(8)).orderBy("rank")
    got = [(r.session_id, r.nb_pics) for r in top.collect()]
    assert got[0] == (s(63), 300)
    assert got[1:10] == [(s(62 + i), 200) for i in (0, 2, 3, 4, 5, 6, 7, 8, 9)]
    # s(60) with 3 on two days counts once and with 2 once more; both sit below the cut.
    sums = users.user_window_top10(spark, folder, as_of=AS_OF).where(F.col("user_id") == u(8)).count()
    assert sums == 10


def test_user_lines_include_zeros_and_greatest_user(spark, folder):
    lines = _lines(users.user_report_lines(spark, folder, as_of=AS_OF), "user_id")
    assert NIL_UUID not in lines
    greatest = "f" * 8 + u(9)[8:]
    assert lines[greatest] == f"{greatest}|{s(71)}:1,"
    small = users.user_report_lines(spark, folder, as_of=day(3)).collect()
    line8 = {r.user_id: r.line for r in small}[u(8)]
    assert line8 == f"{u(8)}|{s(60)}:3,{s(60)}:2,"


def test_user_cross_day_collapses(spark, folder):
    rows = users.user_cross_day_collapses(spark, folder, as_of=AS_OF).collect()
    assert [(r.user_id, r.session_id, r.nb_pics, r.days, r.first_date, r.last_date) for r in rows] == [
        (u(8), s(60), 3, 2, day(1), day(2))
    ]


def test_overflow_audit(spark, folder):
    rows = users.user_sum_overflow_audit(spark, folder).collect()
    assert [(r.session_id, r.nb_pics, r.wrapped) for r in rows] == [(s(63), 300, 44)]


def test_float_text(spark):
    values = [2.0, 1.5, 1 / 3, 0.0, 2 / 3, 1 / 1024, 255.0, 1e-5, 123.456]
    df = spark.createDataFrame([(v,) for v in values], "v double").select(float_text(F.col("v").cast("float")))
    got = [r[0] for r in df.collect()]
    assert got == ["2", "1.5", "0.33333334", "0", "0.6666667", "0.0009765625", "255", "0.00001", "123.456"]


def test_daily_top_keeps_first_sessions_on_ties(spark):
    rows = [(dt.date(2026, 12, 1), 1, s(i), 1.0) for i in range(105)]
    df = spark.createDataFrame(rows, "log_date date, camera_id smallint, session_id string, avg_pics float")
    top = topk.camera_daily_top(df).orderBy("rank").collect()
    assert [r.session_id for r in top] == [s(i) for i in range(100)]
    assert [r.rank for r in top] == list(range(1, 101))


def test_session_of_nil_uploads_only_has_no_players(spark):
    t = Tables()
    t.day_file(day(1), [line(NIL_UUID, s(1), 1, 1)] + [line(u(k), s(2), 1, 1) for k in range(10)]
               + [line(NIL_UUID, s(2), 1, 1), line(u(0), s(3), 1, 1)])
    folder = t.write(spark)
    got = {r.session_id: r.players for r in activity.sessions_unexpected_size(spark, folder).collect()}
    assert got == {s(1): 0, s(3): 1}


def test_float_text_is_shortest_round_trip(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    n = rng.integers(1, 5000, size=20_000)
    t = (rng.random(20_000) * rng.choice([1, 3, 10, 255], 20_000) * n).astype(np.int64)
    df = spark.createDataFrame([(int(a), int(b)) for a, b in zip(t, n)], "t long, n long")
    floats = df.select((F.col("t") / F.col("n")).cast("float").alias("f")).distinct()
    got = floats.select("f", float_text(F.col("f")).alias("s")).collect()
    bad = [(r.f, r.s) for r in got if r.s != np.format_float_positional(np.float32(r.f), unique=True, trim="-")]
    assert not bad, bad[:5]


def test_parity_differences_show_what_the_fixes_change(spark):
    from trailboard.plans import parity

    t = Tables()
    top = "f" * 8 + u(1)[8:]  # the greatest user id: the old tools never wrote it
    t.day_file(day(7), [line(u(2), s(1), 1, 200), line(u(2), s(1), 1, 100),  # 300 wraps to 44
                        line(u(3), s(2), 1, 5), line(top, s(2), 1, 1)])
    t.day_file(day(6), ["#ERR upload aborted by client", line(u(4), s(3), 2, 7)], node="node-001")
    t.day_file(day(6), [line(u(5), s(4), 1, 1)])
    for d in range(1, 6):
        t.day_file(day(d), [line(u(5), s(10 + d), 1, 1)])
    folder = t.write(spark)
    diff = {(r.report, r.key): (r.parity_line, r.corrected_line)
            for r in parity.parity_differences(spark, folder, as_of=day(7)).collect()}
    assert diff[("user", u(2))] == (f"{u(2)}|{s(1)}:44,", f"{u(2)}|{s(1)}:300,")
    assert diff[("user", top)] == (None, f"{top}|{s(2)}:1,")
    assert diff[("user", u(4))] == (None, f"{u(4)}|{s(3)}:7,")
    assert diff[("camera", "2")][0] is None
    # Each day's greatest user was already dropped, so u(3) is the last user of the final
    # report, which the old tools never flushed either; camera 1 saw no rejected file.
    assert diff[("user", u(3))] == (None, f"{u(3)}|{s(2)}:5,")
    assert ("camera", "1") not in diff


def test_report_line_queries_write_ordered_report_files(spark, folder):
    cam = camera.camera_report_lines(spark, folder, as_of=AS_OF)
    files = cam.inputFiles()
    assert len(files) == 1 and files[0].endswith("/camera_top100_20261207.txt")
    written = [r.value for r in spark.read.text(files[0]).collect()]
    assert [int(x.split("|")[0]) for x in written] == sorted(int(x.split("|")[0]) for x in written)
    usr = users.user_report_lines(spark, folder, as_of=AS_OF)
    parts = sorted(usr.inputFiles())
    assert parts and all("/user_top_10_20261207.txt/part-" in f for f in parts)
    in_order = [r.value for p in parts for r in spark.read.text(p).collect()]
    assert in_order == sorted(in_order) and len(in_order) == usr.count()
