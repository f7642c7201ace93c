"""Nightly runs on a growing inbox, reports issued again, report files and adjusted averages.

The logs and run records are made up for the tests.
"""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest

from builders import Tables, at, day, line, log_path, uid
from trailboard.operators.adjusted import camera_avg_adjusted
from trailboard.plans import jobs
from trailboard.plans.store import SummaryStore
from trailboard.sources.tables import LogTables


def s(n):
    return uid(n, kind=1)


def lines_of_day(d):
    return [line(uid(k), s(10 * d + k % 3), k % 3, (d + k) % 5) for k in range(6)]


@pytest.fixture(scope="module")
def folder(spark):
    t = Tables()
    for d in range(1, 12):
        t.day_file(day(d), lines_of_day(d), hours=30 if d == 9 else 1)  # day 9 arrives on day 11 at 06:00
    t.deliver(log_path(day(5)), at(day(5), 70), lines_of_day(5)[:3] + [line(uid(9), s(99), 2, 5)])  # corrected after day 7's night
    for job in ("camera_top100", "user_top10"):
        for d in range(1, 8):
            t.run(job, day(7), day(d), "committed", at(day(7), 3))
        t.run(job, day(8), day(8), "committed", at(day(8), 3))
        t.run(job, day(11), day(11), "failed", None)
    t.run("camera_top100", day(10), day(5), "committed", at(day(10), 3))  # the corrected day, done again
    return t.write(spark)


def by_key(df, *columns):
    return {tuple(r[c] for c in columns): r["line"] for r in df.collect()}


def test_camera_report_is_one_plain_file_that_a_later_run_replaces(spark, folder):
    out = tempfile.mkdtemp(prefix="run-")
    for _ in range(2):
        store = SummaryStore(spark, tempfile.mkdtemp(prefix="run-"))
        jobs.run_job(LogTables.load(spark, folder), store, jobs.CAMERA, day(8), out)
    path = os.path.join(out, "camera_top100_20261208.txt")
    assert [n for n in os.listdir(out) if not n.startswith(".")] == [os.path.basename(path)]
    text = open(path, encoding="utf-8", newline="").read()
    assert text.endswith("\n") and [x.split("|")[0] for x in text.splitlines()] == ["0", "1", "2"]


def test_adjusted_averages_equal_least_squares_over_all_uploads(spark):
    rng = np.random.default_rng(5)
    rows = [(f"u{u}", int(c), int(p)) for u, c, p in zip(rng.integers(0, 12, 300), rng.integers(0, 6, 300), rng.integers(0, 6, 300))]
    rows += [("alone", 9, 3), ("alone", 9, 4), ("pair", 20, 1), ("pair", 21, 5)]  # cameras that no one links to the others
    got = {r.camera_id: r for r in camera_avg_adjusted(spark.createDataFrame(rows, "user_id string, camera_id smallint, nb_pics smallint")).collect()}
    users, cameras = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    design = np.zeros((len(rows), len(users) + len(cameras)))
    for k, (u, c, _) in enumerate(rows):
        design[k, users.index(u)] = design[k, len(users) + cameras.index(c)] = 1
    pics = np.array([r[2] for r in rows], float)
    numbers = dict(zip(cameras, np.linalg.lstsq(design, pics, rcond=None)[0][len(users) :]))
    for group in ({c for c in cameras if c < 6}, {9}, {20, 21}):
        own = [k for k, r in enumerate(rows) if r[1] in group]
        shift = pics[own].mean() - np.mean([numbers[rows[k][1]] for k in own])
        for c in group:
            assert got[c].group_id == min(group)
            assert got[c].uploads == sum(r[1] == c for r in rows)
            assert got[c].adjusted_avg == pytest.approx(numbers[c] + shift, abs=1e-6)


def test_adjusted_averages_of_no_uploads(spark):
    assert camera_avg_adjusted(spark.createDataFrame([], "user_id string, camera_id smallint, nb_pics smallint")).count() == 0
