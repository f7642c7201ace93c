"""End-of-day jobs over the summary store: failure on missing logs, reuse of
stored days, restarts from the run history, backfills and report files.

The logs are made up for the tests.
"""

import datetime as dt
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from builders import Tables, at, day, line, log_path, uid
from trailboard.__main__ import main
from trailboard.plans import camera, jobs, runs, users
from trailboard.plans.runs import MissingLogsError
from trailboard.plans.store import SummaryStore
from trailboard.sources.tables import LogTables


def s(n):
    return uid(n, kind=1)


def u(n):
    return uid(n)


def day_lines(d: int) -> list[str]:
    out = []
    for k in range(6):
        out.append(line(u(k), s(100 * d + k % 3), k % 4, (d * k) % 5))
        out.append(line(u(k + 1), s(100 * d + k % 3), (k + 1) % 4, (d + k) % 3))
    return out


@pytest.fixture(scope="module")
def folder(spark):
    t = Tables()
    for d in range(1, 13):
        if d == 9:
            continue  # no file at all for day 9
        if d == 8:
            t.day_file(day(d), ["#ERR upload aborted by client", "", "bad"])  # only bad lines
            continue
        t.day_file(day(d), day_lines(d))
    # Day 5 is corrected days later, after a run already committed it.
    t.deliver(log_path(day(5)), at(day(5), 60), day_lines(5)[:4] + [line(u(9), s(999), 3, 5)])
    t.run("camera_top100", day(6), day(5), "committed", at(day(5), 2))
    t.run("camera_top100", day(6), day(6), "started", None)
    t.run("user_top10", day(6), day(5), "committed", at(day(5), 2))
    t.run("user_top10", day(6), day(4), "failed", None)
    return t.write(spark)


def new_store(spark):
    return SummaryStore(spark, tempfile.mkdtemp(prefix="run-"))


def lines_of(df, key):
    return {getattr(r, key): r.line for r in df.collect()}


def test_missing_log_fails_naming_every_date_and_writes_nothing(spark, folder):
    tables = LogTables.load(spark, folder)
    store = new_store(spark)
    with pytest.raises(MissingLogsError) as err:
        jobs.run_job(tables, store, jobs.CAMERA, day(12))
    assert err.value.dates == [day(9)]
    assert store.processed("camera_top100") == []


def test_day_with_only_bad_lines_is_processed(spark, folder):
    tables = LogTables.load(spark, folder)
    store = new_store(spark)
    jobs.run_job(tables, store, jobs.USER, day(8))
    assert day(8) in store.processed("user_top10")
    assert store.load("user_top10", [day(8)]).count() == 0


@pytest.mark.parametrize("job,query,key", [(jobs.CAMERA, camera.camera_report_lines, "camera_id"),
                                           (jobs.USER, users.user_report_lines, "user_id")])
def test_day_by_day_runs_equal_full_recompute(spark, folder, job, query, key):
    tables = LogTables.load(spark, folder)
    store = new_store(spark)
    for d in range(1, 9):
        got = lines_of(jobs.run_job(tables, store, job, day(d), require_logs=False), key)
        assert got == lines_of(query(spark, folder, as_of=day(d)), key)
    # A second run of the same day reads only stored summaries and gives the same lines.
    again = lines_of(jobs.run_job(tables, store, job, day(8)), key)
    assert again == lines_of(query(spark, folder, as_of=day(8)), key)
    assert store.processed(job.name) == [day(d) for d in range(1, 9)]


def test_report_files(spark, folder):
    tables = LogTables.load(spark, folder)
    out = tempfile.mkdtemp(prefix="run-")
    jobs.run_job(tables, new_store(spark), jobs.CAMERA, day(7), out)
    jobs.run_job(tables, new_store(spark), jobs.USER, day(7), out)
    cam = os.path.join(out, "camera_top100_20261207.txt")
    usr = os.path.join(out, "user_top_10_20261207.txt")
    assert os.path.isfile(cam)
    cam_lines = open(cam).read().splitlines()
    assert [int(x.split("|")[0]) for x in cam_lines] == sorted(int(x.split("|")[0]) for x in cam_lines)
    usr_lines = [x for p in sorted(glob.glob(os.path.join(usr, "part-*"))) for x in open(p).read().splitlines()]
    assert usr_lines == sorted(usr_lines)
    assert set(usr_lines) == set(lines_of(users.user_report_lines(spark, folder, as_of=day(7)), "user_id").values())


def test_restart_reuses_committed_summary_and_drift_shows_it(spark, folder):
    # Day 5 was committed before its correction arrived, so the restart keeps the old version.
    restart = lines_of(jobs.camera_leaderboard_restart(spark, folder, as_of=day(7)), "camera_id")
    full = lines_of(jobs.camera_leaderboard_job(spark, folder, as_of=day(7)), "camera_id")
    assert restart != full
    drift = {r.camera_id for r in jobs.camera_restart_drift(spark, folder, as_of=day(7)).collect()}
    assert drift == {k for k in set(restart) | set(full) if restart.get(k) != full.get(k)}
    assert s(999) in full[3] and s(999) not in restart.get(3, "")


def test_unprocessed_and_missing_dates(spark, folder):
    un = runs.unprocessed_dates(spark, folder, "camera_top100", day(11)).collect()
    assert [(r.log_date, r.has_file) for r in un] == [(day(d), d != 9) for d in range(6, 12)]
    missing = runs.missing_log_dates(spark, folder, "camera_top100", day(11)).collect()
    assert [r.log_date for r in missing] == [day(9)]
    merged = runs.processed_manifest_merge(spark, folder, "camera_top100", day(7)).collect()
    assert sorted((r.log_date, r.new) for r in merged) == [(day(1), True), (day(2), True), (day(3), True),
                                                          (day(4), True), (day(5), False), (day(6), True),
                                                          (day(7), True)]
    stale = runs.stale_processed_dates(spark, folder, "camera_top100").collect()
    assert [(r.log_date, r.file_id) for r in stale] == [(day(5), 12)]


def test_backfill_skips_days_with_missing_logs(spark, folder):
    tables = LogTables.load(spark, folder)
    store = new_store(spark)
    out = tempfile.mkdtemp(prefix="run-")
    lines, failed = jobs.backfill(tables, store, jobs.USER, day(7), day(12), out)
    assert sorted(failed) == [day(d) for d in range(9, 13)]
    assert all(m == [day(9)] for m in failed.values())
    for d in (7, 8):
        got = {r.user_id: r.line for r in lines.where(F.col("as_of") == day(d)).collect()}
        assert got == lines_of(users.user_report_lines(spark, folder, as_of=day(d)), "user_id")
    written = sorted(n for n in os.listdir(os.path.join(out, "user_top_10")) if n.startswith("as_of="))
    assert written == ["as_of=2026-12-07", "as_of=2026-12-08"]
    assert sorted(store.processed("user_top10")) == [day(d) for d in range(1, 9)]


def test_summary_write_replaces_only_given_dates(spark, folder):
    tables = LogTables.load(spark, folder)
    store = new_store(spark)
    jobs.summarise(tables, store, jobs.CAMERA, [day(1), day(2)])
    before = sorted(store.load("camera_top100", [day(1)]).collect())
    store.write("camera_top100", store.load("camera_top100", [day(2)]).where("rank = 1"), [day(2)])
    assert sorted(store.load("camera_top100", [day(1)]).collect()) == before
    assert store.load("camera_top100", [day(2)]).where("rank > 1").count() == 0


def test_force_recompute_requires_files(spark, folder):
    tables = LogTables.load(spark, folder)
    with pytest.raises(MissingLogsError) as err:
        jobs.force_recompute(tables, new_store(spark), [day(8), day(9)])
    assert err.value.dates == [day(9)]
    got = jobs.summary_force_recompute(spark, folder, dates=[day(5)])
    cam = got.where("kind = 'camera'").select("camera_id", "rank", "session_id", "avg_pics")
    want = camera.camera_daily_top100(spark, folder).where(F.col("log_date") == day(5))
    assert sorted(cam.collect()) == sorted(want.select("camera_id", "rank", "session_id", "avg_pics").collect())


def test_backfill_in_small_passes_equals_one_pass(spark, folder):
    tables = LogTables.load(spark, folder)
    out = tempfile.mkdtemp(prefix="run-")
    one, _ = jobs.backfill(tables, new_store(spark), jobs.CAMERA, day(7), day(8), days_per_pass=7)
    small, failed = jobs.backfill(tables, new_store(spark), jobs.CAMERA, day(7), day(8), out, days_per_pass=1)
    assert sorted(small.collect()) == sorted(one.collect()) and not failed
    written = sorted(n for n in os.listdir(os.path.join(out, "camera_top100")) if n.startswith("as_of="))
    assert written == ["as_of=2026-12-07", "as_of=2026-12-08"]


def test_deleted_summary_is_computed_again_and_empty_days_stay_processed(spark, folder):
    tables, store = LogTables.load(spark, folder), new_store(spark)
    expected = lines_of(jobs.run_job(tables, store, jobs.USER, day(8)), "user_id")
    shutil.rmtree(os.path.join(store.root, "user_daily", "log_date=2026-12-04"))
    assert store.processed("user_top10") == [day(d) for d in (2, 3, 5, 6, 7, 8)]  # day 8 has only bad lines
    assert lines_of(jobs.run_job(tables, store, jobs.USER, day(8)), "user_id") == expected
    assert store.processed("user_top10") == [day(d) for d in range(2, 9)]


def test_restart_from_the_command_line_keeps_recorded_summaries(spark, folder):
    out, store = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    args = ["camera", "--tables", folder, "--store", store, "--out", out, "--as-of", "2026-12-07"]
    assert main([*args, "--restart"]) == 0
    with open(os.path.join(out, "camera_top100_20261207.txt"), encoding="utf-8") as file:
        got = file.read().splitlines()
    assert set(got) == set(lines_of(jobs.camera_leaderboard_restart(spark, folder, as_of=day(7)), "camera_id").values())
    with pytest.raises(SystemExit):
        main(["camera", "--logs", out, "--store", store, "--out", out, "--restart"])


def test_day_reports_stay_in_order_without_a_shuffle_of_finished_lines(spark, folder):
    tables, store, out = LogTables.load(spark, folder), new_store(spark), tempfile.mkdtemp(prefix="run-")
    days = [day(7), day(8)]
    jobs.summarise(tables, store, jobs.USER, [day(d) for d in range(1, 9)])
    lines = jobs.report_lines(store, jobs.USER, days, in_order=True)
    plan = lines.orderBy("as_of", "user_id")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 2 and plan.count("Exchange rangepartitioning") == 1  # distinct entries, then ranges of users
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several part files a day
    try:
        jobs.write_reports(lines, jobs.USER, out)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for d in days:
        parts = sorted(glob.glob(os.path.join(out, "user_top_10", f"as_of={d}", "part-*")))
        written = [x for part in parts for x in open(part, encoding="utf-8").read().splitlines()]
        assert len(parts) > 1 and written == sorted(written)
        assert written == sorted(r.line for r in jobs.report_lines(store, jobs.USER, [d]).collect())
