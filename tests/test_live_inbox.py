"""Streams over an inbox: overdue alerts and live reports, also after restarts.

Deliveries are made up for the tests and arrive in several waves.
"""

import datetime as dt
import os
import tempfile

import pytest

from builders import Tables, at, day, line, log_path, uid
from trailboard.plans import jobs
from trailboard.plans.store import SummaryStore
from trailboard.sources.tables import LogTables
from trailboard.streaming.inbox import LiveReports
from trailboard.streaming.overdue import overdue_logs, raise_alerts


@pytest.fixture
def few_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "2")  # each keeps a state store of its own
    yield
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_each_overdue_log_is_reported_once_also_after_restarts(spark, few_partitions):
    """Logs are due six hours after their day ended."""
    moment = dt.timedelta(microseconds=1)
    waves = [
        [("a", 1, at(day(1), 1)), ("b", 1, at(day(1), 6)), ("c", 1, at(day(1), 6) + moment)],  # b is just in time, c is not
        [("a", 2, at(day(2), 1)), ("c", 2, at(day(2), 2))],
        [("a", 3, at(day(3), 6) + moment)],  # shows that all others are late, and is late itself
        [("b", 2, at(day(3), 9)), ("b", 3, at(day(3), 9))],  # too late to withdraw an alert
        [(None, None, at(day(10), 7))],  # a file without a date still moves time on
    ]
    root = tempfile.mkdtemp(prefix="run-")
    inbox, alerts = os.path.join(root, "inbox"), os.path.join(root, "alerts")
    seen = []
    for wave in waves:
        rows = [(log_path(day(d), node) if node else "notes.txt", when) for node, d, when in wave]
        spark.createDataFrame(rows, "file_path string, arrived_at timestamp").coalesce(1).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema("file_path string, arrived_at timestamp").parquet(inbox)
        raise_alerts(overdue_logs(stream, day(1), day(9)), alerts, os.path.join(root, "checkpoint")).awaitTermination()
        found = spark.read.parquet(alerts).collect()
        seen.append({(r.node[-1], r.log_date.day) for r in found})
        assert len(seen[-1]) == len(found)
    assert seen[0] == set()  # c had not delivered anything by the first deadline
    assert seen[1] == set()  # day 2 is not due yet
    assert seen[2] == seen[3] == {("b", 2), ("a", 3), ("b", 3), ("c", 3)}
    # After its last delivery a node is missed for seven days.
    assert seen[4] - seen[3] == {(node, d) for node in "abc" for d in range(4, 10) if not (node == "c" and d == 9)}
    last = {(r.node[-1], r.log_date.day): r.last_arrived_at for r in found}
    assert last["b", 2] == at(day(1), 6) and last["c", 8] == at(day(2), 2)


def drop(inbox, number, path, lines):
    target = os.path.join(inbox, f"{number:04d}", path)
    os.makedirs(os.path.dirname(target))
    with open(target, "w", encoding="utf-8") as file:
        file.writelines(f"{x}\n" for x in lines)
    os.utime(target, (10**9 + number, 10**9 + number))


def test_live_reports_equal_the_jobs_after_every_wave(spark):
    own = [[line(uid(k), uid(10 * d + k % 2, kind=1), k % 3, (d + k) % 4) for k in range(6)] + ["junk", ""] for d in range(1, 10)]
    deliveries = [(log_path(day(d)), own[d - 1]) for d in (1, 2, 4, 5, 6, 7)]
    deliveries += [(log_path(day(8)), own[7]), (log_path(day(3)), own[2])]  # day 3 comes late and completes days 7 and 8
    waves = [deliveries, [(log_path(day(2)), own[1][:2]), (log_path(day(2)), own[4][:3])], [(log_path(day(1)), [])]]  # corrections
    root = tempfile.mkdtemp(prefix="run-")
    inbox = os.path.join(root, "in box")
    tables, number, changed = Tables(), 0, []
    for wave in waves:
        for path, lines in wave:
            number += 1
            drop(inbox, number, path, lines)
            tables.deliver(path, at(day(1), number), lines)
        live = LiveReports(spark, inbox, root, day(1), day(9))  # begins anew, as after a restart
        live.run(files_per_batch=5).awaitTermination()
        written = LogTables.load(spark, tables.write(spark))
        expected = set()
        for job in jobs.JOBS.values():
            store = SummaryStore(spark, tempfile.mkdtemp(prefix="run-"))
            for d in (7, 8):
                expected |= {(job.name, day(d), str(r[job.key]), r.line) for r in jobs.run_job(written, store, job, day(d)).collect()}
        assert {tuple(r) for r in live.lines().collect()} == expected
        changed.append({d: max(x.stat().st_mtime_ns for x in os.scandir(os.path.join(live.reports, "user_top_10", f"as_of=2026-12-{d:02}"))) for d in (7, 8)})
    assert changed[2][7] > changed[1][7] and changed[2][8] == changed[1][8]  # day 1 is in the first report alone
