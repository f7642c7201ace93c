"""What deliveries changed, and which versions runs used, on logs made up for the tests."""

import collections

from builders import Tables, at, day, line, log_path, uid
from oracle import assert_same
from trailboard.plans import deliveries


def up(user, camera=1, pics=2):
    return line(uid(user), uid(user % 3, kind=1), camera, pics)


def tables(spark):
    t = Tables()
    versions = [[up(1), up(1), up(2), "junk"], [up(1), up(2).upper(), up(2), up(3)], [], [up(3)]]
    for k, lines in enumerate(versions):
        t.deliver(log_path(day(1)), at(day(1), 1 + 10 * (k // 2)), lines)  # two versions arrive at the same moment each time
    t.deliver("inbox/node-000/safari-sessions-20261301.log", at(day(1)), [up(5)])  # no such date
    t.day_file(day(2), [up(4)], node="node-001")
    t.day_file(day(3), ["junk"])
    return t


def test_changes_add_up_to_every_version(spark):
    t = tables(spark)
    folder = t.write(spark)
    feed = deliveries.upload_change_feed(spark, folder).collect()
    changed = {(r.file_id, r.user_id[-1]): (r.added, r.removed, r.kept) for r in feed}
    assert changed == {
        (1, "1"): (2, 0, 0), (1, "2"): (1, 0, 0),
        (2, "1"): (0, 1, 1), (2, "2"): (1, 0, 1), (2, "3"): (1, 0, 0),
        (3, "1"): (0, 1, 0), (3, "2"): (0, 2, 0), (3, "3"): (0, 1, 0),
        (4, "3"): (1, 0, 0), (6, "4"): (1, 0, 0),
    }
    total = collections.Counter()
    for r in feed:
        total[r.user_id[-1]] += r.added - r.removed
    assert +total == {"3": 1, "4": 1}
    assert_same(deliveries.upload_change_feed(spark, folder), deliveries.UPLOAD_CHANGE_FEED_SQL, folder)
    sums = {r.file_id: (r.previous_file_id, r.added, r.removed, r.kept) for r in deliveries.redelivery_change_totals(spark, folder).collect()}
    assert sums == {2: (1, 2, 1, 2), 3: (2, 0, 4, 0), 4: (3, 1, 0, 0)}


def test_runs_used_the_versions_in_effect_when_they_finished(spark):
    t = tables(spark)
    for hours in (0.5, 1, 10.9, 11, 50):
        t.run("camera_top100", day(1), day(1), "committed", at(day(1), hours))
    t.run("camera_top100", day(1), day(1), "failed", at(day(1), 50))
    t.run("user_top10", day(1), day(9), "committed", at(day(9), 1))
    folder = t.write(spark)
    got = {r.run_id: (r.file_id, r.replaced_at and r.replaced_at.hour) for r in deliveries.run_input_versions(spark, folder).collect()}
    assert got == {2: (2, 11), 3: (2, 11), 4: (4, None), 5: (4, None)}
    assert_same(deliveries.run_input_versions(spark, folder), deliveries.RUN_INPUT_VERSIONS_SQL, folder)


def test_a_path_with_thousands_of_versions(spark):
    start = at(day(1))
    seconds = [(k, log_path(day(1)), start.replace(minute=k // 60, second=k % 60)) for k in range(3000)]
    files = spark.createDataFrame(seconds, "file_id long, file_path string, arrived_at timestamp")
    runs = spark.createDataFrame([(k, "j", day(1), start.replace(minute=k, second=30, microsecond=5)) for k in range(40)], "run_id long, job string, log_date date, finished_at timestamp")
    assert {r.run_id: r.file_id for r in deliveries.input_versions(runs, files).collect()} == {k: 60 * k + 30 for k in range(40)}
