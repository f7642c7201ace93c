"""Streaming leaderboards: the final state equals the batch job, and a restart
from the checkpoint never counts a file twice.

Deliveries are made up for the tests and dropped into an inbox folder in
two waves; the second wave re-delivers a path with different content.
"""

import os
import tempfile

from builders import at, day, line, log_path, uid
from trailboard.streaming.leaderboard import (
    DELIVERY_SCHEMA,
    StreamState,
    process_batch,
)


def s(n):
    return uid(n, kind=1)


def u(n):
    return uid(n)


def drop(spark, inbox, files):
    """Write deliveries (file_id, path, arrived, lines) into the inbox, one header row per file."""
    rows = []
    for fid, path, arrived, lines in files:
        rows.append((fid, path, arrived, None, None, len(lines)))
        rows.extend((fid, path, arrived, no, text, None) for no, text in enumerate(lines, 1))
    spark.createDataFrame(rows, DELIVERY_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)


def lines_of(df, key):
    return {getattr(r, key): r.line for r in df.collect()}


def test_delivery_split_over_batches_counts_in_full_and_once(spark):
    path, arrived = log_path(day(1)), at(day(1), 30)
    lines = [line(u(k), s(k % 2), 1, 3) for k in range(9)] + ["junk"]
    rows = [(1, path, arrived, no, text, None) for no, text in enumerate(lines, 1)]
    header = (1, path, arrived, None, None, len(lines))
    state = StreamState(spark, tempfile.mkdtemp(prefix="run-"))

    def batch(number, own):
        process_batch(state, spark.createDataFrame(own, DELIVERY_SCHEMA), number)
        return [(r.valid, r.rejected) for r in state.daily_counts().collect()]

    assert batch(0, rows[:4]) == [(0, 0)]  # counts once all its lines are there
    assert [r.lines for r in state.unfinished_files().collect()] == [4]
    assert batch(1, [header, *rows[4:]]) == [(9, 1)]
    assert batch(1, [header, *rows[4:]]) == [(9, 1)]  # replayed after a crash
    assert batch(2, rows[:4]) == [(9, 1)]  # delivered again
    assert state.unfinished_files().count() == 0
    found = state.store.load("user_top10", [day(1)]).collect()
    assert len(found) == 9 and {r.nb_pics for r in found} == {3}


def test_a_batch_is_parsed_once_and_kept_without_its_text(spark, monkeypatch):
    path, arrived = log_path(day(1)), at(day(1))
    texts = [line(u(1), s(1), 1, 3), None, "junk"]  # made up; a line may lack its text
    rows = [(1, path, arrived, no, text, None) for no, text in enumerate(texts, 1)]
    rows += [(1, path, arrived, None, None, 3), (1, path, arrived, None, line(u(2), s(2), 1, 3), None)]  # the last has no number, so it is no line
    batch, kept = spark.createDataFrame(rows, DELIVERY_SCHEMA), []
    persist = type(batch).persist
    monkeypatch.setattr(type(batch), "persist", lambda df, *level: kept.append(set(df.columns)) or persist(df, *level))
    state = StreamState(spark, tempfile.mkdtemp(prefix="run-"))
    process_batch(state, batch, 0)
    of_lines = [columns for columns in kept if "line_no" in columns]
    assert len(of_lines) == 1 and "line" not in of_lines[0]
    assert [(r.valid, r.rejected) for r in state.daily_counts().collect()] == [(1, 1)]
    assert [(r.user_id, r.nb_pics) for r in state.store.load("user_top10", [day(1)]).collect()] == [(u(1), 3)]


def test_partial_sums_are_not_shuffled_to_find_the_effective_files(spark, monkeypatch):
    state, plans = StreamState(spark, tempfile.mkdtemp(prefix="run-")), []
    write = state.store.write

    def planned(job, summary, dates):
        plans.append(summary._jdf.queryExecution().executedPlan().toString())
        write(job, summary, dates)

    monkeypatch.setattr(state.store, "write", planned)
    for number, pics in enumerate((3, 5)):  # the second delivery replaces the first
        rows = [(number, log_path(day(1)), at(day(1), number), 1, line(u(1), s(1), 1, pics), None), (number, log_path(day(1)), at(day(1), number), None, None, 1)]
        process_batch(state, spark.createDataFrame(rows, DELIVERY_SCHEMA), number)
    assert len(plans) == 4
    for plan in plans:  # it reads the partial sums, and the list of files as it was kept
        assert "BroadcastHashJoin" in plan and plan.split("InMemoryRelation")[0].count("FileScan") == 1
    assert [r.nb_pics for r in state.store.load("user_top10", [day(1)]).collect()] == [5]
