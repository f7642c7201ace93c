"""The folder source: raw delivered text files read as the input tables.

The files are made up for the tests and written by them.
"""

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

from builders import day, line, uid
from trailboard.__main__ import dates_to_read, main
from trailboard.plans import camera, jobs
from trailboard.plans.store import SummaryStore
from trailboard.sources.textlogs import load_log_folder


def write_file(root, rel, lines, ending="\n", mtime=None):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write("".join(text + ending for text in lines))
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path


def big_day(d, n=400):
    return [line(uid(k % 37), uid(d * 1000 + k % 23, 1), k % 5, k % 4) for k in range(n)]


def test_line_numbers_across_many_splits(spark):
    root = tempfile.mkdtemp(prefix="run-")
    lines = big_day(1) + ["", "#ERR upload aborted by client"] + big_day(1, 50)
    write_file(root, "inbox/node 000/safari-sessions-20261201.log", lines, ending="\r\n")
    write_file(root, "inbox/node-001/safari-sessions-20261201.log", big_day(1, 30))
    write_file(root, "inbox/node-001/safari-sessions-20261202.log", [])
    write_file(root, "inbox/node+%41/safari-sessions-20261203.log", ["a"])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")  # many splits per file
    try:
        tables = load_log_folder(spark, root)
        files = {os.path.basename(os.path.dirname(r.file_path)): r.file_id
                 for r in tables.log_files.collect() if r.file_path.endswith("20261201.log")}
        got = sorted((r.line_no, r.line) for r in tables.log_lines.where(f"file_id = {files['node 000']}").collect())
        assert got == list(enumerate(lines, 1))
        assert tables.log_lines.where(f"file_id = {files['node-001']}").count() == 30
        assert tables.log_lines.count() == len(lines) + 31
        assert tables.log_files.count() == 4
        odd = tables.log_files.where("file_path LIKE '%node+\\%41%'").select("file_id")
        assert tables.log_lines.join(odd, "file_id").count() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_folder_job_equals_table_query(spark):
    root = tempfile.mkdtemp(prefix="run-")
    for d in range(1, 8):
        write_file(root, f"inbox/node-000/safari-sessions-202612{d:02d}.log", big_day(d, 60))
    write_file(root, "inbox/node-000/safari-sessions-20261207.log.part", big_day(9, 10))
    tables = load_log_folder(spark, root)
    store = SummaryStore(spark, tempfile.mkdtemp(prefix="run-"))
    got = {r.camera_id: r.line for r in jobs.run_job(tables, store, jobs.CAMERA, day(7)).collect()}
    # The same logs as tables: the effective files of the folder and their lines.
    folder = tempfile.mkdtemp(prefix="run-")
    tables.log_files.write.parquet(os.path.join(folder, "log_files.parquet"))
    tables.log_lines.write.parquet(os.path.join(folder, "log_lines.parquet"))
    tables.run_history.write.parquet(os.path.join(folder, "run_history.parquet"))
    want = {r.camera_id: r.line for r in camera.camera_report_lines(spark, folder, as_of=day(7)).collect()}
    assert got == want and len(got) == 5


def test_command_line_job(spark):
    root = tempfile.mkdtemp(prefix="run-")
    for d in range(1, 8):
        if d != 4:
            write_file(root, f"inbox/node-000/safari-sessions-202612{d:02d}.log", big_day(d, 20))
    out, store = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    args = ["user", "--logs", root, "--store", store, "--out", out, "--as-of", "2026-12-07"]
    assert main(args) == 2  # day 4 has no file
    write_file(root, "inbox/node-000/safari-sessions-20261204.log", big_day(4, 20))
    assert main(args) == 0
    assert os.path.isdir(os.path.join(out, "user_top_10_20261207.txt"))
    assert SparkSession.getActiveSession() is spark
    assert SummaryStore(spark, store).processed("user_top10") == [dt.date(2026, 12, d) for d in range(1, 8)]


def test_empty_file_marks_its_date_as_delivered(spark):
    root = tempfile.mkdtemp(prefix="run-")
    write_file(root, "inbox/node-000/safari-sessions-20261208.log", [])
    write_file(root, "inbox/node-000/safari-sessions-20261209.log", big_day(9, 5))
    tables = load_log_folder(spark, root)
    assert jobs.dates_with_logs(tables, [day(8), day(9), day(10)]) == {day(8), day(9)}


def test_only_files_of_the_dates_needed_are_read_and_dates_can_be_done_again(spark):
    root, out = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    store = SummaryStore(spark, tempfile.mkdtemp(prefix="run-"))
    for d in range(1, 10):
        write_file(root, f"inbox/node-000/safari-sessions-202612{d:02d}.log", big_day(d, 20))
    args = ["user", "--logs", root, "--store", store.root, "--out", out]
    assert main([*args, "--as-of", "2026-12-08", "--from", "2026-12-07"]) == 0
    needed = dates_to_read(store, jobs.USER, day(9), day(9), [])
    assert needed == [day(9)]
    tables = load_log_folder(spark, root, dates=needed)
    assert [os.path.basename(x) for x in tables.log_lines.inputFiles()] == ["safari-sessions-20261209.log"]
    assert tables.log_files.count() == 1 and tables.log_lines.count() == 20
    assert load_log_folder(spark, root, dates=[]).log_lines.count() == 0
    # A corrected file changes the stored summary only when its date is done again.
    write_file(root, "inbox/node-000/safari-sessions-20261205.log", [line(uid(1), uid(1, 1), 1, 9)])
    assert main([*args, "--as-of", "2026-12-09"]) == 0
    assert store.load("user_top10", [day(5)]).count() > 1
    assert main([*args, "--as-of", "2026-12-09", "--redo", "2026-12-05"]) == 0
    assert [r.nb_pics for r in store.load("user_top10", [day(5)]).collect()] == [9]
