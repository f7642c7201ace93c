"""Physical-plan properties that keep the jobs cheap at scale."""

import os

import pytest

from trailboard.plans import camera, users


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_rankings_cut_to_k_before_the_shuffle(spark, folder):
    # A hot camera or user forwards at most k rows per task into the ranking shuffle.
    cam = plan_of(camera.camera_window_top100(spark, folder))
    assert "row_number(), 100, Partial" in cam and "row_number(), 100, Final" in cam
    usr = plan_of(users.user_window_top10(spark, folder))
    assert "row_number(), 10, Partial" in usr and "row_number(), 10, Final" in usr


def test_aggregates_combine_before_the_shuffle(spark, folder):
    plan = plan_of(camera.camera_session_avg(spark, folder))
    assert "partial_count(1)" in plan and "partial_sum(nb_pics" in plan


def test_line_scan_reads_only_needed_columns_and_broadcasts_the_file_list(spark, folder):
    plan = plan_of(users.user_session_sum(spark, folder))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "log_lines" in line]
    # line_no is read only to spread a table with fewer splits than cores; line_id never.
    allowed = ("ReadSchema: struct<file_id:bigint,line:string>", "ReadSchema: struct<file_id:bigint,line_no:int,line:string>")
    assert scans and all(any(a in line for a in allowed) for line in scans)
    assert "BroadcastExchange" in plan and "BroadcastHashJoin" in plan
