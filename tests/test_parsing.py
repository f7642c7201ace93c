"""Line parsing, validation, quarantine and the file catalog on hand-built logs.

All lines below are made up for the tests, including the deliberately
broken ones.
"""

import datetime as dt

import pytest

from builders import Tables, at, day, line, log_path, uid
from trailboard.sources.catalog import file_catalog
from trailboard.sources.tables import LogTables

U = uid(1)
S = uid(2, kind=1)
U_HEX = U.replace("-", "")

# (raw line, expected (user, session, camera, pics) or the expected reject reason)
CASES = [
    (line(U, S, 3, 2), (U, S, 3, 2)),
    (line(U.upper(), S, 3, 2), (U, S, 3, 2)),
    (line(U_HEX, S, 3, 2), (U, S, 3, 2)),
    (line(U_HEX.upper(), S, 3, 2), (U, S, 3, 2)),
    (line("urn:uuid:" + U, S, 3, 2), (U, S, 3, 2)),
    (line("urn:uuid:" + U_HEX, S, 3, 2), (U, S, 3, 2)),
    (line(f'"{U}"', f'"{S}"', '"4"', 0), (U, S, 4, 0)),
    (line(U, S, "+6", "+0"), (U, S, 6, 0)),
    (line(U, S, "007", "255"), (U, S, 7, 255)),
    (line(U, S, 0, "000000000000000000000000000042"), (U, S, 0, 42)),
    ("#ERR upload aborted by client", "field_count"),
    (f"{U},{S},3", "field_count"),
    (f"{U},{S},3,2,1", "field_count"),
    ("x" * 20_000, "field_count"),
    # Long quoted fields, closed and unclosed; a pattern that recurses for each character fails on them.
    ('"' + "x" * 20_000 + '"', "field_count"),
    ('"' + "x" * 1_000_000 + '"', "field_count"),
    ('"' + "x" * 1_000_000, "field_count"),
    ('"' + "x" * 20_000 + f'",{S},3,2', "user_id"),
    (f"{U},{S},3,2,", "field_count"),
    (line(U[:-1], S, 3, 2), "user_id"),
    (line(U + "0", S, 3, 2), "user_id"),
    (line(U[:8] + "​" + U[8:], S, 3, 2), "user_id"),
    (line("g" + U[1:], S, 3, 2), "user_id"),
    (line(U + " ", S, 3, 2), "user_id"),
    (line("{" + U + "}", S, 3, 2), "user_id"),
    (line("", S, 3, 2), "user_id"),
    (line('"a,b"', S, 3, 2), "user_id"),
    (line(U, S[:-2], 3, 2), "session_id"),
    (line(U, "urn:uuid:" + S[:-1], 3, 2), "session_id"),
    (line(U, S, 256, 2), "camera_id"),
    (line(U, S, -1, 2), "camera_id"),
    (line(U, S, " 5", 2), "camera_id"),
    (line(U, S, "0x1F", 2), "camera_id"),
    (line(U, S, "1.0", 2), "camera_id"),
    (line(U, S, "５", 2), "camera_id"),
    (line(U, S, "", 2), "camera_id"),
    (line(U, S, "++1", 2), "camera_id"),
    (line(U, S, 3, 1000), "nb_pics"),
    (line(U, S, 3, "2 "), "nb_pics"),
    (line(U, S, 3, ""), "nb_pics"),
    (line(U, S, 3, "-0"), "nb_pics"),
]


@pytest.fixture(scope="module")
def folder(spark):
    t = Tables()
    t.day_file(day(1), [c[0] for c in CASES] + [""])
    # A wrongly named file and a superseded version: their lines are never rows.
    t.deliver("inbox/node-000/safari-sessions-20261301.log", at(day(1)), [line(U, S, 9, 9)])
    t.deliver("inbox/node-000/safari-sessions-20261201.log.part", at(day(1)), [line(U, S, 9, 9)])
    t.deliver("inbox/node-000/Safari-sessions-20261201.log", at(day(1)), [line(U, S, 9, 9)])
    t.deliver(log_path(day(2)), at(day(2), 1), [line(U, S, 9, 9)])
    t.deliver(log_path(day(2)), at(day(2), 2), [line(U, S, 8, 1), line(U, S, 8, 1)])
    return t.write(spark)


def test_file_catalog(spark, folder):
    cat = {r.file_id: r for r in file_catalog(LogTables.load(spark, folder).log_files).collect()}
    assert cat[1].name_ok and cat[1].log_date == day(1) and cat[1].effective and cat[1].hours_late == 1
    assert [cat[i].name_ok for i in (2, 3, 4)] == [False, False, False]
    assert cat[2].log_date is None and cat[2].hours_late is None
    assert not cat[5].effective and cat[6].effective
