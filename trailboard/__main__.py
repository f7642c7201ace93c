"""End-of-day jobs from the command line, e.g. with spark-submit.

    python -m trailboard camera --logs /data/inbox --store /shared/store --out /shared/reports
    python -m trailboard user --tables /data/tables --store /shared/store --out /shared/reports --as-of 2026-12-28

    python -m trailboard user --logs /data/inbox --store /shared/store --out /shared/reports --redo 2026-12-03
    python -m trailboard camera --logs /data/inbox --store /shared/store --out /shared/reports --from 2026-12-01
    python -m trailboard camera --tables /data/tables --store /shared/store --out /shared/reports --restart

(on a cluster: ``spark-submit --py-files trailboard.zip trailboard/__main__.py camera ...``).

``--logs`` names a folder tree of delivered ``safari-sessions-YYYYMMDD.log``
files; ``--tables`` a folder holding the ``log_files``/``log_lines``/
``run_history`` Parquet tables. Of a folder tree, only the files of dates that
still need a summary are read. ``--redo`` summarises dates again from today's
files, ``--from`` writes one report for every day since then. ``--restart`` (with ``--tables``) first
takes over the summaries that the run history records as committed. ``--as-of`` defaults to today (UTC). The run
fails with a non-zero exit status, naming every missing date, when a window
date has neither a stored summary nor a log file.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from trailboard.functions.dates import window_dates
from trailboard.plans import jobs
from trailboard.plans.context import load
from trailboard.plans.runs import MissingLogsError, raise_if_missing
from trailboard.plans.store import SummaryStore
from trailboard.sources.textlogs import load_log_folder


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="trailboard", description="Trailing-window leaderboard jobs")
    parser.add_argument("job", choices=["camera", "user"], help="which leaderboard to build")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--logs", help="folder tree of delivered log files")
    source.add_argument("--tables", help="folder with the log_files, log_lines and run_history tables")
    parser.add_argument("--store", required=True, help="shared folder of the daily summary store")
    parser.add_argument("--out", required=True, help="folder for the report")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=None, help="report date (default: today, UTC)")
    parser.add_argument("--redo", type=dt.date.fromisoformat, nargs="+", default=[], help="log dates to summarise again")
    parser.add_argument("--from", dest="start", type=dt.date.fromisoformat, default=None, help="first day of a backfill up to --as-of")
    parser.add_argument("--restart", action="store_true", help="resume after the runs that run_history records (needs --tables)")
    args = parser.parse_args(argv)
    if args.restart and not args.tables:
        parser.error("--restart needs --tables, which hold the run history")
    return args


def dates_to_read(store: SummaryStore, job: jobs.Job, start: dt.date, as_of: dt.date, redo: list[dt.date]) -> list[dt.date]:
    """Log dates that reports for ``start`` to ``as_of`` need and the store lacks, and those to do again."""
    first = window_dates(start)[0]
    needed = {first + dt.timedelta(days=k) for k in range((as_of - first).days + 1)}
    return sorted(needed.difference(store.processed(job.name)).union(redo))


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"trailboard-{args.job}").getOrCreate()
    as_of = args.as_of or dt.datetime.now(dt.timezone.utc).date()
    job = jobs.CAMERA if args.job == "camera" else jobs.USER
    store = SummaryStore(spark, args.store)
    if args.logs:
        tables = load_log_folder(spark, args.logs, dates=dates_to_read(store, job, args.start or as_of, as_of, args.redo))
    else:
        tables = load(spark, args.tables)
    try:
        if args.restart:
            jobs.rebuild_committed(tables, store, job, window_dates(as_of))
        if args.redo:
            raise_if_missing(sorted(set(args.redo) - jobs.dates_with_logs(tables, args.redo)))
            jobs.summarise(tables, store, job, args.redo)
        if args.start:
            _, failed = jobs.backfill(tables, store, job, args.start, as_of, args.out)
            raise_if_missing(sorted({day for days in failed.values() for day in days}))
        else:
            jobs.run_job(tables, store, job, as_of, args.out)
    except MissingLogsError as err:
        print(f"trailboard: {err}", file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
