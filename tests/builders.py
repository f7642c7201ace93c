"""Small input tables built by the tests themselves.

Every id, path and line here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from trailboard.sources.tables import LOG_FILES_SCHEMA, LOG_LINES_SCHEMA, RUN_HISTORY_SCHEMA


def uid(n: int, kind: int = 0) -> str:
    """A canonical test id; ``kind`` keeps users (0) and sessions (1) apart."""
    return f"{kind:08x}-0000-4000-8000-{n:012x}"


def day(d: int) -> dt.date:
    return dt.date(2026, 12, d)


def log_path(d: dt.date, node: str = "node-000") -> str:
    return f"inbox/{node}/safari-sessions-{d:%Y%m%d}.log"


def at(d: dt.date, hours: float = 1.0) -> dt.datetime:
    """A moment ``hours`` after the end of log date ``d``."""
    return dt.datetime.combine(d + dt.timedelta(days=1), dt.time()) + dt.timedelta(hours=hours)


def line(user: str, session: str, camera, pics) -> str:
    return f"{user},{session},{camera},{pics}"


class Tables:
    """Collects deliveries and run records, then writes them as the three input tables."""

    def __init__(self):
        self.files: list[tuple[int, str, dt.datetime, list[str]]] = []
        self.runs: list[tuple] = []

    def deliver(self, path: str, arrived: dt.datetime, lines: list[str]) -> int:
        file_id = len(self.files) + 1
        self.files.append((file_id, path, arrived, list(lines)))
        return file_id

    def day_file(self, d: dt.date, lines: list[str], hours: float = 1.0, node: str = "node-000") -> int:
        return self.deliver(log_path(d, node), at(d, hours), lines)

    def run(self, job: str, as_of: dt.date, log_date: dt.date, status: str, finished: dt.datetime | None) -> None:
        self.runs.append((len(self.runs) + 1, job, as_of, log_date, status, finished))

    def write(self, spark, folder: str | None = None) -> str:
        folder = folder or tempfile.mkdtemp(prefix="run-")
        log_files = [(fid, path, arrived) for fid, path, arrived, _ in self.files]
        log_lines = []
        for fid, _, _, lines in self.files:
            for no, text in enumerate(lines, 1):
                log_lines.append((len(log_lines) + 1, fid, no, text))
        spark.createDataFrame(log_files, LOG_FILES_SCHEMA).write.parquet(os.path.join(folder, "log_files.parquet"))
        spark.createDataFrame(log_lines, LOG_LINES_SCHEMA).write.parquet(os.path.join(folder, "log_lines.parquet"))
        spark.createDataFrame(self.runs, RUN_HISTORY_SCHEMA).write.parquet(os.path.join(folder, "run_history.parquet"))
        return folder
