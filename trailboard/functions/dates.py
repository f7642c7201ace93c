"""Log dates: file names, trailing windows, lateness.

A daily log file is named ``safari-sessions-YYYYMMDD.log``. Only an exact
match whose digits form a real calendar date belongs to a date; any other
basename (wrong case, ``.part`` suffix, impossible date) belongs to none.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_PREFIX = "safari-sessions-"
LOG_SUFFIX = ".log"
WINDOW_DAYS = 7


def basename(path: Column) -> Column:
    return F.element_at(F.split(path, "/", -1), -1)


def log_date_of_path(path: Column, prefix: str = LOG_PREFIX, suffix: str = LOG_SUFFIX) -> Column:
    """DATE encoded in the basename of ``path``, null when the name is not a log name."""
    pattern = "^" + _quote(prefix) + r"([0-9]{8})" + _quote(suffix) + r"\z"
    name = basename(path)
    digits = F.regexp_extract(name, pattern, 1)
    return F.when(name.rlike(pattern), F.try_to_date(digits, "yyyyMMdd"))


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def log_file_name(day: dt.date, prefix: str = LOG_PREFIX, suffix: str = LOG_SUFFIX) -> str:
    return f"{prefix}{day:%Y%m%d}{suffix}"


def window_dates(as_of: dt.date, days: int = WINDOW_DAYS) -> list[dt.date]:
    """The ``days`` dates ending at ``as_of``, oldest first, ``as_of`` included."""
    return [as_of - dt.timedelta(days=days - 1 - i) for i in range(days)]


def in_window(log_date: Column, as_of: dt.date, days: int = WINDOW_DAYS) -> Column:
    first = as_of - dt.timedelta(days=days - 1)
    return log_date.between(F.lit(first), F.lit(as_of))


def hours_after_day_end(log_date: Column, ts: Column) -> Column:
    """Whole hours from midnight UTC after ``log_date`` to ``ts``, rounded down.

    Uses epoch arithmetic, so the result does not depend on the session time zone.
    """
    day_end_micros = (F.unix_date(log_date) + 1).cast("long") * F.lit(86_400_000_000)
    return F.floor((F.unix_micros(ts) - day_end_micros) / F.lit(3_600_000_000)).cast("long")


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
