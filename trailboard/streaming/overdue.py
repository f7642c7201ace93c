"""Alerts for upload nodes whose log of a day is overdue, raised once each while deliveries arrive.

The stream of delivered files has a watermark, the latest arrival of any node. Each node keeps a small
state: its deliveries of the last days and the next log date to judge. A timer wakes it as soon as a
later arrival, of whatever node, shows that the deadline of that date has passed. State, timers and the
alerts written so far belong to the stream's checkpoint, so a restart neither repeats nor forgets one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trailboard.functions.dates import WINDOW_DAYS, log_date_of_path

_DAY = 86_400_000_000
_EPOCH = dt.date(1970, 1, 1)
_FOUND = "node string, day int, deadline long, last long"
_STATE = "next_day int, arrivals array<long>, days array<int>"


def overdue_logs(log_files: DataFrame, start: dt.date, end: dt.date, hours: int = 6) -> DataFrame:
    """Nodes without a log for a date from ``start`` to ``end``, ``hours`` after that date ended (UTC).

    ``log_files`` is a stream of ``file_path, arrived_at`` in order of arrival. Only nodes count that
    delivered something in the seven days up to the deadline; their latest delivery by then is
    ``last_arrived_at``. Correctly named files are deliveries, empty ones too; files of any name show how
    far time has moved on. A file arriving exactly at the deadline is in time.
    """
    first, last = ((day - _EPOCH).days for day in (start, end))

    def judge(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        next_day, arrivals, days = state.get if state.exists else (first, [], [])
        known = list(zip(arrivals, days, strict=True))
        for batch in batches:
            known += zip(batch["at"].tolist(), batch["day"].tolist(), strict=True)
        found = []
        while next_day <= last and state.getCurrentWatermarkMs() >= _deadline(next_day) // 1000:
            deadline = _deadline(next_day)
            recent = [at for at, _ in known if deadline - WINDOW_DAYS * _DAY < at <= deadline]
            if recent and not any(day == next_day and at <= deadline for at, day in known):
                found.append((key[0], next_day, deadline, max(recent)))
            next_day += 1
            known = [(at, day) for at, day in known if at > deadline - WINDOW_DAYS * _DAY or day >= next_day]
        if next_day > last:
            known = []
        else:
            state.setTimeoutTimestamp(_deadline(next_day) // 1000 - 1)  # a timer rings once the watermark is past it
        state.update((next_day, [at for at, _ in known], [day for _, day in known]))
        yield pd.DataFrame(found, columns=["node", "day", "deadline", "last"])

    def _deadline(day: int) -> int:
        return (day + 1) * _DAY + hours * 3_600_000_000

    # The watermark counts in milliseconds and stays one behind: rounded up, an arrival within the
    # millisecond after a deadline is past it, and files that arrive together are never late.
    rounded = F.timestamp_millis(F.ceil(F.unix_micros("arrived_at") / 1000))
    seen = log_files.withColumn("seen_at", rounded).withWatermark("seen_at", "1 millisecond")
    deliveries = seen.select(
        F.regexp_extract("file_path", "(?s)^(.*)/", 1).alias("node"),
        F.unix_date(log_date_of_path(F.col("file_path"))).alias("day"),
        F.unix_micros("arrived_at").alias("at"),
        "seen_at",
    )
    # The condition names the watermark's column, so it stays above the watermark, which needs all files.
    deliveries = deliveries.where(F.when(F.col("seen_at").isNotNull(), F.col("day")).isNotNull())
    alerts = deliveries.groupBy("node").applyInPandasWithState(judge, _FOUND, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return alerts.select(
        "node",
        F.date_from_unix_date("day").alias("log_date"),
        F.timestamp_micros("deadline").alias("deadline"),
        F.timestamp_micros("last").alias("last_arrived_at"),
    )


def raise_alerts(alerts: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each alert once to the table at ``path``; with ``available_now`` for what is there, then stop."""
    writer = alerts.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
