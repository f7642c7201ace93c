"""Turn raw log lines into typed upload rows and a quarantine of rejects.

The line table is joined to the list of effective, correctly named files
(a broadcast join when the file count proves the list small, so the large
line scan is never shuffled), then every line is split and checked with
built-in expressions. One pass yields both outputs:

* upload rows ``(log_date, file_id, line_no, user_id, session_id, camera_id, nb_pics)``
  with canonical ids; identical repeated lines stay separate rows;
* rejected lines with the first failing check as ``reason``.

Empty lines are neither rows nor rejects.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from trailboard.functions.fields import (
    canonical_uuid,
    field,
    reject_reason,
    small_int,
    split_fields,
)
from trailboard.sources.catalog import dated_files
from trailboard.sources.tables import LogTables

SESSION_LOG_SCHEMA = StructType(
    [
        StructField("log_date", DateType()),
        StructField("file_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("user_id", StringType()),
        StructField("session_id", StringType()),
        StructField("camera_id", ShortType()),
        StructField("nb_pics", ShortType()),
    ]
)

REJECTED_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("log_date", DateType()),
        StructField("reason", StringType()),
        StructField("line", StringType()),
    ]
)


def lines_of(tables: LogTables, files: DataFrame, *keep: str) -> DataFrame:
    """Lines of the given files, carrying the files' other columns and the lines' columns named in ``keep``.

    ``files`` must hold ``file_id``. The scan keeps only the four line
    columns, and the file list is broadcast when it is provably small.
    """
    lines = tables.spread(tables.log_lines.where(_id_ranges(files)).select("file_id", "line_no", "line", *keep))
    return lines.join(tables.small_file_list(files), "file_id")


def _id_ranges(files: DataFrame) -> Column:
    """A filter that the scan can apply to its files: the range of file ids of each log date, or of all files."""
    by = [F.col("log_date")] if "log_date" in files.columns else []
    rows = files.groupBy(*by).agg(F.min("file_id").alias("low"), F.max("file_id").alias("high")).dropna(subset=["low"]).collect()
    merged: list[list[int]] = []
    for low, high in sorted((r.low, r.high) for r in rows):
        if merged and low <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    if len(merged) > 62:  # a long filter costs more than it saves
        merged = [[merged[0][0], merged[-1][1]]]
    wanted = F.lit(False)
    for low, high in merged:
        wanted |= F.col("file_id").between(low, high)
    return wanted


def classify(lines: DataFrame) -> DataFrame:
    """Add the parse of each line: ``is_empty``, ``n_fields``, ``reason`` (null for a
    valid row) and the typed fields (meaningful only where ``reason`` is null).

    The split is materialised once, and the checks and conversions on it are
    produced by a one-row generator (``explode``). Catalyst cannot substitute
    a generator's output into a pushed-down filter or another projection, so
    the parse runs once per line, after any repartitioning, and its generated
    code stays small enough to compile.
    """
    line = F.col("line")
    split = lines.select("*", split_fields(line).alias("_fields"))
    unquoted = split.select(
        *lines.columns,
        "_fields",
        *[field(F.col("_fields"), i).alias(f"_f{i}") for i in range(4)],
    )
    f = F.col("_fields")
    parse = F.struct(
        (line == "").alias("is_empty"),
        F.size(f).alias("n_fields"),
        F.when(line != "", reject_reason(f, [F.col(f"_f{i}") for i in range(4)])).alias("reason"),
        canonical_uuid(F.col("_f0")).alias("user_id"),
        canonical_uuid(F.col("_f1")).alias("session_id"),
        small_int(F.col("_f2")).alias("camera_id"),
        small_int(F.col("_f3")).alias("nb_pics"),
    )
    return unquoted.select(*lines.columns, F.explode(F.array(parse)).alias("_parse")).select(
        *lines.columns, "_parse.*"
    )


def typed_rows(classified: DataFrame, *keep: str) -> DataFrame:
    """Valid lines as typed upload rows; ``keep`` names extra columns to carry along."""
    return classified.where(~F.col("is_empty") & F.col("reason").isNull()).select(
        "log_date", "file_id", "line_no", "user_id", "session_id", "camera_id", "nb_pics", *keep
    )


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "file_id", "line_no", "log_date", "reason", "line"
    )


def session_log(
    tables: LogTables,
    known_at: dt.datetime | None = None,
    dates: list[dt.date] | None = None,
) -> DataFrame:
    """Typed upload rows of every effective, correctly named file.

    ``known_at`` restricts deliveries to those that had arrived by then;
    ``dates`` restricts to the given log dates (the file list is filtered
    before the line scan, so other dates' lines are never parsed).
    """
    files = dated_files(tables.log_files, known_at)
    if dates is not None:
        files = files.where(F.col("log_date").isin(list(dates)))
    return typed_rows(classify(lines_of(tables, files.select("file_id", "log_date"))))


def rows_of_files(tables: LogTables, files: DataFrame) -> DataFrame:
    """Typed upload rows of an explicit file list ``(file_id, log_date)``."""
    return typed_rows(classify(lines_of(tables, files.select("file_id", "log_date"))))


def rejected_lines(tables: LogTables, known_at: dt.datetime | None = None) -> DataFrame:
    files = dated_files(tables.log_files, known_at).select("file_id", "log_date")
    return rejected(classify(lines_of(tables, files)))


# The same rules in DuckDB SQL, over views named like the input tables. The
# queries' reference SQL starts with these common table expressions:
# eff_files (effective delivery per path), dated_files (those with a log date),
# classified_lines (split, checked lines) and upload_rows (typed valid rows).
# Effective delivery per path, with the log date of correctly named files.
EFFECTIVE_FILES_SQL = r"""
named_files AS (
  SELECT file_id, file_path, arrived_at,
    CASE WHEN regexp_full_match(regexp_extract(file_path, '[^/]*$'), 'safari-sessions-[0-9]{8}\.log')
         THEN CAST(try_strptime(substr(regexp_extract(file_path, '[^/]*$'), 17, 8), '%Y%m%d') AS DATE)
    END AS log_date
  FROM log_files),
eff_files AS (
  SELECT file_id, file_path, arrived_at, log_date
  FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY arrived_at DESC, file_id DESC) AS rn
        FROM named_files)
  WHERE rn = 1
)
"""

UPLOAD_ROWS_SQL = r"""
dated_files AS (SELECT * FROM eff_files WHERE log_date IS NOT NULL),
split_lines AS (
  SELECT l.file_id, l.line_no, l.line, d.log_date,
    list_transform(regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS f
  FROM log_lines l JOIN dated_files d USING (file_id)
),
checked_lines AS (
  SELECT *,
    len(f) = 4 AS n_ok,
    regexp_full_match(coalesce(f[1], ''), '(urn:uuid:)?([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})') AS u_ok,
    regexp_full_match(coalesce(f[2], ''), '(urn:uuid:)?([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})') AS s_ok,
    regexp_full_match(coalesce(f[3], ''), '\+?[0-9]+')
      AND length(ltrim(ltrim(f[3], '+'), '0')) <= 3
      AND coalesce(TRY_CAST(nullif(ltrim(ltrim(f[3], '+'), '0'), '') AS INTEGER), 0) <= 255 AS c_ok,
    regexp_full_match(coalesce(f[4], ''), '\+?[0-9]+')
      AND length(ltrim(ltrim(f[4], '+'), '0')) <= 3
      AND coalesce(TRY_CAST(nullif(ltrim(ltrim(f[4], '+'), '0'), '') AS INTEGER), 0) <= 255 AS p_ok
  FROM split_lines
),
classified_lines AS (
  SELECT file_id, line_no, line, log_date, f, line = '' AS is_empty,
    CASE WHEN line = '' THEN NULL
         WHEN NOT n_ok THEN 'field_count'
         WHEN NOT u_ok THEN 'user_id'
         WHEN NOT s_ok THEN 'session_id'
         WHEN NOT c_ok THEN 'camera_id'
         WHEN NOT p_ok THEN 'nb_pics' END AS reason
  FROM checked_lines
),
upload_rows AS (
  SELECT log_date, file_id, line_no,
    substr(u, 1, 8) || '-' || substr(u, 9, 4) || '-' || substr(u, 13, 4) || '-' || substr(u, 17, 4) || '-' || substr(u, 21, 12) AS user_id,
    substr(s, 1, 8) || '-' || substr(s, 9, 4) || '-' || substr(s, 13, 4) || '-' || substr(s, 17, 4) || '-' || substr(s, 21, 12) AS session_id,
    CAST(coalesce(nullif(ltrim(ltrim(f[3], '+'), '0'), ''), '0') AS SMALLINT) AS camera_id,
    CAST(coalesce(nullif(ltrim(ltrim(f[4], '+'), '0'), ''), '0') AS SMALLINT) AS nb_pics
  FROM (SELECT *, lower(replace(regexp_replace(f[1], '^urn:uuid:', ''), '-', '')) AS u,
                  lower(replace(regexp_replace(f[2], '^urn:uuid:', ''), '-', '')) AS s
        FROM classified_lines WHERE NOT is_empty AND reason IS NULL)
),
today AS (SELECT max(log_date) AS as_of FROM dated_files)
"""


def with_upload_rows(body: str, effective_files: str = EFFECTIVE_FILES_SQL, today: str | None = None) -> str:
    """A complete DuckDB query: the shared expressions above, then ``body``.

    ``effective_files`` may replace the rule that picks each path's
    delivery (it must define ``eff_files``); ``today`` may replace the
    definition of ``today(as_of)``.
    """
    rows = UPLOAD_ROWS_SQL.strip()
    if today is not None:
        rows = rows[: rows.index("today AS (")] + "today AS (" + today + ")"
    return "WITH " + effective_files.strip() + ",\n" + rows + ",\n" + body.strip()
