"""What each delivery of a log file changed, and which deliveries stored summaries were made from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailboard.functions.dates import log_date_of_path
from trailboard.plans.context import load
from trailboard.sources.lines import EFFECTIVE_FILES_SQL, classify, lines_of, typed_rows, with_upload_rows
from trailboard.sources.tables import LogTables

UPLOAD = ["user_id", "session_id", "camera_id", "nb_pics"]


def named_deliveries(log_files: DataFrame) -> DataFrame:
    """Every delivery whose name carries a log date, superseded ones too, with its ``log_date``."""
    return log_files.withColumn("log_date", log_date_of_path(F.col("file_path"))).where("log_date IS NOT NULL")


def delivery_chain(log_files: DataFrame) -> DataFrame:
    """(file_id, log_date, previous_file_id, next_file_id): the neighbours of each delivery on its path."""
    order = Window.partitionBy("file_path").orderBy("arrived_at", "file_id")
    return named_deliveries(log_files).select(
        "file_id",
        "log_date",
        F.lag("file_id").over(order).alias("previous_file_id"),
        F.lead("file_id").over(order).alias("next_file_id"),
    )


def upload_changes(tables: LogTables) -> DataFrame:
    """Uploads that each delivery added, removed or kept, compared as bags with its path's previous one.

    Every valid row counts once for its own delivery and once, as an old row, for the next one of the
    path. So one grouped sum compares all versions, however often a path was delivered.
    """
    chain = delivery_chain(tables.log_files)
    rows = typed_rows(classify(lines_of(tables, chain.select("file_id", "log_date", "next_file_id"))), "next_file_id")
    own = F.struct(F.col("file_id").alias("file"), F.lit(1).alias("new"), F.lit(0).alias("old"))
    later = F.struct(F.col("next_file_id").alias("file"), F.lit(0).alias("new"), F.lit(1).alias("old"))
    sides = rows.select("log_date", *UPLOAD, F.explode(F.filter(F.array(own, later), lambda x: x["file"].isNotNull())).alias("side"))
    sums = sides.groupBy(F.col("side.file").alias("file_id"), "log_date", *UPLOAD).agg(F.sum("side.new").alias("new"), F.sum("side.old").alias("old"))
    kept = F.least("new", "old")
    previous = tables.small_file_list(chain.select("file_id", "previous_file_id"))
    return sums.join(previous, "file_id").select(
        "file_id", "previous_file_id", "log_date", *UPLOAD,
        (F.col("new") - kept).alias("added"), (F.col("old") - kept).alias("removed"), kept.alias("kept"),
    )


def upload_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """For every correctly named delivery, how often each upload was added, removed and kept.

    Adding ``added - removed`` over the deliveries up to any moment gives the uploads as known then, so
    other systems can follow corrections without reading the logs again.
    """
    return upload_changes(load(spark, folder))


_ALL_DELIVERIES_SQL = EFFECTIVE_FILES_SQL[: EFFECTIVE_FILES_SQL.index("eff_files AS")] + "eff_files AS (SELECT * FROM named_files)"

UPLOAD_CHANGE_FEED_SQL = with_upload_rows("""
chain AS (SELECT file_id, log_date, lag(file_id) OVER (PARTITION BY file_path ORDER BY arrived_at, file_id) AS previous_file_id
          FROM dated_files),
c AS (SELECT file_id, user_id, session_id, camera_id, nb_pics, count(*) AS n FROM upload_rows GROUP BY ALL),
old AS (SELECT chain.file_id, user_id, session_id, camera_id, nb_pics, n FROM chain JOIN c ON c.file_id = chain.previous_file_id),
b AS (SELECT file_id, user_id, session_id, camera_id, nb_pics, coalesce(c.n, 0) AS new, coalesce(old.n, 0) AS old
      FROM c FULL JOIN old USING (file_id, user_id, session_id, camera_id, nb_pics))
SELECT file_id, previous_file_id, log_date, user_id, session_id, camera_id, nb_pics,
       greatest(new - old, 0) AS added, greatest(old - new, 0) AS removed, least(new, old) AS kept
FROM b JOIN chain USING (file_id)
""", effective_files=_ALL_DELIVERIES_SQL)


def redelivery_change_totals(spark: SparkSession, folder: str) -> DataFrame:
    """For every delivery that replaced an earlier one, how many uploads it added, removed and kept.

    A delivery that changed nothing, or has no valid row on either side, has zeros.
    """
    tables = load(spark, folder)
    totals = upload_changes(tables).groupBy("file_id").agg(*[F.sum(x).alias(x) for x in ("added", "removed", "kept")])
    replaced = delivery_chain(tables.log_files).where("previous_file_id IS NOT NULL").drop("next_file_id")
    return replaced.join(totals, "file_id", "left").select(
        "file_id", "previous_file_id", "log_date", *[F.coalesce(F.col(x), F.lit(0)).alias(x) for x in ("added", "removed", "kept")]
    )


def input_versions(runs: DataFrame, log_files: DataFrame) -> DataFrame:
    """The version of each log file in effect when a run finished, and when it was replaced.

    ``runs`` has ``run_id, job, log_date, finished_at``. Runs and versions of a path are sorted together
    once; each run takes the latest version before it. So the work grows with the rows sorted, not with
    runs times versions.
    """
    versions = named_deliveries(log_files)
    asked = runs.join(versions.select("file_path", "log_date").distinct(), "log_date")
    events = versions.select(
        "file_path", F.col("arrived_at").alias("at"), "file_id", F.struct("file_id", "arrived_at").alias("version"), F.lit(None).cast(asked.select(F.struct(*runs.columns)).schema[0].dataType).alias("run")
    ).unionByName(
        asked.select("file_path", F.col("finished_at").alias("at"), F.struct(*runs.columns).alias("run")), allowMissingColumns=True
    )
    # At the same moment a version comes before a run, so that it is in effect.
    order = "OVER (PARTITION BY file_path ORDER BY at, run IS NOT NULL, file_id)"
    found = events.select(
        "file_path", "run", F.expr(f"last_value(version) IGNORE NULLS {order}").alias("version"), F.expr(f"lead(version.arrived_at) IGNORE NULLS {order}").alias("replaced_at")
    )
    return found.where("run IS NOT NULL AND version IS NOT NULL").select("run.*", "file_path", "version.*", "replaced_at")


def run_input_versions(spark: SparkSession, folder: str) -> DataFrame:
    """For every committed run, the version of each of its date's log files that its summary was made from."""
    tables = load(spark, folder)
    runs = tables.run_history.where("status = 'committed' AND finished_at IS NOT NULL").select("run_id", "job", "log_date", "finished_at")
    return input_versions(runs, tables.log_files)


RUN_INPUT_VERSIONS_SQL = "WITH " + _ALL_DELIVERIES_SQL.strip() + """
SELECT run_id, job, r.log_date, finished_at, file_path,
       arg_max(file_id, (arrived_at, file_id)) FILTER (arrived_at <= finished_at) AS file_id,
       max(arrived_at) FILTER (arrived_at <= finished_at) AS arrived_at,
       min(arrived_at) FILTER (arrived_at > finished_at) AS replaced_at
FROM run_history r JOIN eff_files f ON f.log_date = r.log_date
WHERE status = 'committed' AND finished_at IS NOT NULL
GROUP BY run_id, job, r.log_date, finished_at, file_path
HAVING count(*) FILTER (arrived_at <= finished_at) > 0
"""
