"""Reliable checkpoints in the shared folder named by ``spark.checkpoint.dir``.

Iterative and multi-use plans cut their lineage by writing a checkpoint,
so a lost executor costs a re-read of the checkpoint, not a re-parse of the
logs. On a cluster the folder must be shared (the setting is required);
only in local mode, when it is unset, a fresh local folder is made and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder of the session, set to a new local folder only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trailboard-"))
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint folder and read back from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` written once as Parquet below the checkpoint folder and read back, and the new table's path.

    Unlike a checkpoint, later steps read only the columns they use. The table stays until the
    caller passes its path to ``discard``.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def discard(spark: SparkSession, path: str) -> None:
    """Remove a table that ``written`` made in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
