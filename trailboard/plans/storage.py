"""Partitioned Parquet tables that jobs rewrite one partition at a time.

Writes use dynamic partition overwrite, so only partitions present in the
written data are replaced and every other partition stays as it was.
A partition that must become empty (a day with no valid row, or a day whose
rejects all disappeared after a corrected delivery) is written as a single
*marker* row whose ``marker`` column is null; readers drop marker rows. This
keeps "replace exactly these dates" a single Spark write with Spark's own
commit protocol, without deleting folders by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def stored_partitions(spark: SparkSession, path: str, column: str) -> set[str]:
    """Values of ``column`` that the table at ``path``, partitioned by it first, has a folder for."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return set()
    names = (status.getPath().getName() for status in fs.listStatus(folder) if status.isDirectory())
    return {name.removeprefix(f"{column}=") for name in names if name.startswith(f"{column}=")}


def publish_part(spark: SparkSession, parts: str, path: str) -> None:
    """Move the only part file of the folder ``parts``, written in this run, to ``path``; the folder goes.

    A file of an earlier run at ``path`` is replaced in one step, so readers see the old or the new one.
    """
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    folder = hadoop.Path(parts)
    fs = folder.getFileSystem(conf)
    part = next(s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-"))
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), conf).rename(part, fs.makeQualified(hadoop.Path(path)), options)
    fs.delete(folder, True)


def with_markers(data: DataFrame, touched: DataFrame, partition_cols: list[str]) -> DataFrame:
    """``data`` plus one all-null row per partition value in ``touched``.

    Every touched partition then appears in the written data, so dynamic
    overwrite replaces it even when ``data`` holds no real row for it.
    """
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in data.schema.fields if f.name not in partition_cols]
    markers = touched.select(*partition_cols).distinct().select(*partition_cols, *others)
    return data.unionByName(markers.select(*data.columns))


def overwrite_partitions(
    data: DataFrame,
    path: str,
    partition_cols: list[str],
    touched: DataFrame | None = None,
    cluster: bool = True,
) -> None:
    """Replace the partitions of ``path`` that ``data`` (or ``touched``) names; keep the rest.

    ``cluster`` gathers each partition into one task first, which gives one
    file per partition; use it for small summary tables only. Large tables
    are written straight from the producing tasks.
    """
    if touched is not None:
        data = with_markers(data, touched, partition_cols)
    if cluster:
        data = data.repartition(*partition_cols)
    else:  # few, well-sized files for each partition, without gathering a large one in one task
        data = data.hint("rebalance", *partition_cols)
    (
        data.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, schema: StructType, marker: str) -> DataFrame:
    """Read a partitioned table with its fixed schema; marker rows are dropped.

    A table that was never written reads as empty.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col(marker).isNotNull())

