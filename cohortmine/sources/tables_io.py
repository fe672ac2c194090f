"""Writing and re-reading output tables as Parquet folders."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path``, replacing an earlier run.

    Returns the table read back, so later steps start from the written files
    rather than from the lineage that produced them.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table written by ``write_table``."""
    return spark.read.parquet(path)


def _finished_versions(spark: SparkSession, table: str) -> list[str]:
    """Folder names of the completely written versions of ``table``, oldest first."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(table)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return sorted(n for n in names if n.startswith("v") and files.exists(
        jvm.org.apache.hadoop.fs.Path(f"{table}/{n}/_SUCCESS")))


def latest_version(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version of a table kept by ``add_version``, or None."""
    versions = _finished_versions(spark, table)
    return spark.read.parquet(f"{table}/{versions[-1]}") if versions else None


def add_version(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as the next version of ``table`` and read it back.

    A version counts once Spark has marked its folder complete; until then readers
    get the one before.  Earlier versions stay and can be deleted when nothing
    reads them.  One job at a time may add versions to a table.
    """
    versions = _finished_versions(df.sparkSession, table)
    number = int(versions[-1][1:11]) + 1 if versions else 1
    path = f"{table}/v{number:010d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
