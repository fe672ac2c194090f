"""Session settings and storage locations.

``recommended_conf`` lists the settings the jobs are designed for: adaptive
execution with skew splitting (one entity can hold a large share of all
lines), UTC timestamps and ANSI mode left on.  ``output_path`` and
``checkpoint_path`` resolve where jobs write tables and stream state; both come
from the session so that a cluster points them at shared storage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Setting that names the folder under which jobs write their tables.  When it is
# unset, tables go to the session's warehouse folder.
OUTPUT_DIR_CONF = "spark.cohortmine.outputDir"

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def recommended_conf() -> dict[str, str]:
    """Spark settings the operators assume; callers may override any of them."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Split a skewed join partition even when the split costs one more
        # shuffle downstream: the entity join is followed by a grouping on the
        # same key, and an unsplit hot key would sit in a single task.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.ui.enabled": "false",
    }


def sized_conf(input_bytes: int, total_cores: int,
               target_partition_bytes: int = 256 * 1024 ** 2,
               shuffle_fraction: float = 0.5) -> dict[str, str]:
    """Partition settings for a run over ``input_bytes`` of registry lines.

    Scan splits of ``target_partition_bytes`` keep each task's input small
    enough to sort for the per-patient window limit in memory; the shuffle
    starts with enough partitions for about ``shuffle_fraction`` of the input
    (decoded, filtered events are smaller than raw lines) at the same target
    size, never fewer than two per core, and adaptive execution coalesces them
    down to the advisory size.  Skewed partitions above four times the target
    are split.
    """
    shuffle_bytes = int(input_bytes * shuffle_fraction)
    partitions = max(2 * total_cores, -(-shuffle_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes":
            str(4 * target_partition_bytes),
    }


def get_session(master: str | None = None, app_name: str = "cohortmine",
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build or reuse a session with ``recommended_conf`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = recommended_conf()
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    try:
        value = spark.sparkContext.getConf().get(key, None)
    except (NotImplementedError, AttributeError):  # a remote session has no SparkContext
        return None
    return value or None


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``spark.cohortmine.outputDir`` or the warehouse."""
    root = _conf(spark, OUTPUT_DIR_CONF) or _conf(spark, "spark.sql.warehouse.dir")
    return root.rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    """Location of the named output table or folder."""
    return f"{output_root(spark)}/{name}"


def shared_output_path(spark: SparkSession, name: str) -> str:
    """Like ``output_path``, for files that tasks write and read by themselves.

    On a cluster the default warehouse is a folder of its own on every machine, where
    other machines would not find such files.  There they go to the checkpoint folder,
    which all machines share, and without one this is an error.
    """
    root = output_root(spark)
    default = f"{os.getcwd()}/spark-warehouse"
    if root.removeprefix("file:").replace("//", "/") == default and not _runs_on_one_machine(spark):
        root = checkpoint_root(spark)
        if not root:
            raise ValueError(f"set {OUTPUT_DIR_CONF}, spark.sql.warehouse.dir or "
                             f"{CHECKPOINT_DIR_CONF} to a folder that all machines of the "
                             "cluster share")
        root = _with_scheme(spark, root)
    return f"{root}/{name}"


def _with_scheme(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the store in which Spark looks for it."""
    try:
        context = spark.sparkContext
    except (NotImplementedError, AttributeError):  # a remote session has no SparkContext
        return path
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(context._jsc.hadoopConfiguration())
    return store.makeQualified(folder).toString()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    root = _conf(spark, CHECKPOINT_DIR_CONF)
    if root is None:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except (NotImplementedError, AttributeError):  # a remote session has no SparkContext
            root = None
    return root.rstrip("/") if root else None


def _runs_on_one_machine(spark: SparkSession) -> bool:
    try:
        master = spark.sparkContext.master
    except (NotImplementedError, AttributeError):  # a remote session has no SparkContext
        return False
    return master == "local" or master.startswith("local[")


def _shared_root(spark: SparkSession) -> str:
    """The checkpoint folder, or else a folder next to the output tables.

    The default warehouse lies on the disk of a single machine, so a cluster must name one
    of the two.
    """
    root = checkpoint_root(spark)
    if root:
        return root
    if not _conf(spark, OUTPUT_DIR_CONF) and not _runs_on_one_machine(spark):
        raise ValueError(f"set {CHECKPOINT_DIR_CONF} or {OUTPUT_DIR_CONF} to a folder "
                         "that all machines of the cluster share")
    return f"{output_root(spark)}/_checkpoints"


def checkpoint_path(spark: SparkSession, name: str) -> str:
    """Checkpoint location for the named stream, under the shared folder."""
    return f"{_shared_root(spark)}/{name}"


def _lineage_folder(spark: SparkSession, name: str) -> str:
    return f"{_shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def _delete_folders(spark: SparkSession, paths: list[str]) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in paths:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(conf).delete(folder, True)
    paths.clear()


# Folders that ``cut_lineage`` wrote in this process.
_lineage_folders: list[str] = []


def drop_lineage(spark: SparkSession) -> None:
    """Delete the folders that ``cut_lineage`` wrote in this process.

    For the end of a job, once its result is written: tables returned by
    ``cut_lineage``, and all that is read from them, cannot be used afterwards.
    """
    _delete_folders(spark, _lineage_folders)


def cut_lineage(df: DataFrame, name: str = "lineage") -> DataFrame:
    """Materialise ``df`` once on shared storage and return a plan that reads it.

    Writes a Parquet table into a fresh folder under the session's checkpoint
    folder (``spark.checkpoint.dir``; the output folder when that is unset)
    and reads it back.  That is one job, unlike ``DataFrame.checkpoint``,
    which computes an uncached input twice; the files survive the loss of
    executors, and adaptive execution sees their real size.
    """
    spark = df.sparkSession
    path = _lineage_folder(spark, name)
    _lineage_folders.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


class LineageScope:
    """Like ``cut_lineage``, but the folders it writes are removed on exit.

    For repeated work such as stream batches: every folder is made inside the
    scope, and nothing read from it is used after the scope closes.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def cut(self, df: DataFrame, name: str = "lineage") -> DataFrame:
        """Materialise ``df`` into a folder this scope removes on exit."""
        path = _lineage_folder(self.spark, name)
        df.write.parquet(path)
        self.paths.append(path)
        return self.spark.read.parquet(path)

    def __enter__(self) -> "LineageScope":
        return self

    def __exit__(self, *exc) -> None:
        _delete_folders(self.spark, self.paths)
