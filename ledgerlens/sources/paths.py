"""Locating inputs and the session's shared checkpoint folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The reliable checkpoint folder the cluster names, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        spark.sparkContext.setCheckpointDir(d)
        return spark.sparkContext.getCheckpointDir()
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a single-machine (local master) session without one gets a fresh scratch folder.

    On a cluster the folder must be shared by every executor, so an unset
    setting is an error there rather than a silent machine-local default.
    """
    d = checkpoint_dir(spark)
    if d:
        return d
    if spark.sparkContext.master.startswith("local"):
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-checkpoints-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set: jobs that cut lineage need a shared, reliable folder")


def state_folder(spark: SparkSession, kind: str, folder: str) -> str:
    """Where a job keeps its state about a warehouse folder between calls."""
    key = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{kind}/{key}"


def stored(df: DataFrame, kind: str) -> DataFrame:
    """The rows written once to a new folder below the checkpoint folder, as compressed columns, which take far less room than a checkpoint.

    Like a checkpoint this cuts the lineage and outlives executors; order and partitioning of the rows are not kept.
    """
    path = f"{require_checkpoint_dir(df.sparkSession).rstrip('/')}/{kind}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def try_read_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read a table, or None when its path does not exist."""
    path = table_path(folder, name)
    return spark.read.parquet(path) if path_exists(spark, path) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system API (works for any scheme)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme and in full, as a table's location needs it: Spark looks for a relative one in the warehouse."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in a path that a Spark write has finished; none if the path doesn't exist."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return [status.getPath().getParent().getName() for status in found or ()]
