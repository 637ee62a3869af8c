"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_folders: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session that has none gets a temporary one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="arrears-"))
        root = context.getCheckpointDir()
    return root


def file_system(spark: SparkSession, path: str):
    """The file system of a path, and the path in its terms."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the checkpoint folder that nothing else uses, removed when the process ends."""
    app = spark.sparkContext.applicationId
    if app not in _folders:
        _folders[app] = f"{checkpoint_root(spark)}/work-{uuid.uuid4().hex}"
        atexit.register(_remove, spark, _folders[app])
    return f"{_folders[app]}/{name}-{uuid.uuid4().hex[:12]}"


def _remove(spark: SparkSession, folder: str) -> None:
    if spark.sparkContext._jsc is not None:  # the session still runs
        files, path = file_system(spark, folder)
        files.delete(path, True)


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a table that cuts their lineage."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
