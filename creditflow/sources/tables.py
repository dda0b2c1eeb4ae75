"""Locating tables and scratch folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that need somewhere to write intermediate or demonstration output
    put it here, because a machine-local temporary folder is not visible to
    other executors and is lost with its machine.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        sc.setCheckpointDir(base)  # the session's setting, so that checkpoint() uses it too
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/creditflow-runs/{name}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def path_exists(spark: SparkSession, uri: str) -> bool:
    """Whether ``uri`` exists, on any Hadoop-compatible file system."""
    fs, path = _fs_path(spark, uri)
    return bool(fs.exists(path))


def list_folders(spark: SparkSession, uri: str) -> list[str]:
    """Names of the sub-folders of ``uri`` (empty when it does not exist)."""
    fs, path = _fs_path(spark, uri)
    if not fs.exists(path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
