"""Staging tables for a database's bulk load: data files, and a manifest that names exactly those to load.

A run writes its files to a folder of its own and its manifest after them. A
reader takes the newest complete manifest, so files that a failed or earlier
run left behind are never loaded, and a failed run changes nothing.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditflow.sources.files import write_unless_empty
from creditflow.sources.tables import list_folders, path_exists

MANIFEST_SCHEMA = "path string, bytes bigint, num_rows bigint"


def stage_for_load(df: DataFrame, location: str) -> str | None:
    """Write ``df`` as Parquet files below ``location``, then their manifest; returns the manifest's folder.

    Without rows nothing is written, and the manifest before stays the newest.
    """
    spark, run = df.sparkSession, f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    data, manifest = f"{location}/data/{run}", f"{location}/manifests/{run}"
    if not write_unless_empty(df, lambda rows: rows.write.parquet(data)):
        return None
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(data)  # the content isn't read
    counts = spark.read.parquet(data).groupBy(F.col("_metadata.file_name").alias("name")).agg(F.count(F.lit(1)).alias("n"))
    named = files.select("path", F.col("length").alias("bytes"), F.substring_index("path", "/", -1).alias("name")).join(counts, "name", "left")
    named.select("path", "bytes", F.coalesce("n", F.lit(0)).alias("num_rows")).coalesce(1).write.json(manifest)
    return manifest


def newest_manifest(spark: SparkSession, location: str) -> DataFrame | None:
    """Path, size and number of rows of each file to load; None if nothing was staged."""
    folder = f"{location}/manifests"
    done = [name for name in list_folders(spark, folder) if path_exists(spark, f"{folder}/{name}/_SUCCESS")]
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/{max(done)}") if done else None


def read_staged(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """The rows of exactly the files that the newest manifest names."""
    manifest = newest_manifest(spark, location)
    files = [r["path"] for r in manifest.collect()] if manifest is not None else []  # one short row per file
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
