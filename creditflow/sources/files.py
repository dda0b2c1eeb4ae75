"""File sinks: Parquet, any Spark format, partitioned and guarded writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.functions.hashing import seeded_hash


def scan_parquet(spark, uri: str) -> DataFrame:
    """Read Parquet (self-describing; filters and projections reach the scan)."""
    return spark.read.parquet(uri)


def scan_format(spark, uri: str, fmt: str = "parquet", schema=None, **options: str) -> DataFrame:
    """Read ``csv`` or ``parquet`` by name; other names raise ``ValueError``."""
    if fmt == "parquet":
        return spark.read.parquet(uri)
    if fmt == "csv":
        from creditflow.sources.csv import scan_csv_infer, scan_csv_schema

        return scan_csv_schema(spark, uri, schema, **options) if schema is not None else scan_csv_infer(spark, uri)
    raise ValueError(f"unsupported file format {fmt!r}")


def write_parquet(df: DataFrame, uri: str, mode: str = "overwrite") -> None:
    """Write Parquet, replacing the folder by default."""
    df.write.mode(mode).parquet(uri)


def write_format(
    df: DataFrame,
    uri: str,
    fmt: str = "parquet",
    single_file: bool = False,
    mode: str = "overwrite",
    **options: str,
) -> None:
    """Write in any Spark file format (``parquet``, ``json``, ``orc``, ``csv``...)."""
    out = df.repartition(1) if single_file else df
    out.write.format(fmt).mode(mode).options(**options).save(uri)


def write_unless_empty(df: DataFrame, write: Callable[[DataFrame], None]) -> bool:
    """Run ``write(df)`` only when ``df`` has a row, so earlier output survives an empty run.

    ``isEmpty`` stops at the first row instead of counting the whole table.
    Returns whether it wrote.
    """
    if df.isEmpty():
        return False
    write(df)
    return True


def write_partitioned(
    df: DataFrame,
    uri: str,
    by: Sequence[str],
    files_per_partition: int = 1,
    mode: str = "overwrite",
    dynamic: bool = False,
) -> None:
    """Write Parquet partitioned by ``by`` with at most ``files_per_partition`` files each.

    Rows are shuffled on the partition values plus a spread key in
    ``[0, files_per_partition)``, so each output folder is written by at most
    that many tasks. ``dynamic=True`` replaces only the partitions present in
    ``df`` and leaves all others untouched.
    """
    if files_per_partition < 1:
        raise ValueError("files_per_partition must be at least 1")
    keys: list[Column] = [F.col(c) for c in by]
    if files_per_partition > 1:
        spread = F.pmod(seeded_hash(0, "spread", *df.columns), F.lit(files_per_partition))
        out = df.repartition(*keys, spread)
    else:
        out = df.repartition(*keys)
    writer = out.write.mode(mode).partitionBy(*by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(uri)
