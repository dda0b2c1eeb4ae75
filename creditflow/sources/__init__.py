"""Readers and writers: CSV, Parquet, other Spark formats and JDBC."""
from creditflow.sources.files import (
    scan_format,
    scan_parquet,
    write_format,
    write_parquet,
    write_partitioned,
    write_unless_empty,
)
from creditflow.sources.tables import read_table, run_dir, shared_dir

__all__ = [
    "read_table",
    "run_dir",
    "scan_format",
    "scan_parquet",
    "shared_dir",
    "write_format",
    "write_parquet",
    "write_partitioned",
    "write_unless_empty",
]
