"""Stored intermediate tables, size-checked joins and row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.sources.tables import run_dir

#: Most rows (of two or three numbers each) that a join may broadcast: about 50 MB.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage: what was computed survives lost executors and is
    not computed again by each later use.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark the stored table ``df`` for broadcast if it has at most ``rows`` rows.

    A larger table stays as it is, and Spark joins it with a shuffle.
    """
    return F.broadcast(df) if df.count() <= rows else df


def join_spread(df: DataFrame, values: DataFrame, key: str, places: int = 256) -> DataFrame:
    """Left-join ``values`` (one row per ``key``) to ``df``, however many rows a key has there.

    The rows of a key are spread over up to ``places`` places by a hash of
    their values, and only to the places that they take are its values copied.
    """
    spread = df.withColumn("__place", F.pmod(F.xxhash64(*[f"`{c}`" for c in df.columns]), F.lit(places)))
    copies = spread.select(key, "__place").distinct().join(values, key)
    return spread.join(copies, [key, "__place"], "left").drop("__place")


def row_key(*columns: str) -> list[Column]:
    """A 96-bit key of a row's values, as the columns ``__k1`` and ``__k2``."""
    values = [F.col(f"`{c}`") for c in columns]
    return [F.xxhash64(*values).alias("__k1"), F.hash(*reversed(values)).alias("__k2")]


def drop_rows(df: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """The rows of ``df`` whose :func:`row_key` over ``columns`` isn't in the stored table ``keys``."""
    names = df.columns
    k1, k2 = row_key(*columns)
    marked = df.select("*", k1, k2)
    return marked.join(if_small(keys), ["__k1", "__k2"], "left_anti").select(*[f"`{c}`" for c in names])
