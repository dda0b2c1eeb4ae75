"""Balanced shards of contiguous rows, cut at equal shares of the total size.

Rows are laid out in a global order over range partitions. The totals of the
partitions give each one's first position, a running sum inside the partition
gives each row's, and the shards are cut at equal targets. No task sees more
than its partition. Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from creditflow.llm.tables import stored
from creditflow.sources.tables import read_table

SHARDS = 16


def balanced_shards(df: DataFrame, size: str, order_by: list[Column], shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's number inside its shard, from 0).

    Shards are contiguous in ``order_by`` and have equal sums of ``size``,
    which must be positive, up to one row at each cut. Pass narrow rows: they
    are written and shuffled. An empty table gives an empty result.
    """
    names = [f"`{c}`" for c in df.columns]
    keys = [f"__o{i}" for i in range(len(order_by))]
    laid = stored(
        df.select(*names, *[c.alias(k) for c, k in zip(order_by, keys, strict=True)])
        .repartitionByRange(*keys).withColumn("__part", F.spark_partition_id()), "shard-order",
    )
    # One row for each partition.
    totals = laid.groupBy("__part").agg(F.sum(size).alias("__size"), F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__size0"), F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__row0"),
    )
    total = laid.agg(F.sum(size)).first()[0] or 1
    inside = Window.partitionBy("__part").orderBy(*keys)
    placed = laid.join(F.broadcast(offsets), "__part").select(
        *names,
        (F.col("__row0") + F.row_number().over(inside) - 1).alias("__row"),
        (F.col("__size0") + F.sum(size).over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size) / 2).alias("__middle"),
    )
    cut = stored(placed.withColumn("shard", F.least(F.lit(shards - 1), F.floor(F.col("__middle") / F.lit(total) * shards)).cast("int")), "shard-rows")
    first = cut.groupBy("shard").agg(F.min("__row").alias("__first"))
    return cut.join(F.broadcast(first), "shard").select(*names, "shard", (F.col("__row") - F.col("__first")).cast("long").alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of all documents with nearly equal sums of UTF-8 bytes plus one per document.

    The order is a hash of the text, then the id: sources are spread over all
    shards, and equal texts stand side by side, so only a cut parts them.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("__hash")
    )
    return balanced_shards(docs, "size", [F.col("__hash"), F.col("text_crc32"), F.col("doc_id")]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
