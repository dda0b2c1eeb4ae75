"""Exact global row positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
:func:`global_position` instead range-partitions the rows on the sort key,
sorts each partition, stores that layout with a reliable checkpoint, counts
the rows of each partition (one small number per partition reaches the
driver) and adds the running offset of the partition to the row's index
inside it. All work stays distributed and the result is exact.

The order must be total (include a unique tie-breaker) for the positions to
be repeatable. The number of range partitions follows
``spark.sql.shuffle.partitions`` (set it high for large inputs; adaptive
execution merges neighbouring small partitions, which keeps their order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

#: Most groups (of a few numbers each) that are sent to all tasks.
BROADCAST_GROUPS = 100_000
SALTS = 64


def global_position(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_by`` order."""
    ranged = (
        (df.repartitionByRange(num_partitions, *order_by) if num_partitions else df.repartitionByRange(*order_by))
        .sortWithinPartitions(*order_by)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = {r["__pid"]: r["count"] for r in ranged.groupBy("__pid").count().collect()}
    offsets, running = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    if not offsets:
        return ranged.drop("__pid", "__mid").withColumn(name, F.lit(None).cast("bigint"))
    offset = F.array(*[F.lit(o).cast("bigint") for o in offsets])[F.col("__pid")]
    index = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    return ranged.withColumn(name, offset + index + F.lit(1)).drop("__pid", "__mid")


def join_group_values(df: DataFrame, values: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Add to each row of ``df`` what ``values`` holds for its group; NULL keys match NULL.

    A row whose group isn't in ``values`` is dropped, or kept with ``how="left"``.
    Rows are never dealt out by their group alone: up to BROADCAST_GROUPS groups are sent to all
    tasks, and more are copied to SALTS places each, over which the rows of a group are spread.
    """
    values = values.withColumnsRenamed({k: f"__{k}" for k in keys}).checkpoint()
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    if values.count() <= BROADCAST_GROUPS:
        values = F.broadcast(values)
    else:
        df = df.withColumn("__salt", F.pmod(F.xxhash64(*df.columns), F.lit(SALTS)))
        values = values.withColumn("__place", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        same.append(F.col("__salt") == F.col("__place"))
    return df.join(values, same, how).drop("__salt", "__place", *[f"__{k}" for k in keys])


def rank_within(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    name: str = "rank",
) -> DataFrame:
    """Add ``name``: the 0-based rank of each row inside its group, in ``order_by`` order.

    Built on :func:`global_position` over ``group_by + order_by``: the rank is
    the global position minus the first position of the group. A hot group is
    spread over many range partitions rather than landing in one task.
    """
    positioned = global_position(df, [*[F.col(g) for g in group_by], *order_by], "__pos")
    firsts = positioned.groupBy(*group_by).agg(F.min("__pos").alias("__first"))
    return (
        join_group_values(positioned, firsts, group_by)
        .withColumn(name, F.col("__pos") - F.col("__first"))
        .drop("__pos", "__first")
    )
