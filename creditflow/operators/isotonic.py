"""Isotonic calibration: the rising function of a score that fits observed labels best.

Neighbouring groups of scores whose label means don't rise are pooled until all
do. The order of pooling doesn't matter, so each partition of the sorted scores
pools its own first; the few groups that are left meet per model and are pooled
again. Their means rise strictly, so their number grows much slower than that of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pool(n: list[int], d: list[int]) -> list[int]:
    """For groups of ``n`` rows and ``d`` positives in order of their score: the first group of each one's pool."""
    pools: list[list[int]] = []  # first group, rows, positives
    for i, (rows, positives) in enumerate(zip(n, d, strict=True)):
        pools.append([i, rows, positives])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            _, rows, positives = pools.pop()
            pools[-1][1] += rows
            pools[-1][2] += positives
    ends = [p[0] for p in pools[1:]] + [len(n)]
    return [p[0] for p, end in zip(pools, ends, strict=True) for _ in range(end - p[0])]


def isotonic_rates(df: DataFrame, label: str, score: str, by: str) -> DataFrame:
    """Per value of ``by`` and distinct score: ``num_scores``, ``num_defaults`` and ``calibrated``.

    ``calibrated`` never falls as the score rises and has the least squared
    distance from the labels. Rows count only with a label 0 or 1 and a score
    that is neither NULL nor NaN; 0.0 and -0.0 are one score.
    """
    usable = df.filter(F.col(label).isin(0, 1) & F.col(score).isNotNull() & ~F.isnan(score))
    counted = usable.groupBy(F.col(by).alias("by"), (F.col(score) + F.lit(0.0)).alias("score")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(label).cast("long").alias("d")
    )

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, rows in pd.concat([pd.DataFrame({"by": [], "score": [], "n": [], "d": []}), *batches]).groupby("by", dropna=False, sort=False):
            first = pool(rows["n"].astype(int).tolist(), rows["d"].astype(int).tolist())
            yield rows.assign(pool=rows["score"].to_numpy()[first])

    schema = counted.withColumn("pool", F.col("score")).schema
    pooled = counted.repartitionByRange("by", "score").sortWithinPartitions("by", "score").mapInPandas(local, schema).checkpoint()

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pool", ignore_index=True)
        whole = rows.groupby(pool(rows["n"].tolist(), rows["d"].tolist()))
        return rows[["by", "pool"]].assign(calibrated=whole["d"].transform("sum") / whole["n"].transform("sum"))

    totals = pooled.groupBy("by", "pool").agg(F.sum("n").alias("n"), F.sum("d").alias("d"))
    kind = counted.schema["by"].dataType.simpleString()
    final = totals.groupBy("by").applyInPandas(merge, f"by {kind}, pool double, calibrated double").withColumnsRenamed({"by": "__by", "pool": "__pool"})
    same = F.col("by").eqNullSafe(F.col("__by")) & (F.col("pool") == F.col("__pool"))
    return pooled.join(final, same).select(
        F.col("by").alias(by), F.col("score").alias(score), F.col("n").alias("num_scores"), F.col("d").alias("num_defaults"), "calibrated"
    )
