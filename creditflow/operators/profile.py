"""Column profiles: summary statistics, quantiles, column listings and NULL shares.

Moments, counts and sketches are one aggregate each, computed partially on
every partition. Exact quantiles never gather a column into one task: a sketch
brackets them, the values inside the brackets are counted per distinct value,
range-partitioned and summed into running totals across partitions, and only
the few rows at the wanted ranks reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: Steps between the quantiles of the sketch that brackets exact ones.
GRID = 256

_NUMERIC = ("tinyint", "smallint", "int", "bigint", "float", "double")


def _usable(df: DataFrame, c: str) -> Column:
    """The column as a double, NULL where it is NULL or NaN."""
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v) if dict(df.dtypes)[c] in ("float", "double") else v


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns, in table order."""
    return [name for name, kind in df.dtypes if kind in _NUMERIC]


def global_running_sum(
    df: DataFrame,
    order_by: Sequence[str],
    value: str | Sequence[str],
    name: str | Sequence[str],
    op: str = "sum",
) -> DataFrame:
    """Add running totals (``op='sum'``) or running maxima (``op='max'``) of ``value`` column(s).

    Totals include the current row. Maxima exclude it: each row gets the
    greatest value among the rows before it in ``order_by`` order (NULL for
    the first row), which is what "the greatest value seen earlier" needs.

    Range partitioning and a per-partition sort put the rows in order; each
    partition scans its own rows (pandas over Arrow batches); the partition
    results (one number per partition and column) then give each partition's
    offset. The intermediate is checkpointed so both passes see the same
    layout.
    """
    if op not in ("sum", "max"):
        raise ValueError(f"unknown op {op!r}")
    values = [value] if isinstance(value, str) else list(value)
    names = [name] if isinstance(name, str) else list(name)
    ranged = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("__pid", F.spark_partition_id())
    )
    schema = StructType([
        *ranged.schema.fields,
        *[StructField(o, LongType()) for o in names],
        *[StructField(f"{o}__part", LongType()) for o in names],
    ])

    def local_scan(batches):
        import pandas as pd

        acc = [None] * len(values)
        for pdf in batches:
            for i, (v, o) in enumerate(zip(values, names)):
                col = pdf[v].astype("float64")
                if op == "sum":
                    run = col.fillna(0).cumsum() + (acc[i] or 0)
                    out = run
                    last = run.iloc[-1] if len(run) else acc[i]
                else:
                    run = col.cummax()
                    if acc[i] is not None:
                        run = run.clip(lower=acc[i]).fillna(acc[i])
                    out = run.shift(1)
                    if len(out):
                        out.iloc[0] = acc[i] if acc[i] is not None else float("nan")
                    last = run.iloc[-1] if len(run) and pd.notna(run.iloc[-1]) else acc[i]
                acc[i] = None if last is None or pd.isna(last) else float(last)
                pdf[o] = out.astype("Int64")
                pdf[f"{o}__part"] = pd.array([None if acc[i] is None else int(acc[i])] * len(pdf), dtype="Int64")
            yield pdf

    local = ranged.mapInPandas(local_scan, schema).checkpoint(eager=True)
    ends = local.withColumn("__mid", F.monotonically_increasing_id()).groupBy("__pid")
    parts = {r["__pid"]: r for r in ends.agg(*[F.max_by(f"{o}__part", "__mid").alias(o) for o in names]).collect()}
    last = max(parts, default=-1)
    out = local
    for o in names:
        offsets, running = [], None
        for pid in range(last + 1):
            offsets.append(running)
            v = parts[pid][o] if pid in parts else None
            if v is not None:
                running = v if running is None else (running + v if op == "sum" else max(running, v))
        offset = F.array(*[F.lit(x).cast("bigint") for x in offsets])[F.col("__pid")] if offsets else F.lit(None)
        if op == "sum":
            out = out.withColumn(o, F.col(o) + F.coalesce(offset, F.lit(0)))
        else:
            out = out.withColumn(o, F.greatest(F.col(o), offset))
    return out.drop("__pid", *[f"{o}__part" for o in names])


def _brackets(df: DataFrame, columns: Sequence[str], ranks: Callable[[int], Iterable[int]]) -> dict[str, tuple[int, list[int], list[list[float]]]]:
    """Per column its number of values, the wanted ranks, and disjoint ascending intervals that should hold the values there, from a sketch."""
    grid = F.array(*[F.lit(i / GRID) for i in range(GRID + 1)])
    row = df.agg(*[f for c in columns for f in (F.count(_usable(df, c)), F.percentile_approx(_usable(df, c), grid, 20 * GRID))]).first()
    out = {}
    for i, c in enumerate(columns):
        n, points = row[2 * i], [-math.inf, *(row[2 * i + 1] or []), math.inf]
        wanted = sorted(set(ranks(n))) if n else []
        intervals: list[list[float]] = []
        for r in wanted:
            at = int((r + 0.5) / n * GRID) + 1  # the last point below
            low, high = points[max(at - 1, 0)], points[min(at + 2, len(points) - 1)]
            if intervals and low <= intervals[-1][1]:
                intervals[-1][1] = high
            else:
                intervals.append([low, high])
        out[c] = (n, wanted, intervals)
    return out


def values_at_ranks(
    df: DataFrame, columns: Sequence[str], ranks: Callable[[int], Iterable[int]]
) -> dict[str, tuple[int, dict[int, float]]]:
    """Per column the number ``n`` of its usable values, and those at the 0-based positions ``ranks(n)``.

    A sketch brackets each wanted value. The values below each bracket are only
    counted, and those inside are sorted, so a small part of the values is shuffled. Should a value lie outside its
    bracket, its column is counted again as a whole. Only the wanted values
    reach the driver; every column has an entry.
    """
    plan = _brackets(df, columns, ranks)
    found = _values_in_brackets(df, plan)
    missed = {c: (plan[c][0], plan[c][1], [[-math.inf, math.inf]]) for c, values in found.items() if None in values.values()}
    if missed:
        found |= _values_in_brackets(df, missed)
    return {c: (plan[c][0], found.get(c, {})) for c in columns}


def _values_in_brackets(df: DataFrame, plan: dict[str, tuple[int, list[int], list[list[float]]]]) -> dict[str, dict[int, float | None]]:
    """Per column the values at its wanted ranks; None for one outside the intervals."""
    columns = [c for c in sorted(plan, key=lambda s: s.encode("utf-8")) if plan[c][1]]
    if not columns:
        return {}
    intervals = [(c, low, high) for c in columns for low, high in plan[c][2]]
    counts = df.agg(*[F.count_if(x) for c, low, high in intervals for v in [_usable(df, c)] for x in (v < low, v <= high)]).first()
    wanted, found, sorted_before = {}, {c: dict.fromkeys(plan[c][1]) for c in columns}, 0
    for i, (c, _, _) in enumerate(intervals):
        below, up_to = counts[2 * i], counts[2 * i + 1]
        wanted |= {sorted_before + r - below: (c, r) for r in plan[c][1] if below <= r < up_to}
        sorted_before += up_to - below
    if not wanted:
        return found
    near = []
    for c in columns:
        v = _usable(df, c)
        near.append(F.when(reduce(or_, [v.between(low, high) for low, high in plan[c][2]]), v).alias(c))
    inside = df.select(*near).unpivot([], columns, "column_name", "value").filter("value is not null")
    counted = inside.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    cum = global_running_sum(counted, ["column_name", "value"], "cnt", "cum_end")
    targets = F.array(*[F.lit(g).cast("bigint") for g in sorted(wanted)])
    start = F.col("cum_end") - F.col("cnt")
    hits = cum.filter(F.exists(targets, lambda g: (start <= g) & (g < F.col("cum_end")))).select("value", "cnt", "cum_end").collect()
    for g, (c, r) in wanted.items():
        found[c][r] = next(h["value"] for h in hits if h["cum_end"] - h["cnt"] <= g < h["cum_end"])
    return found


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact linearly interpolated quantiles: ``(column_name, prob, value)``.

    Quantile ``q`` of ``n`` ascending values is interpolated at position
    ``q (n - 1)`` counted from 0. Columns without usable values give NULL.
    """
    around = lambda n: {f(q * (n - 1)) for q in probs for f in (math.floor, math.ceil)}
    rows = []
    for c, (n, values) in values_at_ranks(df, columns, around).items():
        for q in probs:
            if n == 0:
                rows.append((c, float(q), None))
                continue
            at = q * (n - 1)
            a, b, part = values[math.floor(at)], values[math.ceil(at)], at - math.floor(at)
            rows.append((c, float(q), a + part * (b - a) if part else a))
    return df.sparkSession.createDataFrame(rows, "column_name string, prob double, value double")


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: count, mean, sample std, min, quartiles and max.

    NULL and NaN values are left out; std is NULL below two values and every
    statistic is NULL without values. Quartiles are exact and interpolated.
    """
    columns = list(columns or numeric_columns(df))
    aggs = []
    for c in columns:
        v = _usable(df, c)
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__std"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    moments = df.agg(*aggs)
    stack = ", ".join(
        f"'{c}', `{c}__count`, `{c}__mean`, `{c}__std`, `{c}__min`, `{c}__max`" for c in columns
    )
    long = moments.selectExpr(
        f"stack({len(columns)}, {stack}) AS (column_name, count, mean, std, min, max)"
    )
    quart = exact_quantiles(df, columns, (0.25, 0.5, 0.75))
    wide = quart.groupBy("column_name").agg(
        *[F.max(F.when(F.col("prob") == p, F.col("value"))).alias(n) for p, n in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]
    )
    return long.join(wide, "column_name", "left").select(
        "column_name",
        F.col("count").cast("bigint"),
        F.col("mean").cast("double"),
        F.when(F.col("count") >= 2, F.col("std")).cast("double").alias("std"),
        F.col("min").cast("double"),
        "p25",
        "p50",
        "p75",
        F.col("max").cast("double"),
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles from mergeable sketches, with exact counts.

    Spark's ``percentile_approx`` returns a value of the column whose rank is
    within ``n / accuracy`` of the exact rank; the sketches are built per
    partition and merged, so memory does not grow with the data.
    """
    aggs = []
    for c in columns:
        v = _usable(df, c)
        aggs += [F.count(v).alias(f"{c}__count"), F.percentile_approx(v, list(probs), accuracy).alias(f"{c}__q")]
    sk = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__count`, `{c}__q`" for c in columns)
    long = sk.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, count, q)")
    names = [f"p{int(round(p * 100)):02d}" for p in probs]
    return long.select(
        "column_name",
        F.col("count").cast("bigint"),
        *[F.when(F.col("count") > 0, F.col("q")[i]).cast("double").alias(n) for i, n in enumerate(names)],
    )


def column_info(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, name, SQL type and non-NULL count."""
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    stack = ", ".join(
        f"{i}, '{f.name}', '{f.dataType.simpleString()}', c{i}" for i, f in enumerate(fields)
    )
    return counts.selectExpr(
        f"stack({len(fields)}, {stack}) AS (position, column_name, data_type, non_null)"
    ).select(F.col("position").cast("int"), "column_name", "data_type", F.col("non_null").cast("bigint"))


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: ``table_name, column_name, num_rows, num_nulls, null_share``.

    NaN and empty text are values, not NULLs. The share is NULL for an empty
    table.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"n{i}") for i, f in enumerate(fields)],
    )
    stack = ", ".join(f"'{f.name}', n{i}" for i, f in enumerate(fields))
    long = counts.selectExpr("__rows", f"stack({len(fields)}, {stack}) AS (column_name, num_nulls)")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("__rows").cast("bigint").alias("num_rows"),
        F.col("num_nulls").cast("bigint"),
        F.when(F.col("__rows") > 0, F.col("num_nulls") / F.col("__rows")).alias("null_share"),
    )
