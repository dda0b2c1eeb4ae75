"""Seeded, exact-size splits, folds, draws and shuffles.

Sizes are exact and the chosen rows depend only on the seed and the row
values, never on how the input is partitioned: every row gets a seeded hash
of its own values, and ranks over that hash come from
:func:`creditflow.operators.ranking.global_position` /
:func:`creditflow.operators.ranking.rank_within`, which never gather a class
into one task. Only per-class counts (one number per class) reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.functions.hashing import seeded_hash
from creditflow.operators.ranking import global_position, rank_within

DEFAULT_SEED = 42


def _key_columns(df: DataFrame, key: Sequence[str] | None) -> list[str]:
    return list(key) if key else list(df.columns)


def _order(df: DataFrame, seed: int, salt: str, key: Sequence[str] | None) -> list[Column]:
    cols = _key_columns(df, key)
    return [seeded_hash(seed, salt, *cols), *[F.col(c) for c in cols]]


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per label value (one small row per class reaches the driver)."""
    return {r[label]: r["count"] for r in df.groupBy(label).count().collect()}


def stratified_quotas(counts: dict, test_fraction: float) -> dict:
    """Test rows per class: ``floor(t n_c / n)`` plus one for the largest remainders.

    ``t = ceil(test_fraction n)``; remainder ties go to the smaller label.
    """
    n = sum(counts.values())
    t = math.ceil(Fraction(str(test_fraction)) * n)
    quotas, rema = {}, []
    for c, nc in counts.items():
        exact_num = t * nc  # quota is exact_num / n
        quotas[c] = exact_num // n
        rema.append((-(exact_num % n), c))
    left = t - sum(quotas.values())
    for _, c in sorted(rema, key=lambda x: (x[0], x[1]))[:left]:
        quotas[c] += 1
    return quotas


def _lookup(column: str, table: dict, default=None) -> Column:
    expr = None
    for k, v in table.items():
        cond = F.col(column).isNull() if k is None else F.col(column) == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def stratified_split(
    df: DataFrame,
    label: str,
    test_fraction: float = 0.4,
    seed: int = DEFAULT_SEED,
    key: Sequence[str] | None = None,
    name: str = "split",
) -> DataFrame:
    """Add ``split`` = ``'train'``/``'test'`` with exact per-class test quotas.

    ``key`` names the columns that identify a row (all columns by default;
    rows must be distinct on them).
    """
    quotas = stratified_quotas(class_counts(df, label), test_fraction)
    ranked = rank_within(df, [label], _order(df, seed, "split", key), "__rank")
    is_test = F.col("__rank") < _lookup(label, quotas, 0)
    return ranked.withColumn(name, F.when(is_test, F.lit("test")).otherwise(F.lit("train"))).drop("__rank")


def random_split(
    df: DataFrame,
    test_fraction: float = 0.4,
    seed: int = DEFAULT_SEED,
    key: Sequence[str] | None = None,
    name: str = "split",
) -> DataFrame:
    """Add ``split`` with exactly ``ceil(test_fraction n)`` test rows, not stratified."""
    n = df.count()
    t = math.ceil(Fraction(str(test_fraction)) * n)
    ranked = global_position(df, _order(df, seed, "split", key), "__pos")
    return ranked.withColumn(
        name, F.when(F.col("__pos") <= F.lit(t), F.lit("test")).otherwise(F.lit("train"))
    ).drop("__pos")


def stratified_folds(
    df: DataFrame,
    label: str,
    k: int = 5,
    seed: int = DEFAULT_SEED,
    key: Sequence[str] | None = None,
    name: str = "fold",
) -> DataFrame:
    """Add ``fold`` in ``0..k-1``: per class, rank by seeded hash, fold = rank mod k.

    A class of ``n_c`` rows puts ``floor(n_c / k) + 1`` rows in each of the
    first ``n_c mod k`` folds and ``floor(n_c / k)`` in the rest.
    """
    ranked = rank_within(df, [label], _order(df, seed, "fold", key), "__rank")
    return ranked.withColumn(name, F.pmod(F.col("__rank"), F.lit(k)).cast("int")).drop("__rank")


def random_folds(df: DataFrame, k: int, seed: int, key: Sequence[str], name: str = "fold") -> DataFrame:
    """Add ``fold`` in ``0..k-1``, with sizes that differ by one at most; only ``key`` decides, not the other columns."""
    ranked = global_position(df, _order(df, seed, "fold", key), "__pos")
    return ranked.withColumn(name, F.pmod(F.col("__pos"), F.lit(k)).cast("int")).drop("__pos")


def resample(
    df: DataFrame,
    n: int,
    seed: int = DEFAULT_SEED,
    key: Sequence[str] | None = None,
    draw_name: str = "draw",
) -> DataFrame:
    """Draw exactly ``n`` rows with replacement; ``draw`` numbers the draws 0..n-1.

    Source rows are ranked by seeded hash; draw ``i`` picks rank
    ``h(seed, i) mod m``. The draws and the ranked rows meet in an
    equi-join on the rank, so each source row is shuffled once however many
    times it is drawn.
    """
    ranked = global_position(df, _order(df, seed, "rank", key), "__rank")
    m = ranked.count()
    if m == 0 or n <= 0:
        return ranked.limit(0).drop("__rank").withColumn(draw_name, F.lit(None).cast("bigint"))
    draws = df.sparkSession.range(n).select(
        F.col("id").alias(draw_name),
        (F.pmod(seeded_hash(seed, "draw", F.col("id")), F.lit(m)) + F.lit(1)).alias("__rank"),
    )
    return ranked.join(draws, "__rank").drop("__rank")


def shuffle_positions(
    df: DataFrame,
    seed: int = DEFAULT_SEED,
    key: Sequence[str] | None = None,
    name: str = "position",
) -> DataFrame:
    """Number the rows 1..n in a seeded random order (``key`` must identify a row)."""
    return global_position(df, _order(df, seed, "shuffle", key), name)


def oversample_minority(
    df: DataFrame,
    label: str,
    seed: int = DEFAULT_SEED,
    key: Sequence[str] | None = None,
    minority=None,
    majority=None,
) -> DataFrame:
    """Keep the majority class and replace the minority with as many draws as the majority has.

    Classes are found from the counts unless given. Some minority rows may go
    undrawn. The result carries ``draw`` (NULL for majority rows, the draw
    number otherwise) so that every row stays distinct.
    """
    counts = class_counts(df, label)
    if minority is None or majority is None:
        ordered = sorted(counts.items(), key=lambda kv: (kv[1], kv[0]))
        minority, majority = ordered[0][0], ordered[-1][0]
    m = counts.get(majority, 0)
    keep = df.filter(F.col(label) == F.lit(majority)).withColumn("draw", F.lit(None).cast("bigint"))
    drawn = resample(df.filter(F.col(label) == F.lit(minority)), m, seed, key, "draw")
    return keep.unionByName(drawn)
