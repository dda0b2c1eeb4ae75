"""Seeded splits, folds and draws: exact sizes, and the same rows however the input is partitioned."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from creditflow.operators.sampling import resample, stratified_folds, stratified_quotas, stratified_split
from creditflow.plans.model_data import LABEL, balanced_rows, model_rows, stratified_folds_table
from creditflow.sources.tables import read_table


def test_quotas_use_largest_remainders():
    assert stratified_quotas({0: 7, 1: 3}, 0.4) == {0: 3, 1: 1}
    q = stratified_quotas({0: 5, 1: 5}, 0.3)  # t = 3, remainders tie: smaller label first
    assert q == {0: 2, 1: 1}
    assert sum(stratified_quotas({0: 1234, 1: 567, 2: 89}, 0.4).values()) == math.ceil(0.4 * 1890)


def test_stratified_split_is_exact_and_partition_independent(spark, small_dir):
    rows = model_rows(read_table(spark, small_dir, "loan_records"))
    counts = {r[LABEL]: r["count"] for r in rows.groupBy(LABEL).count().collect()}
    quotas = stratified_quotas(counts, 0.4)
    a = stratified_split(rows, LABEL, 0.4, 42)
    got = {r[LABEL]: r["count"] for r in a.filter(F.col("split") == "test").groupBy(LABEL).count().collect()}
    assert got == quotas
    b = stratified_split(rows.repartition(7), LABEL, 0.4, 42)
    key = ["id", "ingested_at", "purpose", "split"]
    assert sorted(map(tuple, a.select(*key).collect()), key=repr) == sorted(
        map(tuple, b.select(*key).collect()), key=repr)


def test_fold_sizes_follow_the_rule(spark, small_dir):
    folds = stratified_folds_table(spark, small_dir)
    sizes = {(r[LABEL], r.fold): r["count"] for r in folds.groupBy(LABEL, "fold").count().collect()}
    per_class = {}
    for (c, _), n in sizes.items():
        per_class[c] = per_class.get(c, 0) + n
    for c, n in per_class.items():
        for f in range(5):
            want = n // 5 + (1 if f < n % 5 else 0)
            assert sizes.get((c, f), 0) == want
    assert folds.select("id").distinct().count() == folds.count()


def test_resample_draws_exactly_n_rows_from_the_source(spark):
    src = spark.range(50).select(F.col("id").alias("k"), (F.col("id") * 3).alias("v"))
    drawn = resample(src, 120, 7)
    assert drawn.count() == 120
    assert drawn.select("draw").distinct().count() == 120
    assert drawn.filter(F.col("v") != F.col("k") * 3).count() == 0
    again = resample(src.repartition(5), 120, 7)
    assert sorted(map(tuple, drawn.collect())) == sorted(map(tuple, again.collect()))


def test_balanced_set_laws(spark, small_dir):
    rows = model_rows(read_table(spark, small_dir, "loan_records"))
    m = rows.filter(F.col(LABEL) == 0).count()
    out = balanced_rows(rows, 42)
    assert out.count() == 2 * m
    assert out.filter(F.col(LABEL) == 1).count() == m
    assert sorted(r.position for r in out.select("position").collect()) == list(range(1, 2 * m + 1))
    zeros = out.filter(F.col(LABEL) == 0).drop("position")
    assert zeros.distinct().count() == m
    assert out.drop("position").subtract(rows).count() == 0
