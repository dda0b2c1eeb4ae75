"""Hold-out reports of the classifiers obey their laws at sf0.01 (over 10,000 model rows)."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from creditflow.operators.sampling import stratified_quotas
from creditflow.plans.model_data import LABEL, model_rows
from creditflow.plans.modelling import (
    LARGE_GRID, SMALL_GRID, _largest, draw_points, run_classify_oversampled, run_classify_smote, run_classify_weighted, run_feature_importance,
    run_classify_logistic, run_stratified_cv_auc, score_latest_loans,
)
from creditflow.sources.tables import read_table, run_dir


@pytest.fixture(scope="module")
def loans(spark):
    return read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "loan_records")


def _report(df):
    return {(r.metric, r["class"]): r.value for r in df.collect()}


def test_weighted_forest_laws(spark, loans):
    rows = model_rows(loans)
    counts = {r[LABEL]: r["count"] for r in rows.groupBy(LABEL).count().collect()}
    assert sum(counts.values()) >= 10_000
    quotas = stratified_quotas(counts, 0.4)
    rep = _report(run_classify_weighted(spark, loans, run_dir(spark, "test-weighted"), num_trees=50))
    assert rep[("support", "0")] == quotas[0] and rep[("support", "1")] == quotas[1]
    for (metric, _), v in rep.items():
        if metric != "support":
            assert 0.0 <= v <= 1.0
    assert rep[("roc_auc", "all")] > 0.65


def test_logistic_baseline_laws(spark, loans):
    uri = run_dir(spark, "test-logistic")
    rep = _report(run_classify_logistic(spark, loans, uri))
    quotas = stratified_quotas({r[LABEL]: r["count"] for r in model_rows(loans).groupBy(LABEL).count().collect()}, 0.4)
    assert rep[("support", "0")] == quotas[0] and rep[("support", "1")] == quotas[1] and rep[("roc_auc", "all")] > 0.65
    scored = score_latest_loans(spark, loans, uri)
    assert scored.filter("(probability > 0.5) != (prediction = 1)").isEmpty() and not scored.isEmpty()


def test_the_loans_are_cleaned_once(spark, loans, monkeypatch):
    """All later steps read the stored model rows, so none repeats the deduplication."""
    read = spark.sparkContext.accumulator(0)
    count = F.udf(lambda x: read.add(1) or x, "long").asNondeterministic()
    some = loans.filter("id % 40 = 0").checkpoint()
    run_classify_weighted(spark, some.withColumn("id", count("id")), run_dir(spark, "test-once"), num_trees=2, max_depth=2)
    assert read.value == some.count()


def test_oversampled_forest_laws(spark, loans):
    rows = model_rows(loans)
    m0 = rows.filter(F.col(LABEL) == 0).count()
    rep = _report(run_classify_oversampled(spark, loans, run_dir(spark, "test-oversampled"), num_trees=30))
    assert rep[("support", "0")] + rep[("support", "1")] == math.ceil(0.4 * 2 * m0)
    assert 0.0 <= rep[("accuracy", "all")] <= 1.0


def test_importance_ranks_all_columns(spark, loans):
    rows = run_feature_importance(spark, loans, run_dir(spark, "test-importance"), num_trees=20, max_depth=6).collect()
    assert len(rows) == 13 and [r["rank"] for r in rows] == list(range(1, 14))
    assert rows[0].feature == "fico" and len({r.baseline_auc for r in rows}) == 1
    assert all(a.auc_drop >= b.auc_drop for a, b in zip(rows, rows[1:]))


def test_drawn_points_are_different_and_repeatable():
    points = draw_points(LARGE_GRID, 10, 42)
    assert len(set(points)) == 10 and set(points) <= set(LARGE_GRID) and points == draw_points(LARGE_GRID, 10, 42)
    assert sorted(draw_points(LARGE_GRID, 99, 1)) == sorted(LARGE_GRID)


def test_smaller_forests_of_a_search_need_no_fit():
    assert {_largest(p, SMALL_GRID) for p in SMALL_GRID} == {(200, 10, 1)}
    points = [(50, 8, 1), (100, 4, 1), (50, 4, 1), (50, 4, 10)]
    assert [_largest(p, points) for p in points] == [(50, 8, 1), (100, 4, 1), (100, 4, 1), (50, 4, 10)]


def test_cross_validation_covers_all_rows(spark, loans):
    rows = run_stratified_cv_auc(spark, loans, num_trees=5, max_depth=4, k=3).collect()
    assert sum(r.test_rows for r in rows) == model_rows(loans).count() and all(0.5 < r.roc_auc <= 1 for r in rows)


def test_smote_forest_laws(spark, loans):
    rep = _report(run_classify_smote(spark, loans.filter("id % 8 = 0"), run_dir(spark, "test-smote"), num_trees=10, max_depth=5))
    assert 0.5 < rep[("roc_auc", "all")] <= 1.0
