"""Curve areas and reports against brute-force computations on small made-up scores."""

from __future__ import annotations

import itertools
import math
import random

from creditflow.operators.metrics import classification_report, confusion_matrix, curve_areas, threshold_curve


def made_up_scores(n=300, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        label = rnd.choice([0, 0, 0, 1, None])
        score = None if rnd.random() < 0.05 else round(rnd.random(), 1)  # few distinct scores: many ties
        pred = 1 if (score or 0) > 0.5 else 0
        rows.append((i, label, score, pred))
    return rows


def brute_auc(rows):
    pos = [s for _, y, s, _ in rows if y == 1 and s is not None]
    neg = [s for _, y, s, _ in rows if y == 0 and s is not None]
    total = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p, q in itertools.product(pos, neg))
    return total / (len(pos) * len(neg))


def brute_pr(rows):
    pts = [(y, s) for _, y, s, _ in rows if y in (0, 1) and s is not None]
    P = sum(1 for y, _ in pts if y == 1)
    curve = []
    for t in sorted({s for _, s in pts}, reverse=True):
        tp = sum(1 for y, s in pts if s >= t and y == 1)
        fp = sum(1 for y, s in pts if s >= t and y == 0)
        curve.append((tp / P, tp / (tp + fp)))
    area, prev = 0.0, (0.0, curve[0][1])
    for r, p in curve:
        area += (r - prev[0]) * (p + prev[1]) / 2
        prev = (r, p)
    return area


def test_areas_match_brute_force(spark):
    rows = made_up_scores()
    df = spark.createDataFrame(rows, "id long, label int, score double, prediction int")
    got = curve_areas(df).first()
    assert math.isclose(got.roc_auc, brute_auc(rows), rel_tol=1e-12)
    assert math.isclose(got.pr_auc, brute_pr(rows), rel_tol=1e-12)


def test_one_class_gives_null_auc(spark):
    df = spark.createDataFrame([(1, 1, 0.3, 1), (2, 1, 0.5, 1)], "id long, label int, score double, prediction int")
    got = curve_areas(df).first()
    assert got.roc_auc is None and got.pr_auc is not None


def test_threshold_curve_counts(spark):
    rows = made_up_scores(80, 5)
    df = spark.createDataFrame(rows, "id long, label int, score double, prediction int")
    pts = [(y, s) for _, y, s, _ in rows if y in (0, 1) and s is not None]
    for r in threshold_curve(df).collect():
        tp = sum(1 for y, s in pts if s >= r.threshold and y == 1)
        fp = sum(1 for y, s in pts if s >= r.threshold and y == 0)
        assert (r.tp, r.fp) == (tp, fp)
        assert r.tp + r.fp + r.fn + r.tn == len(pts)


def test_confusion_grid_and_report(spark):
    rows = [(1, 0, 0.1, 0), (2, 0, 0.2, 2), (3, 1, 0.9, 1), (4, None, 0.3, 1)]
    df = spark.createDataFrame(rows, "id long, label int, score double, prediction int")
    cm = {(r.actual, r.predicted): r.num_rows for r in confusion_matrix(df).collect()}
    assert len(cm) == 9 and cm[(0, 2)] == 1 and cm[(2, 2)] == 0
    rep = {r["class"]: r for r in classification_report(df).collect()}
    assert rep["2"].precision == 0.0 and rep["2"].support == 0  # 0/0 is 0
    assert math.isclose(rep["accuracy"].f1, 2 / 3)
    assert rep["accuracy"].precision is None
    assert rep["macro avg"].support == 3
