"""Exact and approximate quantiles against NumPy on the stored loan table."""

from __future__ import annotations

import math

import numpy as np

from creditflow.operators import profile
from creditflow.operators.profile import approx_quantiles, exact_quantiles, global_running_sum
from creditflow.operators.ranking import global_position
from creditflow.sources.tables import read_table


def test_exact_quantiles_match_linear_interpolation(spark, small_dir):
    loans = read_table(spark, small_dir, "loan_records")
    cols = ["fico", "dti", "revol_bal"]
    got = {(r.column_name, r.prob): r.value for r in exact_quantiles(loans, cols, [0.25, 0.5, 0.75]).collect()}
    pdf = loans.select(*cols).toPandas()
    for c in cols:
        v = pdf[c].dropna().astype(float)
        v = v[~np.isnan(v)]
        for q in (0.25, 0.5, 0.75):
            assert math.isclose(got[(c, q)], float(np.quantile(v, q)), rel_tol=1e-12), (c, q)


def test_only_values_near_the_quantiles_are_sorted(spark, monkeypatch):
    """Also with heavy ties, and when a bracket misses its value."""
    rows = spark.range(100_000).selectExpr("cast(hash(id) as double) as x", "cast(id % 3 as double) as tied", "if(id < 3, id, null) as few")
    sorted_rows = []
    running = profile.global_running_sum
    monkeypatch.setattr(profile, "global_running_sum", lambda df, *a: sorted_rows.append(df.count()) or running(df, *a))
    want = {c: rows.toPandas()[c].dropna().quantile([0.25, 0.5, 0.75]).tolist() for c in rows.columns}

    def got() -> dict:
        found = exact_quantiles(rows, rows.columns, [0.25, 0.5, 0.75]).orderBy("column_name", "prob").collect()
        return {c: [r.value for r in found if r.column_name == c] for c in rows.columns}

    assert got() == want and sorted_rows[0] < 5_000
    brackets = profile._brackets
    monkeypatch.setattr(profile, "_brackets", lambda *a: {c: (n, r, [[1e12, 2e12]]) for c, (n, r, _) in brackets(*a).items()})
    assert got() == want


def test_approx_quantiles_within_rank_error(spark, small_dir):
    loans = read_table(spark, small_dir, "loan_records")
    row = {r.column_name: r for r in approx_quantiles(loans, ["dti", "fico"]).collect()}
    pdf = loans.select("dti", "fico").toPandas()
    for c in ("dti", "fico"):
        v = np.sort(pdf[c].dropna().astype(float).to_numpy())
        v = v[~np.isnan(v)]
        n = len(v)
        assert row[c]["count"] == n
        for q, name in ((0.05, "p05"), (0.5, "p50"), (0.99, "p99")):
            value = row[c][name]
            lo = np.searchsorted(v, value, "left") + 1
            hi = np.searchsorted(v, value, "right")
            target = math.ceil(q * n)
            slack = math.ceil(0.001 * n)
            assert lo - slack <= target <= hi + slack


def test_global_position_and_running_sums(spark):
    df = spark.range(1000).selectExpr("id", "id % 7 AS g", "(id * 37) % 101 AS v")
    pos = global_position(df, ["v", "id"], "p").collect()
    order = sorted(((r.v, r.id) for r in pos))
    assert {(r.v, r.id): r.p for r in pos} == {k: i + 1 for i, k in enumerate(order)}
    sums = {r.id: r.s for r in global_running_sum(df, ["id"], "v", "s").collect()}
    running = 0
    for i in range(1000):
        running += (i * 37) % 101
        assert sums[i] == running
    maxes = {r.id: r.m for r in global_running_sum(df, ["id"], "v", "m", op="max").collect()}
    best = None
    for i in range(1000):
        assert maxes[i] == best
        best = (i * 37) % 101 if best is None else max(best, (i * 37) % 101)
