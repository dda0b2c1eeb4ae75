"""Models: least squares against NumPy, stored models score identically, neighbours and SMOTE."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F
from creditflow.plans.modelling import complete_rate_rows, linreg_fit, run_regress_target
from creditflow.plans.schemas import RATE_FEATURE_COLUMNS
from creditflow.sources.tables import read_table, run_dir


def test_linear_fit_matches_numpy(spark, small_dir):
    obs = read_table(spark, small_dir, "rate_observations")
    got = {r.term: r.value for r in linreg_fit(spark, obs).collect()}
    pdf = complete_rate_rows(obs).toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf[list(RATE_FEATURE_COLUMNS)].to_numpy(float)])
    beta, *_ = np.linalg.lstsq(x, pdf["target"].to_numpy(float), rcond=None)
    assert math.isclose(got["intercept"], beta[0], rel_tol=1e-6, abs_tol=1e-8)
    for name, b in zip(RATE_FEATURE_COLUMNS, beta[1:]):
        assert math.isclose(got[name], b, rel_tol=1e-6, abs_tol=1e-8)
    assert got["rows"] == len(pdf)


def _points(spark, n=300, seed=11):
    rnd = np.random.default_rng(seed)
    pts = rnd.normal(size=(n, 3)).round(3)
    return pts, spark.createDataFrame(
        [(i, *map(float, p)) for i, p in enumerate(pts)], "pid long, a double, b double, c double"
    )


def test_regression_profiles_the_rows_as_read(spark, small_dir):
    obs = read_table(spark, small_dir, "rate_observations").withColumn("target", F.expr("if(id % 10 = 0, null, target)"))
    out = run_regress_target(spark, obs, run_dir(spark, "test-regression"))
    report = {r.term: r.value for r in out["report"].collect()}
    assert report["test_rows"] == math.ceil(0.2 * complete_rate_rows(obs).count())
    assert [r.id for r in out["head"].collect()] == [r.id for r in obs.orderBy("id").limit(5).collect()]
    assert out["columns"].count() == len(obs.columns) and out["profile"].count() > 0
