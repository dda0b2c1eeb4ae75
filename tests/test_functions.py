"""Column rules on hand-written edge rows, including the exact thresholds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from creditflow.functions import (
    feed_column_status,
    parse_feed_column,
    parse_percent,
    rate_band,
    ratio_half_up,
    risk_flag,
    safe_ratio,
)
from creditflow.operators.clean import clean_basic, clean_strict
from creditflow.operators.features import risk_features

EDGE_SCHEMA = (
    "id int, purpose string, int_rate double, installment double, log_annual_inc double, dti double, "
    "fico int, revol_util double, not_fully_paid int"
)

# Made-up loans that sit exactly on the rule thresholds, with NULLs and odd purposes.
EDGE_ROWS = [
    (1, "educational", 0.0999, 100.0, 10.0, 20.0, 700, 80.0, 0),
    (1, "educational", 0.0999, 100.0, 10.0, 20.0, 700, 80.0, 0),
    (2, "educational", 0.10, 200.0, 10.0, 20.01, 700, 80.0, 1),
    (3, "small_business", 0.1499, 0.0, 10.0, 20.0, 699, 80.0, 0),
    (4, "small_business", 0.15, None, 10.0, 20.0, 700, 80.1, 1),
    (5, "small_business", None, 50.0, 10.0, None, 700, 80.0, None),
    (6, "small_business", 0.12, 50.0, None, None, 650, None, 0),
    (7, "Educational ", 0.05, 100.0, 10.0, 1.0, 800, 1.0, 0),
    (8, "null", 0.05, 100.0, 10.0, 1.0, 800, 1.0, 1),
    (9, None, 0.05, 100.0, 10.0, 1.0, 800, 1.0, 1),
    (10, "", 0.05, 100.0, 10.0, 1.0, 800, 1.0, 0),
    (11, "credit_card", 0.05, 100.0, 10.0, 1.0, 800, 1.0, None),
]


def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)


def test_basic_and_strict_cleaning_keep_the_documented_ids(spark):
    basic = sorted({r.id for r in clean_basic(edge(spark)).collect()})
    strict = sorted({r.id for r in clean_strict(edge(spark)).collect()})
    assert basic == [1, 2, 3, 4, 5, 6, 7, 10, 11]
    assert strict == [1, 2, 3, 4, 5, 6, 7, 11]
    assert clean_basic(edge(spark)).count() == 9  # the exact copy of id 1 collapses


def test_risk_features_on_thresholds(spark):
    rows = {r.id: r for r in risk_features(clean_basic(edge(spark))).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    expect = {
        1: (0.1, "low", 0),
        2: (0.05, "medium", 1),
        3: (None, "medium", 1),
        4: (None, "high", 1),
        5: (0.2, "high", 0),
        6: (None, "medium", 1),
    }
    for i, (ratio, band, flag) in expect.items():
        r = rows[i]
        assert (r.income_to_installment_ratio is None) == (ratio is None)
        if ratio is not None:
            assert math.isclose(r.income_to_installment_ratio, ratio)
        assert r.int_rate_category == band
        assert r.high_risk_borrower == flag


def test_ratio_rounds_half_up_on_the_exact_ratio(spark):
    df = spark.createDataFrame([(29, 200), (1, 3), (0, 5), (5, 0), (None, 4)], "a long, b long")
    got = [r.q for r in df.select(ratio_half_up("a", "b", 2).alias("q")).collect()]
    assert got == [0.15, 0.33, 0.0, None, None]


def test_nan_is_above_every_threshold_and_null_tests_do_not_fire(spark):
    df = spark.createDataFrame(
        [(float("nan"), 750, 10.0), (None, None, None), (None, 699, None)], "dti double, fico int, revol_util double"
    )
    assert [r.f for r in df.select(risk_flag().alias("f")).collect()] == [1, 0, 1]
    bands = spark.createDataFrame([(float("nan"),), (None,), (0.0999,)], "r double")
    assert [r.b for r in bands.select(rate_band("r").alias("b")).collect()] == ["high", "high", "low"]


def test_safe_ratio_gives_null_on_zero(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, 2.0)], "a double, b double")
    assert [r.x for r in df.select(safe_ratio("a", "b").alias("x")).collect()] == [None, 0.5]


def test_feed_formats(spark):
    # Made-up delivery cells in the accepted and rejected shapes.
    cells = [
        ("12.50%", "int_rate", 0.125), (" 12.50 %", "int_rate", 0.125), ("0.1250", "int_rate", 0.125),
        ("n/a", "int_rate", None), ("1,234.50", "installment", None), ("1e3", "installment", None),
        ("NaN", "dti", None), ("700.0", "fico", 700), (" 700 ", "fico", 700), ("700.5", "fico", None),
        ("45.3%", "revol_util", 45.3), (" 1", "not_fully_paid", 1), ("2", "not_fully_paid", None),
        ("2023-04-17", "issue_date", "2023-04-17"), ("04/17/2023", "issue_date", None),
        ("2023-02-30", "issue_date", None),
    ]
    for text, name, want in cells:
        df = spark.createDataFrame([(text,)], f"{name} string")
        got = df.select(parse_feed_column(name).alias("v")).first().v
        if name == "issue_date" and got is not None:
            got = got.isoformat()
        if isinstance(want, float):
            assert math.isclose(got, want), (text, got)
        else:
            assert got == want, (text, got)
    status = spark.createDataFrame([(None,), ("  ",), ("?",), ("1",)], "fico string")
    assert [r.s for r in status.select(feed_column_status("fico").alias("s")).collect()] == [
        "null", "empty", "unreadable", "readable"]


def test_parse_percent_units(spark):
    df = spark.createDataFrame([("12.5%",), ("0.12",)], "r string")
    auto = [r.v for r in df.select(parse_percent("r").alias("v")).collect()]
    always = [r.v for r in df.select(parse_percent("r", "percent").alias("v")).collect()]
    assert auto == [0.125, 0.12]
    assert math.isclose(always[1], 0.0012)


def test_exact_int_division_function_exists(spark):
    df = spark.range(1).select(F.call_function("div", F.lit(7), F.lit(2)).alias("q"))
    assert df.first().q == 3
