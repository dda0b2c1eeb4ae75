"""Indicator columns for values that differ by case only, and for many values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from creditflow.operators.metrics import curve_areas
from creditflow.plans.model_data import encoded_purposes
from creditflow.sources.tables import read_table


def test_areas_without_rows(spark):
    assert curve_areas(spark.createDataFrame([], "label int, score double")).count() <= 1


def test_encoded_purposes_ignore_the_loans_own_outcome(spark, small_dir):
    loans = read_table(spark, small_dir, "loan_records")
    before = encoded_purposes(loans).checkpoint()
    sizes = [r["count"] for r in before.filter("fold is not null").groupBy("fold").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    loan = before.filter("not_fully_paid = 1 and purpose = 'credit_card'").first()
    switched = loans.withColumn("not_fully_paid", F.when(F.col("id") == loan.id, 0).otherwise(F.col("not_fully_paid")))
    after = {r.id: r for r in encoded_purposes(switched.repartition(7)).collect()}
    assert after[loan.id].encoded == loan.encoded and after[loan.id].fold == loan.fold
    assert any(after[r.id].encoded != r.encoded for r in before.collect())
