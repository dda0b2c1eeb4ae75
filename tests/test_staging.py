"""Manifests of staged tables, run logs and closed months, when runs fail, repeat or bring nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditflow.plans.feed_runs import load_feed_by_year, run_feed_load
from creditflow.plans.reconcile import reconcile
from creditflow.plans.schemas import LOAN_RECORD_SCHEMA
from creditflow.sources import staging
from creditflow.sources.tables import read_table, run_dir
from creditflow.streaming import loan_stream
from tests.helpers import bag


def test_only_the_newest_manifest_counts(spark, monkeypatch):
    location = run_dir(spark, "test-stage")
    schema = spark.range(1).schema
    assert staging.read_staged(spark, location, schema).count() == 0
    staging.stage_for_load(spark.range(10), location)
    staging.stage_for_load(spark.range(100, 130).repartition(3), location)
    ids = lambda: sorted(r.id for r in staging.read_staged(spark, location, schema).collect())
    assert ids() == list(range(100, 130))
    assert staging.stage_for_load(spark.range(0), location) is None
    bad = spark.range(5).select(F.when(F.col("id") > 3, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        staging.stage_for_load(bad, location)
    assert ids() == list(range(100, 130))
    for r in staging.newest_manifest(spark, location).collect():
        file = spark.read.format("binaryFile").load(r.path).first()
        assert len(file.content) == r.bytes and spark.read.parquet(r.path).count() == r.num_rows


def test_a_logged_run_is_not_repeated(spark, small_dir):
    feed, folder = read_table(spark, small_dir, "loan_feed_raw"), run_dir(spark, "test-runs")
    log = load_feed_by_year(spark, feed, folder).collect()
    assert all(r.duration_seconds >= 0 and r.rows_read == r.rows_accepted + r.rows_rejected for r in log)
    run_feed_load(spark, feed.limit(3), log[0].run_year, folder)
    assert bag(load_feed_by_year(spark, feed, folder).collect()) == bag(log)
    assert spark.read.parquet(f"{folder}/accepted").count() == sum(r.rows_accepted for r in log)


def test_differences_are_stored_with_both_values(spark, small_dir):
    records, feed, uri = read_table(spark, small_dir, "loan_records"), read_table(spark, small_dir, "loan_feed_raw"), run_dir(spark, "test-differences")
    counts = {r.column_name: r.num_different for r in reconcile(records, feed, uri).collect()}
    stored = {r.column_name: r["count"] for r in spark.read.parquet(uri).groupBy("column_name").count().collect()}
    assert stored == {c: n for c, n in counts.items() if n} and stored


def test_a_month_stays_open_while_its_rows_can_arrive(spark):
    """Made-up loans: a late issue date counts only for rows that arrive after it, not with it."""
    folder = run_dir(spark, "test-closed")
    empty = spark.createDataFrame([], LOAN_RECORD_SCHEMA)

    def arrive(issued: dt.date, second: int) -> list:
        at = dt.datetime(2024, 6, 1, 12, 0, second)
        row = empty.select("issue_date", "ingested_at").union(spark.createDataFrame([(issued, at)], "d date, t timestamp"))
        rows = row.select(*[F.col(c) if c in row.columns else F.lit(None).cast(empty.schema[c].dataType).alias(c) for c in empty.columns])
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/in")
        loan_stream.run_monthly_default_rate_stream(spark, f"{folder}/in", f"{folder}/out", f"{folder}/ck", files_per_batch=1)
        return [(r.month, r.num_loans) for r in spark.read.parquet(f"{folder}/out/closed").collect()] if second else []

    january, may = dt.date(2024, 1, 1), dt.date(2024, 5, 20)
    arrive(dt.date(2024, 1, 10), 0)
    assert arrive(may, 1) == []
    assert arrive(dt.date(2024, 1, 20), 1) == []  # with May's loan, so it still counts
    assert arrive(dt.date(2024, 1, 25), 2) == [(january, 2)]
