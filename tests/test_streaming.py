"""Streaming jobs stopped and restarted midway give the whole-table batch results."""

from __future__ import annotations

import time

from pyspark.sql import functions as F
from creditflow.plans.feed import merged_loan_state
from creditflow.sources.tables import read_table, run_dir
from creditflow.streaming import loan_stream
from tests.helpers import bag


def _deliver(spark, tables_dir, table, ts_col, folder, pieces):
    """Write the table as arrival files in ``ts_col`` order (NULL first); return the write steps."""
    df = read_table(spark, tables_dir, table)
    ts = F.unix_micros(ts_col)
    cuts = sorted(set(df.select(F.percentile_approx(ts, [i / pieces for i in range(1, pieces)])).first()[0]))
    parts, lower = [], None
    for cut in cuts + [None]:
        cond = F.lit(True) if lower is None else ts >= F.lit(lower)
        if cut is not None:
            cond = cond & (ts < F.lit(cut))
        if lower is None:
            cond = cond | F.col(ts_col).isNull()
        parts.append(df.filter(cond))
        lower = cut

    def arrive(chunk):
        for part in chunk:
            part.coalesce(1).write.mode("append").parquet(folder)
            time.sleep(0.05)

    half = len(parts) // 2
    return lambda: arrive(parts[:half]), lambda: arrive(parts[half:])


def test_monthly_and_upsert_streams_match_batch(spark, small_dir):
    base = run_dir(spark, "test-stream2")
    src = f"{base}/in"
    first, rest = _deliver(spark, small_dir, "loan_records", "ingested_at", src, 4)
    first()
    loan_stream.run_monthly_default_rate_stream(spark, src, f"{base}/monthly", f"{base}/ck1", files_per_batch=1)
    rest()
    out = loan_stream.run_monthly_default_rate_stream(spark, src, f"{base}/monthly", f"{base}/ck1", files_per_batch=1)
    want = loan_stream.monthly_default_rate(read_table(spark, small_dir, "loan_records"))
    assert bag(spark.read.parquet(out).collect()) == bag(want.collect())

    feed_src = f"{base}/feed"
    records = read_table(spark, small_dir, "loan_records")
    first, rest = _deliver(spark, small_dir, "loan_feed_raw", "updated_at", feed_src, 4)
    first()
    loan_stream.run_feed_upsert_stream(spark, records, feed_src, f"{base}/table", f"{base}/ck2", files_per_batch=1)
    rest()
    loan_stream.run_feed_upsert_stream(spark, records, feed_src, f"{base}/table", f"{base}/ck2", files_per_batch=1)
    merged = loan_stream.read_merged_table(spark, f"{base}/table")
    batch = merged_loan_state(records, read_table(spark, small_dir, "loan_feed_raw"))
    assert bag(merged.collect()) == bag(batch.collect())


def test_quality_metrics_cover_each_batch(spark, odd_dir):
    base = run_dir(spark, "test-stream3")
    first, rest = _deliver(spark, odd_dir, "loan_records", "ingested_at", f"{base}/in", 3)
    first()
    rest()
    out = spark.read.parquet(loan_stream.run_quality_metrics_stream(spark, f"{base}/in", f"{base}/out", f"{base}/ck", files_per_batch=1))
    loans = read_table(spark, odd_dir, "loan_records")
    assert out.select("batch_id").distinct().count() == len(spark.read.parquet(f"{base}/in").inputFiles())
    sums = {r[0]: (r[1], r[2]) for r in out.groupBy("column_name").sum("num_rows", "num_nulls").collect()}
    assert sums == {c: (loans.count(), loans.filter(F.col(c).isNull()).count()) for c in loans.columns}
