"""Structured Streaming forms of the loan jobs.

Each job reads arriving files from a folder, keeps its progress and state in
a checkpoint folder and can be stopped and restarted at any time: file
sinks and ``foreachBatch`` writers below are idempotent per micro-batch, so
a batch replayed after a failure changes nothing.

* :func:`run_loan_etl_stream` -- deduplicated risk features appended to Parquet.
* :func:`run_default_rate_stream` -- rate table per purpose replaced after each batch.
* :func:`run_monthly_default_rate_stream` -- default rate per issue month,
  dropping rows too late for their month.
* :func:`run_feed_upsert_stream` -- feed versions merged into the loan table by id.
* :func:`run_quality_metrics_stream` -- per-batch counts and NULL shares.

Exact whole-stream deduplication keeps every distinct row key in the state
store; on a cluster, configure the RocksDB state store provider so that the
state lives on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditflow.functions.columns import first_of_month, ratio_half_up
from creditflow.operators.clean import FEATURE_PURPOSES, filter_in, filter_null_sentinel
from creditflow.operators.features import risk_features
from creditflow.operators.latest import (
    MERGED_COLUMNS,
    feed_as_state,
    latest_loan_state,
    latest_feed_versions,
    merge_versions,
    records_as_state,
)
from creditflow.operators.profile import global_running_sum
from creditflow.plans.schemas import LOAN_FEED_SCHEMA, LOAN_RECORD_SCHEMA
from creditflow.sources.tables import list_folders, path_exists

DAY_MICROS = 86_400_000_000


def arriving_files(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int | None = None
) -> DataFrame:
    """A stream over Parquet files as they arrive in ``folder``, oldest first; without a limit a batch takes all that wait."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# ------------------------------------------------------------------ risk features


def run_loan_etl_stream(
    spark: SparkSession, input_dir: str, output_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> str:
    """Append deduplicated, featured educational and small-business loans to a Parquet folder.

    Deduplication spans the whole stream (state in the checkpoint); the
    Parquet file sink commits each batch exactly once, so a restart neither
    loses nor repeats rows.
    """
    loans = arriving_files(spark, input_dir, LOAN_RECORD_SCHEMA, files_per_batch)
    # Only rows of these purposes enter the state of the deduplication.
    features = risk_features(filter_in(loans, "purpose", FEATURE_PURPOSES).dropDuplicates())
    writer = (
        features.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint_dir).option("path", output_dir)
    )
    _run(writer)
    return output_dir


# ------------------------------------------------------------------ rates per purpose


def run_default_rate_stream(
    spark: SparkSession, input_dir: str, output_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> str:
    """Keep a rate table per purpose up to date; each batch replaces the whole table.

    Deduplication and the per-purpose counts are stateful streaming operators;
    the complete result of every batch overwrites ``output_dir``.
    """
    loans = arriving_files(spark, input_dir, LOAN_RECORD_SCHEMA, files_per_batch)
    counts = filter_null_sentinel(loans).dropDuplicates().groupBy("purpose").agg(
        F.count(F.lit(1)).alias("num_loans"), F.sum("not_fully_paid").cast("bigint").alias("num_defaults")
    )

    def replace_table(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "purpose",
            ratio_half_up("num_defaults", "num_loans", 4).alias("default_rate"),
            "num_defaults",
            "num_loans",
        ).write.mode("overwrite").parquet(output_dir)

    writer = (
        counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir)
        .foreachBatch(replace_table)
    )
    _run(writer)
    return output_dir


# ------------------------------------------------------------------ monthly rates with lateness


def _batch_folders(spark: SparkSession, root: str) -> list[int]:
    """Committed batch numbers under a ``batch_id=<n>`` folder layout."""
    done = []
    for name in list_folders(spark, root):
        if name.startswith("batch_id=") and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            done.append(int(name.split("=", 1)[1]))
    return sorted(done)


def monthly_lateness(rows: DataFrame, w_before: int | None, last_ts: int | None, w_at_last: int | None) -> DataFrame:
    """Mark each row late or counted by the greatest issue date seen at strictly earlier arrival.

    ``rows`` carry ``issue_date`` and ``ingested_at``. ``w_before`` is the
    greatest issue day (days since epoch) among earlier batches' rows that
    arrived before ``last_ts`` (microseconds), ``w_at_last`` the greatest
    among those that arrived exactly at ``last_ts``. Adds ``late``.
    """
    per_ts = rows.groupBy(F.unix_micros("ingested_at").alias("__ts")).agg(
        F.max(F.unix_date("issue_date")).alias("__d")
    )
    running = global_running_sum(per_ts, ["__ts"], "__d", "__w_in_batch", op="max")
    earlier_all = max([v for v in (w_before, w_at_last) if v is not None], default=None)
    carried = F.lit(earlier_all).cast("bigint")
    if last_ts is not None:
        carried = F.when(F.col("__ts") == F.lit(last_ts), F.lit(w_before).cast("bigint")).otherwise(carried)
    w = F.greatest(F.col("__w_in_batch"), carried)
    marked = rows.join(running.select("__ts", w.alias("__w")), F.unix_micros("ingested_at") == F.col("__ts"))
    next_month = F.unix_date(F.add_months(first_of_month("issue_date"), 1))
    late = F.coalesce(F.col("__w") - next_month >= F.lit(30), F.lit(False))
    return marked.withColumn("late", late).drop("__ts", "__w")


def run_monthly_default_rate_stream(
    spark: SparkSession, input_dir: str, output_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> str:
    """Default rate per issue month over arriving loans, dropping rows too late for their month.

    A row is late when its month ended 30 or more days before the greatest
    issue date among rows that arrived strictly before it. Month totals and
    the arrival watermark live in a small state table written per batch
    (``<output_dir>/_state/batch_id=<n>``); a replayed batch rewrites its own
    state folder from the previous one, so it changes nothing. After each
    batch ``<output_dir>/months`` holds every month so far and
    ``<output_dir>/closed`` the months that no later row can be counted in.
    """
    loans = arriving_files(spark, input_dir, LOAN_RECORD_SCHEMA, files_per_batch)
    state_root = f"{output_dir}/_state"

    def apply(batch: DataFrame, batch_id: int) -> None:
        previous = [b for b in _batch_folders(spark, state_root) if b < batch_id]
        if previous:
            prev = spark.read.parquet(f"{state_root}/batch_id={previous[-1]}")
            marks = prev.filter(F.col("month").isNull()).first()
            w_before, last_ts, w_at_last = marks["w_before"], marks["last_ts"], marks["w_at_last"]
            totals = prev.filter(F.col("month").isNotNull()).select("month", "num_loans", "num_defaults", "late_rows")
        else:
            w_before = last_ts = w_at_last = None
            totals = None
        rows = batch.filter(F.col("issue_date").isNotNull() & F.col("ingested_at").isNotNull())
        marked = monthly_lateness(rows, w_before, last_ts, w_at_last).persist()
        month_counts = marked.groupBy(first_of_month("issue_date").alias("month")).agg(
            F.count(F.when(~F.col("late"), 1)).alias("num_loans"),
            F.coalesce(F.sum(F.when(~F.col("late"), F.col("not_fully_paid"))), F.lit(0)).alias("num_defaults"),
            F.count(F.when(F.col("late"), 1)).alias("late_rows"),
        )
        if totals is not None:
            month_counts = totals.unionByName(month_counts).groupBy("month").agg(
                F.sum("num_loans").alias("num_loans"), F.sum("num_defaults").alias("num_defaults"),
                F.sum("late_rows").alias("late_rows"),
            )
        mark = marked.agg(F.max(F.unix_micros("ingested_at")).alias("ts")).first()
        new_last = mark["ts"]
        if new_last is None:
            nb, nl, na = w_before, last_ts, w_at_last
        else:
            before = marked.filter(F.unix_micros("ingested_at") < F.lit(new_last)).agg(
                F.max(F.unix_date("issue_date")).alias("d")
            ).first()["d"]
            at = marked.filter(F.unix_micros("ingested_at") == F.lit(new_last)).agg(
                F.max(F.unix_date("issue_date")).alias("d")
            ).first()["d"]
            earlier = [v for v in (w_before, w_at_last, before) if v is not None]
            if new_last == last_ts:
                earlier = [v for v in (w_before, before) if v is not None]
                at = max((v for v in (w_at_last, at) if v is not None), default=None)  # that arrival time goes on
            nb, nl, na = max(earlier, default=None), new_last, at
        marks_row = spark.createDataFrame(
            [(None, None, None, None, nb, nl, na)],
            "month date, num_loans bigint, num_defaults bigint, late_rows bigint, "
            "w_before bigint, last_ts bigint, w_at_last bigint",
        )
        state = month_counts.select(
            "month", F.col("num_loans").cast("bigint"), F.col("num_defaults").cast("bigint"),
            F.col("late_rows").cast("bigint"), F.lit(None).cast("bigint").alias("w_before"),
            F.lit(None).cast("bigint").alias("last_ts"), F.lit(None).cast("bigint").alias("w_at_last"),
        ).unionByName(marks_row)
        state.write.mode("overwrite").parquet(f"{state_root}/batch_id={batch_id}")
        marked.unpersist()
        saved = spark.read.parquet(f"{state_root}/batch_id={batch_id}").filter(F.col("month").isNotNull())
        result = saved.select(
            "month", "num_loans", "num_defaults",
            F.when(F.col("num_loans") > 0, ratio_half_up("num_defaults", "num_loans", 4)).alias("default_rate"),
            "late_rows",
        )
        result.write.mode("overwrite").parquet(f"{output_dir}/months")
        if nb is not None:
            # Issue dates of the latest arrival time don't count yet for rows still to come with that time.
            closed = result.filter(F.unix_date(F.add_months("month", 1)) + F.lit(30) <= F.lit(nb))
            closed.write.mode("overwrite").parquet(f"{output_dir}/closed")

    writer = loans.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(apply)
    _run(writer)
    return f"{output_dir}/months"


# ------------------------------------------------------------------ feed upserts


def run_feed_upsert_stream(
    spark: SparkSession,
    records: DataFrame,
    input_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> str:
    """Merge streamed feed versions into the loan table by id.

    ``<table_dir>/base`` holds the latest record state, written once. Each
    micro-batch merges its newest version per id into the table that the batch
    before left, and writes the result as a whole table: batches with even
    numbers to ``<table_dir>/even``, the others to ``<table_dir>/odd``. So a
    replayed batch starts from the same table again, and two copies are kept
    however many batches run. A version replaces the stored row only when it
    is strictly newer.
    """
    base = f"{table_dir}/base"
    if not path_exists(spark, f"{base}/_SUCCESS"):
        records_as_state(latest_loan_state(records)).write.mode("overwrite").parquet(base)
    feed = arriving_files(spark, input_dir, LOAN_FEED_SCHEMA, files_per_batch)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        before = spark.read.parquet(_merged_folder(table_dir, batch_id - 1) if batch_id else base).select(*MERGED_COLUMNS)
        merged = merge_versions(before.unionByName(feed_as_state(latest_feed_versions(batch))))
        merged.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(_merged_folder(table_dir, batch_id))

    writer = feed.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge_batch)
    _run(writer)
    return table_dir


def _merged_folder(table_dir: str, batch_id: int) -> str:
    """Where the table lies as batch ``batch_id`` left it."""
    return f"{table_dir}/{'odd' if batch_id % 2 else 'even'}"


def read_merged_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged loan table as the last complete batch left it."""
    newest, table = -1, spark.read.parquet(f"{table_dir}/base")
    for folder in (_merged_folder(table_dir, 0), _merged_folder(table_dir, 1)):
        if path_exists(spark, f"{folder}/_SUCCESS"):
            merged = spark.read.parquet(folder)
            row = merged.select("batch_id").first()  # the same in all rows
            if row and row["batch_id"] > newest:
                newest, table = row["batch_id"], merged
    return table.select(*MERGED_COLUMNS)


# ------------------------------------------------------------------ quality metrics


def batch_quality(batch: DataFrame, batch_id: int) -> DataFrame:
    """One row per column of a batch: rows, defaults, NULL count and share."""
    fields = batch.schema.fields
    counts = batch.agg(
        F.count(F.lit(1)).alias("__rows"),
        F.coalesce(F.sum("not_fully_paid"), F.lit(0)).cast("bigint").alias("__defaults"),
        *[F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"n{i}") for i, f in enumerate(fields)],
    )
    stack = ", ".join(f"'{f.name}', n{i}" for i, f in enumerate(fields))
    return counts.selectExpr("__rows", "__defaults", f"stack({len(fields)}, {stack}) AS (column_name, num_nulls)").select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.col("__rows").cast("bigint").alias("num_rows"),
        F.col("__defaults").alias("num_defaults"),
        "column_name",
        F.col("num_nulls").cast("bigint"),
        F.when(F.col("__rows") > 0, F.col("num_nulls") / F.col("__rows")).alias("null_share"),
    )


def run_quality_metrics_stream(
    spark: SparkSession, input_dir: str, output_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> str:
    """Emit per-batch row counts, default counts and NULL shares while loan records arrive.

    Each batch writes its own ``batch_id=<n>`` folder (overwritten on replay).
    """
    loans = arriving_files(spark, input_dir, LOAN_RECORD_SCHEMA, files_per_batch)

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch_quality(batch, batch_id).drop("batch_id").write.mode("overwrite").parquet(
            f"{output_dir}/batch_id={batch_id}"
        )

    writer = loans.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(emit)
    _run(writer)
    return output_dir


# ------------------------------------------------------------------ batch equivalents


def monthly_default_rate(loans: DataFrame) -> DataFrame:
    """The whole-table result the monthly stream converges to (rows in arrival order)."""
    rows = loans.filter(F.col("issue_date").isNotNull() & F.col("ingested_at").isNotNull())
    marked = monthly_lateness(rows, None, None, None)
    out = marked.groupBy(first_of_month("issue_date").alias("month")).agg(
        F.count(F.when(~F.col("late"), 1)).alias("num_loans"),
        F.coalesce(F.sum(F.when(~F.col("late"), F.col("not_fully_paid"))), F.lit(0)).cast("bigint").alias("num_defaults"),
        F.count(F.when(F.col("late"), 1)).alias("late_rows"),
    )
    return out.select(
        "month", "num_loans", "num_defaults",
        F.when(F.col("num_loans") > 0, ratio_half_up("num_defaults", "num_loans", 4)).alias("default_rate"),
        "late_rows",
    )



# ----------------------------------------------------------------- result SQL (DuckDB)
# DuckDB SQL of the whole-table result of the monthly stream.

MONTHLY_DEFAULT_RATE_SQL = """
WITH r AS (SELECT * FROM loan_records WHERE issue_date IS NOT NULL AND ingested_at IS NOT NULL),
t AS (SELECT ingested_at, max(issue_date) AS d FROM r GROUP BY ingested_at),
w AS (SELECT ingested_at, max(d) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
      FROM t),
m AS (SELECT CAST(date_trunc('month', r.issue_date) AS DATE) AS month, r.not_fully_paid,
             coalesce(date_diff('day', CAST(date_trunc('month', r.issue_date) + INTERVAL 1 MONTH AS DATE), w.w) >= 30,
                      false) AS late
      FROM r JOIN w ON r.ingested_at = w.ingested_at)
SELECT month, count(*) FILTER (WHERE NOT late) AS num_loans,
       CAST(coalesce(sum(not_fully_paid) FILTER (WHERE NOT late), 0) AS BIGINT) AS num_defaults,
       CASE WHEN count(*) FILTER (WHERE NOT late) > 0 THEN
         CAST(((2 * 10000 * coalesce(sum(not_fully_paid) FILTER (WHERE NOT late), 0)
                + count(*) FILTER (WHERE NOT late)) // (2 * count(*) FILTER (WHERE NOT late))) AS DOUBLE) / 1e4
       END AS default_rate,
       count(*) FILTER (WHERE late) AS late_rows
FROM m GROUP BY month
"""
