"""Loading the loan feed delivery by delivery, with a log of every run."""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.columns import ratio_half_up
from creditflow.plans.feed import ACCEPTED_COLUMNS, FEED_TYPED_SQL, run_feed_validation
from creditflow.sources.tables import list_folders, path_exists, read_table, run_dir

LOG_SCHEMA = (
    "run_year int, rows_read bigint, rows_accepted bigint, rows_rejected bigint, new_loans bigint, num_defaults bigint, "
    "default_rate double, started_at timestamp, duration_seconds double"
)


def read_run_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per finished run."""
    done = [f"{table_dir}/log/{name}" for name in list_folders(spark, f"{table_dir}/log")]
    done = [path for path in done if path_exists(spark, f"{path}/_SUCCESS")]
    return spark.read.schema(LOG_SCHEMA).parquet(*done) if done else spark.createDataFrame([], LOG_SCHEMA)


def run_feed_load(spark: SparkSession, delivery: DataFrame, year: int, table_dir: str) -> None:
    """Add the rows of one year's delivery to the stored tables and log the run; a logged year is skipped.

    Accepted rows go to ``<table_dir>/accepted``, the others to
    ``<table_dir>/quarantine``, each year to a folder of its own. The log entry
    is written last, so a run that failed before is done again as a whole.
    """
    folder = f"run_year={year}"
    if path_exists(spark, f"{table_dir}/log/{folder}/_SUCCESS"):
        return
    started, clock = datetime.now(timezone.utc), time.monotonic()
    out = run_feed_validation(delivery, f"{table_dir}/accepted/{folder}", f"{table_dir}/quarantine/{folder}")
    seconds = time.monotonic() - clock
    accepted = spark.read.parquet(out["accepted_uri"])
    earlier = [f"{table_dir}/accepted/{name}" for name in list_folders(spark, f"{table_dir}/accepted") if int(name.split("=")[1]) < year]
    ids = accepted.select("id").distinct()
    new = ids.join(spark.read.parquet(*earlier).select("id"), "id", "left_anti") if earlier else ids
    rejected, new_loans = spark.read.parquet(out["quarantine_uri"]).count(), new.count()
    counts = accepted.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("not_fully_paid") == 1).alias("d"))
    counts.select(
        F.lit(year).alias("run_year"), (F.col("n") + rejected).alias("rows_read"), F.col("n").alias("rows_accepted"),
        F.lit(rejected).cast("long").alias("rows_rejected"), F.lit(new_loans).cast("long").alias("new_loans"), F.col("d").alias("num_defaults"),
        ratio_half_up("d", "n", 4).alias("default_rate"), F.lit(started).alias("started_at"), F.lit(seconds).alias("duration_seconds"),
    ).write.mode("overwrite").parquet(f"{table_dir}/log/{folder}")


def load_feed_by_year(spark: SparkSession, feed: DataFrame, table_dir: str) -> DataFrame:
    """Load each calendar year (UTC) of the feed as one run, oldest first; returns the run log."""
    year = F.year(F.to_utc_timestamp("updated_at", F.current_timezone()))
    for y in sorted(r[0] for r in feed.select(year).distinct().collect() if r[0] is not None):
        run_feed_load(spark, feed.filter(year == y), y, table_dir)
    return read_run_log(spark, table_dir)


def feed_load_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of loading the text feed year by year."""
    return load_feed_by_year(spark, read_table(spark, tables_dir, "loan_feed_raw"), run_dir(spark, "feed_load_log"))


#: The log without the times of its runs.
FEED_LOAD_COUNTS_SQL = FEED_TYPED_SQL + """,
r AS (SELECT *, CAST(year(updated_at AT TIME ZONE 'UTC') AS INTEGER) AS run_year FROM typed),
firsts AS (SELECT id, min(run_year) AS first_year FROM r WHERE NOT rejected GROUP BY id),
n AS (SELECT first_year, count(*) AS new_loans FROM firsts GROUP BY first_year)
SELECT run_year, count(*) AS rows_read, count(*) FILTER (WHERE NOT rejected) AS rows_accepted, count(*) FILTER (WHERE rejected) AS rows_rejected,
       coalesce(any_value(new_loans), 0) AS new_loans, count(*) FILTER (WHERE NOT rejected AND not_fully_paid = 1) AS num_defaults,
       CASE WHEN count(*) FILTER (WHERE NOT rejected) > 0 THEN
         (20000 * count(*) FILTER (WHERE NOT rejected AND not_fully_paid = 1) + count(*) FILTER (WHERE NOT rejected))
           // (2 * count(*) FILTER (WHERE NOT rejected)) / 1e4 END AS default_rate
FROM r LEFT JOIN n ON n.first_year = run_year GROUP BY run_year
"""
