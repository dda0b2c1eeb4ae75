"""How defaults of each issue quarter become known as its loans age."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.columns import ratio_half_up
from creditflow.sources.tables import read_table


def _month(day: Column) -> Column:
    """A date's calendar month as a running number."""
    return F.year(day) * 12 + F.month(day)


def vintage_rates(records: DataFrame) -> DataFrame:
    """Per issue quarter and months since issue: loans, and how many of them were known to have defaulted by then.

    A loan is issued at its earliest issue date, and defaults at the earliest
    arrival (UTC) of a record that says so, whatever later ones say. Repeated
    deliveries change nothing. A quarter's row appears once all its loans can
    have reached that age by the last arrival in the table.
    """
    utc_day = F.to_date(F.to_utc_timestamp("ingested_at", F.current_timezone()))
    rows = records.select("id", "issue_date", "not_fully_paid", utc_day.alias("day"))
    last = rows.agg(F.max(_month(F.col("day")))).first()[0]
    loans = rows.filter("id is not null").groupBy("id").agg(
        F.min("issue_date").alias("issued"), F.min(F.when(F.col("not_fully_paid") == 1, F.col("day"))).alias("defaulted")
    ).filter("issued is not null")
    age = F.when(F.col("defaulted").isNotNull(), F.greatest(_month(F.col("defaulted")) - _month(F.col("issued")), F.lit(0)))
    quarter = F.to_date(F.date_trunc("quarter", "issued")).alias("quarter")
    by_age = loans.groupBy(quarter, age.alias("age")).agg(F.count(F.lit(1)).alias("n"))
    quarters = by_age.groupBy("quarter").agg(F.sum("n").alias("num_loans"), F.collect_list(F.struct("age", "n")).alias("ages"))  # an entry per month
    oldest = F.lit(last) - _month(F.col("quarter")) - 2
    known = F.filter("ages", lambda x: x["age"] <= F.col("months_since_issue"))
    return quarters.filter(oldest >= 0).withColumn("months_since_issue", F.explode(F.sequence(F.lit(0), oldest))).withColumn(
        "num_defaults", F.aggregate(known, F.lit(0).cast("long"), lambda total, x: total + x["n"])
    ).select("quarter", "months_since_issue", "num_loans", "num_defaults", ratio_half_up("num_defaults", "num_loans", 4).alias("default_rate"))


def default_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known default shares of the loan records per issue quarter and age in months."""
    return vintage_rates(read_table(spark, tables_dir, "loan_records"))


DEFAULT_VINTAGES_SQL = """
WITH l AS (SELECT id, min(issue_date) AS issued, min(ingested_at AT TIME ZONE 'UTC') FILTER (WHERE not_fully_paid = 1) AS defaulted
           FROM loan_records WHERE id IS NOT NULL GROUP BY id HAVING min(issue_date) IS NOT NULL),
a AS (SELECT CAST(date_trunc('quarter', issued) AS DATE) AS quarter,
             date_diff('month', date_trunc('month', issued), date_trunc('month', CAST(defaulted AS DATE))) AS age FROM l),
e AS (SELECT date_trunc('month', CAST(max(ingested_at AT TIME ZONE 'UTC') AS DATE)) AS last FROM loan_records),
g AS (SELECT quarter, CAST(unnest(range(0, date_diff('month', quarter + INTERVAL 2 MONTH, last) + 1)) AS INTEGER) AS months_since_issue
      FROM (SELECT DISTINCT quarter FROM a) AS q CROSS JOIN e)
SELECT g.quarter, months_since_issue, count(*) AS num_loans, count(*) FILTER (WHERE age <= months_since_issue) AS num_defaults,
       (20000 * count(*) FILTER (WHERE age <= months_since_issue) + count(*)) // (2 * count(*)) / 1e4 AS default_rate
FROM g JOIN a ON a.quarter = g.quarter GROUP BY ALL
"""
