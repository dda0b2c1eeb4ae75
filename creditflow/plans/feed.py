"""Jobs over the text loan feed: validation, latest state, upsert and union."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.operators.latest import (
    MERGED_COLUMNS,
    feed_as_state,
    latest_feed_versions,
    latest_loan_state,
    records_as_state,
    upsert_state,
    validate_feed,
)
from creditflow.sources.csv import scan_csv_text
from creditflow.sources.files import write_parquet
from creditflow.sources.inference import infer_types, typed_cells
from creditflow.sources.tables import read_table, run_dir

ACCEPTED_COLUMNS = (
    "id", "purpose", "int_rate", "installment", "log_annual_inc", "dti", "fico", "revol_util",
    "not_fully_paid", "issue_date", "updated_at", "source_file",
)


def run_feed_validation(feed: DataFrame, accepted_uri: str, quarantine_uri: str) -> dict:
    """Write typed accepted feed rows and the rejected rows with their failing columns."""
    accepted, rejected = validate_feed(feed)
    write_parquet(accepted.select(*ACCEPTED_COLUMNS), accepted_uri)
    write_parquet(rejected, quarantine_uri)
    return {"accepted_uri": accepted_uri, "quarantine_uri": quarantine_uri}


def loan_feed_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the text feed, quarantine rejected rows, return the accepted typed rows."""
    base = run_dir(spark, "loan_feed_validate")
    out = run_feed_validation(
        read_table(spark, tables_dir, "loan_feed_raw"), f"{base}/accepted", f"{base}/quarantine"
    )
    return spark.read.parquet(out["accepted_uri"])


def run_feed_inference(spark: SparkSession, input_uri: str, output_uri: str) -> DataFrame:
    """Read a delivery without a declared schema, store it typed, and return how each column was read."""
    cells = scan_csv_text(spark, input_uri, multi_line=True)
    found = infer_types(cells).checkpoint()
    write_parquet(typed_cells(cells, {r["column_name"]: r["data_type"] for r in found.collect()}), output_uri)
    return found


def latest_loan_state_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recently ingested record per loan id."""
    return latest_loan_state(read_table(spark, tables_dir, "loan_records"))


def merged_loan_state(records: DataFrame, feed: DataFrame) -> DataFrame:
    """Latest loan state with the newest feed version of each loan merged in by id."""
    target = records_as_state(latest_loan_state(records))
    updates = feed_as_state(latest_feed_versions(feed))
    return upsert_state(target, updates)


def run_feed_upsert(spark: SparkSession, records: DataFrame, feed: DataFrame, output_uri: str) -> str:
    """Write the merged loan table; rerunning with the same feed writes the same rows."""
    write_parquet(merged_loan_state(records, feed), output_uri)
    return output_uri


def loan_feed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the newest feed version of each loan into the latest loan state."""
    uri = run_feed_upsert(
        spark,
        read_table(spark, tables_dir, "loan_records"),
        read_table(spark, tables_dir, "loan_feed_raw"),
        run_dir(spark, "loan_feed_upsert"),
    )
    return spark.read.parquet(uri).select(*MERGED_COLUMNS)


def union_loan_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed loan records and accepted feed rows in one table, tagged by source."""
    cols = list(MERGED_COLUMNS[:10])
    records = read_table(spark, tables_dir, "loan_records").select(
        *cols, F.lit("records").alias("source"), F.col("ingested_at").alias("arrived_at")
    )
    accepted, _ = validate_feed(read_table(spark, tables_dir, "loan_feed_raw"))
    feed = accepted.select(*cols, F.lit("feed").alias("source"), F.col("updated_at").alias("arrived_at"))
    return records.unionByName(feed)


# ----------------------------------------------------------------- result SQL (DuckDB)

FEED_TYPED_SQL = """
WITH f AS (
  SELECT id, purpose, updated_at, source_file,
    CASE WHEN trim(int_rate) = '' THEN NULL ELSE trim(int_rate) END AS int_rate,
    CASE WHEN trim(installment) = '' THEN NULL ELSE trim(installment) END AS installment,
    CASE WHEN trim(log_annual_inc) = '' THEN NULL ELSE trim(log_annual_inc) END AS log_annual_inc,
    CASE WHEN trim(dti) = '' THEN NULL ELSE trim(dti) END AS dti,
    CASE WHEN trim(fico) = '' THEN NULL ELSE trim(fico) END AS fico,
    CASE WHEN trim(revol_util) = '' THEN NULL ELSE trim(revol_util) END AS revol_util,
    CASE WHEN trim(not_fully_paid) = '' THEN NULL ELSE trim(not_fully_paid) END AS not_fully_paid,
    CASE WHEN trim(issue_date) = '' THEN NULL ELSE trim(issue_date) END AS issue_date
  FROM loan_feed_raw),
typed AS (
  SELECT id, purpose,
    CASE WHEN regexp_full_match(int_rate, '[+-]?[0-9]+(\\.[0-9]+)? *%') THEN
           CAST(regexp_extract(int_rate, '^([+-]?[0-9]+(\\.[0-9]+)?)', 1) AS DOUBLE) / 100
         WHEN regexp_full_match(int_rate, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(int_rate AS DOUBLE) END AS int_rate,
    CASE WHEN regexp_full_match(installment, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(installment AS DOUBLE) END
      AS installment,
    CASE WHEN regexp_full_match(log_annual_inc, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(log_annual_inc AS DOUBLE) END
      AS log_annual_inc,
    CASE WHEN regexp_full_match(dti, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(dti AS DOUBLE) END AS dti,
    CASE WHEN regexp_full_match(fico, '[+-]?[0-9]+(\\.0)?') THEN
           CAST(regexp_extract(fico, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS fico,
    CASE WHEN regexp_full_match(revol_util, '[+-]?[0-9]+(\\.[0-9]+)?%?') THEN
           CAST(replace(revol_util, '%', '') AS DOUBLE) END AS revol_util,
    CASE WHEN regexp_full_match(not_fully_paid, '[01]') THEN CAST(not_fully_paid AS INTEGER) END
      AS not_fully_paid,
    CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN
           CAST(TRY_STRPTIME(issue_date, '%Y-%m-%d') AS DATE) END AS issue_date,
    updated_at, source_file,
    (int_rate IS NOT NULL AND NOT regexp_full_match(int_rate, '[+-]?[0-9]+(\\.[0-9]+)? *%?'))
    OR (installment IS NOT NULL AND NOT regexp_full_match(installment, '[+-]?[0-9]+(\\.[0-9]+)?'))
    OR (log_annual_inc IS NOT NULL AND NOT regexp_full_match(log_annual_inc, '[+-]?[0-9]+(\\.[0-9]+)?'))
    OR (dti IS NOT NULL AND NOT regexp_full_match(dti, '[+-]?[0-9]+(\\.[0-9]+)?'))
    OR (fico IS NOT NULL AND NOT regexp_full_match(fico, '[+-]?[0-9]+(\\.0)?'))
    OR (revol_util IS NOT NULL AND NOT regexp_full_match(revol_util, '[+-]?[0-9]+(\\.[0-9]+)?%?'))
    OR (not_fully_paid IS NOT NULL AND NOT regexp_full_match(not_fully_paid, '[01]'))
    OR (issue_date IS NOT NULL AND (NOT regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                    OR TRY_STRPTIME(issue_date, '%Y-%m-%d') IS NULL)) AS rejected
  FROM f)
"""

LOAN_FEED_VALIDATE_SQL = FEED_TYPED_SQL + """
SELECT id, purpose, int_rate, installment, log_annual_inc, dti, fico, revol_util, not_fully_paid, issue_date,
       updated_at, source_file
FROM typed WHERE NOT rejected
"""

LATEST_LOAN_STATE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC NULLS LAST,
                                             purpose ASC NULLS LAST, member_id ASC NULLS LAST,
                                             int_rate ASC NULLS LAST, installment ASC NULLS LAST,
                                             log_annual_inc ASC NULLS LAST, dti ASC NULLS LAST,
                                             fico ASC NULLS LAST, revol_util ASC NULLS LAST,
                                             credit_policy ASC NULLS LAST, days_with_cr_line ASC NULLS LAST,
                                             revol_bal ASC NULLS LAST, inq_last_6mths ASC NULLS LAST,
                                             delinq_2yrs ASC NULLS LAST, pub_rec ASC NULLS LAST,
                                             not_fully_paid ASC NULLS LAST, issue_date ASC NULLS LAST,
                                             description ASC NULLS LAST) AS rn
  FROM loan_records WHERE id IS NOT NULL) AS r
WHERE rn = 1
"""

LOAN_FEED_UPSERT_SQL = FEED_TYPED_SQL + """,
t AS (""" + LATEST_LOAN_STATE_SQL + """),
u AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM typed) AS x
      WHERE rn = 1)
SELECT
  CASE WHEN w THEN u_id ELSE t_id END AS id,
  CASE WHEN w THEN u_purpose ELSE t_purpose END AS purpose,
  CASE WHEN w THEN u_int_rate ELSE t_int_rate END AS int_rate,
  CASE WHEN w THEN u_installment ELSE t_installment END AS installment,
  CASE WHEN w THEN u_log_annual_inc ELSE t_log_annual_inc END AS log_annual_inc,
  CASE WHEN w THEN u_dti ELSE t_dti END AS dti,
  CASE WHEN w THEN u_fico ELSE t_fico END AS fico,
  CASE WHEN w THEN u_revol_util ELSE t_revol_util END AS revol_util,
  CASE WHEN w THEN u_not_fully_paid ELSE t_not_fully_paid END AS not_fully_paid,
  CASE WHEN w THEN u_issue_date ELSE t_issue_date END AS issue_date,
  CASE WHEN w THEN u_updated_at ELSE t_ingested_at END AS changed_at,
  CASE WHEN w THEN u_source_file ELSE 'records' END AS origin
FROM (
  SELECT t.id AS t_id, t.purpose AS t_purpose, t.int_rate AS t_int_rate, t.installment AS t_installment,
         t.log_annual_inc AS t_log_annual_inc, t.dti AS t_dti, t.fico AS t_fico, t.revol_util AS t_revol_util,
         t.not_fully_paid AS t_not_fully_paid, t.issue_date AS t_issue_date, t.ingested_at AS t_ingested_at,
         u.id AS u_id, u.purpose AS u_purpose, u.int_rate AS u_int_rate, u.installment AS u_installment,
         u.log_annual_inc AS u_log_annual_inc, u.dti AS u_dti, u.fico AS u_fico, u.revol_util AS u_revol_util,
         u.not_fully_paid AS u_not_fully_paid, u.issue_date AS u_issue_date, u.updated_at AS u_updated_at,
         u.source_file AS u_source_file,
         (t.id IS NULL OR (u.id IS NOT NULL AND (t.ingested_at IS NULL OR u.updated_at > t.ingested_at))) AS w
  FROM t FULL OUTER JOIN u ON t.id = u.id) AS j
"""

UNION_LOAN_SOURCES_SQL = FEED_TYPED_SQL + """
SELECT id, purpose, int_rate, installment, log_annual_inc, dti, fico, revol_util, not_fully_paid, issue_date,
       'records' AS source, ingested_at AS arrived_at
FROM loan_records
UNION ALL
SELECT id, purpose, int_rate, installment, log_annual_inc, dti, fico, revol_util, not_fully_paid, issue_date,
       'feed', updated_at
FROM typed WHERE NOT rejected
"""
