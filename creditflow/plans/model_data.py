"""Preparing loan rows for modelling: model rows, encodings, weights, splits and folds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.operators.clean import clean_basic, drop_incomplete
from creditflow.operators.encode import (
    class_weights,
    collapse_rare,
    fill_nulls,
    normalized_purpose,
    one_hot,
    one_hot_sparse,
    out_of_fold_rates,
    scale_features,
    target_encode,
)
from creditflow.operators.latest import latest_loan_state
from creditflow.operators.sampling import (
    DEFAULT_SEED,
    oversample_minority,
    random_folds,
    shuffle_positions,
    stratified_folds,
    stratified_split,
)
from creditflow.plans.schemas import LOAN_FEATURE_COLUMNS, LOAN_RECORD_COLUMNS, RATE_FEATURE_COLUMNS
from creditflow.sources.files import write_parquet
from creditflow.sources.tables import read_table, run_dir

LABEL = "not_fully_paid"

# Missing counts and balances default to zero before modelling.
ZERO_DEFAULTS = {
    "dti": 0.0, "revol_util": 0.0, "days_with_cr_line": 0.0,
    "revol_bal": 0, "inq_last_6mths": 0, "delinq_2yrs": 0, "pub_rec": 0,
}

# Training rows for target encoding are loans issued before this date.
TARGET_ENCODE_CUTOFF = dt.date(2024, 1, 1)


def model_rows(records: DataFrame) -> DataFrame:
    """Basic-cleaned loans with a 0/1 label and no NULL or NaN numeric feature."""
    cleaned = clean_basic(records).filter(F.col(LABEL).isin(0, 1))
    return drop_incomplete(cleaned, LOAN_FEATURE_COLUMNS)


def class_weights_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced weights per label value over basic-cleaned, labelled loans."""
    cleaned = clean_basic(read_table(spark, tables_dir, "loan_records"))
    return class_weights(cleaned, LABEL)


def stratified_folds_table(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Five label-stratified folds over the latest state of each labelled loan."""
    latest = latest_loan_state(read_table(spark, tables_dir, "loan_records"))
    rows = latest.filter(F.col(LABEL).isNotNull()).select("id", LABEL)
    return stratified_folds(rows, LABEL, k, seed, key=["id"]).select("id", LABEL, "fold")


def stratified_split_table(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train/test mark of every model row, 40% test, per-class quotas."""
    rows = model_rows(read_table(spark, tables_dir, "loan_records"))
    split = stratified_split(rows, LABEL, 0.4, seed)
    return split.select("id", "ingested_at", "purpose", LABEL, "split")


def balanced_rows(rows: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """All label-0 rows plus as many label-1 draws with replacement, numbered in shuffled order."""
    balanced = oversample_minority(rows, LABEL, seed, minority=1, majority=0)
    cols = list(rows.columns)
    positioned = shuffle_positions(balanced, seed, key=[*cols, "draw"])
    return positioned.select(*cols, "position")


def balanced_training_set(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Write the rebalanced, shuffled model rows and return the written table."""
    rows = model_rows(read_table(spark, tables_dir, "loan_records"))
    uri = run_dir(spark, "balanced_training_set")
    write_parquet(balanced_rows(rows, seed), uri)
    return spark.read.parquet(uri)


def one_hot_purpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model rows with purpose replaced by one 0/1 column per distinct purpose."""
    return one_hot(model_rows(read_table(spark, tables_dir, "loan_records")), "purpose")


def one_hot_sparse_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised purpose of every record as an alphabetical index and a sparse indicator vector."""
    loans = read_table(spark, tables_dir, "loan_records").select(
        "id", "ingested_at", normalized_purpose("purpose").alias("purpose")
    )
    encoded, k = one_hot_sparse(loans, "purpose", "vec")
    idx = F.col("purpose_index").cast("int")
    return encoded.select(
        "id", "ingested_at", "purpose",
        idx.alias("purpose_index"),
        F.lit(k).cast("int").alias("vec_size"),
        F.when(idx < F.lit(k), F.array(idx)).otherwise(F.array().cast("array<int>")).alias("vec_indices"),
    )


def target_encode_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed default rate per normalised purpose, learned from loans issued before 2024."""
    cleaned = clean_basic(read_table(spark, tables_dir, "loan_records")).withColumn(
        "purpose", normalized_purpose("purpose")
    )
    train = cleaned.filter(F.col("issue_date") < F.lit(TARGET_ENCODE_CUTOFF))
    return target_encode(train, cleaned, "purpose", LABEL, 20.0)


def encoded_purposes(loans: DataFrame, seed: int = DEFAULT_SEED, k: int = 5) -> DataFrame:
    """The latest state of each loan with its purpose as a default rate that its own outcome has no part in."""
    latest = latest_loan_state(loans).select("id", normalized_purpose("purpose").alias("purpose"), LABEL).checkpoint()
    labelled = F.coalesce(F.col(LABEL).isin(0, 1), F.lit(False))
    folded = random_folds(latest.filter(labelled), k, seed, ["id"])
    rest = latest.filter(~labelled).withColumn("fold", F.lit(None).cast("int"))
    return out_of_fold_rates(folded.unionByName(rest), "purpose", LABEL, "fold")


def purpose_out_of_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loan with its fold and its purpose encoded from the other folds."""
    return encoded_purposes(read_table(spark, tables_dir, "loan_records")).select("id", "purpose", LABEL, "fold", "encoded")


def collapse_rare_table(spark: SparkSession, tables_dir: str, min_count: int = 30) -> DataFrame:
    """Normalised purposes with their counts, rare ones folded to 'other'."""
    cleaned = clean_basic(read_table(spark, tables_dir, "loan_records")).select(
        normalized_purpose("purpose").alias("purpose")
    )
    return collapse_rare(cleaned, "purpose", min_count)


def scale_features_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised regression features of the rate observations."""
    obs = read_table(spark, tables_dir, "rate_observations")
    return scale_features(obs, RATE_FEATURE_COLUMNS).select("id", *RATE_FEATURE_COLUMNS, "target")


def fill_nulls_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan records with missing counts and balances set to zero."""
    return fill_nulls(read_table(spark, tables_dir, "loan_records"), ZERO_DEFAULTS).select(*LOAN_RECORD_COLUMNS)


# ----------------------------------------------------------------- result SQL (DuckDB)

_BASIC = "SELECT * FROM (SELECT DISTINCT * FROM loan_records) AS d WHERE purpose <> 'null'"

CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT not_fully_paid, count(*) AS num_rows FROM ({_BASIC}) AS b
           WHERE not_fully_paid IS NOT NULL GROUP BY ALL)
SELECT not_fully_paid, num_rows,
       (SELECT sum(num_rows) FROM c) / ((SELECT count(*) FROM c) * num_rows) AS weight
FROM c
"""

TARGET_ENCODE_SQL = f"""
WITH c AS (SELECT trim(lower(purpose)) AS p, issue_date, not_fully_paid FROM ({_BASIC}) AS b),
t AS (SELECT * FROM c WHERE issue_date < DATE '2024-01-01' AND not_fully_paid IS NOT NULL),
g AS (SELECT avg(not_fully_paid) AS g FROM t),
s AS (SELECT p, count(*) AS n, sum(not_fully_paid) AS d FROM t GROUP BY p)
SELECT ps.p AS purpose, CAST(coalesce(s.n, 0) AS BIGINT) AS num_train_rows,
       CAST(coalesce(s.d, 0) AS BIGINT) AS num_train_defaults,
       (coalesce(s.d, 0) + 20 * g.g) / (coalesce(s.n, 0) + 20) AS encoded
FROM (SELECT DISTINCT p FROM c) AS ps CROSS JOIN g LEFT JOIN s ON s.p = ps.p
"""

COLLAPSE_RARE_SQL = f"""
SELECT trim(lower(purpose)) AS purpose, count(*) AS num_rows,
       CASE WHEN count(*) < 30 THEN 'other' ELSE trim(lower(purpose)) END AS purpose_collapsed
FROM ({_BASIC}) AS b GROUP BY 1
"""

_STATS = ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in RATE_FEATURE_COLUMNS)
_SCALED = ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}"
    for c in RATE_FEATURE_COLUMNS
)
SCALE_FEATURES_SQL = f"""
WITH s AS (SELECT {_STATS} FROM rate_observations)
SELECT id, {_SCALED}, target FROM rate_observations CROSS JOIN s
"""

FILL_NULLS_SQL = """
SELECT id, member_id, purpose, int_rate, installment, log_annual_inc,
       CASE WHEN dti IS NULL OR isnan(dti) THEN 0.0 ELSE dti END AS dti,
       fico,
       CASE WHEN revol_util IS NULL OR isnan(revol_util) THEN 0.0 ELSE revol_util END AS revol_util,
       credit_policy,
       CASE WHEN days_with_cr_line IS NULL OR isnan(days_with_cr_line) THEN 0.0 ELSE days_with_cr_line END
         AS days_with_cr_line,
       coalesce(revol_bal, 0) AS revol_bal, coalesce(inq_last_6mths, 0) AS inq_last_6mths,
       coalesce(delinq_2yrs, 0) AS delinq_2yrs, coalesce(pub_rec, 0) AS pub_rec,
       not_fully_paid, issue_date, ingested_at, description
FROM loan_records
"""

ONE_HOT_SPARSE_SQL = """
WITH r AS (SELECT id, ingested_at, trim(lower(purpose)) AS purpose FROM loan_records),
v AS (SELECT purpose, CAST(row_number() OVER (ORDER BY purpose) - 1 AS INTEGER) AS idx
      FROM (SELECT DISTINCT purpose FROM r WHERE purpose IS NOT NULL) AS d),
k AS (SELECT CAST(count(*) AS INTEGER) AS k FROM v)
SELECT r.id, r.ingested_at, r.purpose, coalesce(v.idx, k.k) AS purpose_index, k.k AS vec_size,
       CASE WHEN v.idx IS NULL THEN CAST([] AS INTEGER[]) ELSE [v.idx] END AS vec_indices
FROM r CROSS JOIN k LEFT JOIN v ON r.purpose = v.purpose
"""
