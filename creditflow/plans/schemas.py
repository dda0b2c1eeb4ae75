"""Declared schemas of the loan-domain deliveries (Spark DDL)."""

# Typed loan file, one row per delivered loan record.
LOAN_RECORD_SCHEMA = (
    "id BIGINT, member_id BIGINT, purpose STRING, int_rate DOUBLE, installment DOUBLE, "
    "log_annual_inc DOUBLE, dti DOUBLE, fico INT, revol_util DOUBLE, credit_policy INT, "
    "days_with_cr_line DOUBLE, revol_bal BIGINT, inq_last_6mths INT, delinq_2yrs INT, "
    "pub_rec INT, not_fully_paid INT, issue_date DATE, ingested_at TIMESTAMP, description STRING"
)

LOAN_RECORD_COLUMNS = tuple(part.strip().split(" ")[0] for part in LOAN_RECORD_SCHEMA.split(","))

# Text-typed loan feed as delivered in CSV files.
LOAN_FEED_SCHEMA = (
    "id BIGINT, purpose STRING, int_rate STRING, installment STRING, log_annual_inc STRING, "
    "dti STRING, fico STRING, revol_util STRING, not_fully_paid STRING, issue_date STRING, "
    "updated_at TIMESTAMP, source_file STRING"
)

# Generic amount records of the template job.
PAYMENT_AMOUNT_SCHEMA = "id BIGINT, name STRING, amount INT"

# Numeric loan columns profiled and used as model features.
LOAN_NUMERIC_COLUMNS = (
    "id", "member_id", "int_rate", "installment", "log_annual_inc", "dti", "fico", "revol_util",
    "credit_policy", "days_with_cr_line", "revol_bal", "inq_last_6mths", "delinq_2yrs", "pub_rec",
    "not_fully_paid",
)

# Numeric model features of a loan: every numeric column except keys and label.
LOAN_FEATURE_COLUMNS = tuple(c for c in LOAN_NUMERIC_COLUMNS if c not in ("id", "member_id", "not_fully_paid"))

# Regression features of the rate observations.
RATE_FEATURE_COLUMNS = ("fico", "dti", "revol_util", "log_annual_inc", "inq_last_6mths")
