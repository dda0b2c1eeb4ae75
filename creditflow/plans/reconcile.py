"""Where the loan table and the feed disagree about the same loans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.columns import normalize_text
from creditflow.operators.latest import latest_feed_versions, latest_loan_state
from creditflow.plans.feed import FEED_TYPED_SQL, LATEST_LOAN_STATE_SQL
from creditflow.sources.files import write_parquet
from creditflow.sources.tables import read_table, run_dir

COMPARED = ("purpose", "int_rate", "installment", "log_annual_inc", "dti", "fico", "revol_util", "not_fully_paid", "issue_date")
TOLERANCE = 1e-9


def _value(side: str, c: str) -> Column:
    """A cell as it is compared; NULL if it holds no value."""
    cell = F.col(f"{side}.{c}")
    if c == "purpose":
        text = normalize_text(cell)
        return F.when(~text.isin("", "null"), text)
    return cell if c == "issue_date" else F.when(~F.isnan(cell.cast("double")), cell.cast("double"))


def reconcile(records: DataFrame, feed: DataFrame, differences_uri: str) -> DataFrame:
    """Compare the newest record and the newest feed version of each loan, column by column.

    Every value on which they differ is written to ``differences_uri`` with its
    loan, column and both values. Returned per column: on how many loans of
    both sides they agree or differ, and where one side or both have no value.
    Row ``id`` counts the loans that both sides or only one of them knows.
    """
    r, f = latest_loan_state(records).alias("r"), latest_feed_versions(feed).alias("f")
    pairs = r.join(f, F.col("r.id") == F.col("f.id"), "full_outer").select(
        F.col("r.id").alias("r_id"), F.col("f.id").alias("f_id"),
        *[F.struct(_value("r", c).alias("r"), _value("f", c).alias("f")).alias(c) for c in COMPARED],
    ).checkpoint()
    both = F.col("r_id").isNotNull() & F.col("f_id").isNotNull()

    def differ(c: str) -> Column:
        a, b = F.col(c)["r"], F.col(c)["f"]
        return a != b if c in ("purpose", "issue_date") else F.abs(a - b) > TOLERANCE

    entries = [
        F.when(differ(c), F.struct(F.lit(c).alias("column_name"), F.col(c)["r"].cast("string").alias("record_value"), F.col(c)["f"].cast("string").alias("feed_value")))
        for c in COMPARED
    ]
    found = pairs.filter(both).select(F.col("r_id").alias("id"), F.explode(F.array_compact(F.array(*entries))).alias("d"))
    write_parquet(found.select("id", "d.*"), differences_uri)

    def row(name: str, *which: Column) -> Column:
        names = ("num_equal", "num_different", "only_records", "only_feed", "neither")
        return F.struct(F.lit(name).alias("column_name"), *[F.count_if(w).alias(n) for w, n in zip(which, names, strict=True)])

    known = lambda c: (F.col(c)["r"].isNotNull(), F.col(c)["f"].isNotNull())
    rows = [row(c, both & ~differ(c), both & differ(c), both & a & ~b, both & ~a & b, both & ~a & ~b) for c in COMPARED for a, b in [known(c)]]
    ids = row("id", both, F.lit(False), F.col("f_id").isNull(), F.col("r_id").isNull(), F.lit(False))
    return pairs.agg(F.array(ids, *rows).alias("rows")).select(F.explode("rows").alias("row")).select("row.*")


def feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of the loan records with the newest feed versions, per column."""
    records, feed = (read_table(spark, tables_dir, t) for t in ("loan_records", "loan_feed_raw"))
    return reconcile(records, feed, run_dir(spark, "feed_reconciliation"))


def _sql_value(side: str, c: str) -> str:
    if c == "purpose":
        return f"nullif(nullif(trim(lower({side}.purpose)), ''), 'null')"
    return f"{side}.{c}" if c == "issue_date" else f"CASE WHEN NOT isnan(CAST({side}.{c} AS DOUBLE)) THEN CAST({side}.{c} AS DOUBLE) END"


_PAIRS = ", ".join(f"{_sql_value('t', c)} AS r_{c}, {_sql_value('u', c)} AS f_{c}" for c in COMPARED)


def _sql_row(c: str) -> str:
    differ = f"r_{c} <> f_{c}" if c in ("purpose", "issue_date") else f"abs(r_{c} - f_{c}) > {TOLERANCE}"
    return (
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE NOT ({differ})) AS num_equal, count(*) FILTER (WHERE {differ}) AS num_different, "
        f"count(*) FILTER (WHERE r_{c} IS NOT NULL AND f_{c} IS NULL) AS only_records, count(*) FILTER (WHERE r_{c} IS NULL AND f_{c} IS NOT NULL) AS only_feed, "
        f"count(*) FILTER (WHERE r_{c} IS NULL AND f_{c} IS NULL) AS neither FROM p WHERE r_id IS NOT NULL AND f_id IS NOT NULL"
    )


FEED_RECONCILIATION_SQL = FEED_TYPED_SQL + f""",
t AS ({LATEST_LOAN_STATE_SQL}),
u AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM typed) AS x WHERE rn = 1),
p AS (SELECT t.id AS r_id, u.id AS f_id, {_PAIRS} FROM t FULL OUTER JOIN u ON t.id = u.id)
SELECT 'id' AS column_name, count(*) FILTER (WHERE r_id IS NOT NULL AND f_id IS NOT NULL) AS num_equal, 0 AS num_different,
       count(*) FILTER (WHERE f_id IS NULL) AS only_records, count(*) FILTER (WHERE r_id IS NULL) AS only_feed, 0 AS neither FROM p
UNION ALL """ + " UNION ALL ".join(_sql_row(c) for c in COMPARED)
