"""What was known when: loan versions over time, and features free of later knowledge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from creditflow.plans.schemas import LOAN_FEATURE_COLUMNS, LOAN_RECORD_COLUMNS
from creditflow.sources.tables import read_table, run_dir

_VALUES = ("purpose", *[c for c in LOAN_RECORD_COLUMNS if c not in ("id", "ingested_at", "purpose")])
_HISTORY_COLUMNS = [c for c in LOAN_RECORD_COLUMNS if c != "ingested_at"]


def one_per_delivery(records: DataFrame) -> DataFrame:
    """One row per non-NULL ``id`` and ``ingested_at``: the first by purpose, then by the other columns.

    Values are ascending, NULL last. The sort key holds every value, so its minimum is the row
    itself, and repeated deliveries combine before the shuffle.
    """
    key = F.struct(*[x for c in _VALUES for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    first = records.filter("id is not null").groupBy("id", "ingested_at").agg(F.min(key).alias("first"))
    return first.select("id", "ingested_at", *[F.col("first")[c].alias(c) for c in _VALUES])


def loan_versions(records: DataFrame) -> DataFrame:
    """Every loan's versions, each with the period in which it was the latest known.

    A version begins where any column but ``ingested_at`` changes; a NULL time is the earliest.
    ``valid_to`` is NULL for the newest version.
    """
    by_time = Window.partitionBy("id").orderBy("ingested_at")
    values = F.struct(*_VALUES)
    begins = (F.row_number().over(by_time) == 1) | ~values.eqNullSafe(F.lag(values).over(by_time))
    return one_per_delivery(records).withColumn("begins", begins).filter("begins").select(
        *_HISTORY_COLUMNS,
        F.row_number().over(by_time).alias("version"),
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(by_time).alias("valid_to"),
    )


def scores_with_features(scores: DataFrame, records: DataFrame) -> DataFrame:
    """Each stored score with the loan's outcome and features as delivered at or before ``scored_at``.

    Scores and deliveries are laid in one time line per loan, so no score meets more than one
    delivery. Scores without an earlier delivery stay, with NULLs.
    """
    known = one_per_delivery(records.filter("ingested_at is not null")).select(
        "id", F.col("ingested_at").alias("at"), F.lit(0).alias("kind"), F.lit(0).alias("salt"),
        F.struct(F.col("ingested_at").alias("known_at"), F.col("not_fully_paid").alias("known_label"), "purpose", *LOAN_FEATURE_COLUMNS).alias("known"),
    )
    names = ["loan_id", "model_version", "scored_at", "score", "prediction", "label"]
    asked = scores.select(
        F.col("loan_id").alias("id"), F.col("scored_at").alias("at"), F.lit(1).alias("kind"),
        # scores without a loan have no time line to share
        F.when(F.col("loan_id").isNull(), F.hash("model_version", "scored_at", "score")).otherwise(0).alias("salt"),
        F.struct(*names).alias("asked"),
    )
    line = Window.partitionBy("id", "salt").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    both = known.unionByName(asked, allowMissingColumns=True)
    return both.withColumn("known", F.last("known", ignorenulls=True).over(line)).filter("kind = 1").select("asked.*", "known.*")


def _utc_day(c: str) -> Column:
    return F.to_date(F.to_utc_timestamp(c, F.current_timezone()))


def borrower_history(records: DataFrame) -> DataFrame:
    """Per loan, the borrower's other loans that were delivered before its issue date.

    Deliveries count by day, so each borrower is reduced to a few rows a day before the running
    totals; a borrower with a large part of all loans is no larger than others there. The latest
    issue date is kept for two different loans, because a loan doesn't count for itself.
    """
    rows = records.filter("id is not null and member_id is not null").withColumn("day", _utc_day("ingested_at"))
    loans = rows.groupBy("member_id", "id").agg(
        F.min("day").alias("first_day"), F.min(F.when(F.col("not_fully_paid") == 1, F.col("day"))).alias("default_day"),
        F.collect_set("issue_date").alias("dates"),
    )
    asked = loans.select("member_id", "id", "first_day", "default_day", F.explode("dates").alias("issue_date"))
    none = F.lit(None).cast("struct<date:date,id:bigint>").alias("latest")
    asks = asked.select("member_id", F.col("issue_date").alias("day")).distinct().select("*", F.lit(0).alias("kind"), F.lit(0).alias("n"), F.lit(0).alias("bad"), none)
    starts = loans.select("member_id", F.explode(F.array(
        F.struct(F.col("first_day").alias("day"), F.lit(1).alias("n"), F.lit(0).alias("bad")),
        F.struct(F.col("default_day").alias("day"), F.lit(0).alias("n"), F.lit(1).alias("bad")),
    )).alias("s")).select("member_id", "s.*").filter("day is not null")
    counts = starts.groupBy("member_id", "day").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).select("member_id", "day", F.lit(1).alias("kind"), "n", "bad", none)
    of_day = Window.partitionBy("member_id", "day").orderBy(F.desc("date"), F.desc("id"))
    dates = (
        rows.filter("day is not null and issue_date is not null").groupBy("member_id", "day", "id").agg(F.max("issue_date").alias("date"))
        .withColumn("place", F.row_number().over(of_day)).filter("place <= 2")
        .select("member_id", "day", F.lit(1).alias("kind"), F.lit(0).alias("n"), F.lit(0).alias("bad"), F.struct("date", "id").alias("latest"))
    )
    line = Window.partitionBy("member_id").orderBy("day", "kind", "latest")
    until, before = line.rowsBetween(Window.unboundedPreceding, 0), line.rowsBetween(Window.unboundedPreceding, -1)
    # Of two different loans, the one with the earlier date is a candidate for the second place.
    other = F.when(F.col("latest")["id"] != F.col("best")["id"], F.least("latest", "best"))
    known = (
        asks.union(counts).union(dates).withColumn("best", F.max("latest").over(before)).withColumn("other", other)
        .select("member_id", F.col("day").alias("issue_date"), "kind", "best", F.sum("n").over(until).alias("n"), F.sum("bad").over(until).alias("bad"), F.max("other").over(until).alias("second"))
        .filter("kind = 0").drop("kind")
    )
    own = lambda day: F.coalesce((F.col(day) < F.col("issue_date")).cast("int"), F.lit(0))
    latest = F.when(F.col("best")["id"] == F.col("id"), F.col("second")["date"]).otherwise(F.col("best")["date"])
    return asked.join(known, ["member_id", "issue_date"]).select(
        "id", "member_id", "issue_date",
        (F.col("n") - own("first_day")).cast("bigint").alias("prior_loans"),
        (F.col("bad") - own("default_day")).cast("bigint").alias("prior_defaults"),
        F.datediff("issue_date", latest).alias("days_since_prior_loan"),
    )


def store_loan_history(spark: SparkSession, records: DataFrame, uri: str) -> DataFrame:
    """Write the history of all loans to ``uri``, replacing what is there, and read it back."""
    loan_versions(records).write.mode("overwrite").parquet(uri)
    return spark.read.parquet(uri)


def loan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history of the loan records: one row per version."""
    return store_loan_history(spark, read_table(spark, tables_dir, "loan_records"), run_dir(spark, "loan_history"))


def features_as_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest set: every stored score with what was known of the loan at that time."""
    return scores_with_features(read_table(spark, tables_dir, "loan_scores"), read_table(spark, tables_dir, "loan_records"))


def borrower_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk features from each borrower's other loans."""
    return borrower_history(read_table(spark, tables_dir, "loan_records"))


# ----------------------------------------------------------------- result SQL (DuckDB)

_FIRST_SQL = f"""deliveries AS (
  SELECT * EXCLUDE (place) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, ingested_at ORDER BY {", ".join(f"{c} NULLS LAST" for c in _VALUES)}) AS place
    FROM loan_records WHERE id IS NOT NULL)
  WHERE place = 1)"""

LOAN_HISTORY_SQL = f"""
WITH {_FIRST_SQL},
marked AS (
  SELECT *, row_number() OVER w = 1 OR row({", ".join(_VALUES)}) IS DISTINCT FROM lag(row({", ".join(_VALUES)})) OVER w AS begins
  FROM deliveries WINDOW w AS (PARTITION BY id ORDER BY ingested_at NULLS FIRST))
SELECT {", ".join(_HISTORY_COLUMNS)}, CAST(row_number() OVER w AS INT) AS version, ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to
FROM marked WHERE begins WINDOW w AS (PARTITION BY id ORDER BY ingested_at NULLS FIRST)
"""

FEATURES_AS_SCORED_SQL = f"""
WITH {_FIRST_SQL}
SELECT s.loan_id, s.model_version, s.scored_at, s.score, s.prediction, s.label, r.ingested_at AS known_at, r.not_fully_paid AS known_label,
       r.purpose, {", ".join(f"r.{c}" for c in LOAN_FEATURE_COLUMNS)}
FROM loan_scores s ASOF LEFT JOIN (SELECT * FROM deliveries WHERE ingested_at IS NOT NULL) r ON s.loan_id = r.id AND s.scored_at >= r.ingested_at
"""

BORROWER_HISTORY_SQL = """
WITH loans AS (SELECT DISTINCT id, member_id, issue_date FROM loan_records WHERE id IS NOT NULL AND member_id IS NOT NULL AND issue_date IS NOT NULL)
SELECT l.id, l.member_id, l.issue_date, count(DISTINCT k.id) AS prior_loans,
       count(DISTINCT k.id) FILTER (WHERE k.not_fully_paid = 1) AS prior_defaults,
       CAST(l.issue_date - max(k.issue_date) AS INT) AS days_since_prior_loan
FROM loans l LEFT JOIN loan_records k ON k.member_id = l.member_id AND k.id <> l.id AND k.ingested_at < l.issue_date
GROUP BY l.id, l.member_id, l.issue_date
"""
