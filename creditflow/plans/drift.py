"""Drift of the model's input features over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.operators.profile import values_at_ranks
from creditflow.plans.schemas import LOAN_FEATURE_COLUMNS
from creditflow.sources.tables import read_table

BASELINE_END = date(2024, 1, 1)
LEAST_SHARE = 0.0001
MISSING = -1  # the bin of NULL and NaN


def decile_edges(df: DataFrame, columns: tuple[str, ...]) -> dict[str, list[float]]:
    """Per column its distinct deciles: the smallest values that at least 1 to 9 tenths of the values don't exceed."""
    found = values_at_ranks(df, columns, lambda n: [-(-k * n // 10) - 1 for k in range(1, 10)])
    return {c: sorted(set(values.values())) for c, (_, values) in found.items()}


def _bin(c: str, edges: list[float]) -> Column:
    """The number of edges below the value, or MISSING."""
    below = F.filter(F.array(*[F.lit(e) for e in edges]).cast("array<double>"), lambda e: e < F.col(c))
    return F.when(F.col(c).isNull() | F.isnan(c), MISSING).otherwise(F.size(below))


def stability_index(df: DataFrame, columns: tuple[str, ...] = LOAN_FEATURE_COLUMNS, baseline_end: date = BASELINE_END) -> DataFrame:
    """Population stability index per feature and issue quarter against the loans issued before ``baseline_end``.

    Exact duplicates count once. Bins are the deciles of the older loans, with one for missing
    values; a share counts as ``LEAST_SHARE`` at least. Without older loans the index is NULL.
    """
    quarter = F.when(F.col("issue_date") >= F.lit(baseline_end), F.to_date(F.date_trunc("quarter", "issue_date")))
    rows = df.distinct().filter("issue_date is not null").select(quarter.alias("quarter"), *[F.col(c).cast("double") for c in columns]).checkpoint()
    edges = decile_edges(rows.filter("quarter is null"), columns)
    bins = [_bin(c, edges[c]).alias(c) for c in columns]
    counts = rows.select("quarter", *bins).unpivot(["quarter"], list(columns), "feature", "bin").groupBy("feature", "quarter", "bin").count()
    shares = counts.groupBy("feature", "quarter").agg(
        F.sum("count").alias("num_rows"), F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("bins")
    )
    old = shares.filter("quarter is null").select("feature", F.col("num_rows").alias("old_rows"), F.col("bins").alias("old_bins"))
    share = lambda m, n, b: F.greatest(F.coalesce(F.try_element_at(m, b), F.lit(0)) / F.col(n), F.lit(LEAST_SHARE))

    def part(total, b):
        new, base = share(F.col("bins"), "num_rows", b), share(F.col("old_bins"), "old_rows", b)
        return total + (new - base) * F.log(new / base)

    psi = F.when(F.col("old_rows") > 0, F.aggregate(F.sequence(F.lit(MISSING), F.lit(9)), F.lit(0.0), part))
    return shares.filter("quarter is not null").join(old, "feature", "left").select("feature", "quarter", "num_rows", psi.alias("psi"))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each model feature has moved per issue quarter."""
    return stability_index(read_table(spark, tables_dir, "loan_records"))


# ----------------------------------------------------------------- result SQL (DuckDB)

FEATURE_DRIFT_SQL = f"""
WITH loans AS (SELECT DISTINCT * FROM loan_records),
long AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, issue_date, CAST({c} AS DOUBLE) AS v FROM loans WHERE issue_date IS NOT NULL" for c in LOAN_FEATURE_COLUMNS)}),
clean AS (SELECT feature, CASE WHEN issue_date >= DATE '2024-01-01' THEN CAST(date_trunc('quarter', issue_date) AS DATE) END AS quarter,
                 CASE WHEN NOT isnan(v) THEN v END AS v FROM long),
ranked AS (SELECT feature, v, count(*) OVER (PARTITION BY feature ORDER BY v) AS upto, count(*) OVER (PARTITION BY feature) AS n
           FROM clean WHERE quarter IS NULL AND v IS NOT NULL),
edges AS (SELECT DISTINCT feature, min(v) AS edge FROM ranked, range(1, 10) t(k) WHERE upto * 10 >= k * n GROUP BY feature, k),
lists AS (SELECT feature, list(edge) AS edges FROM edges GROUP BY feature),
binned AS (SELECT c.feature, quarter, CASE WHEN v IS NULL THEN -1 ELSE len(list_filter(coalesce(edges, []), lambda e: e < v)) END AS bin
           FROM clean c LEFT JOIN lists USING (feature)),
sizes AS (SELECT feature, quarter, count(*) AS n FROM binned GROUP BY ALL),
counts AS (SELECT feature, quarter, bin, count(*) AS c FROM binned GROUP BY ALL),
grid AS (SELECT s.feature, s.quarter, s.n, o.n AS old_n, k AS bin FROM sizes s LEFT JOIN sizes o ON o.feature = s.feature AND o.quarter IS NULL, range(-1, 10) t(k)
         WHERE s.quarter IS NOT NULL),
shares AS (SELECT g.feature, g.quarter, g.n, g.old_n, greatest(coalesce(a.c, 0) / g.n, 0.0001) AS q, greatest(coalesce(b.c, 0) / g.old_n, 0.0001) AS b
           FROM grid g LEFT JOIN counts a ON a.feature = g.feature AND a.quarter = g.quarter AND a.bin = g.bin
           LEFT JOIN counts b ON b.feature = g.feature AND b.quarter IS NULL AND b.bin = g.bin)
SELECT feature, quarter, n AS num_rows, CASE WHEN old_n > 0 THEN sum((q - b) * ln(q / b)) END AS psi FROM shares GROUP BY feature, quarter, n, old_n
"""
