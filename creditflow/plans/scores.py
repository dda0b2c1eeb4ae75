"""Reports over the stored scores of earlier model versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.operators.isotonic import isotonic_rates
from creditflow.operators import metrics
from creditflow.sources.tables import read_table

BY_VERSION = ("model_version",)


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loan_scores")


def confusion_matrix_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual/predicted pair counts per model version, zero cells included."""
    return metrics.confusion_matrix(_scores(spark, tables_dir), by=BY_VERSION)


def roc_auc_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC per model version, ties counting half."""
    return metrics.curve_areas(_scores(spark, tables_dir), by=BY_VERSION).select(
        "model_version", "positives", "negatives", "roc_auc"
    )


def score_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores, their mean, labelled rows and exact ROC AUC per model version and month of scoring (UTC)."""
    at = F.to_utc_timestamp("scored_at", F.current_timezone())
    keys = ["model_version", "month"]
    scores = read_table(spark, tables_dir, "loan_scores").withColumn("month", F.to_date(F.date_trunc("month", at)))
    counts = F.col("score").isNotNull() & ~F.isnan("score")
    totals = scores.groupBy(*keys).agg(
        F.count(F.when(counts, 1)).alias("num_scores"), F.avg(F.when(counts, F.col("score"))).alias("mean_score"),
        F.count(F.when(counts & (F.col("label") == 1), 1)).alias("positives"),
        F.count(F.when(counts & (F.col("label") == 0), 1)).alias("negatives"),
    )
    areas = metrics.curve_areas(scores.filter(counts & F.col("label").isin(0, 1)), by=keys).select(*keys, "roc_auc")
    return totals.join(areas, keys, "left").select(*keys, "num_scores", "mean_score", "positives", "negatives", "roc_auc")


def pr_auc_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trapezoid area under the precision-recall curve per model version."""
    return metrics.curve_areas(_scores(spark, tables_dir), by=BY_VERSION).select(
        "model_version", "positives", "pr_auc"
    )


def classification_report_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages, per model version."""
    return metrics.classification_report(_scores(spark, tables_dir), by=BY_VERSION)


def threshold_curve_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, precision and recall at every distinct score, per model version."""
    return metrics.threshold_curve(_scores(spark, tables_dir), by=BY_VERSION)


def model_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per model version."""
    return metrics.scorecard(_scores(spark, tables_dir), by=BY_VERSION).select(
        "model_version", F.col("num_rows").cast("bigint"), F.col("positives").cast("bigint"),
        "accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc",
    )


def calibrate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model version's distinct scores as default probabilities that rise with the score and match the outcomes."""
    return isotonic_rates(read_table(spark, tables_dir, "loan_scores"), "label", "score", "model_version")


# ----------------------------------------------------------------- result SQL (DuckDB)

CONFUSION_MATRIX_SQL = """
WITH s AS (SELECT * FROM loan_scores WHERE label IS NOT NULL),
c AS (SELECT DISTINCT model_version, label AS k FROM s
      UNION SELECT DISTINCT model_version, prediction FROM s),
n AS (SELECT model_version, label, prediction, count(*) AS num_rows FROM s GROUP BY ALL)
SELECT a.model_version, a.k AS actual, p.k AS predicted, coalesce(n.num_rows, 0) AS num_rows
FROM c AS a JOIN c AS p ON a.model_version = p.model_version
LEFT JOIN n ON n.model_version = a.model_version AND n.label = a.k AND n.prediction = p.k
WHERE a.k IS NOT NULL AND p.k IS NOT NULL
"""

_CURVE_SQL = """
WITH s AS (SELECT model_version, score, label FROM loan_scores WHERE label IN (0, 1) AND score IS NOT NULL),
per AS (SELECT model_version, score, count(*) FILTER (WHERE label = 1) AS pos,
               count(*) FILTER (WHERE label = 0) AS neg FROM s GROUP BY ALL),
cum AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
               sum(pos) OVER (PARTITION BY model_version) AS P,
               sum(neg) OVER (PARTITION BY model_version) AS N
        FROM per WINDOW w AS (PARTITION BY model_version ORDER BY score DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
pts AS (SELECT *, tp / (tp + fp) AS prec,
               CASE WHEN tp - pos + fp - neg > 0 THEN (tp - pos) / (tp - pos + fp - neg)
                    ELSE tp / (tp + fp) END AS prec_prev
        FROM cum),
areas AS (SELECT model_version, CAST(max(P) AS BIGINT) AS positives, CAST(max(N) AS BIGINT) AS negatives,
                 CASE WHEN max(P) > 0 AND max(N) > 0
                      THEN sum(pos * (N - fp) + 0.5 * pos * neg) / (max(P) * max(N)) END AS roc_auc,
                 CASE WHEN max(P) > 0 THEN sum(pos * (prec + prec_prev) / 2) / max(P) END AS pr_auc
          FROM pts GROUP BY model_version)
"""

ROC_AUC_BY_MODEL_SQL = _CURVE_SQL + "SELECT model_version, positives, negatives, roc_auc FROM areas"

PR_AUC_BY_MODEL_SQL = _CURVE_SQL + "SELECT model_version, positives, pr_auc FROM areas"

THRESHOLD_CURVE_SQL = """
WITH s AS (SELECT model_version, score, label FROM loan_scores WHERE label IN (0, 1) AND score IS NOT NULL),
t AS (SELECT DISTINCT model_version, score FROM s)
SELECT t.model_version, t.score AS threshold,
       count(*) FILTER (WHERE s.label = 1 AND s.score >= t.score) AS tp,
       count(*) FILTER (WHERE s.label = 0 AND s.score >= t.score) AS fp,
       count(*) FILTER (WHERE s.label = 1 AND s.score < t.score) AS fn,
       count(*) FILTER (WHERE s.label = 0 AND s.score < t.score) AS tn,
       (count(*) FILTER (WHERE s.label = 1 AND s.score >= t.score))
         / (count(*) FILTER (WHERE s.score >= t.score)) AS precision,
       CASE WHEN count(*) FILTER (WHERE s.label = 1) > 0 THEN
         (count(*) FILTER (WHERE s.label = 1 AND s.score >= t.score))
           / (count(*) FILTER (WHERE s.label = 1)) END AS recall
FROM t JOIN s ON s.model_version = t.model_version
GROUP BY t.model_version, t.score
"""

CLASSIFICATION_REPORT_SQL = """
WITH cm AS (""" + CONFUSION_MATRIX_SQL + """),
pc AS (SELECT model_version, actual AS c, sum(num_rows) AS support,
              sum(num_rows) FILTER (WHERE actual = predicted) AS tp
       FROM cm GROUP BY ALL),
pp AS (SELECT model_version, predicted AS c, sum(num_rows) AS pred_n FROM cm GROUP BY ALL),
k AS (SELECT pc.model_version, CAST(pc.c AS VARCHAR) AS class,
             CASE WHEN pred_n > 0 THEN tp / pred_n ELSE 0 END AS precision,
             CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall,
             support, tp
      FROM pc JOIN pp ON pc.model_version = pp.model_version AND pc.c = pp.c),
k2 AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
                      ELSE 0 END AS f1 FROM k),
t AS (SELECT model_version, sum(support) AS n, sum(tp) AS correct, avg(precision) AS mp, avg(recall) AS mr,
             avg(f1) AS mf, sum(precision * support) AS wp, sum(recall * support) AS wr,
             sum(f1 * support) AS wf FROM k2 GROUP BY ALL)
SELECT model_version, class, precision, recall, f1, CAST(support AS BIGINT) AS support FROM k2
UNION ALL SELECT model_version, 'macro avg', mp, mr, mf, CAST(n AS BIGINT) FROM t
UNION ALL SELECT model_version, 'weighted avg', wp / n, wr / n, wf / n, CAST(n AS BIGINT) FROM t
UNION ALL SELECT model_version, 'accuracy', NULL, NULL, correct / n, CAST(n AS BIGINT) FROM t
"""

MODEL_SCORECARD_SQL = _CURVE_SQL + """,
b AS (SELECT model_version, count(*) AS num_rows, count(*) FILTER (WHERE label = 1) AS positives,
             count(*) FILTER (WHERE label = prediction) / count(*) AS accuracy,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp1,
             count(*) FILTER (WHERE prediction = 1) AS pred1
      FROM loan_scores WHERE label IN (0, 1) AND score IS NOT NULL GROUP BY ALL),
c AS (SELECT *, CASE WHEN pred1 > 0 THEN tp1 / pred1 ELSE 0 END AS precision,
             CASE WHEN positives > 0 THEN tp1 / positives ELSE 0 END AS recall FROM b)
SELECT c.model_version, num_rows, c.positives, accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
       roc_auc, pr_auc
FROM c JOIN areas ON c.model_version = areas.model_version
"""

SCORE_DRIFT_BY_MONTH_SQL = """
WITH s AS (SELECT model_version, CAST(date_trunc('month', scored_at AT TIME ZONE 'UTC') AS DATE) AS month, label,
                  CASE WHEN NOT isnan(score) THEN score END AS score FROM loan_scores),
r AS (SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY model_version, month, score) - 1) / 2 AS place
      FROM s WHERE score IS NOT NULL AND label IN (0, 1) WINDOW w AS (PARTITION BY model_version, month ORDER BY score)),
a AS (SELECT model_version, month, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n,
             sum(place) FILTER (WHERE label = 1) AS places FROM r GROUP BY ALL)
SELECT s.model_version, s.month, count(s.score) AS num_scores, avg(s.score) AS mean_score,
       count(s.score) FILTER (WHERE label = 1) AS positives, count(s.score) FILTER (WHERE label = 0) AS negatives,
       CASE WHEN any_value(p) > 0 AND any_value(n) > 0 THEN (any_value(places) - any_value(p) * (any_value(p) + 1) / 2) / any_value(p) / any_value(n) END AS roc_auc
FROM s LEFT JOIN a ON a.model_version = s.model_version AND a.month = s.month GROUP BY ALL
"""

#: The greatest lower mean: of all runs of scores that start at or below a score, each at its least favourable end.
CALIBRATE_SCORES_SQL = """
WITH c AS (SELECT model_version, score + 0.0 AS score, count(*) AS n, count(*) FILTER (WHERE label = 1) AS d,
                  row_number() OVER (PARTITION BY model_version ORDER BY score + 0.0) AS i
           FROM loan_scores WHERE label IN (0, 1) AND score IS NOT NULL AND NOT isnan(score) GROUP BY model_version, score + 0.0),
s AS (SELECT *, sum(n) OVER w AS cn, sum(d) OVER w AS cd FROM c WINDOW w AS (PARTITION BY model_version ORDER BY i)),
m AS (SELECT a.model_version, a.i AS a, b.i AS b, (b.cd - a.cd + a.d) / (b.cn - a.cn + a.n) AS mean
      FROM s AS a JOIN s AS b ON a.model_version = b.model_version AND a.i <= b.i),
low AS (SELECT s.model_version, s.i, m.a, min(m.mean) AS mean FROM s JOIN m ON m.model_version = s.model_version AND m.a <= s.i AND m.b >= s.i GROUP BY ALL)
SELECT s.model_version, s.score, s.n AS num_scores, s.d AS num_defaults, max(low.mean) AS calibrated
FROM s JOIN low ON low.model_version = s.model_version AND low.i = s.i GROUP BY ALL
"""
