"""Evaluation of stored or fresh predictions: confusion counts, reports and curves.

Everything starts from one aggregation to the distinct (group, label,
prediction) or (group, score) level, so the work after it is proportional to
the number of classes or distinct scores, not rows. Curves need running
totals over scores in order; those come from
:func:`creditflow.operators.profile.global_running_sum`, which never puts a
whole group's scores into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.operators.profile import global_running_sum
from creditflow.operators.ranking import join_group_values

_GROUP = "__all"


def _groups(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return df, list(by)
    return df.withColumn(_GROUP, F.lit(0)), [_GROUP]


def _drop_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df if by else df.drop(_GROUP)


def _safe(num, den):
    """num / den, 0 when the divisor is 0."""
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def confusion_matrix(
    df: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Counts of each (actual, predicted) pair, zero cells included.

    Rows with a NULL label are left out. The classes of a group are the
    distinct values in its label and prediction columns.
    """
    d, keys = _groups(df.filter(F.col(label).isNotNull()), by)
    counts = d.groupBy(*keys, F.col(label).alias("actual"), F.col(prediction).alias("predicted")).agg(
        F.count(F.lit(1)).alias("num_rows")
    )
    classes = (
        counts.select(*keys, F.col("actual").alias("c"))
        .unionByName(counts.select(*keys, F.col("predicted").alias("c")))
        .filter(F.col("c").isNotNull())
        .distinct()
    )
    grid = classes.withColumnRenamed("c", "actual").join(classes.withColumnRenamed("c", "predicted"), keys)
    out = grid.join(counts, [*keys, "actual", "predicted"], "left").select(
        *keys, "actual", "predicted", F.coalesce("num_rows", F.lit(0)).cast("bigint").alias("num_rows")
    )
    return _drop_group(out, by)


def classification_report(
    df: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages.

    Rows: one per class (its value as text), ``'macro avg'``, ``'weighted
    avg'`` and ``'accuracy'`` (F1 holds the accuracy; precision and recall are
    NULL). Any 0/0 is 0.
    """
    cm, keys = _groups(confusion_matrix(df, label, prediction, by), by)
    per_class = (
        cm.groupBy(*keys, F.col("actual").alias("c")).agg(
            F.sum("num_rows").alias("support"),
            F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("num_rows"))).alias("tp"),
        )
        .join(
            cm.groupBy(*keys, F.col("predicted").alias("c")).agg(F.sum("num_rows").alias("predicted_n")),
            [*keys, "c"],
        )
    )
    p = _safe(F.col("tp"), F.col("predicted_n"))
    r = _safe(F.col("tp"), F.col("support"))
    per_class = per_class.select(
        *keys, F.col("c").cast("string").alias("class"), p.alias("precision"), r.alias("recall"),
        F.col("support").cast("bigint").alias("support"), "tp",
    ).withColumn("f1", _safe(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    totals = per_class.groupBy(*keys).agg(
        F.sum("support").cast("bigint").alias("n"),
        F.sum("tp").alias("correct"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    cols = ["class", "precision", "recall", "f1", "support"]
    macro = totals.select(*keys, F.lit("macro avg").alias("class"), F.col("mp").alias("precision"),
                          F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").alias("support"))
    weighted = totals.select(*keys, F.lit("weighted avg").alias("class"),
                             _safe(F.col("wp"), F.col("n")).alias("precision"),
                             _safe(F.col("wr"), F.col("n")).alias("recall"),
                             _safe(F.col("wf"), F.col("n")).alias("f1"), F.col("n").alias("support"))
    accuracy = totals.select(*keys, F.lit("accuracy").alias("class"), F.lit(None).cast("double").alias("precision"),
                             F.lit(None).cast("double").alias("recall"),
                             _safe(F.col("correct"), F.col("n")).alias("f1"), F.col("n").alias("support"))
    out = per_class.select(*keys, *cols).unionByName(macro).unionByName(weighted).unionByName(accuracy)
    return _drop_group(out, by)


def score_curve(df: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()) -> DataFrame:
    """Cumulative counts at every distinct score, highest first.

    Scored rows have label 0 or 1 and a non-NULL score; label 1 is positive.
    Returns per group and distinct score: ``pos``/``neg`` at that score,
    ``tp``/``fp`` with score >= it and the group totals ``P``/``N``.
    """
    d, keys = _groups(df, by)
    scored = d.filter(F.col(label).isin(0, 1) & F.col(score).isNotNull())
    per_score = scored.groupBy(*keys, F.col(score).alias("threshold")).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("pos"),
        F.count(F.when(F.col(label) == 0, 1)).alias("neg"),
    )
    order = [*keys, "__neg_threshold"]
    ordered = per_score.withColumn("__neg_threshold", -F.col("threshold"))
    with_fp = global_running_sum(ordered, order, ["pos", "neg"], ["__tp", "__fp"])
    starts = with_fp.groupBy(*keys).agg(
        F.min(F.col("__tp") - F.col("pos")).alias("__tp0"),
        F.min(F.col("__fp") - F.col("neg")).alias("__fp0"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    out = join_group_values(with_fp, starts, keys).select(
        *keys, "threshold", "pos", "neg",
        (F.col("__tp") - F.col("__tp0")).alias("tp"),
        (F.col("__fp") - F.col("__fp0")).alias("fp"),
        "P", "N",
    )
    return _drop_group(out, by)


def threshold_curve(df: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()) -> DataFrame:
    """Confusion counts, precision and recall at every distinct score taken as threshold."""
    c = score_curve(df, label, score, by)
    return c.select(
        *by, "threshold",
        F.col("tp").cast("bigint").alias("tp"), F.col("fp").cast("bigint").alias("fp"),
        (F.col("P") - F.col("tp")).cast("bigint").alias("fn"),
        (F.col("N") - F.col("fp")).cast("bigint").alias("tn"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("recall"),
    )


def curve_areas(df: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC (ties count half) and trapezoid PR AUC per group.

    ROC AUC is the share of (positive, negative) pairs where the positive
    scores higher, NULL with one class. The PR curve joins the points at each
    distinct score (descending), starting at recall 0 with the first point's
    precision; NULL without positives.
    """
    c, keys = _groups(score_curve(df, label, score, by), by)
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    tp_prev = F.col("tp") - F.col("pos")
    fp_prev = F.col("fp") - F.col("neg")
    prec_prev = F.when(tp_prev + fp_prev > 0, tp_prev / (tp_prev + fp_prev)).otherwise(prec)
    pos = F.col("pos").cast("double")  # products of two counts don't fit into 64 bits
    pieces = c.select(
        *keys, "P", "N",
        (pos * (F.col("N") - F.col("fp")) + F.lit(0.5) * pos * F.col("neg")).alias("roc_part"),
        (pos * (prec + prec_prev) / F.lit(2.0)).alias("pr_part"),
    )
    out = pieces.groupBy(*keys).agg(
        F.max("P").cast("bigint").alias("positives"),
        F.max("N").cast("bigint").alias("negatives"),
        F.sum("roc_part").alias("__roc"),
        F.sum("pr_part").alias("__pr"),
    ).select(
        *keys, "positives", "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("__roc") / F.col("positives") / F.col("negatives")).alias("roc_auc"),
        F.when(F.col("positives") > 0, F.col("__pr") / F.col("positives")).alias("pr_auc"),
    )
    return _drop_group(out, by)


def scorecard(
    df: DataFrame, label: str = "label", score: str = "score", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """One summary row per group over scored rows: size, accuracy, class-1 precision/recall/F1, AUCs."""
    d, keys = _groups(df.filter(F.col(label).isin(0, 1) & F.col(score).isNotNull()), by)
    base = d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count(F.when(F.col(label) == 1, 1)).alias("positives"),
        F.count(F.when(F.col(label) == F.col(prediction), 1)).alias("correct"),
        F.count(F.when((F.col(label) == 1) & (F.col(prediction) == 1), 1)).alias("tp1"),
        F.count(F.when(F.col(prediction) == 1, 1)).alias("pred1"),
    )
    p = _safe(F.col("tp1"), F.col("pred1"))
    r = _safe(F.col("tp1"), F.col("positives"))
    base = base.select(
        *keys, "num_rows", "positives",
        (F.col("correct") / F.col("num_rows")).alias("accuracy"),
        p.alias("precision"), r.alias("recall"),
    ).withColumn("f1", _safe(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    areas = curve_areas(d, label, score, keys).select(*keys, "roc_auc", "pr_auc")
    out = base.join(areas, keys, "left")
    return _drop_group(out, by)


def mean_squared_error(df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: the mean of ``(label - prediction)^2`` and the row count."""
    return df.agg(
        F.avg(F.pow(F.col(label) - F.col(prediction), 2)).alias("mse"),
        F.count(F.lit(1)).alias("rows"),
    )
