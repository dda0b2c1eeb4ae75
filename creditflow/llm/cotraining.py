"""A quality classifier by co-training.

One classifier sees a document's text, the other its metadata. Over some
rounds each labels the documents that it is sure of for the other one, among
all documents. These labels also count in the mean label of each metadata value,
so that values without any given label are learnt about. Both views are then
calibrated together on labelled documents kept aside, and score all documents.
Given labels are sampled; the models are fitted on all rows, by sums per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm.logistic import fit_logistic
from creditflow.llm.tables import if_small, stored
from creditflow.sources.tables import read_table

#: At most about so many given labels are learnt from.
SAMPLE = 20_000
ROUNDS = 3
SURE = 0.98
PRIOR = 20.0
#: A document's metadata count by the labels of the other folds, so that they never tell its own.
FOLDS = 4
_WORD = r"[\x20\x09-\x0D]+"


def text_view(text: str = "text") -> list[Column]:
    """Shares that describe a text's content, whatever its length; 0 for a text without words."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(whole, _WORD), "")
    size, chars = F.greatest(F.size(words), F.lit(1)), F.greatest(F.length(whole), F.lit(1))
    share = lambda pattern: F.length(F.regexp_replace(whole, pattern, "")) / chars
    return [
        (F.size(F.array_distinct(words)) / F.sqrt(size)).alias("distinct"),
        (F.size(F.array_distinct(words)) / size).alias("distinct_share"),
        share("[^A-Z]+").alias("capitals"),
        share(r"[^#*$%&|<>]+").alias("symbols"),
        share(r"[^!?]+").alias("shouts"),
        share("[^0-9]+").alias("digits"),
        share(r"[^.,;:]+").alias("stops"),
        (chars / size).alias("word_length"),
        F.log1p(size).alias("length"),
    ]


def fit_all(rows: DataFrame, x: list[str], y: str, start: np.ndarray | None = None, steps: int = 50) -> np.ndarray:
    """What :func:`fit_logistic` gives for the columns ``x`` of all rows whose ``y`` isn't NULL.

    Each Newton step adds up the derivatives of all tasks. ``start``: weights to begin with.
    """
    rows, size = rows.filter(F.col(y).isNotNull()).select(*x, y), len(x) + 1
    sums = rows.agg(F.count(F.lit(1)), F.sum(y), F.min(y), F.max(y), *[F.avg(c) for c in x], *[F.stddev_pop(c) for c in x]).first()
    if not sums[0] or sums[2] == sums[3]:
        share = ((sums[1] or 0.0) + 0.5) / (sums[0] + 1)
        return np.append(np.zeros(len(x)), np.log(share / (1 - share)))
    mean, scale = np.array(sums[4 : 3 + size], float), np.array(sums[3 + size :], float)
    scale[scale < 1e-12] = 1.0
    penalty = np.diag(np.append(np.ones(len(x)), 1e-6))
    w = np.zeros(size) if start is None else np.append(start[:-1] * scale, start[-1] + start[:-1] @ mean)
    for _ in range(steps):

        def derivatives(batches: Iterator[pa.RecordBatch], w: np.ndarray = w) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size, size + 1))
            for batch in batches:
                columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
                z = np.column_stack([(np.column_stack(columns[:-1]) - mean) / scale, np.ones(len(columns[-1]))])
                p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
                total += np.column_stack([(z * (p * (1 - p))[:, None]).T @ z, z.T @ (columns[-1] - p)])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["i", "v"])

        found = rows.mapInArrow(derivatives, "i long, v double").groupBy("i").agg(F.sum("v")).collect()
        total = np.array([v for _, v in sorted(found)]).reshape(size, size + 1)
        step = np.linalg.solve(total[:, :-1] + penalty, total[:, -1] - penalty @ w)
        w = w + step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-4:
            break
    return np.append(w[:-1] / scale, w[-1] - (w[:-1] * mean / scale).sum())


def _sure(logit: Column) -> Column:
    """The label that a view gives a document, or NULL where it isn't sure."""
    p = _sigmoid(logit)
    return F.when(p >= SURE, 1.0).when(p <= 1 - SURE, 0.0)


def _with_means(rows: DataFrame, meta: tuple[str, ...], label: str, mean: float) -> DataFrame:
    """Add for each metadata column the mean ``label`` of the row's value in the other folds, as ``__m0``, ``__m1``, ..."""
    for j, c in enumerate(meta):
        inside = [F.when(F.col("__fold") == k, F.col(label)) for k in range(FOLDS)]
        sums = rows.filter(F.col(label).isNotNull() & F.col(c).isNotNull()).groupBy(F.col(c).alias("__v")).agg(
            F.count(label).alias("__n"), F.sum(label).alias("__s"),
            F.array(*[F.count(x) for x in inside]).alias("__ns"), F.array(*[F.coalesce(F.sum(x), F.lit(0.0)) for x in inside]).alias("__ss"),
        )
        n, total = F.col("__n") - F.get("__ns", F.col("__fold")), F.col("__s") - F.get("__ss", F.col("__fold"))
        joined = rows.join(if_small(stored(sums, "label-means")), F.col(c) == F.col("__v"), "left")
        value = F.coalesce((total + PRIOR * mean) / (n + PRIOR), F.lit(mean))
        rows = joined.withColumn(f"__m{j}", value).drop("__v", "__n", "__s", "__ns", "__ss")
    return rows


def _linear(columns: list[Column], weights: np.ndarray) -> Column:
    out = F.lit(float(weights[-1]))
    for c, w in zip(columns, weights[:-1], strict=True):
        out = out + c * F.lit(float(w))
    return out


def _sigmoid(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality", meta: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """Per document: its id, ``text_score``, ``meta_score``, ``score`` (the probability of label 1) and ``kept``.

    ``kept`` is ``score`` >= 0.5. The metadata columns count by the mean label
    of their values, shrunk to the overall mean, which also stands for NULL
    and for values without labels. Documents whose id or label is NULL are
    scored but not learnt from. Without labels of both kinds all get the same score.
    """
    view = text_view(text)
    names = [f"__t{i}" for i in range(len(view))]
    features = stored(docs.select(id_column, *meta, *[c.cast("double").alias(n) for c, n in zip(view, names, strict=True)]), "quality-features")
    known = labels.select(id_column, F.col(label).cast("double").alias("__y")).dropna()
    draw = lambda n, salt: F.pmod(F.xxhash64(F.col(id_column), F.lit(salt)), F.lit(1_000_000)) < int(min(1.0, SAMPLE / max(n, 1)) * 1_000_000)
    sample = known.filter(draw(known.count(), "labelled"))
    sample = stored(sample.groupBy(id_column).agg(F.avg("__y").alias("__y")), "quality-labels")
    part = lambda salt: F.pmod(F.xxhash64(F.col(id_column), F.lit(salt)), F.lit(FOLDS)).cast("int")
    rows = features.join(F.broadcast(sample), id_column, "left").withColumns({"__aside": part("aside") == 0, "__fold": part("fold")})
    given = F.when(~F.col("__aside"), F.col("__y"))
    n, total = sample.agg(F.count("__y"), F.coalesce(F.sum("__y"), F.lit(0.0))).first()
    mean = float((total + 0.5) / (n + 1))

    bounded = lambda x: F.greatest(F.lit(-30.0), F.least(F.lit(30.0), x))
    means = [f"__m{j}" for j in range(len(meta))]
    by_text = by_meta = None
    scored = rows.withColumn("__b", F.lit(0.0))
    for _ in range(ROUNDS + 1):
        by_text = fit_all(scored.withColumn("__l", F.coalesce(given, _sure(F.col("__b")))), names, "__l", by_text)
        labelled = rows.withColumn("__a", bounded(_linear([F.col(c) for c in names], by_text)))
        labelled = labelled.withColumn("__l", F.coalesce(given, _sure(F.col("__a"))))
        viewed = stored(_with_means(labelled, meta, "__l", mean), "quality-views")
        by_meta = fit_all(viewed, means, "__l", by_meta)
        scored = viewed.withColumn("__b", bounded(_linear([F.col(c) for c in means], by_meta)))

    aside = scored.filter(F.col("__aside") & F.col("__y").isNotNull()).select("__a", "__b", "__y").collect()  # of the sample
    combined = fit_logistic(np.array([r[:2] for r in aside], float).reshape(len(aside), 2), np.array([r[2] for r in aside], float))
    score = _sigmoid(_linear([F.col("__a"), F.col("__b")], combined))
    return scored.select(id_column, _sigmoid(F.col("__a")).alias("text_score"), _sigmoid(F.col("__b")).alias("meta_score"), score.alias("score"), (score >= 0.5).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents; the labels of every fifth document, by the CRC-32 of its id, aren't learnt from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").filter(~held_out)
    return quality(read_table(spark, tables_dir, "documents"), labels).withColumn("held_out", held_out)
