"""Modelling jobs: default classifiers, cross-validation, batch scoring and rate regression.

Every job trains on Spark with MLlib, evaluates with the distributed metrics
of :mod:`creditflow.operators.metrics` and stores a ``PipelineModel`` that
carries its purpose encoding, so a stored model scores raw loan rows.
"""

from __future__ import annotations

import random
import statistics
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.operators.categories import CategoryEncoder
from creditflow.operators.clean import drop_incomplete
from creditflow.operators.encode import column_stats
from creditflow.operators.latest import latest_loan_state
from creditflow.operators.metrics import classification_report, curve_areas, mean_squared_error
from creditflow.operators.models import (
    balanced_weights,
    fit_forest,
    fit_linear,
    fit_logistic,
    forest_pipeline,
    linear_terms,
    load_model,
    save_model,
    score,
    smaller_forest,
    without_summary,
)
from creditflow.operators.neighbours import approximate_knn, exact_knn, most_frequent_near, smote
from creditflow.operators.profile import column_info, describe
from creditflow.operators.ranking import global_position
from creditflow.operators.sampling import (
    DEFAULT_SEED,
    oversample_minority,
    random_split,
    stratified_folds,
    stratified_split,
)
from creditflow.plans.model_data import LABEL, model_rows
from creditflow.plans.schemas import LOAN_FEATURE_COLUMNS, RATE_FEATURE_COLUMNS
from creditflow.sources.csv import scan_csv_infer
from creditflow.sources.tables import read_table, run_dir

#: Trees, greatest depth and fewest training rows in a leaf.
Point = tuple[int, int, int]
SMALL_GRID = [(t, d, 1) for t in (50, 100, 200) for d in (5, 10)]
LARGE_GRID = list(product((50, 100, 200), (4, 6, 8, 10), (1, 10, 50)))

REPORT_CLASSES = ("0", "1", "macro avg", "weighted avg")


def report_rows(spark: SparkSession, scored: DataFrame, label: str = LABEL, auc: bool = False) -> DataFrame:
    """Long-form hold-out report: ``(metric, class, value)``.

    precision, recall, f1 and support for classes '0', '1', 'macro avg' and
    'weighted avg'; accuracy for class 'all'; with ``auc`` also roc_auc
    (class 'all') from the class-1 probability.
    """
    cols = [label, "prediction"] + (["probability_1"] if auc else [])
    # score once: the report reads the scored rows several times
    scored = scored.select(*cols).checkpoint(eager=True)
    rep = classification_report(scored, label, "prediction")
    parts = []
    for metric in ("precision", "recall", "f1", "support"):
        parts.append(rep.filter(F.col("class").isin(*REPORT_CLASSES)).select(
            F.lit(metric).alias("metric"), "class", F.col(metric).cast("double").alias("value")
        ))
    parts.append(rep.filter(F.col("class") == "accuracy").select(
        F.lit("accuracy").alias("metric"), F.lit("all").alias("class"), F.col("f1").alias("value")
    ))
    if auc:
        parts.append(curve_areas(scored, label, "probability_1").select(
            F.lit("roc_auc").alias("metric"), F.lit("all").alias("class"), F.col("roc_auc").alias("value")
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stored_rows(loans: DataFrame) -> tuple[DataFrame, CategoryEncoder]:
    """The model rows, cleaned once and stored, and the encoder of their purposes."""
    rows = model_rows(loans).checkpoint()
    return rows, CategoryEncoder.fit_on(rows, "purpose", "purpose_vector")


# ----------------------------------------------------------------- classifiers


def run_classify_oversampled(
    spark: SparkSession, loans: DataFrame, model_uri: str, seed: int = DEFAULT_SEED, num_trees: int = 100,
    max_depth: int = 10,
) -> DataFrame:
    """Encode purpose, oversample defaults to parity, split 60/40, fit a forest, report, store.

    As in the original job the classes are balanced before the split, so
    copies of one defaulted loan can land on both sides.
    """
    rows, encoder = _stored_rows(loans)
    balanced = oversample_minority(rows, LABEL, seed, minority=1, majority=0)
    key = [*rows.columns, "draw"]
    split = random_split(balanced, 0.4, seed, key=key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = split.filter(F.col("split") == "train")
        test = split.filter(F.col("split") == "test")
        model = fit_forest(train, LOAN_FEATURE_COLUMNS, encoder, LABEL, num_trees, max_depth, seed)
        save_model(model, model_uri)
        report = _materialize(report_rows(spark, score(model, test)))
    finally:
        split.unpersist()
    return report


def _materialize(df: DataFrame) -> DataFrame:
    """Compute a small result once and keep it, so later reads do not refit or rescore."""
    return df.checkpoint(eager=True)


def _fit_and_report(
    spark: SparkSession, loans: DataFrame, model_uri: str, seed: int, fit: Callable[[DataFrame, CategoryEncoder], PipelineModel]
) -> DataFrame:
    """Split the model rows 60/40 by class, ``fit`` the weighted training rows, store the model, report the test rows."""
    rows, encoder = _stored_rows(loans)
    split = stratified_split(rows, LABEL, 0.4, seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = balanced_weights(split.filter(F.col("split") == "train"), LABEL)
        model = fit(train, encoder)
        save_model(model, model_uri)
        return _materialize(report_rows(spark, score(model, split.filter(F.col("split") == "test")), auc=True))
    finally:
        split.unpersist()


def run_classify_weighted(
    spark: SparkSession, loans: DataFrame, model_uri: str, seed: int = DEFAULT_SEED, num_trees: int = 200,
    max_depth: int = 10,
) -> DataFrame:
    """Stratified 60/40 split, balanced class weights, forest, report with ROC AUC, stored model."""
    fit = lambda train, encoder: fit_forest(train, LOAN_FEATURE_COLUMNS, encoder, LABEL, num_trees, max_depth, seed, weight="weight")
    return _fit_and_report(spark, loans, model_uri, seed, fit)


def run_classify_logistic(spark: SparkSession, loans: DataFrame, model_uri: str, seed: int = DEFAULT_SEED, penalty: float = 0.001) -> DataFrame:
    """The rows, split and weights of :func:`run_classify_weighted`, and a logistic regression on standardised features.

    It is the baseline that the forest has to beat. Means and deviations come
    from the training rows alone and are stored with the model.
    """
    fit = lambda train, encoder: fit_logistic(train, LOAN_FEATURE_COLUMNS, encoder, LABEL, "weight", penalty)
    return _fit_and_report(spark, loans, model_uri, seed, fit)


def permuted_auc(model: PipelineModel, test: DataFrame, columns: Sequence[str], seed: int = DEFAULT_SEED) -> dict[str | None, float | None]:
    """ROC AUC on ``test`` as it is (key None), and with the values of each column exchanged at random.

    In a random order of all rows each row takes the value of the next one, so a column keeps
    exactly its values. All variants are scored in one pass.
    """
    rows = global_position(test.select(LABEL, *columns), [F.xxhash64(F.lit(seed), *columns), *columns, LABEL], "__row").checkpoint()
    n = rows.count()
    following = rows.select((F.pmod(F.col("__row") - 2, F.lit(max(n, 1))) + 1).alias("__row"), F.struct(*columns).alias("__next"))
    variants = rows.join(following, "__row").withColumn("__column", F.explode(F.array(F.lit(""), *[F.lit(c) for c in columns])))
    changed = variants.select(
        LABEL, "__column", *[F.when(F.col("__column") == c, F.col("__next")[c]).otherwise(F.col(c)).alias(c) for c in columns]
    )
    areas = curve_areas(score(model, changed), LABEL, "probability_1", by=["__column"]).collect()
    return {r["__column"] or None: r["roc_auc"] for r in areas}


def run_feature_importance(
    spark: SparkSession, loans: DataFrame, model_uri: str, seed: int = DEFAULT_SEED, num_trees: int = 200, max_depth: int = 10
) -> DataFrame:
    """Fit and store the weighted classifier, and rank its input columns by the ROC AUC that it loses without them."""
    rows, encoder = _stored_rows(loans)
    split = stratified_split(rows, LABEL, 0.4, seed).persist(StorageLevel.MEMORY_AND_DISK)
    columns = [*LOAN_FEATURE_COLUMNS, "purpose"]
    try:
        train = balanced_weights(split.filter("split = 'train'"), LABEL)
        model = fit_forest(train, LOAN_FEATURE_COLUMNS, encoder, LABEL, num_trees, max_depth, seed, weight="weight")
        save_model(model, model_uri)
        areas = permuted_auc(model, split.filter("split = 'test'"), columns, seed)
    finally:
        split.unpersist()
    base = areas.get(None)
    drops = {c: None if base is None or areas[c] is None else base - areas[c] for c in columns}
    ranked = sorted(columns, key=lambda c: (drops[c] is None, -(drops[c] or 0.0), c))
    return spark.createDataFrame(
        [(c, base, drops[c], i) for i, c in enumerate(ranked, 1)], "feature string, baseline_auc double, auc_drop double, rank int"
    )


def _synthetic_defaults(train: DataFrame, k: int, seed: int, approximate: bool) -> DataFrame:
    """New defaulted loans that level the classes of ``train``, each between two close ones.

    Two purposes are as far apart as their indicator vectors.
    """
    columns = [c for c in train.columns if c not in LOAN_FEATURE_COLUMNS]
    minority = global_position(
        train.filter(F.col(LABEL) == 1), [F.xxhash64(*train.columns), *LOAN_FEATURE_COLUMNS, *columns], "__row"
    )
    counts = {r[LABEL]: r["count"] for r in train.groupBy(LABEL).count().collect()}
    near = (approximate_knn if approximate else exact_knn)(minority, "__row", LOAN_FEATURE_COLUMNS, k, categories={"purpose": 2.0})
    return smote(minority, "__row", LOAN_FEATURE_COLUMNS, counts.get(0, 0) - counts.get(1, 0), k, seed, near)


def run_classify_smote(
    spark: SparkSession, loans: DataFrame, model_uri: str, seed: int = DEFAULT_SEED, num_trees: int = 200,
    max_depth: int = 10, k: int = 5, approximate: bool = False,
) -> DataFrame:
    """Stratified split first, SMOTE on the training part only, weighted forest, report with ROC AUC.

    Synthetic rows interpolate every feature, the purpose indicators
    included, between a defaulted training loan and one of its ``k`` nearest
    defaulted training loans. The neighbour search is exact;
    ``approximate`` asks for the search inside groups of close loans instead.
    """
    rows, encoder = _stored_rows(loans)
    split = stratified_split(rows, LABEL, 0.4, seed, key=rows.columns).persist(StorageLevel.MEMORY_AND_DISK)
    numbers = [F.col(c).cast("double") for c in LOAN_FEATURE_COLUMNS]
    slot, other, gap = F.col("slot"), F.col("neighbour_slot"), F.col("gap")
    try:
        train = encoder.slots(split.filter(F.col("split") == "train").select(LABEL, "purpose", *LOAN_FEATURE_COLUMNS), "slot").checkpoint()
        synthetic = _synthetic_defaults(train, k, seed, approximate)
        vector = encoder.getOutputCol()
        between = F.when(slot == other, encoder.vector((slot, F.lit(1.0)))).when(
            slot < other, encoder.vector((slot, 1 - gap), (other, gap))
        ).otherwise(encoder.vector((other, gap), (slot, 1 - gap)))
        augmented = train.select(LABEL, *numbers, encoder.vector((slot, F.lit(1.0))).alias(vector)).union(
            synthetic.select(LABEL, *numbers, between.alias(vector))
        )
        weighted = balanced_weights(encoder.stored_vectors(augmented), LABEL)
        stages = forest_pipeline(LOAN_FEATURE_COLUMNS, encoder, LABEL, num_trees, max_depth, seed, "weight").getStages()
        fitted = Pipeline(stages=stages[1:]).fit(weighted)  # these rows are encoded already
        model = without_summary(PipelineModel(stages=[encoder, *fitted.stages]))
        save_model(model, model_uri)
        report = _materialize(report_rows(spark, score(model, split.filter(F.col("split") == "test")), auc=True))
    finally:
        split.unpersist()
    return report


def smote_rows(
    spark: SparkSession, loans: DataFrame, seed: int = DEFAULT_SEED, k: int = 5, approximate: bool = True
) -> DataFrame:
    """Synthetic defaulted loans that level the classes of the model rows (approximate neighbours by default).

    Numbers are interpolated; the purpose is that of the closer of the two loans.
    """
    rows = model_rows(loans).select(LABEL, "purpose", *LOAN_FEATURE_COLUMNS).checkpoint()
    purpose = F.when(F.col("gap") < 0.5, F.col("purpose")).otherwise(F.col("neighbour_purpose"))
    return _synthetic_defaults(rows, k, seed, approximate).select(
        "synthetic", F.col("__row").alias("base_row"), F.col("neighbour").alias("neighbour_row"), LABEL, purpose.alias("purpose"), *LOAN_FEATURE_COLUMNS
    )


def mixed_synthetic_defaults(loans: DataFrame, seed: int = DEFAULT_SEED, k: int = 5) -> DataFrame:
    """Synthetic defaulted loans that level the classes of the latest loan states, with real categories.

    Neighbours are near in the numbers, each in units of its deviation, and
    count 1 apart for each category that differs. A new loan lies between a
    defaulted loan and one of its ``k`` nearest, and has the categories that
    are most frequent among these. There are no new loans if defaults aren't
    the minority, or if there are fewer than two.
    """
    categories = ["purpose", "credit_policy"]
    numbers = [c for c in LOAN_FEATURE_COLUMNS if c not in categories]
    usable = latest_loan_state(loans).filter(F.col(LABEL).isin(0, 1) & (F.col("purpose") != "null"))
    rows = drop_incomplete(usable, LOAN_FEATURE_COLUMNS).select("id", LABEL, *categories, *numbers).checkpoint()
    counts = {r[LABEL]: r["count"] for r in rows.groupBy(LABEL).count().collect()}
    n_new = max(counts.get(0, 0) - counts.get(1, 0), 0) if counts.get(1, 0) > 1 else 0
    defaults = rows.filter(F.col(LABEL) == 1).drop(LABEL)
    spread = {c: std for c, (_, std) in column_stats(defaults, numbers).items() if std}
    scaled = defaults.select("id", *categories, *[(F.col(c) / F.lit(std)).alias(c) for c, std in spread.items()])
    near = exact_knn(scaled, "id", list(spread), k, categories=dict.fromkeys(categories, 1.0)).checkpoint()
    new = smote(defaults.drop(*categories), "id", numbers, n_new, k, seed, near)
    return new.join(most_frequent_near(defaults, "id", categories, near), "id").select(
        F.col("id").alias("base_id"), F.col("neighbour").alias("neighbour_id"), *categories, *[F.col(c).cast("double") for c in numbers]
    )


def score_latest_loans(spark: SparkSession, loans: DataFrame, model_uri: str) -> DataFrame:
    """Score the latest state of every loan with a stored classifier.

    Rows with a NULL or NaN numeric feature are not scored; purposes unseen
    in training give all-zero indicators.
    """
    latest = drop_incomplete(latest_loan_state(loans), LOAN_FEATURE_COLUMNS)
    scored = score(load_model(model_uri), latest)
    return scored.select("id", "prediction", F.col("probability_1").alias("probability"))


# ----------------------------------------------------------------- cross-validation


def _largest(point: Point, grid: Sequence[Point]) -> Point:
    """The largest forest of the grid that ``point``'s forest is a part of: no fewer trees and levels, leaves of the same size."""
    return max((p for p in grid if p[0] >= point[0] and p[1] >= point[1] and p[2] == point[2]), key=lambda p: (p[0] * p[1], p))


def _fold_aucs(folded: DataFrame, fold: int, points: Sequence[Point], encoder: CategoryEncoder, seed: int) -> list[float | None]:
    """ROC AUC on one fold of the forests of ``points``, which are all parts of the largest one."""
    train = balanced_weights(folded.filter(F.col("fold") != fold), LABEL)
    test = folded.filter(F.col("fold") == fold)
    most = _largest(points[0], points)
    model = fit_forest(train, LOAN_FEATURE_COLUMNS, encoder, LABEL, most[0], most[1], seed, weight="weight", min_leaf_rows=most[2])
    rows = [curve_areas(score(smaller_forest(model, *point[:2]), test), LABEL, "probability_1").first() for point in points]
    return [row["roc_auc"] if row else None for row in rows]


def run_param_search(
    spark: SparkSession, loans: DataFrame, model_uri: str, grid: Sequence[Point], k: int = 5,
    seed: int = DEFAULT_SEED, parallelism: int = 4,
) -> DataFrame:
    """ROC AUC of weighted forests per grid point over ``k`` stratified folds; the best is refitted on all rows and stored.

    Ties go to fewer trees, then smaller depth, then larger leaves. A forest
    holds the smaller ones of the same seed, so only the largest are fitted.
    """
    rows, encoder = _stored_rows(loans)
    folded = stratified_folds(rows, LABEL, k, seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parts = [[p for p in grid if _largest(p, grid) == most] for most in dict.fromkeys(_largest(p, grid) for p in grid)]
        jobs = [(points, fold) for points in parts for fold in range(k)]
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            found = list(pool.map(lambda j: _fold_aucs(folded, j[1], j[0], encoder, seed), jobs))
        aucs = {(point, fold): auc for (points, fold), of_fold in zip(jobs, found, strict=True) for point, auc in zip(points, of_fold, strict=True)}
        summary = []
        for point in grid:
            of_point = [aucs[point, fold] for fold in range(k)]
            summary.append((*point, statistics.fmean(of_point), statistics.stdev(of_point) if k > 1 else None))
        best = min(summary, key=lambda r: (-r[3], r[0], r[1], -r[2]))
        model = fit_forest(balanced_weights(folded, LABEL), LOAN_FEATURE_COLUMNS, encoder, LABEL, best[0], best[1],
                           seed, weight="weight", min_leaf_rows=best[2])
        save_model(model, model_uri)
    finally:
        folded.unpersist()
    return spark.createDataFrame(
        [(*r, r == best) for r in summary],
        "num_trees int, max_depth int, min_leaf_rows int, mean_auc double, std_auc double, best boolean",
    )


def draw_points(grid: Sequence[Point], draws: int, seed: int) -> list[Point]:
    """``draws`` different grid points, each equally likely; the whole grid if it has no more."""
    return random.Random(seed).sample(list(grid), min(draws, len(grid)))


def run_stratified_cv_auc(
    spark: SparkSession, loans: DataFrame, seed: int = DEFAULT_SEED, num_trees: int = 200, max_depth: int = 10,
    k: int = 5, parallelism: int = 4,
) -> DataFrame:
    """Per stratified fold: test rows, positives and hold-out ROC AUC of a weighted forest."""
    rows, encoder = _stored_rows(loans)
    folded = stratified_folds(rows, LABEL, k, seed).persist(StorageLevel.MEMORY_AND_DISK)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        aucs = list(pool.map(lambda f: _fold_aucs(folded, f, [(num_trees, max_depth, 1)], encoder, seed)[0], range(k)))
    sizes = folded.groupBy("fold").agg(
        F.count(F.lit(1)).alias("test_rows"), F.count(F.when(F.col(LABEL) == 1, 1)).alias("positives")
    )
    aucs_df = spark.createDataFrame(list(enumerate(aucs)), "fold int, roc_auc double")
    out = _materialize(sizes.join(aucs_df, "fold").select(
        F.col("fold").cast("int"), F.col("test_rows").cast("bigint"), F.col("positives").cast("bigint"), "roc_auc"
    ))
    folded.unpersist()
    return out


# ----------------------------------------------------------------- regression


def complete_rate_rows(obs: DataFrame) -> DataFrame:
    """Rate observations without any NULL."""
    return obs.dropna(how="any")


def run_regress_target(spark: SparkSession, obs: DataFrame, model_uri: str, seed: int = DEFAULT_SEED) -> dict:
    """Profile, split 80/20, fit least squares with intercept, report test error, store the model.

    Returns the report rows (``term, value``) and three stored tables that
    profile the observations as read, before rows with NULLs are dropped:
    ``head`` (the first five rows by id), ``profile`` (the numeric summary)
    and ``columns`` (position, type and non-NULL count of each column).
    """
    profile = {
        "head": obs.orderBy("id").limit(5), "profile": describe(obs, [*RATE_FEATURE_COLUMNS, "target"]), "columns": column_info(obs),
    }
    folder = run_dir(spark, "rate-profile")
    for name, table in profile.items():
        table.write.parquet(f"{folder}/{name}")
    rows = complete_rate_rows(obs)
    features = [c for c in rows.columns if c not in ("id", "target")]
    split = random_split(rows, 0.2, seed, key=["id"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = split.filter(F.col("split") == "train")
        test = split.filter(F.col("split") == "test")
        model = fit_linear(train, features, "target")
        save_model(model, model_uri)
        err = mean_squared_error(model.transform(test), "target").first()
        terms = linear_terms(model, features) + [("mse", float(err["mse"])), ("test_rows", float(err["rows"]))]
    finally:
        split.unpersist()
    report = spark.createDataFrame(terms, "term string, value double")
    return {"report": report, **{name: spark.read.parquet(f"{folder}/{name}") for name in profile}}


def linreg_fit(spark: SparkSession, obs: DataFrame) -> DataFrame:
    """Least-squares fit of ``target`` on the rate features over all complete rows."""
    rows = complete_rate_rows(obs)
    model = fit_linear(rows, RATE_FEATURE_COLUMNS, "target")
    err = mean_squared_error(model.transform(rows), "target").first()
    terms = linear_terms(model, RATE_FEATURE_COLUMNS) + [
        ("training_mse", float(err["mse"])), ("rows", float(err["rows"]))
    ]
    return spark.createDataFrame(terms, "term string, value double")


# ----------------------------------------------------------------- (spark, tables) entry points


def _loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loan_records")


def classify_smote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SMOTE-balanced 200-tree weighted forest over the loan records; hold-out report."""
    return run_classify_smote(spark, _loans(spark, tables_dir), run_dir(spark, "classify_smote"))


def classify_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-weighted 200-tree forest over the loan records; hold-out report."""
    return run_classify_weighted(spark, _loans(spark, tables_dir), run_dir(spark, "classify_weighted"))


def classify_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-weighted logistic regression over the loan records; hold-out report."""
    return run_classify_logistic(spark, _loans(spark, tables_dir), run_dir(spark, "classify_logistic"))


def batch_score_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and store the weighted classifier, load it, score every loan's latest state and store the scores."""
    uri = run_dir(spark, "classify_weighted")
    loans = _loans(spark, tables_dir)
    run_classify_weighted(spark, loans, uri)
    scores = run_dir(spark, "loan_scores")
    score_latest_loans(spark, loans, uri).write.mode("overwrite").parquet(scores)
    return spark.read.parquet(scores)


def cv_param_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest settings chosen by stratified 5-fold cross-validated ROC AUC."""
    uri = run_dir(spark, "cv_param_search")
    return run_param_search(spark, _loans(spark, tables_dir), uri, SMALL_GRID).drop("min_leaf_rows")


def random_param_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest settings chosen among ten random points of a larger grid."""
    points = draw_points(LARGE_GRID, 10, DEFAULT_SEED)
    return run_param_search(spark, _loans(spark, tables_dir), run_dir(spark, "random_param_search"), points)


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much ROC AUC the weighted classifier loses without each input column."""
    return run_feature_importance(spark, _loans(spark, tables_dir), run_dir(spark, "feature_importance"))


def stratified_cv_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-fold hold-out ROC AUC of the weighted 200-tree forest."""
    return run_stratified_cv_auc(spark, _loans(spark, tables_dir))


def smote_lsh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synthetic defaulted loans from approximate neighbours that level the model rows' classes."""
    return smote_rows(spark, _loans(spark, tables_dir), approximate=True)


def smote_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synthetic defaulted loans with categories chosen among the neighbours."""
    return mixed_synthetic_defaults(_loans(spark, tables_dir))


def regress_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The regression job over the rate observations; returns its report rows."""
    out = run_regress_target(spark, read_table(spark, tables_dir, "rate_observations"), run_dir(spark, "regress_target"))
    return out["report"]


def linreg_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares coefficients of the interest rate on borrower measures."""
    return linreg_fit(spark, read_table(spark, tables_dir, "rate_observations"))


def read_loans_csv(spark: SparkSession, uri: str) -> DataFrame:
    """Read a loan CSV delivery and find its column types; purposes such as ``'null'`` stay as they are."""
    return scan_csv_infer(spark, uri, missing_values=("NaN",), multi_line=True)  # descriptions hold line breaks

