"""Mixing documents to target weights per domain, with soft membership.

A classifier fitted on documents of known domain gives each document's
probabilities of all domains. Projected gradient steps then fit a rate of at
least 0 for each document, so that the expected tokens of each domain meet
their targets. A step needs the current totals per domain only; the rates are
an expression of a document's probabilities, never a table of their own.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.hashing import seeded_uniform
from creditflow.llm.tables import stored
from creditflow.sources.tables import read_table

#: The classifier is fitted on about so many documents, and on about so many of each domain or all it has.
LABELLED = 5_000
LEAST_LABELLED = 50
FEATURES = 1 << 12
STEPS = 60
TOLERANCE = 0.001  # of all tokens
LANGUAGE_WEIGHTS = {"en": 0.5, "fr": 0.2, "de": 0.2, "es": 0.1}
_WORDS = r"[\x20\x09-\x0D]+"


class DomainModel:
    """Probabilities of each domain, from the words of a text."""

    def __init__(self, words: HashingTF, scale: Normalizer, model: PipelineModel | None, domains: list[str]):
        self.words, self.scale, self.model, self.domains = words, scale, model, domains

    def add(self, df: DataFrame, text: str) -> DataFrame:
        """Add ``__tokens`` (words of the text) and ``__p`` (one probability for each domain)."""
        words = _with_words(df, text)
        if self.model is None:
            return words.withColumn("__p", F.array(*[F.lit(1.0) for _ in self.domains]).cast("array<double>")).drop("__words")
        out = self.model.transform(self.scale.transform(self.words.transform(words)))
        return out.withColumn("__p", vector_to_array("__probability")).drop("__words", "__tf", "__x", "__raw", "__probability", "__prediction")


def _with_words(df: DataFrame, text: str) -> DataFrame:
    words = df.withColumn("__words", F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), _WORDS), ""))
    return words.withColumn("__tokens", F.size("__words").cast("long"))


def fit_domains(df: DataFrame, domain: str, text: str) -> DomainModel:
    """Fit the classifier on about LABELLED documents with a domain, drawn by a hash of the text.

    More are drawn of rare domains, so that each is learnt.
    """
    known = df.filter(F.col(domain).isNotNull()).select(F.col(domain).cast("string").alias("__domain"), text)
    sizes = stored(known.groupBy("__domain").agg(F.count(F.lit(1)).alias("__n")), "domain-sizes")
    share = LABELLED / max(sizes.agg(F.sum("__n")).first()[0] or 0, 1)
    known = known.join(F.broadcast(sizes), "__domain")  # a row for each class of the classifier
    draw = F.pmod(F.xxhash64(text, F.lit("mixing")), F.lit(1_000_000)) < F.greatest(F.lit(share), LEAST_LABELLED / F.col("__n")) * 1_000_000
    words, scale = HashingTF(numFeatures=FEATURES, inputCol="__words", outputCol="__tf"), Normalizer(p=1.0, inputCol="__tf", outputCol="__x")
    sample = stored(scale.transform(words.transform(_with_words(known.filter(draw), text))).select("__domain", "__x"), "domain-sample")
    domains = sorted(r[0] for r in sample.select("__domain").distinct().collect())
    if len(domains) < 2:
        return DomainModel(words, scale, None, domains)
    index = StringIndexer(inputCol="__domain", outputCol="__y", stringOrderType="alphabetAsc").fit(sample)
    learn = LogisticRegression(
        featuresCol="__x", labelCol="__y", maxIter=20, regParam=1e-3, family="multinomial",
        rawPredictionCol="__raw", probabilityCol="__probability", predictionCol="__prediction",
    )
    return DomainModel(words, scale, Pipeline(stages=[learn]).fit(index.transform(sample)), list(index.labels))


def _rate(steps: list[list[float]], p: Column) -> Column:
    """The rate of a document after these steps, each projected to at least 0."""
    rate = F.lit(1.0)
    for step in steps:
        change = F.lit(0.0)
        for k, g in enumerate(step):
            change = change + F.get(p, F.lit(k)) * F.lit(g)
        rate = F.greatest(F.lit(0.0), rate - change)
    return rate


def fit_rates(members: DataFrame, domains: list[str], weights: dict[str, float]) -> list[list[float]]:
    """Steps of the least-squares fit over a stored table with ``__tokens`` and ``__p``.

    Targets are the weights' shares of all tokens; domains without a weight
    get none, and weights of domains that aren't there are left out. Each
    domain's step is scaled by its tokens at rate 1, so that steps never overshoot.
    """
    wanted = [max(float(weights.get(d, 0.0)), 0.0) for d in domains]
    if not domains or not sum(wanted):
        return []
    part = lambda k: F.get("__p", F.lit(k)) * F.col("__tokens")
    plain = members.agg(F.sum("__tokens"), *[F.sum(part(k)) for k in range(len(domains))]).first()
    total, mass = plain[0] or 0, [x or 0.0 for x in plain[1:]]
    targets, now, steps = [total * w / sum(wanted) for w in wanted], mass, []
    while len(steps) < STEPS and max(abs(a - b) for a, b in zip(now, targets, strict=True)) > TOLERANCE * total:
        steps.append([(a - b) / m if m > 0 else 0.0 for a, b, m in zip(now, targets, mass, strict=True)])
        if len(steps) % 10 == 0:  # keeps the expression short
            members = stored(members.withColumn("__r", _next(members, steps[-10:])), "rates")
        now = list(members.agg(*[F.sum(part(k) * _next(members, steps[len(steps) // 10 * 10 :])) for k in range(len(domains))]).first())
    return steps


def _next(members: DataFrame, steps: list[list[float]]) -> Column:
    """The rate after ``steps`` more than those that ``members`` holds the rate of."""
    start = F.col("__r") if "__r" in members.columns else F.lit(1.0)
    rate = start
    for step in steps:
        rate = F.greatest(F.lit(0.0), rate - sum((F.get("__p", F.lit(k)) * F.lit(g) for k, g in enumerate(step)), F.lit(0.0)))
    return rate


def _once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once for each row however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _copies(rate: Column, *key: str) -> Column:
    """The whole part of the rate, and one more as often as the rest says, drawn by a hash of the row."""
    draw = seeded_uniform(7, "mixing", *key)
    return _once(rate, lambda r: (F.floor(r) + (draw < r - F.floor(r)).cast("int")).cast("int"))


def mix(df: DataFrame, weights: dict[str, float], domain: str = "lang", id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``df``, with all their columns, each as often as its rate says.

    Expected words per domain are in proportion to ``weights``; their sum stays that of ``df``. A NULL
    domain is predicted like any other. Texts without words get the rate of their predicted domain.
    """
    whole = F.struct(*[f"`{c}`" for c in df.columns]).alias("__whole")  # so that no name clashes
    model = fit_domains(df, domain, text)
    steps = fit_rates(stored(model.add(df.select(text), text).select("__tokens", "__p"), "memberships"), model.domains, weights)
    rows = model.add(df.select(whole, F.col(id_column).alias("__id"), F.col(text).alias("__text")), "__text")
    counted = rows.withColumn("__copies", _copies(_once(F.col("__p"), lambda p: _rate(steps, p)), "__id", "__text"))
    return counted.filter("__copies > 0").select("__whole", F.explode(F.array_repeat(F.lit(0), F.col("__copies")))).select("__whole.*")


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its words, likeliest language, rate and copies in a mix with LANGUAGE_WEIGHTS."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    model = fit_domains(docs, "lang", "text")
    members = stored(model.add(docs, "text").select("doc_id", "__tokens", "__p"), "memberships")
    rate = _rate(fit_rates(members, model.domains, LANGUAGE_WEIGHTS), F.col("__p"))
    names = F.array(*[F.lit(d) for d in model.domains]).cast("array<string>")
    likeliest = F.get(names, (F.array_position("__p", F.array_max("__p")) - 1).cast("int"))
    return members.select(
        "doc_id", F.col("__tokens").alias("n_tokens"), likeliest.alias("domain"), F.col("__p").alias("posteriors"),
        rate.alias("rate"), _copies(rate, "doc_id").alias("copies"),
    )
