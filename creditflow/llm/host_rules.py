"""Quality rules whose failures are also judged by host.

Each document is measured against plain rules. Failures are then counted for
each host, a beta prior is fitted to the failure rates of all hosts, and each
host's rate is shrunk towards it, so that a host with few documents isn't
judged by chance. A host most of whose documents fail is rejected with all of
its documents. Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm.tables import drop_rows, if_small, row_key, stored
from creditflow.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_HOST_RATE = 0.5
METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _covered(positions: Column) -> Column:
    """How many words the windows at these ascending positions cover."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    step = lambda a, p: F.struct((p + WINDOW).alias("end"), (a.total + p + WINDOW - F.greatest(a.end, p)).alias("total"))
    return F.aggregate(positions, start, step, lambda a: a.total)


def text_metrics(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by the five counts in METRICS (``long``); NULL counts as an empty text.

    ``word_chars`` counts code points in words, ``n_symbols`` characters of
    ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier
    line, and ``n_repeat_words`` words inside five-word windows that the text
    holds at least twice.
    """
    others = [f"`{c}`" for c in df.columns if c != text and c not in METRICS]
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    first = df.select(
        *others,
        F.array_remove(F.split(whole, WHITE_SPACE), "").alias("__words"),
        F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        lines.alias("__lines"),
    )
    windows = F.when(
        F.size("__words") >= WINDOW,
        F.transform(F.sequence(F.lit(1), F.size("__words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("__words", i, WINDOW))),
    ).otherwise(F.array().cast("array<bigint>"))
    second = first.select(
        *others,
        F.size("__words").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("__windows"),
    )
    # Only texts that repeat a window are sorted by window.
    repeats = F.size("__windows") > F.size(F.array_distinct("__windows"))
    pairs = F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    third = second.select(*others, *METRICS[:4], F.when(repeats, pairs).alias("__pairs"))
    same = lambda p, j: F.coalesce(F.get("__pairs", j)["h"] == p["h"], F.lit(False))
    repeated = F.filter("__pairs", lambda p, j: same(p, j - 1) | same(p, j + 1))
    positions = F.sort_array(F.transform(repeated, lambda p: p["i"]))
    return third.select(*others, *METRICS[:4], F.coalesce(_covered(positions), F.lit(0)).cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    """Whether a document fails by its own counts: too few words, or too many in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def host_rates(judged: DataFrame, host: str = "source", failed: str = "base_failed") -> DataFrame:
    """Per host: ``n_docs``, ``n_failed`` and ``host_rate``, its failure rate shrunk by the beta prior.

    The prior has the mean and the variance (less what chance adds) of the
    hosts' own rates. Rows without a host belong to none.
    """
    hosts = judged.filter(F.col(host).isNotNull()).groupBy(host).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col(failed).cast("long")).alias("n_failed")
    )
    n, rate = F.col("n_docs").cast("double"), F.col("n_failed") / F.col("n_docs")
    total = hosts.agg(
        F.sum("n_docs").alias("n"), F.sum("n_failed").alias("f"), F.count(F.lit(1)).alias("k"),
        F.var_pop(rate).alias("v"), F.avg(1 / n).alias("noise"),
    ).first()
    mean = (total["f"] + 0.5) / (total["n"] + 1) if total["k"] else 0.5
    spread = max((total["v"] or 0.0) - mean * (1 - mean) * (total["noise"] or 0.0), 1e-4)
    weight = max(mean * (1 - mean) / spread - 1, 1.0)  # the prior counts as so many documents
    return hosts.withColumn("host_rate", (F.col("n_failed") + F.lit(mean * weight)) / (F.col("n_docs") + F.lit(weight)))


def judge(df: DataFrame, host: str = "source", text: str = "text", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Replace ``text`` by its counts, ``base_failed``, ``host_rate`` and ``kept``.

    A document is kept if it passes the rules and its host's shrunk failure
    rate is at most ``max_rate``. A NULL host has no rate and rejects nothing.
    """
    judged = stored(text_metrics(df, text).withColumn("base_failed", base_failed()), "text-metrics")
    rates = stored(host_rates(judged, host).select(F.col(host).alias("__host"), "host_rate"), "host-rates")
    joined = judged.join(if_small(rates), F.col(host) == F.col("__host"), "left").drop("__host")
    return joined.withColumn("kept", ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_rate))


def keep_good(df: DataFrame, id_column: str = "doc_id", host: str = "source", text: str = "text") -> DataFrame:
    """The rows of ``df`` that :func:`judge` keeps, with all their columns."""
    key = (id_column, host, text)
    k1, k2 = row_key(*key)
    judged = judge(df.select(k1, k2, host, text), host, text)
    return drop_rows(df, stored(judged.filter(~F.col("kept")).select("__k1", "__k2").distinct(), "rejected"), *key)


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of each document; ``source`` is its host."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return judge(docs).select("doc_id", *METRICS, "base_failed", "kept", "host_rate")
