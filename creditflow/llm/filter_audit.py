"""How quality filters interact: what each removes in every order of application.

What a filter removes depends only on which filters ran before it. So all
orders are paths through the lattice of filter subsets, and the documents need
only be counted by the set of filters they fail. Two passes over the lattice
count the orders that reach a subset and those that leave it; their product
weighs the removals along an edge for the filter's Shapley sum, and the steps
of any single order are read from the same edges.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from creditflow.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: The filters of :func:`text_failures`, and last that of repeated texts.
DOCUMENT_FILTERS = "ABCDE"


def path_counts(filters: int) -> tuple[list[int], list[int]]:
    """For each subset of filters, as a bit mask: how many orders of its members lead to it, and of the others away from it."""
    full = (1 << filters) - 1
    bits = [1 << i for i in range(filters)]
    reaching, leaving = [0] * (full + 1), [0] * (full + 1)
    reaching[0] = leaving[full] = 1
    for state in range(1, full + 1):
        reaching[state] = sum(reaching[state ^ b] for b in bits if state & b)
    for state in range(full - 1, -1, -1):
        leaving[state] = sum(leaving[state | b] for b in bits if not state & b)
    return reaching, leaving


def edge_removals(counts: DataFrame, filters: int, part: str = "part", lost: Sequence[str] = ()) -> DataFrame:
    """What each filter does after each subset of the others, per ``part``.

    ``counts`` holds rows of ``failed`` (a bit mask of the filters that ``n``
    documents fail), ``n`` and the ``lost`` columns, which count some of these
    documents. Returned per ``state`` (filters applied before) and ``bit`` (the
    filter): ``removed``, ``kept``, ``redundant`` (failing it, but removed
    before), ``unique_fails`` (failing nothing else), the ``lost`` columns over
    what is removed, and ``shapley``, the filter's removals summed over all orders.
    """
    reaching, leaving = path_counts(filters)
    edges = [
        F.struct(F.lit(state).alias("state"), F.lit(1 << i).alias("bit"), F.lit(reaching[state] * leaving[state | 1 << i]).cast("long").alias("orders"))
        for state in range(1 << filters) for i in range(filters) if not state >> i & 1
    ]
    at = counts.withColumn("__edge", F.explode(F.array(*edges))).select(part, "failed", "n", *lost, "__edge.*")
    fails, open_ = F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("failed").bitwiseAND(F.col("state")) == 0
    count = lambda which, column="n": F.sum(F.when(which, F.col(column)).otherwise(0)).cast("long")
    found = at.groupBy(part, "state", "bit", "orders").agg(
        count(open_ & fails).alias("removed"), count(open_ & ~fails).alias("kept"), count(~open_ & fails).alias("redundant"),
        count(F.col("failed") == F.col("bit")).alias("unique_fails"), *[count(open_ & fails, c).alias(c) for c in lost],
    )
    of_filter = Window.partitionBy(part, "bit")  # at most one row for each subset
    return found.withColumn("shapley", F.sum(F.col("orders") * F.col("removed")).over(of_filter)).drop("orders")


def order_steps(removals: DataFrame, names: Sequence[str], orders: Sequence[Sequence[str]] | None = None) -> DataFrame:
    """The edges along each of the ``orders`` (default: all), as ``filter_order`` and ``step`` from 1.

    ``names`` gives the filters in the order of their bits.
    """
    rows = []
    for order in orders if orders is not None else permutations(names):
        state = 0
        for step, name in enumerate(order, 1):
            bit = 1 << list(names).index(name)
            rows.append(("".join(order), step, state, bit))
            state |= bit
    steps = removals.sparkSession.createDataFrame(rows, "filter_order string, step int, state int, bit int")
    return removals.join(F.broadcast(steps), ["state", "bit"]).drop("state", "bit")  # as many steps as the caller asks for


def text_failures(df: DataFrame, text: str = "text", name: str = "failed") -> DataFrame:
    """Add a bit mask of the filters that a text fails: too short, repetitive, loud, or with markup.

    A: under 200 words. B: less than half of the words are distinct. C: over
    3 % of the characters are A-Z. D: holds any of ``#$%&*|``. Words are runs
    without white space and case counts. NULL counts as an empty text, which
    fails A only.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    others = [f"`{c}`" for c in df.columns if c != name]
    read = df.select(
        *others, F.array_remove(F.split(whole, WHITE_SPACE), "").alias("__words"),
        F.length(F.regexp_replace(whole, "[^A-Z]+", "")).alias("__capitals"), F.length(whole).alias("__chars"),
        whole.rlike(r"[#$%&*|]").alias("__marks"),
    )
    n = F.size("__words")
    fails = [n < 200, 100 * F.size(F.array_distinct("__words")) < 50 * n, 100 * F.col("__capitals") > 3 * F.col("__chars"), F.col("__marks")]
    return read.select(*others, sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0)).alias(name))


def count_failures(rows: DataFrame, key: str, id_column: str, repeated: int, groups: Sequence[str], lost: Sequence[str] = ()) -> DataFrame:
    """Count rows by ``groups`` and ``failed``, to which the bit ``repeated`` is added for later copies.

    A row is a later copy if another one with the same ``key`` has a lower
    id. Rows that share the lowest id are all first, and so are those without
    an id. ``lost`` columns are booleans; their true values are counted.
    Copies are added up before they meet their first, so a key may have any
    number of them.
    """
    same = [*groups, "failed", *lost, key]
    each = rows.groupBy(*same, id_column).agg(F.count(F.lit(1)).alias("n"))
    known = F.col(id_column).isNotNull()
    kinds = each.groupBy(*same).agg(
        F.sum(F.when(known, F.col("n")).otherwise(0)).alias("with_id"), F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("without_id"),
        F.min(F.when(known, F.struct(F.col(id_column).alias("id"), "n"))).alias("low"),
    )
    lowest = F.min("low.id").over(Window.partitionBy(key))  # one row for each group that holds the text
    at_first = F.when(F.col("low.id") == lowest, F.col("low.n")).otherwise(0)
    split = kinds.withColumn("__first", F.coalesce(at_first, F.lit(0))).select(
        *groups, *lost, F.explode(F.array(
            F.struct(F.col("failed"), (F.col("without_id") + F.col("__first")).alias("n")),
            F.struct(F.col("failed").bitwiseOR(F.lit(repeated)).alias("failed"), (F.col("with_id") - F.col("__first")).alias("n")),
        )).alias("__kind"),
    ).select(*groups, *lost, "__kind.*")
    return split.groupBy(*groups, "failed").agg(F.sum("n").alias("n"), *[F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in lost])


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five filters over all documents, in all 120 orders, per language.

    The fifth filter removes texts that equal the text of a lower id. A
    language that is NULL counts as ``''``. Labels that repeat count once, and
    NULL labels as none. Without documents there are no rows.
    """
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))).alias("text_key"), "text"
    )
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good_lost"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic_lost")
    )
    lost = ["good_lost", "toxic_lost"]
    rows = text_failures(docs).drop("text").join(labels, "doc_id", "left").fillna(False, lost)
    counts = count_failures(rows, "text_key", "doc_id", 1 << 4, ["part"], lost)
    steps = order_steps(edge_removals(counts, len(DOCUMENT_FILTERS), lost=lost), DOCUMENT_FILTERS)
    return steps.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley")
