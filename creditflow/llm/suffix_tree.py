"""Language-model scores from a probabilistic suffix tree over words.

The tree is a stored table of runs of words with their counts. Every word has
a row, a longer run from a fixed least count on, so the tree grows with the
corpus. A run's words but the last are the context of the last one. A context
becomes a state of the tree if the words after it are better predicted with it
than with its longest suffix, judged with each occurrence left out. A state's
distribution is smoothed with that of its suffix, and a word is scored in the
longest state before it.

A text's log probability is a sum over the runs in it, whatever their order.
So the texts are never moved: a fixed number of the most frequent runs is sent
to all tasks, and the other runs of a text are joined with the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditflow.llm.tables import stored
from creditflow.llm.words import mix, text_slices, word_hashes
from creditflow.sources.tables import read_table

END = np.uint64(0xE0D0E0D0E0D0E0D1)  # stands for the end of a text
LEAST = 5  # occurrences from which a run of several words has a row
DEPTH = 3  # words in the longest contexts
PRIOR = 50.0  # occurrences that the suffix's distribution counts for in a state's
SHARED_RUNS = 1_000_000  # most frequent runs sent to all tasks, at most; 24 bytes each
FILTER_BITS = 26  # a filter of runs has two to the power of so many bits, 8 MB
HELD = 1_000_000  # distinct runs that a task holds before it passes their counts on
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with END after each text, and the position of each text's first."""
    words, at = word_hashes(texts)
    return np.insert(words, at[1:], END), at + np.arange(len(at))


def _runs(tokens: np.ndarray, at: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each length up to ``longest``, hashes of the runs that end at each token; 0 where the text has too few before it."""
    place = np.arange(len(tokens)) - np.repeat(at[:-1], np.diff(at))
    runs = [tokens]
    for size in range(2, longest + 1):
        run = np.zeros(len(tokens), np.uint64)
        run[1:] = _joined(runs[-1][:-1], runs[-1][1:])
        run[place < size - 1] = 0
        runs.append(run)
    return runs


def _joined(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """The hash of a run, from those of its words but the last and but the first."""
    return mix(context * _STEP + suffix)


def _filter(runs: DataFrame) -> np.ndarray:
    """A bit array of fixed size that all ``run`` hashes pass, and of others the fewer the fewer runs there are."""
    place = F.col("run").bitwiseAND((1 << FILTER_BITS) - 1)
    rows = runs.groupBy(F.shiftright(place, 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(run & 63 as int)))").alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    out[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return out


def _passes(bits: np.ndarray, runs: np.ndarray) -> np.ndarray:
    at = (runs & np.uint64((1 << FILTER_BITS) - 1)) >> np.uint64(6)
    return (bits[at.astype(np.int64)] >> (runs & np.uint64(63))) & np.uint64(1) == 1


def _counted(df: DataFrame, text: str, names: list[str], found: Callable) -> DataFrame:
    """How often each run occurs: ``n`` per ``names``.

    ``found`` gives for tokens a hash of each run and the columns ``names``,
    which it determines. Counts are added up in each task first.
    """

    def added(parts: list) -> tuple[np.ndarray, np.ndarray]:
        keys, n = np.concatenate([k for k, _ in parts], axis=1), np.concatenate([n for _, n in parts])
        order = np.argsort(keys[0])
        run = keys[0][order]
        first = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]]))
        return keys[:, order[first]], np.add.reduceat(n[order], first)

    def batch(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(pa.array(k.view(np.int64)) for k in keys[-len(names):]), pa.array(n)], [*names, "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list = []
        for whole in batches:
            for a, b in text_slices(whole, text):
                keys = found(*_tokens(whole.column(text).slice(a, b - a)))
                if keys.shape[1]:
                    held.append(added([(keys, np.ones(keys.shape[1], np.int64))]))
                if sum(len(n) for _, n in held) > 2 * HELD:
                    held = [added(held)]
                    if len(held[0][1]) > HELD:
                        yield batch(*held.pop())
        if held:
            yield batch(*added(held))

    sums = df.select(text).mapInArrow(run, ", ".join(f"{c} long" for c in [*names, "n"]))
    return sums.groupBy(*names).agg(F.sum("n").alias("n"))


def _longer_runs(train: DataFrame, text: str, shorter: DataFrame, size: int) -> DataFrame:
    """The runs of ``size`` words that occur often enough: ``run``, ``context``, ``suffix`` and ``n``.

    Both parts of such a run occur as often, so runs with a part that doesn't
    pass the filter of frequent ones needn't be counted.
    """
    shared = train.sparkSession.sparkContext.broadcast(_filter(shorter))

    def found(tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
        *_, parts, runs = _runs(tokens, at, size)
        often = _passes(shared.value, parts)
        ends = 1 + np.flatnonzero(often[1:] & often[:-1] & (runs[1:] != 0))
        return np.stack([runs[ends], parts[ends - 1], parts[ends]])

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            context, suffix = (x.column(c).to_numpy().view(np.uint64) for c in ("context", "suffix"))
            yield pa.RecordBatch.from_arrays([pa.array(_joined(context, suffix).view(np.int64)), *x.columns], ["run", *x.schema.names])

    often = _counted(train, text, ["context", "suffix"], found).filter(F.col("n") >= LEAST)
    return stored(often.mapInArrow(named, "run long, context long, suffix long, n long"), "runs")


def _with_states(runs: DataFrame, shorter: DataFrame) -> DataFrame:
    """Test the contexts of ``runs`` and add the last word's probability ``p`` in the longest state.

    ``state`` tells whether the context is one, ``rest`` what its suffix's
    probabilities are multiplied with there, and ``suffix_p`` is the
    probability without it. Words after the context that have no row share
    what the others leave.
    """
    suffixes = shorter.select(F.col("run").alias("suffix"), F.col("p").alias("suffix_p"))
    contexts = shorter.select(F.col("run").alias("context"), F.col("n").alias("total"))
    each = Window.partitionBy("context")
    n, total, before = F.col("n"), F.col("total"), F.col("suffix_p")
    given = F.col("unlisted") + PRIOR
    left_out = n * F.log((n - 1 + given * before) / ((total - 1 + PRIOR) * before))
    rows = runs.join(suffixes, "suffix").join(contexts, "context").withColumn("unlisted", total - F.sum("n").over(each))
    rows = rows.withColumn("rest", given / (total + PRIOR)).withColumn("gain", F.sum(left_out).over(each) + F.col("unlisted") * F.log("rest"))
    state = F.col("gain") > 0
    return rows.select("run", "context", "n", "suffix_p", "rest", state.alias("state"), F.when(state, n / (total + PRIOR) + F.col("rest") * before).otherwise(before).alias("p"))


@dataclass
class SuffixTree:
    """``runs``: a stored table of ``run``, ``n``, ``word`` (is it a single one) and ``more``, what each occurrence adds to a text's score.

    ``total`` and ``distinct`` count the words learnt from, ends included.
    """

    runs: DataFrame
    total: int
    distinct: int
    depth: int

    @property
    def base(self) -> float:
        return self.total + 0.5 * (self.distinct + 1)


def fit(train: DataFrame, text: str = "text", depth: int = DEPTH) -> SuffixTree:
    """Learn from all texts (NULL: empty), with contexts of up to ``depth`` words. Copies count each."""
    words = stored(_counted(train, text, ["run"], lambda tokens, at: tokens[None, :]), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    tree = SuffixTree(words, total, distinct, depth)
    # The parts of a run with a row occur as often as it, so rarer words are in none.
    parts = [words.filter(F.col("n") >= LEAST).select("run", "n", F.lit(True).alias("word"), F.lit(0.0).alias("more"))]
    shorter = words.filter(F.col("n") >= LEAST).withColumn("p", (F.col("n") + 0.5) / F.lit(tree.base))
    for size in range(2, depth + 2):
        runs = _longer_runs(train, text, shorter, size)
        if runs.isEmpty():
            break
        shorter = stored(_with_states(runs, shorter), "states")
        states = shorter.filter("state")
        parts.append(states.select("run", "n", F.lit(False), F.log10(F.col("p") / F.col("suffix_p") / F.col("rest"))))
        # A context's own occurrences bring in what it leaves to its suffix.
        parts.append(states.groupBy("context").agg(F.lit(0).cast("long"), F.lit(False), F.log10(F.first("rest"))))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.union(part)
    rows = rows.groupBy("run").agg(F.sum("n").alias("n"), F.max("word").alias("word"), F.sum("more").alias("more"))
    rare = words.filter(F.col("n") < LEAST).select("run", "n", F.lit(True), F.lit(0.0))
    tree.runs = stored(rows.union(rare), "suffix-tree")
    return tree


def _most_frequent(runs: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Split the table at a count, so that the first part has at most ``most`` rows."""
    step = F.floor(4 * F.log2(F.col("n") + 1))
    least, rows = 1 << 20, 0
    for r in sorted(runs.groupBy(step.alias("step")).count().collect(), reverse=True):
        rows += r["count"]
        if rows > most:
            break
        least = r.step
    return runs.filter(step >= least), runs.filter(step < least)


def score(df: DataFrame, tree: SuffixTree, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``base_score`` is the log10 probability of the text's words and its end
    without contexts, ``score`` that with the tree. NULL counts as an empty
    text, of which only the end is scored. Texts may be of any length. Other
    columns are kept, except those with the names of the new ones; rows that
    are equal are scored each.
    """
    names = [c for c in df.columns if c not in (text, "n_tokens", "n_known", "base_score", "score")]
    quoted = [f"`{c}`" for c in names]
    schema = df.select(*quoted, *[F.lit(0).cast("long").alias(c) for c in ("__row", "__tokens", "__known")],
                       *[F.lit(0.0).alias(c) for c in ("__base", "__more")], F.array(F.lit(0).cast("long")).alias("__others")).schema
    frequent, others = _most_frequent(tree.runs, SHARED_RUNS)
    top = frequent.toArrow().sort_by("run")
    columns = (top["run"].to_numpy(), np.where(top["word"].to_numpy(), top["n"].to_numpy(), 0), top["more"].to_numpy())
    shared = df.sparkSession.sparkContext.broadcast((*columns, _filter(frequent), _filter(others)))
    base, longest = tree.base, tree.depth + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, more, is_frequent, is_other = shared.value
        row = TaskContext.get().partitionId() << 33
        for whole in batches:
            for a, b in text_slices(whole, text):
                batch = whole.slice(a, b - a)
                tokens, at = _tokens(batch.column(text))
                count, extra, owner, rest = np.zeros(len(tokens), np.int64), np.zeros(len(tokens)), [], []
                for size, runs in enumerate(_runs(tokens, at, longest), 1):
                    here = np.flatnonzero(_passes(is_frequent, runs) & (runs != 0))
                    wanted = runs[here].view(np.int64)
                    i = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                    here, i = (x[keys[i] == wanted] for x in (here, i)) if len(keys) else (here[:0], i[:0])
                    extra[here] += more[i]
                    if size == 1:
                        count[here] = n[i]
                    left = _passes(is_other, runs) & (runs != 0)
                    left[here] = False
                    owner.append(np.flatnonzero(left))
                    rest.append(runs[left])
                owner, rest = np.concatenate(owner), np.concatenate(rest)
                order = np.argsort(owner, kind="stable")
                ends = np.searchsorted(owner[order], at).astype(np.int32)
                columns = [batch.column(c) for c in names]
                columns += [pa.array(np.arange(row, row + b - a)), pa.array(np.diff(at)), pa.array(np.add.reduceat((count > 0).astype(np.int64), at[:-1]))]
                columns += [pa.array(np.add.reduceat(x, at[:-1])) for x in (np.log10((count + 0.5) / base), extra)]
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(rest[order].view(np.int64))))
                row += b - a
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    rows = stored(df.mapInArrow(run, schema), "text-scores")
    # Words without a count so far were scored as unknown ones.
    found = (
        rows.select("__row", F.explode("__others").alias("run")).join(others, "run").groupBy("__row")
        .agg(F.sum(F.col("word").cast("long")).alias("known"), F.sum(F.when(F.col("word"), F.log10(2 * F.col("n") + 1)).otherwise(0.0)).alias("base"), F.sum("more").alias("more"))
        .select(F.col("__row"), F.struct("known", "base", "more").alias("__found"))
    )
    plus = lambda column, field: F.col(column) + F.coalesce(F.col("__found")[field], F.lit(0))
    return rows.drop("__others").join(found, "__row", "left").select(
        *quoted, F.col("__tokens").alias("n_tokens"), plus("__known", "known").alias("n_known"), plus("__base", "base").alias("base_score"),
        (plus("__base", "base") + plus("__more", "more")).alias("score"),
    )


def held_out(id_column: str = "doc_id", folds: int = 5, fold: int = 1) -> Column:
    """Whether a row belongs to the fold that isn't learnt from, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a tree that learns from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", held_out().alias("held_out"))
    tree = fit(docs.filter("not held_out"))
    return score(docs, tree).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(int(tree.total)).cast("long").alias("train_tokens"), "base_score", "score"
    )
