"""Near-duplicate texts: exact n-gram Jaccard similarity through token groups.

1. Each text becomes its set of hashed word n-grams. Equal sets are one set
   from then on, however many copies there are.
2. Sets are partitioned into groups of similar ones: sets that agree on a band
   of minimum hashes join the group of the lowest set in that band. Two sets
   at the threshold miss each other in all bands with a chance below 1e-7.
3. Within a group a set is compared with the others only if enough of its
   n-grams are in other sets too to reach the threshold; the comparison
   itself is exact.
4. Large groups are split into chunks that all hold the lowest set. Sets that
   don't link with it visit every other chunk, so no link is lost.
5. Links are joined into components. Within a group only links that connect
   something new are kept, so their number grows with the sets, not with pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm.components import connected_components
from creditflow.llm.tables import if_small, stored
from creditflow.llm.words import mix, shingles, text_slices, word_hashes
from creditflow.sources.tables import read_table

BAND_ROWS = 4
MISS = 1e-7
#: Most n-grams in a chunk of a group, on average.
CHUNK = 500_000
_SLICE = 1 << 19


def band_count(percent: int) -> int:
    """Bands needed so that two sets at the threshold share one but for a chance of MISS."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_ROWS))


def _digest(hashes: np.ndarray) -> bytes:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def set_signatures(df: DataFrame, text: str, words: int, percent: int) -> DataFrame:
    """Replace ``text`` by ``n_shingles``, ``digest`` (of the set) and ``bands`` (hashes of bands of minimum hashes)."""
    bands = band_count(percent)
    odd = mix(np.arange(1000, 1000 + bands * BAND_ROWS, dtype=np.uint64)) | np.uint64(1)
    kept = [f for f in df.schema.fields if f.name != text]
    schema = df.select(*[f.name for f in kept], F.lit(0).cast("long").alias("n_shingles"), F.lit(b"").alias("digest"), F.array(F.lit(0).cast("long")).alias("bands")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for a, b in text_slices(whole, text, _SLICE):
                batch = whole.slice(a, b - a)
                sets = shingles(*word_hashes(batch.column(text)), words)
                sizes = np.array([len(x) for x in sets])
                full = np.flatnonzero(sizes)
                keys = np.zeros((bands, len(full)), np.uint64)
                if len(full):
                    tokens, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[full]
                    for i, factor in enumerate(odd):
                        lowest = np.minimum.reduceat((tokens ^ (factor >> np.uint64(7))) * factor, starts)
                        keys[i // BAND_ROWS] = mix(keys[i // BAND_ROWS] + lowest + np.uint64(i))
                ends = np.concatenate([[0], np.cumsum((sizes > 0) * bands)]).astype(np.int32)
                columns = [batch.column(f.name) for f in kept]
                columns += [pa.array(sizes, pa.int64()), pa.array([_digest(x) for x in sets], pa.binary())]
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.T.reshape(-1).view(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return df.mapInArrow(run, schema)


def _sets(df: DataFrame, text: str, words: int) -> DataFrame:
    """``digest`` and ``shingles`` (sorted 64-bit hashes, as bytes) of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for a, b in text_slices(whole, text, _SLICE):
                sets = shingles(*word_hashes(whole.column(text).slice(a, b - a)), words)
                yield pa.RecordBatch.from_pydict({"digest": [_digest(x) for x in sets], "shingles": [x.tobytes() for x in sets]})

    return df.select(text).mapInArrow(run, "digest binary, shingles binary")


def group_links(sets: list[np.ndarray], first: np.ndarray, percent: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that connect the sets of one group, and the sets that link directly with one of ``first``.

    ``first`` marks the sets to compare first. Sets that link with one of
    them, or whose overlap with the group's union is too small, need no
    comparison of their own.
    """
    sizes = np.array([len(x) for x in sets])
    starts = np.cumsum(sizes) - sizes
    _, token, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.add.reduceat((holders[token] > 1).astype(np.int64), starts)
    opens = 100 * shared >= percent * sizes
    label, links, near = np.arange(len(sets)), [], first.copy()
    for i in [*np.flatnonzero(first), *np.flatnonzero(~first)]:
        if not opens[i] or near[i] and not first[i]:
            continue
        own = np.zeros(len(holders), bool)
        own[token[starts[i] : starts[i] + sizes[i]]] = True
        both = np.add.reduceat(own[token].astype(np.int64), starts)
        linked = np.flatnonzero(100 * both >= percent * (sizes + sizes[i] - both))
        if first[i]:
            near[linked] = True
        for j in linked:
            if label[i] != label[j]:
                label[label == label[j]] = label[i]
                links.append((i, j))
    return links, near


def _compare(chunks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` within each (``leader``, ``chunk``, ``block``), and as ``b`` = NULL the sets left for other chunks."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("first", "descending"), ("digest", "ascending")])
        digests = table["digest"].to_pylist()
        once = [i for i, x in enumerate(digests) if i == 0 or x != digests[i - 1]]  # a text may have been read twice
        table, digests = table.take(once), [digests[i] for i in once]
        first = table["first"].to_numpy()
        links, near = group_links([np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()], first, percent)
        pairs = [(digests[i], digests[j]) for i, j in links]
        if table["split"][0].as_py():
            pairs += [(digests[i], None) for i in np.flatnonzero(~near)]
        leader = table["leader"][0].as_py()
        return pa.table({"leader": pa.array([leader] * len(pairs), pa.binary()), "a": pa.array([x for x, _ in pairs], pa.binary()), "b": pa.array([x for _, x in pairs], pa.binary())})

    return chunks.join(sets, "digest").groupBy("leader", "chunk", "block").applyInArrow(run, "leader binary, a binary, b binary")


def _links(df: DataFrame, signatures: DataFrame, text: str, words: int, percent: int) -> DataFrame:
    """Links between sets that connect all similar ones: columns ``a`` and ``b``."""
    banded = signatures.select("digest", "n_shingles", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("digest").alias("leader"), F.max("digest").alias("last")).filter("leader < last")
    members = stored(banded.join(leaders, "band").select("leader", "digest", "n_shingles").distinct(), "set-groups")
    # One text stands for each set that is in a group.
    read = signatures.join(members.select("digest").distinct(), "digest", "left_semi").groupBy("digest").agg(F.min("__key").alias("__key"))
    read = stored(read.select("__key").distinct(), "set-texts")
    sets = stored(_sets(df.join(if_small(read), "__key", "left_semi"), text, words), "sets")

    parts = members.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / CHUNK).cast("int").alias("parts"))
    placed = members.join(parts, "leader").withColumn("first", F.col("digest") == F.col("leader"))
    own = F.pmod(F.xxhash64("digest"), F.col("parts")).cast("int")
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    chunks = placed.select(
        "leader", "digest", "first", F.lit(0).alias("block"), (F.col("parts") > 1).alias("split"),
        F.explode(F.when(F.col("first"), everywhere).otherwise(F.array(own))).alias("chunk"),
    )
    found = stored(_compare(chunks, sets, percent), "set-links")
    links = found.filter("b is not null").select("a", "b")
    visitors = found.filter("b is null").select("leader", F.col("a").alias("digest")).distinct()
    if visitors.isEmpty():
        return links
    visitors = visitors.join(placed.drop("first"), ["leader", "digest"])
    blocks = visitors.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / CHUNK).cast("int").alias("blocks"))
    guests = visitors.join(blocks, "leader").select(
        "leader", "digest", F.lit(True).alias("first"), F.pmod(F.xxhash64("digest", F.lit(1)), F.col("blocks")).cast("int").alias("block"),
        F.lit(False).alias("split"), F.explode(everywhere).alias("chunk"),
    )
    hosts = placed.join(blocks, "leader").select(
        "leader", "digest", F.lit(False).alias("first"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.lit(False).alias("split"), own.alias("chunk"),
    )
    more = _compare(guests.unionByName(hosts), sets, percent)
    return links.union(stored(more.select("a", "b"), "set-links"))


def near_duplicates(df: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Per row: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts link when their sets of ``words``-word n-grams (A-Z as a-z; a
    shorter text has one, of all its words) have a Jaccard similarity of at
    least ``percent`` in 100. ``component_id`` is the lowest id that links
    reach. One row of each component is kept, that with the lowest id; rows
    equal in id and text share one ``__key`` and are kept together. NULL and
    empty texts link with nothing and are kept. NULL ids come last.
    """
    source = df.select(id_column, text, F.xxhash64(id_column, text).alias("__key"))
    signatures = stored(set_signatures(source, text, words, percent), "signatures")
    full = signatures.filter("n_shingles > 0")
    lowest = F.min(F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"), F.col("__key").alias("key")))
    nodes = connected_components(_links(source, full, text, words, percent))
    sets = full.groupBy("digest").agg(lowest.alias("low")).join(nodes.withColumnRenamed("node", "digest"), "digest", "left")
    sets = stored(sets.withColumn("component", F.coalesce("component", "digest")), "set-components")
    best = sets.groupBy("component").agg(F.min("low").alias("best"))
    of_set = sets.join(best, "component").select("digest", "best")
    return signatures.join(of_set, "digest", "left").select(
        id_column, "n_shingles",
        F.when(F.col("best").isNull(), F.col(id_column)).otherwise(F.col("best.id")).alias("component_id"),
        F.coalesce(F.col("best.key") == F.col("__key"), F.lit(True)).alias("kept"), "__key",
    )


def keep_one(df: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``df``, with all their columns, without all but one row of each component of near duplicates."""
    names = [f"`{c}`" for c in df.columns]
    rows = stored(near_duplicates(df, id_column, text, words, percent), "near-duplicates")
    keyed = df.withColumn("__key", F.xxhash64(id_column, text))
    kept = keyed.join(if_small(stored(rows.filter("not kept").select("__key").distinct(), "dropped")), "__key", "left_anti")
    repeated = stored(rows.filter("kept and n_shingles > 0").groupBy("__key").count().filter("count > 1").select("__key"), "repeated")
    if repeated.isEmpty():
        return kept.select(*names)
    once = kept.join(if_small(repeated), "__key", "left_semi").dropDuplicates(["__key"])
    return kept.join(if_small(repeated), "__key", "left_anti").unionByName(once).select(*names)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: four-word n-grams, similarity of 0.85 or more."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs, words=4, percent=85).select("doc_id", "n_shingles", "component_id")
