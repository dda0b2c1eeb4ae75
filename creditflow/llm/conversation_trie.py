"""The trie of conversation prefixes: what conversations share, and what storing it once saves.

Each distinct sequence of first turns is a node, known by a hash of its turns.
Values are summed over subtrees in bands of a fixed number of levels: a node
adds its own only to its ancestors inside its band, so even a very long
conversation gives few rows per turn. The roots of the bands then form a trie
of their own with as many times fewer levels, which is summed up the same way,
and each band root's complete total is added to its ancestors in the band above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from creditflow.llm.tables import join_spread, stored

#: Levels in a band.
BAND = 16
#: Conversations whose ids are written into one piece of a list.
LIST_IDS = 4096
SUMS = ["n_leaves", "saved_tokens"]


def prefixes(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation and number of first turns, from none to all.

    ``key`` names the sequence of these turns, ``chars`` counts the code points
    of the last one and ``ends`` tells whether it is the whole conversation.
    """
    start = (turns if ids is None else ids).select("conv_id").filter("conv_id is not null").distinct().select(
        "conv_id", F.lit(0).alias("depth"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(0).alias("chars")
    )
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "a", "b")
    hashed = turns.filter("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit("turn"), role).alias("b"), F.length(text).alias("chars"),
    ).withColumn("depth", F.row_number().over(in_order))
    # A turn is hashed with its place, so that the running XOR tells sequences apart, not sets.
    placed = hashed.select("conv_id", "depth", F.xxhash64("depth", "a", "b").alias("a"), F.xxhash64("b", "depth", "a").alias("b"), "chars")
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    key = F.struct(F.bit_xor("a").over(by_depth).alias("a"), F.bit_xor("b").over(by_depth).alias("b"))
    return start.unionByName(placed).select("conv_id", "depth", key.alias("key"), "chars", F.lead("depth").over(by_depth).isNull().alias("ends"))


def with_path(steps: DataFrame, band: int) -> DataFrame:
    """Add ``path``: the keys of the nearest ``band`` ancestors, farthest first, and the node's own."""
    before = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(-band, 0)
    return steps.withColumn("path", F.collect_list("key").over(before))


def subtree_sums(steps: DataFrame, nodes: DataFrame, values: list[str], band: int = BAND) -> DataFrame:
    """Sums of ``values`` over each node's subtree, as a stored table of ``key`` and the sums.

    ``steps`` has the ``key`` of each conversation (``conv_id``) at each
    ``depth``, ``nodes`` one row per ``key`` with its ``depth``, ``path`` and values.
    """
    inside = F.slice("path", -(F.col("depth") % band + 1), F.col("depth") % band + 1)
    sums = [F.sum(c).alias(c) for c in values]
    within = stored(nodes.select(F.explode(inside).alias("key"), *values).groupBy("key").agg(*sums), "band-sums")
    if nodes.filter(F.col("depth") >= band).isEmpty():
        return within
    # The roots of the bands, as a trie with one level for each band.
    upper = steps.filter(F.col("depth") % band == 0).select("conv_id", (F.col("depth") / band).cast("int").alias("depth"), "key")
    paths = with_path(upper, band).groupBy("key").agg(F.first("depth").alias("depth"), F.first("path").alias("path"))
    roots = stored(paths.join(within, "key"), "band-roots")
    complete = subtree_sums(upper, roots, values, band)
    above = nodes.filter((F.col("depth") % band == 0) & (F.col("depth") > 0)).select("key", F.slice("path", 2, band - 1).alias("inner"))
    passed = complete.join(above, "key").select(F.explode("inner").alias("key"), *values)
    others = within.join(roots.select("key"), "key", "left_anti")
    return stored(others.unionByName(passed).groupBy("key").agg(*sums).unionByName(complete), "subtree-sums")


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's pieces joined by commas; the pieces come in order, and none is kept."""
    last, digest = None, None
    for batch in batches:
        done = []
        for a, b, piece in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "piece")), strict=True):
            if (a, b) == last:
                digest.update(b",")
            else:
                if last is not None:
                    done.append((*last, digest.hexdigest()))
                last, digest = (a, b), hashlib.sha256()
            digest.update(piece.encode())
        yield _digest_rows(done)
    if last is not None:
        yield _digest_rows([(*last, digest.hexdigest())])


def _digest_rows(rows: list) -> pa.RecordBatch:
    kinds = {"a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], list(kinds))


def end_lists(steps: DataFrame) -> DataFrame:
    """Per ``key`` at which conversations end, the SHA-256 of their ids, ascending and joined by commas.

    Ids are sorted and written in pieces of LIST_IDS possible ids; only the
    digest itself, which has to read a list from start to end, is left to one task.
    """
    block = F.floor(F.col("conv_id") / LIST_IDS).alias("block")
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string"))
    pieces = steps.filter("ends").groupBy("key", block).agg(F.array_join(ids, ",").alias("piece")).select("key.a", "key.b", "block", "piece")
    sorted_pieces = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "block").drop("block")
    return sorted_pieces.mapInArrow(_list_digests, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("key"), "ends_sha256")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``;
    others are ignored. A conversation's turns are ordered by ``turn``, NULL
    first, equal ones by role and then in a fixed order; each counts, repeated
    rows too. NULL roles and texts are empty, and rows without a ``conv_id``
    are left out. ``ids`` names all conversations, if some have no turns.

    A node is named by ``conv_id``, the lowest conversation that starts with
    its turns, and ``depth``, their number. ``parent_conv_id`` names the node
    of one turn less. ``n_convs`` conversations start with it, ``n_children``
    nodes continue it by a turn, and ``n_leaves`` nodes without a continuation
    lie in its subtree. ``saved_tokens`` is what its subtree saves in code points if a
    shared turn is stored once. ``ends_sha256`` is the digest of the ids that
    end there. Without conversations there are no rows.
    """
    steps = stored(prefixes(turns, ids), "prefixes")
    found = with_path(steps, band).groupBy("key").agg(
        F.first("depth").alias("depth"), F.first("path").alias("path"), F.first("chars").alias("chars"), F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"), F.sum(F.col("ends").cast("long")).alias("n_ends"),
    )
    nodes = stored(found.select(
        "key", "depth", "path", "conv_id", "n_convs", F.get("path", F.size("path") - 2).alias("parent"),
        (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    ), "trie-nodes")
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    names = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = join_spread(nodes.select("key", "depth", "conv_id", "n_convs", "parent"), names, "parent")
    whole = linked.join(subtree_sums(steps, nodes, SUMS, band), "key").join(children, "key", "left").join(end_lists(steps), "key", "left")
    return whole.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        *SUMS, F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
