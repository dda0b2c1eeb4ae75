"""Near-duplicate embeddings by cosine, with early stopping along principal components.

Vectors are scaled to length 1 and turned to their principal components, which
changes no cosine. Tiles of vectors are compared over the leading components
first. What the others can still add is at most the product of both remaining
lengths, and pairs that can't reach the threshold are dropped at once.

The vectors are laid out in cells, by the side of the median on which their
leading components lie, with as many halvings as keep cells at a given size. A
vector is copied to all later cells that can hold vectors close enough, so no
link is lost and two cells meet once. How many cells that leaves depends on the
data: few if the leading components tell the vectors apart, all of them if no
component does. Cells therefore grow with the table until a task is full: up
to half a million vectors, a vector has no more than a fixed number of copies.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm.components import connected_components
from creditflow.llm.tables import stored
from creditflow.sources.tables import read_table

#: Vectors in a cell: an eighth of all, but no fewer than CELL and no more than FULL_CELL.
CELL = 4096
FULL_CELL = 65_536
CELLS = 8
TILE = 512
LEADING = 16
_EXACT = 1e-9  # rounding that the bounds allow for


def _valid(v: Column) -> Column:
    """Whether a vector has a direction: only finite components, not all of them 0."""
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(v) > 0) & ~odd & F.exists(v, lambda x: x != 0), F.lit(False))


def _node(v: Column) -> Column:
    """A key of a vector's values."""
    return F.concat_ws(":", F.xxhash64(v), F.hash(v))


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows of ``a`` and ``b`` (of length 1) whose product is at least ``threshold``."""
    left = lambda x, d: np.sqrt(np.maximum((x[:, d:] ** 2).sum(axis=1), 0))
    d = min(LEADING, a.shape[1])
    reach = np.column_stack([a[:, :d], left(a, d)]) @ np.column_stack([b[:, :d], left(b, d)]).T
    i, j = np.nonzero(reach >= threshold - _EXACT)
    product = np.einsum("ij,ij->i", a[i, :d], b[j, :d])
    while d < a.shape[1]:
        end = min(2 * d, a.shape[1])
        product = product + np.einsum("ij,ij->i", a[i, d:end], b[j, d:end])
        d = end
        near = product + left(a, d)[i] * left(b, d)[j] >= threshold - (_EXACT if d < a.shape[1] else 0)
        i, j, product = i[near], j[near], product[near]
    return (i, j) if d > LEADING else (i[product >= threshold], j[product >= threshold])


def _cells(distinct: DataFrame, components: np.ndarray, medians: np.ndarray, threshold: float) -> DataFrame:
    """Replace ``unit`` by ``vector`` (turned), ``cell`` and ``visits`` (its own and all later cells to compare with)."""
    reach, bits = 2 - 2 * threshold + _EXACT, len(medians)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = components.shape[0]
            flat = batch.column("unit").flatten().to_numpy().reshape(-1, size)
            turned = flat @ components
            apart = turned[:, :bits] - medians
            own = ((apart > 0) << np.arange(bits)).sum(axis=1)
            visits = []
            for cell, d in zip(own.tolist(), (apart**2).tolist(), strict=True):
                found = [(cell, 0.0)]
                for k in range(bits):
                    found += [(c ^ (1 << k), s + d[k]) for c, s in found if s + d[k] <= reach]
                visits.append([c for c, _ in found if c >= cell])
            columns = [batch.column(c) for c in ("node", "low", "copies", "size")]
            vectors = pa.ListArray.from_arrays(np.arange(0, turned.size + 1, size, dtype=np.int32), turned.ravel())
            columns += [vectors, pa.array(own, pa.int32()), pa.array(visits, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["node", "low", "copies", "size", "vector", "cell", "visits"])

    low = distinct.schema["low"].dataType.simpleString()
    return distinct.mapInArrow(run, f"node string, low {low}, copies long, size int, vector array<double>, cell int, visits array<int>")


def _compare(tasks: DataFrame, threshold: float) -> DataFrame:
    """Per vector and task: ``n`` linked rows, and an edge to the lowest vector that the task's links reach."""

    def run(table: pa.Table) -> pa.Table:
        home, guest = table["home"].to_numpy(), table["guest"].to_numpy()
        nodes, copies = np.array(table["node"].to_pylist(), object), table["copies"].to_numpy()
        vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
        b, a = np.flatnonzero(home), np.flatnonzero(~home)
        total, label = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        _, same = np.unique(nodes, return_inverse=True)  # a vector may be in both roles
        first = np.full(same.max() + 1, len(nodes))
        np.minimum.at(first, same, label)
        label = first[same]
        for start, other in itertools.product(range(0, len(a), TILE), range(0, len(b), CELL)):
            rows, across = a[start : start + TILE], b[other : other + CELL]
            i, j = linked_pairs(vectors[rows], vectors[across], threshold)
            i, j = rows[i], across[j]
            np.add.at(total, i, copies[j])
            np.add.at(total, j, np.where(guest[i], copies[i], 0))  # other cells come here once for both sides
            i, j = first[same[i]], first[same[j]]
            while True:
                low = np.minimum(label[i], label[j])
                if (low == label[i]).all() and (low == label[j]).all():
                    break
                np.minimum.at(label, i, low)
                np.minimum.at(label, j, low)
        out = np.flatnonzero((total > 0) | (label != first[same]))
        return pa.table({"node": pa.array(nodes[out].tolist(), pa.string()), "n": total[out], "to": pa.array(nodes[label[first[same[out]]]].tolist(), pa.string())})

    return tasks.groupBy("size", "cell", "block", "part").applyInArrow(run, "node string, n long, to string")


def cosine_links(df: DataFrame, id_column: str = "vec_id", vector: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """Per row: its id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows whose cosine with it is at least
    ``threshold``, ``component_id`` is the lowest id that links reach, and the
    row with that id is kept. A vector that is NULL, empty or zero or holds a
    NULL or non-finite component links with nothing, and so do vectors of
    different lengths. Equal vectors are compared once and all counted.
    """
    rows = df.select(id_column, F.when(_valid(F.col(vector)), F.transform(vector, lambda x: x.cast("double") + F.lit(0.0))).alias("v"))
    rows = rows.withColumn("node", F.when(F.col("v").isNotNull(), _node(F.col("v"))))
    top = F.array_max(F.transform("v", F.abs))
    scaled = F.transform("v", lambda x: x / F.col("top"))  # squares of very large or small values stay finite
    distinct = stored(
        rows.filter("v is not null").groupBy("node", "v").agg(F.min(id_column).alias("low"), F.count(F.lit(1)).alias("copies"))
        .withColumn("top", top).withColumn("v", scaled).withColumn("norm", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)))
        .select("node", "low", "copies", F.size("v").alias("size"), F.transform("v", lambda x: x / F.col("norm")).alias("unit")), "unit-vectors",
    )
    n, longest = distinct.agg(F.count(F.lit(1)), F.max("size")).first()
    if not n:
        return rows.select(id_column, F.lit(0).cast("long").alias("n_links"), F.col(id_column).alias("component_id"), F.lit(True).alias("kept"))
    padded = distinct.withColumn("unit", F.concat("unit", F.array_repeat(F.lit(0.0), F.lit(longest) - F.col("size"))))
    cell = min(max(CELL, math.ceil(n / CELLS)), FULL_CELL)
    components, bits = np.eye(longest), min(max(0, math.ceil(math.log2(n / cell))), longest)
    if n > 1:
        components = PCA(k=longest, inputCol="x", outputCol="y").fit(padded.select(array_to_vector("unit").alias("x"))).pc.toArray()
    leading = [F.aggregate(F.zip_with("unit", F.array(*[F.lit(float(c)) for c in components[:, k]]), lambda x, c: x * c), F.lit(0.0), lambda s, x: s + x) for k in range(bits)]
    medians = np.array(padded.agg(*[F.percentile_approx(x, 0.5, 1000) for x in leading]).first() if bits else [], float)
    placed = stored(_cells(padded, components, medians, threshold), "vector-cells")

    # Full cells and their visitors are dealt out over several tasks.
    split = lambda key, parts, salt: F.pmod(F.xxhash64("node", F.lit(salt)), F.col(parts)).cast("int").alias(key)
    every = lambda key, parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1)).alias(key)
    blocks = placed.groupBy("size", "cell").agg(F.ceil(F.count(F.lit(1)) / cell).cast("int").alias("blocks"))
    guests = placed.select("size", "node", "copies", "vector", F.col("cell").alias("own"), F.explode("visits").alias("cell")).withColumn("guest", F.col("own") != F.col("cell"))
    parts = guests.groupBy("size", "cell").agg(F.ceil(F.count(F.lit(1)) / cell).cast("int").alias("parts"))
    sizes = stored(blocks.join(parts, ["size", "cell"]), "cells")
    columns = ["size", "cell", "node", "copies", "vector"]
    homes = placed.join(sizes, ["size", "cell"]).select(*columns, F.lit(True).alias("home"), F.lit(False).alias("guest"), split("block", "blocks", 1), every("part", "parts"))
    guests = guests.join(sizes, ["size", "cell"]).select(*columns, F.lit(False).alias("home"), "guest", every("block", "blocks"), split("part", "parts", 2))
    found = stored(_compare(homes.union(guests), threshold), "vector-links")

    links = found.groupBy("node").agg(F.sum("n").alias("n"))
    nodes = connected_components(found.filter("node != to").select(F.col("node").alias("a"), F.col("to").alias("b")))
    member = placed.select("node", "low").join(nodes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = member.groupBy("component").agg(F.min("low").alias("lowest"))
    by_node = member.join(lowest, "component").join(links, "node", "left").select("node", "lowest", F.coalesce("n", F.lit(1)).alias("n"))
    component = F.when(F.col("lowest").isNull(), F.col(id_column)).otherwise(F.col("lowest"))
    return rows.join(by_node, "node", "left").select(
        id_column, F.greatest(F.coalesce(F.col("n") - 1, F.lit(0)), F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col(id_column).eqNullSafe(component).alias("kept"),
    )


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all embeddings, at a cosine of 0.95 or more."""
    return cosine_links(read_table(spark, tables_dir, "embeddings"))
