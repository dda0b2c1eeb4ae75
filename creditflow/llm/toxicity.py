"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled texts: one of ordinary
words, one that holds the segments of toxic texts besides. A window is one word in
a fixed frame, so that its length after compression depends on the word alone.
A window that gets shorter with the toxic dictionary than with the ordinary one
resembles toxic text. Thresholds on the difference, and how much the windows
beyond each count, are calibrated on other labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditflow.llm.logistic import fit_logistic, predict
from creditflow.llm.tables import stored
from creditflow.llm.words import text_slices
from creditflow.sources.tables import read_table

#: The model is fitted on about so many labelled texts at most.
LABELLED = 20_000
ORDINARY_WORDS = 6_000
TOXIC_WORDS = 4_000
#: A toxic segment is in at least this share of the toxic texts, and so many, which leaves out what only
#: copies of a few texts hold; and it occurs so many times as often in a toxic text as in another.
LEAST_SHARE = 0.025
LEAST_TEXTS = 5
LEAST_RATIO = 10
#: Of a segment's occurrences in one text so many count, so that no single text decides.
MOST_TIMES = 16
#: Segments are whole words and word starts of these lengths.
STARTS = (4, 5)
STEPS = 5
TABLE_WORDS = 300_000
LONG_WORD = 64


def _compressor(content: bytes):
    """Compresses with ``content`` as its dictionary and without headers, so that lengths compare.

    The search is deep enough to find matches far from the dictionary's end, where the toxic segments are.
    """
    parameters = zstandard.ZstdCompressionParameters.from_level(
        3, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0,
        min_match=4, strategy=zstandard.STRATEGY_LAZY2, window_log=18, chain_log=18, hash_log=17, search_log=7, target_length=64,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters).compress


class WindowTable(dict):
    """For each word seen, by how many bytes the toxic dictionary shortens its window; 0 to STEPS."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        super().__init__()
        self.ordinary, self.both = _compressor(ordinary), _compressor(toxic + ordinary)
        self.frame = b" " + ordinary[-64:-24]

    def __missing__(self, word: str) -> int:
        window = b" " + word.encode() + self.frame
        out = min(max(len(self.ordinary(window)) - len(self.both(window)), 0), STEPS)
        if len(word) <= LONG_WORD:
            self[word] = out
        return out

    def features(self, text: str) -> np.ndarray:
        """Of each threshold, how many windows reach it: in logarithms, and against the text's length."""
        gains = np.fromiter(map(self.__getitem__, text.lower().split()), np.int8)
        reached = np.cumsum(np.bincount(gains, minlength=STEPS + 1)[::-1])[::-1][1:]
        return np.concatenate([np.log1p(reached), reached / np.sqrt(len(gains) + 2)])


_tables: dict[int, WindowTable] = {}


def _table(dictionaries: tuple[bytes, bytes]) -> WindowTable:
    """This Python worker's table for a pair of dictionaries."""
    key = hash(dictionaries)
    if key not in _tables:
        _tables.clear()
        _tables[key] = WindowTable(*dictionaries)
    return _tables[key]


def _segment_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per segment how often it occurs in toxic and in other texts, and in how many of each it does."""
    for whole in batches:
        for a, b in text_slices(whole, "text"):
            times, texts = (Counter(), Counter()), (Counter(), Counter())
            part = whole.slice(a, b - a)
            for text, y in zip(part.column("text").to_pylist(), part.column("y").to_pylist(), strict=True):
                found: Counter = Counter()
                for word, n in Counter((text or "").lower().split()).items():
                    for segment in {word, *[word[:k] for k in STARTS]}:
                        found[segment] += n
                times[y].update({x: min(n, MOST_TIMES) for x, n in found.items()})
                texts[y].update(found.keys())
            words = list(texts[0].keys() | texts[1].keys())
            columns = [pa.array([c[w] for w in words], pa.int64()) for c in (times[1], times[0], texts[1], texts[0])]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *columns], ["word", "toxic", "other", "toxic_texts", "other_texts"])


def train_dictionaries(labelled: DataFrame) -> tuple[bytes, bytes]:
    """Contents of the toxic and of the ordinary dictionary, from ``text`` and ``y``; the most telling segments stand last.

    Segments count by how often they occur: some are in ordinary texts too, but only toxic texts repeat them.
    """
    columns = ["toxic", "other", "toxic_texts", "other_texts"]
    found = labelled.select("text", "y").mapInArrow(_segment_counts, ", ".join(["word string", *[f"{c} long" for c in columns]]))
    counts = stored(found.groupBy("word").agg(*[F.sum(c).alias(c) for c in columns]), "segment-counts")
    texts = labelled.agg(F.sum("y"), F.count(F.lit(1))).first()
    toxic, other = texts[0] or 0, texts[1] - (texts[0] or 0)
    ratio = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("other") + 0.5) / (other + 1))
    telling = (F.col("toxic_texts") >= max(LEAST_TEXTS, LEAST_SHARE * toxic)) & (ratio > LEAST_RATIO) & (F.length("word") > 2)
    lists = (
        counts.filter(telling).orderBy(F.desc(F.col("toxic") * F.log(ratio)), "word").limit(TOXIC_WORDS),
        counts.filter(~telling & (F.col("other") > 0)).orderBy(F.desc("other_texts"), "word").limit(ORDINARY_WORDS),
    )
    return tuple((" " + " ".join(r["word"] for r in reversed(x.select("word").collect())) + " ").encode() for x in lists)


def _map(df: DataFrame, text: str, name: str, kind: T.DataType, values) -> DataFrame:
    """Add the column ``name`` with ``values`` of a list of texts."""
    kept = [f for f in df.schema.fields if f.name != name]
    schema = T.StructType([*kept, T.StructField(name, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for a, b in text_slices(whole, text):
                batch = whole.slice(a, b - a)
                columns = [batch.column(f.name) for f in kept]
                yield pa.RecordBatch.from_arrays([*columns, values(batch.column(text).to_pylist())], schema.names)

    return df.mapInArrow(run, schema)


def _features(texts: list, dictionaries: tuple[bytes, bytes]) -> np.ndarray:
    table = _table(dictionaries)
    if len(table) > TABLE_WORDS:
        table.clear()
    return np.array([table.features(x or "") for x in texts])


class ToxicityModel:
    """Two dictionaries and the weights of the windows beyond each threshold."""

    def __init__(self, dictionaries: tuple[bytes, bytes], weights: np.ndarray):
        self.dictionaries, self.weights = dictionaries, weights

    def score(self, df: DataFrame, text: str = "text", name: str = "score") -> DataFrame:
        """Add the probability that a text is toxic, from the whole text; NULL counts as an empty text."""
        dictionaries, weights = self.dictionaries, self.weights
        return _map(df, text, name, T.DoubleType(), lambda texts: pa.array(predict(_features(texts, dictionaries), weights), pa.float64()))


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from about LABELLED texts at most: half for the dictionaries, half for the thresholds.

    ``labels`` holds ids and labels 0 or 1; rows with NULL in either don't count. The sample is drawn
    by a hash of the id. Without labels of both kinds every score is the same.
    """
    known = labels.select(id_column, F.col(label).cast("int").alias("__y")).dropna()
    share = min(1.0, LABELLED / max(known.count(), 1))
    draw = F.pmod(F.xxhash64(F.col(id_column), F.lit("toxicity")), F.lit(1_000_000))
    sample = known.filter(draw < int(share * 1_000_000))
    texts = docs.select(id_column, text).join(F.broadcast(sample), id_column)  # the sample is bounded
    texts = stored(texts.select(F.col(text).alias("text"), F.col("__y").alias("y"), (F.pmod(F.xxhash64(F.col(id_column), F.lit("half")), F.lit(2)) == 0).alias("first")), "labelled-texts")
    dictionaries = train_dictionaries(texts.filter("first"))
    values = lambda x: pa.array(_features(x, dictionaries).tolist(), pa.list_(pa.float64()))
    rows = _map(texts.filter("not first").select("text", "y"), "text", "x", T.ArrayType(T.DoubleType()), values).select("x", "y").collect()
    x = np.array([r["x"] for r in rows]).reshape(len(rows), 2 * STEPS)
    return ToxicityModel(dictionaries, fit_logistic(x, np.array([r["y"] for r in rows], float)))


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a row belongs to the fifth whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose toxicity is below one half, with all their columns."""
    scored = fit(docs, labels).score(docs, name="__toxicity")
    return scored.filter(F.col("__toxicity") < 0.5).drop("__toxicity")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, tables_dir, "labels").filter(~held_out()))
    return model.score(docs).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
