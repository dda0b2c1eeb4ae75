"""SentencePiece encoding and decoding with a table of distinct words.

In a model whose pieces never hold a white-space mark after another
character, no piece reaches from one marked word into the next. So each
distinct marked word is segmented once, and the ids of a text are those of
its words, in order. The table lives in the Python worker and is emptied when
it grows past a limit, so memory stays bounded and no rows are shuffled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditflow.llm.words import text_slices
from creditflow.sources.tables import read_table

_MARK = "▁"
_MARKED = re.compile(" +[^ ]*")
TABLE_WORDS = 300_000
LONG_WORD = 64


class WordTable(dict):
    """Ids of each marked word seen, as bytes of 32-bit integers; words are written without their first mark."""

    def __init__(self, model_file: str):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        if any(_MARK in p.lstrip(_MARK) for p in pieces):
            raise ValueError("the model has pieces that reach over white space; it needs whole texts")

    def __missing__(self, word: str) -> bytes:
        ids = self.model.encode(word) if word else [self.model.piece_to_id(_MARK)]  # a mark alone
        ids = np.array(ids, np.int32).tobytes()
        if len(word) <= LONG_WORD:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if _MARK in text:
            text = text.replace(_MARK, " ")  # the model takes both for the same mark
        if "  " in text or text[:1] == " " or text[-1:] == " ":
            words = [w[1:] for w in _MARKED.findall(" " + text)]
        elif text:
            words = text.split(" ")
        else:
            return b""
        return b"".join(map(self.__getitem__, words))


_tables: dict[str, WordTable] = {}


def word_table(model_file: str) -> WordTable:
    """This Python worker's table for a model."""
    if model_file not in _tables:
        _tables[model_file] = WordTable(model_file)
    return _tables[model_file]


def encode_decode(df: DataFrame, model_file: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the SentencePiece ids of each text and the text that the model decodes from them.

    ``ids`` and ``decoded`` replace columns of the same names. The ids equal
    those of the library for the whole text, without begin or end ids. A NULL
    or empty text has no ids and decodes to an empty text.
    """
    kept = [f for f in df.schema.fields if f.name not in (ids, decoded)]
    schema = T.StructType([*kept, T.StructField(ids, T.ArrayType(T.IntegerType(), False)), T.StructField(decoded, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(model_file)
        for whole in batches:
            for a, b in text_slices(whole, text):
                batch = whole.slice(a, b - a)
                coded = [table.encode(x or "") for x in batch.column(text).to_pylist()]
                ends = np.cumsum([0, *(len(x) // 4 for x in coded)]).astype(np.int32)
                values = np.frombuffer(b"".join(coded), np.int32)
                texts = [table.model.decode(np.frombuffer(x, np.int32).tolist()) for x in coded]
                columns = [batch.column(f.name) for f in kept]
                columns += [pa.ListArray.from_arrays(pa.array(ends), pa.array(values)), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in schema.fields])
                if len(table) > TABLE_WORDS:
                    table.clear()

    return df.mapInArrow(run, schema)


def default_model() -> str:
    """``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_digests(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Per document: the number of ids, and SHA-256 digests of the ids and of the decoded text.

    The ids are digested as decimal numbers joined by commas.
    """
    model_file = model_file or default_model()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_decode(docs, model_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
