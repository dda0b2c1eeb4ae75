"""Token ids as Arrow files of equal-length sequences.

Each task writes the ids of its documents, in order, as one Arrow file. Its
record batches hold two fixed-size-list columns: ``ids`` (sequences of equal
length) and ``mask`` (true for ids, false for padding behind the last one). A
memory-mapped file gives any sequence, or any document, without copying. An
index file beside it says where each document starts. A manifest table that
Spark writes names the files of the successful tasks only, so repeated and
lost tasks leave nothing that counts.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from creditflow.llm.words import text_slices
from creditflow.sources.tables import read_table, run_dir

SEQUENCE = 2048
BATCH_SEQUENCES = 512
TABLE_WORDS = 1_500_000  # about 300 MB
LONG_WORD = 64
_DOUBLE = re.compile(r"\s\s")
_BOUNDARY = re.compile(r"(?<=\S)(?= \S)")
_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
_PLAIN = re.compile(f"([{_LATIN}]+)([!-/:-@\\[-`{{-~]*)")


class WordIds(dict):
    """Ids of each word with the space or line break before it, as bytes of unsigned 16-bit integers.

    A byte-level tokenizer splits text before each single space that follows
    a character other than white space, so the pieces can be encoded apart.
    It also splits after each run of letters, so a word of Latin letters goes
    straight to the tokenizer's model, and marks behind it are looked up apart.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("ids of this tokenizer don't fit into 16 bits")
        self.model, self.marks = self.tokenizer.model, {}
        in_bytes = lambda text: self.tokenizer.pre_tokenizer.pre_tokenize_str(text)[0][0]
        self.letters = {i: in_bytes(chr(i)) for i in range(0xC0, 0x100) if _PLAIN.fullmatch(chr(i))}
        self.space, self.line = in_bytes(" "), self.ids("\n")

    def ids(self, text: str) -> bytes:
        return array("H", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        line = word[:1] == "\n"
        plain = _PLAIN.fullmatch(word, line)
        if not plain:
            return self.ids(word if line else " " + word)
        letters, marks = plain.groups()
        if marks:
            behind = self.marks.get(marks) or self.ids(marks)
            if len(marks) <= 2:  # so that the table stays small
                self.marks[marks] = behind
            return self[word[: -len(marks)]] + behind
        letters = letters if letters.isascii() else letters.translate(self.letters)
        tokens = self.model.tokenize(letters if line else self.space + letters)
        return (self.line if line else b"") + array("H", [t.id for t in tokens]).tobytes()

    def __missing__(self, word: str) -> bytes:
        out = self._word(word)
        if len(word) <= LONG_WORD:
            self[word] = out
        return out

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as the tokenizer gives them."""
        if _DOUBLE.search(text):
            first, *rest = _BOUNDARY.split(text)
            rest = [x[1:] for x in rest]
        else:
            first, *rest = text.replace("\n", " \n").split(" ")  # a single line break is a piece of its own
        return (self.ids(first) if first else b"") + b"".join(map(self.__getitem__, rest))


_word_ids: dict[str, WordIds] = {}


def _column(values: np.ndarray, sequence: int) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values), sequence)


class SequenceWriter:
    """Writes ids as record batches of equal-length sequences; only the last one is padded."""

    def __init__(self, sink, sequence: int):
        self.sequence, self.rest = sequence, b""
        self.schema = pa.schema([("ids", pa.list_(pa.uint16(), sequence)), ("mask", pa.list_(pa.bool_(), sequence))])
        self.writer = pa.ipc.new_file(sink, self.schema)

    def write(self, ids: bytes) -> None:
        self.rest += ids
        full = self.sequence * BATCH_SEQUENCES  # only the last batch may be shorter
        self._flush(len(self.rest) // 2 // full * full)

    def _flush(self, n: int) -> None:
        values, self.rest = np.frombuffer(self.rest[: 2 * n], np.uint16), self.rest[2 * n :]
        step = self.sequence * BATCH_SEQUENCES
        for a in range(0, n, step):
            part = values[a : a + step]
            full = -(-len(part) // self.sequence) * self.sequence
            mask = np.arange(full) < len(part)
            part = np.concatenate([part, np.zeros(full - len(part), np.uint16)])
            self.writer.write_batch(pa.record_batch([_column(part, self.sequence), _column(mask, self.sequence)], schema=self.schema))

    def close(self) -> None:
        if self.rest:
            self._flush(len(self.rest) // 2)
        self.writer.close()


def write_token_files(
    df: DataFrame, path: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text: str = "text", sequence: int = SEQUENCE
) -> DataFrame:
    """Encode all texts in ascending order of ``id_column`` and write them below ``path``.

    ``end_id`` follows each document. A NULL text counts as empty, a NULL id
    comes first, rows with equal ids are all written. Returns the manifest:
    ``part`` (order of the files), ``file``, ``n_docs``, ``n_tokens`` and
    ``start`` (ids in all files before). ``path`` may lie in any storage that
    pyarrow reaches by URI.
    """
    end = np.array([end_id], np.uint16).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _word_ids:
            _word_ids[tokenizer_file] = WordIds(tokenizer_file)
        table, part = _word_ids[tokenizer_file], TaskContext.get().partitionId()
        fs, folder = pa.fs.FileSystem.from_uri(path)
        name, writer, docs, counts = f"{part:06d}-{uuid.uuid4().hex[:8]}", None, [], []
        for whole in batches:
            for a, b in text_slices(whole, text):
                if writer is None:
                    fs.create_dir(folder, recursive=True)
                    sink = fs.open_output_stream(f"{folder}/{name}.arrow")
                    writer = SequenceWriter(sink, sequence)
                coded = [table.encode(x or "") + end for x in whole.column(text).slice(a, b - a).to_pylist()]
                writer.write(b"".join(coded))
                counts += [len(x) // 2 for x in coded]
                docs.append(whole.column(id_column).slice(a, b - a))
                if len(table) > TABLE_WORDS:
                    table.clear()
        if writer is None:
            return
        writer.close()
        sink.close()
        ends = np.cumsum(counts, dtype=np.int64)
        index = pa.table({"doc": pa.chunked_array(docs), "start": ends - counts, "n_tokens": np.array(counts, np.int64)})
        with fs.open_output_stream(f"{folder}/{name}.index") as out, pa.ipc.new_file(out, index.schema) as w:
            w.write_table(index)
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "n_docs": [len(counts)], "n_tokens": [int(ends[-1])]})

    ordered = df.select(id_column, text).repartitionByRange(id_column).sortWithinPartitions(id_column)
    ordered.mapInArrow(run, "part long, file string, n_docs long, n_tokens long").write.parquet(f"{path}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    manifest = df.sparkSession.read.schema("part long, file string, n_docs long, n_tokens long").parquet(f"{path}/manifest")
    return manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).cast("long"))


class TokenFile:
    """Random access to one written file; local files are memory-mapped, so slices copy nothing."""

    def __init__(self, path: str, name: str):
        fs, folder = pa.fs.FileSystem.from_uri(path)
        local = isinstance(fs, pa.fs.LocalFileSystem)
        self.open = (lambda x: pa.memory_map(x)) if local else fs.open_input_file
        self.reader = pa.ipc.open_file(self.open(f"{folder}/{name}.arrow"))
        self.index = pa.ipc.open_file(self.open(f"{folder}/{name}.index")).read_all()
        self.sequence = self.reader.schema.field("ids").type.list_size

    def batch(self, i: int) -> np.ndarray:
        """The ids of batch ``i``, one sequence after another."""
        return self.reader.get_batch(i).column("ids").flatten().to_numpy()

    def ids(self, start: int, n: int) -> np.ndarray:
        """``n`` ids from position ``start`` of the file."""
        size = self.sequence * BATCH_SEQUENCES
        parts = [self.batch(i)[max(0, start - i * size) : start + n - i * size] for i in range(start // size, (start + n - 1) // size + 1)]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def read_token_files(manifest: DataFrame, path: str, id_type: T.DataType | str = "long") -> DataFrame:
    """Per document in the files: ``doc``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    schema = T.StructType([T.StructField("doc", T._parse_datatype_string(id_type) if isinstance(id_type, str) else id_type)])
    for name in ("start", "n_tokens", "ids_crc32"):
        schema = schema.add(name, T.LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, first in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), strict=True):
                file = TokenFile(path, name)
                start, n = (file.index[c].to_numpy() for c in ("start", "n_tokens"))
                crc = [zlib.crc32(file.ids(a, k).astype("<u4")) for a, k in zip(start.tolist(), n.tolist(), strict=True)]
                out = pa.table({"doc": file.index["doc"], "start": start + first, "n_tokens": n, "ids_crc32": pa.array(crc, pa.int64())})
                yield from out.combine_chunks().to_batches(max_chunksize=100_000)

    files = manifest.select("file", "start")
    return files.repartition(max(1, manifest.count())).mapInArrow(run, schema)


def token_file_digests(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the ids of all documents, read the files back and describe each document's ids.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that
    TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, tables_dir, "documents")
    path = run_dir(spark, "token-files")
    path = path if "://" in path or path.startswith("file:") else f"file://{path}"
    manifest = write_token_files(docs, path, tokenizer_file, end_id)
    return read_token_files(manifest, path, docs.schema["doc_id"].dataType).withColumnRenamed("doc", "doc_id")
