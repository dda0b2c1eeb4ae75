"""From raw documents to a clean, mixed and encoded training corpus.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables, and returns a table that is written as Parquet and
read back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditflow.llm import host_rules, jaccard_join, mixing, pieces, toxicity
from creditflow.llm.tables import stored
from creditflow.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or whose host does."""
    return host_rules.keep_good(docs)


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return toxicity.drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard_join.keep_one(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the languages meet their target weights."""
    return mixing.mix(docs, mixing.LANGUAGE_WEIGHTS)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each document, and the text that they decode to."""
    return pieces.encode_decode(docs, pieces.default_model())


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("pieces", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
