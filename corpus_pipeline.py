"""Prepare a document table for language-model training, from raw texts to packed sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before it kept.
The first four return the columns of ``documents``; the last returns packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import boilerplate, jaccard, packing, personal_data, quality
from postflow.llm.queries import vocabulary
from postflow.session import read_table, stored


def _measured(docs: DataFrame) -> DataFrame:
    """Set ``n_chars`` to the length of the changed texts."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that a source repeats on many documents."""
    return _measured(boilerplate.drop_boilerplate(docs, "source"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard.drop_near_copies(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _measured(personal_data.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return packing.packed_sequences(docs, vocabulary("word_bpe_49k.json").decode())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each returns is written to the shared folder and
    read again by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus/{name}")
    return docs
