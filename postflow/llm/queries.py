"""Runnable jobs ``(spark, tables_dir) -> DataFrame`` that apply each operator to its whole
table and return one digest row per document, page, vector or chat turn.

Vocabulary files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import boilerplate, byte_codec, chat, jaccard, lexical, nearest, packing, personal_data, quality, token_count, url_rules, vector_codes, winnowing
from postflow.session import read_table, stored

#: Tokens that the context of the smallest model holds.
TOKEN_LIMIT = 512

#: Hosts and paths whose pages are wanted or not.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def vocabulary(name: str) -> bytes:
    """The content of a vocabulary file; tasks get it from here and open no file."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the smallest context."""
    counts = token_count.count_tokens(read_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json").decode())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats."""
    return boilerplate.drop_boilerplate(read_table(spark, tables_dir, "documents"), "source")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the URL rules allow, with the rule that decides."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest.nearest(read_table(spark, tables_dir, "embeddings"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.tokenized_pieces(read_table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json").decode())
    return packing.pack(stored(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "task", "nth"), "packing"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts, a digest of the basic spans, and all spans."""
    found = personal_data.personal_data(read_table(spark, tables_dir, "documents"))
    return found.withColumn("base_spans", F.sha2("base_spans", 256)).withColumnRenamed("base_spans", "base_sha256")


def repaired_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversations with legal roles, rendered turn by turn."""
    return chat.format_chats(read_table(spark, tables_dir, "conversations"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies each document belongs to."""
    return jaccard.near_copies(read_table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, and digests of its ids and of the bytes they decode to."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    encoded = byte_codec.encode(read_table(spark, tables_dir, "documents"), ranks)
    return byte_codec.decode(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    return quality.judge(read_table(spark, tables_dir, "documents")).selectExpr(
        "doc_id", *quality.STATS, "n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed", "kept"
    )


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return lexical.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of each embedding, the error of all embeddings with its label, and a
    digest of the codebooks."""
    codes, books = vector_codes.compress(read_table(spark, tables_dir, "embeddings"))
    codes = stored(codes, "vector_codes")
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    digits = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", digits.alias("code"), "error", "label_error", F.lit(hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()).alias("codebooks_sha256")
    )


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of ten words or more of which benchmark items."""
    found = winnowing.benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        winnowing.words_in("spans").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
