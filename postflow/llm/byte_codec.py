"""Encode texts to byte-level BPE token ids and decode ids to the bytes they stand for."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from postflow.llm.batches import slices
from postflow.llm.text_parts import SPACE, parts

#: The split pattern that belongs to the rank files: words, numbers and other signs, each
#: with one space before it, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space so long that the library's pattern search can fail on it.
_long_space = re.compile(f"[{SPACE}]{{1000,}}")


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content: lines of a base64 token and its rank."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def ids_of(text: str, coder: tiktoken.Encoding) -> list[int]:
    """The ids of a text, white space of any length included. The split pattern takes a run of
    white space as one piece, except that its last character belongs to what follows."""
    ids, start = [], 0
    for run in _long_space.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += coder.encode_ordinary(text[start : run.start()])
        ids += coder._encode_single_piece(text[run.start() : end])
        start = end
    return ids + coder.encode_ordinary(text[start:])


def encode(documents: DataFrame, ranks: bytes) -> DataFrame:
    """``(doc_id, n_tokens, ids)`` for every row of ``documents``; ``ids`` holds the token ids
    as little-endian unsigned 32-bit numbers.

    Long texts are cut where no match of the split pattern crosses, so that each part takes
    little memory. Strings that look like special tokens are ordinary text. A null text is
    empty and has no ids. Repeated rows stay repeated. Other columns are ignored.
    """
    sent = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(sent.value)
        for piece in slices(rows):
            ids = [
                b"".join(np.array(ids_of(part, coder), "<u4").tobytes() for part in parts(text or ""))
                for text in piece.column("text").to_pylist()
            ]
            counts = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), counts, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, ids binary"
    )


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for. Bytes, not text: a single
    token may hold part of a character. Null ids give null; an unknown id raises an error."""
    sent = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(sent.value)
        for piece in slices(rows, "ids"):
            texts = [None if x is None else coder.decode_bytes(np.frombuffer(x, "<u4").tolist()) for x in piece.column("ids").to_pylist()]
            yield piece.append_column("decoded", pa.array(texts, pa.binary()))

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("decoded", BinaryType())]))
