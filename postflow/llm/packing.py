"""Pack tokenized documents into training sequences of one length with little padding.

Documents are cut into pieces no longer than a sequence. Packing looks only at how many pieces
there are of each length, at most one number per token of sequence length: lengths are placed
longest first, each into the emptiest packs begun so far, and packs that hold the same lengths
are kept as one pattern with a count. The patterns are then dealt out to the pieces: the k-th
piece of a length takes the k-th place that the patterns have for that length. Token ids never
move between tasks for this.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator, Mapping
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postflow.llm import words
from postflow.llm.batches import slices, utf8
from postflow.llm.token_count import byte_letters
from postflow.session import stored

#: Words and parts of words whose ids a task remembers; when full, it starts afresh.
REMEMBERED = 1 << 18

#: Words of Latin letters, digits and signs, for which lower case and splitting are plain.
_plain = re.compile("[!-~\u00a1-\u00a9\u00ab-\u00b1\u00b4\u00b6-\u00b8\u00bb\u00bf-\u012f]*")
_latin = "a-z\u00df-\u00f6\u00f8-\u012f"
_word_parts = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_latin}]+|[0-9]|[^{_latin}0-9]+")


def _packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds:
    """Token ids of texts under a lower-casing BPE vocabulary whose tokens never join words.

    Ids come from the ``tokenizers`` library and are remembered by word. Words of plain Latin
    letters and signs go straight to its BPE model; all others through the whole tokenizer.
    """

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.letters = byte_letters()
        self.known: dict[bytes, bytes] = {}  # a part alone is a word with the same ids

    def _part(self, part: str) -> bytes:
        if (ids := self.known.get(key := part.encode())) is None:
            spelled = part if part.isascii() else "".join(map(self.letters.__getitem__, key))
            ids = self.known[key] = _packed([t.id for t in self.tokenizer.model.tokenize(spelled)])
        return ids

    def _word(self, word: str) -> bytes:
        if _plain.fullmatch(word) and "<|" not in word:
            if word.isalpha():
                return self._part(word.lower())
            return b"".join(map(self._part, _word_parts.findall(word.lower())))
        return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets of each text's ids. Each distinct
        word is looked up once, then its ids are copied to all its places. As the vocabulary
        has no capitals, words are told apart in small letters; only special tokens have case."""
        if b"<|" not in data.tobytes():
            data = words.LOWER[data]
        r = words.runs(words.IN_WORD[data], offsets)
        if not len(r.start):
            return np.empty(0, "<u4"), np.zeros(len(offsets), np.int64)
        _, first, which = np.unique(words.run_hashes(data, r), return_index=True, return_inverse=True)
        if len(self.known) + len(first) > REMEMBERED:
            self.known.clear()
        raw, found = data.tobytes(), []
        for start, end in zip(r.start[first].tolist(), r.end[first].tolist()):
            word = raw[start:end]
            if (ids := self.known.get(word)) is None:
                ids = self.known[word] = self._word(word.decode())
            found.append(ids)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        count = sizes[which]
        ends = np.cumsum(count)
        source = np.repeat((np.cumsum(sizes) - sizes)[which] - (ends - count), count) + np.arange(ends[-1])
        before = np.r_[0, ends][np.searchsorted(r.start, offsets)]
        return np.frombuffer(b"".join(found), "<u4")[source], before


def tokenized_pieces(documents: DataFrame, vocabulary: str, end_id: int = 1, max_length: int = 2048) -> DataFrame:
    """Each document's token ids, then ``end_id``, cut into pieces of at most ``max_length``.

    ``vocabulary`` is the content of the vocabulary file. Returns ``doc_id``, ``start`` (ids of
    the document before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit numbers)
    and ``doc_tokens`` (ids of the whole document). A null or empty text is one piece that
    holds ``end_id`` alone. Repeated rows stay repeated. Other columns are ignored.

    ``task`` and ``nth`` say which task made the piece and how many of its length that task had
    made before. Store the pieces to keep these numbers; ``pack`` needs them.
    """
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordIds(sent.value)
        end = _packed([end_id])
        task, made = TaskContext.get().partitionId(), [0] * (max_length + 1)
        for piece in slices(rows):
            ids, offsets = coder.encode(*utf8(piece.column("text")))
            raw, cut = ids.tobytes(), []
            for doc, a, b in zip(piece.column("doc_id").to_pylist(), offsets.tolist(), offsets[1:].tolist()):
                own, total = raw[4 * a : 4 * b] + end, b - a + 1
                cut += [(doc, at, min(max_length, total - at), own[4 * at : 4 * (at + max_length)], total) for at in range(0, total, max_length)]
            doc, start, length, ids, total = zip(*cut)
            nth = []
            for n in length:
                nth.append(made[n])
                made[n] += 1
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x, pa.int64()) for x in (doc, start, length)), pa.array(ids, pa.binary()), *(pa.array(x, pa.int64()) for x in (total, [task] * len(doc), nth))],
                ["doc_id", "start", "length", "ids", "doc_tokens", "task", "nth"],
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, task long, nth long"
    )


def pack_patterns(histogram: Mapping[int, int], max_length: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths that fill one sequence each, with how many sequences use them.

    Shortest pack first: going from the longest length to the shortest, pieces join the packs
    with the fewest tokens; when a length doesn't fit there, it fits in no pack and begins new
    ones. A pattern splits in two when only some of its packs take a piece.
    """
    packs: list[tuple[int, int, tuple[int, ...], int]] = []
    made = 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if packs and packs[0][0] + length <= max_length:
                total, _, pattern, count = heappop(packs)
                used = min(left, count)
                if used < count:
                    heappush(packs, (total, made := made + 1, pattern, count - used))
            else:
                # As many new packs as the pieces need when each pack takes several of them.
                total, pattern, used = 0, (), -(-left // (max_length // length))
            heappush(packs, (total + length, made := made + 1, (*pattern, length), used))
            left -= used
    return [(pattern, count) for _, _, pattern, count in sorted(packs)]


def _places(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """For each run of places of one length in one pattern: length, rank of the first piece
    that gets one, first sequence, and offset in the sequence; by length and rank."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, taken.get(length, 0), sequence, offset))
            taken[length] = taken.get(length, 0) + count
            offset += length
        sequence += count
    return tuple(np.array(x, np.int64) for x in zip(*sorted(rows)))


def pack(pieces: DataFrame, max_length: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (the place of the piece's first token there) to every
    piece, and drop ``task`` and ``nth``. Pieces of a sequence lie side by side from offset 0;
    only the end of a sequence needs padding.

    ``pieces`` are stored rows of ``tokenized_pieces``, perhaps with other columns in place of
    ``ids``. A piece's rank among those of its length is its number in its task, after all
    pieces of earlier tasks; so pieces stay where they are as long as the numbers of pieces by
    task and length are few enough to be sent to them. Only the histogram, with one count for
    each length up to ``max_length``, comes to the driver.
    """
    spark, columns = pieces.sparkSession, [c for c in pieces.columns if c not in ("task", "nth")]
    made = stored(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("made")), "packing")
    histogram = dict(made.groupBy("length").agg(F.sum("made")).collect())
    if not histogram:
        return pieces.select(*columns, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    places = spark.sparkContext.broadcast(_places(pack_patterns(histogram, max_length)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        """The place of each piece, by its length and its rank there."""
        lengths, ranks, sequences, offsets = places.value
        length, rank, at = length.to_numpy(), rank.to_numpy(), np.empty(len(length), np.int64)
        for value in np.unique(length):
            a, b = np.searchsorted(lengths, [value, value + 1])
            mine = length == value
            at[mine] = a + np.searchsorted(ranks[a:b], rank[mine], "right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + rank - ranks[at], "offset": offsets[at]})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = stored(made.select("length", "task", F.coalesce(F.sum("made").over(earlier), F.lit(0)).alias("first")), "packing")
    placed = pieces.join(first, ["length", "task"]).withColumn("place", place("length", F.col("nth") + F.col("first")))
    return placed.select(*columns, "place.sequence_id", "place.offset")


def packed_sequences(documents: DataFrame, vocabulary: str, end_id: int = 1, max_length: int = 2048) -> DataFrame:
    """Tokenize, cut and pack ``documents``: the rows of ``tokenized_pieces`` with
    ``sequence_id`` and ``offset``. Concatenating the ``ids`` of a sequence by ``offset``
    gives its tokens."""
    return pack(stored(tokenized_pieces(documents, vocabulary, end_id, max_length), "packing"), max_length)
