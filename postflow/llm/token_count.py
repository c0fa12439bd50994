"""Token counts under a byte-level BPE vocabulary, by merging many words at once.

The distinct words of a batch are laid end to end in numpy arrays. In every round each word
merges its lowest-ranked pair of neighbouring symbols, all words at the same time, until no
word has a pair in the vocabulary's merge list. The symbols that are left are the tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from postflow.llm.batches import slices
from postflow.llm.text_parts import parts, units

#: How the vocabulary's byte-level pre-tokenizer splits text.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words whose counts a task remembers; when full, it starts afresh.
REMEMBERED = 1 << 18

_NO_PAIR = np.iinfo(np.int32).max
#: Letters and signs on which all Unicode versions in use agree.
_settled = re.compile("[\x00-\u024f]*")


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte: visible
    Latin-1 characters stand for themselves, the others for U+0100 onwards in order."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class Merges:
    """Merge list of a byte-level BPE vocabulary in the JSON format of ``tokenizers``."""

    def __init__(self, vocabulary: str) -> None:
        content = json.loads(vocabulary)
        ids = content["model"]["vocab"]
        letters = byte_letters()
        self.byte_ids = np.array([ids[letters[b]] for b in range(256)], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        special = [t["content"] for t in content["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self.known: dict[str, int] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NO_PAIR)

    def symbols_left(self, pieces: list[bytes]) -> np.ndarray:
        """The number of tokens of each non-empty piece."""
        left = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbols = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), left)
        # rank[i] is the rank of symbol i with its right neighbour in the same piece.
        rank = np.full(len(symbols), _NO_PAIR, np.int32)
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inner] = self._rank(symbols[inner], symbols[inner + 1])
        while len(symbols):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[first, len(owner)])
            lowest = np.minimum.reduceat(rank, first)
            open_ = np.repeat(lowest != _NO_PAIR, sizes)
            merge = (rank == np.repeat(lowest, sizes)) & open_
            # Of overlapping pairs, as in "aaa", every second one from the left merges.
            run_start = np.flatnonzero(merge & ~np.r_[False, merge[:-1]])
            at = np.flatnonzero(merge)
            at = at[(at - run_start[np.searchsorted(run_start, at, "right") - 1]) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            np.subtract.at(left, owner[at], 1)
            gone = np.zeros(len(symbols), bool)
            gone[at + 1] = True
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            keep = open_ & ~gone
            symbols, owner, rank, changed = symbols[keep], owner[keep], rank[keep], changed[keep]
            anew = np.flatnonzero(changed | np.r_[changed[1:], False])
            rank[anew] = _NO_PAIR
            anew = anew[anew < len(owner) - 1]
            anew = anew[owner[anew] == owner[anew + 1]]
            rank[anew] = self._rank(symbols[anew], symbols[anew + 1])
        return left

    def _pre_tokens(self, text: str) -> Iterable[bytes]:
        if _settled.fullmatch(text):
            return (p.encode() for p in SPLIT.findall(text))
        return (text[a:b].encode() for _, (a, b) in self.pre_tokenizer.pre_tokenize_str(text))

    def _learn(self, new: list[str]) -> None:
        """Count the tokens of words not seen before. A special token in a word is one token
        and parts what stands around it."""
        pieces: list[bytes] = []
        owners: list[int] = []
        counts = np.zeros(len(new), np.int64)
        for k, word in enumerate(new):
            if "<" in word or self.special.search(word):
                counts[k] = len(self.special.findall(word))
                found = [p for rest in self.special.split(word) if rest for p in self._pre_tokens(rest)]
            else:
                found = list(self._pre_tokens(word))
            pieces += found
            owners += [k] * len(found)
        if pieces:
            np.add.at(counts, owners, self.symbols_left(pieces))
        self.known.update(zip(new, counts.tolist()))

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text."""
        totals = []
        waiting: list[tuple[int, list[str]]] = []
        size = 0

        def settle() -> None:
            new = list({w for _, words in waiting for w in words} - self.known.keys())
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
                new = list({w for _, words in waiting for w in words})
            self._learn(new)
            for k, words in waiting:
                totals[k] += sum(map(self.known.__getitem__, words))
            waiting.clear()

        for k, text in enumerate(texts):
            totals.append(0)
            for part in parts(text or ""):
                waiting.append((k, units(part)))
                if (size := size + len(part)) > 1 << 21:
                    settle()
                    size = 0
        settle()
        return totals


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``documents``.

    ``vocabulary`` is the content of a byte-level BPE vocabulary file. Whole texts are
    counted, without tokens added at their ends; strings of special tokens count as one
    token. A null text is empty and has no tokens. Other columns are ignored.
    """
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = Merges(sent.value)
        for piece in slices(rows):
            counts = merges.count(piece.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("n_bytes"), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return documents.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
    ).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
