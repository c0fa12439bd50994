"""Rule-based quality filter that applies its rules as a cascade.

Each rule judges only the documents that all rules before it let pass, and a statistic that
several rules or the report need is computed once. The order doesn't change the verdict, only its cost: the rules' cost and
the share they reject are estimated on a small sample, and the rules that reject most per
second go first.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm import batches, words

#: Characters that count as symbols.
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Words in a window whose repetition counts as repeated text.
REPEAT_WINDOW = 8

STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Texts(NamedTuple):
    """A run of texts as UTF-8 bytes with offsets, their word runs and counts, and statistics
    that rules or reports have asked for."""

    data: np.ndarray
    offsets: np.ndarray
    words: words.Runs
    n_words: np.ndarray
    known: dict[str, np.ndarray]

    def once(self, measure: Callable[[Texts], np.ndarray]) -> np.ndarray:
        """A statistic of each text, computed when first asked for."""
        if measure.__name__ not in self.known:
            self.known[measure.__name__] = measure(self)
        return self.known[measure.__name__]

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many true bytes each text has."""
        total = np.r_[0, np.cumsum(flags)]
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def share_of_words(self, flags: np.ndarray) -> np.ndarray:
        """The share of each text's words for which ``flags`` is true (0 without words)."""
        return np.bincount(self.words.text[flags], minlength=len(self.n_words)) / np.maximum(self.n_words, 1)

    def take(self, rows: np.ndarray) -> Texts:
        """Only the given texts."""
        keep = np.zeros(len(self.n_words), bool)
        keep[rows] = True
        sizes = np.diff(self.offsets)
        taken = measured(self.data[np.repeat(keep, sizes)], np.r_[0, np.cumsum(sizes[keep])])
        taken.known.update((name, values[keep]) for name, values in self.known.items())
        return taken


def measured(data: np.ndarray, offsets: np.ndarray) -> Texts:
    r = words.runs(words.IN_WORD[data], offsets)
    return Texts(data, offsets, r, np.bincount(r.text, minlength=len(offsets) - 1), {})


def repeated_words(t: Texts, width: int = REPEAT_WINDOW) -> np.ndarray:
    """Per text, the words that lie in a window of ``width`` words found twice or more in
    the text, the first occurrence included."""
    hashes = words.run_hashes(t.data, t.words)
    first, windows = words.windows(hashes, t.words.text, width)
    if not len(first):
        return np.zeros(len(t.n_words), np.int64)
    key = words.mix(windows + t.words.text[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    found = first[order][np.r_[same, False] | np.r_[False, same]]
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, found, 1)
    np.add.at(cover, found + width, -1)
    inside = np.cumsum(cover[:-1]) > 0
    return np.bincount(t.words.text[inside], minlength=len(t.n_words))


def duplicate_lines(t: Texts) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of the text."""
    r = words.runs(t.data != 10, t.offsets)
    word_starts = np.zeros(len(t.data) + 1, np.int64)
    word_starts[t.words.start + 1] = 1
    total = np.cumsum(word_starts)
    spoken = total[r.end] > total[r.start]
    r = words.Runs(*(x[spoken] for x in r))
    key = words.mix(words.run_hashes(t.data, r) + r.text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, earliest = np.unique(key, return_index=True)
    again = np.ones(len(key), bool)
    again[earliest] = False
    return np.bincount(r.text[again], minlength=len(t.n_words))


def base_stats(t: Texts) -> dict[str, np.ndarray]:
    spaces = ~words.IN_WORD[t.data]
    return {
        "n_words": t.n_words,
        "word_chars": t.per_text(words.STARTS_CODE_POINT[t.data] & ~spaces),
        "n_symbols": t.per_text(SYMBOLS[t.data]),
        "n_dup_lines": t.once(duplicate_lines),
        "n_repeat_words": t.once(repeated_words),
    }


class Rule(NamedTuple):
    """``rejects`` tells for each text whether the rule turns it down."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


def _symbol_words(t: Texts) -> np.ndarray:
    """Words that end in a symbol or in two exclamation marks, as in garbled or shouted text."""
    last = t.data[t.words.end - 1]
    before = t.data[np.maximum(t.words.end - 2, t.words.start)]
    return t.share_of_words(SYMBOLS[last] | ((last == 33) & (before == 33)))


def _same_as_previous(t: Texts) -> np.ndarray:
    hashes = words.run_hashes(t.data, t.words)
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (t.words.text[1:] == t.words.text[:-1])
    return t.share_of_words(same)


def _word_length(t: Texts) -> np.ndarray:
    return t.per_text(words.STARTS_CODE_POINT[t.data] & words.IN_WORD[t.data]) / np.maximum(t.n_words, 1)


#: Default rules. Their bounds lie far from ordinary prose in any language with spaces.
RULES = (
    Rule("few_words", lambda t: t.n_words < 20),
    Rule("repeated_text", lambda t: 100 * t.once(repeated_words) > 30 * t.n_words),
    Rule("repeated_lines", lambda t: 100 * t.once(duplicate_lines) > 50 * np.maximum(t.per_text(t.data == 10), 1)),
    Rule("symbol_words", lambda t: _symbol_words(t) > 0.1),
    Rule("stuttering", lambda t: _same_as_previous(t) > 0.2),
    Rule("word_length", lambda t: _word_length(t) > 40),
)


def rule_order(documents: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 400, sample_bytes: int = 20_000) -> list[Rule]:
    """The rules by rejected share per second, highest first, as found on at most
    ``sample_rows`` documents of at most ``sample_bytes`` each. The sample decides nothing
    but the order; rules that reject nothing there go last, cheapest first."""
    rows = documents.where(F.octet_length("text") <= sample_bytes).select("text").limit(sample_rows).collect()
    sample = measured(*batches.utf8(pa.array([r.text for r in rows], pa.string())))
    found = []
    for rule in rules:
        began = time.perf_counter()
        rejected = float(rule.rejects(sample).mean()) if rows else 0.0
        cost = time.perf_counter() - began
        found.append((-rejected / cost, cost, rule))
    return [rule for *_, rule in sorted(found, key=lambda x: x[:2])]


def cascade(t: Texts, rules: Sequence[Rule]) -> np.ndarray:
    """Index into ``rules`` of the first rule that rejects each text, -1 for kept texts.
    Each rule looks only at texts that passed the ones before it."""
    rejected_by = np.full(len(t.n_words), -1)
    left = np.arange(len(t.n_words))
    for k, rule in enumerate(rules):
        if not len(left):
            break
        bad = rule.rejects(t)
        if bad.any():
            rejected_by[left[bad]] = k
            left, t = left[~bad], t.take(np.flatnonzero(~bad))
    return rejected_by


def judge(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Measure and judge every document.

    Returns ``doc_id``, the statistics in ``STATS`` and ``kept``. Rules use the statistics where
    they can, so none is computed twice. A null or empty text has no words and is rejected.
    Texts of any length are measured whole, and repeated rows stay repeated. Other columns of
    ``documents`` are ignored.
    """
    ordered = rule_order(documents, rules)

    def measure(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in batches.slices(rows):
            t = measured(*batches.utf8(piece.column("text")))
            stats = [pa.array(v, pa.int64()) for v in base_stats(t).values()]
            kept = pa.array(cascade(t, ordered) < 0)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *stats, kept], ["doc_id", *STATS, "kept"])

    schema = f"doc_id long, {', '.join(f'{s} long' for s in STATS)}, kept boolean"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(measure, schema)


def keep_good(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that pass every rule, with all their columns. Repeated rows stay
    repeated; documents with null or empty text go."""
    ordered = rule_order(documents, rules)

    def select(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in batches.slices(rows):
            yield piece.filter(pa.array(cascade(measured(*batches.utf8(piece.column("text"))), ordered) < 0))

    return documents.mapInArrow(select, documents.schema)
