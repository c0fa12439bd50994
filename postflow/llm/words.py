"""Words, lines and shingles of many texts at once, as numpy arrays over UTF-8 bytes.

Words are maximal runs of bytes other than the ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return). Runs are compared by 64-bit hashes.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np

_BYTES = np.arange(256, dtype=np.uint8)
IN_WORD = ~np.isin(_BYTES, [0x20, 9, 10, 11, 12, 13])
#: True for bytes that begin a code point.
STARTS_CODE_POINT = (_BYTES & 0xC0) != 0x80
#: ASCII capitals to small letters.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_rng = np.random.default_rng(20240229)
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POSITION = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes for which powers of the hash base are kept.
_TABLE = 1 << 20


@cache
def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(_TABLE - 1, x)], dtype=np.uint64) for x in (_BASE, inverse))


class Runs(NamedTuple):
    """Runs of bytes: the text each lies in, its first byte and the byte after its last."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(inside: np.ndarray, offsets: np.ndarray) -> Runs:
    """Maximal runs of true bytes; no run crosses from one text into the next."""
    if not len(inside):
        return Runs(*(np.empty(0, np.int64) for _ in range(3)))
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    firsts = offsets[:-1][offsets[:-1] < len(inside)]
    lasts = offsets[1:][offsets[1:] > 0] - 1
    opens[firsts] = inside[firsts]
    closes[lasts] = inside[lasts]
    start = np.flatnonzero(opens)
    return Runs(np.searchsorted(offsets, start, "right") - 1, start, np.flatnonzero(closes) + 1)


def run_hashes(data: np.ndarray, r: Runs) -> np.ndarray:
    """A 64-bit hash of the bytes of each run: a polynomial in an odd base, modulo 2^64.

    For data of ordinary length the sums of all runs are differences of one running sum,
    shifted back by the inverse power of the run's start; longer data is summed by run.
    """
    size = r.end - r.start
    if not len(size):
        return np.empty(0, np.uint64)
    if len(data) <= _TABLE:
        powers, inverse = _power_tables()
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * powers[: len(data)], out=total[1:])
        values = (total[r.end] - total[r.start]) * inverse[r.start]
    else:
        powers = np.cumprod(np.r_[np.uint64(1), np.full(int(size.max()), _BASE)], dtype=np.uint64)
        values = np.empty(len(size), np.uint64)
        for k, (start, end) in enumerate(zip(r.start.tolist(), r.end.tolist())):
            values[k] = (_BYTE_VALUE[data[start:end]] * powers[: end - start]).sum(dtype=np.uint64)
    return mix(values + size.astype(np.uint64))


def windows(hashes: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every window of ``width`` words in one text."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    whole = np.flatnonzero(text[:n] == text[width - 1 :])
    total = np.zeros(len(whole), np.uint64)
    for k in range(width):
        total += hashes[whole + k] * _POSITION[k]
    return whole, mix(total)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word shingles of each text, as (text, hash) sorted by both.

    Capitals A-Z count as small letters. A text with fewer words than ``width`` has its
    whole word sequence as its one shingle; a text without words has none.
    """
    r = runs(IN_WORD[data], offsets)
    hashes = run_hashes(LOWER[data], r)
    first, shingles = windows(hashes, r.text, width)
    text = r.text[first]
    count = np.bincount(r.text, minlength=len(offsets) - 1)
    short = count[r.text] < width
    if short.any():
        at, owner = np.flatnonzero(short), r.text[short]
        begins = np.r_[True, owner[1:] != owner[:-1]]
        place = np.arange(len(at)) - np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
        whole = np.add.reduceat(hashes[at] * _POSITION[place], np.flatnonzero(begins))
        text = np.r_[text, owner[begins]]
        shingles = np.r_[shingles, mix(whole + count[owner[begins]].astype(np.uint64))]
        order = np.argsort(text, kind="stable")
        text, shingles = text[order], shingles[order]
    bounds = np.r_[0, np.cumsum(np.bincount(text, minlength=len(offsets) - 1))].tolist()
    for a, b in zip(bounds, bounds[1:]):
        shingles[a:b].sort()
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    return text[new], shingles[new]
