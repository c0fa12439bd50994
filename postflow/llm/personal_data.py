"""Find personal data in texts by expanding from anchors, and redact it.

An Aho-Corasick automaton goes over each text once and reports the anchors: at-signs, plus
signs, digits, URL schemes and words that announce a credential. At each anchor a small parser
expands to the boundaries of an e-mail address, network address, card or phone number, or
secret, and checks it. Text without anchors costs nothing more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.batches import slices

#: Kinds of spans, in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "login", "secret", "phone_number")
#: Kinds with a fixed definition; the others find further data.
BASE_KINDS = KINDS[:4]

#: Cues of credentials: words before a value, and beginnings of well-known key formats.
SECRET_WORDS = ("password", "passwd", "pwd", "token", "secret", "api_key", "apikey", "api-key", "access_key")
KEY_STARTS = ("AKIA", "ASIA", "ghp_", "-----BEGIN")

_local = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_domain = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_ip = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_digits = re.compile(r"[0-9]+")
_card = re.compile(r"[0-9]([ -]?[0-9])+")
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_login = re.compile(r"://[^\s/?#@:]+:[^\s/?#@]+@")
_assigned = re.compile(r"""["']?[ ]?[=:][ ]?["']?((?=[A-Za-z_+/=.-]*[0-9])[A-Za-z0-9_+/=.-]{7,}[A-Za-z0-9_+/=])""")
_key = re.compile(r"(?:AKIA|ASIA)[0-9A-Z]{16}(?![0-9A-Za-z])|ghp_[0-9A-Za-z]{36}|-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]+-----END [A-Z ]*PRIVATE KEY-----)?")

Span = tuple[int, int, int]


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in "@+0123456789":
        found.add_word(sign, (sign if sign in "@+" else "0", 1))
    found.add_word("://", ("://", 3))
    for word in SECRET_WORDS:
        for spelled in {word, word.upper(), word.capitalize()}:
            found.add_word(spelled, ("word", len(spelled)))
    for start in KEY_STARTS:
        found.add_word(start, ("key", len(start)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = 0
    for k, digit in enumerate(reversed(digits)):
        value = int(digit) << (k & 1)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _shorter_phone(text: str, start: int, end: int) -> int:
    """Where a phone number ends that other numbers follow: after the first group of digits
    with which it has 10 to 15 of them (0 if there is none)."""
    count = 0
    for group in _digits.finditer(text, start, end):
        count += len(group[0])
        if count >= 10:
            return group.end() if count <= 15 else 0
    return 0


def find_spans(text: str) -> list[Span]:
    """All spans as (start, index into ``KINDS``, end), sorted; positions are code points.

    Within a kind spans don't overlap: an anchor inside or before the end of the latest match
    is passed over, also when that match failed its check.
    """
    spans: list[Span] = []
    done = dict.fromkeys(range(len(KINDS)), 0)
    for last, (anchor, size) in _anchors().iter(text):
        at = last - size + 1
        if anchor == "0":
            if at >= done[2] and (m := _card.match(text, at)):
                done[2] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and luhn(digits):
                    spans.append((at, 2, m.end()))
            if at >= done[1]:
                if m := _ip.match(text, at):
                    done[1] = m.end()
                    if all(len(part) <= 3 and int(part or 0) <= 255 for part in (group.lstrip("0") for group in m.groups())):
                        spans.append((at, 1, m.end()))
                else:
                    done[1] = _digits.match(text, at).end()
        elif anchor == "@":
            start = at
            while start > done[0] and text[start - 1] in _local:
                start -= 1
            if start < at and (m := _domain.match(text, at + 1)):
                spans.append((start, 0, m.end()))
                done[0] = m.end()
            else:
                done[0] = max(done[0], at)
        elif anchor == "+":
            if at >= done[3] and (m := _phone.match(text, at)):
                done[3] = m.end()
                n_digits = sum(map(str.isdigit, m[0]))
                if 10 <= n_digits <= 15:
                    spans.append((at, 3, m.end()))
                elif n_digits > 15 and (end := _shorter_phone(text, at, m.end())):
                    spans.append((at, 6, end))
        elif anchor == "://":
            if at >= done[4] and (m := _login.match(text, at)):
                spans.append((at + 3, 4, m.end() - 1))
                done[4] = m.end()
        elif at >= done[5]:
            m = _key.match(text, at) if anchor == "key" else _assigned.match(text, last + 1)
            if m:
                start, end = m.span(1 if anchor == "word" else 0)
                spans.append((start, 5, end))
                done[5] = end
    return sorted(spans)


def listed(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in angle brackets. Spans that overlap go as
    one, under the kind of the first."""
    pieces, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            pieces += text[done:start], f"<{KINDS[kind]}>"
        done = max(done, end)
    return "".join(pieces) + text[done:]


def personal_data(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_email, n_ip, n_card, n_phone, base_spans, spans)`` for every document.

    Counts and ``base_spans`` cover the kinds in ``BASE_KINDS``, ``spans`` all kinds, both
    written as ``kind:start:end``. Null and empty texts have none; texts and numbers of any
    length are read whole. Repeated rows stay repeated. Other columns are ignored.
    """

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(rows):
            found = [find_spans(text) if text else [] for text in piece.column("text").to_pylist()]
            base = [[s for s in spans if s[1] < len(BASE_KINDS)] for spans in found]
            counts = [pa.array([sum(s[1] == k for s in spans) for spans in base], pa.int64()) for k in range(len(BASE_KINDS))]
            texts = [pa.array(list(map(listed, x)), pa.string()) for x in (base, found)]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *counts, *texts], names)

    names = ["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_spans", "spans"]
    schema = f"doc_id long, {', '.join(f'n_{k} long' for k in BASE_KINDS)}, base_spans string, spans string"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by its kind, as in ``<email>``. All
    rows and columns stay; a null text stays null."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(rows):
            texts = [text and redacted(text, find_spans(text)) for text in piece.column("text").to_pylist()]
            at = piece.schema.get_field_index("text")
            yield piece.set_column(at, piece.schema.field(at), pa.array(texts, piece.schema.field(at).type))

    return documents.mapInArrow(run, documents.schema)
