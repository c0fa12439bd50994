"""String expressions with Python-compatible semantics, evaluated inside the JVM."""

from __future__ import annotations

import functools
import json
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: every code point for which str.isspace()
# is true (29 of them). Spark's trim() only removes the space character.
WHITESPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

# A Java regex class matching one of WHITESPACE.
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{ord(c):04X}}}" for c in WHITESPACE) + "]"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing whitespace as Python's ``str.strip`` does."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def is_blank(c: str | Column) -> Column:
    """True for null or for a value that is empty once stripped."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


def clean_text(c: str | Column) -> Column:
    """Drop tags, then every character that is not a letter, number, ``_``, whitespace
    or one of ``. , ! ?``. Null becomes ``''``."""
    no_tags = F.regexp_replace(col_(c), r"<[^>]+>", "")
    kept = F.regexp_replace(no_tags, r"[^\p{L}\p{N}_\p{IsWhite_Space}\x{1C}-\x{1F}.,!?]", "")
    return F.coalesce(kept, F.lit(""))


@functools.cache
def _decomposition_table() -> tuple[str, str, dict[str, str]]:
    """``translate`` arguments that replace each code point by its canonical
    decomposition (NFD) without combining marks (category Mn), and those decompositions
    that are longer than one character, save for Hangul syllables.

    Derived from :mod:`unicodedata`. Code points whose decomposition is made of marks only
    are deleted (listed after the replacements).
    """
    src, dst, dropped, longer = [], [], [], {}
    for cp in range(0x110000):
        ch = chr(cp)
        d = unicodedata.normalize("NFD", ch)
        if d == ch:
            continue
        base = "".join(x for x in d if unicodedata.category(x) != "Mn")
        if len(base) == 1:
            src.append(ch)
            dst.append(base)
        elif not base:
            dropped.append(ch)
        elif not "\uac00" <= ch <= "\ud7a3":
            longer[ch] = base
    return "".join(src) + "".join(dropped), "".join(dst), longer


def _character(code_point: Column) -> Column:
    return F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")


def _decompose_longer(c: Column) -> Column:
    """Replace characters whose decomposition has several characters. Hangul syllables follow
    Unicode's arithmetic: 588 to a leading consonant, 28 to a vowel. Texts without any such
    character are passed through."""
    longer = _decomposition_table()[2]
    table = F.from_json(F.lit(json.dumps(longer)), "map<string,string>")

    def decomposed(ch: Column) -> Column:
        n = F.ascii(ch) - 0xAC00
        tail = F.when(n % 28 > 0, _character(0x11A7 + n % 28)).otherwise("")
        syllable = F.concat(_character(F.floor(n / 588) + 0x1100), _character(F.floor(n % 588 / 28) + 0x1161), tail)
        return F.when(n.between(0, 11171), syllable).otherwise(F.coalesce(table[ch], ch))

    characters = F.regexp_extract_all(c, F.lit("(?s)."), F.lit(0))
    return F.when(c.rlike(f"[\uac00-\ud7a3{''.join(longer)}]"), F.array_join(F.transform(characters, decomposed), "")).otherwise(c)


def strip_marks(c: str | Column) -> Column:
    """Canonical decomposition followed by removal of combining marks (category Mn)."""
    matching, replace, _ = _decomposition_table()
    return F.regexp_replace(_decompose_longer(F.translate(col_(c), matching, replace)), r"\p{Mn}", "")


def fold(c: str | Column) -> Column:
    """Accent- and case-insensitive match key: NFD, marks removed, lower-cased, stripped.
    Inner whitespace is kept as is."""
    return strip(F.lower(strip_marks(c)))


def fold_unstripped(c: str | Column) -> Column:
    """NFD, marks removed, lower-cased; used for substring search."""
    return F.lower(strip_marks(c))


def fold_spaced(c: str | Column) -> Column:
    """Like :func:`fold`, with each whitespace run made one space."""
    return strip(F.regexp_replace(F.lower(strip_marks(c)), WHITESPACE_CLASS + "+", " "))


def publisher_from_title(title: str | Column) -> Column:
    """Stripped text after the last ``' - '`` of a news title (split from the left, so
    ``'a - - b'`` gives ``'- b'``); ``''`` when there is none or the title is null."""
    t = col_(title)
    last = F.element_at(F.split(t, " - ", -1), -1)
    return F.when(F.coalesce(F.instr(t, " - ") > 0, F.lit(False)), strip(last)).otherwise(F.lit(""))


# Parish-union prefixes removed once from the start of a parish name.
AREA_PREFIXES = ("União das freguesias de ", "União das Freguesias de ")


def normalize_area(parish: str | Column, prefixes: tuple[str, ...] = AREA_PREFIXES) -> Column:
    """Gazetteer form of a parish: stripped, one union prefix removed, upper-cased.
    Null gives ``''``."""
    s = strip(parish)
    pattern = "^(?:" + "|".join(f"\\Q{p}\\E" for p in prefixes) + ")"
    return F.coalesce(F.upper(F.regexp_replace(s, pattern, "")), F.lit(""))


# Postal-register name parts, in the order they make a street name.
STREET_PARTS = ("art_tipo", "pri_prep", "art_titulo", "seg_prep", "art_desig")


def compose_street(parts: tuple[str, ...] = STREET_PARTS) -> Column:
    """Join the stripped name parts with one space, skipping null, empty and ``'nan'``."""
    stripped = F.array(*[strip(p) for p in parts])
    kept = F.filter(stripped, lambda x: x.isNotNull() & (x != "") & (x != "nan"))
    return F.array_join(kept, " ")


def _zfill(c: Column, width: int) -> Column:
    s = strip(c)
    return F.lpad(s, F.greatest(F.length(s), F.lit(width)), "0")


def postal_key(cp4: str | Column = "cp4", cp3: str | Column = "cp3") -> Column:
    """Seven-digit postcode: stripped parts zero-padded to 4 and 3 characters (never
    truncated) and concatenated; a long when all ASCII digits, else null. A null part gives
    null, a blank one counts as zeros."""
    k = F.concat(_zfill(col_(cp4), 4), _zfill(col_(cp3), 3))
    return F.when(k.rlike("^[0-9]+$"), k.try_cast("bigint"))
