"""Cutting texts where no tokenizer of this package joins anything across the cut."""

from __future__ import annotations

import re
from collections.abc import Iterator

#: White space as Unicode defines it (Python's ``str.split`` also counts U+001C to U+001F).
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_cut = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")
_units = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


def parts(text: str, size: int = 1 << 20) -> Iterator[str]:
    """Cut a long text into parts of about ``size`` characters, each beginning with the white
    space before a word. Split patterns that let a match begin but never end with white space
    before other characters find the same matches in the parts as in the whole text."""
    start = 0
    while len(text) - start > size and (cut := _cut.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def units(text: str) -> list[str]:
    """The smallest such parts: every word with the white space before it."""
    return _units.findall(text)
