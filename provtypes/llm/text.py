"""Reading texts inside Python tasks as UTF-8 bytes.

Words here are runs of bytes other than ASCII white space, which is what
``bytes.split`` yields.  Very long texts are walked in pieces cut at white
space, so a task never holds all words of a text at once.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Translation table that lower-cases A-Z and leaves every other byte alone.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

#: The word pattern of :func:`word_count`: anything but space, tab, line ends.
WORD = r"[^\x20\x09-\x0D]+"

PIECE = 1 << 20


def pieces(data: bytes, size: int = PIECE) -> Iterator[bytes]:
    """``data`` in slices of about ``size`` bytes, cut only at a space or line
    end (a longer run without either stays whole)."""
    start, end = 0, len(data)
    while end - start > size:
        cut = max(data.rfind(b" ", start, start + size), data.rfind(b"\n", start, start + size))
        if cut <= start:
            later = [x for x in (data.find(b" ", start + size), data.find(b"\n", start + size)) if x >= 0]
            if not later:
                break
            cut = min(later)
        yield data[start:cut]
        start = cut
    yield data[start:end]


def word_count(text: Column) -> Column:
    """Number of white-space separated words as long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def byte_text(text: Column) -> Column:
    """A text as UTF-8 bytes, empty for null."""
    return F.coalesce(text, F.lit("")).cast("binary")
