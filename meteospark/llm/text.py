"""Text helpers that several operators share.

A word is a run of characters other than space and the control characters
U+0009 to U+000D. ``bytes.split()`` separates exactly these, and
``bytes.lower()`` changes only A to Z, so workers handle texts as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Bytes of text that a worker handles at once; a longer text is handled alone.
SLICE_BYTES = 4_000_000


def word_count(text: str | Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; NULL counts as empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a column of texts into runs of at most ``limit`` bytes, or of one text."""
    if len(texts) == 0:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


class BoundedCache(dict):
    """A memo of ``compute(key)`` that keeps the keys in use, at most ``limit`` of them.

    When half as many are new, they become the old ones, and the old ones that
    were not asked for since are forgotten. Keys over 64 bytes are not kept.
    """

    def __init__(self, compute, limit: int):
        super().__init__()
        self.compute, self.half, self.old = compute, limit // 2, {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
            if len(key) > 64:
                return value
        if len(self) >= self.half:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value
