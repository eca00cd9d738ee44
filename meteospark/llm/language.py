"""Language ID by rank-order profiles of n-grams (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three letters in order. A
document's own profile is compared with each language's: every n-gram counts
the distance between its two places, or the full ``PROFILE_SIZE`` if the
language's profile lacks it. The language with the smallest sum is the answer.

Workers count n-grams with numpy for many texts at once. Letters are lower
case, anything else separates words, and a word's edges belong to its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.llm.text import slices

PROFILE_SIZE = 300
UNKNOWN = "und"

# An n-gram is an integer: three letters of 15 bits, and above them how many are missing. The
# number of its text stands above that.
_LETTER_BITS, _GRAM_BITS = 15, 47
_MISSING = 3 * _LETTER_BITS
_TEXTS_AT_ONCE = 1 << (62 - _GRAM_BITS)
_CHARS_AT_ONCE = 1 << 21
# Distinct n-grams of a language that a worker sums up before it passes them on.
_GRAMS_KEPT = 1 << 20


def _letter_table() -> np.ndarray:
    """For each code point its letter code, or 0 if it is none. Letters above U+7FFF share codes."""
    points = np.arange(0x110000)
    letter = np.fromiter((chr(i).isalpha() for i in points), bool, len(points))
    return np.where(letter, np.maximum(points & 0x7FFF, 1), 0)


_LETTERS: list[np.ndarray] = []


def _count(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their counts, or the sums of the counts given."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, weights=counts, minlength=len(distinct)).astype(np.int64)


def gram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the text, n-gram and count of all n-grams of the texts, in this order."""
    if not _LETTERS:
        _LETTERS.append(_letter_table())
    # Two separators between texts, so no n-gram spans two of them.
    joined = "\0" + "\0\0".join(t.lower().replace("\0", " ") for t in texts) + "\0"
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4")
    letters = _LETTERS[0][points]
    text_of = np.cumsum(points == 0, dtype=np.int64) - 1 >> 1 << _GRAM_BITS
    parts = []
    for at in range(0, len(letters) - 1, _CHARS_AT_ONCE):
        one = letters[at:at + _CHARS_AT_ONCE + 2]
        base = text_of[at:at + _CHARS_AT_ONCE]
        a, b, c = one[:len(base)], one[1:len(base) + 1], one[2:len(base) + 2]
        pairs = a[:len(b)] << _LETTER_BITS | b
        triples = pairs[:len(c)] << _LETTER_BITS | c
        # The edge of a word is letter 0. It may start or end an n-gram, but not stand inside.
        keys = [(base | a | 2 << _MISSING)[a > 0],
                (base[:len(b)] | pairs | 1 << _MISSING)[pairs > 0],
                (base[:len(c)] | triples)[b[:len(c)] > 0]]
        parts.append(_count(np.concatenate(keys)))
    if len(parts) == 1:
        keys, counts = parts[0]
    else:
        keys, counts = _count(*(np.concatenate(x) for x in zip(*parts)))
    return keys >> _GRAM_BITS, keys & (1 << _GRAM_BITS) - 1, counts


def _groups(texts: pa.Array) -> Iterator[list[str]]:
    for part in slices(texts):
        found = [t or "" for t in part.to_pylist()]
        for at in range(0, len(found), _TEXTS_AT_ONCE):
            yield found[at:at + _TEXTS_AT_ONCE]


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The most frequent n-grams of each language, from rows of text and lang.

    Counts cover every row; ties go to the smaller n-gram. Rows with a NULL lang
    are left out. Workers sum what they read before anything is shuffled, and
    the driver gets ``size`` n-grams per language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def counted(lang: str) -> pa.RecordBatch:
            grams, counts = sums.pop(lang)
            return pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(grams)), pa.array(grams), pa.array(counts)],
                ["lang", "gram", "n"])

        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                own = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
                for texts in _groups(own):
                    found = [gram_counts(texts)[1:], *([sums[lang]] if lang in sums else [])]
                    sums[lang] = _count(*(np.concatenate(x) for x in zip(*found)))
                if len(sums[lang][0]) > _GRAMS_KEPT:
                    yield counted(lang)
        yield from map(counted, list(sums))

    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = (docs.select("text", "lang").filter("lang is not null")
           .mapInArrow(count, "lang string, gram long, n long")
           .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("place", place).filter(F.col("place") <= size))
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r["lang"], r["place"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def _distances(texts: list[str], grams: np.ndarray, places: np.ndarray,
               size: int) -> tuple[np.ndarray, np.ndarray]:
    """Out-of-place distance of each text to each language, and each text's profile length.

    ``grams`` are all n-grams of the profiles in order, ``places`` their place
    in each language's profile.
    """
    text, gram, count = gram_counts(texts)
    order = np.lexsort((gram, -count, text))
    text, gram = text[order], gram[order]
    place = np.arange(len(text)) - np.searchsorted(text, text)
    top = place < size
    text, gram, place = text[top], gram[top], place[top]
    at = np.minimum(np.searchsorted(grams, gram), len(grams) - 1)
    known = grams[at] == gram
    apart = np.where(known[:, None], np.minimum(np.abs(places[at] - place[:, None]), size), size)
    sums = [np.bincount(text, weights=x, minlength=len(texts)) for x in apart.T]
    return np.stack(sums, axis=1), np.bincount(text, minlength=len(texts))


def identify(text: str | Column, profiles: dict[str, list[int]],
             size: int = PROFILE_SIZE) -> Column:
    """struct<lang, score> of a text: the nearest profile and how near it is, from 0 to 1.

    Ties go to the first language in code point order. A text that is NULL or
    has no letter is ``und`` with score 0, and so is every text without profiles.
    """
    names = sorted(profiles)
    grams = np.unique(np.array([g for n in names for g in profiles[n]], np.int64))
    # Where a profile lacks an n-gram, its place is far enough to count the full size.
    places = np.full((len(grams), len(names)), 3 * size)
    for i, name in enumerate(names):
        places[np.searchsorted(grams, profiles[name]), i] = np.arange(len(profiles[name]))

    @F.arrow_udf("lang string, score double")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            langs, scores = [], []
            for texts in _groups(batch) if names else ():
                sums, n = _distances(texts, grams, places, size)
                best = sums.argmin(axis=1)
                langs += [names[i] if k else UNKNOWN for i, k in zip(best, n)]
                scores.append(np.where(n > 0, 1 - sums.min(axis=1) / np.maximum(n * size, 1), 0))
            yield pa.StructArray.from_arrays(
                [pa.array(langs if names else [UNKNOWN] * len(batch), pa.string()),
                 pa.array(np.concatenate(scores) if scores else np.zeros(len(batch)))],
                ["lang", "score"])

    return nearest(text)
