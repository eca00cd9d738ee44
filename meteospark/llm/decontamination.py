"""Benchmark decontamination: the passages of benchmark items that occur in documents.

A passage counts from ``WINDOW`` words in a row; an item of fewer words counts
as a whole. Winnowing finds them: of the hashes of all runs of ``GRAM`` words in
a window, only the smallest stands for the window. Equal windows choose alike,
so every shared window has a fingerprint in common, though texts keep only
about two of seven.

1. Items are reduced to fingerprints with the words around them, and a bitmap of
   at most 8 MB tells which fingerprints exist.
2. One pass over the documents keeps only fingerprints that the bitmap knows.
3. A join on fingerprint and words brings both sides together. Each hit is
   extended to the left and right as far as the words agree, and stays if it
   spans a window.

A to Z count as lower case. Words are runs of letters, digits and characters
beyond ASCII.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteospark.llm.text import as_bytes, slices
from meteospark.session import fresh_folder, store_once

WINDOW, GRAM = 10, 5
# The bitmap has this many bits for each fingerprint, as long as it fits in 2 ** 26.
_SPARE, _MOST_BITS = 64, 26
_BUCKET = 1 << 15
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()

_MARKS = ("array<struct<window int, mark long, before array<string>, gram string, "
          "after array<string>, places array<int>>>")
_MARK_TYPE = pa.struct([
    ("window", pa.int32()), ("mark", pa.int64()), ("before", pa.list_(pa.string())),
    ("gram", pa.string()), ("after", pa.list_(pa.string())), ("places", pa.list_(pa.int32()))])


def split_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text, A to Z in lower case."""
    return text.translate(_LETTERS).split()


def winnow(hashes: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the runs of words that stand for windows of ``window`` words.

    ``hashes`` has the words of some texts in a row, and ``ends`` for each word
    where its text ends. No window goes beyond a text. Of equal hashes in a window
    the first one is taken.
    """
    size = min(GRAM, window)
    n = len(hashes) - window + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    grams = np.full(len(hashes) - size + 1, window, np.uint64)
    for i in range(size):
        grams = (grams + hashes[i:i + len(grams)]) * _MIX
        grams ^= grams >> np.uint64(29)
    chosen, least = np.arange(n), grams[:n]
    for i in range(1, window - size + 1):
        smaller = grams[i:i + n] < least
        chosen = np.where(smaller, np.arange(i, i + n), chosen)
        least = np.where(smaller, grams[i:i + n], least)
    places = np.unique(chosen[np.arange(n) + window <= ends[:n]])
    return places, grams[places]


def _marks(texts: list[bytes], windows: list[int], known: np.ndarray | None) -> pa.StructArray:
    """Number of words and fingerprints of each text.

    With a bitmap of ``known`` fingerprints, a text gets those of all ``windows``
    that the bitmap has; without one, those of its own window: all words of a short text.
    """
    lists = [split_words(t) for t in texts]
    words = list(chain.from_iterable(lists))
    lengths = np.array([len(x) for x in lists], np.int64)
    starts = np.cumsum(lengths) - lengths
    text = np.repeat(np.arange(len(texts)), lengths)
    ends = (starts + lengths)[text]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    found: list[dict] = [defaultdict(list) for _ in texts]
    for window in windows:
        places, marks = winnow(hashes, ends, window)
        if known is None:
            own = np.minimum(lengths[text[places]], WINDOW) == window
        else:
            slots = marks & np.uint64(8 * len(known) - 1)
            own = known[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1 > 0
        size, reach = min(GRAM, window), window - min(GRAM, window)
        for at, mark in zip(places[own].tolist(), marks[own].view(np.int64).tolist()):
            i, own_words = text[at], lists[text[at]]
            at -= int(starts[i])
            around = (b" ".join(own_words[max(0, at - reach):at][::-1]),
                      b" ".join(own_words[at:at + size]),
                      b" ".join(own_words[at + size:at + size + reach]))
            found[i][window, mark, *around].append(at)
    rows = [[{"window": window, "mark": mark, "before": before.decode().split(),
              "gram": gram.decode(), "after": after.decode().split(), "places": at}
             for (window, mark, before, gram, after), at in each.items()] for each in found]
    return pa.StructArray.from_arrays(
        [pa.array(lengths), pa.array(rows, pa.list_(_MARK_TYPE))], ["n_words", "marks"])


def fingerprints(text: str | Column, windows: list[int], known: np.ndarray | None = None) -> Column:
    """``_marks`` of a column of texts; a NULL text has no words."""
    @F.arrow_udf(f"struct<n_words long, marks {_MARKS}>")
    def marked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [_marks(as_bytes(part), windows, known) for part in slices(batch)]
            yield pa.concat_arrays(parts or [_marks([], windows, known)])

    return marked(text)


def _bitmap(marks: DataFrame) -> np.ndarray:
    """Which fingerprints exist, by their lowest bits. Its size is bounded, whatever their number."""
    bits = min(max((_SPARE * marks.count()).bit_length(), 15), _MOST_BITS)
    slot = F.col("mark").bitwiseAND(F.lit((1 << bits) - 1)) + 1
    known = np.zeros((1 << bits) // 8, np.uint8)
    for bucket, piece in marks.groupBy(F.bitmap_bucket_number(slot)).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(slot))).collect():
        known[(bucket - 1) * _BUCKET // 8:bucket * _BUCKET // 8] = np.frombuffer(piece, np.uint8)
    return known


def _agreeing(a: str, b: str) -> Column:
    """How many words two lists have in common before they first differ."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(a)).cast("int")


@F.arrow_udf(T.ArrayType(T.StructType().add("start", "integer").add("stop", "integer")))
def _merged(spans: pa.Array) -> pa.Array:
    """Overlapping and adjoining spans as one."""
    out = []
    for own in spans:
        flat = own.values
        start, stop = (flat.field(i).to_numpy() for i in range(2))
        order = np.argsort(start)
        start, reached = start[order], np.maximum.accumulate(stop[order])
        opens = np.flatnonzero(np.concatenate([[True], start[1:] > reached[:-1]]))
        closes = np.append(opens[1:], len(start)) - 1
        out.append([{"start": a, "stop": b} for a, b in
                    zip(start[opens].tolist(), reached[closes].tolist())])
    return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, spans and items.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns
    are ignored. ``spans`` lists the runs of words that occur in items, as word
    numbers from start to before stop, and ``items`` the ids of these items. Both
    are empty for a clean document. NULL and empty texts have no words. Repeated
    documents each get their row, rows that share an item_id are one item, and
    an item without an id marks words but is not listed.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "passages")
    every = list(range(1, WINDOW + 1))
    sides = ["window", "mark", "before", "gram", "after"]
    wanted = store_once(spark, items.select(
        "item_id", F.explode(fingerprints("text", every)["marks"]).alias("m")).select(
        "item_id", *[F.col(f"m.{c}").alias(c) for c in sides]).distinct(), f"{folder}/items")
    windows = sorted(r[0] for r in wanted.select("window").distinct().collect())
    # Written once: the row numbers must not change between reads.
    rows = store_once(spark, docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"),
        fingerprints("text", windows, _bitmap(wanted)).alias("own")), f"{folder}/documents")

    seen = rows.select("row", F.explode("own.marks").alias("m")).select(
        "row", "m.window", "m.mark", "m.gram", "m.places",
        F.col("m.before").alias("own_before"), F.col("m.after").alias("own_after"))
    size = F.least(F.lit(GRAM), "window")
    hits = (seen.join(wanted, ["window", "mark", "gram"])
            .withColumn("left", _agreeing("own_before", "before"))
            .withColumn("right", _agreeing("own_after", "after"))
            .filter(F.col("left") + size + F.col("right") >= F.col("window")))
    spans = F.transform("places", lambda at: F.struct(
        (at - F.col("left")).alias("start"), (at + size + F.col("right")).alias("stop")))
    found = hits.groupBy("row").agg(
        F.collect_set("item_id").alias("items"),
        F.flatten(F.collect_set(spans)).alias("spans")).withColumn("spans", _merged("spans"))
    return rows.select("doc_id", "row", "own.n_words").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("items", F.array()).alias("items"))
