"""SimHash near-dedup: documents whose fingerprints differ in a few bits, and what they connect.

A fingerprint has a bit set if most of the text's shingle hashes have it set.
Fingerprints within ``max_bits`` bits of each other are found by pigeonhole:
cut into ``max_bits + SHARED`` blocks, such a pair has at least ``SHARED``
whole blocks in common. Every distinct fingerprint is filed under each choice
of that many blocks, and only those filed alike are compared bit by bit.

Within a file the comparison spreads from one fingerprint to those near it and
drops what it has reached, so many near copies of one text give one link each
and not one for each pair. The links' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.llm.text import as_bytes, slices
from meteospark.operators.components import connected_components
from meteospark.session import checkpoint_root

SHINGLE_WORDS, MAX_BITS = 3, 3
SHARED = 3
HASH_SEED = 42
RUNS = 64

_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text, A to Z in lower case; 0 if it has no words.

    A text of fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = zip(*(words[i:] for i in range(shingle_words))) if n > 1 else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles),
                             repeat(HASH_SEED)), "<u8", n)
    votes = np.zeros(64, np.int64)
    for i in range(0, n, _AT_ONCE):
        bits = np.unpackbits(hashes[i:i + _AT_ONCE].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def fingerprint(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``simhash`` of a text as a signed long; 0 for NULL."""
    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [simhash(t, shingle_words) for part in slices(batch) for t in as_bytes(part)]
            yield pa.array(np.array(found, "u8").view("i8"))

    return hashed(text)


def block_masks(max_bits: int = MAX_BITS) -> list[int]:
    """Every choice of SHARED blocks out of max_bits + SHARED, as masks over 64 bits."""
    n = max_bits + SHARED
    ends = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(ends, ends[1:])]
    return [sum(chosen) for chosen in combinations(blocks, SHARED)]


def spread(prints: np.ndarray, ids: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of a file that are connected within it."""
    found, left, reached = [], np.arange(len(prints)), []
    while left.size:
        if not reached:
            reached, left = [left[0]], left[1:]
        at = reached.pop()
        near = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
        new = left[near]
        found += [(int(ids[at]), int(ids[i])) for i in new]
        reached.extend(new)
        left = left[~near]
    return found


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (u, v) between distinct fingerprints, from rows of print.

    Their connected components are those of all pairs within ``max_bits`` bits.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in block_masks(max_bits)]
    filed = prints.select("print", F.posexplode(F.array(*[
        F.col("print").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "blocks"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
            sizes = np.diff([*starts, len(rows[0])])
            found = []
            for a, n in zip(starts[sizes > 1], sizes[sizes > 1]):
                found += spread(rows[0, a:a + n].view("u8"), rows[0, a:a + n], max_bits)
            u, v = np.array(found, np.int64).reshape(-1, 2).T
            return pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])

        rest = np.empty((3, 0), np.int64)
        for batch in batches:
            new = np.array([batch.column(i).cast(pa.int64()).to_numpy() for i in range(3)])
            rows = np.concatenate([rest, new], axis=1)
            changes = (rows[1:, 1:] != rows[1:, :-1]).any(axis=0)
            starts = np.concatenate([[0], np.flatnonzero(changes) + 1])
            # The last file may go on in the next batch.
            rest = rows[:, starts[-1]:]
            yield links(rows[:, :starts[-1]], starts[:-1])
        if rest.size:
            yield links(rest, np.array([0]))

    return (filed.repartition("choice", "blocks").sortWithinPartitions("choice", "blocks")
            .mapInArrow(link, "u long, v long").distinct())


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, *others: Column) -> DataFrame:
    """One row per document: doc_id, print, ``others``, the smallest fingerprint of its group
    (component) and the group's smallest doc_id (component_id).

    Equal fingerprints are one node. Documents find their node through runs, so
    that no join key gathers all copies of a text.
    """
    checkpoint_root(docs.sparkSession)
    # Written once: the runs and the rows that belong to them must not change between reads.
    rows = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("print"), *others,
        F.pmod(F.monotonically_increasing_id(), F.lit(RUNS)).alias("run")).checkpoint()
    runs = rows.groupBy("run", "print").agg(F.min("doc_id").alias("id"))
    nodes = runs.groupBy("print").agg(F.min("id").alias("id")).checkpoint()
    groups = connected_components(nodes.select(F.col("print").alias("node")),
                                  near_links(nodes.select("print"), max_bits))
    of_print = nodes.join(groups, F.col("print") == F.col("node")).select("print", "id", "component")
    smallest = of_print.groupBy("component").agg(F.min("id").alias("component_id"))
    of_run = (runs.select("run", "print").join(of_print.drop("id"), "print")
              .join(smallest, "component"))
    return rows.join(of_run, ["run", "print"]).drop("run")


def near_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest doc_id that is reachable over fingerprints
    within ``max_bits`` bits, the document's own included; it is NULL if none of
    these documents has a doc_id. Texts without words have fingerprint 0, which
    links like any other. Repeated rows are in one group. Columns other than
    doc_id and text are ignored.
    """
    return _grouped(docs, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with the smallest doc_id of their group, all columns unchanged.

    If that doc_id is repeated within the group, one of its rows stays. A row
    without a doc_id stays only if no other row of its group has one.
    """
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")).alias("first")
    stays = (_grouped(docs, shingle_words, max_bits, _digest().alias("digest"))
             .groupBy("component").agg(first).select(
                 F.col("first.doc_id").alias("kept_id"), F.col("first.digest").alias("kept_digest")))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"),
                       _digest().alias("digest"))
    # Only a doc_id repeated with one text leaves more than one row here.
    nth = F.row_number().over(Window.partitionBy("id", "digest").orderBy("id"))
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest"))
    return (rows.join(stays, same, "left_semi").withColumn("nth", nth)
            .filter("nth = 1").select("doc.*"))
