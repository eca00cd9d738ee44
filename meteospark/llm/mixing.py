"""Mixing sources to target weights by repeating or thinning their documents.

Words are summed per source, each source gets a target, and the quotient is
the source's repetition rate. A document is emitted ``floor(rate)`` times, and
once more if a hash of its id, read as a number from 0 to 1, is below the
fraction that is left. Reruns agree, whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.llm.text import word_count

WEIGHTS = (3, 1, 2)
SHARE = 1.5
LIMIT = 2.0
SEED = 20_250


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   limit: float = LIMIT) -> DataFrame:
    """Targets of sources: source, source_size and target, from rows of source and size.

    Sources in order of their code points, NULL last, take ``weights`` in turn
    and share ``share`` times all words. A target stops at ``limit`` times its
    source's size; what is left is shared again by weight. That ends at
    ``least(limit * size, level * weight)`` for one common level, which running
    sums over the sources find directly: they are ordered by how soon they
    reach their limit, and the level is that of the first one that does not.

    The windows run over one row per source, after all rows were summed.
    """
    everything = Window.partitionBy()
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = total.withColumn(
        "nth", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("nth") % len(weights) + 1).cast("int"))
    filled = ranked.withColumn("weight", weight).withColumn(
        "most", F.lit(float(limit)) * F.col("source_size"))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "nth")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = (F.lit(float(share)) * F.sum("source_size").over(everything)
            - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
    weights_left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = filled.withColumn("level", left / weights_left).withColumn(
        "place", F.row_number().over(by_limit))
    below = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct("place", "level"))
    level = F.coalesce(F.min(below).over(everything)["level"], F.lit(float("inf")))
    return levels.withColumn("common", level).select(
        "source", "source_size", F.least("most", F.col("common") * F.col("weight")).alias("target"))


def _with_copies(rows: DataFrame, seed: int, **how) -> DataFrame:
    """Rows of (doc, id, source, size) with source_size, target and copies added."""
    targets = source_targets(rows.select("source", "size"), **how).withColumnRenamed("source", "of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.xxhash64("id", F.lit(seed)).bitwiseAND(F.lit(2**52 - 1)) / F.lit(float(2**52))
    whole = F.floor("rate")
    return (rows.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("rate", rate)
            .withColumn("copies", whole + (draw < F.col("rate") - whole).cast("long"))
            .drop("rate"))


def _rows(docs: DataFrame, doc: Column) -> DataFrame:
    return docs.select(doc.alias("doc"), F.col("doc_id").alias("id"), "source",
                       word_count("text").alias("size"))


def document_copies(docs: DataFrame, seed: int = SEED, **how) -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size, target and copies.

    Rows that repeat a doc_id get the same draw. Documents without words have
    size 0, and a source without words gets no copies. Columns other than
    doc_id, source and text are ignored. ``how`` goes to ``source_targets``.
    """
    return _with_copies(_rows(docs, F.col("doc_id")), seed, **how).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "copies")


def mix(docs: DataFrame, seed: int = SEED, **how) -> DataFrame:
    """The mixed corpus: each document as often as ``document_copies`` says, columns unchanged."""
    planned = _with_copies(_rows(docs, F.struct("*")), seed, **how)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return planned.filter("copies > 0").select("doc", copies.alias("copy")).select("doc.*")
