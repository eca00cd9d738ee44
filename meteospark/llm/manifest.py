"""Merkle manifest: one root digest for a whole dataset, and a proof for every record.

Records are the leaves. Those of a source form a tree in which every ``ARITY``
nodes in a row become one, and the sources' roots form another tree over them.

Nodes are labelled with the interval of leaf ranks that they cover. A node's
parent is the one node of the next level whose interval contains the node's; both
are found under the same number, the rank divided by the level's width. The other
intervals within the parent are the siblings. Proofs grow from the roots down,
so each join has at most ``ARITY`` children to a parent, however large a source.

A proof lists per level the digests before and after the own one, from the leaf
up. Whoever has the root, a record and its proof can check the record without
the rest of the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.session import fresh_folder, store_once

ARITY = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def record_digest(*fields: str | Column) -> Column:
    """SHA-256 over the fields: ``-`` for NULL, else UTF-8 length, ``:`` and the value."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(
        F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def combined(digests: Column) -> Column:
    """SHA-256 over joined digests, taken as lower-case hexadecimal text."""
    return F.unhex(F.sha2(F.lower(F.hex(digests)), 256))


def _all(digests: Column) -> Column:
    """An array of digests as one."""
    return F.aggregate(digests, F.lit(b""), lambda joined, d: F.concat(joined, d))


def fold(leaf: str | Column, proof: str | Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda own, s: combined(F.concat(s["before"], own, s["after"])))


def proof_digest(proof: str) -> Column:
    """SHA-256 over all siblings of a proof, level by level."""
    return combined(_all(F.transform(proof, lambda s: F.concat(s["before"], s["after"]))))


def _ranked(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Add the rank of each row within its ``tree`` (from 0) and the tree's size.

    Rows are sorted over all partitions, so a tree of any size is ranked in
    parallel: by the place in the partition and the rows in the ones before.
    """
    by = ["tree", *order]
    placed = store_once(rows.sparkSession, rows.repartitionByRange(*by).sortWithinPartitions(*by)
                        .withColumn("at", F.monotonically_increasing_id()), folder
                        ).withColumn("part", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (placed.groupBy("tree", "part").agg(F.min("at").alias("from"), F.count("*").alias("n"))
            .select("tree", "part", "from", F.sum("n").over(tree).alias("size"),
                    F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return placed.join(runs, ["tree", "part"]).withColumn(
        "first", F.col("at") - F.col("from") + F.col("before")).drop("at", "part", "from", "before")


def _number(width: int) -> Column:
    """The number of the node that covers this one, among nodes of ``width`` leaves."""
    return F.floor(F.col("first") / width).alias("number")


def _levels(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """The nodes of each level of all trees, starting with the leaves.

    A node has its tree, the tree's size, the interval of leaves that it covers
    (first, last), its digest and, above the leaves, its parts.
    """
    spark = leaves.sparkSession
    levels = [store_once(spark, leaves.withColumn("last", F.col("first")), f"{folder}/0")]
    largest, width = levels[0].agg(F.max("size")).first()[0] or 0, 1
    while width < largest:
        parts = F.array_sort(F.collect_list(F.struct("first", "last", "digest"))).alias("parts")
        runs = (levels[-1].filter(F.col("size") > width)
                .groupBy("tree", "size", _number(width * ARITY)).agg(parts))
        levels.append(store_once(spark, runs.select(
            "tree", "size", F.col("parts")[0]["first"].alias("first"),
            F.element_at("parts", -1)["last"].alias("last"),
            combined(_all(F.col("parts.digest"))).alias("digest"), "parts"), f"{folder}/{len(levels)}"))
        width *= ARITY
    return levels


def _is_root() -> Column:
    return (F.col("first") == 0) & (F.col("last") == F.col("size") - 1)


def _roots(levels: list[DataFrame]) -> DataFrame:
    """The root of each tree, with its level."""
    return reduce(DataFrame.unionByName, [
        nodes.filter(_is_root()).select("tree", "digest", F.lit(level).alias("level"))
        for level, nodes in enumerate(levels)])


def _descend(levels: list[DataFrame], starts: DataFrame) -> DataFrame:
    """The leaves with their proofs and the other columns of ``starts``.

    ``starts`` has for each tree the level of its root and the proof that begins there.
    """
    parents = None
    for level, nodes in reversed(list(enumerate(levels))):
        above = starts.filter(F.col("level") == level).drop("level").select(
            "*", F.lit(0).cast("long").alias("number"),
            F.array().cast("array<struct<first: bigint, last: bigint, digest: binary>>").alias("runs"))
        if parents is not None:
            above = parents.unionByName(above)
        # A root has nothing beside it; another node's siblings are the parent's other intervals.
        beside = F.array(F.struct(*[
            _all(F.transform(F.filter("runs", test), lambda run: run["digest"])).alias(side)
            for side, test in (("before", lambda run: run["last"] < F.col("first")),
                               ("after", lambda run: run["first"] > F.col("last")))]))
        now = nodes.withColumn("number", _number(ARITY ** (level + 1))).join(
            above, ["tree", "number"]).withColumn(
            "proof", F.when(_is_root(), F.col("proof")).otherwise(F.concat(beside, "proof")))
        if level:
            parents = now.select(*starts.drop("level").columns, _number(ARITY ** level),
                                 F.col("parts").alias("runs"))
    return now.drop("number", "runs", "size", "first", "last")


def prove(docs: DataFrame, **kept: Column) -> DataFrame:
    """One row per record: doc_id, leaf, subroot, root, proof and the ``kept`` columns.

    ``docs`` has the columns ``FIELDS``; others are ignored. Within a source,
    leaves ascend by doc_id, NULL first, and rows that share one by digest, so
    repeated rows are leaves of their own. Records without a source form a tree
    too, which comes first. ``proof`` is an array of the digests before and after.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "manifest")
    # A name that is never NULL and sorts alike.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    records = store_once(spark, docs.select(
        tree.alias("tree"), "doc_id", record_digest(*FIELDS).alias("digest"),
        F.struct(F.lit(0), *[c.alias(name) for name, c in kept.items()]).alias("kept")),
        f"{folder}/records")
    levels = _levels(_ranked(records, ["doc_id", "digest"], f"{folder}/ranked"), f"{folder}/leaves")
    roots = store_once(spark, _roots(levels), f"{folder}/roots")

    sources = roots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest",
                           F.col("level").alias("own_level"))
    top = _levels(_ranked(sources, ["source"], f"{folder}/ranked-roots"), f"{folder}/sources")
    start = _roots(top).select("tree", "level", F.col("digest").alias("root"),
                               F.array().cast("array<struct<before: binary, after: binary>>").alias("proof"))
    starts = store_once(spark, _descend(top, start).select(
        F.col("source").alias("tree"), F.col("own_level").alias("level"),
        F.col("digest").alias("subroot"), "root", "proof"), f"{folder}/starts")
    return _descend(levels, starts).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof",
        *[F.col("kept")[name].alias(name) for name in kept])


def verify(docs: DataFrame, received: Column) -> DataFrame:
    """``prove``, and for each record whether its text as ``received`` still leads to the root.

    Adds folded_root, the root that follows from what was received, and verified.
    """
    arrived = record_digest(*[received if f == "text" else f for f in FIELDS])
    return prove(docs, arrived=arrived).withColumn("folded_root", fold("arrived", "proof")).withColumn(
        "verified", F.col("folded_root") == F.col("root")).drop("arrived")
