"""Exact dedup: a tree merge of digest runs finds the first of all equal texts.

Every input partition first reduces its documents to a run: one entry per
distinct text with the smallest identifier and a count. Groups of ``FAN_IN``
runs are then merged per round until one run is left. A text that makes up a
third of all rows is thus one entry per run from the start, and the way back
from the merged entries to the documents goes through the same runs, so no
join key gathers all of its copies.

Texts count as equal when they are after each run of white space became one
space. Entries merge only when SHA-256 and length both agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.llm.text import WHITE_SPACE
from meteospark.session import checkpoint_root

RUNS, FAN_IN = 64, 8


def normalized(text: str | Column) -> Column:
    """The text with each run of white space as one space; NULL as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _digest() -> Column:
    return F.unhex(F.sha2(normalized("text"), 256))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    ``keep_id`` is the smallest doc_id of the document's group, and ``kept``
    marks the one row that stays. If a doc_id is repeated with the same text,
    one of its rows stays. A row without a doc_id stays only if no other row of
    its group has one. A NULL text equals an empty one. Columns other than
    doc_id and text are ignored.
    """
    checkpoint_root(docs.sparkSession)
    # Written once: the runs and the rows that belong to them must not change between reads.
    rows = docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), _digest().alias("digest"),
        F.length(normalized("text")).alias("chars"),
        F.pmod(F.spark_partition_id(), F.lit(RUNS)).alias("run")).checkpoint()
    key = ["digest", "chars"]
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")).alias("first")
    runs = rows.groupBy("run", *key).agg(first, F.count("*").alias("n"))
    merged, left = runs, RUNS
    while left > 1:
        left = -(-left // FAN_IN)
        merged = (merged.withColumn("run", F.floor(F.col("run") / FAN_IN))
                  .groupBy("run", *key).agg(F.min("first").alias("first"), F.sum("n").alias("n")))
    members = runs.select("run", *key).join(merged.drop("run"), key)
    return rows.join(members, ["run", *key]).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("first.row") == F.col("row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without repeated texts, all columns unchanged."""
    stays = duplicate_groups(docs).filter("kept").select(
        F.col("doc_id").alias("kept_id"), F.unhex("text_sha256").alias("kept_digest"))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"),
                       _digest().alias("digest"))
    # Only a doc_id repeated with one text leaves more than one row here.
    nth = F.row_number().over(Window.partitionBy("id", "digest").orderBy("id"))
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest"))
    return (rows.join(stays, same, "left_semi").withColumn("nth", nth)
            .filter("nth = 1").select("doc.*"))
