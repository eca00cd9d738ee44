"""Exact top-k search by inner product, with a KD-tree per shard of the vectors.

Components are turned into integers first, so scores are exact. A tree splits
its shard at the median of the widest dimension and keeps a tight box around
each part. No vector in a box scores higher than the sum over the dimensions of
the better of the query's products with the box's two sides. A query visits the
parts with the highest bounds first and stops when the next bound is below its
k-th score so far. Each query first searches one shard; the k-th score found
there goes with it to all the others.

Queries and vectors meet in blocks: every shard takes the queries in blocks of
``QUERY_BLOCK``, so a task's memory is bounded by the two sizes.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
SHARD_ROWS, QUERY_BLOCK, LEAF_ROWS = 8192, 4096, 128
_LOWEST = -(1 << 62)


class KDTree:
    """Integer vectors (rows of ``points``) with their ids, split into boxes.

    ``copies`` numbers the rows that share an id.
    """

    def __init__(self, points: np.ndarray, ids: np.ndarray, copies: np.ndarray):
        order = np.arange(len(points))
        self.nodes: list[tuple] = []
        self._split(points, ids, order)
        self.points, self.ids, self.copies = points[order], ids[order], copies[order]

    def _split(self, points: np.ndarray, ids: np.ndarray, order: np.ndarray, start: int = 0) -> int:
        """Add the node of the rows in ``order``, and sort these rows by leaf in place."""
        own = points[order]
        low, high = own.min(axis=0), own.max(axis=0)
        smallest, node = int(ids[order].min()), len(self.nodes)
        self.nodes.append(())
        children = None
        if len(order) > LEAF_ROWS:
            half = len(order) // 2
            widest = int(np.argmax(high - low))
            order[:] = order[np.argpartition(own[:, widest], half)]
            children = (self._split(points, ids, order[:half], start),
                        self._split(points, ids, order[half:], start + half))
        self.nodes[node] = (low, high, smallest, start, start + len(order), children)
        return node

    def best(self, query: np.ndarray, own: tuple[int, int], k: int, at_least: int) -> list[tuple[int, int]]:
        """The k best (score, id) but the row ``own`` (id, copy), ties to the smaller id, without scores below ``at_least``."""
        up, down = np.maximum(query, 0), np.minimum(query, 0)

        def entry(node: int) -> tuple[int, int, int]:
            low, high, smallest = self.nodes[node][:3]
            return -int(up @ high + down @ low), smallest, node

        found: list[tuple[int, int]] = []  # a heap of (score, -id): the worst is first
        boxes = [entry(0)]
        while boxes:
            bound, smallest, node = heapq.heappop(boxes)
            if -bound < at_least or len(found) == k and (-bound, -smallest) < found[0]:
                break
            start, stop, children = self.nodes[node][3:]
            if children:
                for child in children:
                    heapq.heappush(boxes, entry(child))
                continue
            scores = self.points[start:stop] @ query
            for i in np.flatnonzero(scores >= at_least):
                hit = int(scores[i]), -int(self.ids[start + i])
                if (-hit[1], int(self.copies[start + i])) == own:
                    continue
                if len(found) < k:
                    heapq.heappush(found, hit)
                elif hit > found[0]:
                    heapq.heapreplace(found, hit)
            if len(found) == k:
                at_least = max(at_least, found[0][0])
        return [(score, -i) for score, i in sorted(found, reverse=True)]


def _integers(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * flat).astype(np.int64).reshape(len(vectors), -1)


def _search(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out: list[tuple[int, int, int, int]] = []
        if len(queries) and len(vectors):
            tree = KDTree(_integers(vectors["vector"]), vectors["id"].to_numpy(), vectors["copy"].to_numpy())
            for query, *own, least in zip(_integers(queries["vector"]), *[
                    queries[c].to_pylist() for c in ("id", "copy", "at_least")]):
                out += [(*own, hit, score) for score, hit in tree.best(query, tuple(own), k, least)]
        return pa.table(dict(zip(["query_id", "copy", "vec_id", "score"], np.array(out, np.int64).reshape(-1, 4).T)))

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k best other vectors of each query: query_id, rank (from 1), vec_id and score.

    ``vectors`` has vec_id and embedding, and ``is_query`` says which rows are
    queries. Scores are inner products of ``floor(1024 * x)``; ties go to the
    smaller vec_id, and a query with fewer others gets them all. Vectors that
    are NULL or empty, or have NULL or non-finite components, take no part, and
    only vectors of equal length meet. Rows without a vec_id take no part either.
    Rows that share one are queries and candidates of their own.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                     & (F.abs(x) < float("inf")))
    copy = F.row_number().over(Window.partitionBy("id").orderBy("vector")).cast("long")
    rows = (vectors.filter(F.size("embedding") > 0).filter(sound).filter("vec_id IS NOT NULL")
            .select(F.col("vec_id").alias("id"), is_query.alias("is_query"),
                    F.col("embedding").alias("vector"), F.size("embedding").alias("dims"))
            .withColumn("copy", copy))
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = -(-n // SHARD_ROWS) or 1, -(-n_queries // QUERY_BLOCK) or 1
    key = ["dims", "shard", "block"]

    def everywhere(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def place(count: int) -> Column:
        return F.pmod(F.hash("id"), F.lit(count))

    def search(queries: DataFrame) -> DataFrame:
        # Both sides come from one table; new columns keep them apart.
        own = queries.toDF(*queries.columns)
        return own.groupBy(key).cogroup(stored.groupBy(key)).applyInArrow(
            _search(k), "query_id long, copy long, vec_id long, score long")

    stored = rows.select("id", "copy", "vector", "dims", place(shards).alias("shard"),
                         everywhere(blocks).alias("block"))
    queries = rows.filter("is_query").select("id", "copy", "vector", "dims", place(blocks).alias("block"))
    first = search(queries.select("*", place(shards).alias("shard"),
                                  F.lit(_LOWEST).alias("at_least")))
    kth = first.groupBy(F.col("query_id").alias("id"), "copy").agg(
        F.when(F.count("*") >= k, F.min("score")).alias("kth"))
    everyone = queries.join(kth, ["id", "copy"], "left").select(
        "id", "copy", "vector", "dims", "block", F.coalesce("kth", F.lit(_LOWEST)).alias("at_least"),
        everywhere(shards).alias("shard"))
    rank = F.row_number().over(Window.partitionBy("query_id", "copy").orderBy(F.desc("score"), "vec_id"))
    return search(everyone).withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
