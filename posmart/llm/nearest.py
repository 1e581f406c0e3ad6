"""Exact top-k search by inner product, with the threshold algorithm.

The vectors are dealt into blocks.  A block keeps one list for each dimension, sorted by
value.  For a query, all lists are read from their better end, a growing stretch at a
time, and every vector met is scored in full.  What no list has shown yet scores at most
the sum of the lists' current values, weighted by the query; once that bound falls below
the kth score, the block is done.  The best of all blocks are the result.

Queries are dealt into blocks as well, and every pair of blocks is one group, so a task's
memory doesn't grow with either side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posmart.llm.tables import written

VECTORS = 1 << 15  # in a block, on average
QUERIES = 1 << 12
FIRST_STRETCH = 8
EXACT = 1 << 53  # whole numbers up to this size are exact as doubles


def quantized(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; NULL for a vector that is NULL or holds a
    component that is NULL, infinite or not a number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class SortedLists:
    """The vectors of one block with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.largest = int(np.abs(vectors).max(initial=0))

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors with another id than the query's, equal
        scores by smaller id."""
        rows, dims = self.vectors.shape
        exact = self.largest * int(np.abs(query).max(initial=0)) * dims < EXACT
        vectors, weights = (self.vectors, query) if exact else (self.vectors.astype(np.int64), query.astype(np.int64))
        used = np.flatnonzero(weights)  # the other lists add nothing to any score
        forward = weights[used] < 0
        seen = self.ids == query_id
        ids, scores = np.zeros(0, np.int64), np.zeros(0, weights.dtype)
        at, stretch = 0, FIRST_STRETCH
        while at < rows:
            end = min(rows, at + stretch)
            if len(used):
                ranks = np.where(forward, np.arange(at, end)[:, None], rows - 1 - np.arange(at, end)[:, None])
                met = np.zeros(rows, dtype=bool)
                met[self.order[ranks, used]] = True
            else:
                end, met = rows, np.ones(rows, dtype=bool)
            new = np.flatnonzero(met & ~seen)
            seen[new] = True
            ids = np.concatenate([ids, self.ids[new]])
            scores = np.concatenate([scores, vectors[new] @ weights])
            if len(ids) > k:
                held = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                held = held[np.lexsort((ids[held], -scores[held]))[:k]]
                ids, scores = ids[held], scores[held]
            if end < rows and len(ids) == k:
                last = vectors[self.order[ranks[-1], used], used]
                if (last * weights[used]).sum() < scores.min():
                    break
            at, stretch = end, 4 * stretch
        order = np.lexsort((ids, -scores))
        return ids[order], scores[order]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, vectors_in_block: int = VECTORS,
          queries_in_block: int = QUERIES) -> DataFrame:
    """``query_id, rank, id, score``: for each query the ``k`` vectors with the largest inner
    product (all, if there are fewer), equal scores by smaller id.

    Both tables hold ``id`` (long) and ``vector`` (whole numbers, ``array<long>``); other
    columns are ignored.  Rows where either is NULL take no part.  Vectors with a query's
    own id, or of another length, are no candidates for it.  Queries without candidates,
    as over an empty table, have no rows.  A repeated id counts as often as it occurs.
    Scores must fit 64 bits.
    """
    vectors, queries = (written(df.where("id IS NOT NULL AND vector IS NOT NULL").select(
        F.col("id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector"),
        F.size("vector").alias("dims"))) for df in (vectors, queries))
    parts, query_parts = -(-vectors.count() // vectors_in_block) or 1, -(-queries.count() // queries_in_block) or 1

    def dealt(df: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        """Each row in one block of its own side, once for every block of the other."""
        return df.select("id", "vector", "dims", F.pmod(F.xxhash64("id", "vector"), F.lit(own_parts)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_parts - 1).cast("long"))).alias(other))

    def matrix(table: pa.Table) -> np.ndarray:
        flat = table["vector"].combine_chunks().flatten().to_numpy()
        exact = np.abs(flat).max(initial=0) < EXACT
        return flat.astype(np.float64 if exact else np.int64).reshape(table.num_rows, -1)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            lists = SortedLists(left["id"].to_numpy(), matrix(left))
            for query_id, query in zip(right["id"].to_pylist(), matrix(right), strict=True):
                ids, scores = lists.best(query_id, query, k)
                found.append((np.full(len(ids), query_id), ids, scores.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(["query_id", "id", "score"], columns, strict=True)))

    keys = ["dims", "part", "query_part"]
    left = dealt(vectors, "part", parts, "query_part", query_parts).groupBy(*keys)
    right = dealt(queries, "query_part", query_parts, "part", parts).groupBy(*keys)
    found = left.cogroup(right).applyInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
