"""Top-k search against scoring every vector."""

from __future__ import annotations

import math
import random

import numpy as np

from posmart.llm import queries
from posmart.llm.nearest import SortedLists, top_k


def brute(rows: list[tuple], asked: list[tuple], k: int) -> list[tuple]:
    out = []
    for q, x in asked:
        scores = sorted((-sum(a * b for a, b in zip(x, y, strict=True)), i) for i, y in rows if i != q and len(y) == len(x))
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_equals_full_scoring_over_many_blocks(spark):
    rng = random.Random(1)
    rows = [(i, [rng.randint(-9, 9) for _ in range(6)]) for i in range(400)]
    rows += [(1000 + i, [1, 0, 0, 0, 0, 0]) for i in range(50)]  # equal vectors, equal scores
    rows += [(2000, [0] * 6), (2001, [5, 5]), (2002, [7, -1]), (2003, [2**40, 1, 1, 1, 1, 1]), (2004, [-(2**20)] * 6)]
    asked = [r for r in rows if r[0] % 20 == 0]
    schema = "id long, vector array<long>, part string"
    vectors, wanted = (spark.createDataFrame([(*r, "x") for r in part] + [(None, [1] * 6, "x"), (7000, None, "x")], schema)
                       for part in (rows, asked))
    got = top_k(vectors, wanted, 5, vectors_in_block=100, queries_in_block=10)
    assert sorted(map(tuple, got.collect())) == brute(rows, asked, 5)


def test_stops_before_the_end_of_the_lists():
    class Counted(np.ndarray):
        rows = 0

        def __matmul__(self, other):
            Counted.rows += len(self)
            return np.asarray(self) @ other

    rng = np.random.default_rng(2)
    vectors = np.floor(rng.pareto(1.0, (20000, 3)) * 10)
    lists = SortedLists(np.arange(20000), vectors)
    lists.vectors = vectors.view(Counted)
    ids, scores = lists.best(-1, np.array([3.0, 1.0, 2.0]), 5)
    full = vectors @ [3, 1, 2]
    assert scores.tolist() == sorted(full, reverse=True)[:5]
    assert full[ids].tolist() == scores.tolist()
    assert Counted.rows < 2000


def test_query_leaves_out_vectors_with_gaps(spark, scratch):
    rng = random.Random(4)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(4)]) for i in range(120)]
    odd = [(200, None), (250, [None, 1.0, 1.0, 1.0]), (251, [math.nan, 1.0, 1.0, 1.0]), (252, [math.inf, 1.0, 1.0, 1.0])]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").write.parquet(f"{scratch}/embeddings.parquet")
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    got = queries.nearest_embeddings(spark, scratch)
    assert sorted(map(tuple, got.collect())) == brute(whole, [r for r in whole if r[0] % 50 == 0], 5)


def test_few_or_no_vectors(spark):
    none = spark.createDataFrame([], "id long, vector array<long>")
    one = spark.createDataFrame([(0, [1, 2])], none.schema)
    assert top_k(none, none, 5).collect() == top_k(one, one, 5).collect() == top_k(one, none, 5).collect() == []
