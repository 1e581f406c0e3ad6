"""Connected components of a graph held as rows.

Every round maps each node to the neighbour (or itself) with the smallest hash and
keeps only edges between different results, so the graph shrinks by a constant
factor a round, long paths included.  The maps are written to the shared folder and
composed afterwards from the smallest graph back to the first.  Minima are combined
before the shuffle, so a node with very many edges is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posmart.llm.tables import written


def _ranked(node: Column) -> Column:
    return F.struct(F.xxhash64(node).alias("h"), node.alias("v"))


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``root`` (one node of its component, the same for all of them) for
    every node that has an edge to another.  Edges with a NULL end and loops are left
    out; repeated and reversed edges are fine; no edges give no rows."""
    a, b = F.col(a), F.col(b)
    graph = written(edges.where(a != b).select(a.alias("a"), b.alias("b")))
    maps = []
    while not graph.isEmpty():
        ends = graph.unionByName(graph.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ends.groupBy("a").agg(F.min(_ranked(F.col("b"))).alias("near"))
        step = written(least.select(F.col("a").alias("node"),
                                    F.least("near", _ranked(F.col("a")))["v"].alias("root")))
        maps.append(step)
        left, right = (step.select(F.col("node").alias(c), F.col("root").alias("r" + c)) for c in "ab")
        graph = written(graph.join(left, "a").join(right, "b").where("ra != rb")
                        .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct())
    if not maps:
        return edges.select(a.alias("node"), a.alias("root")).limit(0)
    out = maps.pop()
    while maps:
        later = out.select(F.col("node").alias("root"), F.col("root").alias("end"))
        out = written(maps.pop().join(later, "root", "left").select("node", F.coalesce("end", "root").alias("root")))
    return out
