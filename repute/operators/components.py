"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage


def _centre(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with the smallest node among a and its neighbours.

    Those are written first, so that Spark can split the edges of a node that
    has very many when it joins them.
    """
    smallest = stage(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "smallest")
    return edges.join(smallest, "a")


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node that has an edge; ``component`` is its smallest reachable node.

    ``edges`` has two columns of node ids; direction, repeats and loops do not
    matter.  Every round hangs larger neighbours on the smallest one, then
    smaller ones, until nothing changes; the number of rounds grows with the
    logarithm of the longest path.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    edges = stage(edges, "edges")
    before = _fingerprint(edges)
    while True:
        both = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                            .alias("e")).select("e.*")
        hung = stage(_centre(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(),
                     "edges")
        ends = F.explode(F.array("a", "b")).alias("a")
        edges = stage(_centre(hung).select(ends, F.col("low").alias("b")).where("a > b").distinct(), "edges")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
