"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.lineage import checkpointed


def components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (columns a, b) the smallest node it is connected with.

    Alternating star contraction: each round hangs a node's larger neighbours,
    then its smaller ones, under the smallest neighbour, until every component
    is a star. Rounds grow with the logarithm of a component's size; each one
    is checkpointed, so a lost executor costs one round. Nodes without an edge
    to another node do not appear. Returns columns node, component.
    """
    edges = checkpointed(_distinct(edges.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b")))
    before = None
    while True:
        both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = _distinct(both.where("b > a").join(low, "a").selectExpr("b AS a", "m AS b"))
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b <> m").selectExpr("b AS a", "m AS b")
        edges = checkpointed(_distinct(small.unionByName(low.selectExpr("a", "m AS b"))))
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            return edges.selectExpr("a AS node", "b AS component").unionByName(
                edges.selectExpr("b AS node", "b AS component").distinct()
            )
        before = now


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").distinct()
