"""Connected components of a graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.llm.common import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach.

    ``edges`` has the integer columns a and b; direction, repetition and loops
    don't matter. Every pass ties the neighbours of each node to the smallest of
    them, first the larger neighbours and then the smaller ones, until nothing
    changes. Passes grow with the logarithm of the nodes, not with the length of
    a chain. Returns node and component for all nodes of an edge but loops.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(edges, "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = materialize(small.select("e.a", "e.b").where("a != b").distinct(), "edges")
        # Finished when every node has one edge, to a node that has none of its own.
        now = edges.agg(F.count("*"), F.count_distinct("a"), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if now == before and now[0] == now[1]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
