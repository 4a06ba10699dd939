"""Connected components of link tables, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmkit.llm.texts import saved


def components(edges: DataFrame) -> DataFrame:
    """Columns node and component: the smallest node reachable over the edges (a, b).

    Alternates two steps until no edge changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Both group by
    node with a map-side minimum, so a node with very many edges is no hot key,
    and the number of passes grows with the logarithm of the longest chain.
    Nodes without edges are left out; self-links and repeated edges do no harm.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = saved(small.where("a <> b").union(least).distinct())
