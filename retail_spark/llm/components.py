"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_spark.session import checkpointed


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node that each node of ``edges`` can reach, itself included.

    Alternates the large-star and small-star steps: each node links its larger
    neighbours, then its smaller ones and itself, to the smallest it sees. Every
    step is a grouped minimum and a join, so a node with very many neighbours
    is pre-aggregated and its rows can be split. The rounds needed grow with the
    logarithm of the longest path. Each is checkpointed, so a lost executor
    costs one round.

    Returns ``node`` and ``component``, one row per node. Direction, repeated
    edges and self-loops don't matter; edges with a null end are ignored.
    """
    pairs = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(F.greatest(a, b).alias("x"), F.least(a, b).alias("y"))
    pairs = checkpointed(pairs.distinct())
    loops = pairs.where("x = y").select(F.col("x").alias("node"))
    stars = pairs.where("x > y")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = stars.union(stars.select("y", "x"))
        least = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
        large = both.where("y > x").join(least, "x").select(F.col("y").alias("x"), F.col("m").alias("y")).distinct()
        least = large.groupBy("x").agg(F.min("y").alias("m"))
        small = large.join(least, "x").select(F.explode(F.array(F.struct("x", F.col("m").alias("y")), F.struct(F.col("y").alias("x"), F.col("m").alias("y")))).alias("e"))
        stars = checkpointed(small.select("e.x", "e.y").where("x > y").distinct())
    linked = stars.select(F.col("x").alias("node"), F.col("y").alias("component"))
    roots = stars.select(F.col("y").alias("node"), F.col("y").alias("component"))
    return linked.union(roots).union(loops.select("node", F.col("node").alias("component"))).groupBy("node").agg(F.min("component").alias("component"))
