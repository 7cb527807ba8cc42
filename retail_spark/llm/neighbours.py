"""Approximate nearest neighbours with robust-pruned directed graphs.

Vectors are dealt into shards of a few thousand. In each shard a greedy search
for every vector proposes neighbours, and pruning keeps an edge only if no kept
neighbour is much closer to its end: few, diverse edges along which a beam search
finds the way. Every query searches every shard, and the best of all are kept.

Equal vectors are one node with the smallest of their ids, so a vector that
fills a third of the table costs no more than any other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_spark.session import checkpointed

SHARD_VECTORS = 4096
QUERY_BLOCK = 20_000
BATCH = 512


class ProximityGraph:
    """Out-edges of each vector; searched from the vector nearest to the centre."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray):
        self.vectors, self.edges = np.ascontiguousarray(vectors, np.float32), edges
        self.entry = int(((self.vectors - self.vectors.mean(axis=0)) ** 2).sum(axis=1).argmin())

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int = 24, beam: int = 48, slack: float = 1.2) -> ProximityGraph:
        rng, n = np.random.default_rng(0), len(vectors)
        start = rng.integers(0, n, (n, min(degree, 8)))
        graph = cls(vectors, np.hstack([start, np.full((n, degree - start.shape[1]), -1)]))
        order = rng.permutation(n)
        for at in range(0, n, BATCH):
            points = order[at : at + BATCH]
            near, seen = graph.search(graph.vectors[points], beam)
            graph._set(points, np.hstack([near, seen, graph.edges[points]]), slack)
            # Edges back; each target weighs its new neighbours against its old ones.
            source = np.repeat(points, degree)
            target = graph.edges[points].ravel()
            source, target = source[target >= 0], target[target >= 0]
            by = np.argsort(target, kind="stable")
            source, (ends, first, count) = source[by], np.unique(target[by], return_index=True, return_counts=True)
            back = np.full((len(ends), count.max(initial=0)), -1)
            back[np.repeat(np.arange(len(ends)), count), np.arange(len(source)) - np.repeat(first, count)] = source
            for part in range(0, len(ends), BATCH):
                own = ends[part : part + BATCH]
                graph._set(own, np.hstack([graph.edges[own], back[part : part + BATCH]]), slack)
        return graph

    def _set(self, points: np.ndarray, pool: np.ndarray, slack: float) -> None:
        """Choose the out-edges of ``points`` from their pools (-1 is no vector)."""
        pool = np.sort(np.where(pool == points[:, None], -1, pool), axis=1)
        pool[:, 1:][pool[:, 1:] == pool[:, :-1]] = -1
        ends = self.vectors[pool]
        far = ((ends - self.vectors[points][:, None]) ** 2).sum(axis=2)
        far[pool < 0] = np.inf
        left, rows = far < np.inf, np.arange(len(points))
        edges = np.full((len(points), self.edges.shape[1]), -1)
        for i in range(edges.shape[1]):
            nearest = np.where(left, far, np.inf).argmin(axis=1)
            some = left[rows, nearest]
            if not some.any():
                break
            edges[some, i] = pool[rows, nearest][some]
            between = ((ends - ends[rows, nearest][:, None]) ** 2).sum(axis=2)
            left &= slack**2 * between > far
            left[rows, nearest] = False
        self.edges[points] = edges

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors found for each query, and those passed on the way."""
        queries = np.ascontiguousarray(queries, np.float32)
        size = len(queries)
        found = np.full((size, beam), -1)
        # A graph no larger than the beam is searched from every vector.
        starts = np.arange(len(self.vectors)) if len(self.vectors) <= beam else np.array([self.entry])
        found[:, : len(starts)] = starts
        far = np.full((size, beam), np.inf, np.float32)
        far[:, : len(starts)] = ((queries[:, None] - self.vectors[starts]) ** 2).sum(axis=2)
        done, passed = far == np.inf, []
        while len(active := np.flatnonzero(~done.all(axis=1))):
            spot = (~done[active]).argmax(axis=1)
            here = found[active, spot]
            done[active, spot] = True
            passed.append(np.full(size, -1))
            passed[-1][active] = here
            ahead = self.edges[here]
            known = (ahead[:, :, None] == found[active][:, None, :]).any(axis=2) | (ahead < 0)
            off = ((self.vectors[ahead] - queries[active][:, None]) ** 2).sum(axis=2)
            off[known] = np.inf
            ids = np.hstack([found[active], np.where(known, -1, ahead)])
            distances = np.hstack([far[active], off])
            flags = np.hstack([done[active], known])
            best = np.argsort(distances, axis=1, kind="stable")[:, :beam]
            found[active], far[active], done[active] = (np.take_along_axis(x, best, axis=1) for x in (ids, distances, flags))
        return found, np.array(passed).T.reshape(size, -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, vector_id: str = "vec_id", vector: str = "embedding", beam: int = 96) -> DataFrame:
    """For each query the k nearest vectors found, by Euclidean distance.

    Both tables have an id and an array of numbers; a query's own id is never
    among its results. Vectors that are null, zero, or hold null or non-finite
    numbers take no part, and only vectors of the same length are compared.
    Returns ``query_id``, ``rank`` from 1, the vector's id and ``score``, the
    exact distance. Ties go to the smaller id; repeated rows count once. Other
    columns are ignored.
    """
    usable = F.expr("v is not null and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(v, x -> x != 0)")
    clean = lambda df: df.select(F.col(vector_id).alias("id"), F.col(vector).alias("v")).where("id is not null").where(usable).distinct()
    kind, number = vectors.schema[vector_id].dataType.simpleString(), vectors.schema[vector].dataType.simpleString()
    copies = Window.partitionBy("v").orderBy("id")
    nodes = clean(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    nodes = checkpointed(nodes.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    asked = checkpointed(clean(queries))
    shards = -(-nodes.count() // SHARD_VECTORS) or 1
    query_blocks = -(-asked.count() // QUERY_BLOCK) or 1
    nodes = nodes.withColumns({"size": F.size("v"), "shard": F.pmod(F.xxhash64("v"), F.lit(shards)).cast("int")})

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(rows["v"]).astype(float)
        graph = ProximityGraph.build(points / np.abs(points).max())
        return rows.assign(node=np.arange(len(rows)), edges=list(graph.edges))

    shape = f"size int, shard int, v {number}, ids array<{kind}>"
    graphs = checkpointed(nodes.select("size", "shard", "v", "ids").groupBy("size", "shard").applyInPandas(build, f"{shape}, node long, edges array<long>"))
    part = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = asked.withColumns({"size": F.size("v"), "block": F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int")}).withColumn("shard", part(shards))
    graphs = graphs.withColumn("block", part(query_blocks))

    def look(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "id", "score"]
        if rows.empty or wanted.empty:
            return pd.DataFrame(columns=columns)
        rows = rows.sort_values("node")
        exact, ids = np.stack(rows["v"]).astype(float), rows["ids"].to_list()
        # The graph compares 32-bit squares, which large values would overflow.
        largest = max(np.abs(exact).max(), max(np.abs(np.asarray(v, float)).max() for v in wanted["v"]))
        graph, out = ProximityGraph(exact / largest, np.stack(rows["edges"])), []
        for at in range(0, len(wanted), BATCH):
            own = wanted.iloc[at : at + BATCH]
            points = np.stack(own["v"]).astype(float)
            for query, point, near in zip(own["id"], points, graph.search(points / largest, beam)[0]):
                near = near[near >= 0]
                far = np.sqrt(((exact[near] - point) ** 2).sum(axis=1))
                # All nodes as near as the last one needed, so that ids settle the ties.
                some = far <= np.partition(far, k)[k] if len(far) > k else far < np.inf
                best = sorted((d, i) for d, n in zip(far[some], near[some]) for i in ids[n] if i != query)[:k]
                out += [(query, i, d) for d, i in best]
        return pd.DataFrame(out, columns=columns)

    keys = ["size", "shard", "block"]
    found = graphs.groupBy(keys).cogroup(asked.groupBy(keys)).applyInPandas(look, f"query_id {kind}, id {kind}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(vector_id), "score")
