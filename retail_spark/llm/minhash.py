"""MinHash near-duplicates, verified in steps that stop as early as the evidence allows.

A set's signature holds its least shingle hash under each of ``SIGNATURE`` orders.
Two signatures agree in a place with the probability of the sets' Jaccard
similarity. Documents with an equal band of the signature become candidates,
and chains of candidates form groups. Within a group, signatures are compared
``BATCH`` values at a time. After each batch, a pair is dropped if the posterior
probability that its similarity reaches the limit is below ``miss``. Pairs that
survive all batches are compared on their whole sets. Two sets that share 80% of
their shingles have no equal band with a probability of 7 in 10**10.

Documents that already belong together aren't compared again. A group too large
for one task is cut into blocks; each is searched together with the
group's first document. Only documents which then aren't linked with that one
go on to meet the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_spark.llm import textblocks as tb
from retail_spark.llm.components import connected_components
from retail_spark.llm.similarity import shingle_sets
from retail_spark.session import checkpointed

SIGNATURE, BAND, BATCH = 160, 4, 32
BLOCK_SHINGLES, LEAST_WEIGHT = 1_000_000, 250
FILTER_BITS = 1 << 24
_FLIPS, _FACTORS = np.random.default_rng(7).integers(1 << 31, size=(2, SIGNATURE), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of least hashes for each set ``hashes[bounds[i]:bounds[i + 1]]``; an empty set has zeros."""
    filled = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(bounds) - 1, SIGNATURE), np.uint32)
    if len(filled):
        values = (tb.mix(hashes) >> np.uint64(32)).astype(np.uint32)
        for k in range(SIGNATURE):
            out[filled, k] = np.minimum.reduceat((values ^ _FLIPS[k]) * _FACTORS[k], bounds[filled])
    return out


def digests(hashes: np.ndarray, bounds: np.ndarray, seed: int) -> np.ndarray:
    """A sum per set that doesn't depend on the order of its members."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tb.mix(hashes ^ np.uint64(seed)), dtype=np.uint64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def band_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of keys per set, under which it meets its candidates."""
    least = signatures(hashes, bounds).astype(np.uint64).reshape(-1)
    keys = np.zeros(len(least) // BAND, np.uint64)
    for k in range(BAND):
        keys = tb.mix(keys + least[k::BAND])
    keys = keys.reshape(-1, SIGNATURE // BAND)
    return tb.mix(keys + np.arange(keys.shape[1], dtype=np.uint64))


@cache
def fewest_equal(percent: int, miss: float) -> np.ndarray:
    """For each number of compared values, how many must agree for a pair to stay.

    All similarities count as equally likely beforehand, so that after m of n values agree,
    the probability of reaching the limit is that of at most m successes in n + 1 trials.
    """
    share, out = percent / 100, []
    for n in range(SIGNATURE + 1):
        reached = np.cumsum([comb(n + 1, m) * share**m * (1 - share) ** (n + 1 - m) for m in range(n + 2)])
        out.append(int(np.argmax(reached >= miss)))
    return np.array(out)


def linked_sets(hashes: np.ndarray, bounds: np.ndarray, root: np.ndarray, percent: int, miss: float) -> np.ndarray:
    """Join the classes ``root`` of all sets that share ``percent`` of their members.

    ``root`` numbers the class of each set; returns the same after joining.
    """
    sizes, root = np.diff(bounds), root.copy()
    order = np.argsort(sizes, kind="stable")
    signature, fewest = signatures(hashes, bounds), fewest_equal(percent, miss)
    tokens, column = np.unique(hashes, return_inverse=True)
    mark = np.zeros(len(tokens), bool)
    for at, i in enumerate(order):
        last = np.searchsorted(sizes[order], 100 * sizes[i] // percent, "right")
        others = order[at + 1 : last]
        others = others[root[others] != root[i]]
        equal = np.zeros(len(others), np.int64)
        for seen in range(BATCH, SIGNATURE + 1, BATCH):
            if not len(others):
                break
            equal += (signature[i, seen - BATCH : seen] == signature[others, seen - BATCH : seen]).sum(axis=1)
            kept = equal >= fewest[seen]
            others, equal = others[kept], equal[kept]
        if not len(others):
            continue
        own = column[bounds[i] : bounds[i + 1]]
        mark[own] = True
        done = 0
        while done < len(others):
            # As many sets at a time as fill a fixed number of members.
            size = sizes[others[done:]]
            part = others[done : done + max(1, int(np.searchsorted(np.cumsum(size), BLOCK_SHINGLES)))]
            done += len(part)
            first = np.cumsum(sizes[part]) - sizes[part]
            places = np.arange(sizes[part].sum()) + np.repeat(bounds[part] - first, sizes[part])
            common = np.add.reduceat(mark[column[places]], first, dtype=np.int64)
            for other in np.unique(root[part[100 * common >= percent * (sizes[i] + sizes[part] - common)]]):
                root[root == other] = root[i]
        mark[own] = False
    return root


def minhash_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80, miss: float = 1e-9, document_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of near-duplicates of each document, and whether it is the one to keep.

    Words are separated by ASCII white space, A-Z lower-cased. Two documents link if they
    share at least ``percent`` (80 or more) of all distinct shingles that either has; a text of fewer words
    than a shingle is one shingle. ``miss`` is the accepted probability of dropping a pair that
    reaches the limit.

    Returns one row per id: the id, ``n_shingles``, ``component_id`` (the smallest id
    that links lead to, its own included) and ``kept``, true for that document.
    A document without words is alone. Of rows with the same id, the one with most shingles
    counts, then the greatest digest; null ids are left out. Other columns are ignored.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be 80 to 100")
    kind = documents.schema[document_id].dataType.simpleString()
    texts = documents.select(F.col(document_id).alias("id"), F.col(text).alias("text")).where("id is not null")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in shingle_sets(batch.column(1), shingle_words):
                columns = [np.diff(bounds), *(tb.signed(digests(hashes, bounds, seed)) for seed in (1, 2))]
                found = tb.signed(band_keys(hashes, bounds))
                keys = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]), pa.array(found.reshape(-1)))
                yield pa.record_batch([batch.column(0)[first : first + len(bounds) - 1], *map(pa.array, columns), keys], ["id", "n", "d1", "d2", "keys"])

    described = texts.mapInArrow(describe, f"id {kind}, n long, d1 long, d2 long, keys array<long>")
    single = checkpointed(described.groupBy("id").agg(F.max(F.struct("n", "d1", "d2", "keys")).alias("s")).select("id", "s.*"))
    same = single.where("n > 0").groupBy("n", "d1", "d2").agg(F.min("id").alias("first"))
    firsts = single.join(same.select(F.col("first").alias("id")), "id", "left_semi")

    keyed = firsts.select("id", F.explode("keys").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last").select("key", "hub")
    groups = connected_components(keyed.join(hubs, "key").where("id != hub").select("id", "hub").distinct(), "id", "hub")

    weight = F.greatest("n", F.lit(LEAST_WEIGHT))
    placed = groups.select(F.col("node").alias("id"), F.col("component").alias("group")).join(firsts.select("id", "n", "d1", "d2"), "id")
    filled = F.sum(weight).over(Window.partitionBy("group").orderBy("n", "id").rowsBetween(Window.unboundedPreceding, 0))
    placed = checkpointed(placed.withColumn("block", F.floor(filled / BLOCK_SHINGLES)).drop("n"))

    # Texts outside all groups are mostly left out before the join; the filter has a fixed size.
    slot = F.xxhash64("id").bitwiseAND(F.lit(FILTER_BITS - 1))
    bits = placed.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(xxhash64(id) & 63 as int))")).alias("bits"))
    wanted = texts.withColumn("word", F.shiftright(slot, 6)).join(F.broadcast(bits), "word")
    wanted = wanted.where("shiftright(bits, cast(xxhash64(id) & 63 as int)) & 1 = 1").select("id", "text")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        parts, sizes, chosen = [], [], []
        for first, hashes, bounds in shingle_sets(pa.array(rows["text"], pa.string()), shingle_words):
            part = rows.iloc[first : first + len(bounds) - 1]
            right = tb.signed(digests(hashes, bounds, 1)) == part["d1"].to_numpy()
            parts.append(hashes[np.repeat(right, np.diff(bounds))])
            sizes.append(np.diff(bounds)[right])
            chosen.append(part[right])
        chosen = pd.concat(chosen)
        bounds = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        root = linked_sets(np.concatenate(parts), bounds, pd.factorize(chosen["known"])[0], percent, miss)
        ids = chosen["id"].to_numpy()
        _, first, place = np.unique(root, return_index=True, return_inverse=True)
        return pd.DataFrame({"id": ids, "other": ids[first[place]]})

    def links(meetings: DataFrame) -> DataFrame:
        found = wanted.join(meetings, "id").groupBy("meeting").applyInPandas(link, f"id {kind}, other {kind}")
        return found.where("id != other").distinct()

    blocks = placed.select("group", "block").distinct()
    own = placed.select("id", "d1", F.col("id").alias("known"), F.struct("group", "block").alias("meeting"))
    guests = placed.where("id = group").drop("block").join(blocks.where("block > 0"), "group")
    edges = checkpointed(links(own.union(guests.select("id", "d1", F.col("id").alias("known"), F.struct("group", "block").alias("meeting")))))
    classes = checkpointed(connected_components(edges, "id", "other"))

    large = blocks.where("block > 0").select("group").distinct()
    if not large.isEmpty():
        placed = placed.join(large, "group").join(classes.withColumnRenamed("node", "id"), "id", "left").withColumn("known", F.coalesce("component", "id"))
        settled = placed.where("id = group").select("group", F.col("known").alias("settled"))
        filled = F.count("*").over(Window.partitionBy("group").orderBy("block", "id").rowsBetween(Window.unboundedPreceding, 0))
        apart = checkpointed(placed.join(settled, "group").where("known != settled").withColumn("part", F.floor(filled / (BLOCK_SHINGLES // LEAST_WEIGHT))))
        met = apart.join(blocks.withColumnRenamed("block", "other"), "group").select("id", "d1", "known", F.struct("group", F.col("other").alias("block"), "part").alias("meeting"))
        parts = apart.select("group", "part").distinct()
        met = met.union(placed.join(parts, "group").select("id", "d1", "known", F.struct("group", "block", "part").alias("meeting")))
        edges = edges.union(checkpointed(links(met.distinct())))
        classes = connected_components(edges, "id", "other")

    found = single.drop("keys").join(same, ["n", "d1", "d2"], "left").join(classes.withColumnRenamed("node", "first"), "first", "left")
    least = F.coalesce("component", "first", "id")
    return found.select(F.col("id").alias(document_id), F.col("n").alias("n_shingles"), least.alias("component_id"), (F.col("id") == least).alias("kept"))
