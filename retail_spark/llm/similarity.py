"""N-gram Jaccard join: which documents share nearly all their word shingles.

Documents with equal shingle sets are joined first, by a digest, and go on as one.
The others are dealt into groups of likely neighbours: a set is cut into bands by
token hash, and documents with an equal band sketch meet in a group. Groups that
share documents go on as one, so that each text is read once. In a large corpus
such chains can join most documents, though few are alike; then the bands
themselves stay the groups, and no document meets more of them than it has bands. Each group
is searched with signature trees. A node holds the OR of its documents' token
bitmaps and the range of their sizes, which bound how many shingles any two
documents below two nodes can share. Both trees are descended together, and a
pair of nodes is left as soon as that bound is too low, or when all documents
below are already linked. What remains is compared exactly.

Linked documents need on average over half of their bands to differ nowhere,
so a link whose groups all miss it has a chance below one in 10**8; links
between documents of up to some hundred shingles are found with certainty but
for empty bands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_spark.llm import textblocks as tb
from retail_spark.llm.components import connected_components
from retail_spark.session import checkpointed

MAX_BANDS, BAND_PARTS = 48, 4
LEVEL_GROWTH = 1.5
BITMAP_WORDS = 64
LEAF_DOCUMENTS = 32
COLUMNS = 1 << 15
BLOCK_SHINGLES = 1_000_000
TINY = 8
"""Sets up to this size can lack a common band, and also meet by their members."""


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each block: its first text, the sorted shingle hashes of all its texts, and bounds.

    A text of fewer words than ``size`` is one shingle, without words none.
    """
    for block in tb.blocks(texts):
        table = tb.words(block, tb.NOT_SPACE)
        full = tb.inside_one_text(table, size)
        owners = table.owners()[: len(full)][full]
        hashes = tb.gram_hashes(table.hashes, size)[full]
        for n in range(1, size):
            short = np.flatnonzero(table.counts == n)
            if len(short):
                owners = np.append(owners, short)
                hashes = np.append(hashes, tb.gram_hashes(table.hashes, n, seed=10 + n)[table.bounds[short]])
        order = np.lexsort((hashes, owners))
        owners, hashes = owners[order], hashes[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
        yield block.first, hashes[new], np.searchsorted(owners[new], np.arange(len(block) + 1))


def band_keys(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the groups that a set of shingle hashes belongs to.

    Sizes are dealt into levels; a set near the next level also joins that one.
    """
    n, share = len(tokens), percent / 100
    level = int(np.log(n) / np.log(LEVEL_GROWTH) + 1e-9)
    keys = []
    spread = tb.mix(tokens)
    for k in (level, level + 1) if n >= share * LEVEL_GROWTH ** (level + 1) - 1 else (level,):
        differ = 2 * LEVEL_GROWTH ** (k + 1) * (1 - share) / (1 + share)
        bands = min(MAX_BANDS, int(differ) + 5)
        parts = ((spread >> np.uint64(40)) * np.uint64(bands * BAND_PARTS) >> np.uint64(24)).astype(np.int64)
        least = np.full(bands * BAND_PARTS, ~np.uint64(0))
        np.minimum.at(least, parts, spread)
        least = least.reshape(bands, BAND_PARTS)
        sketch = tb.gram_hashes(np.ascontiguousarray(least).reshape(-1), BAND_PARTS)[::BAND_PARTS]
        sketch = tb.mix(sketch + np.arange(bands, dtype=np.uint64) * np.uint64(1000) + np.uint64(k))
        keys.append(sketch[(least != ~np.uint64(0)).any(axis=1)])
    if n <= TINY + 1:  # sets that differ in one member are equal without it
        members = tb.mix(spread)
        keys.append(tb.mix(members.sum() - np.append(members, np.uint64(0))))
    return np.concatenate(keys)


class SignatureTree:
    """A binary tree over sets of hashes: bitmaps OR-combined, sizes as ranges."""

    def __init__(self, sets: list[np.ndarray], rows: np.ndarray):
        self.rows = rows
        self.low, self.high = min(len(sets[i]) for i in rows), max(len(sets[i]) for i in rows)
        self.parts = []
        if len(rows) > LEAF_DOCUMENTS:
            middle = len(rows) // 2
            self.parts = [SignatureTree(sets, rows[:middle]), SignatureTree(sets, rows[middle:])]
            self.bits = self.parts[0].bits | self.parts[1].bits
            self.fewest = min(x.fewest for x in self.parts)
        else:
            maps = np.zeros((len(rows), BITMAP_WORDS * 64), bool)
            for at, i in enumerate(rows):
                maps[at, (sets[i] % np.uint64(BITMAP_WORDS * 64)).astype(np.int64)] = True
            self.own = np.packbits(maps, axis=1).view(np.uint64)
            self.sizes, self.filled = np.array([len(sets[i]) for i in rows]), maps.sum(axis=1)
            self.bits, self.fewest = np.bitwise_or.reduce(self.own), int(self.filled.min())

    def can_link(self, other: SignatureTree, percent: int) -> bool:
        """Whether any two documents below could share enough shingles.

        A document with more bits than both nodes have in common has at least as
        many shingles more that the other side lacks.
        """
        common = int(np.bitwise_count(self.bits & other.bits).sum())
        shared = min(self.high - max(0, self.fewest - common), other.high - max(0, other.fewest - common))
        return 100 * shared >= percent * (self.low + other.low - shared) and 100 * min(self.high, other.high) >= percent * max(self.low, other.low)

    def candidates(self, other: SignatureTree, percent: int) -> np.ndarray:
        """The documents of this leaf that could link to one below ``other``, by the same bound."""
        lacking = self.filled - np.bitwise_count(self.own & other.bits).sum(axis=1, dtype=np.int64)
        shared = np.minimum(self.sizes - lacking, other.high)
        return self.rows[100 * shared >= percent * (self.sizes + other.low - shared)]


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest index that links lead to, within this list."""
    root = np.arange(len(sets))

    def compare(a: np.ndarray, b: np.ndarray) -> None:
        tokens, column = np.unique(np.concatenate([sets[i] for i in (*a, *b)]), return_inverse=True)
        sizes = np.array([len(sets[i]) for i in (*a, *b)])
        row, common = np.repeat(np.arange(len(sizes)), sizes), np.zeros((len(a), len(b)), np.int64)
        for start in range(0, len(tokens), COLUMNS):
            part = (column >= start) & (column < start + COLUMNS)
            found = np.zeros((len(sizes), min(COLUMNS, len(tokens) - start)), np.float32)
            found[row[part], column[part] - start] = 1
            common += np.rint(found[: len(a)] @ found[len(a) :].T).astype(np.int64)
        union = sizes[: len(a), None] + sizes[None, len(a) :] - common
        for i, j in zip(*np.nonzero(100 * common >= percent * union)):
            x, y = sorted((root[a[i]], root[b[j]]))
            if x != y:
                root[root == y] = x

    def descend(u: SignatureTree, v: SignatureTree) -> None:
        if (u is v and len(u.rows) < 2) or not u.can_link(v, percent):
            return
        if root[u.rows[0]] == root[v.rows[0]] and (root[u.rows] == root[u.rows[0]]).all() and (root[v.rows] == root[v.rows[0]]).all():
            return
        if u is v and u.parts:
            for x, y in ((0, 0), (1, 1), (0, 1)):
                descend(u.parts[x], u.parts[y])
        elif u.parts or v.parts:
            split, other = (u, v) if len(u.rows) >= len(v.rows) else (v, u)
            for x in split.parts:
                descend(x, other)
        else:
            a, b = u.candidates(v, percent), v.candidates(u, percent)
            if len(a) and len(b):
                compare(a, b)

    if len(sets) > 1:
        order = np.lexsort(([int(x[0]) for x in sets], [len(x) for x in sets]))
        tree = SignatureTree(sets, order)
        descend(tree, tree)
    return root


def _neighbour_groups(met: DataFrame, near: DataFrame) -> DataFrame:
    """Which groups each document is compared in: ``id``, its size ``n`` and ``group``.

    ``met`` has the bands (``key``) that documents share, ``near`` the ``component`` of bands and documents
    linked through each other. A component is one group, unless its blocks outnumber the bands of its documents.
    """
    shared = met.groupBy("id", "n").agg(F.count("*").alias("bands")).join(near, "id")
    content = shared.groupBy("component").agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.col("bands")).alias("by_band"))
    chained = content.where(F.col("by_band") < F.col("all") * (1 + F.floor(F.col("all") / BLOCK_SHINGLES))).select("component")
    whole = shared.join(chained, "component", "left_anti").select("id", "n", F.xxhash64("component").alias("group"))
    apart = met.join(shared.join(chained, "component", "left_semi").select("id"), "id", "left_semi")
    # Of bands with the same documents, one is enough.
    members = apart.groupBy("key").agg(F.min("hub").alias("hub"), F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("members"))
    bands = members.groupBy("hub", "size", "members").agg(F.min("key").alias("key"))
    return whole.union(apart.join(bands.select("key"), "key").select("id", "n", F.col("key").alias("group")))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80, document_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of documents that links lead to from each document.

    Words are separated by ASCII white space, A-Z lower-cased. Two documents link
    if they share at least ``percent`` of all distinct shingles that either has.
    Returns one row per id: the id, ``n_shingles``, and ``component_id``, the
    smallest id of its class. A document without words is alone. Of rows with
    the same id, the one with the greatest shingle digest counts; null ids are
    left out. Other columns are ignored.
    """
    kind = documents.schema[document_id].dataType.simpleString()
    texts = documents.select(F.col(document_id).alias("id"), F.col(text).alias("text")).where("id is not null")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in shingle_sets(batch.column(1), shingle_words):
                sizes = np.diff(bounds)
                own = [hashes[a:b] for a, b in zip(bounds, bounds[1:])]
                digests = [[int(tb.mix(x ^ np.uint64(seed)).sum().view(np.int64)) for x in own] for seed in (1, 2)]
                keys = [tb.signed(band_keys(x, percent)) if len(x) else [] for x in own]
                yield pa.record_batch([batch.column(0)[first : first + len(own)], pa.array(sizes), *map(pa.array, digests), pa.array(keys, pa.list_(pa.int64()))], ["id", "n", "d1", "d2", "keys"])

    described = checkpointed(texts.mapInArrow(describe, f"id {kind}, n long, d1 long, d2 long, keys array<long>"))
    single = described.groupBy("id").agg(F.max(F.struct("n", "d1", "d2")).alias("s")).select("id", "s.*")
    same = single.where("n > 0").groupBy("n", "d1", "d2").agg(F.min("id").alias("first"))
    keyed = described.select("id", "n", "d1", "d2", "keys").join(same.select(F.col("first").alias("id"), "n", "d1", "d2"), ["id", "n", "d1", "d2"]).select("id", "n", F.explode("keys").alias("key"))
    groups = keyed.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("size")).where("size > 1").select("key", "hub")
    met = checkpointed(keyed.join(groups, "key").select("id", "n", "key", "hub"))
    near = connected_components(met.select("id", "hub").distinct(), "id", "hub").withColumnRenamed("node", "id")

    # Groups of any size are cut into blocks of bounded content; each two blocks of a group meet once.
    filled = F.sum("n").over(Window.partitionBy("group").orderBy("n", "id").rowsBetween(Window.unboundedPreceding, 0))
    placed = checkpointed(_neighbour_groups(met, near).withColumn("block", F.floor(filled / BLOCK_SHINGLES)))
    last = placed.groupBy("group").agg(F.max("block").alias("last"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("last"))).alias("other")
    meetings = placed.join(last, "group").select("id", "group", "block", other)
    meetings = meetings.select("id", F.struct("group", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")).alias("meeting"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("id")
        found = {}
        for first, hashes, bounds in shingle_sets(pa.array(rows["text"], pa.string()), shingle_words):
            found |= {first + i: hashes[a:b] for i, (a, b) in enumerate(zip(bounds, bounds[1:]))}
        root = linked_sets([found[i] for i in range(len(rows))], percent)
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"id": ids, "other": ids[root]})

    links = texts.join(meetings, "id").groupBy("meeting").applyInPandas(link, f"id {kind}, other {kind}")
    classes = connected_components(links.where("id != other"), "id", "other")
    return (
        single.join(same, ["n", "d1", "d2"], "left")
        .join(classes.withColumnRenamed("node", "first"), "first", "left")
        .select(F.col("id").alias(document_id), F.col("n").alias("n_shingles"), F.coalesce("component", "first", "id").alias("component_id"))
    )
