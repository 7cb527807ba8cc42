"""Benchmark decontamination: find benchmark passages inside training documents.

Both sides are reduced to winnowed fingerprints: of every ``span_words -
GRAM_WORDS + 1`` consecutive word grams, the one with the smallest hash. Two
texts that share ``span_words`` consecutive words always share a fingerprint,
so only places where a document shows a benchmark fingerprint are looked at
again. There, every run of ``span_words`` words is joined with the benchmark's
runs, which extends a hit to the whole shared passage.

A fixed-size bitmap of the benchmark's fingerprints goes to every task, so a
document's other fingerprints are never shuffled. The bitmap's size does not
depend on the data: a larger benchmark only lets more false candidates through
to the join, which decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_spark.llm import textblocks as tb

GRAM_WORDS = 5
FILTER_BITS = 1 << 24

_HIT = "struct<h1:bigint,h2:bigint,start:int,stop:int>"


def _runs(table: tb.Words, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of the n-word runs at ``starts``."""
    out = []
    for seed in (2, 3):
        factors = np.random.default_rng([seed, n]).integers(1, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        total = np.zeros(len(starts), np.uint64)
        for i in range(n):
            total += table.hashes[starts + i] * factors[i]
        out.append(tb.signed(tb.mix(total)))
    return out[0], out[1]


def _slots(hashes: np.ndarray) -> np.ndarray:
    """Places of hashes in the bitmap."""
    return (hashes.view(np.uint64) % np.uint64(FILTER_BITS)).astype(np.int64)


def _winnowed(table: tb.Words, span_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the grams that are smallest in some window."""
    grams = tb.gram_hashes(table.hashes, GRAM_WORDS)
    window = span_words - GRAM_WORDS + 1
    count = len(grams) - window + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = grams[:count].copy()
    for i in range(1, window):
        np.minimum(least, grams[i : i + count], out=least)
    least[~tb.inside_one_text(table, span_words)[:count]] = 0
    chosen = np.zeros(len(grams), bool)
    for i in range(window):
        chosen[i : i + count] |= grams[i : i + count] == least
    at = np.flatnonzero(chosen)
    return at, grams[at]


def _benchmark_runs(span_words: int):
    """Runs of each item with their lengths n; rows without n are bitmap places.

    An item shorter than ``span_words`` is one run, and that run's own hash
    takes the place of the fingerprint it is too short to have.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch.column(1)):
                table = tb.words(block, tb.LETTER_OR_DIGIT)
                owners = table.owners()
                slots = [_slots(_winnowed(table, span_words)[1])]
                parts = [(np.flatnonzero(tb.inside_one_text(table, span_words)), span_words)]
                for n in range(1, span_words):
                    parts.append((table.bounds[:-1][table.counts == n], n))
                for starts, n in parts:
                    h1, h2 = _runs(table, starts, n)
                    if n < span_words:
                        slots.append(_slots(h1))
                    items = batch.column(0).take(pa.array(owners[starts] + block.first))
                    yield pa.record_batch([items, pa.array(h1), pa.array(h2), pa.array(np.full(len(starts), n, np.int32))], ["item", "h1", "h2", "n"])
                slots = np.unique(np.concatenate(slots))
                empty = [pa.nulls(len(slots), kind) for kind in (batch.column(0).type, pa.int64(), pa.int32())]
                yield pa.record_batch([empty[0], pa.array(slots), *empty[1:]], ["item", "h1", "h2", "n"])

    return read


def _document_hits(span_words: int, bitmap, short_lengths: list[int]):
    """Candidate runs of each document, as arrays of hashes and word ranges."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(bitmap.value, np.uint8)

        def known(hashes: np.ndarray) -> np.ndarray:
            slot = _slots(hashes)
            return (bits[slot >> 3] >> (slot & 7)) & 1 == 1

        for batch in batches:
            for block in tb.blocks(batch.column(1)):
                table = tb.words(block, tb.LETTER_OR_DIGIT)
                at, hashes = _winnowed(table, span_words)
                at = at[known(hashes)]
                whole = tb.inside_one_text(table, span_words)
                near = np.zeros(len(whole) + span_words, bool)
                for back in range(span_words - GRAM_WORDS + 1):
                    near[np.maximum(at - back, 0)] = True
                parts = [(np.flatnonzero(near[: len(whole)] & whole), span_words)]
                for n in short_lengths:
                    starts = np.flatnonzero(tb.inside_one_text(table, n))
                    parts.append((starts[known(_runs(table, starts, n)[0])], n))
                h1, h2 = map(np.concatenate, zip(*(_runs(table, starts, n) for starts, n in parts)))
                start = np.concatenate([starts for starts, _ in parts])
                length = np.concatenate([np.full(len(starts), n) for starts, n in parts])
                owner = table.owners()[start]
                order = np.argsort(owner, kind="stable")
                h1, h2, start, length, owner = (x[order] for x in (h1, h2, start, length, owner))
                first = start - table.bounds[owner]
                hits = pa.StructArray.from_arrays(
                    [pa.array(x) for x in (h1, h2, first.astype(np.int32), (first + length).astype(np.int32))],
                    ["h1", "h2", "start", "stop"],
                )
                offsets = np.searchsorted(owner, np.arange(len(block) + 1)).astype(np.int32)
                rows = slice(block.first, block.first + len(block))
                yield pa.record_batch(
                    [batch.column(0)[rows], pa.array(tb.signed(tb.span_hashes(block.prefix_hashes(), block.starts, block.ends))), pa.array(table.counts), pa.ListArray.from_arrays(pa.array(offsets), hits)],
                    ["doc", "digest", "n_words", "hits"],
                )

    return read


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    document_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    span_words: int = 10,
) -> DataFrame:
    """The passages of each document that also stand in a benchmark item.

    Words are lower-cased runs of letters and digits. A passage is shared if
    ``span_words`` consecutive words are; an item with fewer words must occur
    whole. Returns one row per distinct (id, text): the id, ``n_words``,
    ``spans`` (disjoint word ranges, end excluded, in order), and ``items``
    (the distinct item ids, sorted; those of null id count as none).

    Null and empty texts have no words and match nothing. Other columns of
    either input are ignored. Empty inputs give no rows, or rows without spans.
    """
    if span_words <= GRAM_WORDS:
        raise ValueError(f"span_words must exceed {GRAM_WORDS}")
    spark = documents.sparkSession
    item_type = benchmark.schema[item_id].dataType.simpleString()
    items = benchmark.select(F.col(item_id).alias("item"), F.col(text).alias("text"))
    runs = items.mapInArrow(_benchmark_runs(span_words), f"item {item_type}, h1 long, h2 long, n int")
    # At most FILTER_BITS / 64 rows, whatever the size of the benchmark.
    bit = F.expr("shiftleft(1L, cast(h1 % 64 as int))")
    filled = runs.where("n is null").groupBy(F.expr("h1 div 64").alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[filled["slot"].to_numpy()] = filled["bits"].to_numpy()
    short = sorted(r.n for r in runs.where(F.col("n") < span_words).select("n").distinct().collect())
    known = (
        runs.where("n is not null")
        .groupBy("h1", "h2")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    hits = documents.select(F.col(document_id).alias("doc"), F.col(text).alias("text")).mapInArrow(
        _document_hits(span_words, spark.sparkContext.broadcast(bitmap.tobytes()), short),
        f"doc {documents.schema[document_id].dataType.simpleString()}, digest long, n_words long, hits array<{_HIT}>",
    )
    # A document without candidates keeps one row; its digest as key spreads such rows evenly.
    each = hits.select("doc", "digest", "n_words", F.explode_outer("hits").alias("hit")).select(
        "doc", "digest", "n_words", F.coalesce("hit.h1", "digest").alias("h1"), F.coalesce("hit.h2", F.lit(0)).alias("h2"), "hit.start", "hit.stop"
    )
    found = (
        each.join(known, ["h1", "h2"], "left")
        .groupBy("doc", "digest")
        .agg(
            F.max("n_words").alias("n_words"),
            F.sort_array(F.collect_set(F.when(F.col("items").isNotNull() & F.col("start").isNotNull(), F.struct("start", "stop")))).alias("hits"),
            F.collect_set(F.when(F.col("start").isNotNull(), F.col("items"))).alias("items"),
        )
    )
    merged = F.expr(
        """aggregate(hits, cast(array() as array<struct<start:int,stop:int>>), (done, x) ->
             if(size(done) > 0 and element_at(done, -1).stop >= x.start,
                concat(slice(done, 1, size(done) - 1),
                       array(named_struct('start', element_at(done, -1).start, 'stop', greatest(element_at(done, -1).stop, x.stop)))),
                concat(done, array(x))))"""
    )
    return found.select(
        F.col("doc").alias(document_id), "n_words", merged.alias("spans"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")
    )
