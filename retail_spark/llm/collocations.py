"""Phrase collocation mining on a weighted de Bruijn graph of words.

Nodes are runs of ``max_words - 1`` words and edges runs of ``max_words``. Every
word position adds one unit to the longest run that starts there: an edge, or
near the end of a piece the shorter run that is left. A shorter phrase therefore
occurs as often as the edges that begin with it, plus the piece ends that do.
Nothing but these longest runs is counted from the text.

Where a phrase always goes on to the same word, or always follows the same one,
the graph has an unbranched path; it is contracted to its longest phrase.

Passes before that count phrases of every length in hashed slots, shorter ones first. A slot
whose total stays below ``min_count`` holds no frequent phrase, so runs end
there and rare ones are never written out. Slots only ever overestimate, so
no frequent phrase is lost; their number is fixed, and a corpus that fills them
all costs more shuffling, not other results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_spark.llm import textblocks as tb
from retail_spark.session import checkpointed

SLOTS, PART = 1 << 26, 1 << 16
SLOTS_AT_ONCE = 1 << 22
BLOCK_BYTES = 1 << 21
ROWS_AT_ONCE = 1 << 16
ROWS_HELD = 1 << 19
_ENDS_PIECE = np.zeros(256, np.int32)
_ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = 1
_IN_WORD = (tb.NOT_SPACE == 1) & (_ENDS_PIECE == 0)


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[tb.Block, tb.Words, np.ndarray, np.ndarray]]:
    """Per block its words, their hashes by language, and whether each word's piece goes on after it."""
    coded = batch.column(0).dictionary_encode()
    names = coded.dictionary.cast(pa.binary()).to_pylist()
    salts = np.array([int.from_bytes(blake2b(x, digest_size=8).digest()) for x in names], np.uint64)[coded.indices.to_numpy()]
    for block in tb.blocks(batch.column(1), BLOCK_BYTES):
        table = tb.words(block, _IN_WORD.astype(np.uint8))
        owners = table.owners()
        hashes = tb.mix(table.hashes ^ salts[block.first + owners])
        ends = np.concatenate([[0], np.cumsum(_ENDS_PIECE[block.data])])
        goes_on = np.zeros(len(owners), bool)
        goes_on[:-1] = (owners[1:] == owners[:-1]) & (ends[table.starts[1:]] == ends[table.ends[:-1]])
        yield block, table, hashes, goes_on


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(SLOTS)).astype(np.int64)


def _is_set(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = _slots(hashes)
    return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def _frequent(texts: DataFrame, hashes_of: Callable[..., np.ndarray], min_count: int) -> np.ndarray:
    """A bitmap of the slots that at least ``min_count`` hashes fall into: SLOTS / 8 bytes."""

    def packed(slots: list[np.ndarray]) -> pa.RecordBatch:
        """Counts per slot, one row for each PART of the slots."""
        found, n = np.unique(np.concatenate(slots), return_counts=True)
        parts, first = np.unique(found // PART, return_index=True)
        places, n = (found % PART).astype(np.uint16), np.minimum(n, min_count).astype(np.uint32)
        cut = [slice(x, y) for x, y in zip(first, np.append(first[1:], len(found)))]
        return pa.record_batch([pa.array(parts.astype(np.int32)), pa.array([places[x].tobytes() for x in cut], pa.binary()), pa.array([n[x].tobytes() for x in cut], pa.binary())], ["part", "places", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = []
        for batch in batches:
            for found in _pieces(batch):
                slots.append(_slots(hashes_of(*found[1:])))
                if sum(map(len, slots)) >= SLOTS_AT_ONCE:
                    yield packed(slots)
                    slots = []
        if slots:
            yield packed(slots)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, total = None, np.zeros(PART, np.int64)

        def result() -> pa.RecordBatch:
            return pa.record_batch([pa.array([now], pa.int32()), pa.array([np.packbits(total >= min_count, bitorder="little").tobytes()])], ["part", "bits"])

        for batch in batches:
            for part, places, n in zip(*(x.to_pylist() for x in batch.columns)):
                if part != now:
                    if now is not None:
                        yield result()
                    now, total = part, np.zeros(PART, np.int64)
                total[np.frombuffer(places, np.uint16)] += np.frombuffer(n, np.uint32)
        if now is not None:
            yield result()

    counted = texts.mapInArrow(count, "part int, places binary, n binary").repartition("part").sortWithinPartitions("part")
    bitmap = np.zeros((SLOTS // PART, PART // 8), np.uint8)
    for row in counted.mapInArrow(add, "part int, bits binary").toArrow().to_pylist():
        bitmap[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.reshape(-1)


def _merged(batches: Iterator[pa.RecordBatch], most: int = ROWS_HELD) -> Iterator[pa.RecordBatch]:
    """Add up the counts ``n`` of equal phrases, holding about ``most`` rows at a time."""

    def added() -> pa.Table:
        sums = pa.Table.from_batches(held).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
        return sums.select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= most:
            held = added().to_batches(ROWS_AT_ONCE)
            size = sum(map(len, held))
            if size > most // 2:  # mostly different phrases
                yield from held
                held, size = [], 0
    if held:
        yield from added().to_batches(ROWS_AT_ONCE)


def _longest_runs(texts: DataFrame, filters: list[Broadcast], max_words: int) -> DataFrame:
    """How often each run of words is the longest that starts at a place; the empty phrase counts all words."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, table, hashes, goes_on in _pieces(batch):
                owners = table.owners()
                languages, totals = np.unique(batch.column(0).take(pa.array(block.first + np.arange(len(block)))).to_numpy(zero_copy_only=False), return_inverse=True)
                totals = np.bincount(totals, weights=table.counts, minlength=len(languages)).astype(np.int64)
                yield pa.record_batch([pa.array(languages, pa.string()), pa.array([""] * len(languages), pa.string()), pa.array(totals)], ["lang", "phrase", "n"])
                if not len(hashes):
                    continue
                # How many words from here on can be one frequent phrase, at most max_words.
                known = [_is_set(sent.value, tb.gram_hashes(hashes, k)) for k, sent in enumerate(filters, 1)]
                size, key, at = known[0].astype(np.int64), hashes.copy(), np.flatnonzero(known[0])
                for k in range(1, max_words):
                    at = at[goes_on[at + k - 1]]
                    for n, found in enumerate(known[1 : k + 1], 2):
                        at = at[found[at + k + 1 - n]]
                    size[at] += 1
                    key[at] = tb.mix(key[at] * np.uint64(2 * k + 1) + hashes[at + k])
                kept = np.flatnonzero(size)
                _, first, n = np.unique(key[kept], return_index=True, return_counts=True)
                first = kept[first]
                # The words with one space after each, so that every run is one slice.
                inside = np.zeros(len(block.data) + 1, bool)
                inside[:-1] = _IN_WORD[block.data]
                inside[table.ends] = True
                data = np.append(tb.LOWER[block.data], 32).astype(np.uint8)
                data[table.ends] = 32
                places = np.concatenate([[0], np.cumsum(inside)])
                data = data[inside].tobytes()
                starts, ends = places[table.starts[first]], places[table.ends[first + size[first] - 1]]
                for at in range(0, len(first), ROWS_AT_ONCE):
                    part = slice(at, at + ROWS_AT_ONCE)
                    phrases = pa.array([data[a:b] for a, b in zip(starts[part].tolist(), ends[part].tolist())], pa.binary()).cast(pa.string())
                    yield pa.record_batch([batch.column(0).take(pa.array(block.first + owners[first[part]])), phrases, pa.array(n[part])], ["lang", "phrase", "n"])

    return texts.mapInArrow(lambda batches: _merged(runs(batches)), "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def collocations(documents: DataFrame, max_words: int = 5, min_count: int = 100, language: str = "lang", text: str = "text") -> DataFrame:
    """Phrases of 2 to ``max_words`` words that occur together more often than by chance.

    A-Z count as lower case. Pieces end at line breaks and at ``. , ; : ! ?``;
    within them, blanks and tabs separate words. All counts are per language,
    null counts as ``und``. Null and empty texts have no words.

    Returns per phrase that occurs at least ``min_count`` times: ``lang``,
    ``phrase`` (words joined by a space), ``a`` (its occurrences), and for the
    place where it is cut most easily ``l`` and ``r`` (occurrences of the two
    parts), ``n`` (all words of the language) and ``score``, the whole part of
    1000 * a * n / (l * r), exact for all counts. A phrase that is always part of the same longer
    one, up to ``max_words`` words, is left out. Other columns are ignored and
    repeated rows count as often as they occur.
    """
    if max_words < 2:
        raise ValueError("max_words must be at least 2")
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    filters = []

    def grams(table: tb.Words, hashes: np.ndarray, goes_on: np.ndarray) -> np.ndarray:
        """Runs of one word more than the last filter knows, if all parts pass the filters."""
        n = len(filters) + 1
        at = np.arange(max(0, len(hashes) - n + 1))
        for k in range(n - 1):
            at = at[goes_on[at + k]]
        for k, sent in enumerate(filters, 1):
            found = _is_set(sent.value, tb.gram_hashes(hashes, k))
            for i in range(n - k + 1):
                at = at[found[at + i]]
        return tb.gram_hashes(hashes, n)[at]

    for _ in range(max_words):
        filters.append(spark.sparkContext.broadcast(_frequent(texts, grams, min_count)))
    runs = checkpointed(_longest_runs(texts, filters, max_words))

    size = F.size(F.split("phrase", " "))
    starts = F.expr("explode(transform(sequence(1, size(split(phrase, ' '))), k -> substring_index(phrase, ' ', k)))")
    flow = runs.where("phrase != ''").select("lang", starts.alias("phrase"), "n")
    counts = flow.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    counts = checkpointed(counts.withColumn("size", size))

    inner = F.expr("explode(array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size)))")
    contracted = counts.where("size > 2").select("lang", inner.alias("phrase"), "n").distinct()
    ends = counts.where("size > 1").join(contracted, ["lang", "phrase", "n"], "left_anti")

    cuts = ends.select("lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - size)")})
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    cuts = cuts.join(runs.where("phrase = ''").select("lang", F.col("n").alias("total")), "lang")
    wide = "cast({} as decimal(19,0))".format
    score = F.expr(f"({wide('a')} * {wide('1000 * total')}) div ({wide('l')} * {wide('r')})")
    least = F.min(F.struct(score.alias("score"), "cut", "l", "r", F.col("total").alias("n"))).alias("least")
    return cuts.groupBy("lang", "phrase", "a").agg(least).select("lang", "phrase", "a", "least.l", "least.r", "least.n", "least.score")
