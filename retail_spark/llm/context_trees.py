"""Language-model scores by context-tree weighting.

A symbol, a byte or the end of a text, is eight binary choices. For each choice,
every context (the last 0 to ``DEPTH`` bytes) has its own Krichevsky-Trofimov
estimate from the corpus, and context-tree weighting mixes them: a context's weight
is how much better it would have coded the corpus than the longer contexts below it.

All contexts of the corpus count, however rare. They stay in a distributed table,
dealt out by their last ``SHARED`` bytes, so that each part holds whole subtrees.
Only the nodes of shorter contexts are gathered; their number is bounded by the
alphabet, not by the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_spark.llm import textblocks as tb
from retail_spark.session import checkpointed

DEPTH, SHARED = 5, 3
END = 255
"""Stands for the end of a text; UTF-8 never uses this byte."""
STRINGS_HELD = 1 << 22
STRINGS_A_PART = 1 << 16
FRACTION = 1 << 16
"""Log weights are added up as whole multiples of 1 / FRACTION, so that their order is no matter."""

Level = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
"""Nodes of one depth: sorted keys, zeros, ones, and how far to stop there."""


def byte_strings(block: tb.Block) -> np.ndarray:
    """Each symbol with the DEPTH bytes before it in its text, as one number; zeros before a start."""
    place = np.arange(len(block.data)) - np.repeat(block.starts, block.ends - block.starts + 1)
    codes = block.data.astype(np.uint64)
    codes[block.ends] = END
    for back in range(1, DEPTH + 1):
        before = np.zeros(len(codes), np.uint64)
        before[back:] = block.data[:-back]
        codes |= np.where(place >= back, before, np.uint64(0)) << np.uint64(8 * back)
    return codes


def _log_kt(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Natural log of the Krichevsky-Trofimov probability of a zeros and b ones."""
    def gamma(x):  # Stirling's series after a shift
        shift = np.log(x * (x + 1) * (x + 2) * (x + 3))
        x = x + 4
        return (x - 0.5) * np.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x**3) - shift

    return gamma(a + 0.5) + gamma(b + 0.5) - 2 * 0.5723649429247001 - gamma(a + b + 1.0)


def _keys(strings: np.ndarray, k: int, depth: int = DEPTH) -> np.ndarray:
    """The nodes that strings pass: their last ``depth`` context bytes and the first k bits of the symbol."""
    context = strings & np.uint64((1 << 8 * (depth + 1)) - 256)
    return context | (np.uint64(256) | strings & np.uint64(255)) >> np.uint64(8 - k)


def _bit(strings: np.ndarray, k: int) -> np.ndarray:
    return (strings >> np.uint64(7 - k)) & np.uint64(1) == 1


def _levels(depths: range, keys: np.ndarray, zero: np.ndarray, one: np.ndarray, split: np.ndarray) -> tuple[list[Level], tuple[np.ndarray, ...]]:
    """Nodes of falling depths, and the lowest depth's keys, zeros, ones and log weights.

    ``split`` is the log weight of each given node, by which it stands against shorter contexts.
    """
    levels = []
    for depth in depths:
        keys, which = np.unique(keys & np.uint64((1 << 8 * (depth + 1)) - 1), return_inverse=True)
        zero, one, split = (np.bincount(which, x, len(keys)) for x in (zero, one, split))
        own = _log_kt(zero, one)
        if depth == DEPTH:
            split = np.full(len(keys), -np.inf)
        stop = 1 / (1 + np.exp(np.clip(split - own, -50, 50)))
        levels.append((np.append(keys, ~np.uint64(0)), *(np.append(x, 0.0) for x in (zero, one, stop))))
        # The longest contexts have no longer ones to share their weight with.
        split = own if depth == DEPTH else np.logaddexp(own, split) - np.log(2)
    return levels[::-1], (keys, zero, one, split)


def _subtrees(strings: np.ndarray, n: np.ndarray) -> tuple[list[Level], tuple[np.ndarray, ...]]:
    """The nodes of contexts of SHARED to DEPTH bytes, from counted strings."""
    strings, n = strings[n > 0], n[n > 0]
    keys = np.concatenate([_keys(strings, k) for k in range(8)])
    ones = np.concatenate([n * _bit(strings, k) for k in range(8)])
    return _levels(range(DEPTH, SHARED - 1, -1), keys, np.tile(n, 8) - ones, ones, np.zeros(len(keys)))


def _log10(levels: list[Level], strings: np.ndarray) -> np.ndarray:
    """Log10 probability of each string's symbol after the bytes before it."""
    result = np.zeros(len(strings))
    for k in range(8):
        bit = _bit(strings, k)
        own, mixed, left, before = np.full(len(strings), 0.5), np.zeros(len(strings)), np.ones(len(strings)), 0.0
        for depth, (keys, zero, one, stop) in enumerate(levels):
            wanted = _keys(strings, k, depth)
            at = np.searchsorted(keys, wanted)
            known = keys[at] == wanted
            # The weight left over goes to the longest context that the corpus knows.
            mixed += np.where(known, left * before * own, 0)
            left = np.where(known, left * (1 - before), left)
            own = np.where(known, (np.where(bit, one[at], zero[at]) + 0.5) / (zero[at] + one[at] + 1), own)
            before = stop[at]
        result += np.log10(mixed + left * own)
    return result


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        codes, which = np.unique(np.concatenate([x for x, _ in held]), return_inverse=True)
        return codes, np.bincount(which, np.concatenate([n for _, n in held])).astype(np.int64)

    def rows() -> Iterator[pa.RecordBatch]:
        for at in range(0, len(held[0][0]), 1 << 17):
            codes, n = (x[at : at + (1 << 17)] for x in held[0])
            learnt = (codes & np.uint64(1)).astype(np.int64)
            yield pa.record_batch([pa.array(tb.signed(codes >> np.uint64(1))), pa.array(n * learnt), pa.array(n)], ["string", "n", "seen"])

    for batch in batches:
        learn = batch.column(1).to_numpy(zero_copy_only=False).astype(np.uint64)
        for block in tb.blocks(batch.column(0), 1 << 22):
            flags = np.repeat(learn[block.first : block.first + len(block)], block.ends - block.starts + 1)
            held.append(np.unique(byte_strings(block) << np.uint64(1) | flags, return_counts=True))
            size += len(held[-1][0])
            if size > STRINGS_HELD:
                held = [merged()]
                size = len(held[0][0])
                if size > STRINGS_HELD // 2:
                    yield from rows()
                    held, size = [], 0
    if held:
        held = [merged()]
        yield from rows()


def count_strings(texts: DataFrame) -> DataFrame:
    """Each distinct string of the texts, its count ``n`` where the second column holds, and ``seen`` anywhere."""
    found = texts.mapInArrow(_count, "string long, n long, seen long")
    return found.groupBy("string").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))


def price_strings(counted: DataFrame) -> DataFrame:
    """Replace ``n`` by ``price``, the log10 probability of a string's symbol after its context.

    The model is learnt from the counts ``n``; strings that count 0 only get a price.
    """
    counted = checkpointed(counted)
    tail = F.shiftright("string", 8).bitwiseAND(F.lit((1 << 8 * SHARED) - 1))
    dealt = checkpointed(counted.repartition(counted.count() // STRINGS_A_PART + 1, tail))

    def whole(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
        parts = [[x.to_numpy() for x in batch.columns] for batch in batches] or [[np.zeros(0, np.int64)] * 3]
        strings, n, seen = (np.concatenate(x) for x in zip(*parts))
        return strings.view(np.uint64), n, seen

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings, n, _ = whole(batches)
        keys, zero, one, weight = _subtrees(strings, n)[1]
        shorter = keys & np.uint64((1 << 8 * SHARED) - 1)
        numbers = [zero, one, np.rint(weight * FRACTION)]
        yield pa.record_batch([pa.array(tb.signed(shorter)), *(pa.array(x.astype(np.int64)) for x in numbers)], ["key", "zero", "one", "weight"])

    sums = dealt.mapInArrow(tops, "key long, zero long, one long, weight long").groupBy("key")
    top = sums.agg(*(F.sum(x).alias(x) for x in ("zero", "one", "weight"))).toArrow()
    keys, zero, one, weight = (top[x].to_numpy() for x in ("key", "zero", "one", "weight"))
    shared = _levels(range(SHARED - 1, -1, -1), keys.view(np.uint64), zero, one, weight / FRACTION)[0]
    sent = counted.sparkSession.sparkContext.broadcast(shared)

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings, n, seen = whole(batches)
        levels = sent.value + _subtrees(strings, n)[0]
        for at in range(0, len(strings), 1 << 17):
            part = slice(at, at + (1 << 17))
            yield pa.record_batch([pa.array(tb.signed(strings[part])), pa.array(_log10(levels, strings[part])), pa.array(seen[part])], ["string", "price", "seen"])

    return dealt.mapInArrow(price, "string long, price double, seen long")
