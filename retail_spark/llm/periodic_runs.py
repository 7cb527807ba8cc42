"""Periodic runs: stretches of words that repeat themselves at a fixed distance.

Periods of a few words are read off directly. Longer ones are proposed by string
synchronising sets. At each scale t a position is in the set if the least hash of
the t-word strings that start within t words from it belongs to the first or the last
of them. Whether it is depends only on the 2t words that follow, so a stretch
that repeats after p words repeats its positions too. Two positions with
equal contexts at distance p propose the period p, and comparing both ways from them gives
the whole run.

Strings of period t / 3 or less would fill a set with ties and are left out. The runs
found at smaller scales tell where they are. Only where two of them with the same period meet
can a longer period escape the sets; these are proposed from the meeting point.

Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_spark.llm import textblocks as tb

LEAST_SCALE = 4
DIRECT_PERIODS = 3 * LEAST_SCALE - 2
BLOCK_BYTES = 1 << 20
_NEVER = ~np.uint64(0)


def _common(sums: np.ndarray, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words from a and from b on are equal; ``step`` -1 looks at those before them. a < b."""
    size = np.zeros(len(a), np.int64)
    room = len(sums) - 1 - b if step > 0 else a
    for bit in reversed(range(int(room.max(initial=0)).bit_length())):
        more = size + (1 << bit)
        at = np.flatnonzero(more <= room)
        x, y = (a[at] + size[at], b[at] + size[at]) if step > 0 else (a[at] - more[at], b[at] - more[at])
        same = tb.span_hashes(sums, x, x + (1 << bit)) == tb.span_hashes(sums, y, y + (1 << bit))
        size[at[same]] = more[at[same]]
    return size


def _extended(sums: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Start, end and period of the runs that hold the equal positions a and b a period apart."""
    start, end = a - _common(sums, a, b, -1), b + _common(sums, a, b, 1)
    found = np.stack([start, end, b - a], axis=1)
    return np.unique(found[end - start >= 2 * (b - a)], axis=0)


def _synchronised(sums: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """The synchronising set of a scale; ``periodic`` marks starts of strings with a period of scale / 3 or less."""
    at = np.arange(len(sums) - scale)
    names = tb.span_hashes(sums, at, at + scale)
    names[periodic[: len(names)]] = _NEVER
    least, width = names, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero((least != _NEVER) & ((least == names[: len(least)]) | (least == names[scale:])))


def _meetings(sums: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Runs around the places where two runs of the same, much smaller period meet."""
    runs = runs[runs[:, 1] - runs[:, 0] >= 6 * runs[:, 2]]
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    found = []
    for i in np.flatnonzero((runs[1:, 2] == runs[:-1, 2]) & (runs[1:, 0] <= runs[:-1, 1])):
        (start, middle, period), (second, end, _) = runs[i].tolist(), runs[i + 1].tolist()
        shifts = np.arange(period, 2 * period)
        same = tb.span_hashes(sums, middle - shifts, middle - shifts + period) == tb.span_hashes(sums, np.array([middle]), np.array([middle + period]))
        for shift in shifts[same]:
            b = np.arange(shift, min(middle - start, end - second) + 1, period)
            found.append(_extended(sums, middle - b, np.full(len(b), middle)))
    return np.concatenate([runs[:0], *found])


def periodic_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All maximal periodic runs of at least four words, and of two periods, in several texts.

    ``words`` holds hashes; text i is ``words[bounds[i]:bounds[i + 1]]``. Returns one row per
    run: text, start within it, length and smallest period, in that order.
    """
    sizes = np.diff(bounds)
    # A value of its own after each text keeps runs from crossing.
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    text = np.empty(len(owner), np.uint64)
    closing = np.cumsum(sizes + 1) - 1
    text[closing] = tb.mix(np.arange(len(sizes), dtype=np.uint64) + np.uint64(0x5851F42D4C957F2D))
    is_word = np.ones(len(owner), bool)
    is_word[closing] = False
    text[is_word] = words
    sums = tb.running_sums(text)

    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, DIRECT_PERIODS + 1):
        same = np.zeros(max(0, len(text) - period) + 2, np.int8)
        same[1:-1] = text[:-period] == text[period:]
        turns = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
        turns = turns[turns[:, 1] - turns[:, 0] >= max(period, 4 - period)]
        found.append(np.stack([turns[:, 0], turns[:, 1] + period, np.full(len(turns), period)], axis=1))

    scale, kept, place = LEAST_SCALE, np.arange(len(text)), np.arange(len(text) + 1)
    while (long := sizes >= 2 * (3 * scale - 1)).any():
        part = sums
        if not long.all():
            inside = long[owner]
            kept, place = np.flatnonzero(inside), np.concatenate([[0], np.cumsum(inside)])
            part = tb.running_sums(text[kept])
        runs = np.concatenate(found)
        runs = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
        runs = runs[long[owner[runs[:, 0]]]]
        periodic = np.bincount(place[runs[:, 0]], minlength=len(part) + 1) - np.bincount(place[runs[:, 1]] - scale + 1, minlength=len(part) + 1)
        chosen = _synchronised(part, scale, np.cumsum(periodic) > 0)
        chosen = chosen[chosen + 2 * scale < len(part)]
        context = tb.span_hashes(part, chosen, chosen + 2 * scale)
        for k in range(1, len(chosen)):
            apart = chosen[k:] - chosen[:-k]
            near = apart <= 6 * scale - 2
            if not near.any():
                break
            a = np.flatnonzero(near & (apart >= 3 * scale - 1) & (context[k:] == context[:-k]))
            if len(a):
                runs = _extended(part, chosen[a], chosen[a + k])
                shift = kept[runs[:, 0]] - runs[:, 0]
                found.append(runs + np.stack([shift, shift, np.zeros_like(shift)], axis=1))
        scale *= 2

    runs = np.unique(np.concatenate(found), axis=0)
    runs = np.unique(np.concatenate([runs, _meetings(sums, runs)]), axis=0)
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    start, end, period = runs[smallest].T
    first = closing - sizes
    return np.stack([owner[start], start - first[owner[start]], end - start, period], axis=1)


def collapse_runs(documents: DataFrame, least_words: int = 12, document_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find each text's periodic runs of words, and keep one period of each.

    ASCII white space separates words; they are compared as they are. A run is a
    stretch of at least ``least_words`` words and two periods in which words a
    period apart are equal, and which no neighbour extends. Returns one row per
    input row: the id, ``runs`` (start, length and smallest period in words, by start, then
    period), and ``collapsed``: the words that no run holds after its first period, joined by one
    space. Null and empty texts have no runs and collapse to an empty string. Ids may be
    null or repeated; other columns are ignored.
    """
    if least_words < 4:
        raise ValueError("least_words must be at least 4")
    kind = documents.schema[document_id].dataType.simpleString()
    run = pa.struct([(x, pa.int64()) for x in ("start", "length", "period")])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch.column(1), BLOCK_BYTES):
                table = tb.words(block, tb.NOT_SPACE)
                runs = periodic_runs(tb.span_hashes(block.prefix_hashes(), table.starts, table.ends), table.bounds)
                owner, start, length, period = runs[runs[:, 2] >= least_words].T
                values = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], fields=list(run))
                found = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(block) + 1)).astype(np.int32)), values)

                at = table.bounds[owner] + start
                edges = np.bincount(at + period, minlength=len(table.starts) + 1) - np.bincount(at + length, minlength=len(table.starts) + 1)
                kept = np.cumsum(edges)[:-1] == 0
                # Bytes of the kept words, each with one space after it.
                starts, ends = table.starts[kept], table.ends[kept] + 1
                inside = np.cumsum(np.bincount(starts, minlength=len(block.data) + 1) - np.bincount(ends, minlength=len(block.data) + 1)) > 0
                data = block.data.copy()
                data[table.ends] = 32
                places = np.concatenate([[0], np.cumsum(inside[:-1])])
                data = data[inside[:-1]].tobytes()
                texts = [data[a : b - 1] if b > a else b"" for a, b in zip(places[block.starts].tolist(), places[block.ends + 1].tolist())]
                yield pa.record_batch([batch.column(0)[block.first : block.first + len(block)], found, pa.array(texts, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    texts = documents.select(F.col(document_id).alias("id"), F.col(text).alias("text"))
    found = texts.mapInArrow(collapse, f"id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    return found.withColumnRenamed("id", document_id)
