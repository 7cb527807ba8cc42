"""Remove passages that an earlier document already holds.

A string of ``span`` bytes is named by the smallest hash among the strings of
``ANCHOR`` bytes in it, so equal strings have equal names, and neighbouring strings
mostly share one. All strings side by side with the same name are handled as one
piece of text. Names are counted first; pieces whose name occurs only once hold
nothing repeated and stay where they are. The others are dealt out by name, and
there each string is compared with those of smaller ids by its 64-bit hash.

Tasks read the pieces of a name in order of their ids and remember only different
strings, so a passage that most documents share needs no more memory than a rare one.
Only texts that lose something are moved to meet what was found in them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_spark.llm import textblocks as tb
from retail_spark.llm.bitmaps import is_marked, marked
from retail_spark.session import checkpointed

ANCHOR = 20
PARTS = 1 << 12
"""Names are counted in so many parts; PLACE_BYTES more tell the names of a part from each other."""
PLACE_BYTES = 3
NAMES_AT_ONCE = 1 << 21
FILTER_BITS = 1 << 20, 1 << 30
"""Least and most bits of the filter of repeated names; eight for each name are enough."""
ID_BITS = 1 << 26
FREQUENT_PARTS = 1 << 16
"""Pieces that make up at least this part of a block are compared where they stand."""


def _pieces(block: tb.Block, sums: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of texts whose strings share a name: text, first byte, number of strings, name."""
    count = len(block.data) - span + 1
    if count < 1:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    at = np.arange(len(block.data) - ANCHOR + 1)
    least, width, strings = tb.span_hashes(sums, at, at + ANCHOR), 1, span - ANCHOR + 1
    while width < strings:
        step = min(width, strings - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    inside = np.zeros(count + 1, np.int8)
    long = block.ends - block.starts >= span
    inside[block.starts[long]] = 1
    inside[block.ends[long] - span + 1] -= 1
    inside = np.cumsum(inside)[:count] > 0
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    new[block.starts[long]] = True
    first = np.flatnonzero(new)
    owner = np.searchsorted(block.starts, first, "right") - 1
    last = np.minimum(np.append(first[1:], count), block.ends[owner] - span + 1)
    return owner, first, last - first, tb.mix(least[first])


def _places(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The part of each name, and its place there."""
    return (names % np.uint64(PARTS)).astype(np.int64), (names >> np.uint64(64 - 8 * PLACE_BYTES)).astype(np.uint32)


def _to_bytes(places: np.ndarray) -> bytes:
    return places.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :PLACE_BYTES].tobytes()


def _from_bytes(places: bytes) -> np.ndarray:
    found = np.zeros((len(places) // PLACE_BYTES, 4), np.uint8)
    found[:, :PLACE_BYTES] = np.frombuffer(places, np.uint8).reshape(-1, PLACE_BYTES)
    return found.reshape(-1).view("<u4")


def _repeated_names(texts: DataFrame, span: int) -> np.ndarray:
    """A bitmap of the names that occur more than once, of a fixed number of bits for each part."""

    def packed(names: list[np.ndarray]) -> pa.RecordBatch:
        """Each name once, or twice if it occurs again; one row for each part."""
        parts, places = _places(np.concatenate(names))
        found, n = np.unique(parts << 32 | places, return_counts=True)
        found = np.repeat(found, np.minimum(n, 2))
        parts, first = np.unique(found >> 32, return_index=True)
        places = found.astype(np.uint32)
        return pa.record_batch([pa.array(parts.astype(np.int32)), pa.array([*map(_to_bytes, np.split(places, first[1:]))], pa.binary())], ["part", "places"])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = []
        for batch in batches:
            for block in tb.blocks(batch.column(0)):
                names.append(_pieces(block, block.prefix_hashes(), span)[3])
                if sum(map(len, names)) >= NAMES_AT_ONCE:
                    yield packed(names)
                    names = []
        if sum(map(len, names)):
            yield packed(names)

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []

        def result() -> pa.RecordBatch:
            found, n = np.unique(_from_bytes(b"".join(held)), return_counts=True)
            return pa.record_batch([pa.array([now], pa.int32()), pa.array([_to_bytes(found[n > 1])], pa.binary())], ["part", "places"])

        for batch in batches:
            for part, places in zip(*(x.to_pylist() for x in batch.columns)):
                if part != now and held:
                    yield result()
                    held = []
                now = part
                held.append(places)
        if held:
            yield result()

    schema = "part int, places binary"
    names = texts.select("text").mapInArrow(name, schema).repartition("part").sortWithinPartitions("part")
    names = checkpointed(names.mapInArrow(repeated, schema))
    total = (names.agg(F.sum(F.length("places"))).first()[0] or 0) // PLACE_BYTES
    least, most = FILTER_BITS
    size = min(most, max(least, 1 << (8 * total).bit_length())) // PARTS

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, places in zip(*(x.to_pylist() for x in batch.columns)):
                bits = np.zeros(size, bool)
                bits[_from_bytes(places) % size] = True
                yield pa.record_batch([pa.array([part], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()])], ["part", "bits"])

    bitmap = np.zeros((PARTS, size // 8), np.uint8)
    marked = names.mapInArrow(mark, "part int, bits binary").toArrow()
    for part, bits in zip(marked["part"].to_pylist(), marked["bits"]):
        bitmap[part] = np.frombuffer(bits.as_buffer(), np.uint8)
    return bitmap


def _later_strings(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    """Runs of strings that a smaller id holds too, from pieces in order of name and id.

    A run, of a piece too, is its first place and, in the lower 32 bits, its number of strings.
    """
    last, number = None, 0
    known, owners = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # strings of the last name, and who had them first
    for batch in batches:
        names, ids, runs = batch["name"].to_numpy(), batch["id"], batch["run"].to_numpy()
        n = runs & 0xFFFFFFFF
        changed = np.ones(len(names), bool)
        changed[1:] = (names[1:] != names[:-1]) | pc.not_equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False)
        changed[0] = last != (names[0], ids[0].as_py())
        if last is None or last[0] != names[0]:
            known, owners = known[:0], owners[:0]
        documents = number + np.cumsum(changed)
        last, number = (names[-1], ids[-1].as_py()), documents[-1]

        sent = batch["piece"].is_valid().to_numpy(zero_copy_only=False)
        edges = np.concatenate([[0], np.cumsum(n)])
        row = np.repeat(np.arange(len(n)), n)
        place = np.arange(edges[-1]) - edges[row]
        later = ~sent[row]
        at = np.flatnonzero(sent[row])
        data = np.frombuffer(b"".join(batch["piece"].drop_null().to_pylist()), np.uint8)
        starts = np.cumsum(np.where(sent, n + span - 1, 0)) - (n + span - 1)
        starts = starts[row[at]] + place[at]
        hashes = tb.span_hashes(tb.Block(0, data, starts, starts).prefix_hashes(), starts, starts + span)
        different, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        earliest = documents[row[at[first]]]
        if len(known):
            found = np.minimum(np.searchsorted(known, different), len(known) - 1)
            earliest = np.where(known[found] == different, owners[found], earliest)
        later[at] = documents[row[at]] > earliest[which]

        own = names[row[at[first]]] == names[-1]
        if names[0] == names[-1] and len(known):
            own &= known[found] != different
            places = np.searchsorted(known, different[own])
            known, owners = np.insert(known, places, different[own]), np.insert(owners, places, earliest[own])
        else:
            known, owners = different[own], earliest[own]

        begins = later.copy()
        begins[1:] &= ~later[:-1] | (row[1:] != row[:-1])
        begins = np.flatnonzero(begins)
        if len(begins):
            places = (runs[row[begins]] >> 32) + place[begins]
            runs = places << 32 | np.add.reduceat(later, begins, dtype=np.int64)
            yield pa.record_batch([ids.take(pa.array(row[begins])), pa.array(runs)], ["id", "run"])


def remove_repeats(documents: DataFrame, span: int = 50, document_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut from each text all bytes covered by strings that an earlier text holds.

    Strings are ``span`` bytes of UTF-8, judged on the input, never across
    documents; earlier means a smaller id. Returns the id, ``n_bytes``,
    ``spans`` (the byte ranges removed, end excluded, disjoint and in order) and
    ``kept`` (the remaining bytes), one row per input row. Null texts are empty.
    Rows with a null id are kept whole; rows with the same id don't count as
    earlier than each other and should be equal. Other columns are ignored.
    """
    if span < ANCHOR + 8:
        raise ValueError(f"span must be at least {ANCHOR + 8}")
    spark = documents.sparkSession
    kind = documents.schema[document_id].dataType.simpleString()
    texts = documents.select(F.col(document_id).alias("id"), F.col(text).alias("text"))
    named = texts.where("id is not null")
    sent = spark.sparkContext.broadcast(_repeated_names(named, span))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = pc.rank(batch["id"], tiebreaker="dense").to_numpy()
            for block in tb.blocks(batch["text"]):
                sums = block.prefix_hashes()
                owner, start, n, names = _pieces(block, sums, span)
                part, place = _places(names)
                slot = place % np.uint32(sent.value.shape[1] * 8)
                again = np.flatnonzero((sent.value[part, slot >> 3] >> (slot & 7).astype(np.uint8)) & 1)
                if not len(again):
                    continue
                owner, start, n, names = owner[again], start[again], n[again], names[again]
                size = n + span - 1
                # Of a frequent piece, only the copy with the smallest id has to be compared with other blocks.
                hashes, rank = tb.span_hashes(sums, start, start + size), order[block.first + owner].astype(np.int64)
                _, which, copies = np.unique(hashes, return_inverse=True, return_counts=True)
                smallest = np.full(len(copies), len(batch) + 1)
                np.minimum.at(smallest, which, rank)
                later = (rank > smallest[which]) & (copies[which] * FREQUENT_PARTS >= len(n))
                names = np.where(later, tb.mix(hashes + start.astype(np.uint64)), names)
                size[later] = 0
                edges = np.concatenate([[0], np.cumsum(size)])
                data = block.data[np.repeat(start - edges[:-1], size) + np.arange(edges[-1])]
                found = pa.Array.from_buffers(pa.binary(), len(n), [pa.py_buffer(np.packbits(~later, bitorder="little")), pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)])
                runs = (start - block.starts[owner]) << 32 | n
                ids = batch["id"].take(pa.array(block.first + owner))
                # Half of a name is enough to bring equal strings together.
                yield pa.record_batch([pa.array((names >> np.uint64(32)).astype(np.uint32).view(np.int32)), ids, pa.array(runs), found], ["name", "id", "run", "piece"])

    dealt = named.mapInArrow(pieces, f"name int, id {kind}, run long, piece binary").repartition("name").sortWithinPartitions("name", "id")
    found = dealt.mapInArrow(lambda batches: _later_strings(batches, span), f"id {kind}, run long")
    found = checkpointed(found.groupBy("id").agg(F.collect_list("run").alias("runs")))
    slot = F.pmod(F.xxhash64("id"), F.lit(ID_BITS)).alias("slot")
    cut_ids = spark.sparkContext.broadcast(marked(found.select(slot), ID_BITS))

    def sorted_out(batches: Iterator[pa.RecordBatch], shorter: bool) -> Iterator[pa.RecordBatch]:
        """The texts that may lose something, or all others."""
        for batch in batches:
            yield batch.filter(pa.array(is_marked(cut_ids.value, batch["slot"].to_numpy()) == shorter)).select(["id", "text"])

    def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [zlib.compress(value or b"", 1) for value in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch["id"], pa.array(texts, pa.binary())], ["id", "text"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moved = "runs" in batch.schema.names
            out, found = [], batch["runs"] if moved else pa.nulls(len(batch))
            for value, runs in zip(batch["text"].cast(pa.binary()).to_pylist(), found):
                data = np.frombuffer(zlib.decompress(value) if moved else value or b"", np.uint8)
                own = runs.values.to_numpy() if runs.is_valid else np.zeros(0, np.int64)
                at, size = own >> 32, own & 0xFFFFFFFF
                edge = np.bincount(at, minlength=len(data) + 1) - np.bincount(at + size + span - 1, minlength=len(data) + 1)
                gone = np.cumsum(edge)[:-1] > 0
                turns = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                out.append((len(data), [{"start": a, "stop": b} for a, b in turns.tolist()], data[~gone].tobytes()))
            n, spans, kept = list(zip(*out)) or [[]] * 3
            kinds = pa.int64(), pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})), pa.binary()
            yield pa.record_batch([batch["id"], *map(pa.array, (n, spans, kept), kinds)], ["id", "n_bytes", "spans", "kept"])

    schema = f"id {kind}, n_bytes long, spans array<struct<start:bigint,stop:bigint>>, kept binary"
    texts = texts.select("*", slot)
    whole = texts.mapInArrow(lambda batches: cut(sorted_out(batches, False)), schema)
    shorter = texts.mapInArrow(lambda batches: compressed(sorted_out(batches, True)), f"id {kind}, text binary")
    return whole.union(shorter.join(found, "id", "left").mapInArrow(cut, schema)).withColumnRenamed("id", document_id)
