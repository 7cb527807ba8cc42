"""Best-fit packing of tokenised documents into training sequences.

``token_pieces`` tokenises documents and cuts only those longer than a
sequence. ``pack`` places the pieces by best-two-fit: fill a sequence greedily
with the longest piece that fits, then replace its smallest piece by two
unpacked pieces if they fill the widened gap more tightly.

The plan depends only on how many pieces there are of each length, and that is
a table of at most ``capacity`` counts for any corpus. A filling is repeated
until one of its lengths runs out, so the plan has at most about one filling per
length. Pieces then find their place from their length and their number
among the pieces of that length; no piece passes through the driver.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_spark.llm import textblocks as tb
from retail_spark.session import checkpointed

CACHED_WORDS = 400_000
WORDS_AT_ONCE = 200
_RANKS = 1 << 48
"""More than there are pieces of one length; lengths stay below 2**15."""


class _WordIds:
    """Token ids of words, computed once for each word a task meets.

    The tokenizer must treat words between ASCII white space independently of
    each other, as one that drops white space does. If it marks word ends, a
    word of Latin letters must be one word to it, up to lower-casing, and a full
    stop or comma after it another; such words are most of a vocabulary and skip
    its normalisation and splitting.
    """

    def __init__(self, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer, self.letters = Tokenizer.from_buffer(model), Tokenizer.from_buffer(model)
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = suffix and np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items() if suffix else ():
            self.ends_word[i] = token.endswith(suffix)
        self.forget()

    def forget(self) -> None:
        self.index: dict[int, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _learn(self, hashes: list[int], words: list[str], plain: bool) -> None:
        if not words:
            return
        if plain:
            joined = [" ".join(words[i : i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)]
            ids = np.concatenate([np.array(x.ids, np.uint32) for x in self.letters.encode_batch_fast(joined, add_special_tokens=False)])
            parts = np.cumsum([1 + (" " in word) for word in words])
            sizes = np.diff(np.flatnonzero(self.ends_word[ids])[parts - 1], prepend=-1)
        else:
            parts = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            ids, sizes = np.concatenate(parts), np.array([len(x) for x in parts])
        self.index.update(zip(hashes, range(len(self.ends) - 1, len(self.ends) - 1 + len(words))))
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def __call__(self, block: tb.Block, table: tb.Words) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of a block, and where each word's ids begin and end."""
        if len(self.index) > CACHED_WORDS:
            self.forget()
        unique, first, which = np.unique(table.hashes, return_index=True, return_inverse=True)
        keys, raw = unique.tolist(), block.data.tobytes()
        new = {True: ([], []), False: ([], [])}
        for key, a, b in zip(keys, table.starts[first].tolist(), table.ends[first].tolist()):
            if key not in self.index:
                word = raw[a:b].decode("utf-8", "replace")
                lower = word.lower()
                letters = lower[:-1] if lower[-1] in ".," else lower
                plain = self.ends_word is not None and letters.isalpha() and max(letters) < "\u0250"
                new[plain][0].append(key)
                new[plain][1].append(word if not plain else letters if letters is lower else f"{letters} {lower[-1]}")
        for plain, (hashes, words) in new.items():
            self._learn(hashes, words, plain)
        row = np.array([self.index[key] for key in keys], np.int64)[which]
        begin, size = self.ends[row], self.ends[row + 1] - self.ends[row]
        edges = np.concatenate([[0], np.cumsum(size)])
        return self.ids[np.repeat(begin - edges[:-1], size) + np.arange(edges[-1])], edges


def token_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 1,
    document_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise documents, end each with ``end_id``, and cut those over ``capacity``.

    Returns one row per piece: the id, ``piece`` (from 0), ``start`` (tokens of
    the document before it), ``length`` and ``ids_crc32`` (CRC-32 of the ids as
    little-endian 32-bit integers). Null and empty texts are the end id alone.
    Repeated rows give repeated pieces. The tokenizer file must drop white
    space; it is sent to the tasks, which need no path to it. ``part`` and
    ``nth`` number the pieces of each length within a task, for ``pack``.
    """
    with open(tokenizer_path, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        seen = np.zeros(capacity + 1, np.int64)
        part = TaskContext.get().partitionId()
        for batch in batches:
            encode = encode or _WordIds(model.value)
            for block in tb.blocks(batch.column(1), 1 << 20):
                table = tb.words(block, tb.NOT_SPACE)
                ids, edges = encode(block, table)
                owners, out = [], []
                limits = edges[table.bounds].tolist()
                for i in range(len(block)):
                    own = np.append(ids[limits[i] : limits[i + 1]], np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        cut = own[start : start + capacity]
                        owners.append(block.first + i)
                        out.append((piece, start, len(cut), zlib.crc32(cut), seen[len(cut)]))
                        seen[len(cut)] += 1
                columns = np.array(out, np.int64).T
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(owners)), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:]), pa.array(np.full(len(out), part, np.int32))],
                    ["doc", "piece", "start", "length", "ids_crc32", "nth", "part"],
                )

    kind = documents.schema[document_id].dataType.simpleString()
    return (
        documents.select(F.col(document_id).alias("doc"), F.col(text).alias("text"))
        .mapInArrow(read, f"doc {kind}, piece int, start long, length long, ids_crc32 long, nth long, part int")
        .withColumnRenamed("doc", document_id)
    )


def plan_sequences(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Best-two-fit over counts of lengths: how to place them, and in how many sequences.

    A row (length, rank, uses, offset, sequence) says that the pieces of that
    length from number ``rank`` on go ``uses`` at a time into one sequence
    after another, side by side from ``offset``.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    used = np.zeros(capacity + 1, np.int64)
    rows, sequences = [], 0
    lengths = np.flatnonzero(left)
    while len(lengths):
        filling, gap = {}, capacity
        below = len(lengths)  # lengths from here on are too long or in the filling
        while (below := min(below, int(np.searchsorted(lengths, gap, "right"))) - 1) >= 0:
            n = int(lengths[below])
            filling[n] = min(gap // n, int(left[n]))
            gap -= filling[n] * n
        smallest = min(filling)
        if gap:
            free = left.copy()
            for n, uses in filling.items():
                free[n] -= uses
            have = np.flatnonzero(free)
            room = gap + smallest
            mate = np.searchsorted(have, room - have, "right") - 1
            mate -= (mate >= 0) & (have[mate] == have) & (free[have] < 2)
            total = np.where(mate >= 0, have + have[mate], 0)
            if len(total) and total.max() > smallest:
                best = int(total.argmax())
                filling[smallest] -= 1
                for n in (int(have[best]), int(have[mate[best]])):
                    filling[n] = filling.get(n, 0) + 1
        filling = {n: uses for n, uses in filling.items() if uses}
        times = min(int(left[n]) // uses for n, uses in filling.items())
        offset = 0
        for n, uses in sorted(filling.items(), reverse=True):
            rows.append((n, used[n], uses, offset, sequences))
            offset += n * uses
            used[n] += times * uses
            left[n] -= times * uses
        sequences += times
        lengths = lengths[left[lengths] > 0]
    return np.array(rows, np.int64).reshape(-1, 5), sequences


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give every piece of ``token_pieces`` a ``sequence_id`` and an ``offset`` in it.

    The pieces of a sequence lie side by side from offset 0 and hold at most
    ``capacity`` tokens. An empty input gives an empty result.
    """
    spark = pieces.sparkSession
    pieces = checkpointed(pieces)
    each = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in each.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan, _ = plan_sequences(counts, capacity)
    plan = spark.sparkContext.broadcast(plan[np.lexsort((plan[:, 1], plan[:, 0]))])
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = each.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, rank, uses, offset, sequence = plan.value.T
        for batch in batches:
            own, number = batch["length"].to_numpy(), batch["nth"].to_numpy() + batch["base"].to_numpy()
            row = np.searchsorted(length * _RANKS + rank, own * _RANKS + number, "right") - 1
            turn, slot = np.divmod(number - rank[row], uses[row])
            keep = [x for x in batch.schema.names if x not in ("nth", "part", "base")]
            yield pa.record_batch([*(batch[x] for x in keep), pa.array(sequence[row] + turn), pa.array(offset[row] + slot * own)], [*keep, "sequence_id", "offset"])

    columns = [f for f in pieces.schema.fields if f.name not in ("nth", "part")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
    return pieces.join(base, ["part", "length"]).select(*pieces.columns, "base").mapInArrow(place, f"{schema}, sequence_id long, offset long")
