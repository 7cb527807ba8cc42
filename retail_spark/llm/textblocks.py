"""Words, byte grams and their 64-bit hashes for many texts at once, in numpy.

Texts arrive as Arrow columns inside Spark tasks. They are joined into blocks
of a few hundred kilobytes, so that each numpy step covers hundreds of texts and its
temporary arrays stay small. A text is never split over blocks; null counts as
empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
ROWS_AT_ONCE = 256
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
"""Maps A-Z to a-z and keeps every other byte."""

NOT_SPACE = np.ones(256, np.uint8)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = 0
"""Bytes of words that only ASCII white space separates."""

LETTER_OR_DIGIT = np.zeros(256, np.uint8)
LETTER_OR_DIGIT[48:58] = LETTER_OR_DIGIT[65:91] = LETTER_OR_DIGIT[97:123] = LETTER_OR_DIGIT[128:] = 1
"""Bytes of words made of ASCII letters, digits and any non-ASCII character."""


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits; one-to-one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _power(n: int, inverse: bool = False) -> np.ndarray:
    """The first n powers of the hash base, or of its inverse, modulo 2**64."""
    if len(_powers[inverse]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), _INVERSE if inverse else _BASE)
        steps[0] = 1
        _powers[inverse] = np.cumprod(steps, dtype=np.uint64)
    return _powers[inverse][:n]


@dataclass
class Block:
    """Consecutive texts as bytes; a space follows each text."""

    first: int
    """Row of the first text in its column."""
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def prefix_hashes(self) -> np.ndarray:
        """Running polynomial sums; ``span_hashes`` takes differences of them."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _power(len(self.data)), out=sums[1:])
        return sums


def running_sums(values: np.ndarray) -> np.ndarray:
    """Like ``Block.prefix_hashes``, over 64-bit values such as word hashes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(len(values)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings ``data[start:end]``; equal strings hash alike."""
    return mix((sums[ends] - sums[starts]) * _power(len(sums), inverse=True)[starts])


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a string column into blocks of about ``size`` bytes, in order."""
    part, first, total = [], 0, 0
    for at in range(0, len(texts), ROWS_AT_ONCE):
        for value in texts[at : at + ROWS_AT_ONCE].cast(pa.binary()).to_pylist():
            part.append(value or b"")
            total += len(part[-1]) + 1
            if total >= size or first + len(part) == len(texts):
                ends = np.cumsum([len(x) + 1 for x in part]) - 1
                starts = np.concatenate([[0], ends[:-1] + 1])
                yield Block(first, np.frombuffer(b" ".join(part) + b" ", np.uint8), starts, ends)
                part, first, total = [], first + len(part), 0


def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of ROWS_AT_ONCE rows, so that few texts at a time become Python strings."""
    for at in range(0, len(batch), ROWS_AT_ONCE):
        yield batch.slice(at, ROWS_AT_ONCE)


@dataclass
class Words:
    """The words of a block: byte spans, hashes, and each text's range of words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    """Words ``bounds[i]`` to ``bounds[i + 1]`` are those of text i."""

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def words(block: Block, inside: np.ndarray) -> Words:
    """Lower-cased (A-Z) maximal runs of the bytes that ``inside`` marks."""
    lower = Block(block.first, LOWER[block.data], block.starts, block.ends)
    member = np.zeros(len(block.data) + 1, np.int8)
    member[1:] = inside[block.data]
    edges = np.flatnonzero(member[1:] != member[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = span_hashes(lower.prefix_hashes(), starts, ends)
    bounds = np.searchsorted(starts, np.append(block.starts, len(block.data)))
    return Words(starts, ends, hashes, bounds)


def gram_hashes(hashes: np.ndarray, n: int, seed: int = 1) -> np.ndarray:
    """Hashes of all runs of n consecutive words, ignoring where texts end."""
    count = max(0, len(hashes) - n + 1)
    factors = np.random.default_rng(seed).integers(1, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total += hashes[i : i + count] * factors[i]
    return mix(total)


def inside_one_text(table: Words, n: int) -> np.ndarray:
    """Marks the runs of n words, by first word, that lie in one text."""
    count = max(0, len(table.hashes) - n + 1)
    ends = np.repeat(table.bounds[1:], table.counts)[:count]
    return np.arange(count) + n <= ends


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as the signed longs Spark stores."""
    return x.view(np.int64)
