"""Vectorised word hashing over Arrow text columns.

Executor-side helpers for operators that compare word sequences.  A block of
texts is hashed straight from its Arrow buffer: every byte gets a random
64-bit value, a polynomial prefix sum over the bytes turns any byte range into
a hash in constant time, and the same trick over word hashes gives n-gram
hashes.  Cost is a few array passes per byte, with no Python loop over words.

Words are maximal runs of bytes outside ``[\\x20\\x09-\\x0D]``; those bytes never
occur inside a multi-byte UTF-8 character, so whole characters stay together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20  # text hashed at once; a longer document forms its own block

_BASE = 0x9E3779B97F4A7C15
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def _power_table(n: int, sign: int = 1) -> np.ndarray:
    """``base ** (sign * i)`` modulo 2**64 for ``i < n`` at least, grown on demand."""
    table = _powers[sign]
    if len(table) < n:
        step = np.uint64(_BASE if sign > 0 else pow(_BASE, -1, 1 << 64))
        table = np.full(max(n, BLOCK_BYTES + 1), step, np.uint64)
        table[0] = 1
        _powers[sign] = table = np.cumprod(table, dtype=np.uint64)
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that all bits look random."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@lru_cache(maxsize=8)
def _byte_values(fold_case: bool, seed: int) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(2 * seed + 1))
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


@lru_cache(maxsize=8)
def _kinds(separators: bytes, marks: bytes) -> np.ndarray:
    table = np.ones(256, np.uint8)
    table[list(marks)] = 2
    table[list(b" \t\n\x0b\x0c\r" + separators)] = 0
    return table


@dataclass
class Block:
    """Words of consecutive rows: row ``r`` has words ``first[r]`` to ``first[r + 1]``."""

    row: int                # position of the block's first row in the batch
    data: np.ndarray        # the rows' UTF-8 bytes
    offsets: np.ndarray     # byte offset of each row in ``data``, and the end
    starts: np.ndarray      # byte offset of each word
    ends: np.ndarray
    first: np.ndarray
    fold_case: bool

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word; another seed gives an independent one."""
        return range_hashes(self.data, self.starts, self.ends, self.fold_case, seed)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                 fold_case: bool = False, seed: int = 0) -> np.ndarray:
    """64-bit hashes of byte ranges of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(fold_case, seed)[data] * _power_table(len(data))[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(len(data) + 1, -1)[starts])


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets and UTF-8 bytes of a string column; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    if pa.types.is_large_string(column.type):
        kind = np.int64
    else:
        kind = np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, kind)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return offsets.astype(np.int64), data


def byte_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole rows: first row, row offsets, bytes."""
    offsets, data = text_buffer(column)
    row, n = 0, len(column)
    while row < n:
        stop = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        stop = min(max(stop, row + 1), n)
        yield row, offsets[row:stop + 1] - offsets[row], data[offsets[row]:offsets[stop]]
        row = stop


def word_blocks(column: pa.Array, fold_case: bool = False, separators: bytes = b"", marks: bytes = b"",
                block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Find the words of a string column, block by block.

    ``separators`` are further ASCII bytes that divide words, such as punctuation;
    runs of ``marks`` are words of their own.
    """
    table = _kinds(separators, marks)
    for row, offsets, data in byte_blocks(column, block_bytes):
        kind = table[data]
        inner = offsets[:-1][offsets[:-1] < len(data)]
        begins = kind > 0
        closes = begins.copy()
        change = kind[1:] != kind[:-1]
        change[inner[inner > 0] - 1] = True     # a row never continues the row before
        begins[1:] &= change
        closes[:-1] &= change
        starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        yield Block(row, data, offsets, starts, ends, np.searchsorted(starts, offsets), fold_case)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive word hashes (those across rows included)."""
    starts = np.arange(max(len(hashes) - n + 1, 0))
    return sequences(hashes, starts, starts + n)


def sequences(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ranges of word hashes; equal word sequences have equal ones."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power_table(len(hashes))[:len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(len(hashes) + 1, -1)[starts])


def within_rows(first: np.ndarray, n: int, count: int) -> np.ndarray:
    """Which of ``count`` n-gram positions lie wholly inside one row."""
    end = np.repeat(first[1:], np.diff(first))[:count]
    return np.arange(count) + n <= end


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    if len(values) < 2:
        return values
    keep = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def shingle_sets(block: Block, n: int) -> Iterator[np.ndarray]:
    """Each row's set of ``n``-word shingles; a shorter row is one shingle, a wordless one has none."""
    words = block.hashes()
    grams = ngrams(words, n)
    for a, b in zip(block.first[:-1].tolist(), block.first[1:].tolist()):
        if b - a >= n:
            yield distinct(grams[a:b - n + 1])
        elif b > a:
            yield ngrams(words[a:b], b - a)
        else:
            yield words[:0]


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``column`` so that no group is divided between two tables."""
    held: list[pa.RecordBatch] = []  # rows of the last group, which the next batch may continue
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(column).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (held and held[0].column(column)[0].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks()
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def joined_bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and contents of a binary column without nulls."""
    column = column.combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return (offsets - offsets[0]).astype(np.int64), data[offsets[0]:offsets[-1]].copy()
