"""Benchmark decontamination: test items that stand inside longer documents.

A document may be a thousand times longer than a test item, so their sets of
shingles are hardly similar.  Items are therefore partitioned by size, and for
each size class documents are searched window by window, a window being a few
times as long as an item.  An item and a window that holds it agree on one of
many minima of universal hash functions (all 96 fail once in 10^8 at worst).
Every such candidate is verified by the exact share of the item's shingles that
the document has.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import Block, distinct, mix, ngrams, within_rows, word_blocks
from tidewater.sources.files import read_table

SHINGLE_WORDS = 5
MINIMA = 96
PUNCTUATION = string.punctuation.encode()
NONE = np.uint32(0xFFFFFFFF)

_draws = mix(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64)).astype(np.uint32)
_functions = list(zip(_draws[::2] | np.uint32(1), _draws[1::2]))


def _words(texts: pa.Array) -> Iterator[Block]:
    return word_blocks(pc.utf8_lower(texts), separators=PUNCTUATION)


def _shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles in a block, and which of them lie in one text."""
    grams = ngrams(block.hashes(), SHINGLE_WORDS)
    return grams, within_rows(block.first, SHINGLE_WORDS, len(grams))


class ItemIndex:
    """Minima of test items by size class, for searching blocks of text."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.sets = [], []
        texts = pa.array([text or "" for _, text in items], pa.string())
        for block in _words(texts):
            grams, inside = _shingles(block)
            for row, (a, b) in enumerate(zip(block.first[:-1], block.first[1:])):
                own = distinct(grams[a:b][inside[a:b]])
                if len(own):
                    self.ids.append(items[block.row + row][0])
                    self.sets.append(own)
        # Class c holds items of more than 2 ** (c - 1) and up to 2 ** c shingles.
        self.classes: dict[int, dict[int, list[int]]] = {}
        for item, own in enumerate(self.sets):
            keys = self.classes.setdefault(max(math.ceil(math.log2(len(own))), 1), {})
            short = (own >> np.uint64(32)).astype(np.uint32)
            for k, (a, b) in enumerate(_functions):
                keys.setdefault(k << 32 | int((short * a + b).min()), []).append(item)
        self.slots = {}
        for size, keys in self.classes.items():  # a quick test that lets few other values through
            bits = max(math.ceil(math.log2(64 * len(keys))), 16)
            self.slots[size] = np.zeros(1 << bits, bool)
            found = np.array(list(keys), np.uint64)
            self.slots[size][self._slot(found & np.uint64(NONE), found >> np.uint64(32), size)] = True

    def _slot(self, least: np.ndarray, k, size: int) -> np.ndarray:
        return (least.astype(np.int64) ^ (np.int64(k) if np.isscalar(k) else k.astype(np.int64)) * 40503) & (
            len(self.slots[size]) - 1)

    def search(self, block: Block, share: float) -> list[tuple[int, int, float]]:
        """Rows of the block that hold an item: row, item, share of the item's shingles."""
        grams, inside = _shingles(block)
        if not inside.any() or not self.classes:
            return []
        short, outside = (grams >> np.uint64(32)).astype(np.uint32), ~inside
        smallest = min(self.classes)
        candidates: set[tuple[int, int]] = set()
        padded = np.full(-(-len(short) // (1 << smallest)) << smallest, NONE)
        for k, (a, b) in enumerate(_functions):
            values = padded.copy()
            values[:len(short)] = short * a + b
            values[:len(short)][outside] = NONE
            step = 1
            for size in sorted(self.classes):
                while step < 1 << (size - 1):  # least values of steps of half the class's largest item
                    if len(values) % 2:
                        values = np.append(values, NONE)
                    values = np.minimum(values[::2], values[1::2])
                    step *= 2
                # Four steps hold any item of the class wherever it starts, with room for some words more.
                least = np.append(values, np.full(3, NONE))
                least = np.minimum(least[:-1], least[1:])
                least = np.minimum(least[:-2], least[2:])
                for at in np.flatnonzero(self.slots[size][self._slot(least, k, size)]).tolist():
                    for item in self.classes[size].get(k << 32 | int(least[at]), ()):
                        rows = np.searchsorted(block.first, [at * step, (at + 4) * step - 1], "right") - 1
                        candidates.update((row, item) for row in range(rows[0], min(rows[1] + 1, len(block))))
        found = []
        for row, item in sorted(candidates):
            a, b = block.first[row], block.first[row + 1]
            held = np.isin(self.sets[item], grams[a:b][inside[a:b]]).mean()
            if held >= share:
                found.append((row + block.row, item, float(held)))
        return found

    def search_column(self, texts: pa.Array, share: float) -> list[tuple[int, int, float]]:
        return [hit for block in _words(texts) for hit in self.search(block, share)]


def _indexes(items: DataFrame, at_once: int) -> list:
    """Broadcast indexes of at most about ``at_once`` items each, together holding all of them."""
    items = items.select("item_id", "text")
    slices = max(math.ceil(items.count() / at_once), 1)
    context = items.sparkSession.sparkContext
    return [context.broadcast(ItemIndex([tuple(r) for r in items.where(
        F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == i).collect()])) for i in range(slices)]


def leaked_items(docs: DataFrame, items: DataFrame, share: float = 0.8, at_once: int = 50_000,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Test items that documents contain: ``doc_id, item_id, share``.

    ``items`` has ``item_id, text``.  A document contains an item if it has at
    least ``share`` of the item's distinct five-word shingles; case and ASCII
    punctuation don't count.  An item of fewer than five words and a null text
    match nothing.  More than ``at_once`` items are searched for in several passes.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    def search(index) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = index.value.search_column(batch.column("text"), share)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array([row for row, _, _ in hits], pa.int64())),
                    pa.array([index.value.ids[item] for _, item, _ in hits], pa.int64()),
                    pa.array([held for _, _, held in hits], pa.float64())], ["doc_id", "item_id", "share"])

        return texts.mapInArrow(find, "doc_id long, item_id long, share double")

    return reduce(DataFrame.unionByName, [search(index) for index in _indexes(items, at_once)])


def without_leaks(docs: DataFrame, items: DataFrame, share: float = 0.8, at_once: int = 50_000,
                  text_column: str = "text") -> DataFrame:
    """The documents that contain no test item (see :func:`leaked_items`), with all their columns."""
    for index in _indexes(items, at_once):
        def clean(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                keep[[row for row, _, _ in index.value.search_column(batch.column(text_column), share)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of a data folder's ``benchmark`` that its ``documents`` contain."""
    return leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
