"""Substring dedup: passages of many words that occur more than once are removed.

A window is ``window`` consecutive words.  Its anchor is the smallest hash
among its groups of eight words, so equal windows have equal anchors, and
neighbouring windows mostly share one.

1. Every partition counts its anchors in a count-min sketch.  The merged
   sketch never underestimates how often a window occurs, so all windows that
   repeat are among those estimated to.
2. Only those windows are grouped exactly.  Neighbours with one anchor travel
   in one row; a window is known by the 128 bits of its anchor and its hash.
3. The words that repeated windows cover are taken out of the texts.

An anchor that is very frequent would gather too many windows in one place.
Its windows are grouped one by one instead, and each task sends at most two
copies of the same window, since two already show that it repeats.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import Block, joined_bytes, mix, ngrams, whole_groups, within_rows, word_blocks
from tidewater.sources.files import read_table

GRAM = 8
DEPTH = 2  # rows of the sketch
FREQUENT = 1000  # anchors estimated to occur more often have their windows grouped one by one


def _sliding(pick: np.ufunc, values: np.ndarray, n: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``n`` consecutive values."""
    done = 1
    while done < n:
        step = min(done, n - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _windows(block: Block, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a block: hashes of its words and of its word groups, each window's anchor, whether it is in one text."""
    words = block.hashes()
    if len(words) < window:
        return words, words[:0], words[:0], np.zeros(0, bool)
    groups = ngrams(words, min(GRAM, window))
    anchors = _sliding(np.minimum, groups, window - min(GRAM, window) + 1)
    return words, groups, anchors, within_rows(block.first, window, len(anchors))


def _cells(anchors: np.ndarray, bits: int) -> list[np.ndarray]:
    """An anchor's cell in each row of the sketch."""
    return [(mix(anchors + np.uint64(row)) >> np.uint64(64 - bits)).astype(np.int64) + (row << bits)
            for row in range(DEPTH)]


def sketch_windows(texts: DataFrame, window: int, bits: int) -> DataFrame:
    """Count-min sketch of the anchors in column ``text``: ``cell, n`` for the cells in use."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column("text")):
                _, groups, anchors, inside = _windows(block, window)
                if not inside.any():
                    continue
                # Each place that is the anchor of a window counts once: equal windows have different such places.
                span = len(groups) - len(anchors) + 1
                edge = np.zeros(span - 1, np.uint64)
                highest = _sliding(np.maximum, np.concatenate([edge, np.where(inside, anchors, 0), edge]), span)
                cells = np.concatenate(_cells(groups[(highest == groups) & (highest > 0)], bits))
                cells, n = np.unique(cells, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], ["cell", "n"])

    return texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))


class Bitmap:
    """A set of cells below ``size``, one bit each."""

    def __init__(self, cells: DataFrame, size: int):
        parts = cells.select((F.col("cell") + 1).alias("at")).groupBy(F.bitmap_bucket_number("at").alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("map"))
        self.bits = np.zeros(-(-size // 32768) * 4096, np.uint8)
        for part, bits in parts.toLocalIterator():  # 4 KB each, size / 8 bytes at most
            self.bits[(part - 1) * 4096:part * 4096] = np.frombuffer(bits, np.uint8)

    def has(self, cells: np.ndarray) -> np.ndarray:
        return (self.bits[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1


_RUN = "key long, doc_id long, text_hash long, start int, windows binary, known int"


def _runs(frame: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index of each run, and its end, where ``frame`` marks the members that begin one."""
    first = np.flatnonzero(frame)
    return first, np.append(first[1:], len(frame))


def candidate_windows(texts: DataFrame, window: int, bits: int, sketch: Broadcast) -> DataFrame:
    """The windows that the sketch takes for repeated, in runs that share an anchor.

    ``windows`` holds the run's hashes; where it is empty, ``known`` windows from
    ``start`` on are already known to repeat.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, frequent = sketch.value
        seen: dict[int, int] = {}

        def sent_before(hashes: np.ndarray) -> np.ndarray:
            """For each window, how many equal ones this task has had (2 stands for more)."""
            out = np.empty(len(hashes), np.uint8)
            for i, h in enumerate(hashes.tolist()):
                out[i] = n = seen.get(h, 0)
                if n < 2:
                    seen[h] = n + 1
            return out

        for batch in batches:
            for block in word_blocks(batch.column("text")):
                words, _, anchors, inside = _windows(block, window)
                if not inside.any():
                    continue
                cells = _cells(anchors, bits)
                at = np.flatnonzero(inside & np.logical_and.reduce([repeated.has(c) for c in cells]))
                if not len(at):
                    continue
                hashes, keys = ngrams(words, window)[at], anchors[at]
                often = np.logical_and.reduce([frequent.has(c[at]) for c in cells])
                sure = np.zeros(len(at), bool)
                keys[often] = hashes[often]
                sure[often] = sent_before(hashes[often]) >= 2
                row = np.searchsorted(block.first, at, "right") - 1
                breaks = np.ones(len(at), bool)
                breaks[1:] = ((at[1:] != at[:-1] + 1) | (row[1:] != row[:-1]) | (sure[1:] != sure[:-1])
                              | ((keys[1:] != keys[:-1]) & ~sure[1:]))
                first, end = _runs(breaks)
                known = np.where(sure[first], end - first, 0)
                # known windows need no company: they go wherever their place sends them
                keys = np.where(sure[first], mix(at[first].astype(np.uint64)), keys[first])
                held = np.where(sure, 0, 8)
                offsets = np.concatenate([[0], np.cumsum(held)])[np.append(first, len(at))].astype(np.int32)
                binary = pa.Array.from_buffers(pa.binary(), len(first), [
                    None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(hashes[~sure]))])
                rows = pa.array(row[first] + block.row)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys.view(np.int64)), batch.column("doc_id").take(rows),
                    batch.column("text_hash").take(rows),
                    pa.array((at[first] - block.first[row[first]]).astype(np.int32)), binary,
                    pa.array(known.astype(np.int32))], ["key", "doc_id", "text_hash", "start", "windows", "known"])

    return texts.mapInArrow(find, _RUN)


def _spans(rows_in: pa.Table, window: int) -> pa.RecordBatch:
    """Word ranges covered by windows that occur at least twice under their key."""
    known = rows_in["known"].to_numpy()
    offsets, data = joined_bytes(rows_in["windows"])
    hashes, counts = data.view(np.uint64), np.diff(offsets) // 8
    row = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    keys = rows_in["key"].to_numpy()[row]
    order = np.lexsort((hashes, keys))
    same = (hashes[order][1:] == hashes[order][:-1]) & (keys[order][1:] == keys[order][:-1])
    repeated = np.zeros(len(row), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    row, within = row[repeated], within[repeated]
    breaks = np.ones(len(row), bool)
    breaks[1:] = (row[1:] != row[:-1]) | (within[1:] != within[:-1] + 1)
    first, end = _runs(breaks)
    sure = np.flatnonzero(known)
    rows = np.concatenate([row[first], sure])
    start = rows_in["start"].to_numpy()[rows] + np.concatenate([within[first], np.zeros(len(sure), np.int64)])
    length = np.concatenate([end - first, known[sure]]) + window - 1
    at = pa.array(rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(rows_in["doc_id"].take(at).to_pylist(), pa.int64()),
         pa.array(rows_in["text_hash"].take(at).to_numpy()),
         pa.array(start.astype(np.int32)), pa.array((start + length).astype(np.int32))],
        ["doc_id", "text_hash", "start", "end"])


def repeated_spans(candidates: DataFrame, window: int) -> DataFrame:
    """Exact second pass: the word ranges ``start`` to ``end`` that repeated windows cover."""

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "key"):
            yield _spans(rows, window)

    grouped = candidates.repartition("key").sortWithinPartitions("key")
    return grouped.mapInArrow(resolve, "doc_id long, text_hash long, start int, end int")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the spans out of the texts; the words that stay are joined by one space."""
    for batch in batches:
        texts, before, removed = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            words = (text or "").encode().split()  # bytes split at the white space that words exclude
            kept, at = [], 0
            for start, end in sorted((span["start"], span["end"]) for span in spans or ()):
                kept += words[at:start]
                at = max(at, end)
            kept += words[at:]
            texts.append(b" ".join(kept).decode())
            before.append(len(words))
            removed.append(len(words) - len(kept))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(before, pa.int64()),
                                          pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                                         ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, window: int = 35, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Texts without the words that a window occurring anywhere else covers.

    Returns one row per row of ``docs``: ``doc_id, n_words, n_removed, text``,
    the remaining words joined by one space.  Windows are compared on the input,
    within a text and between texts; rows that repeat an id are texts of their
    own.  A null text has no words.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Eight cells for each anchor: one word in about 14 is one.  At most 64 MB in all, whatever the input.
    bits = min(max(math.ceil(math.log2(size / 10 + 1)), 16), 28)
    sketch = sketch_windows(texts, window, bits).where("n > 1").persist()
    seen = Bitmap(sketch, DEPTH << bits), Bitmap(sketch.where(F.col("n") > FREQUENT), DEPTH << bits)
    sketch.unpersist()
    shared = docs.sparkSession.sparkContext.broadcast(seen)
    spans = repeated_spans(candidate_windows(texts, window, bits, shared), window)
    spans = spans.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.collect_set(F.struct("start", "end")).alias("spans"))
    found = texts.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    return found.select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substring dedup of a data folder's ``documents``, with a digest of each text that is left."""
    texts = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return texts.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
