"""Hard negatives: for an anchor and a like vector, the best-scoring vectors of other labels.

Scores are integer inner products.  Most are never computed: each vector is
rotated and written as a few one-bit codes, each half as long as the one before,
with the alignment of their sum to the vector.  Counting differing bits of two
vectors' codes estimates their score, and by Cauchy-Schwarz what the codes leave
over bounds the error.  Only rows whose interval reaches the places in question
are scored.

Rows are dealt to groups of bounded size, and every anchor visits each group
once.  Anchors stream past a group's rows, so a task holds one group, whatever
the number of anchors; a group returns a few rows an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.llm.vectors import is_usable, matrix, one_of_each_id, packed_bits, rotation, whole_numbers, width_of

BITS = 5  # one-bit codes a vector; each halves what the ones before leave over
GROUP_ROWS = 1 << 15
HIGHEST = (1 << 63) - 1


class Codes:
    """One-bit codes of integer vectors, with how they align and what they leave over."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        turned = vectors @ turn
        self.norm, self.width = np.linalg.norm(turned, axis=1), turned.shape[1]
        self.bits, code, rest = [], np.zeros_like(turned), turned.copy()
        step = np.abs(turned).max(axis=1, initial=0, keepdims=True) / 2
        for _ in range(BITS):
            up = rest > 0
            move = np.where(up, step, -step)
            code, rest, step = code + move, rest - move, step / 2
            self.bits.append(np.ascontiguousarray(packed_bits(up).T))  # a row for each 64 components
        length = (code * code).sum(axis=1)
        alignment = np.divide((code * turned).sum(axis=1), length, out=np.zeros(len(length)), where=length > 0)
        self.left = np.linalg.norm(turned - alignment[:, None] * code, axis=1)
        self.scale = alignment * 2 * step[:, 0]

    def intervals(self, other: Codes, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of every vector's inner product with vector ``i`` of ``other``."""
        differ = np.zeros(len(self.norm), np.int64)
        for j, words in enumerate(reversed(self.bits)):
            for k, their_words in enumerate(reversed(other.bits)):
                for word, their_word in zip(words, their_words):
                    differ += np.bitwise_count(word ^ their_word[i]).astype(np.int64) << (j + k)
        found = self.scale * other.scale[i] * (self.width * (2 ** BITS - 1) ** 2 - 2 * differ)
        error = self.left * other.norm[i] + self.norm * other.left[i]  # a code is no longer than its vector
        error += 1e-9 * self.norm * other.norm[i] + 1e-6  # rounding
        return found - error, found + error


def _first(low: np.ndarray, high: np.ndarray, vectors: np.ndarray, ids: np.ndarray, anchor: np.ndarray,
           least: int, most: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the first ``n`` rows that score from ``least`` to ``most``."""
    near = np.flatnonzero((high >= least) & (low <= most))
    sure = low[near][(low[near] >= least) & (high[near] <= most)]
    if len(sure) > n:
        near = near[high[near] >= np.partition(sure, -n)[-n]]
    scores = vectors[near] @ anchor
    fits = (scores >= least) & (scores <= most)
    near, scores = near[fits], scores[fits]
    order = np.lexsort((ids[near], -scores))[:n]
    return ids[near][order], scores[order]


def _search(rows: DataFrame, anchors: DataFrame, groups: int, width: int, scale: int, same_label: bool,
            percent: int | None, n: int) -> DataFrame:
    """For each anchor and each of its ``bounds``, the first ``n`` rows that score no more than the bound.

    Rows are those of the anchor's label or those of all others; with
    ``percent`` they score at least that share of the bound.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(width, seed=11)
        group, held, codes = None, [], None
        for batch in batches:
            keys, asks = batch.column("group").to_numpy(), batch.column("bounds").is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(keys) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(keys)]):
                part = batch.slice(start, end - start)
                if keys[start] != group:
                    group, held, codes = keys[start], [], None
                ids, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
                numbers = whole_numbers(matrix(part.column("vector"), width), scale)
                if not asks[start]:
                    held.append((ids, labels, numbers))
                    continue
                if held:  # all rows of the group have come, and now come the anchors
                    row_ids, row_labels, row_numbers = map(np.concatenate, zip(*held))
                    held, codes = [], Codes(row_numbers, turn)
                    row_numbers = row_numbers.astype(np.int64)
                if codes is None:  # a group without rows
                    continue
                asked, out = Codes(numbers, turn), []
                for i, bounds in enumerate(part.column("bounds").to_pylist()):
                    low, high = codes.intervals(asked, i)
                    left_out = (row_labels != labels[i]) if same_label else (row_labels == labels[i])
                    high[left_out | (row_ids == ids[i])] = -np.inf
                    for most in bounds:
                        least = -HIGHEST if percent is None else -(-percent * most // 100)
                        if least > most:  # a share of a negative score lies above it
                            continue
                        found, scores = _first(low, high, row_numbers, row_ids, numbers[i].astype(np.int64), least, most, n)
                        out += [(ids[i], most, *x) for x in zip(found, scores)]
                columns = zip(*out) if out else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["anchor_id", "bound", "vec_id", "score"])

    group = F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))
    visits = anchors.select(every.alias("group"), "vec_id", "label", "vector", "bounds")
    both = rows.select(group.alias("group"), "vec_id", "label", "vector", F.lit(None).cast("array<long>").alias("bounds"))
    both = both.union(visits).repartition(groups, "group").sortWithinPartitions("group", F.col("bounds").isNotNull())
    found = both.mapInArrow(compare, "anchor_id long, bound long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "bound").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= n)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label") -> DataFrame:
    """Hard negatives of each anchor and each of its positives.

    ``anchors`` is a condition on ``vec_id``.  A score is the inner product of
    ``floor(scale * x)`` of all components; ties go to the smaller id.  An
    anchor's positives are the first other rows of its label.  Its negatives
    for a positive are the first rows of other labels that score no more than
    the positive and at least ``percent`` of it.  Returns ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without an id, a label or a usable vector take no part, rows that repeat
    an id count once, and an anchor without positives or negatives gives no row.
    """
    rows = one_of_each_id(rows, id_column, vector=vector_column, label=label_column)
    rows = rows.where(is_usable(F.col("vector")) & F.col("label").isNotNull())
    rows = stored(rows.withColumn("label", F.col("label").cast("long")), "vectors")
    size, width = rows.count(), width_of(rows)
    groups = max(1, -(-size // GROUP_ROWS))
    asking = rows.where(anchors)
    best = _search(rows, asking.withColumn("bounds", F.array(F.lit(HIGHEST))), groups, width, scale, True, None, positives)
    best = stored(best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                  "positives")
    bounds = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("bounds"))
    found = _search(rows, asking.join(bounds, "vec_id"), groups, width, scale, False, percent, negatives)
    found = found.select("anchor_id", F.col("bound").alias("positive_score"), F.col("rank").cast("int").alias("rank"),
                         F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return best.join(found, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
