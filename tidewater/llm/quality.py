"""Quality classifier: logistic regression on hashed words and word pairs.

The weights are learned by follow-the-regularised-leader updates from a bounded
sample of labelled texts, and a text's score is the sparse dot product of its
hashed words and word pairs with them.  Runs of punctuation count as words, and
a word that repeats the one before it counts as a ditto mark.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import ngrams, within_rows, word_blocks
from tidewater.sources.files import read_table

BITS = 20  # a million weights, 4 MB
MARKS = string.punctuation.encode()
DITTO = np.uint64(0xD1770)  # stands for a word equal to the one before it, whichever it is


def _features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each block of texts: its first row, hashed features, and where each row's begin."""
    for block in word_blocks(column, marks=MARKS):
        words = block.hashes()
        again = np.flatnonzero(words[1:] == words[:-1]) + 1
        words[np.setdiff1d(again, block.first)] = DITTO
        pairs = ngrams(words, 2)
        inside = np.append(within_rows(block.first, 2, len(pairs)), np.zeros(len(words) - len(pairs), bool))
        both = np.stack([words, np.append(pairs, words[len(pairs):])], axis=1)
        used = np.stack([np.ones(len(words), bool), inside], axis=1).ravel()
        starts = np.concatenate([[0], np.cumsum(used)])[2 * block.first]
        yield block.row, (both.ravel()[used] >> np.uint64(64 - BITS)).astype(np.int32), starts


def learn(examples: Iterator[tuple[np.ndarray, int]], rate: float = 0.5, l1: float = 0.02, l2: float = 0.1,
          passes: int = 3) -> np.ndarray:
    """Weights by FTRL-proximal updates; the last weight is the bias.

    An example is its features (repeats count) and its label, 0 or 1.  Each
    feature's value is divided by the root of their number, so that long and
    short texts weigh alike.
    """
    size = (1 << BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    examples = [(*np.unique(np.append(f, size - 1), return_counts=True), len(f), y) for f, y in examples]

    def weights(at) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0, -(z[at] - np.sign(z[at]) * l1) / ((1 + np.sqrt(n[at])) / rate + l2))

    for _ in range(passes):
        for at, counts, length, label in examples:
            x = counts / np.sqrt(max(length, 1))
            x[-1] = 1
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            squares = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + squares) - np.sqrt(n[at])) / rate * w
            n[at] += squares
    return weights(slice(None)).astype(np.float32)


def train(texts: DataFrame, most_rows: int = 20_000) -> np.ndarray:
    """Learn from labelled texts (``doc_id, text, label``), a hash sample of about ``most_rows`` at most."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = ((np.asarray(f), y) for batch in batches
                    for f, y in zip(batch.column("features").to_numpy(zero_copy_only=False), batch.column("label").to_pylist()))
        yield pa.RecordBatch.from_arrays([pa.array([learn(examples).tobytes()], pa.binary())], ["weights"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, features, starts in _features(batch.column("text")):
                rows = slice(row, row + len(starts) - 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows], batch.column("label")[rows],
                     pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(features))],
                    ["doc_id", "label", "features"])

    labelled = texts.select("doc_id", "text", F.col("label").cast("int").alias("label"))
    found = labelled.mapInArrow(extract, "doc_id long, label int, features array<int>")
    # one task learns from the sample, in an order that does not depend on how rows arrive
    ordered = found.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", F.size("features"), "label")
    learned = ordered.select("features", "label").mapInArrow(fit, "weights binary").first()
    return np.frombuffer(learned[0], np.float32) if learned else np.zeros((1 << BITS) + 1, np.float32)


def labelled_sample(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """Texts with their label (``labels``: ``doc_id, label``), about ``most_rows`` of them at most.

    Rows are chosen by a hash of their id, so a rerun takes the same ones.
    """
    labels = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").select("doc_id", "label")
    share = min(1.0, most_rows / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # the sample's ids are bounded by most_rows
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def scores(docs: DataFrame, weights: np.ndarray, text_column: str = "text", score: str = "score") -> DataFrame:
    """Add each text's probability of label 1; a text without words gets that of the bias."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(len(batch))
            for row, features, starts in _features(batch.column(text_column)):
                sums = np.concatenate([[0], np.cumsum(shared.value[features], dtype=np.float64)])[starts]
                out[row:row + len(starts) - 1] = np.diff(sums) / np.sqrt(np.maximum(np.diff(starts), 1))
            out = 1 / (1 + np.exp(-np.clip(out + float(shared.value[-1]), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out)], [*batch.schema.names, score])

    return docs.mapInArrow(rate, docs.select("*", F.lit(0.0).alias(score)).schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def trained_on(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights learned from the labelled documents that are not held out."""
    labels = labels.select("doc_id", F.col("quality").alias("label")).where(~held_out(F.col("doc_id")))
    return train(labelled_sample(docs, labels))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all ``documents`` of a data folder, learned from its ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    weights = trained_on(docs, read_table(spark, data_dir, "labels"))
    rated = scores(docs.select("doc_id", "text"), weights).drop("text")
    return rated.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                        (F.col("score") >= 0.7).cast("int").alias("predicted"))
