"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

A task sorts its vectors' parts along a Hilbert curve and cuts them into flat
blocks of neighbours.  Each block keeps its bounding box and its sum.  In a round,
the distances from a box to all entries leave a short list that holds the
nearest entry of every part in the block; only the list is compared with the
parts, in whole numbers.  A list of one entry needs no comparison at all: the
block's sum goes to that entry.

Blocks are written once and read in every round.  A round returns one sum an
entry and task, so neither shuffles nor the session's process grow with the vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.llm.vectors import is_usable, matrix, one_of_each_id, whole_numbers, width_of
from tidewater.sources.files import read_table

PARTS = 4
ENTRIES = 256
BLOCK = 64           # parts a block
PAGE_ROWS = 1 << 14  # vectors whose parts are sorted together
CURVE_BITS = 4       # by which the curve divides each dimension

_PAGES = "ids binary, labels array<long>, parts binary, places binary, low binary, high binary, sums binary"


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of points along a Hilbert curve through their bounding box."""
    low, high = points.min(axis=0), points.max(axis=0)
    cells = ((points - low) * ((1 << CURVE_BITS) - 1) // np.maximum(high - low, 1)).astype(np.int64).T.copy()
    # Turn coordinates into the curve's own: undo, from the coarsest bit on, how each cell is flipped and turned.
    for bit in range(CURVE_BITS - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(len(cells)):
            flip = cells[i] >> bit & 1 == 1
            swap = np.where(flip, 0, (cells[0] ^ cells[i]) & below)
            cells[0] ^= np.where(flip, below, swap)
            cells[i] ^= swap
    for i in range(1, len(cells)):
        cells[i] ^= cells[i - 1]
    carry = np.zeros_like(cells[0])
    for bit in range(CURVE_BITS - 1, 0, -1):
        carry ^= np.where(cells[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    cells ^= carry
    digits = [cells[i] >> bit & 1 for bit in range(CURVE_BITS - 1, -1, -1) for i in range(len(cells))]
    return np.lexsort(digits[::-1])


def _pages(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """Vectors (``vec_id, vector, label``) in pages of sorted parts with the boxes and sums of their blocks."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PAGE_ROWS):
                page = batch.slice(start, PAGE_ROWS)
                numbers = whole_numbers(matrix(page.column("vector"), width), scale).astype(np.int64)
                parts = numbers.reshape(len(page), PARTS, -1).transpose(1, 0, 2)
                places = np.stack([hilbert_order(part) for part in parts])
                parts = np.stack([part[place] for part, place in zip(parts, places)])
                cuts = np.arange(0, len(page), BLOCK)
                boxes = [np.ascontiguousarray(f.reduceat(parts, cuts, axis=1)) for f in (np.minimum, np.maximum, np.add)]
                ids = page.column("vec_id").to_numpy()
                labels = pa.ListArray.from_arrays([0, len(page)], page.column("label").cast(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids.tobytes()]), labels, *[pa.array([x.tobytes()]) for x in (parts, places, *boxes)]],
                    ["ids", "labels", "parts", "places", "low", "high", "sums"])

    return vectors.mapInArrow(write, _PAGES)


def _short_lists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Which entries may be nearest to a point of each box: they are no farther than another surely is."""
    nearest, farthest = np.zeros((len(low), len(entries)), np.int64), np.zeros((len(low), len(entries)), np.int64)
    for i in range(low.shape[1]):
        under, over = low[:, i, None] - entries[:, i], entries[:, i] - high[:, i, None]
        nearest += np.maximum(np.maximum(under, over), 0) ** 2
        farthest += np.maximum(np.abs(under), np.abs(over)) ** 2
    return nearest <= farthest.min(axis=1)[:, None]


def _nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the first of equally near ones, and its squared distance."""
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    # Doubles hold whole numbers below 2 ** 53 exactly and multiply faster.
    kind = np.float64 if 4 * points.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64
    points, entries = points.astype(kind), entries.astype(kind)
    distances = (points ** 2).sum(axis=1)[:, None] - 2 * (points @ entries.T) + (entries ** 2).sum(axis=1)
    found = distances.argmin(axis=1)
    return found, distances[np.arange(len(found)), found].astype(np.int64)


def _read_page(batch: pa.RecordBatch, row: int, width: int) -> tuple[np.ndarray, ...]:
    numbers = {c: np.frombuffer(batch.column(c)[row].as_buffer(), np.int64) for c in ("parts", "places", "low", "high", "sums")}
    return tuple(numbers[c].reshape(PARTS, -1, width // PARTS) if c != "places" else numbers[c].reshape(PARTS, -1)
                 for c in numbers)


def _new_codebooks(pages: DataFrame, codebooks: np.ndarray, width: int) -> np.ndarray:
    """Each entry moved to the mean of the parts nearest to it, rounded down; unused ones stay."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for row in range(len(batch)):
                parts, _, low, high, totals = _read_page(batch, row, width)
                for p, entries in enumerate(codebooks):
                    for b, choice in enumerate(_short_lists(low[p], high[p], entries)):
                        block, choice = parts[p, b * BLOCK:(b + 1) * BLOCK], np.flatnonzero(choice)
                        if len(choice) == 1:
                            sums[p, choice[0]] += totals[p, b]
                            counts[p, choice[0]] += len(block)
                        else:
                            found = choice[_nearest(block, entries[choice])[0]]
                            np.add.at(sums[p], found, block)
                            np.add.at(counts[p], found, 1)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
                                          pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
                                         ["part", "entry", "parts", "sums"])

    found = pages.drop("ids", "labels").mapInArrow(tally, "part long, entry long, parts long, sums array<long>")
    sums = F.array(*[F.sum(F.col("sums")[i]) for i in range(width // PARTS)])
    codebooks = codebooks.copy()
    for row in found.groupBy("part", "entry").agg(F.sum("parts").alias("parts"), sums.alias("sums")).collect():
        codebooks[row.part, row.entry] = np.array(row.sums) // row.parts  # at most one row an entry
    return codebooks


def _coded(pages: DataFrame, codebooks: np.ndarray, width: int) -> DataFrame:
    """``vec_id, label, code, error`` of each vector."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                parts, places, low, high, _ = _read_page(batch, row, width)
                codes, errors = np.zeros((parts.shape[1], PARTS), np.uint8), np.zeros(parts.shape[1], np.int64)
                for p, entries in enumerate(codebooks):
                    for b, choice in enumerate(_short_lists(low[p], high[p], entries)):
                        here, choice = slice(b * BLOCK, (b + 1) * BLOCK), np.flatnonzero(choice)
                        found, distances = _nearest(parts[p, here], entries[choice])
                        codes[places[p, here], p] = choice[found]
                        errors[places[p, here]] += distances
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(batch.column("ids")[row].as_buffer(), np.int64)),
                     batch.column("labels")[row].values, pa.array([c.tobytes().hex() for c in codes]), pa.array(errors)],
                    ["vec_id", "label", "code", "error"])

    return pages.mapInArrow(write, "vec_id long, label long, code string, error long")


def compressed_vectors(rows: DataFrame, rounds: int = 4, scale: int = 1024, id_column: str = "vec_id",
                       vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Each vector's code, and how well it stands for the vector.

    Components count as ``floor(scale * x)``, and a vector is cut into four equal
    parts.  The codebooks start as the parts of the 256 smallest ids and are
    fitted in ``rounds``.  Returns ``vec_id, code`` (two hex digits a part),
    ``error`` (squared distance), ``label_error`` (summed over the label's
    vectors) and ``codebooks_sha256`` (of all entries' components, in order).

    Vectors that are null or have null or infinite components or NaN are left out,
    as are rows without an id; rows that repeat an id count once.
    """
    rows = one_of_each_id(rows, id_column, vector=vector_column, label=label_column)
    rows = stored(rows.where(is_usable(F.col("vector"))), "vectors")
    width = max(-(-width_of(rows) // PARTS), 1) * PARTS
    pages = stored(_pages(rows, width, scale), "pages")
    first = [row.vector for row in rows.orderBy("vec_id").limit(ENTRIES).collect()]
    first = whole_numbers(matrix(pa.array(first, pa.list_(pa.float64())), width), scale).astype(np.int64)
    codebooks = np.ascontiguousarray(first.reshape(len(first), PARTS, width // PARTS).transpose(1, 0, 2))
    for _ in range(rounds):
        codebooks = _new_codebooks(pages, codebooks, width)

    coded = stored(_coded(pages, codebooks, width), "codes")
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of a data folder's ``embeddings``."""
    return compressed_vectors(read_table(spark, data_dir, "embeddings"))
