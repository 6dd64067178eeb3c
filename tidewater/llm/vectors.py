"""Embedding vectors as rows and as matrices inside tasks."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """True for a vector whose components are all there and finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.coalesce(vector.isNotNull() & fine, F.lit(False))


def one_of_each_id(rows: DataFrame, id_column: str, **columns: str) -> DataFrame:
    """``vec_id`` and the named columns, one row of each id (the greatest, if they differ).

    Rows without an id are left out, as nothing could name them in a result.
    """
    packed = rows.select(F.col(id_column).cast("long").alias("vec_id"),
                         F.struct(*[F.col(c).alias(name) for name, c in columns.items()]).alias("row"))
    return packed.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*")


def width_of(vectors: DataFrame, column: str = "vector") -> int:
    """Components of the longest vector; shorter ones count as if they ended in zeros."""
    return vectors.agg(F.max(F.size(column))).first()[0] or 0


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of vectors without nulls as doubles, a row each."""
    ends = column.offsets.to_numpy().astype(np.int64)
    flat = column.values.to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = np.diff(ends)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = flat[ends[0]:ends[-1]]
    return out


def whole_numbers(vectors: np.ndarray, scale: int, most: int = 1 << 26) -> np.ndarray:
    """``floor(scale * x)`` of each component, held within ``most`` so that sums of products fit 64 bits."""
    return np.clip(np.floor(scale * vectors), -most, most)


def rotation(width: int, seed: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def packed_bits(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words, filled up with zeros."""
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)
