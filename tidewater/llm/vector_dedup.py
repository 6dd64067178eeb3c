"""Near duplicates among embeddings: vectors whose cosine reaches a bound.

1. Equal vectors are one node.  Each node is rotated at random and written as
   one bit a component, with the factor that corrects the code's length, and as
   four-bit numbers.  One node's code and another's numbers estimate their
   cosine without bias, by counting bits.
2. Signs of further rotations form keys.  There are as many bits a key as it
   takes to tell the nodes apart, and as many keys as it takes to bring together
   999 of 1,000 pairs that just reach the bound (of closer ones, nearly all).
3. A node within half the bound's angle of the smallest node that it shares a
   key with joins that node's ball.  All members of a ball are linked with each
   other, so they are counted and never compared.
4. Of the nodes that share a key, pairs from different balls are estimated, and
   those that may reach the bound are computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.storage import stored
from tidewater.llm.vectors import is_usable, matrix, one_of_each_id, packed_bits, rotation, width_of
from tidewater.sources.files import read_table

PLANES = 4   # bits of a number
SURE = 5     # standard errors by which an estimate may miss
MISSED = 0.001  # share of the pairs just at the bound that may share no key


def key_shape(nodes: int, least: float) -> tuple[int, int]:
    """Bits of a key, and number of keys."""
    bits = max(8, math.ceil(math.log2(max(nodes, 2))))
    same = (1 - math.acos(least) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log1p(-same))


def signatures(nodes: DataFrame, width: int, bits: int, keys: int) -> DataFrame:
    """``node``, its vector at length 1, its keys, and its code and numbers with what :func:`estimate` needs of them."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn, draw = rotation(width, seed=12), np.random.default_rng(12)
        turns = np.hstack([rotation(width, seed=100 + i) for i in range(-(-bits * keys // width))])[:, :bits * keys]
        lists = lambda values, kind: pa.FixedSizeListArray.from_arrays(
            pa.array(np.ascontiguousarray(values).ravel(), kind), values.shape[1]).cast(pa.list_(kind))
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.slice(start, 2000)
                vectors = matrix(part.column("vector"), width)
                units = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that no square gets too large or small
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                signs = (units @ turns > 0).reshape(len(part), keys, bits)
                numbers = signs @ (1 << np.arange(bits, dtype=np.int64)) * keys + np.arange(keys)
                turned = units @ turn
                low = turned.min(axis=1, keepdims=True)
                step = np.maximum(np.ptp(turned, axis=1, keepdims=True), 1e-12) / (2 ** PLANES - 1)
                steps = np.floor((turned - low) / step + draw.random(turned.shape)).astype(np.int64)
                planes = np.hstack([packed_bits(steps >> i & 1 > 0) for i in range(PLANES)])
                yield pa.RecordBatch.from_arrays([
                    part.column("node"), lists(units, pa.float64()), lists(numbers, pa.int64()),
                    lists(packed_bits(turned > 0).view(np.int64), pa.int64()),
                    pa.array(np.abs(turned).sum(axis=1) / math.sqrt(width)), lists(planes.view(np.int64), pa.int64()),
                    pa.array(low[:, 0]), pa.array(step[:, 0]), pa.array(steps.sum(axis=1))],
                    ["node", "unit", "keys", "code", "alignment", "planes", "low", "step", "steps"])

    return nodes.mapInArrow(sign, "node long, unit array<double>, keys array<long>, code array<long>, alignment double, "
                                  "planes array<long>, low double, step double, steps long")


def estimate(width: int) -> Column:
    """The cosine by the ``code`` of one vector and the ``planes`` of another."""
    words = -(-width // 64)
    code = [F.col("code")[w] for w in range(words)]
    ones = sum(F.bit_count(word) for word in code)
    both = sum(F.bit_count(code[w].bitwiseAND(F.col("planes")[i * words + w])) * 2 ** i
               for i in range(PLANES) for w in range(words))
    product = F.col("low") * (2 * ones - width) + F.col("step") * (2 * both - F.col("steps"))
    return product / (math.sqrt(width) * F.col("alignment"))


def close_pairs(pairs: DataFrame, signed: DataFrame, least: float, width: int) -> DataFrame:
    """The pairs ``a, b`` whose cosine is at least ``least``."""
    codes = signed.select(F.col("node").alias("a"), "code", "alignment")
    numbers = signed.select(F.col("node").alias("b"), "planes", "low", "step", "steps")
    # What the code leaves over meets the part of the other vector that is at right angles to this one.
    along = F.col("alignment") ** 2
    error = F.sqrt(((1 - along) * ((1 - least ** 2) / max(width - 1, 1)) + F.col("step") ** 2 / 4) / along)
    likely = pairs.join(codes, "a").join(numbers, "b").where(estimate(width) + SURE * error >= least).select("a", "b")
    units = signed.select("node", "unit")
    both = likely.join(units.toDF("a", "unit_a"), "a").join(units.toDF("b", "unit_b"), "b")
    product = F.aggregate(F.zip_with("unit_a", "unit_b", lambda x, y: F.coalesce(x * y, F.lit(0.0))), F.lit(0.0),
                          lambda total, x: total + x)
    return both.where(product >= least).select("a", "b")


def _balls(entries: DataFrame, signed: DataFrame, least: float, width: int) -> DataFrame:
    """``node, ball`` of all nodes; a ball bears the name of the node at its centre."""
    first = entries.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("nodes")).where("nodes > 1")
    pairs = entries.join(first, "key").where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    half = math.cos(math.acos(least) / 2) + 1e-9
    near = close_pairs(pairs.distinct(), signed, half, width).groupBy("a").agg(F.min("b").alias("ball"))
    near = stored(near, "balls")
    centred = near.join(near.select(F.col("a").alias("ball")), "ball", "left_anti")  # a centre is in no other ball
    return signed.select("node").join(centred.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("ball", "node").alias("ball"))


def _pairs_between_balls(entries: DataFrame, balls: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that share a key but no ball.

    Of each key's nodes, those outside its largest ball meet the others, so a large ball costs no more than its size.
    """
    entries = entries.join(balls, "node")
    sizes = entries.groupBy("key", "ball").agg(F.count("*").alias("nodes"))
    main = sizes.groupBy("key").agg(F.max_by("ball", F.struct("nodes", "ball")).alias("main"), F.count("*").alias("balls"))
    entries = stored(entries.join(main.where("balls > 1"), "key"), "entries")
    few = entries.where("ball <> main").select("key", F.col("node").alias("a"), F.col("ball").alias("ball_a"))
    pairs = few.join(entries, "key").where("ball <> ball_a AND (ball = main OR a < node)")
    return pairs.select(F.greatest("a", "node").alias("a"), F.least("a", "node").alias("b")).distinct()


def near_duplicate_vectors(rows: DataFrame, least: float = 0.9, id_column: str = "vec_id",
                           vector_column: str = "embedding") -> DataFrame:
    """Each vector with the number of vectors it is linked with and the component it belongs to.

    Returns ``vec_id, n_links, component_id, kept``.  Vectors are linked if their
    cosine is at least ``least``; a component is named by its smallest id, which
    stays.  Vectors that are null or zero, or have null or infinite components or
    NaN, are linked with nothing.  Rows that repeat an id count once, and rows
    without one are left out.
    """
    rows = stored(one_of_each_id(rows, id_column, vector=vector_column), "vectors")
    live = rows.where(is_usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    nodes = live.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    nodes = stored(nodes, "nodes")
    width = width_of(nodes)
    if not width:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))

    bits, keys = key_shape(nodes.count(), least)
    signed = stored(signatures(nodes, width, bits, keys), "signatures")
    entries = signed.select("node", F.explode("keys").alias("key"))
    balls = stored(_balls(entries, signed, least, width), "balls")
    links = stored(close_pairs(_pairs_between_balls(entries, balls), signed, least, width), "links")
    labels = connected_components(balls.toDF("a", "b").union(links))

    copies = nodes.select("node", "copies")
    inside = balls.join(copies, "node").groupBy("ball").agg(F.sum("copies").alias("inside"))
    across = links.union(links.select("b", "a")).toDF("node", "other").join(copies.toDF("other", "copies"), "other")
    across = across.groupBy("node").agg(F.sum("copies").alias("across"))
    found = nodes.select("vector", "node").join(balls, "node").join(inside, "ball").join(across, "node", "left").join(
        labels, "node", "left")
    found = found.select("vector", (F.col("inside") - 1 + F.coalesce("across", F.lit(0))).alias("n_links"),
                         F.coalesce("component", "node").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(found, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among a data folder's ``embeddings``."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
