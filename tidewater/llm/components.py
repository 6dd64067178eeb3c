"""Connected components of a graph of any size, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours to the smallest node it sees."""
    ends = edges.union(edges.select("b", "a")).toDF("node", "other")
    least = ends.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = ends.where("other > node").join(least, "node")
    return moved.select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node hands its smaller neighbours, and itself, to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", "least")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for all nodes of ``edges`` (columns ``a, b``), a component being its smallest node.

    Large-star and small-star steps alternate until the edges stay as they are:
    then each node points to its component.  Steps are joins and minima that
    combine before the shuffle, so no node's neighbours meet in one task's memory.
    Rows with a null, and nodes linked with themselves only, are left out.
    """
    edges = edges.toDF("a", "b").where("a <> b")
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
        edges = stored(_small_star(stored(_large_star(edges), "edges")), "edges")
