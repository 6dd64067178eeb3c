"""Near duplicates: documents whose sets of word shingles are nearly the same.

1. Each text's set of shingles gets ``BANDS * ROWS`` minima of universal hash
   functions.  Documents that agree on all minima of a band share a bucket;
   two sets of similarity 0.8 miss each other in all 40 bands once in ten million.
   Equal sets are one node from here on.
2. Each node is compared with the leader (smallest id) it shares most buckets
   with.  That joins most of every group without listing its pairs.
3. What may be missing are links between different components that share a
   bucket.  The nodes that follow one leader are compared in blocks, signatures
   first and then the sets, and only as many links come out as join the components.
   A following larger than a block is cut into parts that are first searched each
   by itself; only nodes that this leaves outside the main component then meet
   the other parts.

Links always rest on the full sets.  Components come from alternating stars.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.sieve import bitmap_of, may_match
from tidewater.llm.storage import stored
from tidewater.llm.words import joined_bytes, mix, shingle_sets, whole_groups, word_blocks
from tidewater.sources.files import read_table

BANDS, ROWS = 40, 5
BLOCK = 250_000  # shingles of the nodes that are compared with another such block at once
MARGIN = 0.15  # five standard deviations of a similarity estimated from 200 minima


def _hash_functions() -> tuple[np.ndarray, np.ndarray]:
    draws = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32)
    return draws[::2] | np.uint32(1), draws[1::2]


def _minima(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set, its least value under every hash function."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    out = np.empty((BANDS * ROWS, len(sets)), np.uint32)
    for i, (a, b) in enumerate(zip(*_hash_functions())):
        np.minimum.reduceat(flat * a + b, starts, out=out[i])
    return out.T


def signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, n_shingles``, a 128-bit digest of the set, and the keys of its buckets."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        numbers = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            for block in word_blocks(batch.column("text"), fold_case=True):
                sets = list(shingle_sets(block, shingle_words))
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                keys = np.zeros((len(sets), BANDS), np.uint64)
                first, second = np.zeros(len(sets), np.uint64), np.zeros(len(sets), np.uint64)
                if len(full):
                    some = [sets[i] for i in full]
                    rows = _minima(some).reshape(len(full), BANDS, ROWS).astype(np.uint64)
                    keys[full] = mix(mix((rows * factors).sum(axis=2)) + numbers)
                    flat, starts = np.concatenate(some), np.cumsum([0, *sizes[full]])[:-1]
                    first[full] = np.add.reduceat(flat, starts)
                    second[full] = np.add.reduceat(mix(flat), starts)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(block.row, len(block)), pa.array(sizes),
                    pa.array(first.view(np.int64)), pa.array(second.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS),
                                             pa.array(keys.ravel().view(np.int64)))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "buckets"])

    return texts.mapInArrow(sign, "doc_id long, n_shingles long, set_a long, set_b long, "
                                  "buckets array<long>")


def shingle_tables(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Of each text that has words: the sorted 64-bit hashes of its shingles, and a byte of each minimum."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column("text"), fold_case=True):
                sets = list(shingle_sets(block, shingle_words))
                full = [i for i, s in enumerate(sets) if len(s)]
                if not full:
                    continue
                sets = [sets[i] for i in full]
                marks = (_minima(sets) >> np.uint32(3)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(np.array(full) + block.row)), pa.array([len(s) for s in sets]),
                    pa.array([s.tobytes() for s in sets], pa.binary()), pa.array([m.tobytes() for m in marks], pa.binary())],
                    ["node", "n_shingles", "shingles", "signature"])

    return texts.mapInArrow(write, "node long, n_shingles long, shingles binary, signature binary")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets have ``100 * intersection >= percent * union``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch.column("set_a"), batch.column("set_b")):
                one, other = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other))
                both = np.sort(np.concatenate([one, other]))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * common >= percent * (len(both) - common) and len(both) > 0)
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    found = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return found.select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long").distinct()


def _missing_links(block: pa.Table, percent: int) -> tuple[list[int], list[int]]:
    """Links that join all components that are linked within one block of rows, each by as few links as it takes."""
    few, parts, nodes = (block[c].to_numpy() for c in ("few", "component", "node"))
    parts = parts.copy()
    offsets, data = joined_bytes(block["shingles"])
    marks = joined_bytes(block["signature"])[1].reshape(len(nodes), -1)
    starts, sizes = offsets[:-1] // 8, np.diff(offsets) // 8
    places = np.unique(data.view(np.uint64), return_inverse=True)[1]
    own = np.zeros(len(places), bool)
    a, b = [], []
    for i in np.flatnonzero(few):
        alike = (marks == marks[i]).mean(axis=1) >= percent / 100 - MARGIN
        alike &= parts != parts[i]
        if not alike.any():
            continue
        mine = places[starts[i]:starts[i] + sizes[i]]
        own[mine] = True
        common = np.add.reduceat(own[places].astype(np.int64), starts)
        own[mine] = False
        linked = np.flatnonzero(alike & (100 * common >= percent * (sizes + sizes[i] - common)))
        linked = linked[np.unique(parts[linked], return_index=True)[1]]
        a += [nodes[i]] * len(linked)
        b += nodes[linked].tolist()
        parts[np.isin(parts, parts[linked])] = parts[i]  # joined from here on
    return a, b


def _links_in_blocks(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between components, of ``rows`` (``block, node, component, few``) that share a block."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            keys = table["block"].to_numpy()
            cuts = np.append(np.flatnonzero(np.diff(keys, prepend=keys[0] - 1)), len(keys))
            a, b = [], []
            for start, end in zip(cuts[:-1], cuts[1:]):
                more_a, more_b = _missing_links(table.slice(start, end - start), percent)
                a += more_a
                b += more_b
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    rows = rows.select("block", "node", "component", "few").join(sets.drop("n_shingles"), "node")
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, b long").distinct()


def _mixed_followings(followers: DataFrame, labels: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Followers in leaders' followings of several components, and those followings with their numbers of parts."""
    rows = followers.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = rows.join(sets.select("node", "n_shingles"), "node").groupBy("leader", "component").agg(
        F.count("*").alias("nodes"), F.sum("n_shingles").alias("shingles"), F.min("tried").alias("tried"))
    largest = F.max(F.struct("nodes", "component", "shingles"))
    mixed = parts.groupBy("leader").agg(
        largest.alias("main"), F.count("*").alias("parts"), F.sum("nodes").alias("nodes"),
        F.sum("shingles").alias("shingles"), F.min("tried").alias("tried"))
    mixed = mixed.where("parts > 1 AND NOT (nodes = 2 AND tried)").select(
        "leader", F.col("main.component").alias("main"), F.ceil(F.col("shingles") / BLOCK).alias("cuts"),
        F.ceil(F.col("main.shingles") / BLOCK).alias("main_cuts"),
        F.ceil((F.col("shingles") - F.col("main.shingles")) / BLOCK).alias("few_cuts"))
    mixed = stored(mixed, "followings")
    return rows.join(mixed, "leader").withColumn("few", F.col("component") != F.col("main")), mixed


def missing_links(followers: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between components among the nodes that follow one leader.

    ``followers`` (``leader, node, tried``) says which pairs of node and leader
    have been compared.  Nodes of a leader's main component are only compared
    with others.  In a large following each node first meets those of its own
    part, which links most that have several links.  Then the nodes still outside
    the main component are cut into parts of their own (usually one), and each of
    these meets every other and every part of the main component.
    """
    rows, mixed = _mixed_followings(followers, labels, sets)
    part = F.pmod(F.xxhash64("node"), "cuts")
    links = _links_in_blocks(rows.withColumn("block", F.xxhash64("leader", part)), sets, percent)
    large = mixed.where("cuts > 1").select("leader")
    if large.isEmpty():
        return links

    links = stored(links, "links")
    labels = connected_components(labels.toDF("a", "b").union(links))
    rows, _ = _mixed_followings(followers.join(large, "leader", "left_semi"), labels, sets)
    # Parts outside the main component have the first numbers, and those of the main component follow.
    part = F.when(F.col("few"), F.pmod(F.xxhash64("node"), "few_cuts")).otherwise(
        F.col("few_cuts") + F.pmod(F.xxhash64("node"), "main_cuts"))
    met = F.col("few_cuts") + F.when(F.col("few"), F.col("main_cuts")).otherwise(0)
    rows = rows.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
    block = F.xxhash64("leader", F.least("part", "other"), F.greatest("part", "other"))
    return links.union(_links_in_blocks(rows.withColumn("block", block), sets, percent))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Each document with the component of near duplicates it belongs to.

    Returns one row per row of ``docs``: ``doc_id, n_shingles, component_id,
    kept``.  Two documents are linked if their sets of shingles share at least
    ``percent`` of their union; A-Z count as lower case.  A text of fewer words
    than a shingle is one shingle; one without words has none and is linked with
    nothing, like a row without an id.  A component is named by its smallest id,
    which stays.  Rows that repeat an id are one document.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    signed = stored(signatures(texts, shingle_words), "signatures")
    filled = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"))
    nodes = filled.withColumnRenamed("doc_id", "node").join(sets, ["set_a", "set_b", "node"], "left_semi")

    buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared = stored(buckets.groupBy("bucket").agg(F.min("node").alias("leader"), F.count("*").alias("nodes"))
                    .where("nodes > 1").select("bucket", "leader"), "buckets")
    members = may_match(buckets, "bucket", bitmap_of(shared, "bucket")).join(shared, "bucket")
    members = stored(members, "members")
    tables = may_match(texts, "doc_id", bitmap_of(members, "node"))
    tables = stored(shingle_tables(tables, shingle_words), "shingles")

    followers = members.groupBy("leader", "node").count()
    best = followers.where("node <> leader").groupBy("node").agg(
        F.max_by("leader", F.struct("count", -F.col("leader"))).alias("best"))
    followers = followers.join(best, "node", "left").select(
        "leader", "node", ((F.col("leader") == F.col("best")) | (F.col("leader") == F.col("node"))).alias("tried"))
    followers = stored(followers, "followers")
    pairs = followers.where("tried AND node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b"))
    labels = connected_components(confirmed(pairs, tables.select("node", "shingles"), percent))
    links = missing_links(followers, labels, tables, percent)
    labels = connected_components(labels.toDF("a", "b").union(links))

    found = signed.select("doc_id", "n_shingles", "set_a", "set_b").join(sets, ["set_a", "set_b"], "left")
    found = found.join(labels, "node", "left")
    linked = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    component = F.when(linked, F.coalesce("component", "node")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        component.eqNullSafe(F.col("doc_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among a data folder's ``documents``, by pairs of neighbouring words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)
