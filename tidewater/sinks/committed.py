"""Results stored together with the positions that they cover.

A stream's checkpoint says how far it has read, but a lost checkpoint or one
shared with no other job cannot protect the results.  Here every batch first
writes its result rows, marked with a name of their own, and then one small file
with the next position of each partition that it read.  That file makes the
batch count: rows without it are never read, and records below the stored
positions are passed over.  So each record counts once, wherever a job stops and
wherever it starts again.

Records of a partition have to arrive in the order of their positions, as those
of a queue do, and only one job may write to a table at a time.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sinks.tables import stored_rows

COMMIT = "_commit"
EARLIEST = -2  # a queue reader's name for a partition's first record


class CommittedTable:
    """Result rows of a stream, and how far each partition has been read."""

    def __init__(self, spark: SparkSession, root: str, partition_col: str, position_col: str):
        self.spark = spark
        self.results = os.path.join(root, "results")
        self.positions = os.path.join(root, "positions")
        self.partition_col = partition_col
        self.position_col = position_col

    def next_positions(self) -> DataFrame | None:
        """First position not yet stored of each partition: ``partition_col, next`` (None before the first batch)."""
        rows = stored_rows(self.spark, self.positions)
        return None if rows is None else rows.groupBy(self.partition_col).agg(F.max("next").alias("next"))

    def add(self, batch: DataFrame, results: Callable[[DataFrame], DataFrame]) -> None:
        """Store ``results`` of the batch's records that are not stored yet."""
        known = self.next_positions()
        if known is not None:  # one row a partition
            later = batch.join(F.broadcast(known), self.partition_col, "left")
            batch = later.where(F.col("next").isNull() | (F.col(self.position_col) >= F.col("next"))).drop("next")
        batch = batch.persist()
        reached = batch.groupBy(self.partition_col).agg((F.max(self.position_col) + 1).alias("next"))
        if not batch.isEmpty():
            commit = F.lit(uuid.uuid4().hex).alias(COMMIT)
            results(batch).select("*", commit).write.mode("append").parquet(self.results)
            # A single file appears whole or not at all.
            reached.select("*", commit).coalesce(1).write.mode("append").parquet(self.positions)
        batch.unpersist()

    def read(self) -> DataFrame | None:
        """Result rows of all batches that were stored whole (None before the first)."""
        commits = stored_rows(self.spark, self.positions)
        if commits is None:
            return None
        return self.spark.read.parquet(self.results).join(commits.select(COMMIT).distinct(), COMMIT, "left_semi").drop(COMMIT)


def queue_offsets(table: CommittedTable, topic: str, partitions: int) -> dict[str, dict[int, int]]:
    """Where to start reading a topic, for ``sources.queues.kafka_reader(offsets=...)``.

    Partitions without stored results start at their first record.
    """
    stored = table.next_positions()
    found = {} if stored is None else {row[0]: row[1] for row in stored.collect()}  # one row a partition
    return {topic: {part: found.get(part, EARLIEST) for part in range(partitions)}}
