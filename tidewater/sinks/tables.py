"""Keyed result tables on plain Parquet, for streaming jobs.

Every batch appends its rows, and readers pick the current row of each key with
one aggregate.  Nothing stored is ever changed or deleted, so a batch that is
written again after a restart, also in part, changes no result: its rows are
equal, and counts are taken once for each batch of a stream.  A stream that
starts anew with another checkpoint goes on with the same table.

Small batches add up to many files.  To merge them, write :meth:`KeyedTable.read`
to a table under another root now and then, and point the job there.
"""

from __future__ import annotations

import os
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER, BATCH, SNAPSHOT, PART = "_order", "_batch", "_snapshot", "_part"


def stored_rows(spark: SparkSession, root: str) -> DataFrame | None:
    """All rows written under ``root``, or None when no write has ended there yet."""
    done = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(root, "_SUCCESS"))
    if not done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
        return None
    return spark.read.parquet(root)


class KeyedTable:
    """A Parquet table with a primary key, optionally stored in partitions of one column."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], partition_col: str | None = None):
        self.spark = spark
        self.root = root
        self.keys = list(keys)
        self.partition_col = partition_col

    def append(self, df: DataFrame) -> None:
        writer = df
        if self.partition_col:  # a copy of the column as text, so that the column itself keeps its type and nulls
            writer = df.withColumn(PART, F.concat(F.lit("="), F.col(self.partition_col).cast("string")))
        writer = writer.write.mode("append")
        (writer.partitionBy(PART) if self.partition_col else writer).parquet(self.root)

    def _current(self, rows: DataFrame) -> DataFrame:
        columns = [c for c in rows.columns if c not in (ORDER, BATCH, SNAPSHOT, PART)]
        others = [c for c in columns if c not in self.keys]
        if SNAPSHOT in rows.columns:
            last = rows.select(F.max(SNAPSHOT)).scalar()
            return rows.where((F.col(SNAPSHOT) == last) & F.col(BATCH)).select(*columns)
        if BATCH in rows.columns:
            once = rows.groupBy(*self.keys, BATCH).agg(*[F.max(c).alias(c) for c in others])
            return once.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in others]).select(*columns)
        # A constant keeps the struct valid in tables that have keys only.
        kept = rows.groupBy(*self.keys).agg(F.max_by(F.struct(F.lit(1).alias(BATCH), *others), ORDER).alias("_kept"))
        return kept.select(*[c if c in self.keys else F.col("_kept")[c].alias(c) for c in columns])

    def read(self) -> DataFrame | None:
        """Current contents, or None when nothing was written yet."""
        rows = stored_rows(self.spark, self.root)
        return None if rows is None else self._current(rows)

    def read_partitions(self, values: Sequence) -> DataFrame | None:
        """Current contents of the given partition values only (None when nothing was written yet).

        Other partitions are not read if the partition column is part of the key;
        else a key's newest row may lie in any of them.
        """
        rows = stored_rows(self.spark, self.root)
        if rows is None:
            return None
        if self.partition_col in self.keys:
            rows = rows.where(F.col(PART).isin([f"={value}" for value in values]))
        return self._current(rows).where(F.col(self.partition_col).isin(list(values)))


def upsert_table(table: KeyedTable, df: DataFrame, batch_id: int) -> None:
    """Insert or replace rows by key (later batches win), also when a row moves to another partition."""
    table.append(df.dropDuplicates(table.keys).withColumn(ORDER, F.lit(time.time_ns())))


def upsert_newest(table: KeyedTable, df: DataFrame, batch_id: int, column: str) -> None:
    """Insert or replace rows by key unless the stored row has a larger ``column``, as redelivered changes do."""
    table.append(df.withColumn(ORDER, F.struct(column)))


def append_once(table: KeyedTable, df: DataFrame, batch_id: int) -> None:
    """Insert rows whose key is not stored yet; stored rows are never replaced."""
    table.append(df.dropDuplicates(table.keys).withColumn(ORDER, F.lit(-time.time_ns())))


def add_members(table: KeyedTable, df: DataFrame, batch_id: int) -> None:
    """Idempotent insert into named sets: the table's keys are (set name, member)."""
    append_once(table, df.select(*table.keys, *[c for c in df.columns if c not in table.keys]), batch_id)


def upsert_documents(table: KeyedTable, docs: DataFrame, batch_id: int) -> None:
    """Index documents: a repeated id replaces the stored document."""
    upsert_table(table, docs, batch_id)


def increment_counters(table: KeyedTable, counts: DataFrame, batch_id: int, value_col: str = "n") -> None:
    """Add a batch's counts to stored counters keyed by the table's keys.

    A batch counts once for each stream and number.  Outside a stream, callers number their batches themselves.
    """
    stream = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""
    sums = counts.groupBy(*table.keys).agg(F.sum(value_col).cast("long").alias(value_col))
    table.append(sums.withColumn(BATCH, F.lit(f"{stream}/{batch_id}")))


def publish_hash(table: KeyedTable, df: DataFrame, batch_id: int, key: str, field: str, value: str) -> None:
    """Overwrite fields of named hashes: rows (key, field, value), upserted on (key, field)."""
    entries = df.select(F.col(key).alias("key"), F.col(field).alias("field"),
                        F.col(value).cast("string").alias("value"))
    upsert_table(table, entries, batch_id)


def replace_snapshot(table: KeyedTable, df: DataFrame, batch_id: int) -> None:
    """Make this batch the table's whole contents; an empty batch leaves none.

    A row that is none of the contents marks every snapshot, so that an empty one can be told from no new one.
    """
    mark = table.spark.range(1).select(F.lit(False).alias(BATCH))
    rows = df.withColumn(BATCH, F.lit(True)).unionByName(mark, allowMissingColumns=True)
    table.append(rows.withColumn(SNAPSHOT, F.lit(time.time_ns())))
