"""Bounded sources: Parquet tables, text files, in-memory rows.

Tables are read lazily; column selection and filters applied by the jobs
reach the Parquet scan through Catalyst (``ReadSchema`` / ``PushedFilters``).
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (a Parquet file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


# Session setting: when a positive number, rows are spread over that many
# partitions right after the scan.  Meant for inputs that arrive as a few
# large unsplittable files (one Parquet row group is one scan task); it costs
# a shuffle of the scanned columns, so inputs made of many files leave it unset.
SCAN_REBALANCE_CONF = "tidewater.scan.rebalance"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of a data folder.

    Days and hours of all jobs are those of UTC, so this sets the session's time zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.read.parquet(table_path(data_dir, name))
    parts = int(spark.conf.get(SCAN_REBALANCE_CONF, "0") or 0)
    return df.repartition(parts) if parts > 0 else df


def read_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Scan several tables at once, keyed by name."""
    return {n: read_table(spark, data_dir, n) for n in names}


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file or folder as a single ``value`` column."""
    return spark.read.text(path)


def replay_files(spark: SparkSession, path: str, schema: StructType | None = None,
                 fmt: str = "text", max_files_per_trigger: int | None = None) -> DataFrame:
    """A bounded folder consumed as a stream.

    Run it with ``trigger(availableNow=True)``; with ``max_files_per_trigger=1``
    each file becomes its own micro-batch, which replays a queue of datasets.
    """
    reader = spark.readStream.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def from_rows(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """An in-memory collection as a DataFrame (small inputs and tests only)."""
    return spark.createDataFrame(rows, schema)


def register_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Register tables of a data folder as temporary views under their names, for ``spark.sql``."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def read_documents(spark: SparkSession, data_dir: str, index: str, id_col: str,
                   doc_type: str = "_doc") -> DataFrame:
    """Stored documents of an index table with their metadata ``_index, _type, _id``."""
    from pyspark.sql import functions as F

    docs = read_table(spark, data_dir, index)
    return docs.select("*", F.lit(index).alias("_index"), F.lit(doc_type).alias("_type"),
                       F.col(id_col).cast("string").alias("_id"))
