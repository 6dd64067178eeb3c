"""Unbounded sources: Kafka topics, sockets and replayed batches.

The Kafka connector jar is not bundled with PySpark; these helpers build the
reader so that deployments which ship the connector get the documented
options (subscribe or assign, starting offsets, string key/value).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_options(bootstrap: str, topics: list[str] | None = None,
                  offsets: dict[str, dict[int, int]] | None = None,
                  start: str = "latest", max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Reader options for a Kafka source.

    ``offsets`` maps topic -> partition -> first offset to read and switches the
    reader to ``assign`` mode, resuming exactly where a previous run stopped.
    """
    opts = {"kafka.bootstrap.servers": bootstrap}
    if offsets:
        opts["assign"] = json.dumps({t: sorted(int(p) for p in parts) for t, parts in offsets.items()})
        opts["startingOffsets"] = json.dumps(
            {t: {str(p): int(o) for p, o in parts.items()} for t, parts in offsets.items()})
    else:
        if not topics:
            raise ValueError("either topics or offsets is required")
        opts["subscribe"] = ",".join(topics)
        opts["startingOffsets"] = start
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def kafka_reader(spark: SparkSession, bootstrap: str, topics: list[str] | None = None,
                 offsets: dict[str, dict[int, int]] | None = None, start: str | None = None,
                 stream: bool = True) -> DataFrame:
    """Kafka records as ``topic, partition, offset, timestamp, key, value`` strings.

    A stream starts at the latest records by default, a batch at the earliest.
    Records that expired before they were read fail the query.
    """
    start = start or ("latest" if stream else "earliest")
    reader = spark.readStream if stream else spark.read
    df = reader.format("kafka").options(**kafka_options(bootstrap, topics, offsets, start)).load()
    return df.select("topic", "partition", "offset", "timestamp",
                     F.col("key").cast("string").alias("key"),
                     F.col("value").cast("string").alias("value"))


def socket_options(host: str, port: int) -> dict[str, str]:
    """Options of Spark's newline-delimited text socket source."""
    return {"host": host, "port": str(port)}


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a text socket as a stream (for demos; it keeps no offsets)."""
    return spark.readStream.format("socket").options(**socket_options(host, port)).load()


def replay_batches(spark: SparkSession, folder: str, schema, fmt: str = "parquet") -> DataFrame:
    """Each file dropped into ``folder`` becomes exactly one micro-batch."""
    return (spark.readStream.format(fmt).schema(schema)
            .option("maxFilesPerTrigger", "1").load(folder))
