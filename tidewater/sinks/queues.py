"""Publishing records to Kafka topics.

The Kafka connector is not bundled with PySpark; these helpers shape the
records (``topic``, ``key``, ``value`` strings) and writer options so a
deployment with the connector publishes with ``write_kafka``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_topic_records(df: DataFrame, topic: Column | str, value: Column | str,
                     key: Column | str | None = None) -> DataFrame:
    """Rows as Kafka records with string ``topic``, ``key`` and ``value``."""
    def col(c):
        return F.col(c) if isinstance(c, str) else c
    cols = [col(topic).cast("string").alias("topic"), col(value).cast("string").alias("value")]
    if key is not None:
        cols.append(col(key).cast("string").alias("key"))
    return df.select(*cols)


def kafka_writer_options(bootstrap: str) -> dict[str, str]:
    """Writer options; the topic comes from each record's ``topic`` column."""
    return {"kafka.bootstrap.servers": bootstrap}


def write_kafka(records: DataFrame, bootstrap: str) -> None:
    """Publish a batch of records (from ``to_topic_records``)."""
    records.write.format("kafka").options(**kafka_writer_options(bootstrap)).save()
