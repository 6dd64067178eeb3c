"""Writers for batch results and micro-batches.

Keyed tables are plain Parquet folders that batches append to; readers take
the current row of each key.  A micro-batch that is written again after a
restart changes nothing, so use them from ``foreachBatch``.
"""

from tidewater.sinks.tables import (KeyedTable, add_members, append_once, increment_counters,
                                    publish_hash, replace_snapshot, upsert_documents, upsert_table)
from tidewater.sinks.text import archive_logs, print_rows, write_lines, write_text
from tidewater.sinks.queues import kafka_writer_options, to_topic_records, write_kafka

__all__ = ["KeyedTable", "add_members", "append_once", "increment_counters", "publish_hash",
           "replace_snapshot", "upsert_documents", "upsert_table", "archive_logs", "print_rows",
           "write_lines", "write_text", "kafka_writer_options", "to_topic_records", "write_kafka"]
