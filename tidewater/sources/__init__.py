"""Readers for tables, text files, streams and message queues."""

from tidewater.sources.files import (from_rows, read_documents, read_table, read_tables, read_text,
                                     register_tables, replay_files)
from tidewater.sources.queues import kafka_reader, read_socket, replay_batches

__all__ = ["from_rows", "read_documents", "register_tables", "read_table", "read_tables", "read_text", "replay_files",
           "kafka_reader", "read_socket", "replay_batches"]
