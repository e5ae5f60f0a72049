"""Reading topic tables, the item table and supplier quotes; writing topics."""

from shopflow.sources.topics import (
    TOPIC_TABLES,
    read_messages,
    read_topic_table,
    stream_topic_table,
    dedup_by_seq,
)
from shopflow.sources.catalog import read_items, read_items_jdbc, write_items_jdbc, read_quotes
from shopflow.sources.sinks import append_topic_records, read_topic_storage, write_versioned, read_latest_version

__all__ = [
    "TOPIC_TABLES", "read_messages", "read_topic_table", "stream_topic_table", "dedup_by_seq",
    "read_items", "read_items_jdbc", "write_items_jdbc", "read_quotes",
    "append_topic_records", "read_topic_storage", "write_versioned", "read_latest_version",
]
