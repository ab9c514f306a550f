"""Readers with declared schemas, and sinks that survive retries."""

from gaugeline.sources.sinks import (
    append_batches_once,
    append_table,
    batch_ids,
    keep_highest,
    merge_current,
    read_current,
    read_or_empty,
    write_batch_once,
    write_table,
)
from gaugeline.sources.tables import (
    read_declared,
    read_device_messages,
    read_events,
    read_raw_records,
    read_readings,
    read_tier1_updates,
    stream_declared,
    table_path,
)

__all__ = [
    "append_batches_once",
    "append_table",
    "batch_ids",
    "keep_highest",
    "merge_current",
    "read_current",
    "read_or_empty",
    "read_declared",
    "read_device_messages",
    "read_events",
    "read_raw_records",
    "read_readings",
    "read_tier1_updates",
    "stream_declared",
    "table_path",
    "write_batch_once",
    "write_table",
]
