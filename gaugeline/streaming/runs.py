"""Streaming jobs run over a folder of landed tables until it is drained.

Each function starts the job with an ``availableNow`` trigger on the table's
file, waits for it, and returns what the job's sink holds. Pointed at a
landing folder with a processing-time trigger, the same ``start_*`` calls run
continuously.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugeline import schemas
from gaugeline.session import run_dir
from gaugeline.sources.sinks import read_or_empty
from gaugeline.sources.tables import check_files, stream_declared, table_path
from gaugeline.streaming import jobs

DRAIN = {"availableNow": True}
TIER1_COLUMNS = ["deviceId", "metric", "window_start", "timestamp", "value", "count"]


def stream_table(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """Stream table ``name`` of a folder of tables, bound to its schema."""
    check_files(spark, table_path(folder, name), schema)
    # A pattern that matches only this name reads a single file and a folder of
    # files alike; a plain path would have to be a folder.
    return stream_declared(spark, os.path.join(folder, f"{name}.parque[t]"), schema)


def drain(query: StreamingQuery) -> None:
    """Wait for a drained stream to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def bridge_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The bridge as a stream: metrics-topic messages into the raw log."""
    out = run_dir(spark, "bridge_ingest_stream")
    raw_log = os.path.join(out, "raw_log")
    messages = stream_table(spark, folder, "device_messages", schemas.DEVICE_MESSAGE)
    drain(jobs.start_bridge(messages, raw_log, os.path.join(out, "checkpoint"), DRAIN))
    return read_or_empty(spark, raw_log, "key string, payload string, record_ts timestamp")


def deduplicated_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The bridge as a stream that copies each message once, although the
    broker delivers some repeatedly, so that no reading counts twice."""
    out = run_dir(spark, "deduplicated_ingest_stream")
    messages = stream_table(spark, folder, "device_messages", schemas.DEVICE_MESSAGE)
    drain(jobs.start_deduplicated_bridge(messages, out, os.path.join(out, "checkpoint"), DRAIN))
    raw_log = os.path.join(out, "raw_log")
    return read_or_empty(spark, raw_log, "key string, payload string, record_ts timestamp").drop("batch_id")


def unpack_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records unpacked continuously; rejects quarantined whole."""
    out = run_dir(spark, "unpack_stream")
    readings = os.path.join(out, "readings")
    records = stream_table(spark, folder, "metric_records", schemas.RAW_RECORD)
    drain(
        jobs.start_unpack(records, readings, os.path.join(out, "quarantine"), os.path.join(out, "checkpoint"), DRAIN)
    )
    return read_or_empty(spark, readings, schemas.READING).select(*[f.name for f in schemas.READING.fields])


def running_means_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Revised 30 s means per micro-batch with every window kept open; the
    current table after the stream drains."""
    out = run_dir(spark, "running_means_stream")
    readings = stream_table(spark, folder, "readings", schemas.READING)
    drain(
        jobs.start_tier1_from_readings(
            readings, out, os.path.join(out, "checkpoint"), DRAIN, grace_seconds=None
        )
    )
    return jobs.current_tier1(spark, out).select(*TIER1_COLUMNS)


def late_data_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Readings stream into 30 s windows with 30 s grace; late readings of
    closed windows are dropped."""
    out = run_dir(spark, "late_data_stream")
    readings = stream_table(spark, folder, "readings", schemas.READING)
    drain(jobs.start_tier1_from_readings(readings, out, os.path.join(out, "checkpoint"), DRAIN, grace_seconds=30))
    return jobs.current_tier1(spark, out).select(*TIER1_COLUMNS)


def unpacked_tier1(spark: SparkSession, folder: str, out: str, *, window_seconds: int = 30, grace_seconds: int = 30) -> str:
    """Drain the raw log through two linked streams: unpack (readings and
    quarantine, one parse per record) and tier 1 following the readings log.
    Returns the tier-1 output folder."""
    records = stream_table(spark, folder, "metric_records", schemas.RAW_RECORD)
    readings_log = os.path.join(out, "readings")
    drain(
        jobs.start_unpack(
            records, readings_log, os.path.join(out, "quarantine"), os.path.join(out, "checkpoint-unpack"), DRAIN
        )
    )
    tier1_out = os.path.join(out, "tier1")
    drain(
        jobs.start_tier1_from_readings(
            jobs.readings_log_stream(spark, readings_log),
            tier1_out,
            os.path.join(out, "checkpoint-tier1"),
            DRAIN,
            window_seconds=window_seconds,
            grace_seconds=grace_seconds,
        )
    )
    return tier1_out


def tier1_aggregation_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Tier 1 continuously from the raw log (30 s windows, 30 s grace), with
    rejected records quarantined."""
    out = run_dir(spark, "tier1_aggregation_stream")
    return jobs.current_tier1(spark, unpacked_tier1(spark, folder, out)).select(*TIER1_COLUMNS)


def open_windows_at_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Unfinished means that the tier-1 stream still holds once it has stopped,
    to check them or hand them over before an upgrade."""
    tier1_out = unpacked_tier1(spark, folder, run_dir(spark, "open_windows_at_stop"))
    return jobs.open_windows(spark, tier1_out).select(*TIER1_COLUMNS)


def tier2_aggregation_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Tier 2 continuously from the published tier-1 update log."""
    out = run_dir(spark, "tier2_aggregation_stream")
    update_stream = stream_table(spark, folder, "tier1_updates", schemas.TIER1_UPDATE)
    drain(jobs.start_tier2(update_stream, out, os.path.join(out, "checkpoint"), DRAIN))
    return jobs.current_tier2(spark, out)


def aggregator_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """The aggregator as linked streaming queries: unpack, tier 1 publishing
    its update log, tier 2 following that log. Each keeps its own checkpoint.
    Only tier 1 drops late data, by each log partition's own clock."""
    out = run_dir(spark, "aggregator_cascade")
    tier1_out = unpacked_tier1(spark, folder, out)
    update_stream = jobs.update_log_stream(spark, os.path.join(tier1_out, "updates"))
    tier2_out = os.path.join(out, "tier2")
    drain(jobs.start_tier2(update_stream, tier2_out, os.path.join(out, "checkpoint-tier2"), DRAIN, grace_seconds=None))
    return jobs.current_tier2(spark, tier2_out)


def result_tap(spark: SparkSession, folder: str) -> DataFrame:
    """Tier-1 updates passed through unchanged while counted; the totals."""
    out = run_dir(spark, "result_tap")
    tap = os.path.join(out, "tap")
    update_stream = stream_table(spark, folder, "tier1_updates", schemas.TIER1_UPDATE)
    drain(
        jobs.start_result_tap(update_stream, os.path.join(out, "passed"), tap, os.path.join(out, "checkpoint"), DRAIN)
    )
    return jobs.tap_totals(spark, tap)


def hourly_daily_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The long configuration as a streaming cascade: hourly means with 90 s
    grace from the raw log, rolled up into UTC-day means."""
    out = run_dir(spark, "hourly_daily_stream")
    tier1_out = unpacked_tier1(spark, folder, out, window_seconds=3600, grace_seconds=90)
    update_stream = jobs.update_log_stream(spark, os.path.join(tier1_out, "updates"))
    daily_out = os.path.join(out, "daily")
    drain(
        jobs.start_tier2(
            update_stream, daily_out, os.path.join(out, "checkpoint-daily"), DRAIN,
            window_seconds=86400, grace_seconds=None,
        )
    )
    return jobs.current_tier2(spark, daily_out).withColumnRenamed("windows", "hours")
