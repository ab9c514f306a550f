"""Ingest jobs: broker messages through the bridge into the raw log, and the
raw log into validated readings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.functions.validity import is_valid_reading
from gaugeline.operators import fields, ingest, profiles, salvage, traffic, unpack, windows
from gaugeline.session import run_dir
from gaugeline.sources.kafka import records_to_kafka
from gaugeline.sources.sinks import append_table, read_or_empty, write_table
from gaugeline.sources.tables import read_device_messages, read_raw_records, read_readings, spread_over_slots

_RAW_COLUMNS = [f.name for f in schemas.RAW_RECORD.fields]
_READING_COLUMNS = [f.name for f in schemas.READING.fields]


def topic_selection(spark: SparkSession, folder: str, topic: str = ingest.METRICS_TOPIC) -> DataFrame:
    """Landed messages published on exactly the subscribed topic."""
    return ingest.select_topic(read_device_messages(spark, folder), topic)


def message_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed message as an unvalidated raw text record."""
    return ingest.message_records(read_device_messages(spark, folder))


def bridge_to_log(messages: DataFrame, raw_log: str) -> DataFrame:
    """Append the subscribed topic's messages to the raw log as text records;
    return the log as read back."""
    append_table(ingest.bridge_records(messages), raw_log)
    return messages.sparkSession.read.schema("key string, payload string, record_ts timestamp").parquet(raw_log)


def bridge_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The bridge as a batch job: metrics-topic messages into a new raw log."""
    out = run_dir(spark, "bridge_ingest")
    return bridge_to_log(read_device_messages(spark, folder), os.path.join(out, "raw_log"))


def raw_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The raw metrics log, read with its declared record schema."""
    return read_raw_records(spark, folder).select(*_RAW_COLUMNS)


def raw_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Append the raw records to a new raw log folder and read them back."""
    log = os.path.join(run_dir(spark, "raw_sink"), "raw_log")
    append_table(read_raw_records(spark, folder).select(*_RAW_COLUMNS), log)
    return spark.read.schema(schemas.RAW_RECORD).parquet(log)


def topic_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact topic: messages, null payloads, bytes, first/last arrival."""
    return traffic.topic_traffic(read_device_messages(spark, folder))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Messages delivered more than once."""
    return traffic.duplicate_deliveries(read_device_messages(spark, folder))


def invalid_text_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose payload is not valid UTF-8."""
    return traffic.invalid_text_messages(read_device_messages(spark, folder))


def resent_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records whose payload text was logged more than once."""
    return traffic.resent_records(read_raw_records(spark, folder))


def records_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records and payload bytes per 30 s window of record time."""
    return traffic.records_per_window(read_raw_records(spark, folder), 30)


def ingest_quality_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted, empty and rejected records and readings per log partition."""
    return traffic.ingest_quality(spread_over_slots(read_raw_records(spark, folder)))


def unpack_to_tables(
    records: DataFrame, out: str, on_error: str = "quarantine", position=("partition", "offset")
) -> DataFrame:
    """Unpack raw records in one pass into ``<out>/unpacked``: readings under
    ``stage=readings`` and rejected records under ``stage=quarantine``.
    Returns the readings as read back, so later stages scan compact parquet
    instead of parsing JSON again. With ``on_error="fail"`` nothing is
    written and the returned readings stop the job at the first rejected
    record."""
    if on_error == "fail":
        readings, _ = unpack.unpack_records(records, on_error="fail", position=position)
        return readings
    if on_error != "quarantine":
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    path = os.path.join(out, "unpacked")
    write_table(unpack.split_records(spread_over_slots(records), position), path, partition_by=["stage"])
    return unpacked_readings(records.sparkSession, out, position)


def unpacked_readings(spark: SparkSession, out: str, position=("partition", "offset")) -> DataFrame:
    """The readings that :func:`unpack_to_tables` wrote to ``out``."""
    columns = ["deviceId", "metric", "timestamp", "value", "record_ts", *position, "pos"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.READING.fields if f.name in columns)
    return read_or_empty(spark, os.path.join(out, "unpacked", "stage=readings"), schema).select(*columns)


def quarantine_path(out: str) -> str:
    """Where :func:`unpack_to_tables` puts the rejected records."""
    return os.path.join(out, "unpacked", "stage=quarantine")


def unpack_measures(spark: SparkSession, folder: str, on_error: str = "quarantine") -> DataFrame:
    """Raw records to one validated reading per array element; malformed
    messages are quarantined whole (or, with ``on_error="fail"``, stop the job)."""
    out = run_dir(spark, "unpack_measures")
    readings = unpack_to_tables(read_raw_records(spark, folder), out, on_error)
    return readings.select(*_READING_COLUMNS)


def quarantine_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The raw records whose payload cannot be unpacked, written aside."""
    out = run_dir(spark, "quarantine_messages")
    unpack_to_tables(read_raw_records(spark, folder), out)
    return read_or_empty(spark, quarantine_path(out), "partition int, offset bigint, record_ts timestamp, payload string")


def message_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Landed messages to validated readings: topic, UTF-8 repair, unpack."""
    out = run_dir(spark, "message_measures")
    records = ingest.message_records(ingest.select_topic(read_device_messages(spark, folder)))
    readings = unpack_to_tables(records, out, position=())
    return readings.select("deviceId", "metric", "timestamp", "value", "record_ts", "pos")


def message_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: how long readings take from device time to broker arrival,
    over the metrics-topic messages that unpack (one row per delivery, so a
    redelivery counts with its own, later arrival)."""
    out = run_dir(spark, "message_arrival_delay")
    records = ingest.message_records(ingest.select_topic(read_device_messages(spark, folder)))
    readings = unpack_to_tables(records, out, position=())
    return profiles.arrival_delay(readings)


def pack_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings as outbound broker messages, one JSON array per device
    and 5 s interval, written to an outbound folder."""
    outbound = os.path.join(run_dir(spark, "pack_measures"), "outbound")
    valid = read_readings(spark, folder).where(is_valid_reading())
    write_table(unpack.pack_measures(valid, 5), outbound)
    return spark.read.schema(
        "deviceId string, window_start timestamp, topic string, payload string, measures bigint"
    ).parquet(outbound)


def readings_from_payloads(messages: DataFrame) -> DataFrame:
    """Unpack the ``payload`` text of packed messages (for round trips)."""
    readings, _ = unpack.unpack_records(
        messages.withColumn("record_ts", F.lit(None).cast("timestamp")), position=()
    )
    return readings.select("deviceId", "metric", "timestamp", "value")


def quarantine_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected raw records counted per log partition and rejection reason."""
    return unpack.quarantine_reasons(spread_over_slots(read_raw_records(spark, folder)))


def salvage_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The good readings of rejected records, so that one bad element or a
    cut-off message does not cost a device its whole backlog."""
    return salvage.salvage_readings(spread_over_slots(read_raw_records(spark, folder)))


def publish_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics topic's messages as unkeyed rows for the broker's raw topic,
    written to an outbound folder in the shape a Kafka sink takes."""
    outbound = os.path.join(run_dir(spark, "publish_raw_records"), "outbound")
    rows = records_to_kafka(ingest.bridge_records(read_device_messages(spark, folder)))
    as_bytes = [F.col(c).cast("binary").alias(c) for c in ("key", "value")]
    write_table(rows.select(F.lit(ingest.RAW_TOPIC).alias("topic"), *as_bytes), outbound)
    return spark.read.schema("topic string, key binary, value binary").parquet(outbound)


def backlog_restored_means(spark: SparkSession, folder: str) -> DataFrame:
    """30 s means by the time of measurement, which a backlog's record time and
    a wrong device clock both hide: a record's newest reading is as old as the
    record, and the others precede it as their timestamps do."""
    readings = unpack_to_tables(read_raw_records(spark, folder), run_dir(spark, "backlog_restored_means"))
    return windows.tier1_means(windows.with_measured_time(readings), time_col="measured")


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """JSON fields and value types that devices send, and since when, to notice
    a changed format before it stops the aggregator."""
    return fields.field_profile(spread_over_slots(read_raw_records(spark, folder)))
