"""Kafka topics as sources and sinks.

Spark's Kafka connector (``format("kafka")``) yields rows of ``key, value
(binary), topic, partition, offset, timestamp, timestampType``. These
functions map such rows to the pipeline's shapes and back, so every job here
runs unchanged on a Kafka-fed session. The connector jar must be on the
classpath; the mapping functions themselves need no broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.functions.text import repair_utf8

#: Timestamps in published JSON: UTC with microseconds and an offset.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def records_from_kafka(rows: DataFrame) -> DataFrame:
    """Kafka rows of the raw metrics topic -> raw records. Key and value are
    decoded as UTF-8 with invalid bytes replaced; the record time is the
    Kafka timestamp."""
    return rows.select(
        repair_utf8("key").alias("key"),
        repair_utf8("value").alias("payload"),
        F.col("timestamp").alias("record_ts"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
    )


def records_to_kafka(records: DataFrame) -> DataFrame:
    """Raw records -> Kafka rows: the device key and the payload as they are.
    The broker gives each row its partition, offset and time."""
    return records.select("key", F.col("payload").alias("value"))


def read_kafka_records(
    spark: SparkSession, bootstrap: str, topic: str, *, stream: bool = True, starting: str = "earliest"
) -> DataFrame:
    """Raw records from a Kafka topic, as a stream or as a bounded batch."""
    reader = spark.readStream if stream else spark.read
    rows = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return records_from_kafka(rows)


def updates_to_kafka(updates: DataFrame) -> DataFrame:
    """Tier-1 updates -> Kafka rows: the key names the series window, the
    value carries the whole update; both are JSON text."""
    key = F.to_json(F.struct("deviceId", "metric", "window_start"), JSON_OPTIONS)
    value = F.to_json(F.struct(*schemas.TIER1_UPDATE_COLUMNS), JSON_OPTIONS)
    return updates.select(key.alias("key"), value.alias("value"))


def updates_from_kafka(rows: DataFrame) -> DataFrame:
    """Kafka rows written by :func:`updates_to_kafka` -> tier-1 updates."""
    parsed = F.from_json(F.col("value").cast("string"), schemas.TIER1_UPDATE, JSON_OPTIONS)
    return rows.select(parsed.alias("_u")).select("_u.*")


def rollups_to_kafka(rollups: DataFrame) -> DataFrame:
    """Tier-2 means -> Kafka rows, keyed by series window like the updates."""
    key = F.to_json(F.struct("deviceId", "metric", "window_start"), JSON_OPTIONS)
    value = F.to_json(F.struct(*schemas.TIER2_MEAN.names), JSON_OPTIONS)
    return rollups.select(key.alias("key"), value.alias("value"))


def rollups_from_kafka(rows: DataFrame) -> DataFrame:
    """Kafka rows written by :func:`rollups_to_kafka` -> tier-2 means."""
    parsed = F.from_json(F.col("value").cast("string"), schemas.TIER2_MEAN, JSON_OPTIONS)
    return rows.select(parsed.alias("_r")).select("_r.*")


def means_to_messages(means: DataFrame, topic: str) -> DataFrame:
    """Window means of either tier -> messages that hold one reading each, as
    devices send them, for consumers that unpack readings.

    The key is JSON text of series and window, so no two windows share one,
    whatever dashes their names hold. ``deviceId, metric, timestamp, mean``
    repeat what the message says.
    """
    key = F.to_json(F.struct("deviceId", "metric", "window_start"), JSON_OPTIONS)
    value = F.to_json(F.struct("deviceId", "metric", "timestamp", "value"), JSON_OPTIONS)
    return means.select(
        F.lit(topic).alias("topic"), key.alias("key"), value.alias("value"),
        "deviceId", "metric", "timestamp", F.col("value").alias("mean"),
    )


def write_updates_kafka(updates: DataFrame, bootstrap: str, topic: str) -> None:
    """Publish a batch of tier-1 updates to a Kafka topic."""
    write_kafka(updates_to_kafka(updates), bootstrap, topic)


def write_kafka(rows: DataFrame, bootstrap: str, topic: str) -> None:
    """Publish a batch of Kafka rows, as the functions above make them."""
    (
        rows.write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("topic", topic)
        .save()
    )
