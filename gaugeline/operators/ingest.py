"""The bridge's data work: landed broker messages to raw log records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.text import repair_utf8

#: The topic devices publish readings on.
METRICS_TOPIC = "topics/metrics"
#: The broker topic that the bridge copies them to.
RAW_TOPIC = "metrics"


def select_topic(messages: DataFrame, topic: str = METRICS_TOPIC) -> DataFrame:
    """Messages published on exactly ``topic`` (byte-for-byte comparison)."""
    return messages.where(F.col("topic") == F.lit(topic))


def message_records(messages: DataFrame) -> DataFrame:
    """Every message as a raw text record: topic, null key, payload decoded as
    UTF-8 with invalid bytes replaced, and arrival time as record time."""
    return messages.select(
        "topic",
        F.lit(None).cast("string").alias("key"),
        repair_utf8("payload").alias("payload"),
        F.col("received_at").alias("record_ts"),
    )


def bridge_records(messages: DataFrame, topic: str = METRICS_TOPIC) -> DataFrame:
    """What the bridge appends to the raw log for the subscribed topic."""
    return message_records(select_topic(messages, topic)).select("key", "payload", "record_ts")
