"""Diagnostics of broker traffic and of the raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.text import is_valid_utf8
from gaugeline.operators.dedupe import repeated_candidates
from gaugeline.functions.time import window_end, window_start
from gaugeline.operators.unpack import check_records



def topic_traffic(messages: DataFrame) -> DataFrame:
    """Per exact topic: messages, null payloads, payload bytes, first/last arrival."""
    return messages.groupBy("topic").agg(
        F.count("*").alias("messages"),
        F.count(F.when(F.col("payload").isNull(), 1)).alias("null_payloads"),
        F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).cast("long").alias("payload_bytes"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Messages (topic and payload bytes) delivered two or more times."""
    present = messages.where(F.col("payload").isNotNull())
    return (
        repeated_candidates(present, ["topic", "payload"])
        .groupBy("topic", "payload")
        .agg(
            F.count("*").alias("deliveries"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("deliveries") >= 2)
    )


def invalid_text_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload bytes are not well-formed UTF-8."""
    return messages.where(F.col("payload").isNotNull() & ~is_valid_utf8("payload"))


def resent_records(records: DataFrame) -> DataFrame:
    """Payload texts logged two or more times, identified by their first record."""
    first = F.min(F.struct("partition", "offset")).alias("_first")
    present = records.where(F.col("payload").isNotNull())
    return (
        repeated_candidates(present, ["payload"])
        .groupBy("payload")
        .agg(
            first,
            F.count("*").alias("copies"),
            F.min("record_ts").alias("first_record_ts"),
            F.max("record_ts").alias("last_record_ts"),
        )
        .where(F.col("copies") >= 2)
        .select(
            F.col("_first.partition").alias("partition"),
            F.col("_first.offset").alias("offset"),
            "copies",
            "first_record_ts",
            "last_record_ts",
        )
    )


def records_per_window(records: DataFrame, seconds: int = 30) -> DataFrame:
    """Ingest load per window of record time: records, null payloads, bytes."""
    return (
        records.groupBy(window_start("record_ts", seconds).alias("window_start"))
        .agg(
            F.count("*").alias("records"),
            F.count(F.when(F.col("payload").isNull(), 1)).alias("null_payloads"),
            F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).cast("long").alias("payload_bytes"),
        )
        .select(
            "window_start",
            window_end("window_start", seconds).alias("timestamp"),
            "records",
            "null_payloads",
            "payload_bytes",
        )
    )


def ingest_quality(records: DataFrame) -> DataFrame:
    """Per log partition: accepted, empty and rejected records and readings."""
    checked = check_records(records)
    accepted = F.col("_accepted")
    size = F.size("_elements")
    return checked.groupBy("partition").agg(
        F.count("*").alias("records"),
        F.count(F.when(accepted, 1)).alias("accepted"),
        F.count(F.when(accepted & (size == 0), 1)).alias("empty"),
        F.count(F.when(~accepted, 1)).alias("rejected"),
        F.coalesce(F.sum(F.when(accepted, size)), F.lit(0)).cast("long").alias("readings"),
    )
