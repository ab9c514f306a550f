"""Kafka row mapping, on DataFrames shaped like the Kafka connector's rows."""

import os

from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.operators.windows import rollup_means, tier1_means
from gaugeline.sources import kafka
from gaugeline.sources.tables import read_raw_records, read_readings, read_tier1_updates


def test_records_from_kafka_rows(spark, data_dir):
    raw = read_raw_records(spark, os.path.join(data_dir, "odd"))
    rows = raw.select(
        F.col("key").cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
        F.lit("metrics").alias("topic"),
        "partition",
        "offset",
        F.col("record_ts").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    back = kafka.records_from_kafka(rows)
    cols = [f.name for f in schemas.RAW_RECORD.fields]
    assert back.select(*cols).exceptAll(raw.select(*cols)).count() == 0
    assert raw.select(*cols).exceptAll(back.select(*cols)).count() == 0


def test_updates_round_trip_through_kafka_rows(spark, data_dir):
    log = read_tier1_updates(spark, os.path.join(data_dir, "odd"))
    back = kafka.updates_from_kafka(kafka.updates_to_kafka(log))
    cols = schemas.TIER1_UPDATE_COLUMNS
    assert back.select(*cols).exceptAll(log.select(*cols)).count() == 0
    assert log.select(*cols).exceptAll(back.select(*cols)).count() == 0
    key = kafka.updates_to_kafka(log).select("key").first()[0]
    assert key.startswith('{"deviceId":') and key.endswith('Z"}')


def test_raw_records_keep_key_and_payload(spark, data_dir):
    raw = read_raw_records(spark, os.path.join(data_dir, "odd"))
    sent = kafka.records_to_kafka(raw)
    assert sent.columns == ["key", "value"]
    landed = sent.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("partition"),
        F.lit(0).alias("offset"),
    )
    back, want = kafka.records_from_kafka(landed).select("key", "payload"), raw.select("key", "payload")
    assert back.exceptAll(want).count() == 0
    assert want.exceptAll(back).count() == 0


def test_rollups_round_trip_through_kafka_rows(spark, data_dir):
    readings = read_readings(spark, os.path.join(data_dir, "odd"))
    rollups = rollup_means(tier1_means(readings, 30), 60).select(*schemas.TIER2_MEAN.names)
    want = sorted(map(str, rollups.collect()))
    assert want
    assert sorted(map(str, kafka.rollups_from_kafka(kafka.rollups_to_kafka(rollups)).collect())) == want
