"""Packing readings into messages and unpacking them gives the readings back."""

import json
import os

import pytest
from pyspark.sql import functions as F

from gaugeline.functions.validity import is_valid_reading
from gaugeline.plans import ingest
from gaugeline.sources.tables import read_readings


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pack_round_trip(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    packed = ingest.pack_measures(spark, folder)
    valid = read_readings(spark, folder).where(is_valid_reading())
    assert packed.agg(F.sum("measures")).first()[0] == valid.count()
    back = ingest.readings_from_payloads(packed.select("payload"))
    cols = ["deviceId", "metric", F.unix_micros("timestamp").alias("us"), "value"]
    assert back.count() == valid.count()
    assert back.select(*cols).exceptAll(valid.select(*cols)).count() == 0
    assert valid.select(*cols).exceptAll(back.select(*cols)).count() == 0
    assert packed.where(F.col("topic") != "topics/metrics").count() == 0


def test_payload_format(spark):
    # Made-up readings in one 5 s interval, including a NaN and an unordered pair.
    rows = [
        ("dev", "b", "2024-01-01 00:00:01.5", 2.0),
        ("dev", "a", "2024-01-01 00:00:01.5", float("nan")),
        ("dev", "a", "2024-01-01 00:00:00", 1.0),
    ]
    df = spark.createDataFrame(rows, "deviceId string, metric string, ts string, value double").select(
        "deviceId", "metric", F.to_timestamp("ts").alias("timestamp"), "value"
    )
    from gaugeline.operators.unpack import pack_measures

    row = pack_measures(df, 5).first()
    items = json.loads(row.payload)
    assert [i["timestamp"] for i in items] == [
        "2024-01-01T00:00:00.000000Z",
        "2024-01-01T00:00:01.500000Z",
        "2024-01-01T00:00:01.500000Z",
    ]
    assert [i["metric"] for i in items] == ["a", "a", "b"]
    assert items[1]["value"] == "NaN"
    assert row.measures == 3
