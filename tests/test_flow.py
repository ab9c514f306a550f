"""End-to-end message flow on small made-up inputs, plan shape checks, and
properties of tier 1."""

import datetime as dt
import json
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeline.operators import ingest, unpack, windows
from gaugeline.plans import aggregation

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_three_measures_round_trip(spark):
    # Made up for the test: two devices, one of them with two metrics.
    measures = [("pump-a", "flow.rate", 3.5), ("pump-a", "motor.temp", 71.25), ("valve-ü 9", "flow.rate", -0.125)]
    df = spark.createDataFrame([(d, m, T0, v) for d, m, v in measures],
                               "deviceId string, metric string, timestamp timestamp, value double")
    packed = unpack.pack_measures(df, 5)
    landed = packed.select(
        "topic", F.col("payload").cast("binary").alias("payload"), F.lit(T0).alias("received_at")
    ).unionByName(
        spark.createDataFrame([("topics/other", bytearray(b"[]"), T0)], "topic string, payload binary, received_at timestamp")
    )
    records = ingest.message_records(ingest.select_topic(landed))
    readings, bad = unpack.unpack_records(records, position=())
    assert bad.count() == 0
    got = sorted(tuple(r) for r in readings.select("deviceId", "metric", F.unix_micros("timestamp"), "value").collect())
    t0_us = 1704067200000000
    assert got == sorted((d, m, t0_us, v) for d, m, v in measures)


def test_record_time_and_device_time_windows(spark):
    # Made-up production-shaped message repeated every 5 s for a minute.
    payload = json.dumps([
        {"deviceId": "device-1", "metric": m, "timestamp": "2024-01-01T01:00:00.123456+01:00", "value": v}
        for m, v in (("cpu.usage", 12.5), ("mem.usage", 48.25), ("disk.usage", 80.0))
    ])
    rows = [(payload, T0 + dt.timedelta(seconds=s), 0, i) for i, s in enumerate(range(0, 60, 5))]
    records = spark.createDataFrame(rows, "payload string, record_ts timestamp, partition int, offset long")
    readings, _ = unpack.unpack_records(records)
    by_record = windows.tier1_means(readings, 30).collect()
    assert len(by_record) == 6 and {r["count"] for r in by_record} == {6}
    by_device = windows.tier1_means(readings, 30, time_col="timestamp").collect()
    assert len(by_device) == 3 and {r["count"] for r in by_device} == {12}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for df in (aggregation.tier1_mean(spark, folder), aggregation.late_readings(spark, folder),
               aggregation.tier2_from_readings(spark, folder)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_one_exchange_per_tier(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert _plan(aggregation.tier1_mean(spark, folder)).count("Exchange hashpartitioning") == 1
        assert _plan(aggregation.tier2_from_readings(spark, folder)).count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    plan = _plan(aggregation.tier1_mean(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(deviceId), IsNotNull(metric), IsNotNull(timestamp), IsNotNull(value)]" in plan
    assert "ReadSchema: struct<deviceId:string,metric:string,timestamp:timestamp,value:double,record_ts:timestamp>" in plan


readings_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "a-b", "b"]),
        st.sampled_from(["c", "b-c", "m"]),
        st.integers(min_value=0, max_value=300),
        st.one_of(st.floats(min_value=-1e6, max_value=1e6), st.just(float("nan"))),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(readings_strategy, st.integers(min_value=1, max_value=7))
def test_tier1_ignores_partitioning_and_doubles_counts(spark, rows, parts):
    data = [(d, m, T0 + dt.timedelta(seconds=s), v, T0 + dt.timedelta(seconds=s)) for d, m, s, v in rows]
    df = spark.createDataFrame(data, "deviceId string, metric string, timestamp timestamp, value double, record_ts timestamp")

    def result(frame):
        out = {}
        for r in windows.tier1_means(frame, 30).collect():
            out[(r.deviceId, r.metric, r.window_start)] = (r.value, r["count"])
        return out

    base = result(df)
    again = result(df.repartition(parts))
    doubled = result(df.unionAll(df))
    assert base.keys() == again.keys() == doubled.keys()
    for k, (v, n) in base.items():
        for v2, n2 in (again[k], (doubled[k][0], doubled[k][1] // 2)):
            assert n2 == n
            assert (v != v and v2 != v2) or abs(v - v2) <= 1e-9 * max(1.0, abs(v))
