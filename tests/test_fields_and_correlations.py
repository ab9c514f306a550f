"""Fields and types in payloads, and metrics that move together."""

import json
import os

import pytest
from pyspark.sql import functions as F

from gaugeline.operators import fields, series
from gaugeline.plans import ingest
from gaugeline.sources.tables import read_raw_records


def test_fields_of_odd_payloads(spark):
    # Made-up payloads: repeated and escaped names, nesting, and invalid JSON.
    payloads = [
        '[{"a":1,"a":"x","a":2,"A ":null}, 5, {"a":1e999,"o":{"a":true},"l":[{"b":1}]}]',
        ' {"\\u0061":true,"\\ud800":1} ',
        '[{"a":1}] x', '[{"a":NaN}]', '[{"a":1},]', "", None, "7", "[[{\"a\":1}]]", "[" * 100_000,
    ]
    rows = spark.createDataFrame([(p, i) for i, p in enumerate(payloads)], "payload string, i int")
    found = fields.field_profile(rows.select("payload", F.timestamp_seconds("i").alias("record_ts")))
    got = {(r.field, r.json_type): (r.objects, r.records) for r in found.collect()}
    assert got == {
        ("a", "number"): (2, 1), ("a", "string"): (1, 1), ("A ", "null"): (1, 1), ("o", "object"): (1, 1),
        ("l", "array"): (1, 1), ("a", "boolean"): (1, 1), ("�", "number"): (1, 1),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_field_counts_equal_a_plain_count(spark, data_dir, scale):
    folder, want = os.path.join(data_dir, scale), {}
    for (payload,) in read_raw_records(spark, folder).select("payload").collect():
        try:
            value = json.loads(payload or "", parse_constant=lambda _: 1 / 0)
        except (ValueError, ZeroDivisionError):
            continue
        for element in value if isinstance(value, list) else [value]:
            for name in element if isinstance(element, dict) else ():
                want[name] = want.get(name, 0) + 1
    found = ingest.payload_field_profile(spark, folder).groupBy("field").agg(F.sum("objects"))
    assert dict(map(tuple, found.collect())) == want != {}


def _correlations(spark, rows):
    means = spark.createDataFrame(rows, "deviceId string, metric string, w int, value double")
    found = series.metric_correlations(means.withColumn("window_start", F.timestamp_seconds(F.col("w") * 30)))
    return {(r.metric_a, r.metric_b): (r.windows, r.correlation) for r in found.collect()}


def test_constant_single_and_huge_means(spark):
    ups = [1.0, 2.0, 4.0, 3.0]
    rows = [("d", "up", i, v) for i, v in enumerate(ups)]
    rows += [("d", "huge", i, -v * 1e300) for i, v in enumerate(ups)]
    rows += [("d", "flat", i, v) for i, v in enumerate([0.1, 0.10000000000000002, 0.1, 0.1])]
    rows += [("d", "zero", i, 0.0) for i in range(3)]
    rows += [("d", "once", 0, 5.0), ("d", "once", 1, float("nan")), ("d", "once", 2, float("inf")), ("e", "up", 0, 1.0)]
    got = _correlations(spark, rows)
    assert got["huge", "up"] == (4, pytest.approx(-1))
    assert got["flat", "up"] == (4, None) and got["up", "zero"] == (3, None) and got["once", "up"] == (1, None)
    assert len(got) == 10


def test_scaling_a_metric_changes_nothing(spark):
    values = [(3.1, 9.7), (2.2, 1.4), (8.5, 3.3), (4.4, 7.9)]
    plain = [("d", m, i, v) for i, pair in enumerate(values) for m, v in zip("ab", pair)]
    scaled = [(d, m, i, v * 1e-250 if m == "a" else v) for d, m, i, v in plain]
    assert _correlations(spark, scaled)["a", "b"][1] == pytest.approx(_correlations(spark, plain)["a", "b"][1])
