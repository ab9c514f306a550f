"""The Spark unpacker against a plain-Python statement of the rule, over the
landed raw log and a table with nulls, repeats and malformed payloads."""

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from gaugeline.operators import unpack
from gaugeline.plans import ingest
from gaugeline.sources.tables import read_raw_records, table_path
from tests import payload_rules


def _records(folder):
    con = duckdb.connect()
    return con.execute(
        f"SELECT \"partition\", \"offset\", payload FROM read_parquet('{table_path(folder, 'metric_records')}')"
    ).fetchall()


def _key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unpack_matches_rule(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    want, want_rejected = [], set()
    for part, off, payload in _records(folder):
        got = payload_rules.unpack(payload)
        if got is None:
            want_rejected.add((part, off))
            continue
        for pos, (d, m, us, v) in enumerate(got):
            want.append(_key((part, off, pos, d, m, us, v)))
    readings = ingest.unpack_measures(spark, folder)
    rows = readings.select("partition", "offset", "pos", "deviceId", "metric", F.unix_micros("timestamp"), "value")
    got = [_key(tuple(r)) for r in rows.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    bad = ingest.quarantine_messages(spark, folder).select("partition", "offset").collect()
    assert {tuple(r) for r in bad} == want_rejected
    assert len(bad) == len(want_rejected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_quality_adds_up(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    expected = {}
    for part, _, payload in _records(folder):
        got = payload_rules.unpack(payload)
        e = expected.setdefault(part, [0, 0, 0, 0, 0])
        e[0] += 1
        if got is None:
            e[3] += 1
        else:
            e[1] += 1
            e[2] += int(len(got) == 0)
            e[4] += len(got)
    rows = ingest.ingest_quality_by_partition(spark, folder).collect()
    assert {r.partition: [r.records, r.accepted, r.empty, r.rejected, r.readings] for r in rows} == expected


def test_payload_edge_cases(spark):
    # Made-up payloads, one per acceptance rule.
    cases = [
        ("[]", True, 0),
        ('[{"deviceId":"d","metric":"m","timestamp":"2024-01-01T01:00:00.123456789+01:00","value":1}]', True, 1),
        ('[{"deviceId":"d","metric":"m","timestamp":"2024-01-01T00:00:00","value":"NaN","x":1}]', True, 1),
        ('[{"deviceId":"d","metric":"m","timestamp":1704067200,"value":2.5}]', True, 1),
        ('[{"deviceId":"d","metric":"m","timestamp":1704067200.5,"value":2.5}]', False, None),
        ('[{"deviceId":"d","metric":"m","timestamp":"2024-01-01T00:00:00Z[Europe/Rome]","value":1}]', False, None),
        ('[{"deviceId":"d","metric":"m","timestamp":"2024-01-01T00:00:00Z","value":"1.5"}]', False, None),
        ('[{"deviceId":"d","metric":"m","timestamp":"2024-01-01T00:00:00Z","value":1},'
         '{"deviceId":"d","metric":"m","timestamp":"2024-01-01T00:00:00Z","value":"abc"}]', False, None),
        ('[{"deviceId":"d","metric":"m","timestamp":"2024-01-01T00:00:00Z"}]', False, None),
        ('[{"deviceId":null,"metric":"m","timestamp":"2024-01-01T00:00:00Z","value":1}]', False, None),
        ('[{"deviceId":7,"metric":"m","timestamp":"2024-01-01T00:00:00Z","value":1}]', False, None),
        ('{"deviceId":"d","metric":"m","timestamp":"2024-01-01T00:00:00Z","value":1}', False, None),
        ("[null]", False, None),
        ("null", False, None),
        ("", False, None),
        ('[{"deviceId":"d"', False, None),
        ('[{"deviceId":"d","metric":"m","timestamp":{"a":1},"value":1}]', False, None),
        ('[{"deviceId":"d","metric":"m","timestamp":1704067200,"value":[1]}]', False, None),
        ('[{"deviceId":"d","metric":"m","timestamp":1704067200,"value":true}]', False, None),
        ('[{"deviceId":["d"],"metric":"m","timestamp":1704067200,"value":1}]', False, None),
        ('[[1], {"deviceId":"d","metric":"m","timestamp":1704067200,"value":1}]', False, None),
        ("[] xyz", False, None),
        ("[][1]", False, None),
        ("[]]", False, None),
        ('[],"x"', False, None),
        ('[{"deviceId":"d","metric":"m","timestamp":1704067200,"value":1}] tail', False, None),
        ('[{"deviceId":"d","metric":"m","timestamp":1704067200000000,"value":1}]', False, None),
        (None, False, None),
    ]
    df = spark.createDataFrame([(i, p) for i, (p, _, _) in enumerate(cases)], "offset long, payload string")
    checked = unpack.check_records(df).select(
        "offset", "_accepted", F.size("_elements").alias("n"), unpack.rejection_reason(F.col("payload")).alias("why")
    ).collect()
    by_offset = {r.offset: r for r in checked}
    for i, (payload, accepted, n) in enumerate(cases):
        assert by_offset[i]._accepted is accepted, payload
        if accepted:
            assert by_offset[i].n == n, payload
        assert (payload_rules.unpack(payload) is not None) is accepted, payload
        assert by_offset[i].why == payload_rules.reason(payload), payload


def test_time_parsing(spark):
    # Made-up payload: an offset time with nanoseconds is cut to microseconds.
    p = '[{"deviceId":"d","metric":"m","timestamp":"2024-01-01T01:00:00.123456789+01:00","value":1}]'
    df = spark.createDataFrame([(p,)], "payload string").withColumn("record_ts", F.current_timestamp())
    readings, _ = unpack.unpack_records(df, position=())
    assert readings.select(F.unix_micros("timestamp")).first()[0] == 1704067200123456


def test_fail_mode_stops_at_rejected(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    readings, _ = unpack.unpack_records(read_raw_records(spark, folder), on_error="fail")
    with pytest.raises(Exception, match="rejected message"):
        readings.collect()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_reasons_match_rule(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    want = {}
    for part, _, payload in _records(folder):
        r = payload_rules.reason(payload)
        if r is not None:
            want[(part, r)] = want.get((part, r), 0) + 1
    got = {(r.partition, r.reason): r.records for r in ingest.quarantine_reasons(spark, folder).collect()}
    assert got == want
