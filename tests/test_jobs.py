"""Whole batch jobs against a plain-Python pipeline: unpack by the stated
rule, per-partition clock, means per series window."""

import math
import os
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from gaugeline.plans import ingest, jobs
from gaugeline.sources.tables import table_path
from tests import payload_rules

W1 = 30_000_000
W2 = 60_000_000


def _python_readings(folder):
    con = duckdb.connect()
    recs = con.execute(
        f"SELECT \"partition\", \"offset\", epoch_us(record_ts), payload "
        f"FROM read_parquet('{table_path(folder, 'metric_records')}')"
    ).fetchall()
    out = []
    for part, off, rts, payload in recs:
        for d, m, _, v in payload_rules.unpack(payload) or []:
            out.append((part, off, rts, d, m, v))
    return out


def _drop_late(readings, grace=30_000_000):
    by_part = defaultdict(list)
    for r in readings:
        by_part[r[0]].append(r)
    kept = []
    for rows in by_part.values():
        best = {}
        running = None
        for off in sorted({r[1] for r in rows}):
            ts = max(r[2] for r in rows if r[1] == off)
            running = ts if running is None else max(running, ts)
            best[off] = running
        for r in rows:
            end = r[2] - r[2] % W1 + W1
            if not end <= best[r[1]] - grace:
                kept.append(r)
    return kept


def _means(rows, size):
    groups = defaultdict(list)
    for d, m, ts, v in rows:
        groups[(d, m, ts - ts % size)].append(v)
    return {k: (sum(vs) / len(vs), len(vs)) for k, vs in groups.items()}


def _close(a, b):
    return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _check(got, want):
    assert set(got) == set(want)
    for k in want:
        assert got[k][1] == want[k][1] and _close(got[k][0], want[k][0]), k


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_aggregator_batch(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    kept = _drop_late(_python_readings(folder))
    tier1 = _means([(r[3], r[4], r[2], r[5]) for r in kept], W1)
    got1 = {
        (r.deviceId, r.metric, r.ws): (r.value, r["count"])
        for r in jobs.tier1_aggregation(spark, folder)
        .select("deviceId", "metric", F.unix_micros("window_start").alias("ws"), "value", "count")
        .collect()
    }
    _check(got1, tier1)
    tier2 = _means([(d, m, ws, v) for (d, m, ws), (v, _) in tier1.items()], W2)
    got2 = {
        (r.deviceId, r.metric, r.ws): (r.value, r.windows)
        for r in jobs.aggregator_batch(spark, folder)
        .select("deviceId", "metric", F.unix_micros("window_start").alias("ws"), "value", "windows")
        .collect()
    }
    _check(got2, tier2)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_messages_to_rollup(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    con = duckdb.connect()
    msgs = con.execute(
        f"SELECT topic, payload, epoch_us(received_at) FROM read_parquet('{table_path(folder, 'device_messages')}')"
    ).fetchall()
    readings = []
    for topic, payload, us in msgs:
        if topic != "topics/metrics" or payload is None:
            continue
        for d, m, _, v in payload_rules.unpack(bytes(payload).decode("utf-8", "replace")) or []:
            readings.append((d, m, us, v))
    tier1 = _means(readings, W1)
    tier2 = _means([(d, m, ws, v) for (d, m, ws), (v, _) in tier1.items()], W2)
    got = {
        (r.deviceId, r.metric, r.ws): (r.value, r.windows)
        for r in jobs.messages_to_rollup(spark, folder)
        .select("deviceId", "metric", F.unix_micros("window_start").alias("ws"), "value", "windows")
        .collect()
    }
    _check(got, tier2)
    measures = ingest.message_measures(spark, folder)
    assert measures.count() == len(readings)
