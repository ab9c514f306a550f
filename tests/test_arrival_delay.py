"""Per-device arrival delay of message readings against a plain-Python count
over the same landed messages."""

import math
import os
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from gaugeline.plans import ingest
from gaugeline.sources.tables import table_path
from tests import payload_rules


def _python_delays(rows):
    """deviceId -> list of (delay_us, arrival_us) by the stated unpack rule."""
    by_device = defaultdict(list)
    for topic, payload, arrival in rows:
        if topic != "topics/metrics" or payload is None:
            continue
        for d, _, t, _ in payload_rules.unpack(bytes(payload).decode("utf-8", "replace")) or []:
            by_device[d].append((arrival - t, arrival))
    return by_device


def _got(spark, folder):
    df = ingest.message_arrival_delay(spark, folder)
    assert df.columns == [
        "deviceId", "readings", "min_delay_s", "avg_delay_s", "max_delay_s",
        "readings_ahead", "first_arrival", "last_arrival", "mean_excess_s",
    ]
    return {
        r.deviceId: r
        for r in df.withColumn("fa", F.unix_micros("first_arrival"))
        .withColumn("la", F.unix_micros("last_arrival"))
        .collect()
    }


def _check(got, want):
    assert set(got) == set(want)
    for device, items in want.items():
        r = got[device]
        delays = [d for d, _ in items]
        assert r.readings == len(items)
        assert r.min_delay_s == min(delays) / 1e6
        assert r.max_delay_s == max(delays) / 1e6
        assert math.isclose(r.avg_delay_s, sum(delays) / len(delays) / 1e6, rel_tol=1e-9, abs_tol=1e-6)
        assert r.readings_ahead == sum(1 for d in delays if d < 0)
        assert r.fa == min(a for _, a in items)
        assert r.la == max(a for _, a in items)
        assert math.isclose(r.mean_excess_s, r.avg_delay_s - r.min_delay_s, abs_tol=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_arrival_delay_matches_python(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    rows = duckdb.connect().execute(
        f"SELECT topic, payload, epoch_us(received_at) FROM read_parquet('{table_path(folder, 'device_messages')}')"
    ).fetchall()
    _check(_got(spark, folder), _python_delays(rows))


def test_arrival_delay_small_messages(spark):
    # Made-up messages: a clock running ahead, a redelivery, other topics,
    # a malformed payload and invalid UTF-8 next to a good reading.
    base = datetime(2024, 1, 1, 22, 0, tzinfo=timezone.utc)

    def at(seconds):
        return base + timedelta(seconds=seconds)

    def payload(*elements):
        return ("[" + ",".join(elements) + "]").encode("utf-8")

    def element(device, seconds):
        ts = at(seconds).strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z"
        return f'{{"deviceId":"{device}","metric":"cpu.util","timestamp":"{ts}","value":1.5}}'

    good = payload(element("a", 0), element("a", 1))
    rows = [
        ("topics/metrics", good, at(2)),
        ("topics/metrics", good, at(30)),
        ("topics/metrics", payload(element("b", 10)), at(7)),
        ("topics/metrics ", payload(element("c", 0)), at(1)),
        ("topics/status", payload(element("c", 0)), at(1)),
        ("topics/metrics", b'[{"deviceId":"c"', at(1)),
        ("topics/metrics", payload(element("nœud-café", 0)), at(4)),
        ("topics/metrics", None, at(1)),
    ]
    bad_utf8 = payload(element("e", 0)).replace(b'"e"', b'"e\xff"')
    rows.append(("topics/metrics", bad_utf8, at(3)))
    folder = tempfile.mkdtemp(prefix="arrival-")
    spark.createDataFrame(rows, "topic string, payload binary, received_at timestamp").write.parquet(
        table_path(folder, "device_messages")
    )
    got = _got(spark, folder)
    assert got["a"].readings == 4
    assert got["a"].min_delay_s == 1.0
    assert got["a"].max_delay_s == 30.0
    assert got["a"].readings_ahead == 0
    assert got["b"].readings_ahead == 1
    assert got["b"].min_delay_s == -3.0
    assert "c" not in got
    assert got["nœud-café"].min_delay_s == 4.0
    assert got["e\ufffd"].readings == 1
    want = _python_delays(
        [(t, p, int(r.timestamp() * 1_000_000)) for t, p, r in rows]
    )
    _check(got, want)
