"""Two-level prefix computations (stream time, running means) against a
brute-force Python version on generated rows, with tiny blocks so that rows
spread over many blocks."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from gaugeline.operators import lateness, running

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = (
    "deviceId string, metric string, timestamp timestamp, value double, record_ts timestamp, "
    "partition int, offset long, pos int"
)

rows_strategy = st.lists(
    st.tuples(
        st.integers(0, 2),  # partition
        st.integers(0, 40),  # offset
        st.integers(0, 120),  # record second
        st.sampled_from(["a", "b"]),  # device
        st.one_of(st.floats(-100, 100), st.just(float("nan"))),
    ),
    min_size=1,
    max_size=40,
)


def _frame(spark, rows):
    data = [
        (d, "m", T0 + dt.timedelta(seconds=s), v, T0 + dt.timedelta(seconds=s), p, o, i)
        for i, (p, o, s, d, v) in enumerate(rows)
    ]
    return spark.createDataFrame(data, SCHEMA)


@settings(max_examples=12, deadline=None)
@given(rows_strategy, st.integers(1, 5))
def test_stream_time_matches_brute_force(spark, rows, block):
    frame = lateness.with_stream_time(_frame(spark, rows), block=block)
    got = {
        r.pos: (r.us - 1704067200000000) // 1_000_000
        for r in frame.select("pos", F.unix_micros("stream_time").alias("us")).collect()
    }
    for i, (p, o, _, _, _) in enumerate(rows):
        want = max(s for (p2, o2, s, _, _) in rows if p2 == p and o2 <= o)
        assert got[i] == want


@settings(max_examples=12, deadline=None)
@given(rows_strategy)
def test_running_means_match_brute_force(spark, rows):
    got = {
        r.pos: (r["count"], r.value)
        for r in running.running_means(_frame(spark, rows), 30, block_seconds=1).collect()
    }
    indexed = list(enumerate(rows))
    for i, (p, o, s, d, v) in indexed:
        group = [
            (s2, p2, o2, j, v2) for j, (p2, o2, s2, d2, v2) in indexed if d2 == d and s2 // 30 == s // 30
        ]
        group.sort()
        position = [g[3] for g in group].index(i) + 1
        values = [g[4] for g in group[:position]]
        mean = sum(values) / position
        count, value = got[i]
        assert count == position
        assert (math.isnan(mean) and math.isnan(value)) or math.isclose(value, mean, rel_tol=1e-9, abs_tol=1e-9)
