"""Hand-computed cases: both tiers across a window boundary, running means,
late data, key collisions and duplicates."""

import datetime as dt

import pytest

from gaugeline.operators import lateness, running, windows

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _readings(spark, rows, device="dev", metric="m"):
    # Made-up readings: (seconds after T0, value, partition, offset).
    data = [
        (device if len(r) < 5 else r[4], metric if len(r) < 6 else r[5], T0 + dt.timedelta(seconds=r[0]), float(r[1]),
         T0 + dt.timedelta(seconds=r[0]), r[2], r[3], 0)
        for r in rows
    ]
    return spark.createDataFrame(
        data,
        "deviceId string, metric string, timestamp timestamp, value double, record_ts timestamp, "
        "partition int, offset long, pos int",
    )


def _secs(ts):
    return int((ts.replace(tzinfo=dt.timezone.utc) - T0).total_seconds()) if ts.tzinfo is None else int(
        (ts - T0).total_seconds()
    )


@pytest.fixture
def boundary(spark):
    return _readings(spark, [(0, 10, 0, 0), (10, 20, 0, 1), (29, 60, 0, 2), (30, 100, 0, 3)])


def test_tier1_across_boundary(boundary):
    acc = sorted((r["count"], r["sum"]) for r in windows.window_accumulators(boundary, 30).collect())
    assert acc == [(1, 100.0), (3, 90.0)]
    t1 = sorted((_secs(r.timestamp), r.value) for r in windows.tier1_means(boundary, 30).collect())
    assert t1 == [(30, 30.0), (60, 100.0)]


def test_tier2_is_unweighted_mean_of_window_means(boundary):
    t2 = windows.rollup_means(windows.tier1_means(boundary, 30), 60).collect()
    assert [(_secs(r.timestamp), r.value, r.windows) for r in t2] == [(60, 65.0, 2)]


def test_running_means(boundary):
    got = [r.value for r in running.running_means(boundary, 30).orderBy("record_ts").collect()]
    assert got == [10.0, 15.0, 30.0, 100.0]


def test_update_means_count_each_update(spark, boundary):
    ups = running.running_means(boundary, 30).select(
        "deviceId", "metric", "window_start", "value", "record_ts"
    )
    got = sorted((r.value, r.updates) for r in windows.update_means(ups, 60).collect())
    assert got[0][0] == pytest.approx(18.333333, abs=1e-6) and got[0][1] == 3
    assert got[1] == (100.0, 1)


def test_late_rows_dropped_per_partition_clock(spark):
    df = _readings(
        spark, [(5, 10, 0, 0), (59, 50, 0, 1), (10, 20, 0, 2), (60, 70, 0, 3), (15, 90, 0, 4), (20, 40, 0, 5)]
    )
    kept = lateness.drop_late(df, window_seconds=30, grace_seconds=30)
    got = sorted((_secs(r.window_start), r.value) for r in windows.tier1_means(kept, 30).collect())
    assert got == [(0, 15.0), (30, 50.0), (60, 70.0)]


def test_collisions_and_duplicates(spark):
    df = _readings(spark, [(1, 10, 0, 0, "a-b", "c"), (2, 30, 0, 1, "a", "b-c"), (3, 30, 0, 2, "a", "b-c")])
    assert windows.tier1_means(df, 30).count() == 2
    keyed = windows.tier1_means_text_keyed(df, 30).collect()
    assert [(r.series_key, r["count"]) for r in keyed] == [("a-b-c", 3)]
    doubled = df.unionAll(df)
    a = {(r.deviceId, r.metric): (r.value, r["count"]) for r in windows.tier1_means(df, 30).collect()}
    b = {(r.deviceId, r.metric): (r.value, r["count"]) for r in windows.tier1_means(doubled, 30).collect()}
    assert {k: (v[0], v[1] * 2) for k, v in a.items()} == b
