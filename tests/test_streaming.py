"""Streaming jobs: same result whatever the micro-batch split, across stops
and restarts from the checkpoint."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.operators import ingest as ingest_ops
from gaugeline.operators import lateness, unpack, updates, windows
from gaugeline.functions.validity import is_valid_reading
from gaugeline.session import run_dir
from gaugeline.sources.tables import read_device_messages, read_raw_records, read_readings, read_tier1_updates
from gaugeline.sources.tables import stream_declared
from gaugeline.streaming import jobs
from gaugeline.streaming.runs import drain

DRAIN = {"availableNow": True}


def _land_in_chunks(df, landing, chunks, order):
    """Yield after appending each chunk (equal spans of ``order``) to the landing folder."""
    value = F.unix_micros(order) if dict(df.dtypes)[order] == "timestamp" else F.col(order)
    lo, hi = df.agg(F.min(value), F.max(value)).first()
    span = max(1, -(-(hi - lo + 1) // chunks))
    ranked = df.withColumn("_chunk", (F.floor((value - F.lit(lo)) / F.lit(span)) + 1).cast("int"))
    for i in range(1, chunks + 1):
        ranked.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode("append").parquet(landing)
        yield i


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _close(got, want, keys, value="value"):
    """Same keys and exact columns; ``value`` equal within 1e-9 relative (NaN equals NaN)."""
    if got.count() != want.count():
        return False
    g, w = got.alias("g"), want.alias("w")
    joined = g.join(w, keys, "full_outer")
    gv, wv = F.col(f"g.{value}"), F.col(f"w.{value}")
    ok = (F.isnan(gv) & F.isnan(wv)) | (
        ~F.isnan(gv) & ~F.isnan(wv) & (F.abs(gv - wv) <= F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs(wv)))
    )
    return joined.where(~F.coalesce(ok, F.lit(False))).count() == 0


def test_bridge_stream_restarts(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    messages = read_device_messages(spark, folder)
    out = run_dir(spark, "t-bridge")
    landing, log, ck = (os.path.join(out, n) for n in ("landing", "log", "ck"))
    for _ in _land_in_chunks(messages, landing, 3, "received_at"):
        stream = stream_declared(spark, landing, schemas.DEVICE_MESSAGE, max_files_per_trigger=1)
        drain(jobs.start_bridge(stream, log, ck, DRAIN))
    got = spark.read.parquet(log)
    assert _same(got.select("key", "payload", "record_ts"), ingest_ops.bridge_records(messages))


def test_unpack_stream_restarts(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    records = read_raw_records(spark, folder)
    out = run_dir(spark, "t-unpack")
    landing, ck = os.path.join(out, "landing"), os.path.join(out, "ck")
    readings_out, quarantine = os.path.join(out, "readings"), os.path.join(out, "quarantine")
    for _ in _land_in_chunks(records, landing, 3, "record_ts"):
        stream = stream_declared(spark, landing, schemas.RAW_RECORD, max_files_per_trigger=1)
        drain(jobs.start_unpack(stream, readings_out, quarantine, ck, DRAIN))
    want, bad = unpack.unpack_records(records)
    cols = [f.name for f in schemas.READING.fields]
    assert _same(spark.read.parquet(readings_out).select(*cols), want.select(*cols))
    assert _same(spark.read.parquet(quarantine).select("partition", "offset"), bad.select("partition", "offset"))


def test_unpack_stream_holds_no_batch_in_memory(spark, monkeypatch):
    # Records made up for the test: all are accepted, so the quarantine stays empty.
    payload = '[{"deviceId": "d", "metric": "m", "timestamp": "2024-01-01T00:00:00Z", "value": 1.5}]'
    records = spark.range(20).select(
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds("id").alias("record_ts"),
        F.lit("d").alias("key"), F.lit(payload).alias("payload"),
    )
    out = run_dir(spark, "t-unpack-once")
    landing, readings, quarantine = (os.path.join(out, name) for name in ("landing", "readings", "quarantine"))
    records.write.parquet(landing)

    def persist(*_):
        raise AssertionError("a whole batch was cached")

    monkeypatch.setattr(type(records), "persist", persist)
    for attempt in ("first", "replayed"):
        stream = stream_declared(spark, landing, schemas.RAW_RECORD)
        drain(jobs.start_unpack(stream, readings, quarantine, os.path.join(out, attempt), DRAIN))
    assert spark.read.parquet(readings).count() == 20
    assert spark.read.parquet(quarantine).select("partition", "offset", "record_ts", "payload").count() == 0


def test_running_means_stream_equals_batch(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    readings = read_readings(spark, folder)
    out = run_dir(spark, "t-running")
    landing, ck = os.path.join(out, "landing"), os.path.join(out, "ck")
    for _ in _land_in_chunks(readings, landing, 4, "record_ts"):
        stream = stream_declared(spark, landing, schemas.READING, max_files_per_trigger=1)
        drain(jobs.start_tier1_from_readings(stream, out, ck, DRAIN, grace_seconds=None))
    cols = ["deviceId", "metric", "window_start", "timestamp", "count", "value"]
    got = jobs.current_tier1(spark, out).select(*cols)
    want = windows.tier1_means(readings.where(is_valid_reading()), 30).select(*cols)
    assert _close(got, want, cols[:-1])


def test_watermark_drops_rows_of_closed_windows(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up readings of one series, one per micro-batch: (seconds after t0, value).
    arrivals = [(5, 10), (59, 50), (10, 20), (60, 70), (15, 90), (20, 40)]
    out = run_dir(spark, "t-watermark")
    landing, ck = os.path.join(out, "landing"), os.path.join(out, "ck")
    for i, (s, v) in enumerate(arrivals):
        t = t0 + dt.timedelta(seconds=s)
        spark.createDataFrame([("d", "m", t, float(v), t, 0, i, 0)], schemas.READING).coalesce(1).write.mode(
            "append"
        ).parquet(landing)
        stream = stream_declared(spark, landing, schemas.READING, max_files_per_trigger=1)
        drain(jobs.start_tier1_from_readings(stream, out, ck, DRAIN, grace_seconds=30))
    got = sorted(
        (int((r.window_start - t0.replace(tzinfo=None)).total_seconds()), r.value, r["count"])
        for r in jobs.current_tier1(spark, out).collect()
    )
    # The window [0, 30) closes when the reading at 60 s arrives (60 - 30 grace),
    # so the readings at 15 s and 20 s that follow are dropped.
    assert got == [(0, 15.0, 2), (30, 50.0, 1), (60, 70.0, 1)]


def test_late_readings_drop_alike_in_any_batch_split(spark, data_dir):
    readings = read_readings(spark, os.path.join(data_dir, "sf0.001"))
    cols = ["deviceId", "metric", "window_start", "timestamp", "count", "value"]
    valid = readings.where(is_valid_reading())
    want = windows.tier1_means(lateness.drop_late(valid, window_seconds=30, grace_seconds=30), 30).select(*cols)
    assert want.agg(F.sum("count")).first()[0] < valid.count()
    for chunks in (1, 3):
        out = run_dir(spark, "t-late")
        landing, ck = os.path.join(out, "landing"), os.path.join(out, "ck")
        for _ in _land_in_chunks(readings, landing, chunks, "offset"):
            stream = stream_declared(spark, landing, schemas.READING)
            drain(jobs.start_tier1_from_readings(stream, out, ck, DRAIN, grace_seconds=30))
        assert _close(jobs.current_tier1(spark, out).select(*cols), want, cols[:-1])


def test_tier2_stream_equals_batch_rollup(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    log = read_tier1_updates(spark, folder)
    out = run_dir(spark, "t-tier2")
    landing, ck = os.path.join(out, "landing"), os.path.join(out, "ck")
    for _ in _land_in_chunks(log, landing, 3, "batch_id"):
        stream = stream_declared(spark, landing, schemas.TIER1_UPDATE, max_files_per_trigger=1)
        drain(jobs.start_tier2(stream, out, ck, DRAIN, grace_seconds=None))
    cols = ["deviceId", "metric", "window_start", "timestamp", "windows", "value"]
    got = jobs.current_tier2(spark, out).select(*cols)
    want = windows.rollup_means(updates.current_updates(log), 60).select(*cols)
    assert _close(got, want, cols[:-1])


def test_result_tap_counts_every_row_once(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    log = read_tier1_updates(spark, folder)
    out = run_dir(spark, "t-tap")
    landing, ck, tap, passed = (os.path.join(out, n) for n in ("landing", "ck", "tap", "passed"))
    for _ in _land_in_chunks(log, landing, 3, "batch_id"):
        stream = stream_declared(spark, landing, schemas.TIER1_UPDATE, max_files_per_trigger=1)
        drain(jobs.start_result_tap(stream, passed, tap, ck, DRAIN))
    totals = jobs.tap_totals(spark, tap).first()
    want = updates.tap_totals(log).first()
    assert tuple(totals) == tuple(want)
    assert _same(spark.read.parquet(passed).select(*schemas.TIER1_UPDATE_COLUMNS[:-1]),
                 log.select(*schemas.TIER1_UPDATE_COLUMNS[:-1]))


def test_stream_chain_quarantines_and_aggregates(spark, data_dir):
    from gaugeline.streaming import runs

    folder = os.path.join(data_dir, "odd")
    out = run_dir(spark, "t-chain")
    tier1_out = runs.unpacked_tier1(spark, folder, out)
    records = read_raw_records(spark, folder)
    readings, bad = unpack.unpack_records(records)
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).select("partition", "offset")
    assert _same(quarantined, bad.select("partition", "offset"))
    cols = ["deviceId", "metric", "window_start", "timestamp", "count", "value"]
    got = jobs.current_tier1(spark, tier1_out).select(*cols)
    on_time = lateness.drop_late(readings, window_seconds=30, grace_seconds=30)
    want = windows.tier1_means(on_time, 30).select(*cols)
    assert _close(got, want, cols[:-1])


def test_tier2_stream_ignores_updates_of_closed_windows(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def update(window_s, value, count, record_s, batch):
        ws = t0 + dt.timedelta(seconds=window_s)
        return ("d", "m", ws, ws + dt.timedelta(seconds=30), float(value), count, float(value) * count,
                t0 + dt.timedelta(seconds=record_s), batch)

    # Made-up tier-1 updates, one landed file per micro-batch.
    batches = [
        [update(0, 10, 1, 5, 1), update(30, 20, 1, 35, 1)],
        [update(120, 50, 1, 125, 2)],
        [update(0, 40, 2, 130, 3), update(120, 70, 2, 131, 3)],
    ]
    out = run_dir(spark, "t-tier2-grace")
    landing, ck = os.path.join(out, "landing"), os.path.join(out, "ck")
    for rows in batches:
        spark.createDataFrame(rows, schemas.TIER1_UPDATE).coalesce(1).write.mode("append").parquet(landing)
        stream = stream_declared(spark, landing, schemas.TIER1_UPDATE, max_files_per_trigger=1)
        drain(jobs.start_tier2(stream, out, ck, DRAIN, grace_seconds=30))
    got = sorted(
        (int((r.window_start - t0.replace(tzinfo=None)).total_seconds()), r.value, r.windows)
        for r in jobs.current_tier2(spark, out).collect()
    )
    # The late revision of [0, 30) arrives when stream time is 125 s: its 60 s
    # window closed at 60 + 30 = 90 s, so it is ignored. [120, 180) is open.
    assert got == [(0, 15.0, 2), (120, 70.0, 1)]


@pytest.mark.parametrize(("chunks", "files"), [(1, 1), (1, 4), (2, 20)])
def test_cascade_equals_batch_for_any_files(spark, data_dir, chunks, files):
    """Both tiers and the windows still open, for 1, 4 and 20 landed files and
    over a restart, equal the batch jobs."""
    folder = os.path.join(data_dir, "sf0.001")
    records = read_raw_records(spark, folder)
    out = run_dir(spark, "t-cascade")
    landing, readings_log, tier1_out, tier2_out = (os.path.join(out, n) for n in ("landing", "readings", "tier1", "tier2"))
    for step in _land_in_chunks(records, landing, files, "offset"):
        if step % (files // chunks):
            continue
        raw = stream_declared(spark, landing, schemas.RAW_RECORD, max_files_per_trigger=3)
        drain(jobs.start_unpack(raw, readings_log, os.path.join(out, "bad"), os.path.join(out, "ck-unpack"), DRAIN))
        follow = jobs.readings_log_stream(spark, readings_log)
        drain(jobs.start_tier1_from_readings(follow, tier1_out, os.path.join(out, "ck-tier1"), DRAIN))
        published = jobs.update_log_stream(spark, os.path.join(tier1_out, "updates"))
        drain(jobs.start_tier2(published, tier2_out, os.path.join(out, "ck-tier2"), DRAIN, grace_seconds=None))
    kept = lateness.drop_late(unpack.unpack_records(records)[0], window_seconds=30, grace_seconds=30)
    means = windows.tier1_means(kept, 30)
    keys = ["deviceId", "metric", "window_start", "timestamp"]
    assert _close(jobs.current_tier1(spark, tier1_out).select(*keys, "count", "value"), means, [*keys, "count"])
    assert _close(jobs.current_tier2(spark, tier2_out), windows.rollup_means(means, 60), [*keys, "windows"])
    slowest = unpack.unpack_records(records)[0].groupBy("partition").agg(F.max("record_ts").alias("s")).agg(F.min("s")).first()[0]
    still_open = means.where(F.col("timestamp") > F.lit(slowest) - F.expr("INTERVAL 30 SECONDS"))
    assert still_open.count() > 0
    assert _close(jobs.open_windows(spark, tier1_out).select(*keys, "count", "value"), still_open, [*keys, "count"])


def test_series_clocks_do_not_drop_a_lagging_device(spark):
    """Made-up updates of a device ahead and one an hour behind: the result is
    the same whether they arrive in one micro-batch or in several."""
    t0 = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    rows = []
    for batch, (device, late) in enumerate([("fast", 0), ("slow", 3600), ("fast", -300), ("slow", 3570), ("fast", 0)]):
        start = t0 - dt.timedelta(seconds=late)
        rows.append((device, "m", start, start + dt.timedelta(seconds=30), 1.0 + batch, 1 + batch, 1.0, start, batch))
    found = []
    for files in ([rows], [[row] for row in rows]):
        out = run_dir(spark, "t-clocks")
        landing = os.path.join(out, "landing")
        for part in files:
            spark.createDataFrame(part, schemas.TIER1_UPDATE).coalesce(1).write.mode("append").parquet(landing)
            stream = stream_declared(spark, landing, schemas.TIER1_UPDATE, max_files_per_trigger=1)
            drain(jobs.start_tier2(stream, out, os.path.join(out, "ck"), DRAIN))
        found.append({(r.deviceId, r.window_start, r.value, r.windows) for r in jobs.current_tier2(spark, out).collect()})
    # The last update's window had closed by its device's own clock.
    assert found[0] == found[1] and sorted(value for _, _, value, _ in found[0]) == [1.0, 3.0, 3.0]
