"""Late corrections, audits, published messages and quantile summaries."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.operators import corrections, fleet, series, unpack, windows
from gaugeline.plans import aggregation, ingest, jobs
from gaugeline.session import run_dir
from gaugeline.sources.tables import read_raw_records
from tests.support import assert_same_rows, spark_rows

T0 = dt.datetime(2024, 1, 1, 23, 59, tzinfo=dt.timezone.utc)
MEANS = ["deviceId", "metric", "window_start", "timestamp", "value", "count"]


def _files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names}


def test_corrected_table_holds_all_readings(spark, data_dir):
    records = read_raw_records(spark, os.path.join(data_dir, "sf0.001"))
    out = run_dir(spark, "t-corrections")
    before = jobs.aggregate_tier1(records, out).toPandas()
    readings = ingest.unpacked_readings(spark, out)
    changed = corrections.late_corrections(readings)
    table = os.path.join(out, "tier1")
    jobs.correct_means(table, changed)
    files = _files(table)
    corrected = jobs.current_means(spark, table).select(*MEANS)
    assert changed.count() > 0 and len(before) <= corrected.count()
    assert_same_rows(spark_rows(corrected), spark_rows(windows.tier1_means(readings).select(*MEANS)))
    assert changed.where("count <> old_count + late").count() == 0
    jobs.correct_means(table, changed)
    assert _files(table) == files


def test_only_touched_days_get_files(spark):
    # Made-up readings of two days, of which only the second has a late one.
    arrivals = [(0, 1.0), (30, 2.0), (60, 3.0), (150, 5.0), (62, 4.0), (63, float("nan"))]
    rows = [("d", "m", T0, v, T0 + dt.timedelta(seconds=s), 0, i, 0) for i, (s, v) in enumerate(arrivals)]
    readings = spark.createDataFrame(rows, schemas.READING)
    table = os.path.join(run_dir(spark, "t-days"), "tier1")
    on_time = readings.where("offset < 4")
    jobs._write_dated(windows.tier1_means(on_time), table, jobs.TIER1_SCHEMA)
    before = _files(os.path.join(table, "window_date=2024-01-01"))
    changed = corrections.late_corrections(readings)
    row = changed.first()
    assert (row.late, row.old_count, row.old_value, row["count"], str(row.value)) == (2, 1, 3.0, 3, "nan")
    jobs.correct_means(table, changed)
    assert _files(os.path.join(table, "window_date=2024-01-01")) == before
    assert jobs.current_means(spark, table).count() == 4
    jobs.correct_means(table, changed.limit(0))
    assert jobs.current_means(spark, table).count() == 4


def test_audit_statuses(spark):
    nan, start = float("nan"), T0.replace(second=0)
    # Made-up means: equal, both NaN, one NaN, another count, and one on each side alone.
    published = [("a", 1, 1.0), ("b", 1, nan), ("c", 1, nan), ("d", 1, 1.0), ("e", 2, 1.0), ("f", 1, 1e12)]
    recomputed = [("a", 1, 1.0), ("b", 1, nan), ("c", 1, 2.0), ("d", 2, 1.0), ("x", 2, 1.0), ("f", 1, 1e12 + 100)]
    sides = [
        spark.createDataFrame([(d, "m", start, n, v) for d, n, v in rows], "deviceId string, metric string, window_start timestamp, count long, value double")
        for rows in (published, recomputed)
    ]
    found = {r.deviceId: r.status for r in corrections.audit_means(*sides).collect()}
    assert found == {"a": "same", "b": "same", "c": "different", "d": "different", "e": "unexpected", "f": "same", "x": "missing"}


def test_audit_covers_both_sides(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    audit = jobs.published_means_audit(spark, folder)
    assert audit.where("recomputed_count is not null").count() == jobs.tier1_aggregation(spark, folder).count()
    assert audit.where("status = 'missing' and published_count is not null").count() == 0


def test_messages_unpack_to_the_means(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    sent = jobs.publish_aggregates(spark, folder)
    assert sent.groupBy("topic", "key").count().where("count > 1").count() == 0
    tiers = {r.topic: r["count"] for r in sent.groupBy("topic").count().collect()}
    assert tiers == {jobs.TIER1_TOPIC: jobs.tier1_aggregation(spark, folder).count(), jobs.TIER2_TOPIC: jobs.aggregator_batch(spark, folder).count()}
    as_records = sent.select(F.concat(F.lit("["), "value", F.lit("]")).alias("payload"), F.lit(None).cast("timestamp").alias("record_ts"))
    back, rejected = unpack.unpack_records(as_records, position=())
    assert rejected.count() == 0
    columns = ["deviceId", "metric", "timestamp", "value"]
    assert_same_rows(spark_rows(back.select(*columns)), spark_rows(sent.select("deviceId", "metric", "timestamp", F.col("mean").alias("value"))))


def test_keys_of_colliding_names_differ(spark):
    from gaugeline.sources.kafka import means_to_messages

    rows = [("a-b", "c", T0, T0, 1.0), ("a", "b-c", T0, T0, 1.0)]
    means = spark.createDataFrame(rows, "deviceId string, metric string, window_start timestamp, timestamp timestamp, value double")
    assert means_to_messages(means, "t").select("key").distinct().count() == 2


def test_raw_messages_keep_their_bytes(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    sent = ingest.publish_raw_records(spark, folder)
    texts = sent.select(F.col("value").cast("string").alias("payload"))
    logged = ingest.bridge_ingest(spark, folder).select("payload")
    assert sent.where("key is not null or topic <> 'metrics'").count() == 0
    assert texts.exceptAll(logged).count() == 0 == logged.exceptAll(texts).count()


def test_backlogs_spread_over_the_time_they_cover(spark, data_dir):
    # Made-up record: three readings a minute apart, sent at once by a device
    # whose clock is a year behind, and one of another device.
    slow = [T0 - dt.timedelta(days=365, minutes=m) for m in (2, 1, 0)]
    rows = [("d", "m", t, 1.0, T0, 0, 0, i) for i, t in enumerate(slow)] + [("e", "m", T0, 1.0, T0, 0, 0, 3)]
    measured = windows.with_measured_time(spark.createDataFrame(rows, schemas.READING)).orderBy("pos").select(F.unix_seconds("measured")).collect()
    assert [m - T0.timestamp() for (m,) in measured] == [-120, -60, 0, 0]
    folder = os.path.join(data_dir, "sf0.001")
    total = ingest.backlog_restored_means(spark, folder).agg(F.sum("count")).first()[0]
    assert total == ingest.unpack_measures(spark, folder).count()


def test_long_silences_and_blocks(spark):
    # Made-up means with a silence of three days, in blocks of a day.
    at = [0, 30, 3 * 86_400, 3 * 86_400 + 90]
    rows = [("d", "m", T0 + dt.timedelta(seconds=s), float("nan") if s == 30 else float(s), 2) for s in at]
    means = spark.createDataFrame(rows, "deviceId string, metric string, window_start timestamp, value double, count long")
    filled = series.fill_gaps(means)
    assert filled.count() == at[-1] // 30 + 1 == filled.select("window_start").distinct().count()
    assert filled.where("isnan(value)").count() == 3 * 86_400 // 30 - 1 and filled.where("count > 0").count() == 4


def test_scores_do_not_depend_on_scale_or_blocks(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    means = aggregation.tier1_mean(spark, folder)
    scores = series.anomaly_scores(means).select("deviceId", "metric", "window_start", "history", "score")
    scaled = series.anomaly_scores(means.withColumn("value", F.col("value") * 1024), block_seconds=7200)
    assert scores.where("score is not null").count() > 0
    assert_same_rows(spark_rows(scores), spark_rows(scaled.select(*scores.columns)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_keep_their_rank_error(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    found = aggregation.fleet_quantile_rollup(spark, folder).collect()
    values = aggregation.valid_readings(spark, folder).where(~F.isnan("value")).select("metric", F.unix_seconds("record_ts").alias("t"), "value").toPandas()
    assert {r.tier for r in found} == {"hourly", "daily"}
    sizes = {"hourly": 3600, "daily": 86_400}
    groups = {(tier, *key): sorted(g) for tier, s in sizes.items() for key, g in values.groupby(["metric", values.t // s * s]).value}
    assert len(groups) == len(found)
    for r in found:
        own = groups[r.tier, r.metric, int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp())]
        n = len(own)
        assert r.readings == n
        for name, q in fleet.QUANTILES.items():
            low, high = max(1, int((q - 0.005) * n)), min(n, -int(-(q + 0.005) * n // 1))
            assert own[low - 1] <= r[name] <= own[high - 1], (r.tier, r.metric, name)
