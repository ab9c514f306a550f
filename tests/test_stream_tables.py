"""Registered streams over tables that are files, folders of files, or empty,
and sinks that meet crashes and refused renames."""

import os

import pytest
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.session import run_dir
from gaugeline.sources import sinks
from gaugeline.sources.tables import table_path
from gaugeline.streaming import jobs, runs

STREAMS = {
    runs.bridge_ingest_stream: "device_messages",
    runs.unpack_stream: "metric_records",
    runs.running_means_stream: "readings",
    runs.tier2_aggregation_stream: "tier1_updates",
    runs.aggregator_cascade: "metric_records",
    runs.result_tap: "tier1_updates",
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_files_folders_and_empty_tables(spark, data_dir, job):
    name, source = STREAMS[job], os.path.join(data_dir, "sf0.001")
    table = spark.read.parquet(table_path(source, name))
    folder, empty = run_dir(spark, "t-folder"), run_dir(spark, "t-empty")
    table.repartition(3).write.parquet(table_path(folder, name))
    table.limit(0).write.parquet(table_path(empty, name))
    rounded = lambda df: df.withColumns({c: F.round(c, 6) for c, kind in df.dtypes if kind == "double"})
    one, many = rounded(job(spark, source)), rounded(job(spark, folder))
    assert one.count() == many.count() > 0
    assert one.exceptAll(many).count() == 0
    assert job(spark, empty).where("window_start is not null" if "window_start" in one.columns else "true").count() <= 1


def test_refused_rename_raises(spark, monkeypatch):
    # Made up for the test: a store that refuses every rename.
    real = sinks._fs

    class Refusing:
        def __init__(self, fs):
            self._fs = fs

        def __getattr__(self, name):
            return (lambda *_: False) if name == "rename" else getattr(self._fs, name)

    monkeypatch.setattr(sinks, "_fs", lambda spark, path: (Refusing(real(spark, path)[0]), real(spark, path)[1]))
    with pytest.raises(OSError):
        sinks.write_batch_once(spark.range(3), run_dir(spark, "t-refused"), 1)


def test_log_resumes_after_a_crashed_first_run(spark):
    log = run_dir(spark, "t-crashed")
    rows = spark.range(4).withColumn("batch_id", F.col("id") % 2)
    rows.write.parquet(os.path.join(log, "_staging", "run=left-behind"))
    assert sinks.append_batches_once(rows, log).count() == 4
    assert sinks.append_batches_once(rows, log).count() == 4


def test_tap_totals_survive_a_crash_between_writes(spark, data_dir, monkeypatch):
    out = run_dir(spark, "t-tap")
    sink, tap, checkpoint = (os.path.join(out, x) for x in ("sink", "tap", "checkpoint"))
    real = jobs.write_batch_once

    def crashing(df, path, batch_id):
        if path == tap:
            raise RuntimeError("crash made up for the test")
        return real(df, path, batch_id)

    def start():
        updates = runs.stream_table(spark, os.path.join(data_dir, "sf0.001"), "tier1_updates", schemas.TIER1_UPDATE)
        return jobs.start_result_tap(updates, sink, tap, checkpoint, runs.DRAIN)

    monkeypatch.setattr(jobs, "write_batch_once", crashing)
    with pytest.raises(Exception):
        runs.drain(start())
    monkeypatch.setattr(jobs, "write_batch_once", real)
    runs.drain(start())
    expected = spark.read.parquet(table_path(os.path.join(data_dir, "sf0.001"), "tier1_updates")).count()
    assert jobs.tap_totals(spark, tap).first()["rows"] == expected
