"""The raw log without repeated deliveries, against a plain-Python version, for
any split into micro-batches and across a restart."""

import os
import random

import pytest
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.functions.text import repair_utf8
from gaugeline.session import run_dir
from gaugeline.sources.tables import table_path
from gaugeline.streaming import jobs, runs

MINUTE = 60_000_000


def _once(rows):
    """Rows (payload, micros) in order of arrival that no equal payload precedes
    by up to ten minutes."""
    last, kept = {}, []
    for payload, at in rows:
        if payload is None or payload not in last or at - last[payload] > 10 * MINUTE:
            kept.append((payload, at))
        last[payload] = at
    return kept


def _land(spark, rows, folder, first, last):
    data = [(p, at, "topics/metrics") for p, at in rows[first:last]]
    landed = spark.createDataFrame(data, "payload binary, at bigint, topic string")
    columns = [F.col(f.name) if f.name in ("payload", "topic") else F.timestamp_micros("at").alias(f.name)
               if f.name == "received_at" else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.DEVICE_MESSAGE.fields]
    landed.select(*columns).coalesce(1).write.mode("append").parquet(folder)


def _drain(spark, folder, out):
    stream = spark.readStream.schema(schemas.DEVICE_MESSAGE).option("maxFilesPerTrigger", 1).parquet(folder)
    runs.drain(jobs.start_deduplicated_bridge(stream, out, os.path.join(out, "checkpoint"), runs.DRAIN))


def _log(spark, out):
    log = spark.read.parquet(os.path.join(out, "raw_log"))
    return sorted(log.select("payload", F.unix_micros("record_ts")).collect(), key=str)


@pytest.mark.parametrize("files", [1, 5])
def test_equals_plain_version_for_any_split(spark, files):
    # Made-up payloads: few different ones, so that most arrive again, some at
    # the same instant and some exactly ten minutes later.
    rng = random.Random(3)
    times = sorted(rng.randrange(0, 90) * MINUTE for _ in range(120))
    rows = [(rng.choice([b"a", b"b", b"c", b"", None]), at) for at in times] + [(b"d", 100 * MINUTE), (b"d", 110 * MINUTE)]
    rows += [(b"d", 120 * MINUTE), (b"d", 130 * MINUTE + 1)]
    folder, out = run_dir(spark, "t-repeats"), run_dir(spark, "t-repeats-out")
    edges = [len(rows) * i // files for i in range(files + 1)]
    for i, (first, last) in enumerate(zip(edges, edges[1:])):
        _land(spark, rows, folder, first, last)
        if i == files // 2:
            _drain(spark, folder, out)  # stops here and goes on from its checkpoint
    _drain(spark, folder, out)
    want = [(None if p is None else p.decode(), at) for p, at in _once(rows)]
    assert [tuple(r) for r in _log(spark, out)] == sorted(want, key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_landed_messages_given_twice_change_nothing(spark, data_dir, scale):
    source = os.path.join(data_dir, scale)
    messages = spark.read.schema(schemas.DEVICE_MESSAGE).parquet(table_path(source, "device_messages"))
    twice = run_dir(spark, "t-twice")
    messages.unionAll(messages.where("payload is not null")).write.parquet(table_path(twice, "device_messages"))
    once = runs.deduplicated_ingest_stream(spark, source)
    assert once.exceptAll(runs.deduplicated_ingest_stream(spark, twice)).count() == 0
    on_topic = messages.where("topic = 'topics/metrics' and received_at is not null").orderBy("received_at")
    rows = on_topic.select("payload", F.unix_micros("received_at"), repair_utf8("payload")).collect()
    timed = once.where("record_ts is not null")
    assert timed.count() == len(_once([(None if p is None else bytes(p), at) for p, at, _ in rows])) > 0
