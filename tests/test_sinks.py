"""Sinks: declared schemas, exactly-once update log, order-free upserts."""

import os
import random

import pytest
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.operators import updates as upd
from gaugeline.plans import ingest, updates
from gaugeline.session import run_dir
from gaugeline.sources.tables import SchemaMismatch, read_declared, read_tier1_updates

COLS = schemas.TIER1_UPDATE_COLUMNS


def _content(df):
    return sorted(
        (tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.select(*COLS).collect()),
        key=repr,
    )


def test_declared_schema_rejects_missing_and_mistyped(spark):
    base = run_dir(spark, "schema-test")
    spark.range(3).selectExpr("cast(id as int) as partition", "id as offset").write.parquet(os.path.join(base, "a"))
    with pytest.raises(SchemaMismatch, match="missing column"):
        read_declared(spark, os.path.join(base, "a"), schemas.RAW_RECORD)
    spark.range(3).selectExpr(
        "cast(null as string) as key", "'x' as payload", "current_timestamp() as record_ts",
        "id as partition", "id as offset",
    ).write.parquet(os.path.join(base, "b"))
    with pytest.raises(SchemaMismatch, match="partition is bigint"):
        read_declared(spark, os.path.join(base, "b"), schemas.RAW_RECORD)


def test_raw_sink_round_trip_and_append(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    scanned = ingest.raw_scan(spark, folder)
    written = ingest.raw_sink(spark, folder)
    assert scanned.exceptAll(written).count() == 0 and written.exceptAll(scanned).count() == 0


@pytest.fixture
def update_log(spark, data_dir):
    return read_tier1_updates(spark, os.path.join(data_dir, "odd"))


def test_upsert_is_order_free_and_idempotent(spark, update_log):
    one_shot = updates.upsert_updates(update_log, os.path.join(run_dir(spark, "upsert"), "t"))
    expected = _content(upd.current_updates(update_log))
    assert _content(one_shot) == expected
    ids = [r.batch_id for r in update_log.select("batch_id").distinct().collect()]
    random.Random(7).shuffle(ids)
    groups = [ids[i::4] for i in range(4)]
    table = os.path.join(run_dir(spark, "upsert"), "t")
    for g in groups + [groups[1]]:
        last = updates.upsert_updates(update_log.where(F.col("batch_id").isin(g)), table)
    assert _content(last) == expected


def test_update_log_written_once(spark, update_log):
    log = os.path.join(run_dir(spark, "sink"), "log")
    first = _content(updates.append_updates_once(update_log, log))
    again = _content(updates.append_updates_once(update_log.where("batch_id % 3 = 0"), log))
    assert first == again
    assert len(first) == update_log.dropDuplicates(upd.UPDATE_KEY).count()


def test_batch_log_survives_crashed_attempt(spark):
    from gaugeline.sources.sinks import write_batch_once

    log = os.path.join(run_dir(spark, "crash"), "log")
    rows = spark.range(4).withColumn("batch_id", F.lit(7))
    # A crashed attempt left a partial staging folder behind.
    spark.range(99).write.parquet(os.path.join(log, "_staging", "batch_id=7-dead"))
    assert write_batch_once(rows, log, 7) is True
    assert write_batch_once(rows, log, 7) is False
    back = spark.read.parquet(log)
    assert sorted(r.id for r in back.collect()) == [0, 1, 2, 3]
    assert {r.batch_id for r in back.collect()} == {7}
