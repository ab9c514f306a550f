"""The aggregator and the whole flow as batch jobs, with every stage written.

* :func:`tier1_aggregation`: raw log -> quarantine + tier-1 table.
* :func:`aggregator_batch`: raw log -> quarantine + tier-1 + tier-2 tables.
* :func:`messages_to_rollup`: landed messages -> raw log -> quarantine ->
  tier-1 -> tier-2.

Tier tables are partitioned by the UTC date of their windows.

Tier 2 reads the written tier-1 table, as the streaming cascade does, so the
tier-1 result is computed once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.time import utc_date
from gaugeline.operators import corrections, lateness, updates, windows
from gaugeline.plans.ingest import bridge_to_log, unpack_to_tables, unpacked_readings
from gaugeline.session import run_dir
from gaugeline.sources.kafka import means_to_messages
from gaugeline.sources.sinks import append_table, keep_highest, write_table
from gaugeline.sources.tables import read_device_messages, read_raw_records, read_tier1_updates

TIER1_SCHEMA = (
    "deviceId string, metric string, window_start timestamp, timestamp timestamp, value double, count bigint"
)
TIER2_SCHEMA = (
    "deviceId string, metric string, window_start timestamp, timestamp timestamp, value double, windows bigint"
)
GRACE = 30
#: Topics on which consumers expect the two tiers.
TIER1_TOPIC = "metrics-aggregation-hourly"
TIER2_TOPIC = "metrics-aggregation-daily"


def _write_dated(df: DataFrame, path: str, schema: str) -> DataFrame:
    """Write a tier table partitioned by the UTC date of ``window_start`` (so
    readers of a day prune the rest) and return it read back. Rows of a day are
    brought together first, so its files do not multiply with the tasks."""
    dated = df.withColumn("window_date", utc_date("window_start")).hint("rebalance", "window_date")
    write_table(dated, path, partition_by=["window_date"])
    columns = [c.split()[0] for c in schema.split(", ")]
    return df.sparkSession.read.schema(f"{schema}, window_date date").parquet(path).select(*columns)


def aggregate_tier1(
    records: DataFrame,
    out: str,
    *,
    window_seconds: int = windows.TIER1_SECONDS,
    grace_seconds: int | None = GRACE,
    position=("partition", "offset"),
) -> DataFrame:
    """Unpack raw records (quarantining rejects), drop late readings when a
    grace is given, average per series window and write ``<out>/tier1``."""
    readings = unpack_to_tables(records, out, position=position)
    if grace_seconds is not None:
        readings = lateness.drop_late(
            readings, window_seconds=window_seconds, grace_seconds=grace_seconds
        )
    return _write_dated(windows.tier1_means(readings, window_seconds), os.path.join(out, "tier1"), TIER1_SCHEMA)


def rollup_tier2(tier1: DataFrame, out: str, window_seconds: int = windows.TIER2_SECONDS) -> DataFrame:
    """Roll the tier-1 table up and write ``<out>/tier2``."""
    return _write_dated(windows.rollup_means(tier1, window_seconds), os.path.join(out, "tier2"), TIER2_SCHEMA)


def tier1_aggregation(spark: SparkSession, folder: str) -> DataFrame:
    """The aggregator's tier 1 in batch: 30 s means with 30 s grace."""
    out = run_dir(spark, "tier1_aggregation")
    return aggregate_tier1(read_raw_records(spark, folder), out)


def aggregator_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The whole aggregator in batch: tier 1 (30 s, 30 s grace), then tier 2 (60 s)."""
    out = run_dir(spark, "aggregator_batch")
    tier1 = aggregate_tier1(read_raw_records(spark, folder), out)
    return rollup_tier2(tier1, out)


def messages_to_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Landed messages through the bridge into a raw log, then both tiers.

    The bridge's raw log is in arrival order, so no reading is late.
    """
    out = run_dir(spark, "messages_to_rollup")
    raw = bridge_to_log(read_device_messages(spark, folder), os.path.join(out, "raw_log"))
    tier1 = aggregate_tier1(raw, out, grace_seconds=None, position=())
    return rollup_tier2(tier1, out)


def current_means(spark: SparkSession, table: str) -> DataFrame:
    """A tier-1 table with its corrections: each window's row with the most
    readings, with its ``window_date``."""
    rows = spark.read.schema(f"{TIER1_SCHEMA}, window_date date").parquet(table)
    return keep_highest(rows, [*corrections.WINDOW_KEY, "window_date"], "count")


def correct_means(table: str, changed: DataFrame) -> None:
    """Add the windows in ``changed`` to the tier-1 table at ``table``, for
    :func:`current_means` to read.

    Only the days that change get new files, and nothing is deleted. A window
    that the table already has with as many readings is left out, so a second
    run adds nothing, and one that was cut off is completed by the next.
    """
    spark = changed.sparkSession
    columns = [c.split()[0] for c in TIER1_SCHEMA.split(", ")]
    dated = changed.select(*columns, utc_date("window_start").alias("window_date"))
    days = [day for (day,) in dated.select("window_date").distinct().collect()]
    rows = spark.read.schema(f"{TIER1_SCHEMA}, window_date date").parquet(table)
    known = rows.where(F.col("window_date").isin(days)).select(*corrections.WINDOW_KEY, "count")
    fresh = dated.join(known, [*corrections.WINDOW_KEY, "count"], "left_anti").select(*dated.columns)
    if days and not fresh.isEmpty():
        append_table(fresh.hint("rebalance", "window_date"), table, partition_by=["window_date"])


def late_mean_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Tier 1 corrected with the readings that came too late for their window:
    the windows that changed, with their old and new means."""
    out = run_dir(spark, "late_mean_corrections")
    aggregate_tier1(read_raw_records(spark, folder), out)
    changes = os.path.join(out, "corrections")
    write_table(corrections.late_corrections(unpacked_readings(spark, out)), changes)
    changed = spark.read.parquet(changes)
    correct_means(os.path.join(out, "tier1"), changed)
    return changed


def published_means_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Published tier-1 means against those recomputed from the raw log, to find
    windows that were lost, made up or wrong."""
    recomputed = aggregate_tier1(read_raw_records(spark, folder), run_dir(spark, "published_means_audit"))
    return corrections.audit_means(updates.current_updates(read_tier1_updates(spark, folder)), recomputed)


def publish_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Both tiers of the raw log as broker messages on a topic each, written to
    an outbound folder in the shape a Kafka sink takes."""
    out = run_dir(spark, "publish_aggregates")
    tier1 = aggregate_tier1(read_raw_records(spark, folder), out)
    topics = {TIER1_TOPIC: tier1, TIER2_TOPIC: rollup_tier2(tier1, out)}
    first, second = (means_to_messages(means, topic) for topic, means in topics.items())
    outbound = os.path.join(out, "outbound")
    write_table(first.unionByName(second), outbound)
    return spark.read.parquet(outbound)
