"""Jobs over the published tier-1 update log: current rows, tier 2, sinks and
replay checks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gaugeline import schemas
from gaugeline.operators import series, windows
from gaugeline.operators import updates as upd
from gaugeline.session import run_dir
from gaugeline.sources.sinks import append_batches_once, merge_current
from gaugeline.sources.tables import read_tier1_updates

_COLUMNS = schemas.TIER1_UPDATE_COLUMNS


def aggregate_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The current row of each series window: the input of tier 2."""
    return upd.current_updates(read_tier1_updates(spark, folder))


def upsert_updates(updates: DataFrame, table: str) -> DataFrame:
    """Merge updates into the current tier-1 table at ``table`` (highest count
    per series window wins); returns the new snapshot."""
    return merge_current(updates.select(*_COLUMNS), table, upd.WINDOW_KEY, "count")


def tier1_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the whole update log into a new current tier-1 table."""
    table = os.path.join(run_dir(spark, "tier1_upsert"), "tier1_current")
    return upsert_updates(read_tier1_updates(spark, folder), table)


def append_updates_once(updates: DataFrame, log: str) -> DataFrame:
    """Append updates to the update log.

    A batch id already in the log adds nothing, and each update (series,
    window, count) is written once, so replayed batches leave the log as it
    was. Returns the log as read back.
    """
    fresh = upd.distinct_updates(updates.select(*_COLUMNS))
    return append_batches_once(fresh, log).select(*_COLUMNS)


def aggregate_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the update log's micro-batches exactly once into a new log."""
    log = os.path.join(run_dir(spark, "aggregate_sink"), "tier1_updates")
    return append_updates_once(read_tier1_updates(spark, folder), log)


def tier2_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Tier 2 as intended: unweighted 60 s mean of final tier-1 means."""
    current = upd.current_updates(read_tier1_updates(spark, folder))
    return windows.rollup_means(current, windows.TIER2_SECONDS)


def tier2_update_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Tier 2 as a text-keyed cascade computes it: every update is a sample."""
    return windows.update_means(read_tier1_updates(spark, folder), windows.TIER2_SECONDS)


def replayed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Micro-batches written twice into the update log."""
    return upd.replayed_batches(read_tier1_updates(spark, folder))


def latest_tier1_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' most recent window and current mean."""
    return upd.latest_window_per_series(read_tier1_updates(spark, folder))


def update_counts_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Published revisions against the final count, per series window."""
    return upd.update_counts(read_tier1_updates(spark, folder))


def update_lateness_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch, how far tier-1 revisions trail their window end."""
    return upd.update_lateness(read_tier1_updates(spark, folder))


def series_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each final 30 s mean scored against its own series' preceding hour, as a
    basis for alerts on failing devices."""
    return series.anomaly_scores(upd.current_updates(read_tier1_updates(spark, folder)))


def series_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' straight-line trend and its value one hour ahead, to see a
    disk or memory fill up in time."""
    return series.trend_forecast(upd.current_updates(read_tier1_updates(spark, folder)))
