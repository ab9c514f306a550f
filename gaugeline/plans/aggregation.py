"""Aggregation jobs over landed readings: windows, both tiers, lateness and
running means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.validity import is_valid_reading
from gaugeline.operators import fleet, lateness, running, series, windows
from gaugeline.session import run_dir
from gaugeline.sources.tables import read_readings

TIER1 = windows.TIER1_SECONDS
TIER2 = windows.TIER2_SECONDS
GRACE = 30
HOUR = 3600
DAY = 86400
HOURLY_GRACE = 90


def valid_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with device, metric, timestamp and value present."""
    return read_readings(spark, folder).where(is_valid_reading())


def tumbling_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid reading with its 30 s record-time window."""
    d = windows.assign_windows(valid_readings(spark, folder), TIER1)
    return d.select(
        "deviceId", "metric", "value", "record_ts", "partition", "offset", "pos", "window_start", "window_end"
    )


def window_accumulators(spark: SparkSession, folder: str) -> DataFrame:
    """Count, sum and latest device second per series and 30 s window."""
    return windows.window_accumulators(valid_readings(spark, folder), TIER1)


def tier1_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Tier 1: mean per series and 30 s record-time window, nothing dropped."""
    return windows.tier1_means(valid_readings(spark, folder), TIER1)


def tier1_mean_payload_time(spark: SparkSession, folder: str) -> DataFrame:
    """Tier 1 windowed on the device's own timestamp."""
    return windows.tier1_means(valid_readings(spark, folder), TIER1, time_col="timestamp")


def tier1_mean_text_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Tier 1 keyed by joined ``device-metric`` text (colliding pairs merge)."""
    return windows.tier1_means_text_keyed(valid_readings(spark, folder), TIER1)


def hourly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Tier 1 with the long configuration: 1 h windows, 90 s grace."""
    kept = lateness.drop_late(valid_readings(spark, folder), window_seconds=HOUR, grace_seconds=HOURLY_GRACE)
    return windows.tier1_means(kept, HOUR)


def tier1_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly series means by record time, late readings dropped."""
    return hourly_means(spark, folder)


def hourly_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly means (90 s grace) rolled up into UTC-day means."""
    return windows.rollup_means(hourly_means(spark, folder), DAY, count_name="hours")


def tier2_from_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Both tiers from readings: 30 s means, then 60 s unweighted means."""
    return windows.rollup_means(windows.tier1_means(valid_readings(spark, folder), TIER1), TIER2)


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings a 30 s window with 30 s grace drops, with the closing stream time."""
    marked = lateness.mark_late(valid_readings(spark, folder), window_seconds=TIER1, grace_seconds=GRACE)
    return marked.where("late").select(
        "partition", "offset", "pos", "deviceId", "metric", "record_ts", "window_end", "stream_time"
    )


def late_drop_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per log partition: valid readings and how many are late."""
    marked = lateness.mark_late(valid_readings(spark, folder), window_seconds=TIER1, grace_seconds=GRACE)
    return marked.groupBy("partition").agg(
        F.count(F.lit(1)).alias("readings"), F.count(F.when(F.col("late"), 1)).alias("late")
    )


def running_means(spark: SparkSession, folder: str) -> DataFrame:
    """The revised tier-1 mean after every reading."""
    return running.running_means(valid_readings(spark, folder), TIER1)


def gap_filled_means(spark: SparkSession, folder: str) -> DataFrame:
    """Tier-1 means on an unbroken 30 s grid, silent windows filled with the
    last mean, for charts, comparisons and forecasts."""
    return series.fill_gaps(tier1_mean(spark, folder), TIER1)


def metric_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each device's metrics move together over 30 s windows, to
    trace a fault in one metric back to another."""
    return series.metric_correlations(tier1_mean(spark, folder))


def fleet_window_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each metric over all devices per 30 s window, for a dashboard."""
    return fleet.window_summary(tier1_mean(spark, folder), TIER1)


def fleet_quantile_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Median and upper percentiles of each metric per hour and UTC day. Hourly
    summaries are stored, and days come from these alone, so they can still be
    built when the readings are gone."""
    path = f"{run_dir(spark, 'fleet_quantile_rollup')}/hourly"
    fleet.quantile_summaries(valid_readings(spark, folder), HOUR).write.parquet(path)
    hourly = spark.read.parquet(path)
    tiers = {"hourly": (hourly, HOUR), "daily": (fleet.merged_summaries(hourly, DAY), DAY)}
    hours, days = (fleet.summary_quantiles(s, n).select(F.lit(tier).alias("tier"), "*") for tier, (s, n) in tiers.items())
    return hours.unionAll(days)
