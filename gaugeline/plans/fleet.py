"""Fleet health and data-quality reports over landed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators import profiles
from gaugeline.plans.aggregation import TIER1, valid_readings
from gaugeline.sources.tables import read_readings


def series_key(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct series with their ``device-metric`` label and reading count."""
    return profiles.series_keys(valid_readings(spark, folder))


def series_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Series whose label text collides with another series' label."""
    return profiles.series_key_collisions(valid_readings(spark, folder))


def metric_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Metric names differing from another only by case or outer white space."""
    return profiles.metric_name_variants(read_readings(spark, folder))


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: all rows against distinct rows, where they differ."""
    return profiles.duplicate_readings(read_readings(spark, folder))


def clock_skew_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: lag of record time behind device time; frozen clocks."""
    return profiles.clock_skew(valid_readings(spark, folder))


def reporting_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: gaps between consecutive distinct record times."""
    return profiles.reporting_intervals(valid_readings(spark, folder))


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of empty 30 s windows inside each series' reporting span."""
    return profiles.series_gaps(valid_readings(spark, folder), TIER1)


def series_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every series with counts and first/last times."""
    return profiles.series_inventory(valid_readings(spark, folder))


def device_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: last times, readings and metrics covered."""
    return profiles.device_last_seen(valid_readings(spark, folder))


def metric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per metric name: counts of rows, nulls, NaNs; value range and mean."""
    return profiles.metric_profile(read_readings(spark, folder))


def busiest_devices_top10(spark: SparkSession, folder: str) -> DataFrame:
    """The ten devices sending the most readings, with their share."""
    return profiles.busiest_devices(valid_readings(spark, folder), 10)


def active_devices_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct devices per 5-minute window of record time."""
    return profiles.active_devices_approx(valid_readings(spark, folder), 300)


def distinct_series_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct series."""
    return profiles.distinct_series_approx(valid_readings(spark, folder))


def metric_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of each metric."""
    return profiles.metric_quantiles_approx(valid_readings(spark, folder))

