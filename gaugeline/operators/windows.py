"""Tumbling windows and the two aggregation tiers.

Tier 1 averages each series (device and metric, compared as two columns) over
epoch-aligned windows of record time. Tier 2 rolls the final tier-1 means up
into longer windows as an unweighted mean of window means. Every aggregation
groups by series *and* window, so a hot device or series spreads over many
tasks, and Spark aggregates partially before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.text import series_key
from gaugeline.functions.time import cut_to_second, window_end, window_start

TIER1_SECONDS = 30
TIER2_SECONDS = 60


def assign_windows(df: DataFrame, seconds: int = TIER1_SECONDS, time_col: str = "record_ts") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the ``seconds`` window of ``time_col``."""
    return df.withColumn("window_start", window_start(time_col, seconds)).withColumn(
        "window_end", window_end("window_start", seconds)
    )


def window_accumulators(
    readings: DataFrame, seconds: int = TIER1_SECONDS, time_col: str = "record_ts"
) -> DataFrame:
    """Fold readings per series and window into count, sum and latest device
    time (cut to the second)."""
    return (
        readings.groupBy("deviceId", "metric", window_start(time_col, seconds).alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.sum("value").alias("sum"),
            F.max("timestamp").alias("_max_ts"),
        )
        .select(
            "deviceId",
            "metric",
            "window_start",
            window_end("window_start", seconds).alias("window_end"),
            "count",
            "sum",
            cut_to_second("_max_ts").alias("max_ts"),
        )
    )


def tier1_means(
    readings: DataFrame, seconds: int = TIER1_SECONDS, time_col: str = "record_ts"
) -> DataFrame:
    """Mean per series and window, stamped with the window end.

    Columns: ``deviceId, metric, window_start, timestamp, value, count``. A NaN
    reading makes its window's mean NaN; repeated readings count again.
    """
    return (
        readings.groupBy("deviceId", "metric", window_start(time_col, seconds).alias("window_start"))
        .agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("count"))
        .select(
            "deviceId",
            "metric",
            "window_start",
            window_end("window_start", seconds).alias("timestamp"),
            "value",
            "count",
        )
    )


def with_measured_time(readings: DataFrame) -> DataFrame:
    """Add ``measured``: the record time, less what a reading's timestamp lies
    before the newest one of its device in the same record. Differences between
    a device's own timestamps hold however wrong its clock is."""
    newest = F.max("timestamp").over(Window.partitionBy("partition", "offset", "deviceId"))
    age = F.unix_micros(newest) - F.unix_micros("timestamp")
    return readings.withColumn("measured", F.timestamp_micros(F.unix_micros("record_ts") - age))


def tier1_means_text_keyed(readings: DataFrame, seconds: int = TIER1_SECONDS) -> DataFrame:
    """Tier 1 grouped by the joined ``device-metric`` text, as a text-keyed
    aggregator does: pairs whose labels collide are merged into one series."""
    return (
        readings.groupBy(series_key().alias("series_key"), window_start("record_ts", seconds).alias("window_start"))
        .agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("count"))
        .select(
            "series_key",
            "window_start",
            window_end("window_start", seconds).alias("timestamp"),
            "value",
            "count",
        )
    )


def rollup_means(
    tier1: DataFrame, seconds: int = TIER2_SECONDS, count_name: str = "windows"
) -> DataFrame:
    """Tier 2: unweighted mean of final tier-1 means per series and longer window.

    Each tier-1 row is placed by its ``window_start``, never by its end stamp,
    which would push the last inner window into the next outer one. Counts do
    not weight the mean. Columns: ``deviceId, metric, window_start, timestamp,
    value, <count_name>``.
    """
    return (
        tier1.groupBy("deviceId", "metric", window_start("window_start", seconds).alias("_outer"))
        .agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias(count_name))
        .select(
            "deviceId",
            "metric",
            F.col("_outer").alias("window_start"),
            window_end("_outer", seconds).alias("timestamp"),
            "value",
            count_name,
        )
    )


def update_means(updates: DataFrame, seconds: int = TIER2_SECONDS) -> DataFrame:
    """Tier 2 as a text-keyed cascade wires it: the key still holds the tier-1
    window, so each published update of one tier-1 window is a sample, grouped
    by the longer window of the update's own record time."""
    return (
        updates.groupBy(
            "deviceId",
            "metric",
            F.col("window_start").alias("tier1_start"),
            window_start("record_ts", seconds).alias("_outer"),
        )
        .agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("updates"))
        .select(
            "deviceId",
            "metric",
            "tier1_start",
            F.col("_outer").alias("window_start"),
            window_end("_outer", seconds).alias("timestamp"),
            "value",
            "updates",
        )
    )
