"""Fleet and series diagnostics over landed readings.

These answer operational questions (which series exist, which devices are hot,
skewed clocks, cadence, gaps, data quality). All are aggregations that Spark
pre-aggregates map-side; where consecutive values must be compared, work is
split by time bucket so one hot device never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.text import metric_normal_form, series_key
from gaugeline.functions.time import seconds_between, window_end, window_start
from gaugeline.operators.dedupe import rows_against_distinct
from gaugeline.schemas import READING



def series_keys(valid: DataFrame) -> DataFrame:
    """Distinct series with their ``device-metric`` label and reading count."""
    return valid.groupBy("deviceId", "metric").agg(F.count("*").alias("readings")).select(
        "deviceId", "metric", series_key().alias("series_key"), "readings"
    )


def series_key_collisions(valid: DataFrame) -> DataFrame:
    """Series whose ``device-metric`` label is shared by another series."""
    per_series = series_keys(valid)
    same_label = Window.partitionBy("series_key")
    return (
        per_series.withColumn("_pairs", F.count("*").over(same_label))
        .where(F.col("_pairs") > 1)
        .select("series_key", "deviceId", "metric", "readings")
    )


def metric_name_variants(readings: DataFrame) -> DataFrame:
    """Raw metric names that share a normal form (trimmed, lower-cased) with
    another raw name."""
    per_name = (
        readings.where(F.col("metric").isNotNull())
        .groupBy("metric")
        .agg(F.count("*").alias("readings"))
        .withColumn("normalized", metric_normal_form("metric"))
    )
    same_form = Window.partitionBy("normalized")
    return (
        per_name.withColumn("_names", F.count("*").over(same_form))
        .where(F.col("_names") > 1)
        .select("metric", "normalized", "readings")
    )


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Per device: rows against distinct rows, for devices with repeats.

    Rows are equal when all columns are; null equals null and NaN equals NaN.
    Only rows whose hash repeats are compared column by column.
    """
    return rows_against_distinct(readings, "deviceId", [f.name for f in READING.fields])


def clock_skew(valid: DataFrame) -> DataFrame:
    """Per device: lag of record time behind device time, and how many distinct
    device timestamps it sent (1 means a frozen clock)."""
    lag = seconds_between("record_ts", "timestamp")
    return valid.groupBy("deviceId").agg(
        F.count("*").alias("readings"),
        F.min(lag).alias("min_lag_s"),
        F.max(lag).alias("max_lag_s"),
        F.avg(lag).alias("avg_lag_s"),
        F.count_distinct("timestamp").alias("distinct_timestamps"),
    )


def arrival_delay(readings: DataFrame) -> DataFrame:
    """Per device: delay from each reading's device time to the broker arrival
    of the message that carried it (``record_ts`` holds the arrival time).

    The least delay is the device clock's offset plus the fastest transport;
    ``mean_excess_s`` (mean minus least) is the transport and queueing delay on
    top of it, so a steady clock offset and a slow path can be told apart.
    ``readings_ahead`` counts readings that arrived before their device time,
    which only a clock running ahead explains. Every aggregate is algebraic,
    so a hot device is combined map-side before the shuffle by device.
    """
    delay = seconds_between("record_ts", "timestamp")
    return (
        readings.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("deviceId")
        .agg(
            F.count("*").alias("readings"),
            F.min(delay).alias("min_delay_s"),
            F.avg(delay).alias("avg_delay_s"),
            F.max(delay).alias("max_delay_s"),
            F.sum(F.when(delay < 0, 1).otherwise(0)).alias("readings_ahead"),
            F.min("record_ts").alias("first_arrival"),
            F.max("record_ts").alias("last_arrival"),
        )
        .withColumn("mean_excess_s", F.col("avg_delay_s") - F.col("min_delay_s"))
    )


def consecutive_gaps(
    df: DataFrame, key: str, time_col: str, bucket_seconds: int = 300
) -> DataFrame:
    """Per ``key``: number of distinct times and the least, greatest and mean
    gap (seconds) between consecutive distinct times.

    Distinct times are cut into time buckets; gaps inside a bucket come from a
    window over that bucket only, and the gap across two buckets from a small
    per-bucket table. No key is ever sorted whole in one task.
    """
    times = df.select(key, time_col).distinct().withColumn("_b", window_start(time_col, bucket_seconds))
    in_bucket = Window.partitionBy(key, "_b").orderBy(time_col)
    gaps = times.withColumn(
        "_gap", F.unix_micros(time_col) - F.unix_micros(F.lag(time_col).over(in_bucket))
    )
    buckets = gaps.groupBy(key, "_b").agg(
        F.count("*").alias("_n"),
        F.min(time_col).alias("_first"),
        F.max(time_col).alias("_last"),
        F.min("_gap").alias("_min_gap"),
        F.max("_gap").alias("_max_gap"),
    )
    across = Window.partitionBy(key).orderBy("_b")
    buckets = buckets.withColumn(
        "_edge", F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(across))
    )
    per_key = buckets.groupBy(key).agg(
        F.sum("_n").alias("records"),
        F.min(F.least("_min_gap", "_edge")).alias("_lo"),
        F.max(F.greatest("_max_gap", "_edge")).alias("_hi"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )
    us = F.lit(1_000_000.0)
    span = F.unix_micros("_last") - F.unix_micros("_first")
    return per_key.select(
        key,
        "records",
        (F.col("_lo") / us).alias("min_gap_s"),
        (F.col("_hi") / us).alias("max_gap_s"),
        F.when(F.col("records") > 1, span / us / (F.col("records") - 1)).alias("avg_gap_s"),
    )


def reporting_intervals(valid: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Per device: distinct record times and the gaps between consecutive ones."""
    return consecutive_gaps(valid, "deviceId", "record_ts", bucket_seconds)


def series_gaps(valid: DataFrame, seconds: int = 30) -> DataFrame:
    """Runs of empty windows between a series' first and last reporting window."""
    windows = valid.select("deviceId", "metric", window_start("record_ts", seconds).alias("ws")).distinct()
    order = Window.partitionBy("deviceId", "metric").orderBy("ws")
    size = seconds * 1_000_000
    prev = F.lag("ws").over(order)
    d = windows.withColumn("_prev", prev)
    missing = ((F.unix_micros("ws") - F.unix_micros("_prev")) / F.lit(size)).cast("long") - 1
    return (
        d.withColumn("missing_windows", missing)
        .where(F.col("missing_windows") > 0)
        .select(
            "deviceId",
            "metric",
            window_end("_prev", seconds).alias("gap_start"),
            F.col("ws").alias("gap_end"),
            "missing_windows",
        )
    )


def series_inventory(valid: DataFrame) -> DataFrame:
    """Every series with counts and first/last record and device times."""
    return valid.groupBy("deviceId", "metric").agg(
        F.count("*").alias("readings"),
        F.count(F.when(F.isnan("value"), 1)).alias("nan_values"),
        F.min("record_ts").alias("first_record_ts"),
        F.max("record_ts").alias("last_record_ts"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def device_last_seen(valid: DataFrame) -> DataFrame:
    """Per device: last record and device time, readings and distinct metrics."""
    return valid.groupBy("deviceId").agg(
        F.max("record_ts").alias("last_record_ts"),
        F.max("timestamp").alias("last_timestamp"),
        F.count("*").alias("readings"),
        F.count_distinct("metric").alias("metrics"),
    )


def metric_profile(readings: DataFrame) -> DataFrame:
    """Per metric name: rows, null and NaN counts, and the range and mean of the
    remaining values."""
    finite = F.when(~F.isnan("value"), F.col("value"))
    return (
        readings.where(F.col("metric").isNotNull())
        .groupBy("metric")
        .agg(
            F.count("*").alias("rows"),
            F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
            F.count(F.when(F.isnan("value"), 1)).alias("nan_values"),
            F.min(finite).alias("min_value"),
            F.max(finite).alias("max_value"),
            F.avg(finite).alias("avg_value"),
        )
    )


def busiest_devices(valid: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` devices by readings, with their share of all readings.

    Counting aggregates map-side; the top rows come from a per-partition top-k
    merge, and the total is a scalar subquery, so nothing is gathered whole.
    """
    counts = valid.groupBy("deviceId").agg(F.count("*").alias("readings"))
    total = counts.agg(F.sum("readings")).scalar()
    leaders = counts.orderBy(F.desc("readings"), F.asc("deviceId")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("readings"), F.asc("deviceId")))
    return leaders.select(
        rank.cast("int").alias("rank"),
        "deviceId",
        "readings",
        (F.col("readings") / total).alias("share"),
    )


def active_devices_approx(valid: DataFrame, seconds: int = 300, rsd: float = 0.01) -> DataFrame:
    """Per window of record time: exact readings and an estimate of distinct
    devices (HyperLogLog++, relative standard deviation ``rsd``)."""
    return valid.groupBy(window_start("record_ts", seconds).alias("window_start")).agg(
        F.count("*").alias("readings"),
        F.approx_count_distinct("deviceId", rsd).cast("double").alias("devices_est"),
    )


def distinct_series_approx(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact readings and an estimate of distinct (device, metric) series."""
    return valid.agg(
        F.count("*").alias("readings"),
        F.approx_count_distinct(F.struct("deviceId", "metric"), rsd).cast("double").alias("series_est"),
    )


def metric_quantiles_approx(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per metric: readings and approximate p50 and p95 of non-NaN values
    (rank error about ``1 / accuracy``)."""
    finite = valid.where(~F.isnan("value"))
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return finite.groupBy("metric").agg(F.count("*").alias("readings"), q.alias("_q")).select(
        "metric", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )
