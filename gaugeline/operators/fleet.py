"""Summaries of a metric over all devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.time import window_end, window_start
from gaugeline.operators.windows import TIER1_SECONDS

#: Size of the quantile sketches: ranks are off by under 0.2 % in 99 of 100 cases.
SKETCH_K = 1600
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def window_summary(means: DataFrame, seconds: int = TIER1_SECONDS) -> DataFrame:
    """Each metric over the fleet, from one mean per device and window: devices,
    unweighted mean, range and the device with the greatest mean (of several,
    the first in code-point order). NaN means are left out."""
    top = F.min(F.struct((-F.col("value")).alias("rank"), "deviceId")).alias("_top")
    return (
        means.where(~F.isnan("value"))
        .groupBy("metric", "window_start")
        .agg(
            F.count(F.lit(1)).alias("devices"),
            F.avg("value").alias("avg_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            top,
        )
        .select(
            "metric", "window_start", window_end("window_start", seconds).alias("timestamp"),
            "devices", "avg_value", "min_value", "max_value", F.col("_top.deviceId").alias("top_device"),
        )
    )


def quantile_summaries(readings: DataFrame, seconds: int) -> DataFrame:
    """``(metric, window_start, readings, sketch)``: a mergeable sketch of each
    metric's values per window, NaN left out. Its size does not depend on how
    many readings it has seen."""
    return (
        readings.where(~F.isnan("value"))
        .groupBy("metric", window_start("record_ts", seconds).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_double("value", F.lit(SKETCH_K)).alias("sketch"))
    )


def merged_summaries(summaries: DataFrame, seconds: int) -> DataFrame:
    """Summaries of longer windows from those of shorter ones."""
    return summaries.groupBy("metric", window_start("window_start", seconds).alias("window_start")).agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_K)).alias("sketch")
    )


def summary_quantiles(summaries: DataFrame, seconds: int) -> DataFrame:
    """Quantiles that summaries of ``seconds`` windows hold."""
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return summaries.select("metric", "window_start", window_end("window_start", seconds).alias("timestamp"), "readings", *quantiles)
