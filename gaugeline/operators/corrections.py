"""Correcting published means with late readings, and auditing them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.time import window_end, window_start
from gaugeline.operators import lateness
from gaugeline.operators.windows import TIER1_SECONDS

WINDOW_KEY = ["deviceId", "metric", "window_start"]


def late_corrections(readings: DataFrame, window_seconds: int = TIER1_SECONDS, grace_seconds: int = 30) -> DataFrame:
    """Windows that late readings change: count and mean without them
    (``old_count``, ``old_value``) and with them (``count``, ``value``)."""
    marked = lateness.mark_late(readings, window_seconds=window_seconds, grace_seconds=grace_seconds)
    on_time = F.when(~F.col("late"), F.col("value"))
    return (
        marked.groupBy("deviceId", "metric", window_start("record_ts", window_seconds).alias("window_start"))
        .agg(
            F.count_if("late").alias("late"),
            F.count_if(~F.col("late")).alias("old_count"),
            F.avg(on_time).alias("old_value"),
            F.count(F.lit(1)).alias("count"),
            F.avg("value").alias("value"),
        )
        .where("late > 0")
        .select(
            *WINDOW_KEY, window_end("window_start", window_seconds).alias("timestamp"),
            "late", "old_count", "old_value", "count", "value",
        )
    )


def same_mean(a: Column, b: Column, tolerance: float = 1e-9) -> Column:
    """Both NaN, or apart by at most ``tolerance`` of the larger magnitude."""
    apart = F.abs(a - b)
    # Spark holds NaN equal to itself and greater than any number.
    return a.eqNullSafe(b) | (~F.isnan(apart) & (apart <= F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b))))


def audit_means(published: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Every window that either side has, with both counts and means. It is
    ``missing`` if it was not published, ``unexpected`` if it can't be
    recomputed, and otherwise the ``same`` or ``different``."""
    p = published.select(*WINDOW_KEY, F.col("count").alias("published_count"), F.col("value").alias("published_value"))
    r = recomputed.select(*WINDOW_KEY, F.col("count").alias("recomputed_count"), F.col("value").alias("recomputed_value"))
    equal = (F.col("published_count") == F.col("recomputed_count")) & same_mean(F.col("published_value"), F.col("recomputed_value"))
    status = (
        F.when(F.col("published_count").isNull(), "missing")
        .when(F.col("recomputed_count").isNull(), "unexpected")
        .when(equal, "same")
        .otherwise("different")
    )
    return p.join(r, WINDOW_KEY, "full_outer").select(
        *WINDOW_KEY, status.alias("status"), "published_count", "published_value", "recomputed_count", "recomputed_value"
    )
