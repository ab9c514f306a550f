"""Running means: the revisions a tier-1 window publishes while it is open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.time import window_start
from gaugeline.operators.windows import TIER1_SECONDS

_KEY = ["deviceId", "metric", "window_start"]


def running_means(readings: DataFrame, seconds: int = TIER1_SECONDS, block_seconds: int = 1) -> DataFrame:
    """One row per reading: its 1-based ``count`` in its series window and the
    mean of the window's values up to and including it.

    Readings are ordered by record time, then log position. The running count
    and sum are computed in two levels so that no series window, however hot,
    is sorted in one task: within blocks of ``block_seconds`` of record time,
    and across blocks from a small per-block prefix table joined back on the
    same keys. A NaN stays in every later prefix sum, so the mean stays NaN.
    """
    blk = F.floor(F.unix_micros("record_ts") / F.lit(block_seconds * 1_000_000)).cast("long")
    d0 = (
        readings.withColumn("window_start", window_start("record_ts", seconds))
        .withColumn("_blk", blk)
    )
    order = Window.partitionBy(*_KEY, "_blk").orderBy("record_ts", "partition", "offset", "pos")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = d0.select(
        *_KEY,
        "_blk",
        "record_ts",
        "partition",
        "offset",
        "pos",
        F.row_number().over(order).cast("long").alias("_n"),
        F.sum("value").over(upto).alias("_s"),
    )
    earlier = Window.partitionBy(*_KEY).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        d0.groupBy(*_KEY, "_blk")
        .agg(F.count("*").alias("_bn"), F.sum("value").alias("_bs"))
        .select(
            *_KEY,
            "_blk",
            F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_pn"),
            F.coalesce(F.sum("_bs").over(earlier), F.lit(0.0)).alias("_ps"),
        )
    )
    joined = within.join(blocks, [*_KEY, "_blk"], "left")
    count = F.col("_n") + F.coalesce(F.col("_pn"), F.lit(0))
    total = F.col("_s") + F.coalesce(F.col("_ps"), F.lit(0.0))
    return joined.select(
        "deviceId",
        "metric",
        "window_start",
        count.alias("count"),
        (total / count).alias("value"),
        "record_ts",
        "partition",
        "offset",
        "pos",
    )
