"""Time series of window means: unbroken grids, scores against the recent past
and trends.

Series are worked on in blocks of time, so that neither a long series nor that
of a busy device is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.time import window_start
from gaugeline.operators.windows import TIER1_SECONDS

SERIES = ["deviceId", "metric"]
DAY = 86_400
_MICROS = 1_000_000


def _later(start: Column | str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(start) + F.lit(seconds * _MICROS))


def fill_gaps(means: DataFrame, seconds: int = TIER1_SECONDS, block_seconds: int = DAY) -> DataFrame:
    """Window means on an unbroken grid, from each series' first window to its
    last: silent windows carry the latest earlier value, with a count of 0.

    ``means`` has one row per series and window with ``value`` and ``count``.
    A mean fills the windows up to the series' next one. That is sought within
    a block of time; only the first window of each block is compared across
    blocks. ``block_seconds`` is a multiple of ``seconds``.
    """
    blocked = means.select(*SERIES, "window_start", "value", "count", window_start("window_start", block_seconds).alias("_block"))
    in_order = Window.partitionBy(*SERIES).orderBy("_block")
    edges = (
        blocked.groupBy(*SERIES, "_block")
        .agg(F.min("window_start").alias("_first"))
        .select(*SERIES, "_block", F.lead("_first").over(in_order).alias("_after"))
    )
    within = Window.partitionBy(*SERIES, "_block").orderBy("window_start")
    until = F.coalesce(F.lead("window_start").over(within), "_after", _later("window_start", seconds))
    spans = blocked.join(edges, [*SERIES, "_block"]).withColumn("_until", until)
    # Long silences are cut at blocks first, so that no row makes an unbounded array.
    step = F.expr(f"INTERVAL {seconds} SECONDS")
    last = _later("_until", -seconds)
    blocks = F.sequence(F.col("_block"), window_start(last, block_seconds), F.expr(f"INTERVAL {block_seconds} SECONDS"))
    by_block = spans.withColumn("_part", F.explode(blocks))
    grid = F.sequence(F.greatest("window_start", "_part"), F.least(last, _later("_part", block_seconds - seconds)), step)
    filled = by_block.withColumn("_window", F.explode(grid))
    return filled.select(
        *SERIES,
        F.col("_window").alias("window_start"),
        _later("_window", seconds).alias("timestamp"),
        "value",
        F.when(F.col("_window") == F.col("window_start"), F.col("count")).otherwise(F.lit(0)).alias("count"),
    )


def anomaly_scores(means: DataFrame, history_seconds: int = 3600, block_seconds: int = DAY) -> DataFrame:
    """How far each window mean lies from its series' preceding
    ``history_seconds``, in standard deviations of the values there.

    NaN values are scored null and left out of histories. So is a window whose
    history has under two values or no spread. Each block of time gets the end
    of the block before it as context. ``block_seconds`` is longer than the
    history.
    """
    own, reach = window_start("window_start", block_seconds), window_start(_later("window_start", history_seconds), block_seconds)
    placed = means.select(*SERIES, "window_start", "value", own.alias("_own"), F.explode(F.array_distinct(F.array(own, reach))).alias("_block"))
    past = (
        Window.partitionBy(*SERIES, "_block")
        .orderBy(F.unix_micros("window_start"))
        .rangeBetween(-history_seconds * _MICROS, -1)
    )
    usable = F.when(~F.isnan("value"), F.col("value"))
    scored = placed.select(
        *SERIES,
        "window_start",
        "value",
        (F.col("_own") == F.col("_block")).alias("_is_own"),
        F.count(usable).over(past).alias("history"),
        F.avg(usable).over(past).alias("baseline"),
        F.stddev_pop(usable).over(past).alias("_spread"),
        (F.max(usable).over(past) > F.min(usable).over(past)).alias("_varied"),
    ).where("_is_own")
    known = (F.col("history") > 1) & F.col("_varied") & ~F.isnan("value")
    score = F.when(known, (F.col("value") - F.col("baseline")) / F.col("_spread"))
    return scored.select(*SERIES, "window_start", "value", "history", "baseline", score.alias("score"))


def trend_forecast(means: DataFrame, ahead_seconds: int = 3600) -> DataFrame:
    """Straight-line trend of each series and where it leads ``ahead_seconds``
    after its last window. NaN and infinite means are left out; a series with a
    single window left has no trend."""
    finite = means.where(~F.isnan("value") & (F.abs("value") < float("inf")))
    # Hours since a series began: hours since the epoch would leave few digits
    # for the distances between windows.
    began = finite.groupBy(*SERIES).agg(F.min("window_start").alias("_began"))

    def hours(time: str) -> Column:
        return (F.unix_micros(time) - F.unix_micros("_began")) / F.lit(3600.0 * _MICROS)

    fitted = finite.join(began, SERIES).withColumn("_x", hours("window_start")).groupBy(*SERIES, "_began").agg(
        F.count(F.lit(1)).alias("windows"),
        F.max("window_start").alias("last_window_start"),
        F.regr_slope("value", "_x").alias("_slope"),
        F.avg("value").alias("_y"),
        F.avg("_x").alias("_x"),
        F.min("value").alias("_low"),
        F.max("value").alias("_high"),
    )
    level = F.col("_low") == F.col("_high")
    target = hours("last_window_start") + F.lit(ahead_seconds / 3600)
    line = F.when(level, F.col("_low")).otherwise(F.col("_y") + F.col("_slope") * (target - F.col("_x")))
    several = F.col("windows") > 1
    return fitted.select(
        *SERIES,
        "windows",
        "last_window_start",
        F.when(several, F.when(level, F.lit(0.0)).otherwise(F.col("_slope"))).alias("slope_per_hour"),
        F.when(several, line).alias("forecast"),
    )


#: Means that differ by less than this share of their size are equal but for rounding.
ROUNDING = 1e-12


def metric_correlations(means: DataFrame) -> DataFrame:
    """How strongly the metrics of a device move together: for each pair that
    shares a window, the number of shared windows and Pearson's coefficient over
    them. It is null for a single window and where either metric stays constant.
    Means that are not finite are left out.

    Each metric is divided by its greatest mean, so that no square overflows.
    """
    size = F.abs("value")
    finite = means.where(size < float("inf")).select("deviceId", "metric", "window_start", "value")
    scales = finite.groupBy("deviceId", "metric").agg(F.max(size).alias("scale"))
    scaled = finite.join(scales, ["deviceId", "metric"]).select(
        "deviceId", "window_start", "metric", F.when(F.col("scale") > 0, F.col("value") / F.col("scale")).otherwise(0.0).alias("x")
    )
    a = scaled.withColumnsRenamed({"metric": "metric_a", "x": "a"})
    b = scaled.withColumnsRenamed({"metric": "metric_b", "x": "b"})
    pairs = a.join(b, ["deviceId", "window_start"]).where(F.col("metric_a") < F.col("metric_b"))

    def varies(x: str) -> Column:
        return F.max(x) - F.min(x) > ROUNDING * F.max(F.abs(x))

    # ``corr`` fails for a constant metric, even where its result is not used.
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    within = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pearson))
    return pairs.groupBy("deviceId", "metric_a", "metric_b").agg(
        F.count(F.lit(1)).alias("windows"), F.when(varies("a") & varies("b"), within).alias("correlation")
    )
