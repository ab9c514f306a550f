"""Operators on the published tier-1 update log.

The log holds every revision a window published: ``count`` rises with each
update, replays after a restart repeat whole micro-batches, and late updates
arrive after later windows. The current row of a window is its revision with
the highest ``count``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.time import seconds_between
from gaugeline.operators.dedupe import rows_against_distinct
from gaugeline.schemas import TIER1_UPDATE_COLUMNS
from gaugeline.sources.sinks import keep_highest

WINDOW_KEY = ["deviceId", "metric", "window_start"]
UPDATE_KEY = WINDOW_KEY + ["count"]


def current_updates(updates: DataFrame) -> DataFrame:
    """One row per series window: its update with the highest count, unchanged."""
    return keep_highest(updates.select(*TIER1_UPDATE_COLUMNS), WINDOW_KEY, "count").select(
        *TIER1_UPDATE_COLUMNS
    )


def distinct_updates(updates: DataFrame) -> DataFrame:
    """Each published update once: rows agreeing on series, window and count
    are one update (replays are identical copies)."""
    return updates.dropDuplicates(UPDATE_KEY)


def latest_window_per_series(updates: DataFrame) -> DataFrame:
    """Each series' most recent window with that window's current mean."""
    best = F.max_by(
        F.struct("window_start", "timestamp", "value", "count"),
        F.struct("window_start", "count"),
    ).alias("_b")
    return updates.groupBy("deviceId", "metric").agg(best).select(
        "deviceId",
        "metric",
        F.col("_b.window_start").alias("window_start"),
        F.col("_b.timestamp").alias("timestamp"),
        F.col("_b.value").alias("value"),
        F.col("_b.count").alias("count"),
    )


def update_counts(updates: DataFrame) -> DataFrame:
    """Per series window: distinct published revisions against the final count."""
    return (
        updates.groupBy(*WINDOW_KEY)
        .agg(
            F.count_distinct("count").alias("updates"),
            F.max("count").alias("final_count"),
            F.min("record_ts").alias("first_update"),
            F.max("record_ts").alias("last_update"),
        )
        .select(
            *WINDOW_KEY,
            "updates",
            "final_count",
            (F.col("final_count") - F.col("updates")).alias("unpublished"),
            "first_update",
            "last_update",
        )
    )


def update_lateness(updates: DataFrame) -> DataFrame:
    """Per micro-batch: published updates, those published after their
    window had ended, and the greatest delay past the window end (seconds).
    A grace period shorter than that delay would have dropped revisions."""
    after_end = seconds_between("record_ts", "timestamp")
    return updates.groupBy("batch_id").agg(
        F.count("*").alias("updates"),
        F.count(F.when(F.col("record_ts") > F.col("timestamp"), 1)).alias("late_updates"),
        F.max(after_end).alias("max_delay_s"),
        F.max("record_ts").alias("last_update"),
    )


def replayed_batches(updates: DataFrame) -> DataFrame:
    """Micro-batches holding more rows than distinct rows (NaN equals NaN)."""
    return rows_against_distinct(updates, "batch_id", TIER1_UPDATE_COLUMNS).select(
        "batch_id", "rows", "distinct_rows"
    )


def tap_totals(updates: DataFrame) -> DataFrame:
    """Totals a result tap reports: rows, NaN rows and the non-NaN value range."""
    finite = F.when(~F.isnan("value"), F.col("value"))
    return updates.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.isnan("value"), 1)).alias("nan_rows"),
        F.min(finite).alias("min_value"),
        F.max(finite).alias("max_value"),
    )
