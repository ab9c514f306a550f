"""Grace-period lateness in batch, exactly as a per-partition stream clock.

A partitioned log advances one clock per partition: the stream time of a row
is the greatest record time seen in its partition at an offset up to its own.
A row is late when its window has closed, i.e. its window end is at or before
``stream_time - grace``.

The running maximum is computed in two levels so that no log partition, however
hot, is sorted in one task: offsets are cut into blocks; each block computes
its own running maximum (one window task per block), and a small per-block
table supplies the maximum of all earlier blocks. That table has one row per
(partition, block) and is joined back on the window's own partitioning; adaptive
execution broadcasts it only when its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.time import window_end, window_start

#: Offsets per block of the two-level running maximum.
DEFAULT_BLOCK = 1 << 16


def with_stream_time(
    df: DataFrame,
    *,
    partition_col: str = "partition",
    offset_col: str = "offset",
    time_col: str = "record_ts",
    block: int = DEFAULT_BLOCK,
    clock: DataFrame | None = None,
) -> DataFrame:
    """Add ``stream_time``: the greatest ``time_col`` among rows of the same
    partition whose offset is less than or equal to the row's own.

    ``clock`` is the :func:`partition_clock` of rows that came before ``df``.
    """
    blk = F.expr(f"`{offset_col}` div {int(block)}")
    # Whole rows are shuffled once, for the running maximum inside each block.
    # Per-block maxima come from a second, narrow scan and combine before their
    # shuffle. Rows without a log position share a block of their own.
    d0 = df.withColumn("_blk", blk)
    within = Window.partitionBy(partition_col, "_blk").orderBy(offset_col).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    d = d0.withColumn("_run", F.max(time_col).over(within))
    earlier = Window.partitionBy(partition_col).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        d0.groupBy(partition_col, "_blk")
        .agg(F.max(time_col).alias("_bmax"))
        .select(partition_col, "_blk", F.max("_bmax").over(earlier).alias("_prior"))
    )
    prior = blocks.select(F.col(partition_col).alias("_p"), F.col("_blk").alias("_b"), "_prior")
    same = F.col(partition_col).eqNullSafe(F.col("_p")) & F.col("_blk").eqNullSafe(F.col("_b"))
    d = (
        d.join(prior, same, "left")
        .withColumn("stream_time", F.greatest("_run", "_prior"))
        .drop("_blk", "_run", "_prior", "_p", "_b")
    )
    if clock is None:
        return d
    known = clock.select(F.col("partition").alias("_p"), F.col("stream_time").alias("_known"))
    d = d.join(known, F.col(partition_col).eqNullSafe(F.col("_p")), "left")
    return d.withColumn("stream_time", F.greatest("stream_time", "_known")).drop("_p", "_known")


def partition_clock(df: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """``(partition, stream_time)``: the greatest record time of each log
    partition in ``df`` and, if given, the clock of the rows before it."""
    times = df.select("partition", F.col("record_ts").alias("stream_time"))
    if earlier is not None:
        times = times.unionByName(earlier.select("partition", "stream_time"))
    return times.groupBy("partition").agg(F.max("stream_time").alias("stream_time"))


def mark_late(
    df: DataFrame,
    *,
    window_seconds: int,
    grace_seconds: int,
    time_col: str = "record_ts",
    **log,
) -> DataFrame:
    """Add ``window_end``, ``stream_time`` and ``late`` (window closed before
    the row arrived) to every row."""
    d = with_stream_time(df, time_col=time_col, **log)
    end = window_end(window_start(time_col, window_seconds), window_seconds)
    closes = F.timestamp_micros(F.unix_micros("stream_time") - F.lit(grace_seconds * 1_000_000))
    return d.withColumn("window_end", end).withColumn("late", F.col("window_end") <= closes)


def drop_late(
    df: DataFrame, *, window_seconds: int, grace_seconds: int, time_col: str = "record_ts", **log
) -> DataFrame:
    """Keep the rows whose window was still open when they arrived."""
    marked = mark_late(
        df, window_seconds=window_seconds, grace_seconds=grace_seconds, time_col=time_col, **log
    )
    return marked.where(~F.col("late")).drop("window_end", "stream_time", "late")
