"""Exact duplicate detection that shuffles wide rows only when they repeat.

A first pass shuffles a 64-bit hash per row (aggregated map-side) and keeps
the hashes seen more than once. Rows with any other hash are certainly
unique; the rest are compared column by column, so hash collisions cost time,
never correctness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def repeated_candidates(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose ``cols`` may occur more than once (every repeated value is
    among them)."""
    hashed = df.withColumn("_h", F.xxhash64(*cols))
    repeated = hashed.groupBy("_h").agg(F.count("*").alias("_n")).where(F.col("_n") > 1).select("_h")
    return hashed.join(repeated, "_h", "left_semi").drop("_h")


def rows_against_distinct(df: DataFrame, group: str, cols: list[str]) -> DataFrame:
    """Per ``group`` value holding repeated rows: ``rows`` and
    ``distinct_rows`` (rows equal in all ``cols``, null equal to null, NaN to
    NaN, count once). Groups without repeats are left out."""
    copies = (
        repeated_candidates(df.select(*cols), cols)
        .groupBy(*cols)
        .agg(F.count("*").alias("_n"))
        .groupBy(group)
        .agg(F.sum("_n").alias("_cand_rows"), F.count("*").alias("_cand_distinct"))
        .where(F.col("_cand_rows") > F.col("_cand_distinct"))
    )
    totals = df.groupBy(group).agg(F.count("*").alias("rows"))
    return copies.join(totals, copies[group].eqNullSafe(totals[group])).select(
        copies[group],
        totals["rows"],
        (totals["rows"] - copies["_cand_rows"] + copies["_cand_distinct"]).alias("distinct_rows"),
    )


#: How long a delivered payload makes an equal one a repeat.
REPEAT_SECONDS = 600


def mark_repeats(messages: DataFrame, seen: DataFrame | None = None, seconds: int = REPEAT_SECONDS) -> DataFrame:
    """``(digest, received_at, payload, repeat)``: one row per payload and
    instant of arrival. It is a repeat if the same payload also arrived at most
    ``seconds`` before, repeat or not.

    ``seen`` has the arrivals ``(digest, received_at)`` of earlier messages,
    which also count, and come back as repeats. Payloads and times must not be
    null. Arrivals are compared within blocks of ``seconds`` and with the end of
    the block before, so a payload that arrives all the time is never sorted whole.
    """
    arrivals = messages.select(F.sha2("payload", 256).alias("digest"), "received_at", "payload", F.lit(False).alias("old"))
    if seen is not None:
        none = F.lit(None).cast("binary").alias("payload")
        arrivals = arrivals.unionByName(seen.select("digest", "received_at", none, F.lit(True).alias("old")))
    block = F.floor(F.unix_micros("received_at") / F.lit(seconds * 1_000_000)).cast("long")
    arrivals = (
        arrivals.groupBy("digest", "received_at")
        .agg(F.any_value("payload", F.lit(True)).alias("payload"), F.max("old").alias("old"))
        .withColumn("block", block)
    )
    ends = arrivals.groupBy("digest", (F.col("block") + 1).alias("block")).agg(F.max("received_at").alias("end"))
    within = Window.partitionBy("digest", "block").orderBy("received_at")
    before = F.coalesce(F.lag("received_at").over(within), "end")
    recent = F.unix_micros("received_at") - F.unix_micros("before") <= seconds * 1_000_000
    return (
        arrivals.join(ends, ["digest", "block"], "left")
        .withColumn("before", before)
        .select("digest", "received_at", "payload", (F.col("old") | F.coalesce(recent, F.lit(False))).alias("repeat"))
    )
