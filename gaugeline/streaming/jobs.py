"""Continuous jobs: bridge, unpack, tier 1, tier 2, running means, result tap.

Each ``start_*`` function wires a streaming query and returns the started
:class:`~pyspark.sql.streaming.StreamingQuery`; ``trigger`` is passed to
``DataStreamWriter.trigger`` (for example ``{"processingTime": "10 seconds"}``
in production, ``{"availableNow": True}`` to drain what has landed).

Tier 1 drops late readings by each log partition's own clock, which it keeps
from batch to batch, so how files fall into micro-batches does not matter.
Every micro-batch appends the revised means of the windows it changed to the
update log, once per batch id. The current tier-1 table is a view of that log
(the highest revision per series window), so a micro-batch costs its own size,
never the table's. Tier 2 follows the update log as a file stream; each
micro-batch appends the updates to its own tier-1 log, recomputes only the
tier-2 windows they touch (reading just that window range of the log), and
appends those tier-2 revisions to the tier-2 log.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gaugeline import schemas
from gaugeline.functions.time import utc_date, window_end, window_start
from gaugeline.functions.validity import is_valid_reading
from gaugeline.operators import dedupe, ingest, lateness, unpack, updates, windows
from gaugeline.sources.sinks import (
    batch_ids, keep_highest, make_folder, path_exists, read_or_empty, write_batch_by_date, write_batch_once,
    write_batch_to_logs,
)
from gaugeline.sources.tables import spread_over_slots

CURRENT_KEY = ["deviceId", "metric", "window_start"]
TIER2_SCHEMA = (
    "deviceId string, metric string, window_start timestamp, timestamp timestamp, "
    "value double, windows bigint, batch_id bigint"
)


def _start(stream: DataFrame, checkpoint: str, trigger: dict, **write) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)
    if "foreach_batch" in write:
        return writer.foreachBatch(write["foreach_batch"]).outputMode(write.get("mode", "append")).start()
    return writer.format("parquet").option("path", write["path"]).outputMode("append").start()


def start_bridge(
    messages: DataFrame, raw_log: str, checkpoint: str, trigger: dict, topic: str = ingest.METRICS_TOPIC
) -> StreamingQuery:
    """Copy newly landed messages on ``topic`` into the raw log (exactly once,
    through the file sink's commit log)."""
    return _start(ingest.bridge_records(messages, topic), checkpoint, trigger, path=raw_log)


def start_deduplicated_bridge(
    messages: DataFrame, out: str, checkpoint: str, trigger: dict, topic: str = ingest.METRICS_TOPIC
) -> StreamingQuery:
    """Copy messages on ``topic`` into the raw log ``<out>/raw_log``, leaving out
    those that the broker delivered again within ten minutes.

    Messages come in the order of their arrival. ``<out>/seen`` holds, for every
    micro-batch, the last arrival of each payload that can still make a later
    message a repeat. So neither the split into batches nor a restart changes
    the log. Messages without a payload or an arrival time are always copied.
    """
    raw_log, seen = os.path.join(out, "raw_log"), os.path.join(out, "seen")

    def write(batch: DataFrame, batch_id: int) -> None:
        comparable = F.col("payload").isNotNull() & F.col("received_at").isNotNull()
        earlier = _state_before(batch.sparkSession, seen, batch_id)
        marked = dedupe.mark_repeats(batch.where(comparable), earlier).persist()
        try:
            fresh = marked.where(~F.col("repeat")).withColumn("topic", F.lit(topic))
            copied = batch.where(~comparable).unionByName(fresh.select("topic", "payload", "received_at"))
            write_batch_once(ingest.bridge_records(copied, topic), raw_log, batch_id)
            last = marked.groupBy("digest").agg(F.max("received_at").alias("received_at"))
            newest = marked.agg(F.max(F.unix_micros("received_at"))).first()[0] or 0
            since = newest - dedupe.REPEAT_SECONDS * 1_000_000
            write_batch_once(last.where(F.unix_micros("received_at") >= since), seen, batch_id)
        finally:
            marked.unpersist()

    selected = ingest.select_topic(messages, topic).select("topic", "payload", "received_at")
    return _start(selected, checkpoint, trigger, foreach_batch=write)


def start_unpack(
    records: DataFrame, readings_out: str, quarantine_out: str, checkpoint: str, trigger: dict
) -> StreamingQuery:
    """Unpack raw records into readings; rejected records go whole to the
    quarantine. Each micro-batch is checked and written in one pass, once per
    batch id. Both outputs have to be in one store; they share their columns,
    and those that only the other one needs are null."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = unpack.split_records(spread_over_slots(batch))
        write_batch_to_logs(rows, {"readings": readings_out, "quarantine": quarantine_out}, batch_id, "stage")

    return _start(records, checkpoint, trigger, foreach_batch=write)


def _tier1_updates(readings: DataFrame, window_seconds: int) -> DataFrame:
    """Streaming tier-1 aggregation emitting count, sum, mean and latest record
    time per series window."""
    w = F.window("record_ts", f"{window_seconds} seconds")
    return readings.groupBy("deviceId", "metric", w.alias("w")).agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("value").alias("sum"),
        F.avg("value").alias("value"),
        F.max("record_ts").alias("record_ts"),
    )


def _publish(update_log: str):
    """foreachBatch body: append the revised windows to the update log once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "deviceId",
            "metric",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("timestamp"),
            "value",
            "count",
            "sum",
            "record_ts",
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        write_batch_once(rows, update_log, batch_id)

    return write


PARTIAL_SCHEMA = "deviceId string, metric string, window_start timestamp, count bigint, sum double, record_ts timestamp"


def _publish_on_time(out: str, window_seconds: int, grace_seconds: int):
    """foreachBatch body: add the readings that are not late to their windows.

    ``<out>/partials`` holds each batch's counts and sums by window date, so a
    batch reads only the days it touches; ``<out>/clock`` holds the greatest
    record time of every log partition.
    """
    partials, clock = os.path.join(out, "partials"), os.path.join(out, "clock")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        b = batch.select("deviceId", "metric", "value", "record_ts", "partition", "offset").persist()
        seen = _state_before(spark, clock, batch_id)
        kept = lateness.drop_late(b, window_seconds=window_seconds, grace_seconds=grace_seconds, clock=seen)
        rows = kept.select(
            "deviceId", "metric", window_start("record_ts", window_seconds).alias("window_start"),
            F.lit(1).alias("count"), F.col("value").alias("sum"), "record_ts",
        )
        part = _totals(rows).withColumn("window_date", utc_date("window_start")).persist()
        try:
            days = write_batch_by_date(part, partials, batch_id, "window_date")
            if days:
                log = _read_partials(spark, partials, *days).where(F.col("batch_id") <= batch_id)
                revised = _totals(log.join(part.select(*CURRENT_KEY), CURRENT_KEY, "left_semi"))
                revised = _means_of_totals(revised, window_seconds).withColumn("batch_id", F.lit(batch_id))
                write_batch_once(revised.select(*schemas.TIER1_UPDATE_COLUMNS), os.path.join(out, "updates"), batch_id)
            write_batch_once(lateness.partition_clock(b, seen), clock, batch_id)
        finally:
            part.unpersist()
            b.unpersist()

    return write


def _totals(rows: DataFrame) -> DataFrame:
    """Counts and sums added up per series window."""
    totals = [F.sum("count").alias("count"), F.sum("sum").alias("sum"), F.max("record_ts").alias("record_ts")]
    return rows.groupBy(*CURRENT_KEY).agg(*totals)


def _read_partials(spark: SparkSession, partials: str, *folders: str) -> DataFrame:
    """The counts and sums of each batch in some or all folders of ``partials``."""
    reader = spark.read.schema(f"{PARTIAL_SCHEMA}, batch_id bigint").option("basePath", partials)
    return reader.parquet(*(folders or [partials]))


def _means_of_totals(totals: DataFrame, window_seconds: int) -> DataFrame:
    return totals.withColumns({
        "timestamp": window_end("window_start", window_seconds), "value": F.col("sum") / F.col("count")
    })


def open_windows(
    spark: SparkSession, out: str, window_seconds: int = windows.TIER1_SECONDS, grace_seconds: int = 30
) -> DataFrame:
    """Means of a tier-1 stream's unfinished windows, from the state it keeps in
    ``out``: those that a further reading of some log partition could still
    change. The state is only read, so the stream can go on from it."""
    partials, clock = os.path.join(out, "partials"), os.path.join(out, "clock")
    if not path_exists(spark, partials):
        return _means_of_totals(spark.createDataFrame([], PARTIAL_SCHEMA), window_seconds)
    last = batch_ids(spark, clock)[-1]
    clocks = spark.read.parquet(os.path.join(clock, f"batch_id={last}"))
    slowest = clocks.agg(F.min(F.unix_micros("stream_time"))).first()[0]
    closed = F.timestamp_micros(F.lit(slowest - (grace_seconds + window_seconds) * 1_000_000))
    held = _read_partials(spark, partials).where(F.col("window_date") >= utc_date(closed))
    held = held.where((F.col("window_start") > closed) & (F.col("batch_id") <= last))
    return _means_of_totals(_totals(held), window_seconds)


def start_tier1_from_readings(
    readings: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict,
    *,
    window_seconds: int = windows.TIER1_SECONDS,
    grace_seconds: int | None = 30,
) -> StreamingQuery:
    """Tier 1 from a stream of readings (valid ones only are aggregated), which
    come in the order of their offsets. With ``grace_seconds=None`` no window
    ever closes."""
    valid = readings.where(is_valid_reading())
    if grace_seconds is not None:
        write = _publish_on_time(out, window_seconds, grace_seconds)
        return _start(valid, checkpoint, trigger, foreach_batch=write)
    agg = _tier1_updates(valid, window_seconds)
    write = _publish(os.path.join(out, "updates"))
    return _start(agg, checkpoint, trigger, foreach_batch=write, mode="update")


def _state_before(spark: SparkSession, state: str, batch_id: int) -> DataFrame | None:
    """What the batch before ``batch_id`` left in ``state`` (None for the first)."""
    path = os.path.join(state, f"batch_id={batch_id - 1}")
    return spark.read.parquet(path) if path_exists(spark, path) else None


def start_tier2(
    update_stream: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict,
    *,
    window_seconds: int = windows.TIER2_SECONDS,
    grace_seconds: int | None = 30,
) -> StreamingQuery:
    """Tier 2 following a tier-1 update stream.

    Per micro-batch: append the updates to ``<out>/tier1_updates`` (by
    window date, then batch id), recompute the tier-2 windows they touch from
    the current tier-1 rows of just those windows, and append the results,
    stamped with the batch id as revision, to ``<out>/tier2_updates``. Every
    write happens once per batch id, so a replayed batch changes nothing.

    After a tier 1 that drops late readings, ``grace_seconds`` should be None:
    what it still publishes is on time here too, since tier-2 windows end no
    earlier. For a log whose publisher drops nothing, a grace period ignores
    updates whose tier-2 window had closed by their series' own clock, the
    latest update time up to their publishing batch. The clock is kept in
    ``<out>/clock``, so how files fall into micro-batches does not matter.
    """
    tier1_log, tier2_log, clock = (os.path.join(out, name) for name in ("tier1_updates", "tier2_updates", "clock"))
    outer = window_start("window_start", window_seconds)

    def on_time(updates_: DataFrame, seen: DataFrame | None) -> DataFrame:
        timed = lateness.with_stream_time(updates_, offset_col="batch_id", clock=seen)
        closes = F.timestamp_micros(F.unix_micros("stream_time") - F.lit(grace_seconds * 1_000_000))
        return timed.where(window_end(outer, window_seconds) > closes)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        b = batch.select(*schemas.TIER1_UPDATE_COLUMNS, F.struct("deviceId", "metric").alias("partition")).persist()
        try:
            seen = _state_before(spark, clock, batch_id) if grace_seconds is not None else None
            kept = b if grace_seconds is None else on_time(b, seen)
            dated = kept.select(*schemas.TIER1_UPDATE_COLUMNS, utc_date(outer).alias("window_date"))
            days = write_batch_by_date(dated, tier1_log, batch_id, "window_date")
            if days:
                log = spark.read.schema(schemas.TIER1_UPDATE).option("basePath", tier1_log).parquet(*days)
                log = log.withColumn("_outer", outer).where(F.col("batch_id") <= batch_id)
                own = log.where(F.col("batch_id") == batch_id).select("deviceId", "metric", "_outer").distinct()
                affected = log.join(own, ["deviceId", "metric", "_outer"], "left_semi")
                current = updates.current_updates(affected.select(*schemas.TIER1_UPDATE_COLUMNS))
                write_batch_once(windows.rollup_means(current, window_seconds), tier2_log, batch_id)
            if grace_seconds is not None:
                write_batch_once(lateness.partition_clock(b, seen), clock, batch_id)
        finally:
            b.unpersist()

    return _start(update_stream, checkpoint, trigger, foreach_batch=write)


def start_result_tap(updates_stream: DataFrame, sink: str, tap: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Pass updates through unchanged to ``sink`` while recording, per
    micro-batch, the row count, NaN rows and the non-NaN value range in ``tap``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, sink, batch_id)
        # Counted from what was committed, so a replay after a crash between
        # the two writes records the same totals.
        passed = batch.sparkSession.read.schema(batch.schema).parquet(os.path.join(sink, f"batch_id={batch_id}"))
        finite = F.when(~F.isnan("value"), F.col("value"))
        totals = passed.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.isnan("value"), 1)).alias("nan_rows"),
            F.min(finite).alias("min_value"),
            F.max(finite).alias("max_value"),
        )
        write_batch_once(totals, tap, batch_id)

    return _start(updates_stream, checkpoint, trigger, foreach_batch=write)


def tap_totals(spark: SparkSession, tap: str) -> DataFrame:
    """Totals over every recorded micro-batch of a result tap."""
    per_batch = read_or_empty(spark, tap, "rows long, nan_rows long, min_value double, max_value double")
    return per_batch.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("nan_rows"), F.lit(0)).cast("long").alias("nan_rows"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def current_tier1(spark: SparkSession, out: str) -> DataFrame:
    """The current tier-1 table of a tier-1 job: each series window's highest
    revision in its update log."""
    log = read_or_empty(spark, os.path.join(out, "updates"), schemas.TIER1_UPDATE)
    return updates.current_updates(log)


def current_tier2(spark: SparkSession, out: str) -> DataFrame:
    """The current tier-2 table of a tier-2 job: each window's latest revision."""
    log = read_or_empty(spark, os.path.join(out, "tier2_updates"), TIER2_SCHEMA)
    return keep_highest(log, CURRENT_KEY, "batch_id").drop("batch_id")


def readings_log_stream(spark: SparkSession, readings_log: str) -> DataFrame:
    """Follow the readings log written by :func:`start_unpack`."""
    schema = T.StructType(schemas.READING.fields + [T.StructField("batch_id", T.LongType())])
    return spark.readStream.schema(schema).parquet(make_folder(spark, readings_log))


def update_log_stream(spark: SparkSession, update_log: str) -> DataFrame:
    """Follow a tier-1 update log written by :func:`start_tier1_from_readings`."""
    return spark.readStream.schema(schemas.TIER1_UPDATE).parquet(make_folder(spark, update_log))
