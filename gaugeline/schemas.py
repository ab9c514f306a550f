"""Fixed schemas of every record shape. JSON and tables are bound to these,
never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

#: One reading as a device sends it.
MEASURE = T.StructType(
    [
        T.StructField("deviceId", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]
)

#: A reading landed from the raw log, with the position of its record.
READING = T.StructType(
    MEASURE.fields
    + [
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("pos", T.IntegerType()),
    ]
)

#: A record of the raw metrics log: unkeyed JSON text with its log position.
RAW_RECORD = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)

#: A broker message as landed: topic, raw bytes and arrival time.
DEVICE_MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

#: One published revision of a series' tier-1 window mean.
TIER1_UPDATE = T.StructType(
    [
        T.StructField("deviceId", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("count", T.LongType()),
        T.StructField("sum", T.DoubleType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

#: Generic timestamped events, used as a stand-in telemetry stream.
EVENT = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

#: Columns of a published tier-1 update, in table order.
TIER1_UPDATE_COLUMNS = [f.name for f in TIER1_UPDATE.fields]

#: A tier-2 mean: one row per series and long window, over ``windows`` short ones.
TIER2_MEAN = T.StructType(
    [
        T.StructField("deviceId", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("windows", T.LongType()),
    ]
)
