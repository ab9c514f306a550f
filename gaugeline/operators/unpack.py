"""Unpacking JSON measure arrays into readings, and packing them back.

A message is accepted only when its payload is a JSON array whose elements are
all objects with

* ``deviceId`` and ``metric`` as JSON strings,
* ``value`` as a JSON number, or the string ``"NaN"``,
* ``timestamp`` as ISO-8601 text (``Z`` or ``+hh:mm`` offset; none means UTC;
  digits past the microsecond are cut) or a whole number of epoch seconds.

Extra fields are ignored and ``[]`` is accepted with no readings. Anything else
rejects the whole message. Payloads are parsed once into Spark's VARIANT type,
which keeps the JSON type of every field, and elements are checked with
higher-order functions inside the record's row. A record is therefore checked
in one pass: no explode, regroup and join back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.time import window_start

#: ISO-8601 date-time: date, time, optional fraction, optional Z or +hh:mm offset.
ISO_DATETIME = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"

#: How packed messages write timestamps: UTC, six fractional digits, offset ``Z``.
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_FIELDS = "struct<deviceId:variant,metric:variant,timestamp:variant,value:variant>"
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_NUMBER_TYPES = _INTEGER_TYPES + ["FLOAT", "DOUBLE"]


def _is_number(type_name: Column) -> Column:
    return type_name.isin(_NUMBER_TYPES) | type_name.startswith("DECIMAL")


def _iso_instant(text: Column) -> Column:
    """Parse text already matched by :data:`ISO_DATETIME` as an instant.

    Spark's cast truncates digits past the microsecond. Text without an offset
    is read as UTC; an offset, when present, is the final ``Z`` or the
    six-character ``+hh:mm``.
    """
    has_offset = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    return F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp")


def _epoch_instant(seconds: Column) -> Column:
    """Whole epoch seconds as an instant; null where no timestamp can hold it."""
    return F.timestamp_micros(F.try_multiply(seconds, F.lit(1_000_000).cast("long")))


def _fields(e: Column) -> Column:
    """The four fields of one element as variants (null when not an object)."""
    return F.try_variant_get(e, "$", _FIELDS)


def _typed(f: Column) -> Column:
    """Each field next to its JSON type name."""
    return F.struct(
        f["deviceId"].alias("d"),
        F.schema_of_variant(f["deviceId"]).alias("dt"),
        f["metric"].alias("m"),
        F.schema_of_variant(f["metric"]).alias("mt"),
        f["timestamp"].alias("t"),
        F.schema_of_variant(f["timestamp"]).alias("tt"),
        f["value"].alias("v"),
        F.schema_of_variant(f["value"]).alias("vt"),
    )


def _parsed(x: Column) -> Column:
    """Typed element -> reading struct plus the checks the element must pass."""
    ts_text = F.try_variant_get(x["t"], "$", "string")
    ts = F.when(
        x["tt"] == "STRING", F.when(ts_text.rlike(ISO_DATETIME), _iso_instant(ts_text))
    ).when(x["tt"].isin(_INTEGER_TYPES), _epoch_instant(F.try_variant_get(x["t"], "$", "bigint")))
    value_ok = _is_number(x["vt"]) | ((x["vt"] == "STRING") & (F.try_variant_get(x["v"], "$", "string") == "NaN"))
    return F.struct(
        F.try_variant_get(x["d"], "$", "string").alias("deviceId"),
        F.try_variant_get(x["m"], "$", "string").alias("metric"),
        ts.alias("timestamp"),
        F.try_variant_get(x["v"], "$", "double").alias("value"),
        ((x["dt"] == "STRING") & (x["mt"] == "STRING")).alias("labels_ok"),
        value_ok.alias("value_ok"),
    )


def element_ok(x: Column) -> Column:
    """Whether a parsed element is a valid reading; false for a null one."""
    return F.coalesce(x["labels_ok"] & x["value_ok"] & x["timestamp"].isNotNull(), F.lit(False))


def _document(payload: Column) -> Column:
    """The payload as one JSON value; null if it is malformed.

    The parser stops after the first value, whatever follows. So the payload is
    parsed as the first of two elements, the second being a hash of it: text
    after the first value then breaks the array or moves the hash.
    """
    tag = F.xxhash64(payload).cast("string")
    both = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(',"'), tag, F.lit('"]')))

    def only(pair: Column) -> Column:
        whole = (F.size(pair) == 2) & (F.try_variant_get(F.get(pair, F.lit(1)), "$", "string") == tag)
        return F.when(whole, F.get(pair, F.lit(0)))

    # A transform over one element binds the parsed pair, so it is parsed once.
    return F.get(F.transform(F.array(F.try_variant_get(both, "$", "array<variant>")), only), F.lit(0))


def payload_elements(payload: Column) -> Column:
    """Parse a JSON text payload into an array of element structs with
    ``deviceId, metric, timestamp, value`` and their checks; null when the
    payload is not a JSON array."""
    arr = F.try_variant_get(_document(payload), "$", "array<variant>")
    return F.transform(F.transform(F.transform(arr, _fields), _typed), _parsed)


def elements_accepted(elements: Column) -> Column:
    """A message is accepted when every element passes; ``forall`` over a null
    array (payload not a JSON array) is null, which rejects it."""
    return F.coalesce(F.forall(elements, element_ok), F.lit(False))


def check_records(records: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``_elements`` and ``_accepted`` to every record.

    Spark's JSON parser refuses an object that repeats a field, be it one that
    nobody reads, unless the session lets the last one count. So this setting
    is switched on for the session.
    """
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checked = records.withColumn("_elements", payload_elements(F.col(payload)))
    return checked.withColumn("_accepted", elements_accepted(F.col("_elements")))


def explode_accepted(checked: DataFrame, keep: list[str]) -> DataFrame:
    """One reading row per element of each accepted record, with ``pos``.

    Rejected records explode a null array and so yield nothing; no filter is
    needed, which keeps the element array computed once per record.
    """
    return checked.select(
        *keep, F.posexplode(F.when(F.col("_accepted"), F.col("_elements"))).alias("pos", "_e")
    ).select(
        F.col("_e.deviceId").alias("deviceId"),
        F.col("_e.metric").alias("metric"),
        F.col("_e.timestamp").alias("timestamp"),
        F.col("_e.value").alias("value"),
        *keep,
        F.col("pos").cast("int").alias("pos"),
    )


def rejected(checked: DataFrame, keep: list[str]) -> DataFrame:
    """The records that were rejected, whole and unchanged."""
    return checked.where(~F.col("_accepted")).select(*keep)


def fail_on_rejected(checked: DataFrame, where: list[str]) -> DataFrame:
    """Make the job stop at the first rejected record, naming its position."""
    label = F.concat_ws(" ", *[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in where])
    guard = F.when(~F.col("_accepted"), F.raise_error(F.concat(F.lit("rejected message at "), label)))
    return checked.where(guard.isNull())


def unpack_records(
    records: DataFrame,
    on_error: str = "quarantine",
    position: tuple[str, ...] = ("partition", "offset"),
) -> tuple[DataFrame, DataFrame]:
    """Raw records -> (readings, rejected records).

    Readings carry ``deviceId, metric, timestamp, value, record_ts``, the
    record's ``position`` columns and ``pos``; rejected records keep
    ``position``, ``record_ts`` and ``payload`` unchanged. With
    ``on_error="fail"`` the job raises at the first rejected record instead.
    """
    checked = check_records(records)
    if on_error == "fail":
        checked = fail_on_rejected(checked, list(position) or ["record_ts"])
    elif on_error != "quarantine":
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    readings = explode_accepted(checked, ["record_ts", *position])
    bad = rejected(checked, [*position, "record_ts", "payload"])
    return readings, bad


#: Rejection reasons, in the order they are checked.
REASONS = [
    "null payload",
    "malformed json",
    "not an array",
    "element not an object",
    "missing field",
    "label not a string",
    "bad value",
    "bad timestamp",
]


def rejection_reason(payload: Column) -> Column:
    """Why a payload is rejected: the first failing check of :data:`REASONS`
    (null for an accepted payload). Meant for rejected records only; it
    parses the payload again."""
    parsed = _document(payload)
    arr = F.try_variant_get(parsed, "$", "array<variant>")
    typed = F.transform(arr, lambda e: F.struct(F.schema_of_variant(e).alias("et"), _typed(_fields(e)).alias("x")))
    elements = F.transform(typed, lambda y: F.struct(y["et"].alias("et"), y["x"].alias("x"), _parsed(y["x"]).alias("p")))
    def missing(y):
        types = F.array(y["x"]["dt"], y["x"]["mt"], y["x"]["tt"], y["x"]["vt"])
        return F.exists(types, lambda t: t.isNull() | (t == "VOID"))

    return (
        F.when(payload.isNull(), F.lit(REASONS[0]))
        .when(parsed.isNull(), F.lit(REASONS[1]))
        .when(arr.isNull(), F.lit(REASONS[2]))
        .when(F.exists(elements, lambda y: ~F.coalesce(y["et"].startswith("OBJECT"), F.lit(False))), F.lit(REASONS[3]))
        .when(F.exists(elements, missing), F.lit(REASONS[4]))
        .when(F.exists(elements, lambda y: ~y["p"]["labels_ok"]), F.lit(REASONS[5]))
        .when(F.exists(elements, lambda y: ~y["p"]["value_ok"]), F.lit(REASONS[6]))
        .when(F.exists(elements, lambda y: y["p"]["timestamp"].isNull()), F.lit(REASONS[7]))
    )


def quarantine_reasons(records: DataFrame) -> DataFrame:
    """Rejected records per log partition and reason, with their time span."""
    bad = check_records(records).where(~F.col("_accepted"))
    return (
        bad.select("partition", "record_ts", rejection_reason(F.col("payload")).alias("reason"))
        .groupBy("partition", "reason")
        .agg(
            F.count("*").alias("records"),
            F.min("record_ts").alias("first_record_ts"),
            F.max("record_ts").alias("last_record_ts"),
        )
    )


def split_records(records: DataFrame, position: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Check every record once and lay readings and rejected records out as
    rows of one table, told apart by ``stage`` (``readings`` or
    ``quarantine``).

    Reading rows carry the reading columns, ``record_ts``, ``position`` and
    ``pos``; quarantine rows carry ``position``, ``record_ts`` and the payload
    unchanged. Accepted empty arrays yield no row. Writing this table
    partitioned by ``stage`` produces both outputs in a single pass.
    """
    checked = check_records(records)
    exploded = checked.select(
        *position,
        "record_ts",
        "payload",
        "_accepted",
        F.posexplode_outer(F.when(F.col("_accepted"), F.col("_elements"))).alias("pos", "_e"),
    ).where(~F.col("_accepted") | F.col("pos").isNotNull())
    return exploded.select(
        F.col("_e.deviceId").alias("deviceId"),
        F.col("_e.metric").alias("metric"),
        F.col("_e.timestamp").alias("timestamp"),
        F.col("_e.value").alias("value"),
        "record_ts",
        *position,
        F.col("pos").cast("int").alias("pos"),
        F.when(~F.col("_accepted"), F.col("payload")).alias("payload"),
        F.when(F.col("_accepted"), F.lit("readings")).otherwise(F.lit("quarantine")).alias("stage"),
    )


def pack_measures(readings: DataFrame, interval_seconds: int = 5, topic: str = "topics/metrics") -> DataFrame:
    """Readings -> one JSON-array message per device and reporting interval.

    The interval is the epoch-aligned ``interval_seconds`` span of the reading's
    own timestamp. Objects are ordered by timestamp, metric, value; timestamps
    are written in UTC with six fractional digits and ``Z``; NaN is written as
    the string ``"NaN"``. Unpacking the payloads gives back the readings.
    """
    items = F.sort_array(F.collect_list(F.struct("timestamp", "metric", "value")))
    grouped = readings.groupBy("deviceId", window_start("timestamp", interval_seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("measures"), items.alias("_items")
    )
    payload = F.to_json(
        F.transform(
            "_items",
            lambda x: F.struct(
                F.col("deviceId").alias("deviceId"),
                x["metric"].alias("metric"),
                x["timestamp"].alias("timestamp"),
                x["value"].alias("value"),
            ),
        ),
        {"timestampFormat": JSON_TIMESTAMP, "timeZone": "UTC"},
    )
    return grouped.select(
        "deviceId",
        "window_start",
        F.lit(topic).alias("topic"),
        payload.alias("payload"),
        "measures",
    )
