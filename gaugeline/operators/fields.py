"""Which JSON fields and value types payloads hold.

Spark's VARIANT keeps one value of a field that an object repeats, so payloads
are parsed in Arrow batches here, which shows all of them.
"""

from __future__ import annotations

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

_TYPES = {str: "string", int: "number", bool: "boolean", type(None): "null", tuple: "object", list: "array"}
_FOUND = pa.list_(pa.struct({"field": pa.string(), "json_type": pa.string(), "objects": pa.int64()}))


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


# Objects become tuples of their pairs. Only the type of a number matters.
_DECODER = json.JSONDecoder(
    object_pairs_hook=tuple, parse_int=lambda _: 0, parse_float=lambda _: 0, parse_constant=_no_constant
)


def payload_fields(payload: str | None) -> Counter:
    """In how many of the payload's objects each (field, type) occurs. These are
    the objects in its top-level array, or the payload itself. One that is not
    valid JSON, or is nested too deeply to parse, has none."""
    try:
        value = _DECODER.decode(payload or "")
    except (ValueError, RecursionError):
        return Counter()
    objects = value if isinstance(value, list) else [value]
    found = Counter()
    for pairs in objects:
        if isinstance(pairs, tuple):
            found.update({(name, _TYPES[type(v)]) for name, v in pairs})
    return found


def _whole_text(name: str) -> str:
    """``name`` with half surrogate pairs, which no UTF-8 text can hold, replaced."""
    return name.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


@arrow_udf(T.ArrayType(T.StructType().add("field", "string").add("json_type", "string").add("objects", "long")))
def _fields(payloads: pa.Array) -> pa.Array:
    rows = (payload_fields(p).items() for p in payloads.to_pylist())
    named = [[{"field": _whole_text(f), "json_type": t, "objects": n} for (f, t), n in row] for row in rows]
    return pa.array(named, _FOUND)


def field_profile(records: DataFrame) -> DataFrame:
    """Per field name and JSON type: objects and records that have it, and the
    first and last record time."""
    found = records.select("record_ts", F.explode(_fields("payload")).alias("f"))
    return found.groupBy("f.field", "f.json_type").agg(
        F.sum("f.objects").alias("objects"),
        F.count(F.lit(1)).alias("records"),
        F.min("record_ts").alias("first_record_ts"),
        F.max("record_ts").alias("last_record_ts"),
    )
