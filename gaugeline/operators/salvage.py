"""Recovering readings from rejected records.

One bad element or a cut-off message rejects a whole record. Its other readings
are still there: a JSON array is valid up to the point where it breaks, and all
elements complete before that can be read.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from gaugeline.operators import unpack

_SPACE = " \t\n\r"


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


# Numbers stay text: only where an element ends matters here.
_DECODER = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_no_constant)


def complete_elements(payload: str | None) -> list[str]:
    """Texts of the elements that are complete before ``payload`` ends or stops
    being valid JSON. A bare object is the only element, if it is complete;
    any other payload has none."""
    text, found = payload or "", []

    def skip_space(at: int) -> int:
        while at < len(text) and text[at] in _SPACE:
            at += 1
        return at

    at = skip_space(0)
    in_array = text.startswith("[", at)
    if not in_array and not text.startswith("{", at):
        return found
    at += in_array
    while True:
        at = skip_space(at)
        try:
            _, end = _DECODER.raw_decode(text, at)
        except (ValueError, RecursionError):
            return found
        found.append(text[at:end])
        at = skip_space(end)
        if not in_array or not text.startswith(",", at):
            return found
        at += 1


@arrow_udf(T.ArrayType(T.StringType()))
def _complete_elements(payloads: pa.Array) -> pa.Array:
    return pa.array([complete_elements(p.as_py()) for p in payloads], pa.list_(pa.string()))


def salvaged_elements(payload: Column) -> Column:
    """Complete elements of a payload, parsed and checked one by one."""
    return F.transform(_complete_elements(payload), lambda text: F.get(unpack.payload_elements(F.concat(F.lit("["), text, F.lit("]"))), F.lit(0)))


def salvage_readings(records: DataFrame) -> DataFrame:
    """Readings of rejected ``records``: one row for each element that by itself
    is a valid reading, with its index in the message as ``pos``.

    Accepted records give no rows here, so together with the unpacked readings
    nothing counts twice. Only rejected payloads leave the JVM, to find where
    their elements end; elements are checked by the rules that unpacking has.
    """
    keep = ["record_ts", "partition", "offset"]
    rejected = unpack.rejected(unpack.check_records(records), [*keep, "payload"])
    elements = rejected.select(*keep, F.posexplode(salvaged_elements(F.col("payload"))).alias("pos", "_e"))
    good = elements.where(unpack.element_ok(F.col("_e")))
    return good.select(
        *[F.col(f"_e.{name}").alias(name) for name in ("deviceId", "metric", "timestamp", "value")],
        *keep,
        F.col("pos").cast("int").alias("pos"),
    )
