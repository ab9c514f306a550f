"""Readings recovered from rejected records, against a plain-Python search for
the longest valid beginning of each payload."""

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from gaugeline.operators import salvage
from gaugeline.plans import ingest
from gaugeline.sources.tables import read_raw_records
from tests import payload_rules

GOOD = '{"deviceId":"d","metric":"m","timestamp":"2024-01-01T00:00:00Z","value":%d}'


def _elements(payload):
    """Elements of the longest beginning that is valid once the array is closed."""
    text = (payload or "").strip(" \t\n\r")
    if text.startswith("{"):
        ends = [i + 1 for i, c in enumerate(text) if c == "}"]
        return next((["".join(text[:e])] for e in ends if _valid(text[:e])), [])
    if not text.startswith("["):
        return []
    for end in range(len(text), 1, -1):
        if text[end - 1] not in " ,[" and _valid(text[:end] + "]"):
            return [json.dumps(e) for e in json.loads(text[:end] + "]")]
        if _valid(text[:end]):
            return [json.dumps(e) for e in json.loads(text[:end])]
    return []


def _valid(text):
    try:
        json.loads(text, parse_constant=payload_rules._reject_constant)
        return True
    except ValueError:
        return False


def _expected(payload):
    if payload_rules.unpack(payload) is not None:
        return []
    found = [(i, payload_rules.unpack(f"[{e}]")) for i, e in enumerate(_elements(payload))]
    return [(i, *got[0]) for i, got in found if got]


def _comparable(rows):
    return sorted((tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row) for row in rows), key=str)


def _found(df):
    return df.select("offset", "pos", "deviceId", "metric", F.unix_micros("timestamp"), "value").collect()


def test_cut_and_broken_payloads(spark):
    # Made-up payloads, cut or broken in every kind of place.
    tricky = '{"deviceId":"a]}\\",[","metric":"m{","timestamp":1704067200,"value":1e3,"x":{"y":[1,{"z":"]"}],"y":2}}'
    whole = f"[{GOOD % 1}, {tricky} ,{GOOD % 2}]"
    payloads = [whole[:n] for n in range(len(whole) + 1)]
    payloads += [f"[{GOOD % 1},null,{GOOD % 3}]", f"[{GOOD % 1} {GOOD % 2}]", f"[{GOOD % 1},,{GOOD % 2}]", f"[{GOOD % 1}]]", f" \n{GOOD % 4} tail"]
    payloads += [GOOD % 5, GOOD[:-4] % (), "[", "{", "", " ", "null", None, f"[NaN,{GOOD % 1}]", f"[1,{GOOD % 1},2", "[" * 5000, f"[{GOOD % 1},{'[' * 100000}"]
    records = spark.createDataFrame(list(enumerate(payloads)), "offset long, payload string")
    records = records.withColumn("record_ts", F.current_timestamp()).withColumn("partition", F.lit(0))
    want = [(i, *row) for i, p in enumerate(payloads[:-2]) for row in _expected(p)]
    want += [(len(payloads) - 1, *row) for row in [(0, "d", "m", 1704067200000000, 1.0)]]
    assert _comparable(_found(salvage.salvage_readings(records))) == _comparable(want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_landed_records(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = ingest.salvage_readings(spark, folder)
    records = read_raw_records(spark, folder).select("partition", "offset", "payload").collect()
    want = [(r.offset, *row) for r in records for row in (_expected(r.payload) if len(r.payload or "") < 5000 else [])]
    short = read_raw_records(spark, folder).where("length(payload) < 5000").select("partition", "offset")
    assert want and _comparable(_found(got.join(short, ["partition", "offset"]))) == _comparable(want)
    unpacked = ingest.unpack_measures(spark, folder)
    assert got.join(unpacked, ["partition", "offset"], "left_semi").count() == 0


def test_repeated_extra_fields_are_ignored(spark):
    # Made-up payload with a field that nobody reads, given twice.
    payload = f'[{(GOOD % 1)[:-1]},"x":1,"x":2}}]'
    records = spark.createDataFrame([(payload, 0, 1)], "payload string, partition int, offset long")
    checked = salvage.unpack.check_records(records)
    assert checked.first()._accepted and salvage.unpack.explode_accepted(checked, ["offset"]).count() == 1
