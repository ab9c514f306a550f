"""Generated payloads: Spark's unpacker agrees with the plain-Python rule on
acceptance and on every parsed value."""

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeline.operators import unpack
from tests import payload_rules

# Made-up field values: valid forms next to near misses.
labels = st.one_of(st.text(max_size=6), st.integers(-3, 3), st.none(), st.booleans())
values = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.integers(-10**6, 10**6),
    st.sampled_from(["NaN", "1.5", "abc", "Infinity", ""]),
    st.none(),
    st.booleans(),
    st.lists(st.integers(), max_size=1),
)
stamps = st.one_of(
    st.integers(0, 2_000_000_000),
    st.floats(0, 2e9, allow_nan=False),
    st.sampled_from([
        "2025-06-01T22:00:00Z", "2025-06-01T22:00:00.1Z", "2025-06-01T22:00:00.123456789+02:00",
        "2025-06-01T22:00:00.123-05:30", "2025-06-01T22:00:00", "2025-06-01T22:00:00.5",
        "2025-06-01T22:00:00Z[Europe/Oslo]", "2025-06-01 22:00:00Z", "2025-13-01T22:00:00Z",
        "2025-06-01T22:00:00+0200", "1748815200", "",
    ]),
    st.none(),
)
element = st.one_of(
    st.fixed_dictionaries(
        {},
        optional={"deviceId": labels, "metric": labels, "timestamp": stamps, "value": values, "unit": labels},
    ),
    st.none(),
    st.integers(),
)
payloads = st.one_of(
    st.lists(element, max_size=4).map(json.dumps),
    st.lists(element, max_size=3).map(lambda xs: json.dumps(xs)[:-1]),
    element.map(json.dumps),
    st.sampled_from(["", "[]", " [ ] ", "null", "[null]"]),
    st.none(),
)


def _key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


@settings(max_examples=12, deadline=None)
@given(st.lists(payloads, min_size=1, max_size=40))
def test_unpacker_agrees_with_rule(spark, batch):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(batch)], "offset long, payload string")
    checked = unpack.check_records(df)
    accepted = {r.offset: r._accepted for r in checked.select("offset", "_accepted").collect()}
    rows = unpack.explode_accepted(checked, ["offset"]).select(
        "offset", "pos", "deviceId", "metric", F.unix_micros("timestamp"), "value"
    )
    got = sorted((_key(tuple(r)) for r in rows.collect()), key=repr)
    want = []
    for i, p in enumerate(batch):
        parsed = payload_rules.unpack(p)
        assert accepted[i] is (parsed is not None), p
        for pos, (d, m, us, v) in enumerate(parsed or []):
            want.append(_key((i, pos, d, m, us, v)))
    assert got == sorted(want, key=repr)
