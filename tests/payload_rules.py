"""A plain-Python statement of the payload acceptance rule, used as a
brute-force check of the Spark unpacker."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

ISO = re.compile(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _reject_constant(_):
    raise ValueError("not JSON")


def _instant(t):
    """Epoch microseconds of a timestamp field, or None when it is not valid."""
    if isinstance(t, bool):
        return None
    if isinstance(t, int):
        micros = t * 1_000_000
        return micros if -(2**63) <= micros < 2**63 else None
    if not isinstance(t, str):
        return None
    m = ISO.match(t)
    if not m:
        return None
    base, frac, zone = m.group(1), m.group(2) or "", m.group(3) or "Z"
    digits = (frac[1:] + "000000")[:6]
    try:
        naive = dt.datetime.strptime(base, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    if zone == "Z":
        offset = 0
    else:
        sign = 1 if zone[0] == "+" else -1
        offset = sign * (int(zone[1:3]) * 3600 + int(zone[4:6]) * 60)
    seconds = (naive.replace(tzinfo=dt.timezone.utc) - EPOCH) // dt.timedelta(seconds=1) - offset
    return seconds * 1_000_000 + int(digits)


def unpack(payload):
    """List of (deviceId, metric, micros, value) or None when rejected."""
    if payload is None:
        return None
    try:
        data = json.loads(payload, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(data, list):
        return None
    out = []
    for e in data:
        if not isinstance(e, dict):
            return None
        if any(e.get(k) is None for k in ("deviceId", "metric", "timestamp", "value")):
            return None
        d, m, t, v = e["deviceId"], e["metric"], e["timestamp"], e["value"]
        if not isinstance(d, str) or not isinstance(m, str):
            return None
        if isinstance(v, bool):
            return None
        if isinstance(v, (int, float)):
            v = float(v)
        elif v == "NaN":
            v = math.nan
        else:
            return None
        us = _instant(t)
        if us is None:
            return None
        out.append((d, m, us, v))
    return out


def reason(payload):
    """Why a payload is rejected (None when accepted), first failing check."""
    if payload is None:
        return "null payload"
    try:
        data = json.loads(payload, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "malformed json"
    if not isinstance(data, list):
        return "not an array"
    if any(not isinstance(e, dict) for e in data):
        return "element not an object"
    if any(e.get(k) is None for e in data for k in ("deviceId", "metric", "timestamp", "value")):
        return "missing field"
    if any(not isinstance(e["deviceId"], str) or not isinstance(e["metric"], str) for e in data):
        return "label not a string"
    for e in data:
        v = e["value"]
        if isinstance(v, bool) or not (isinstance(v, (int, float)) or v == "NaN"):
            return "bad value"
    if any(_instant(e["timestamp"]) is None for e in data):
        return "bad timestamp"
    return None
