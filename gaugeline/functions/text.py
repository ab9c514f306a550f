"""Text expressions: byte repair, series labels, metric-name normal form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def repair_utf8(payload: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each maximal invalid subsequence with
    U+FFFD. Valid text passes unchanged; null stays null."""
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.make_valid_utf8(c.cast("string"))


def is_valid_utf8(payload: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8."""
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.is_valid_utf8(c.cast("string"))


def series_key(device: Column | str = "deviceId", metric: Column | str = "metric") -> Column:
    """The ``device-metric`` label of a series. Different pairs can share one
    label (``a-b`` + ``c`` and ``a`` + ``b-c``), so it never serves as a key."""
    d = F.col(device) if isinstance(device, str) else device
    m = F.col(metric) if isinstance(metric, str) else metric
    return F.concat(d, F.lit("-"), m)


def metric_normal_form(metric: Column | str = "metric") -> Column:
    """Metric name without surrounding white space, lower-cased."""
    m = F.col(metric) if isinstance(metric, str) else metric
    return F.lower(F.regexp_replace(m, r"(?U)^\s+|\s+$", ""))
