"""Time arithmetic on epoch microseconds.

Windows are epoch-aligned: a window of ``n`` seconds starts at a multiple of
``n`` seconds since 1970-01-01T00:00:00Z. Working on ``unix_micros`` keeps every
expression independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ``ts``."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(seconds * _MICROS)))


def window_end(start: Column | str, seconds: int) -> Column:
    """Exclusive end of the window that starts at ``start``."""
    return F.timestamp_micros(F.unix_micros(_col(start)) + F.lit(seconds * _MICROS))


def cut_to_second(ts: Column | str) -> Column:
    """Drop the fraction of a second."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(_MICROS)))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(_MICROS))


def utc_micros_of_local(ts_ntz: Column | str) -> Column:
    """Epoch microseconds of a zone-less timestamp read as UTC wall-clock time."""
    return F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts_ntz)
    )


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400 * _MICROS)).cast("int")
    return F.date_from_unix_date(days)
