"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from gaugeline.functions.text import metric_normal_form, repair_utf8, series_key
from gaugeline.functions.time import (
    cut_to_second,
    seconds_between,
    utc_date,
    utc_micros_of_local,
    window_end,
    window_start,
)
from gaugeline.functions.validity import is_valid_reading

__all__ = [
    "cut_to_second",
    "is_valid_reading",
    "metric_normal_form",
    "repair_utf8",
    "seconds_between",
    "series_key",
    "utc_date",
    "utc_micros_of_local",
    "window_end",
    "window_start",
]
