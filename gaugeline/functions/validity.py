"""Which landed readings take part in aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_reading() -> Column:
    """A reading is valid when device, metric, timestamp and value are present.
    NaN is a value: it is kept and makes the means it enters NaN."""
    return (
        F.col("deviceId").isNotNull()
        & F.col("metric").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("value").isNotNull()
    )
