"""Lateness and gaps: results do not depend on how work is split."""

import os

import pytest
from pyspark.sql import functions as F

from gaugeline.functions.validity import is_valid_reading
from gaugeline.operators import lateness, profiles
from gaugeline.sources.tables import read_readings


@pytest.mark.parametrize("block", [1, 3, 64])
def test_stream_time_independent_of_block(spark, data_dir, block):
    folder = os.path.join(data_dir, "sf0.01")
    valid = read_readings(spark, folder).where(is_valid_reading())
    cols = ["partition", "offset", "pos", F.unix_micros("stream_time").alias("s")]
    small = lateness.with_stream_time(valid, block=block).select(*cols)
    whole = lateness.with_stream_time(valid, block=1 << 40).select(*cols)
    assert small.exceptAll(whole).count() == 0
    assert whole.exceptAll(small).count() == 0


@pytest.mark.parametrize("bucket", [1, 7, 3600])
def test_gaps_independent_of_bucket(spark, data_dir, bucket):
    folder = os.path.join(data_dir, "odd")
    valid = read_readings(spark, folder).where(is_valid_reading())
    a = profiles.consecutive_gaps(valid, "deviceId", "record_ts", bucket)
    b = profiles.consecutive_gaps(valid, "deviceId", "record_ts", 10**7)
    rounded = [F.col(c) for c in ["deviceId", "records"]] + [
        F.round(c, 6).alias(c) for c in ["min_gap_s", "max_gap_s", "avg_gap_s"]
    ]
    assert a.select(*rounded).exceptAll(b.select(*rounded)).count() == 0
    assert a.count() == b.count()


@pytest.mark.parametrize("block", [1, 2])
def test_running_means_independent_of_block(spark, data_dir, block):
    from gaugeline.operators import running

    folder = os.path.join(data_dir, "odd")
    valid = read_readings(spark, folder).where(is_valid_reading())
    key = ["deviceId", "metric", "window_start", "count", "partition", "offset", "pos"]
    a = running.running_means(valid, 30, block_seconds=block).select(*key, F.round("value", 6).alias("v"))
    b = running.running_means(valid, 30, block_seconds=10**6).select(*key, F.round("value", 6).alias("v"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
