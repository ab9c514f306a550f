"""Declared tables made of several files."""

import os

import pytest

from gaugeline import schemas
from gaugeline.session import run_dir
from gaugeline.sources.tables import SchemaMismatch, read_declared
from gaugeline.streaming.runs import stream_table


@pytest.mark.parametrize("bad", [None, 0, 1, 2])
def test_a_bad_file_in_any_position_fails_the_read(spark, bad):
    folder = run_dir(spark, "t files")
    path = os.path.join(folder, "log.parquet")
    rows = spark.createDataFrame([(None, "[]", None, 0, 1)], schemas.RAW_RECORD).coalesce(1)
    for i in range(3):
        (rows.drop("payload") if i == bad else rows).write.mode("append").parquet(path)
    if bad is None:
        assert read_declared(spark, path, schemas.RAW_RECORD).count() == 3
        return
    for read in (lambda: read_declared(spark, path, schemas.RAW_RECORD), lambda: stream_table(spark, folder, "log", schemas.RAW_RECORD)):
        with pytest.raises(SchemaMismatch, match="missing column payload"):
            read()
