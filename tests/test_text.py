"""Byte repair and topic selection against Python's own UTF-8 codec."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from gaugeline.functions.text import repair_utf8
from gaugeline.plans import ingest
from gaugeline.sources.tables import table_path


def _messages(folder):
    con = duckdb.connect()
    return con.execute(
        f"SELECT topic, payload, epoch_us(received_at) FROM read_parquet('{table_path(folder, 'device_messages')}')"
    ).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_message_ingest_decodes_like_python(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    want = sorted(
        ((t, None if p is None else bytes(p).decode("utf-8", "replace"), us) for t, p, us in _messages(folder)),
        key=repr,
    )
    df = ingest.message_ingest(spark, folder)
    got = sorted(
        ((r[0], r[1], r[2]) for r in df.select("topic", "payload", F.unix_micros("record_ts")).collect()), key=repr
    )
    assert got == want
    assert df.where(F.col("key").isNotNull()).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bridge_keeps_exact_topic_only(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    want = sorted((
        (None if p is None else bytes(p).decode("utf-8", "replace"), us)
        for t, p, us in _messages(folder)
        if t == "topics/metrics"
    ), key=repr)
    got = sorted(
        ((r[0], r[1]) for r in ingest.bridge_ingest(spark, folder).select("payload", F.unix_micros("record_ts")).collect()),
        key=repr,
    )
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_invalid_text_matches_strict_decoding(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)

    def invalid(p):
        try:
            bytes(p).decode("utf-8")
            return False
        except UnicodeDecodeError:
            return True

    want = sorted((t, bytes(p)) for t, p, _ in _messages(folder) if p is not None and invalid(p))
    got = sorted((r.topic, bytes(r.payload)) for r in ingest.invalid_text_messages(spark, folder).collect())
    assert got == want


def test_repair_examples(spark):
    # Made-up byte strings with invalid UTF-8.
    samples = [bytes([0x61, 0xFF, 0x62]), bytes([0x61, 0xE2, 0x82, 0x62]), bytes([0xED, 0xA0, 0x80]), "é".encode()]
    df = spark.createDataFrame([(b,) for b in samples], "b binary")
    got = [r[0] for r in df.select(repair_utf8("b")).collect()]
    assert got == [b.decode("utf-8", "replace") for b in samples]
    assert got[0] == "a�b"
