"""Declared-schema readers for the landed tables.

A folder of tables holds one parquet table per name (``<folder>/<name>.parquet``).
Readers bind each table to its fixed schema. Before scanning, the schema of
every file is checked against the declaration, so a missing or mistyped column
fails the job instead of silently turning into nulls. The scan itself then runs with the
declared schema, so Spark skips inference and prunes columns at the source.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gaugeline import schemas


_FOOTERS_AT_ONCE = 32


class SchemaMismatch(ValueError):
    """A landed table lacks a declared column or stores it with another type."""


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables."""
    return os.path.join(folder, f"{name}.parquet")


def check_schema(actual: T.StructType, declared: T.StructType, where: str) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is present
    with the declared type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def check_files(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless every parquet file at ``path`` has
    the declared columns. Spark itself looks at one file only, and reads a
    column that another lacks as nulls. Footers are read by Spark, one small
    task for each file and many at a time."""
    table = spark.read.parquet(path)
    check_schema(table.schema, schema, path)
    files = [unquote(name) for name in table.inputFiles()]
    if len(files) < 2:
        return
    reader = spark.read.option("basePath", path)
    with ThreadPoolExecutor(_FOOTERS_AT_ONCE) as pool:
        for _ in pool.map(lambda name: check_schema(reader.parquet(name).schema, schema, name), files):
            pass


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read parquet at ``path`` bound to ``schema``, failing on a mismatch."""
    check_files(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def stream_declared(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream new parquet files landing in ``folder`` with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def spread_over_slots(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over all task slots when it arrives in fewer splits
    than the session can run at once.

    For CPU-heavy steps such as JSON parsing. Large inputs already arrive in
    many splits and pass through untouched, so the extra shuffle is only paid
    when otherwise most cores would sit idle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings as landed from the raw log, one row per reading."""
    return read_declared(spark, table_path(folder, "readings"), schemas.READING)


def read_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """The raw metrics log in the raw record shape."""
    return read_declared(spark, table_path(folder, "metric_records"), schemas.RAW_RECORD)


def read_device_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Broker messages as landed."""
    return read_declared(spark, table_path(folder, "device_messages"), schemas.DEVICE_MESSAGE)


def read_tier1_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The published tier-1 update log."""
    return read_declared(spark, table_path(folder, "tier1_updates"), schemas.TIER1_UPDATE)


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """Generic timestamped events."""
    return read_declared(spark, table_path(folder, "events"), schemas.EVENT)
