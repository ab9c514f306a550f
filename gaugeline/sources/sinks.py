"""Sinks for the pipeline's tables.

* :func:`append_table` appends to a log; earlier rows are never touched.
* :func:`write_table` writes a new table and refuses to replace one.
* :func:`write_batch_once` writes one micro-batch into ``batch_id=<n>`` of a
  log and skips a batch id that is already committed, so replays add nothing.
  Folders appear by rename only once complete.
* :func:`write_batch_by_date` does the same for a log that is read by date, and
  :func:`write_batch_to_logs` for rows that belong to several logs.
* :func:`merge_current` keeps one current row per key (the highest revision)
  as numbered snapshots ``v=<n>``; merging is order-free and idempotent.

Nothing here deletes data: every write goes to a new folder or appends.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _child_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read parquet at ``path``; an absent folder reads as an empty table
    (a partition of a written table with no rows has no folder)."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create ``path`` if it is absent, so that a stream can follow it before
    anything has landed. Returns ``path``."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)
    return path


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to the table at ``path`` (created on first use)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new table; fails if ``path`` already holds one."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _commit(df: DataFrame, target: str) -> bool:
    """Write ``df`` to a private staging folder beside ``target``, then rename
    it into place. Readers never see a partial folder (names starting with
    ``_`` are hidden from Spark readers), and an attempt that crashed leaves
    only its staging folder behind. Returns False when ``target`` already
    exists, i.e. another attempt committed first; raises when the store refuses
    the rename for any other reason. The store must rename folders atomically,
    as HDFS and local disks do."""
    spark = df.sparkSession
    parent, name = os.path.split(target.rstrip("/"))
    staging = os.path.join(parent, "_staging", f"{name}-{uuid.uuid4().hex}")
    if path_exists(spark, target):
        return False
    df.write.mode("errorifexists").parquet(staging)
    return _move(spark, staging, target)


def _move(spark: SparkSession, staging: str, target: str) -> bool:
    """Rename a complete staging folder to ``target``; see :func:`_commit`."""
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, target)
    moved = bool(fs.rename(src, dst))
    # Onto an existing folder, some stores refuse and others move inside it.
    _, inside = _fs(spark, os.path.join(target, os.path.basename(staging)))
    if moved and fs.exists(inside):
        fs.rename(inside, src)
        return False
    if not moved and not fs.exists(dst):
        raise OSError(f"could not rename {staging} to {target}")
    return moved


def write_batch_once(df: DataFrame, log_path: str, batch_id: int) -> bool:
    """Write micro-batch ``batch_id`` into its own folder of the log.

    Returns False, writing nothing, when the batch is already committed, so a
    batch replayed after a failure adds no rows.
    """
    target = os.path.join(log_path, f"batch_id={int(batch_id)}")
    if path_exists(df.sparkSession, target):
        return False
    return _commit(df.drop("batch_id"), target)


def write_batch_by_date(df: DataFrame, log_path: str, batch_id: int, date_col: str) -> list[str]:
    """Write micro-batch ``batch_id`` to one folder for each value of
    ``date_col``, which is left out of the files, in a single job.

    The folders are ``<date_col>=<date>/batch_id=<n>``, so that readers of a
    few dates list and read only those. Each appears by rename; one that is
    there already stays as it is. Returns the folders of the dates.
    """
    spark = df.sparkSession
    staging = os.path.join(log_path, "_staging", f"batch_id={int(batch_id)}-{uuid.uuid4().hex}")
    df.drop("batch_id").hint("rebalance", date_col).write.partitionBy(date_col).parquet(staging)
    dates = [name for name in _child_names(spark, staging) if name.startswith(f"{date_col}=")]
    for name in dates:
        target = os.path.join(log_path, name, f"batch_id={int(batch_id)}")
        if not path_exists(spark, target):
            make_folder(spark, os.path.dirname(target))
            _move(spark, os.path.join(staging, name), target)
    return [os.path.join(log_path, name) for name in dates]


def write_batch_to_logs(df: DataFrame, logs: dict[str, str], batch_id: int, log_col: str) -> None:
    """Write micro-batch ``batch_id`` to several logs in a single job, so that
    rows are neither worked out again nor held in memory for each log.

    ``logs`` maps each value of ``log_col``, which is left out of the files, to
    a log's path; all have to be in one store. Every log gets its own
    ``batch_id=<n>`` folder by rename, without rows if none belong there. One
    that is there already stays as it is.
    """
    spark = df.sparkSession
    targets = {value: os.path.join(path, f"batch_id={int(batch_id)}") for value, path in logs.items()}
    if all(path_exists(spark, target) for target in targets.values()):
        return
    first = next(iter(logs.values()))
    staging = os.path.join(first, "_staging", f"batch_id={int(batch_id)}-{uuid.uuid4().hex}")
    rows = df.drop("batch_id")
    rows.write.partitionBy(log_col).parquet(staging)
    for value, target in targets.items():
        staged = os.path.join(staging, f"{log_col}={value}")
        if not path_exists(spark, staged):
            _commit(spark.createDataFrame([], rows.drop(log_col).schema), target)
        elif not path_exists(spark, target):
            make_folder(spark, os.path.dirname(target))
            _move(spark, staged, target)


_BATCH = re.compile(r"^batch_id=(\d+)$")


def batch_ids(spark: SparkSession, log_path: str) -> list[int]:
    """Committed batch ids of a log written by :func:`write_batch_once`."""
    return sorted(int(m.group(1)) for m in map(_BATCH.match, _child_names(spark, log_path)) if m)


def append_batches_once(df: DataFrame, log_path: str) -> DataFrame:
    """Append rows carrying a ``batch_id`` column to a log, skipping batch ids
    the log already holds.

    Each call writes one staged folder (``run=<id>``, files sorted by batch
    id) and renames it into place, so a run's batches appear together or not
    at all, and the cost is one write and one rename however many batches it
    holds. Committed batch ids are found by an anti-join against the log's
    ``batch_id`` column. Returns the log as read back.
    """
    spark = df.sparkSession
    fresh = df
    if path_exists(spark, log_path):
        done = spark.read.schema(df.schema).parquet(log_path).select("batch_id").distinct()
        fresh = df.join(done, "batch_id", "left_anti")
    _commit(fresh.sortWithinPartitions("batch_id"), os.path.join(log_path, f"run={uuid.uuid4().hex}"))
    return spark.read.schema(df.schema).parquet(log_path).select(*df.columns)


_VERSION = re.compile(r"^v=(\d+)$")


def _versions(spark: SparkSession, path: str) -> list[int]:
    found = []
    for name in _child_names(spark, path):
        m = _VERSION.match(name)
        if m:
            found.append(int(m.group(1)))
    return sorted(found)


def read_current(spark: SparkSession, path: str, schema) -> DataFrame:
    """The latest committed snapshot of a current-row table (empty if none)."""
    versions = _versions(spark, path)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(path, f"v={versions[-1]}"))


def keep_highest(df: DataFrame, keys: list[str], revision: str) -> DataFrame:
    """One row per key: the row with the greatest ``revision``.

    Rows that tie on key and revision are copies of one update, so any of them
    may stand for it. ``max_by`` over a struct aggregates map-side first, so a
    key with many revisions never gathers them in one task.
    """
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.col(revision)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others])


def merge_current(
    batch: DataFrame, path: str, keys: list[str], revision: str
) -> DataFrame:
    """Merge ``batch`` into the current-row table at ``path``.

    The new snapshot holds, per key, the row with the highest ``revision`` over
    the previous snapshot and the batch. A lower or equal revision never
    replaces a higher one, so merges commute and re-applying a batch changes
    nothing. Returns the new snapshot.
    """
    spark = batch.sparkSession
    versions = _versions(spark, path)
    merged = batch
    if versions:
        previous = spark.read.schema(batch.schema).parquet(os.path.join(path, f"v={versions[-1]}"))
        merged = previous.unionByName(batch)
    snapshot = keep_highest(merged, keys, revision).select(*batch.columns)
    nxt = (versions[-1] + 1) if versions else 1
    target = os.path.join(path, f"v={nxt}")
    if not _commit(snapshot, target):
        raise RuntimeError(f"{target} was committed by a concurrent merge; merge again")
    return spark.read.schema(batch.schema).parquet(target)
