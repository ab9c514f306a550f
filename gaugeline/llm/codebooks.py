"""Compressing vectors to a few bytes each: one small codebook per part.

Every vector is cut into equal parts, and each part is replaced by the number
of the nearest entry in its position's codebook. The codebooks are fitted to
all vectors by Lloyd's rounds, in whole numbers, so that the result does not
depend on how the rows are spread over tasks.

Most entries stop moving after a few rounds. A part whose entry stayed fixed
still knows its exact distance, and the other fixed entries have lost against
that before, so only the entries that moved are compared with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.session import run_dir
from gaugeline.sources.tables import table_path

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Largest whole component; sums of squares stay exact in 64 bits below it.
_MOST = 1 << 28
_STATE = ["row", "values", "entries", "distances"]


def whole_components(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of every component; null for a null or empty vector
    and for one that holds a null or non-finite component."""
    def usable(x):
        return F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))

    def whole(x):
        return F.floor(F.greatest(F.least(x * scale, F.lit(float(_MOST))), F.lit(float(-_MOST)))).cast("int")

    doubles = vector.cast("array<double>")
    return F.when((F.size(doubles) > 0) & F.forall(doubles, usable), F.transform(doubles, whole))


def nearest_entries(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of ``book`` for each point and its squared distance; of
    equally near entries, the first."""
    distances = np.stack([((points - entry) ** 2).sum(axis=1) for entry in book], axis=1)
    found = distances.argmin(axis=1)
    return found, distances[np.arange(len(points)), found]


def reassign(
    points: np.ndarray, book: np.ndarray, moved: np.ndarray, entries: np.ndarray, distances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`nearest_entries` gives for ``book``, from the assignment to
    the book before it, of which the entries ``moved`` have changed."""
    entries, distances = entries.copy(), distances.copy()
    lost = moved[entries]
    entries[lost], distances[lost] = nearest_entries(points[lost], book)
    at, changed = np.flatnonzero(~lost), np.flatnonzero(moved)
    if len(at) and len(changed):
        found, near = nearest_entries(points[at], book[changed])
        found = changed[found]
        closer = (near < distances[at]) | ((near == distances[at]) & (found < entries[at]))
        entries[at[closer]], distances[at[closer]] = found[closer], near[closer]
    return entries, distances


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel(), kind))


def compress_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    keep: tuple[str, ...] = (),
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """Code every vector and return the codes with the codebooks.

    The table has the columns ``row`` (the id and the columns in ``keep``, as a
    struct), ``entries`` (an entry number for each part) and ``distances`` (its
    squared distance); the codebooks are an array by part, entry and component.
    Codebooks start as the vectors with the smallest ids, null ids last; if
    there are fewer than ``entries``, so are the entries. Vectors that
    :func:`whole_components` gives no value for are left out, as are those of
    another length than the vector with the smallest id. Repeated rows count as
    often as they occur. No vectors give an empty table and empty codebooks.

    Each round is a written table, so a lost executor repeats its own part of
    one round only; what reaches the Spark driver is the size of the codebooks.
    """
    spark = vectors.sparkSession
    root = run_dir(spark, "codebooks")
    row = F.struct(*[vectors[c].alias(c) for c in (id_col, *keep)]).alias("row")
    usable = vectors.select(row, whole_components(vectors[vector_col]).alias("values")).where("values is not null")
    usable.write.parquet(f"{root}/vectors")
    state = spark.read.parquet(f"{root}/vectors")

    first = state.orderBy(F.col(f"row.{id_col}").asc_nulls_last(), "values").limit(entries).collect()
    size = len(first[0]["values"]) if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components do not split into {parts} equal parts")
    start = [r["values"] for r in first if len(r["values"]) == size]
    books = np.array(start, np.int64).reshape(-1, parts, size // parts).transpose(1, 0, 2)
    state = state.where(F.size("values") == size)

    kinds = {"row": state.schema["row"].dataType.simpleString(), "values": "array<int>"}
    schema = ", ".join(f"`{c}` {kinds.get(c, 'array<bigint>')}" for c in _STATE)
    moved = np.ones(books.shape[:2], bool)
    for turn in range(rounds + 1):
        path = f"{root}/round={turn}"
        state.mapInArrow(_assigning(books, moved, size), schema).write.parquet(path)
        state = spark.read.schema(schema).parquet(path)
        if turn:
            _remove(spark, f"{root}/round={turn - 1}")
        if turn < rounds:
            after = _refitted(state, books, size)
            moved, books = (after != books).any(axis=2), after
    return state.select("row", "entries", "distances"), books


def _assigning(books: np.ndarray, moved: np.ndarray, size: int):
    """Assigns the parts of each batch anew, from their last assignment if the
    batch holds one."""
    parts = len(books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column(1), size).reshape(batch.num_rows, parts, -1)
            known = [_matrix(c, parts) for c in batch.columns[2:]]
            found = [
                reassign(points[:, p], books[p], moved[p], *(k[:, p] for k in known)) if known
                else nearest_entries(points[:, p], books[p])
                for p in range(parts)
            ]
            chosen, near = (np.stack(x, axis=1) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], _lists(chosen, pa.int64()), _lists(near, pa.int64())], _STATE)

    return assign


def _refitted(state: DataFrame, books: np.ndarray, size: int) -> np.ndarray:
    """Codebooks with every used entry replaced by the mean of its parts,
    rounded down. Tasks add up first, so each sends one row per component."""
    parts, count, width = books.shape

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, used = np.zeros_like(books), np.zeros((parts, count), np.int64)
        for batch in batches:
            points = _matrix(batch.column(0), size).reshape(-1, parts, width)
            chosen = _matrix(batch.column(1), parts)
            for p in range(parts):
                np.add.at(sums[p], chosen[:, p], points[:, p])
                used[p] += np.bincount(chosen[:, p], minlength=count)
        columns = [np.arange(books.size), sums.ravel(), np.repeat(used.ravel(), width)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", "total", "n"])

    rows = state.select("values", "entries").mapInArrow(added, "place bigint, total bigint, n bigint")
    after = books.copy().ravel()
    for place, total, n in rows.groupBy("place").agg(F.sum("total"), F.sum("n")).collect():
        if n:
            after[place] = total // n
    return after.reshape(books.shape)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a round that this run wrote and has no more use for."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers with commas between."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, with the error of all that share its
    label and the digest of the codebooks that read the codes."""
    coded, books = compress_vectors(spark.read.parquet(table_path(folder, "embeddings")), keep=("label",))
    code = F.array_join(F.transform("entries", lambda e: F.lower(F.lpad(F.hex(e), 2, "0"))), "")
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, d: total + d)
    rows = coded.select("row.vec_id", "row.label", code.alias("code"), error.alias("error"))
    # Written, so that Spark knows how small it is when it plans the join.
    path = f"{run_dir(spark, 'label-errors')}/totals"
    rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")).write.parquet(path)
    totals = spark.read.parquet(path)
    return rows.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )
