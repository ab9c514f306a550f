"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints within distance 2r meet in the middle: some value lies within
r bits of both. So every distinct fingerprint emits all values within half the
allowed distance, and fingerprints that emit the same value are candidates. A
value can gather only the fingerprints around it, however many documents share
one, because copies count once.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.llm.components import connected_components
from gaugeline.llm.pieces import small_batches
from gaugeline.session import run_dir
from gaugeline.sources.tables import table_path

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text: a bit is set if over half its shingles' hashes
    have it. Words end at ASCII white space, and only A-Z is lower-cased. A
    text shorter than a shingle is one shingle; a text without words gives 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    last = ends[-n:].tolist()
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in zip(starts[:n].tolist(), last)], "<u8")
    counts = np.zeros(64, np.int64)
    for first in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[first : first + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``(id, fingerprint)`` for every row, the fingerprint as a signed long."""
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            prints = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    return rows.mapInArrow(hashed, f"id {kind}, fingerprint bigint")


def _ball(radius: int) -> list[int]:
    """All 64-bit masks of at most ``radius`` bits, as signed longs."""
    masks = [sum(1 << b for b in bits) for k in range(radius + 1) for bits in itertools.combinations(range(64), k)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct values of ``fingerprint``
    within ``max_distance`` bits of each other.

    Of the fingerprints that meet at a value, each is tied to the smallest
    within reach instead of to all the others. With an even distance, all that
    meet lie within it, so no connection is lost.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: each side takes half of it")
    masks = F.array(*[F.lit(m).cast("long") for m in _ball(max_distance // 2)])
    emitted = prints.select("fingerprint").distinct().select(
        "fingerprint", F.explode(masks).alias("mask")
    ).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"))
    met = emitted.withColumn("a", F.min("fingerprint").over(Window.partitionBy("value")))
    pairs = met.where("a <> fingerprint").select("a", F.col("fingerprint").alias("b")).distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``(<id>, fingerprint, component_id)`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most
    ``max_distance`` bits, and ``component_id`` is the smallest id reachable.
    Repeated rows give repeated results. Rows with a null id take part, but
    lend their component no id unless it has no other. Null and wordless texts
    have fingerprint 0 and are linked like any other. Further columns of
    ``docs`` are left out, whatever their names.
    """
    spark = docs.sparkSession
    # Written once: the text is hashed a single time, and what follows reads 16 bytes a row.
    path = run_dir(spark, "fingerprints")
    fingerprints(docs, id_col, text_col, shingle_words).write.parquet(path)
    prints = spark.read.parquet(path)
    groups = connected_components(near_pairs(prints, max_distance))
    lowest = prints.groupBy("fingerprint").agg(F.min("id").alias("low"))
    classes = lowest.join(groups, lowest.fingerprint == groups.node, "left").select(
        "fingerprint", "low", F.coalesce("component", "fingerprint").alias("component")
    )
    named = classes.groupBy("component").agg(F.min("low").alias("component_id"))
    members = classes.join(named, "component").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def document_groups(spark, folder: str) -> DataFrame:
    """Near-duplicate group of every document: its fingerprint in hex and the
    smallest document id of its group."""
    found = near_duplicates(spark.read.parquet(table_path(folder, "documents")))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
