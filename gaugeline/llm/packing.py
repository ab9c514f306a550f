"""Packing token sequences of fixed length with little padding.

Documents are cut into pieces of at most one sequence. Pieces are dealt at
random into groups of bounded size, and each group is packed by itself, largest
pieces first, each into the first sequence with room for it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.pieces import as_list, library_cache, small_batches
from gaugeline.sources.tables import table_path

SEQUENCE = 4096
END_ID = 2
#: Bytes of text in a group, on average.
GROUP_BYTES = 12 << 20


class Bins:
    """Room left in open sequences, as a tournament tree: each node holds the
    larger of its two children, so the first sequence with enough room is found
    on one path from the root."""

    def __init__(self, most: int, capacity: int):
        self._leaves = 1 << max(0, (most - 1).bit_length())
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> int:
        """Put ``size`` into the first bin with room and return its number."""
        room, at = self._room, 1
        while at < self._leaves:
            at *= 2
            if room[at] < size:
                at += 1
        found = at - self._leaves
        room[at] -= size
        while at > 1:
            at //= 2
            room[at] = max(room[2 * at], room[2 * at + 1])
        return found


def first_fit_decreasing(sizes: list[int], capacity: int = SEQUENCE) -> list[tuple[int, int]]:
    """Bin and offset of each size, in the order given."""
    bins, filled = Bins(max(1, len(sizes)), capacity), [0] * len(sizes)
    out = [(0, 0)] * len(sizes)
    for at in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = bins.place(sizes[at])
        out[at] = found, filled[found]
        filled[found] += sizes[at]
    return out


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence: int = SEQUENCE,
    end_id: int = END_ID,
) -> DataFrame:
    """Pack every document: one row per piece with its ids and its place.

    Columns: the id, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. Each document ends with
    ``end_id``, so a null or empty text is that id alone. Repeated rows are
    packed as often as they occur. Further columns are left out, whatever their
    names. ``vocabulary`` is a tokenizers file that every worker can open.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    groups = size // GROUP_BYTES + 1
    kind = rows.schema["id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()
    names = ["id", "start", "length", "ids", "doc_tokens"]
    fields = f"id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1, 1 << 21):
            encoded = library_cache(vocabulary).encode(batch.column(1))
            source, start, ids, total = [], [], [], []
            for at, tokens in enumerate(as_list(encoded)):
                data = tokens + end
                for first in range(0, len(data), 4 * sequence):
                    source.append(at)
                    start.append(first // 4)
                    ids.append(data[first : first + 4 * sequence])
                    total.append(len(data) // 4)
            lengths = pa.array([len(x) // 4 for x in ids], pa.int64())
            columns = [batch.column(0).take(pa.array(source, pa.int64())), pa.array(start, pa.int64()), lengths]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary()), pa.array(total, pa.int64())], names)

    def pack(key: tuple, group: pa.Table) -> pa.Table:
        places = first_fit_decreasing(group["length"].to_pylist(), sequence)
        sequences = pa.array([key[0].as_py() << 32 | found for found, _ in places], pa.int64())
        offsets = pa.array([offset for _, offset in places], pa.int64())
        return group.select(names).append_column("sequence_id", sequences).append_column("offset", offsets)

    # Each piece's own row number decides its group, so copies of a row spread.
    dealt = rows.mapInArrow(cut, fields).withColumn(
        "group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    )
    packed = dealt.groupBy("group").applyInArrow(pack, f"{fields}, sequence_id bigint, offset bigint")
    return packed.withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place and a checksum of its ids."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    packed = pack_documents(docs, vocabulary_file())
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def vocabulary_file() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
