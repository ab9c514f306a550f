"""Token ids as compact binary files: canonical, length-limited Huffman codes.

Code lengths come from the counts of all ids in the corpus. Only the lengths
are stored, since canonical codes follow from them. Every document is a block
that decodes by itself, and a checkpoint in every ``LANE`` ids holds the bit
where decoding can also start, so a reader decodes many places side by side
with one table lookup per id.
"""

from __future__ import annotations

import bisect
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.llm.pieces import as_list, binary_rows, library_cache, small_batches, token_array, token_ids
from gaugeline.session import run_dir
from gaugeline.sources.tables import table_path

END_ID = 2
LANE = 256
#: Longest code in bits; a lookup table has two to this power entries.
LIMIT = 18
#: Ids in a file, on average.
FILE_IDS = 1 << 23
#: Most words of a large corpus are rare, and merging one again costs far more
#: than its 150 bytes of memory. A task remembers up to twice as many.
REMEMBERED_WORDS = 400_000
_PLACE = ("part", "within")


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Optimal code length of each id under ``limit`` bits; 0 for unused ids.

    Packages and merges: on each level the ids compete with pairs of the level
    below, and an id's code is as long as the number of levels that keep it.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids do not fit codes of {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    own = counts[order].astype(np.int64)
    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(limit):
        merged = np.concatenate([own, packages])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < len(own))
        merged = merged[rank]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
    keep = 2 * len(own) - 2
    for is_id in reversed(levels):
        ids = int(is_id[:keep].sum())
        lengths[order[:ids]] += 1
        keep = 2 * (keep - ids)
    return lengths


class Codebook:
    """Canonical codes for given lengths, and the table that decodes them."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        used = np.flatnonzero(lengths)
        order = used[np.argsort(lengths[used], kind="stable")]
        sizes = self.lengths[order]
        self.width = int(sizes[-1]) if len(sizes) else 1
        spans = np.left_shift(1, self.width - sizes)
        firsts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = firsts >> (self.width - sizes)
        entries = np.repeat(order << 5 | sizes, spans)
        self.table = np.zeros(1 << self.width, np.int64)
        self.table[: len(entries)] = entries

    def encode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[pa.BinaryArray, pa.BinaryArray]:
        """Blocks of ``counts`` ids each: their bits, and the first bit of every
        lane as unsigned 64-bit integers. Each block starts at a whole byte."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        starts = ends - sizes
        firsts = np.cumsum(counts) - counts
        edges = np.concatenate([[0], ends])[np.append(firsts, len(ids))]
        filled = (np.diff(edges) + 7) // 8
        begins = np.cumsum(filled) - filled
        places = starts + np.repeat(8 * begins - edges[:-1], counts)
        word, room = places >> 6, 64 - (places & 63) - sizes
        codes = self.codes[ids]
        out = np.zeros(int(filled.sum()) // 8 + 2, np.uint64)
        fits = np.where(room >= 0, codes << np.maximum(room, 0).astype(np.uint64), codes >> np.maximum(-room, 0).astype(np.uint64))
        if len(ids):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            out[word[first]] = np.bitwise_or.reduceat(fits, first)
        over = np.flatnonzero(room < 0)
        out[word[over] + 1] |= codes[over] << (64 + room[over]).astype(np.uint64)
        lanes = -(-counts // LANE)
        block = np.repeat(np.arange(len(counts)), lanes)
        within = np.arange(len(block)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = starts[firsts[block] + LANE * within] - edges[block]
        return binary_rows(out.astype(">u8"), np.cumsum(filled)), binary_rows(at.astype("<u8"), 8 * np.cumsum(lanes))

    def decode(self, blocks: list[tuple[int, bytes, bytes]]) -> list[np.ndarray]:
        """Ids of blocks given as (number of ids, bits, lane starts)."""
        data = b"".join(bits for _, bits, _ in blocks) + bytes(8)
        windows = np.ndarray((len(data) - 3,), ">u4", data, strides=(1,))
        base, at, left = 0, [], []
        for n, bits, lanes in blocks:
            starts = np.frombuffer(lanes, "<u8").astype(np.int64)
            at.append(starts + 8 * base)
            left.append(np.minimum(LANE, n - LANE * np.arange(len(starts))))
            base += len(bits)
        position = np.concatenate([np.zeros(0, np.int64), *at])
        sizes = np.concatenate([np.zeros(0, np.int64), *left])
        order = np.argsort(-sizes, kind="stable")
        position, active = position[order], len(order)
        ids = np.zeros((len(order), LANE), np.uint32)
        ordered = sizes[order]
        for step in range(int(ordered[0]) if active else 0):
            active = int(np.searchsorted(-ordered, -step, "left"))
            here = position[:active]
            window = windows[here >> 3].astype(np.int64)
            found = self.table[(window >> (32 - self.width - (here & 7))) & ((1 << self.width) - 1)]
            ids[:active, step] = found >> 5
            position[:active] += found & 31
        back = np.empty_like(ids)
        back[order] = ids
        flat = back[np.arange(LANE) < sizes[:, None]]
        ends = np.cumsum([n for n, _, _ in blocks])
        return np.split(flat, ends[:-1]) if len(blocks) else []


def count_ids(encoded: DataFrame, ids_col: str = "ids") -> np.ndarray:
    """How often each id occurs. Tasks count first, so what reaches the Spark
    driver is one row for each id of the vocabulary."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in small_batches(batches, 0, 1 << 22):
            found = np.bincount(token_ids(batch.column(0))[0])
            if len(found) < len(total):
                found, total = total, found
            found[: len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["token", "n"])

    rows = encoded.select(ids_col).mapInArrow(counted, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))
    found = rows.toPandas()
    counts = np.zeros(int(found.token.max()) + 1 if len(found) else 1, np.int64)
    counts[found.token] = found.n
    return counts


def encode_corpus(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """Ids of every whole text with ``end_id`` after them: ``(id, ids)``. Null
    texts are empty and repeated rows stay."""
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_cache(vocabulary, REMEMBERED_WORDS)
        for batch in small_batches(batches, 1):
            ids = [x + end for x in as_list(encoder.encode(batch.column(1)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["id", "ids"])

    return rows.mapInArrow(encode, f"id {kind}, ids binary")


def _order(doc_id, tie: int) -> tuple:
    """Sorts keys as Spark does, nulls first."""
    return (False, tie) if doc_id is None else (True, doc_id, tie)


def _range_starts(keys: DataFrame, files: int) -> list[tuple]:
    """The least ``(id, tie)`` of each of up to ``files`` ranges with about as
    many rows each: one row for each file reaches the Spark driver."""
    ranged = keys.repartitionByRange(files, "id", "tie")
    least = ranged.groupBy(F.spark_partition_id().alias("range")).agg(F.min(F.struct("id", "tie")).alias("key"))
    return sorted(_order(*row.key) for row in least.collect())


def write_ids(encoded: DataFrame, path: str, limit: int = LIMIT) -> None:
    """Write ``(id, ids)`` to a new folder ``path`` in ascending order of id.

    ``path/codebook`` holds the code lengths and ``path/blocks`` a row for each
    document: number of ids, bits and checkpoints. ``encoded`` is read more
    than once, so it should be a written table. Rows with equal ids follow each
    other by their content.
    """
    spark = encoded.sparkSession
    counts = count_ids(encoded)
    lengths = code_lengths(counts, limit)
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").write.parquet(f"{path}/codebook")
    kind = encoded.schema["id"].dataType.simpleString()
    keyed = encoded.select("id", "ids", F.xxhash64("ids").alias("tie"))
    files = int(counts.sum()) // FILE_IDS + 1
    bounds = _range_starts(keyed.select("id", "tie"), files)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(lengths)
        for batch in small_batches(batches, 1, 1 << 21):
            ids, sizes = token_ids(batch.column(1))
            keys = zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())
            file = [max(0, bisect.bisect_right(bounds, _order(*key)) - 1) for key in keys]
            columns = [batch.column(0), pa.array(sizes), *book.encode(ids, sizes), batch.column(2), pa.array(file, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "bits", "lanes", "tie", "file"])

    packed = keyed.mapInArrow(compress, f"id {kind}, n_tokens bigint, bits binary, lanes binary, tie bigint, file int")
    # Placed by number: a partitioning by range would compress everything twice, first to sample it.
    placed = packed.repartitionById(files, "file")
    ordered = placed.sortWithinPartitions("id", "tie").drop("tie", "file")

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, within = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            starts = within + np.cumsum(sizes) - sizes
            within += int(sizes.sum())
            parts = pa.array(np.full(batch.num_rows, part), pa.int64())
            yield pa.RecordBatch.from_arrays([parts, pa.array(starts, pa.int64()), *batch.columns], [*_PLACE, *batch.schema.names])

    schema = f"part bigint, within bigint, id {kind}, n_tokens bigint, bits binary, lanes binary"
    ordered.mapInArrow(numbered, schema).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder that :func:`write_ids` wrote: ``(id, start, n_tokens,
    ids)``, where ``start`` counts the ids of all documents before."""
    lengths = np.frombuffer(spark.read.parquet(f"{path}/codebook").first().lengths, np.uint8)
    blocks = spark.read.parquet(f"{path}/blocks")
    kind = blocks.schema["id"].dataType.simpleString()
    # One row for each task that wrote, so it is small however large the corpus.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    placed = blocks.join(F.broadcast(before), "part").withColumn("start", F.col("before") + F.col("within"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(lengths)
        for batch in small_batches(batches, 3, 1 << 21):
            ids = book.decode([*zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))])
            ends = np.cumsum(batch.column(2).to_numpy())
            tokens = token_array(np.concatenate(ids), ends)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], tokens], ["id", "start", "n_tokens", "ids"])

    read = placed.select("id", "start", "n_tokens", "bits", "lanes")
    return read.mapInArrow(decode, f"id {kind}, start bigint, n_tokens bigint, ids binary")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as id files, read them back, and describe each."""
    path = run_dir(spark, "token-files")
    docs = spark.read.parquet(table_path(folder, "documents"))
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode_corpus(docs, vocabulary).write.option("compression", "zstd").parquet(f"{path}/encoded")
    write_ids(spark.read.parquet(f"{path}/encoded"), f"{path}/files")
    read = read_ids(spark, f"{path}/files")
    return read.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
