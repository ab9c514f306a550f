"""Byte-pair encoding and decoding with a public vocabulary.

Short words are merged many at a time. Every word is a row of part ids with the
ranks of its adjacent pairs beside them. Each step finds the lowest rank of
every row, deletes the boundary it stands for, and looks up the two ranks that
the new part has with its neighbours. Words beyond ``SHORT`` bytes would make
that scan quadratic, so they merge through a heap, with the same result.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.pieces import PieceCache, closed_word, small_batches
from gaugeline.sources.tables import table_path

SHORT = 48
_NONE = np.int32(2**31 - 1)
#: How byte-level vocabularies cut a text into words before merging.
_WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files:
    itself where it is printable, else the next free one from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encodes and decodes whole texts with a byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        symbols = _byte_symbols()
        vocabulary = spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocabulary.values(), *added.values()]) + 1
        self._bytes = [b""] * size
        for token, i in vocabulary.items():
            self._bytes[i] = bytes(symbols[c] for c in token)
        for token, i in added.items():
            self._bytes[i] = token.encode()
        self._added = added
        self._special = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        self._byte_ids = np.zeros(256, np.int32)
        for symbol, b in symbols.items():
            self._byte_ids[b] = vocabulary[symbol]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        left, right = (np.array([vocabulary[m[side]] for m in merges], np.int64) for side in (0, 1))
        self._merged = np.array([vocabulary[a + b] for a, b in merges], np.int32)
        keys = left << 32 | right
        self._order = np.argsort(keys, kind="stable").astype(np.int32)
        self._keys = keys[self._order]
        self._cache = PieceCache(self._split, self._merge_words)

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Little-endian unsigned 32-bit ids of each text."""
        return self._cache.encode(texts)

    def decode(self, ids: bytes) -> str:
        """The text of little-endian unsigned 32-bit ids."""
        tokens = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self._bytes.__getitem__, tokens)).decode("utf-8", "replace")

    def _split(self, piece: str) -> Sequence[str]:
        if closed_word(piece):
            return piece[:-1], piece[-1]
        if self._special and self._special.search(piece):
            return [
                word
                for part in self._special.split(piece)
                for word in ([part] if part in self._added else _WORDS.findall(part))
            ]
        return _WORDS.findall(piece)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._order[at], _NONE)

    def _merge_words(self, words: list[str]) -> list[bytes]:
        data = [word.encode("utf-8", "surrogatepass") for word in words]
        lengths = np.fromiter(map(len, data), np.int64, len(data))
        out: list[bytes] = [b""] * len(data)
        order = np.argsort(lengths, kind="stable")
        order = order[np.searchsorted(lengths[order], 1) :]
        short = int(np.searchsorted(lengths[order], SHORT, "right"))
        for first in range(0, short, 8192):
            rows = order[first : min(first + 8192, short)]
            for at, ids in zip(rows.tolist(), self._merge_short([data[i] for i in rows], lengths[rows])):
                out[at] = ids
        for at in order[short:].tolist():
            out[at] = self._merge_long(data[at])
        for at, word in enumerate(words):
            if word in self._added:
                out[at] = np.array([self._added[word]], "<u4").tobytes()
        return out

    def _merge_short(self, data: list[bytes], lengths: np.ndarray) -> list[bytes]:
        width = int(lengths.max())
        inside = np.arange(width) < lengths[:, None]
        parts = np.full(inside.shape, -1, np.int32)
        parts[inside] = self._byte_ids[np.frombuffer(b"".join(data), np.uint8)]
        ranks = np.full((len(data), width), _NONE, np.int32)
        pairs = inside[:, 1:]
        ranks[:, :-1][pairs] = self._ranks(parts[:, :-1][pairs], parts[:, 1:][pairs])
        counts = lengths.copy()
        done, rows = parts.copy(), np.arange(len(data))
        columns = np.arange(width)
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            open_rows = best != _NONE
            if not open_rows.all():
                closed = rows[~open_rows]
                done[closed, : parts.shape[1]] = parts[~open_rows]
                rows, parts, ranks, at, best = (x[open_rows] for x in (rows, parts, ranks, at, best))
                if not len(rows):
                    break
            n = np.arange(len(rows))
            parts[n, at] = self._merged[best]
            # Delete the boundary after ``at``: later parts and ranks move up.
            source = np.minimum(columns + (columns > at[:, None]), width - 1)
            parts = np.take_along_axis(parts, source, 1)
            source = np.minimum(columns + (columns >= at[:, None]), width - 1)
            ranks = np.take_along_axis(ranks, source, 1)
            parts[:, -1], ranks[:, -1] = -1, _NONE
            counts[rows] -= 1
            for where in (at - 1, at):
                near = np.flatnonzero((where >= 0) & (where + 1 < counts[rows]))
                column = where[near]
                ranks[near, column] = self._ranks(parts[near, column], parts[near, column + 1])
                if where is at:
                    ended = np.flatnonzero(where + 1 >= counts[rows])
                    ranks[ended, where[ended]] = _NONE
        flat = done[columns < counts[:, None]].astype("<u4").tobytes()
        ends = (4 * np.cumsum(counts)).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def _merge_long(self, word: bytes) -> bytes:
        parts = self._byte_ids[np.frombuffer(word, np.uint8)].tolist()
        first = self._ranks(np.array(parts[:-1]), np.array(parts[1:])).tolist()
        following = [*range(1, len(parts)), -1]
        preceding = [*range(-1, len(parts) - 1)]
        heap = [(rank, at, parts[at], parts[at + 1]) for at, rank in enumerate(first) if rank != _NONE]
        heapq.heapify(heap)
        while heap:
            rank, at, a, b = heapq.heappop(heap)
            after = following[at]
            if parts[at] != a or after < 0 or parts[after] != b:
                continue  # one of the two parts has merged otherwise meanwhile
            parts[at], parts[after] = int(self._merged[rank]), -1
            following[at] = following[after]
            if following[at] >= 0:
                preceding[following[at]] = at
            for x in (preceding[at], at):
                if x >= 0 and following[x] >= 0:
                    pair = parts[x], parts[following[x]]
                    rank = self._rank(*pair)
                    if rank is not None:
                        heapq.heappush(heap, (rank, x, *pair))
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()

    @functools.lru_cache(maxsize=100_000)
    def _rank(self, left: int, right: int) -> int | None:
        rank = int(self._ranks(np.array([left]), np.array([right]))[0])
        return None if rank == _NONE else rank


@functools.lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """This process's codec for a vocabulary file."""
    return BytePairCodec(path)


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text: ``(<id>, ids)``, ids as little-endian unsigned
    32-bit integers.

    One row per input row, repeated ids included. A null text counts as empty
    and has no ids. Other columns are left out, whatever their names.
    ``vocabulary`` is a byte-level tokenizer file that every worker can open.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            ids = codec(vocabulary).encode(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["id", "ids"])

    return rows.mapInArrow(encode, f"id {kind}, ids binary").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Decode ids as :func:`encode_texts` writes them: ``(<id>, ids, text)``.

    Null ids give an empty text. Ids that end inside a character decode to
    U+FFFD there.
    """
    rows = encoded.select(encoded[id_col].alias("id"), encoded[ids_col].alias("ids"))
    kind = rows.schema["id"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            texts = [codec(vocabulary).decode(ids or b"") for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["id", "ids", "text"])

    return rows.mapInArrow(decode, f"id {kind}, ids binary, text string").withColumnRenamed("id", id_col)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens and
    digests of its ids and of the decoded text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_texts(spark.read.parquet(table_path(folder, "documents")), vocabulary)
    return decode_ids(encoded, vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
