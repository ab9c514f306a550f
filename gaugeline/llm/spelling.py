"""Grouping spelling variants: frequent words that differ by a single edit.

Two words are near if one inserted, deleted or replaced character turns one
into the other. That is so exactly if their common prefix and suffix together
reach the longer word's length minus one. Both are read off padded matrices of
code points, many pairs at a time.

Only pairs that can be near are compared. The longer length is cut into three
stretches, and an edit falls into one of them, so near words share what lies
before and after that stretch. Words are dealt by these shared ends. Ends that
very many words share are dealt on into blocks, and each pair of blocks is one
tile of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.session import run_dir
from gaugeline.sources.tables import table_path

MIN_LENGTH = 6
MIN_COUNT = 5
#: How many times as frequent as a variant its form is, at least.
DOMINANCE = 5
STRETCHES = 3
#: Words in a block, on average, and code points compared at once.
BLOCK = 512
_CHUNK = 1 << 21
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PAIR = "a string, a_n bigint, b string, b_n bigint"


def letter_runs(text: Column) -> Column:
    """Runs of Latin letters in ``text``, of which only A-Z are lower-cased."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(r"[a-zÀ-ÿ]+"), F.lit(0))


def frequent_words(runs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)``: values of ``word`` with enough characters and rows."""
    long = runs.where(F.length("word") >= min_length)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _stretch_start(stretch, longer):
    return stretch * longer // STRETCHES


def _tiles(words: DataFrame, block: int) -> DataFrame:
    """Tiles ``(longer, stretch, same, members)``. Members are words with their
    count and block; a tile of two blocks compares one with the other."""
    lengths = F.array(F.length("word"), F.length("word") + 1)
    by_length = words.withColumn("longer", F.explode(lengths))
    dealt = by_length.withColumn("stretch", F.explode(F.array(*map(F.lit, range(STRETCHES)))))
    before = F.expr(f"stretch * longer div {STRETCHES}").cast("int")
    after = (F.col("longer") - F.expr(f"(stretch + 1) * longer div {STRETCHES}")).cast("int")
    head, tail = F.substr("word", F.lit(1), before), F.substr("word", F.length("word") - after + 1, after)
    dealt = dealt.withColumn("ends", F.xxhash64(head, tail))
    key = ["longer", "stretch", "ends"]
    sizes = dealt.groupBy(*key).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.expr(f"cast((size + {block - 1}) div {block} as int)")
    placed = dealt.join(sizes, key).withColumn("blocks", blocks)
    placed = placed.withColumn("block", F.pmod(F.xxhash64("word", F.lit(1)), "blocks").cast("int"))
    other = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (
        other.groupBy(*key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .agg(F.collect_list(F.struct("word", "n", "block")).alias("members"))
        .select("longer", "stretch", (F.col("low") == F.col("high")).alias("same"), "members")
    )


def near_word_pairs(words: DataFrame, block: int) -> DataFrame:
    """Every pair of distinct ``words (word, n)`` that are one edit apart, once:
    ``(a, a_n, b, b_n)``. Ends that many words share are dealt into blocks of
    about ``block`` words."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for longer in pc.unique(batch.column(0)).to_pylist():
                yield from _near_in_tiles(batch.filter(pc.equal(batch.column(0), longer)), longer)

    return _tiles(words, block).mapInArrow(compare, _PAIR)


def _near_in_tiles(tiles: pa.RecordBatch, longer: int) -> Iterator[pa.RecordBatch]:
    """Near pairs in tiles whose longer words have ``longer`` characters."""
    members = tiles.column(3).flatten()
    text, counts, block = (members.field(i) for i in range(3))
    sizes = tiles.column(3).value_lengths().to_numpy().astype(np.int64)
    stretch = np.repeat(tiles.column(1).to_numpy(), sizes)
    same = np.repeat(tiles.column(2).to_numpy(zero_copy_only=False), sizes)
    block, lengths = block.to_numpy(), pc.utf8_length(text).to_numpy()
    left_aligned, right_aligned = _padded(text, lengths, longer)

    # Each member is compared with those after it in its tile.
    rest = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text)) - 1
    ends = np.cumsum(rest)
    first = 0
    while first < len(text):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + _CHUNK // longer, "right")))
        each = rest[first:last]
        a = np.repeat(np.arange(first, last), each)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(each) - each, each)
        wanted = (np.maximum(lengths[a], lengths[b]) == longer) & (same[a] | (block[a] != block[b]))
        a, b = a[wanted], b[wanted]
        prefix = _common(left_aligned[a], left_aligned[b])
        suffix = _common(right_aligned[a, ::-1], right_aligned[b, ::-1])
        # Words that share more than one pair of ends meet again: they count in
        # the stretch where their prefix ends.
        starts = _stretch_start(stretch[a], longer), _stretch_start(stretch[a] + 1, longer)
        near = (prefix + suffix >= longer - 1) & (prefix < longer) & (starts[0] <= prefix) & (prefix < starts[1])
        left, right = pa.array(a[near]), pa.array(b[near])
        columns = [text.take(left), counts.take(left), text.take(right), counts.take(right)]
        yield pa.RecordBatch.from_arrays(columns, ["a", "a_n", "b", "b_n"])
        first = last


def _padded(text: pa.Array, lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of each word in a row, aligned left and aligned right."""
    codes = np.frombuffer("".join(text.to_pylist()).encode("utf-32-le"), np.uint32)
    place = np.arange(width)
    left, right = (np.zeros((len(lengths), width), np.uint32) for _ in range(2))
    left[place < lengths[:, None]] = codes
    right[place >= width - lengths[:, None]] = codes
    return left, right


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each two rows."""
    differs = a != b
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` from ``(word, form)``: where forms lead in the end.

    Every turn doubles the steps taken, and forms get more frequent with each
    step, so there are few turns. Each is a written table.
    """
    spark, path = forms.sparkSession, run_dir(forms.sparkSession, "spelling-roots")
    forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")).write.parquet(f"{path}/turn=0")
    turn, found = 0, spark.read.parquet(f"{path}/turn=0")
    while found.where("moved").limit(1).count():
        turn += 1
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = found.join(ahead, "root", "left")
        step = step.select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved"))
        step.write.parquet(f"{path}/turn={turn}")
        found = spark.read.parquet(f"{path}/turn={turn}")
    return found.select("word", "root")


def spelling_variants(words: DataFrame, dominance: int = DOMINANCE, block: int = BLOCK) -> DataFrame:
    """Each of ``words (word, n)`` with its form and root.

    ``n_near`` counts its near words. Its ``form`` is the most frequent of them
    (of several, the first in code-point order) if at least ``dominance`` times
    as frequent as the word, and ``form_n`` that frequency; otherwise both are
    null. ``root`` is where following forms ends, the word itself if it has
    none. ``words`` is read more than once, so it should be a written table. It
    holds each word once; an empty table gives no rows.
    """
    spark, path = words.sparkSession, run_dir(words.sparkSession, "spelling")
    pairs = near_word_pairs(words, block)
    both = F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    ))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("word")))
    near = pairs.select(both.alias("p")).select("p.*").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    has_form = -F.col("best.rank") >= dominance * F.col("n")
    words.join(near, "word", "left").select(
        "word",
        F.when(has_form, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, -F.col("best.rank")).alias("form_n"),
    ).write.parquet(f"{path}/forms")
    found = spark.read.parquet(f"{path}/forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
