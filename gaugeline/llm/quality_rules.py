"""Rule-based document filter: repetition, length and tokenizer fertility.

A public vocabulary takes about as many characters per token in all sound texts
of a language. Runs of signs, which are single tokens, push that figure up;
text it cannot read falls apart into single bytes, and boilerplate uses few
distinct tokens. So characters per token, the share of byte-fallback tokens and
the entropy of a document's tokens each have a band per language, outside of
which the document is rejected. The bands are fitted to documents labelled good;
languages without enough of these have wide ones by script.
"""

from __future__ import annotations

import functools
import os
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from gaugeline.llm.pieces import PieceCache, as_list
from gaugeline.llm.samples import held_out
from gaugeline.session import run_dir
from gaugeline.sources.tables import table_path

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
_SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\v\f\r"
#: Script -> first and last character of its main blocks.
SCRIPTS = {
    "latin": [(0x41, 0x24F)],
    "greek": [(0x370, 0x3FF)],
    "cyrillic": [(0x400, 0x52F)],
    "arabic": [(0x600, 0x77F)],
    "indic": [(0x900, 0xDFF)],
    "cjk": [(0x3040, 0x30FF), (0x3400, 0x9FFF), (0xAC00, 0xD7AF)],
}


class Band(NamedTuple):
    """Figures that a document must keep to. Entropy is in bits, and judged
    from 50 words on, which all kept documents have."""

    least_chars: float
    most_chars: float
    most_bytes: float
    least_entropy: float


_ANY = float("inf")
#: Script -> band where no labelled documents tell more.
BANDS = {
    "latin": Band(1.2, _ANY, 0.10, 4.5),
    "greek": Band(0.8, _ANY, 0.30, 4.0),
    "cyrillic": Band(1.2, _ANY, 0.10, 4.5),
    "arabic": Band(0.7, _ANY, 0.40, 3.5),
    "indic": Band(0.3, _ANY, 0.95, 3.0),
    "cjk": Band(0.3, _ANY, 0.90, 4.0),
    "other": Band(0.2, _ANY, 1.00, 3.0),
}
#: Good documents that a fitted band needs, and its reach around their mean in
#: standard deviations.
MIN_GOOD = 30
REACH = 5.0
#: What a band judges, in the order of :func:`_readable`.
FIGURES = ("chars_per_token", "byte_share", "token_entropy")
RESULT = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint,"
    " base_failed: boolean, kept: boolean,"
    " script: string, chars_per_token: double, byte_share: double, token_entropy: double>"
)


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words inside windows that occur twice or more, first ones included."""
    grams = [*zip(*(words[k:] for k in range(window)))]
    counts = Counter(grams)
    if len(counts) == len(grams):
        return 0
    covered, until = 0, 0
    for at, gram in enumerate(grams):
        if counts[gram] > 1:
            covered += at + window - max(at, until)
            until = at + window
    return covered


def script_of(text: str) -> str:
    """The script with most characters in evenly spaced places of the text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    found = {name: sum(int(((codes >= a) & (codes <= b)).sum()) for a, b in blocks) for name, blocks in SCRIPTS.items()}
    best = max(found, key=found.get)
    return best if found[best] else "other"


class Fertility:
    """Tokens that a sentencepiece vocabulary makes of whole texts, each word
    between white space encoded by itself."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self._size = self._model.vocab_size()
        self._is_byte = np.array([self._model.is_byte(i) for i in range(self._size)])
        self._cache = PieceCache(str.split, self._encode_words, limit=50_000)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        return [np.array(ids, "<u4").tobytes() for ids in self._model.encode(words, num_threads=1)]

    def measure(self, texts: pa.Array) -> list[tuple[int, float, float]]:
        """Tokens, byte-fallback share and token entropy of each text."""
        out = []
        for ids in self._cache.encode(texts):
            tokens = np.frombuffer(ids.as_buffer(), "<u4")
            counts = np.bincount(tokens, minlength=self._size)
            share = counts[counts > 0] / max(1, len(tokens))
            fallback = float(counts[self._is_byte].sum()) / max(1, len(tokens))
            out.append((len(tokens), fallback, float(-(share * np.log2(share)).sum())))
        return out


def _readable(band: Band, chars_per_token: float, byte_share: float, entropy: float) -> bool:
    """Whether a document's figures keep to ``band``."""
    return band.least_chars <= chars_per_token <= band.most_chars and byte_share <= band.most_bytes and entropy >= band.least_entropy


@functools.lru_cache(maxsize=1)
def _fertility(path: str) -> Fertility:
    return Fertility(path)


def measure_text(text: str | None, tokens: int, byte_share: float, entropy: float, band: Band | None = None) -> dict:
    """All counts and the verdict for one text, given its token figures and the
    band of its language, if there is one."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    spaces = len(data) - len(data.translate(None, _SPACE))
    lines = [line for line in data.split(b"\n") if line.strip(_SPACE)]
    repeated = repeated_words(words)
    script = script_of(text)
    chars = len(text) - spaces
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    ratio = chars / tokens if tokens else 0.0
    return {
        "n_words": len(words),
        "word_chars": chars,
        "n_symbols": len(data) - len(data.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated,
        "base_failed": failed,
        "kept": not failed and _readable(band or BANDS[script], ratio, byte_share, entropy),
        "script": script,
        "chars_per_token": ratio,
        "byte_share": byte_share,
        "token_entropy": entropy,
    }


def quality_rules(text: Column, vocabulary: str, language: Column | None = None, bands: dict[str, Band] | None = None) -> Column:
    """Struct of counts, fertility figures and ``kept`` for a text column.

    ``vocabulary`` is a sentencepiece model file that every worker can open.
    ``bands`` come from :func:`fit_bands`; where ``language`` is null or has
    none, the text's script decides. A null or empty text has no words and
    fails. Whole texts are measured, each by itself, so repeated rows get equal
    results and an empty table gives none.
    """
    known = bands or {}

    @arrow_udf(RESULT)
    def measured(texts: pa.Array, languages: pa.Array) -> pa.Array:
        rows = []
        for first in range(0, len(texts), 1000):
            part = texts.slice(first, 1000)
            figures = zip(as_list(part), _fertility(vocabulary).measure(part), as_list(languages.slice(first, 1000)))
            rows += [measure_text(t, *f, known.get(name)) for t, f, name in figures]
        return pa.array(rows, _ARROW_RESULT)

    return measured(text.cast("string"), F.lit(None).cast("string") if language is None else language.cast("string"))


def judged(measured: Column, language: Column, bands: dict[str, Band]) -> Column:
    """``kept`` by ``bands`` for a struct that :func:`quality_rules` gave without
    them, so that no text is measured twice."""

    @arrow_udf("boolean")
    def keeps(failed: pa.Array, languages: pa.Array, scripts: pa.Array, *figures: pa.Array) -> pa.Array:
        rows = zip(*map(as_list, (failed, languages, scripts, *figures)))
        return pa.array([not f and _readable(bands.get(name) or BANDS[script], *own) for f, name, script, *own in rows], pa.bool_())

    figures = [measured[name] for name in FIGURES]
    return keeps(measured["base_failed"], language.cast("string"), measured["script"], *figures)


def fit_bands(
    docs: DataFrame, labels: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> dict[str, Band]:
    """Band of each language, from all its documents that ``labels`` marks good
    (``quality`` 1) outside the held-out fifth and that pass the other rules.

    Texts are measured where they are stored: only their figures move to meet
    the labels.
    """
    rows = docs.where(docs[lang_col].isNotNull() & ~held_out(docs[id_col]))
    measured = quality_rules(docs[text_col], vocabulary)
    return bands_of_measured(rows.select(docs[id_col].alias("id"), docs[lang_col].alias("lang"), measured.alias("m")), labels, id_col)


def bands_of_measured(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> dict[str, Band]:
    """:func:`fit_bands` for documents measured before: their ``id``, ``lang``
    and the struct ``m`` that :func:`quality_rules` gave.

    Languages with under :data:`MIN_GOOD` good documents get no band. What
    reaches the Spark driver is one row for each language that has one.
    """
    good = labels.where((F.col("quality") == 1) & ~held_out(labels[id_col])).select(labels[id_col].alias("id")).distinct()
    # No filter here: Spark would measure every text a second time for it.
    sound = [F.when(~F.col("m.base_failed"), F.col(f"m.{name}")).alias(name) for name in FIGURES]
    rows = measured.select("id", F.col("lang").cast("string").alias("lang"), *sound).where("lang is not null").join(good, "id")
    spread = [f(name).alias(f"{f.__name__}_{name}") for name in FIGURES for f in (F.avg, F.stddev_pop)]
    found = rows.groupBy("lang").agg(F.count(FIGURES[0]).alias("n"), *spread)
    bands = {}
    for lang, _, *values in found.where(F.col("n") >= MIN_GOOD).collect():
        (chars, d_chars), (share, d_share), (entropy, d_entropy) = zip(values[::2], values[1::2])
        # Hardly any good text falls back to bytes, but a single odd character may.
        most_bytes = share + REACH * d_share + 0.01
        bands[lang] = Band(chars - REACH * d_chars, chars + REACH * d_chars, most_bytes, entropy - REACH * d_entropy)
    return bands


_ARROW_TYPES = {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64(), "boolean": pa.bool_()}
_ARROW_RESULT = pa.struct([
    (name.strip(), _ARROW_TYPES[kind.strip()])
    for name, kind in (field.split(":") for field in RESULT.removeprefix("struct<").removesuffix(">").split(","))
])


def keep_good(
    docs: DataFrame, vocabulary: str, text_col: str = "text", lang_col: str | None = None, bands: dict[str, Band] | None = None
) -> DataFrame:
    """Rows of ``docs`` that pass the rules, with all their columns."""
    language = docs[lang_col] if lang_col else None
    return docs.where(quality_rules(docs[text_col], vocabulary, language, bands)["kept"])


def vocabulary_file() -> str:
    """The sentencepiece file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule figures and the verdict for every document. Each text is measured
    once; bands and verdicts come from the figures."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    path = f"{run_dir(spark, 'quality')}/measured"
    measure = quality_rules(F.col("text"), vocabulary_file()).alias("m")
    docs.select(F.col("doc_id").alias("id"), "lang", measure).write.parquet(path)
    measured = spark.read.parquet(path)
    bands = bands_of_measured(measured, spark.read.parquet(table_path(folder, "labels")))
    verdict = judged(F.col("m"), F.col("lang"), bands)
    return measured.select(F.col("id").alias("doc_id"), "m.*", verdict.alias("verdict")).select(
        "doc_id", *[F.col("verdict").alias("kept") if name == "kept" else name for name in _ARROW_RESULT.names]
    )
