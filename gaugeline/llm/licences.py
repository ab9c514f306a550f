"""Finding licences in texts: notices, identifier tags and their expressions.

An Aho-Corasick automaton looks for all notice phrases and for the identifier
tag in one pass over the words of a text. What follows a tag is a licence
expression, which a shunting-yard parser evaluates: ``and`` binds a reader to
both sides, ``or`` lets the reader take the freer one, and ``with`` loosens a
licence by an exception.
"""

from __future__ import annotations

import functools
import re
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from gaugeline.sources.tables import table_path

#: Notices that are always reported, as lower-case words -> label.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further wordings.
MORE_NOTICES = {
    "permission is hereby granted free of charge": "mit",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "dedicated to the public domain": "cc0",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
#: How freely a text may be used, by the beginning of its label: 1 asks for a
#: notice at most, 0 allows nothing. The longest beginning that fits counts.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "zlib": 1.0, "unlicense": 1.0, "cc0": 1.0, "cc-by": 0.9,
    "mpl": 0.7, "lgpl": 0.7, "epl": 0.7, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3,
    "cc-by-nc": 0.2, "cc-by-nd": 0.2, "all-rights-reserved": 0.0,
}
UNKNOWN = 0.1
#: Freedom under an exception, such as linking from other programs.
EXCEPTION = 0.7
RESULT = (
    "struct<n_words: bigint, n_base: bigint, first_word: bigint, last_word: bigint,"
    " base_labels: string, labels: string, score: double>"
)
_RESULT = pa.struct(
    [(name, pa.int64()) for name in ("n_words", "n_base", "first_word", "last_word")]
    + [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]
)

#: Every ASCII character that is no letter or digit ends a word.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_EXPRESSION = re.compile(r"spdx[\s_-]*license[\s_-]*identifier[ \t]*:?")
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.+:-]*)")
_BINDS = {"or": 1, "and": 2, "with": 3}


class Terms(NamedTuple):
    """The licences that apply and how freely they let a text be used."""

    labels: frozenset[str]
    freedom: float


def label_of(identifier: str) -> str:
    """Label of a lower-case licence identifier, without what may follow its
    main version: ``gpl-3.0-or-later`` is ``gpl-3``."""
    name = re.sub(r"(-only|-or-later|\+)$", "", identifier)
    return re.sub(r"-\d.*$", "", name) if name.startswith("cc") else re.sub(r"(\.0)+$", "", name)


def terms_of(label: str) -> Terms:
    fits = [start for start in FREEDOM if label == start or label.startswith(f"{start}-")]
    return Terms(frozenset([label]), FREEDOM[max(fits, key=len)] if fits else UNKNOWN)


def _join(operator: str, left: Terms, right: Terms) -> Terms:
    if operator == "with":
        return Terms(left.labels, max(left.freedom, EXCEPTION))
    if operator == "and":
        return Terms(left.labels | right.labels, min(left.freedom, right.freedom))
    return right if right.freedom > left.freedom else left


def evaluate(text: str, start: int = 0) -> Terms | None:
    """Terms of the licence expression at ``start`` of a lower-case text.

    It ends with its line, or where a word can't continue it. Null if there is
    none or it is incomplete: an operator without a right side or an open
    bracket. Tokens are pushed and popped in one pass, however deep they nest.
    """
    values: list[Terms] = []
    waiting: list[str] = []

    def reduce_to(least: int) -> None:
        while waiting and _BINDS.get(waiting[-1], 0) >= least:
            right, left = values.pop(), values.pop()
            values.append(_join(waiting.pop(), left, right))

    wants_value, depth = True, 0
    while found := _TOKEN.match(text, start):
        token = found.group(1)
        if wants_value and token == "(":
            waiting.append(token)
            depth += 1
        elif wants_value and token not in _BINDS and token != ")":
            values.append(terms_of(label_of(token.rstrip(".:-"))))
            wants_value = False
        elif not wants_value and token == ")" and depth:
            reduce_to(1)
            waiting.pop()
            depth -= 1
        elif not wants_value and token in _BINDS:
            reduce_to(_BINDS[token])
            waiting.append(token)
            wants_value = True
        else:
            break
        start = found.end()
    if wants_value or depth:
        return None
    reduce_to(1)
    return values[0]


@functools.cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in {**NOTICES, **MORE_NOTICES, TAG: ""}.items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def scan_text(text: str | None) -> dict:
    """Words, notices and terms of one text; see :func:`licences`."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().translate(_WORD_BYTES).split()
    line = b" ".join([b"", *words, b""]).decode("utf-8", "surrogatepass")
    hits = [(end - len(phrase) - 1, phrase, label) for end, (phrase, label) in _automaton().iter(line)]
    terms = [terms_of(label) for _, _, label in hits if label]
    if any(phrase == TAG for _, phrase, _ in hits):
        lower = text.lower() if text.isascii() else re.sub("[A-Z]+", lambda m: m.group().lower(), text)
        terms += filter(None, (evaluate(lower, m.end()) for m in _EXPRESSION.finditer(lower)))
    base = [(at, label) for at, phrase, label in hits if phrase in NOTICES]
    places = []
    if base:
        gaps = np.flatnonzero(np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32) == 32)
        places = np.searchsorted(gaps, [at for at, _ in base]).tolist()
    return {
        "n_words": len(words),
        "n_base": len(base),
        "first_word": min(places, default=None),
        "last_word": max(places, default=None),
        "base_labels": ",".join(sorted({label for _, label in base})),
        "labels": ",".join(sorted({label for found in terms for label in found.labels})),
        "score": min((found.freedom for found in terms), default=0.0),
    }


def licences(text: Column) -> Column:
    """Struct of what a text column says about licences.

    ``n_words`` counts words (letters, digits and all characters beyond ASCII),
    ``n_base`` the places of :data:`NOTICES`, the first and last of which start
    at ``first_word`` and ``last_word``, from 0. ``base_labels`` are their
    labels and ``labels`` those of all notices and expressions, sorted and
    joined by commas. ``score`` is the freedom under all of them together, and
    0 if there are none. Null and empty texts have no words, notices or labels.
    Whole texts are read, in one pass.
    """

    @arrow_udf(RESULT)
    def scanned(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(t.as_py()) for t in texts], _RESULT)

    return scanned(text.cast("string"))


def scan_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the columns of :func:`licences` for every row, repeated rows
    and null ids included. Further columns are left out, whatever their names."""
    found = docs.select(docs[id_col].alias("id"), licences(docs[text_col]).alias("found"))
    return found.select(F.col("id").alias(id_col), "found.*")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices, labels and freedom of every document."""
    return scan_documents(spark.read.parquet(table_path(folder, "documents")))
