"""Spelling variants, licence scans and vector codes against brute force."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeline.llm import codebooks, licences, spelling


def _one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def _expected_variants(counts):
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("block", [3, 512])
def test_variants_equal_all_pairs(spark, block):
    # Made-up words over few letters, so that many are one edit apart.
    rng = np.random.default_rng(8)
    words = {"".join(rng.choice(list("abé"), rng.integers(6, 10))) for _ in range(400)} | {"a" * 6, "a" * 7, "a" * 8, "x" * 3000, "x" * 3001}
    counts = {w: int(5 ** rng.integers(1, 6)) for w in sorted(words)}
    found = spelling.spelling_variants(spark.createDataFrame([*counts.items()], "word string, n long"), block=block)
    assert {tuple(r) for r in found.collect()} == _expected_variants(counts)


def test_words_of_odd_texts(spark):
    texts = [("Straße STRASSE, strasse÷x \x00 ÀB",), (None,), ("",), ("日本語 strasse",)]
    runs = spark.createDataFrame(texts, "text string").select(F.explode(spelling.letter_runs(F.col("text"))).alias("word"))
    assert sorted(r.word for r in runs.collect()) == ["strasse", "strasse", "strasse÷x", "straße", "Àb"]
    assert [tuple(r) for r in spelling.frequent_words(runs, 6, 2).collect()] == [("strasse", 2)]
    nothing = spark.createDataFrame([], "word string, n long")
    assert spelling.spelling_variants(nothing).count() == 0


def _expected_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    at = []
    for phrase, label in licences.NOTICES.items():
        wanted = phrase.split()
        at += [(i, label) for i in range(len(words)) if words[i : i + len(wanted)] == wanted]
    places = sorted(i for i, _ in at)
    return len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in at}))


def test_notices_equal_plain_search(spark):
    # Made-up texts of the notices' own words and of odd characters between them.
    rng = np.random.default_rng(9)
    parts = [*{w for p in licences.NOTICES for w in p.split()}, "Under the MIT License", "CC-BY-NC", "é", "\xa0", "i̇", "x9"]
    texts = ["".join(str(rng.choice(parts)) + str(rng.choice([" ", "-", "\n", ". ", "\x7f"])) for _ in range(60)) for _ in range(200)]
    texts += [None, "", " ", "cc by nc cc by nc", "under the mit license " * 5000, texts[0]]
    docs = spark.createDataFrame([(i or None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    found = {r.doc_id: r for r in licences.scan_documents(docs).collect()}
    for i, text in enumerate(texts):
        r = found[i or None]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == _expected_places(text)
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert licences.scan_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("text", "labels", "freedom"),
    [
        ("mit", {"mit"}, 1.0),
        ("gpl-3.0-or-later or mit", {"mit"}, 1.0),
        ("mit and gpl-2.0-only */", {"mit", "gpl-2"}, 0.4),
        ("gpl-2.0 with classpath-exception-2.0 and mpl-2.0", {"gpl-2", "mpl-2"}, 0.7),
        ("agpl-3.0 or gpl-3.0 and cc-by-nc-4.0", {"agpl-3"}, 0.3),
        ("(agpl-3.0 or gpl-3.0) and cc-by-nc-4.0", {"gpl-3", "cc-by-nc"}, 0.2),
        ("(" * 20000 + "isc" + ")" * 20000, {"isc"}, 1.0),
        ("made-up-1.0", {"made-up-1"}, licences.UNKNOWN),
        ("mit\nor apache-2.0", {"mit"}, 1.0),
    ],
)
def test_expressions(text, labels, freedom):
    assert licences.evaluate(text) == (labels, freedom)


@pytest.mark.parametrize("text", ["", "or mit", "mit or", "(mit", "()", "\nmit"])
def test_incomplete_expressions_say_nothing(text):
    assert licences.evaluate(text) is None


def test_tags_add_labels():
    found = licences.scan_text("// SPDX-License-Identifier: (Apache-2.0 OR GPL-2.0+)\nUnder the MIT License")
    assert (found["base_labels"], found["labels"], found["score"]) == ("mit", "apache-2,mit", 1.0)


def _expected_codes(values, ids, parts, entries, rounds):
    order = np.argsort(ids)[:entries]
    points = values.reshape(len(values), parts, -1)
    books = points[order].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        far = ((points[:, :, None] - books[None]) ** 2).sum(-1)
        codes = far.argmin(-1)
        if turn < rounds:
            for p in range(parts):
                for e in set(codes[:, p].tolist()):
                    own = points[codes[:, p] == e, p]
                    books[p, e] = own.sum(0) // len(own)
    return codes, far.min(-1), books


def test_codes_equal_full_rescans(spark):
    rng = np.random.default_rng(11)
    vectors = rng.integers(-3, 4, (400, 8)) / 8 + rng.choice([0, 1], (400, 1))
    rows = [(int(i), v.tolist(), "x") for i, v in zip(rng.permutation(400), vectors)]
    odd = [(900, None, "x"), (-5, [], "x"), (-4, [1.0] * 7 + [None], "x"), (-3, [float("nan")] * 8, "x"), (-2, [float("inf")] * 8, "x"), (901, [1.0] * 4, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, entries string")
    coded, books = codebooks.compress_vectors(table, parts=4, entries=5, rounds=6)
    whole = np.floor(4096 * vectors).astype(np.int64)
    codes, far, expected = _expected_codes(whole, [r[0] for r in rows], 4, 5, 6)
    assert (books == expected).all()
    want = {i: (c.tolist(), d.tolist()) for (i, _, _), c, d in zip(rows, codes, far)}
    assert {r.row.vec_id: (r.entries, r.distances) for r in coded.collect()} == want


def test_few_repeated_and_no_vectors(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, 1e300])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    coded, books = codebooks.compress_vectors(table, parts=2)
    assert books.shape == (2, 3, 1) and sorted(r.entries for r in coded.collect()) == [[0, 0], [0, 0], [2, 2]]
    assert codebooks.compress_vectors(table.limit(0))[0].count() == 0
