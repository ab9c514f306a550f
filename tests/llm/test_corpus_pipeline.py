"""What each stage of the corpus pipeline keeps and changes, on a made-up corpus
with one document for every reason to drop or change it."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gaugeline.session import run_dir
from gaugeline.sources.tables import table_path

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN, SHOUTED, SHORT, COPY, ADDRESS, EMPTY, NULL = range(1001, 1008)


def _prose(rng, n_words):
    parts = ["ka", "re", "to", "mi", "sun", "ler", "da", "on"]
    words = ["".join(rng.choice(parts, rng.integers(1, 4))) for _ in range(n_words)]
    return "\n".join(" ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12))


def _shouted(text):
    return "\n".join(" ".join(f"{word}!!" for word in line.upper().split()) for line in text.split("\n"))


@pytest.fixture(scope="module")
def stages(spark):
    """The rows after each stage, by document id, and the packed pieces."""
    rng = np.random.default_rng(21)
    texts = {i: _prose(rng, 90) if i < 100 else _shouted(_prose(rng, 90)) for i in range(160)}
    labels = [(i, int(i < 100), 0) for i in texts]
    clean = _prose(rng, 90)
    texts |= {
        CLEAN: clean, SHOUTED: _shouted(_prose(rng, 90)), SHORT: _prose(rng, 24), COPY: clean,
        ADDRESS: _prose(rng, 90) + "\nSun to ka.re@example.org da on.", EMPTY: "", NULL: None,
    }
    folder = run_dir(spark, "t-corpus")
    rows = [(i, text, "xx", "made-up", None if text is None else len(text)) for i, text in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(table_path(folder, "documents"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(table_path(folder, "labels"))
    docs, after = spark.read.parquet(table_path(folder, "documents")), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(os.path.join(folder, name))
        docs = spark.read.parquet(os.path.join(folder, name))
        after[name] = docs
    return texts, after


def _texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_shouted_documents_go_first(stages):
    texts, after = stages
    kept = _texts(after["quality_classifier"])
    assert {CLEAN, COPY, ADDRESS, SHORT} <= set(kept) and SHOUTED not in kept
    assert set(range(100)) <= set(kept) and not set(range(100, 160)) & set(kept)
    assert all(kept[i] == texts[i] for i in kept)


def test_short_and_empty_documents_go_by_the_rules(stages):
    _, after = stages
    kept, before = set(_texts(after["quality_rules"])), set(_texts(after["quality_classifier"]))
    assert {CLEAN, COPY, ADDRESS} <= kept <= before - {SHORT, EMPTY, NULL}
    assert len(set(range(100)) - kept) <= 2  # bands may cut off the edge of what they were fitted to


def test_one_copy_stays(stages):
    _, after = stages
    assert set(_texts(after["near_duplicates"])) == set(_texts(after["quality_rules"])) - {COPY}


def test_addresses_are_replaced_and_other_texts_stay(stages):
    texts, after = stages
    clean, before = _texts(after["personal_data"]), _texts(after["near_duplicates"])
    assert set(clean) == set(before)
    assert "example.org" not in clean[ADDRESS] and "<email>" in clean[ADDRESS]
    assert all(clean[i] == texts[i] for i in clean if i != ADDRESS)
    assert after["personal_data"].where(F.length("text") != F.col("n_chars")).count() == 0
    assert after["personal_data"].columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_every_token_is_packed_once(stages):
    _, after = stages
    pieces, packed = after["packing"], {}
    for p in pieces.orderBy("doc_id", "start").collect():
        assert p.start == packed.get(p.doc_id, 0)
        packed[p.doc_id] = p.start + p.length
        assert p.offset + p.length <= 4096
    assert packed == {r.doc_id: r.doc_tokens for r in pieces.select("doc_id", "doc_tokens").distinct().collect()}
    assert set(packed) == set(_texts(after["personal_data"]))
