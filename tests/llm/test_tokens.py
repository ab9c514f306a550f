"""Encoding, token files and packing against the tokenizers library."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gaugeline.llm import bpe, huffman, packing
from gaugeline.llm.pieces import LibraryEncoder, library_cache, sections
from gaugeline.session import run_dir

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made up for the test: white space of many kinds, special tokens inside texts,
# combining marks, and words beyond the short ones' limit.
TEXTS = [
    None, "", " ", "a", "Hello  world ", " \n\n x\t y", "it's 'LL we'll", "<|endoftext|> a<|endoftext|>b", "\xa0 é é ΟΔΟΣ İ",
    "日本語 のテキスト。", "🙂" * 40, "ab" * 300, "x" * 5000, "one, two.\nThree.\n\nFour", "\x00 \x1c \x85 end", "the the the",
]


def _library(path):
    tokenizer = Tokenizer.from_file(path)
    return tokenizer, [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in TEXTS]


def _documents(spark):
    rows = [(i // 2 if i else None, t, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, ids string")


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_pieces_match_whole_texts(path):
    assert library_cache(path).encode(pa.array(TEXTS, pa.string())).to_pylist() == _library(path)[1]


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_random_odd_texts_equal_the_library(path):
    # Made up for the test: words, signs and white space that tokenizers treat specially, in any order.
    parts = ["a", "The", "ΣΟΦΟΣ", "BAHÇELİ", "İ", "i̇", "é", "e\u0301", "ß", "日本", "\u01c5", "x9", "42", "it's", "'", "’s", "🙂", "_", "\u0345"]
    gaps = [" ", " ", " ", "  ", "\n", "\n\n", " \n", "\n ", "\t", "\xa0", ".", ",", ". ", ", ", ".\n", "...", "!?", "\"", ") ", "$$$", "-", "", "<|endoftext|>", "\r\n"]
    rng = np.random.default_rng(12)
    texts = ["".join(str(rng.choice(parts)) + str(rng.choice(gaps)) for _ in range(rng.integers(1, 30))) for _ in range(4000)]
    texts += ["BAHÇELİ. Evet", "x " + "%" * 300 + " y" + "%" * 300]
    tokenizer = Tokenizer.from_file(path)
    encoded = library_cache(path).encode(pa.array(texts, pa.string())).to_pylist()
    if path == BYTES:
        assert bpe.BytePairCodec(path).encode(pa.array(texts, pa.string())).to_pylist() == encoded
    for text, ids in zip(texts, encoded):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_files_merge_rare_words_once():
    # Made up for the test: 450,000 different words of letters.
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = [a + b + c + d for a in letters for b in letters for c in letters for d in letters][:450_000]
    texts = [pa.array([" " + " ".join(words[at : at + 90_000])], pa.string()) for at in range(0, len(words), 90_000)]
    encoder = LibraryEncoder(BYTES, huffman.REMEMBERED_WORDS)
    first = [encoder.encode(text).to_pylist() for text in texts]
    merge, again = encoder._merge, []
    encoder._merge = lambda word: again.append(word) or merge(word)
    assert [encoder.encode(text).to_pylist() for text in texts] == first
    assert not again


def test_sections_are_the_text():
    text = "ab  c " * 50
    parts = [*sections(text, 7)]
    assert "".join(parts) == text and len(parts) > 10


def test_codec_matches_library():
    tokenizer, expected = _library(BYTES)
    codec = bpe.BytePairCodec(BYTES)
    assert codec.encode(pa.array(TEXTS, pa.string())).to_pylist() == expected
    for ids in expected:
        assert codec.decode(ids) == tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)


def test_texts_come_back(spark):
    docs = _documents(spark)
    back = bpe.decode_ids(bpe.encode_texts(docs, BYTES), BYTES)
    assert sorted(r.text for r in back.collect()) == sorted((r.text or "") for r in docs.collect())
    assert bpe.encode_texts(docs.limit(0), BYTES).count() == 0


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([0, 5, 1, 1, 40, 0, 9, 3])
    lengths = huffman.code_lengths(counts, 8)
    assert lengths[[0, 5]].tolist() == [0, 0] and sum(0.5 ** int(x) for x in lengths if x) == 1
    assert int((lengths * counts).sum()) == 1 * 40 + 2 * 9 + 3 * 5 + 4 * 3 + 5 * 2
    skewed = huffman.code_lengths(2 ** np.arange(30), 6)
    assert skewed.max() == 6 and sum(0.5 ** int(x) for x in skewed) <= 1


def test_token_files_round_trip(spark):
    path = run_dir(spark, "t-files")
    huffman.encode_corpus(_documents(spark), BYTES).write.parquet(f"{path}/encoded")
    encoded = spark.read.parquet(f"{path}/encoded")
    huffman.write_ids(encoded, f"{path}/files")
    read = huffman.read_ids(spark, f"{path}/files")
    assert read.select("id", "ids").exceptAll(encoded).count() == 0 and read.count() == len(TEXTS) + 1
    huffman.write_ids(encoded.limit(0), f"{path}/empty")
    assert huffman.read_ids(spark, f"{path}/empty").count() == 0
    start = 0
    for row in read.orderBy(F.asc_nulls_first("id"), "start").collect():
        assert row.start == start
        start += row.n_tokens


def test_packing_places_every_id_once(spark):
    docs = _documents(spark)
    packed = packing.pack_documents(docs, WORDS, sequence=64).collect()
    by_sequence, by_document = {}, {}
    for row in packed:
        assert row.length == len(row.ids) // 4
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
        by_document[row.doc_id] = by_document.get(row.doc_id, 0) + row.length
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    expected = [len(ids) // 4 + 1 for ids in _library(WORDS)[1]]
    assert sum(by_document.values()) == sum(expected) + expected[-1]
    assert packing.pack_documents(docs.limit(0), WORDS).count() == 0


def test_first_fit_decreasing():
    assert packing.first_fit_decreasing([3, 7, 5, 5], 10) == [(0, 7), (0, 0), (1, 0), (1, 5)]
