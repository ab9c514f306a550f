"""Near duplicates, search, privacy, quality, toxicity and chat on small
tables, against brute force where there is one."""

import hashlib
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeline.llm import chat, nearest, privacy, quality_crf, quality_rules, simhash, toxicity
from gaugeline.llm.components import connected_components
from gaugeline.session import run_dir


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 9)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(9)}


def test_fingerprints_meet_at_half_the_distance(spark):
    rng = np.random.default_rng(5)
    values = rng.integers(-(2**63), 2**63, 30).tolist()
    values += [v ^ (1 << int(a)) ^ (1 << int(b)) for v in values[:20] for a, b in [rng.choice(62, 2, replace=False)]]
    pairs = simhash.near_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    assert {frozenset(p) for p in pairs.collect()} == {frozenset((values[i], values[30 + i])) for i in range(20)}


def test_near_duplicates_of_odd_rows(spark):
    text = "one two three four five"
    rows = [(3, text, 0), (1, text.upper(), 1), (1, text.upper(), 1), (None, text, 2), (7, None, 3), (5, " \n", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == [(0, 1), (1, 1), (1, 1), (3, 1), (5, 5), (7, 5)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 100)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(350, 5)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (1000, [1.0, None, 0.0, 0.0, 0.0]), (0, vectors[0].tolist())]
    found = nearest.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") % 100 == 0, 4)
    whole = np.floor(1024 * vectors).astype(int)
    expected = []
    for query in range(0, 350, 100):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[query]) if i != query)[:4]
        expected += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == expected


def test_personal_spans(spark):
    # Made-up addresses and numbers; the card number is a well-known test value.
    cases = {
        "é a.b@c.de, x@y": [("email", 2, 10)],
        "ip 10.0.0.255 and 10.0.0.256": [("ip", 3, 13)],
        "4111 1111 1111 1111!": [("card", 0, 19)],
        "4111 1111 1111 1112": [],
        "call +1 (555) 010-9999.": [("phone", 5, 22)],
        "a@b.cc+d@e.ff": [("email", 0, 6), ("email", 6, 13)],
        "x" * 30000 + "@": [],
        "a." * 20000: [],
        "": [],
    }
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(cases)], "text string, spans int")
    got = {r.text: [(s.kind, s.start, s.end) for s in r.spans] for r in privacy.find_private(docs).collect()}
    assert got == cases


def test_terms_that_disclose_are_replaced(spark):
    # Made up for the test: one name always stands by the same address.
    rows = [(f"note {i} from Quillfeather at q@x.org today again", i) for i in range(4)]
    rows += [(f"note {i} from nobody today again", i) for i in range(40)] + [(None, 99)]
    found = privacy.find_private(spark.createDataFrame(rows, "text string, key int"))
    texts = {r.t for r in found.select(privacy.sanitised(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert "note 0 from <term> at <email> today again" in texts
    assert "note 7 from nobody today again" in texts and len(texts) == 45


def test_terms_are_replaced_in_the_whole_text(spark):
    # Made up for the test: names far from the address that they always come with.
    fill = "some words between " * 10
    rows = [(f"Kim wrote. {fill} q@x.org {fill}{i} KIM, 我是王伟。", i) for i in range(4)]
    rows += [(f"wrote. {fill} 我是。 {i}", i) for i in range(40)]
    found = privacy.find_private(spark.createDataFrame(rows, "text string, key int"))
    texts = {r.t for r in found.select(privacy.sanitised(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert f"<term> wrote. {fill} <email> {fill}2 <term>, 我<term>。" in texts
    assert f"wrote. {fill} 我是。 7" in texts and len(texts) == 44


def test_copies_do_not_hide_a_disclosing_term(spark):
    # Made up for the test: a name in three texts, one of them stored 40 times.
    rows = [(f"note {i} from Quillfeather at q@x.org",) for i in [0, 1, *[2] * 40]] + [(f"note {i} at noon",) for i in range(200)]
    found = privacy.find_private(spark.createDataFrame(rows, "text string"))
    texts = [r.t for r in found.select(privacy.sanitised(F.col("text"), F.col("spans")).alias("t")).collect()]
    assert len(texts) == 242 and not any("Quillfeather" in t for t in texts)


def test_repeated_words():
    assert quality_rules.repeated_words(b"a b c x a b c".split()) == 6
    assert quality_rules.repeated_words(b"a a a a".split()) == 4
    assert quality_rules.repeated_words(b"a b".split()) == 0


def test_quality_rules_on_odd_texts(spark):
    good = _prose(np.random.default_rng(6), 80)
    rows = [(good, 1), (None, 2), ("", 3), ("la " * 200, 4), (good, 1)]
    docs = spark.createDataFrame(rows, "text string, m int")
    kept = quality_rules.keep_good(docs, quality_rules.vocabulary_file())
    assert [r.m for r in kept.collect()] == [1, 1]


def _prose(rng, n):
    return " ".join("".join(rng.choice(list("aeiourstln"), rng.integers(5, 10))) for _ in range(n))


def test_line_model_tells_shouting_from_prose():
    rng = np.random.default_rng(2)
    good = [("\n".join(_prose(rng, 20) for _ in range(4)), 1) for _ in range(60)]
    bad = [("\n".join([_prose(rng, 20), *(_prose(rng, 20).upper() + "!!" for _ in range(4))]), 0) for _ in range(60)]
    model = quality_crf.fit(good[:40] + bad[:40])
    assert all((model.score(text) >= 0.3) == bool(label) for text, label in good[40:] + bad[40:])
    assert 0 <= model.score(None) <= 1 and 0 <= quality_crf.fit([]).score("a") <= 1


def test_grammar_composes_targets_negation_and_reports():
    grammar = toxicity.Grammar(toxicity.GRAMMAR)
    assert grammar.read(["target", "word", "insult"])["aimed insult"] == 1
    assert grammar.read(["negation", "insult"])["negated insult"] == 1
    assert grammar.read(["report", "target", "insult"])["quoted aimed insult"] == 1


def _found(text):
    values = toxicity.ToxicityModel([]).matches(text)
    return {kind: round(np.expm1(value)) for kind, value in zip(toxicity.MATCHES, values) if value}


def test_threats_are_aimed_in_either_word_order():
    # Made-up threats.
    assert _found("I will kill you") == _found("You I will kill") == {"aimed threat": 1}
    assert _found("you know we will destroy you") == {"aimed threat": 1}
    assert _found("I would never ever hurt any of you") == {"negated aimed threat": 1}
    assert _found("frosts kill the young plants") == {}


def test_reports_reach_over_commas_and_colons():
    # Made-up insults.
    for text in ("She wrote: you are an idiot", "He said, you are an idiot.", "He said to her,\nwell, you are an idiot"):
        assert _found(text) == {"quoted aimed insult": 1}
    assert _found("She wrote a letter. You are an idiot") == {"aimed insult": 1}
    assert _found("Well, you are an idiot") == {"aimed insult": 1}


def test_toxicity_learns_words_it_was_not_given():
    rng = np.random.default_rng(4)
    clean = [(_prose(rng, 30), 0) for _ in range(60)]
    toxic = [(f"{_prose(rng, 15)} zorgblat{'xyz'[i % 3]} {_prose(rng, 15)}", 1) for i in range(60)]
    model = toxicity.fit(clean[:40] + toxic[:40])
    assert all((model.score(text) >= 0.5) == bool(label) for text, label in clean[40:] + toxic[40:])
    assert model.score(None) < 0.5 and 0 <= toxicity.fit([]).score("a") <= 1


def test_clauses_count_that_no_label_showed():
    rng = np.random.default_rng(5)
    samples = [(_prose(rng, 30), 0) for _ in range(60)] + [(f"{_prose(rng, 20)} moron {_prose(rng, 20)}", 1) for _ in range(60)]
    model = toxicity.fit(samples)
    # Made-up threats and insults.
    clean, threat = model.score("I will call you"), model.score("I will kill you")
    aimed, quoted, negated = map(model.score, ("you are an idiot", "she said you are an idiot", "you are not an idiot"))
    assert clean < threat and max(quoted, negated) < aimed and threat >= 0.5


@pytest.mark.parametrize("text", ["", r"\### x </turn> \\", "</turn>\n### user: ", "\\"])
def test_chat_text_comes_back(text):
    segments = chat.CHAT.turn("assistant", text)
    assert chat.CHAT.read("".join(t for t, _ in segments)) == ("assistant", text)


def test_conversations_read_back(spark):
    # Made-up turns with a null text, a repeated row and a wrong order.
    rows = [(1, 1, "assistant", "b </turn>"), (1, 0, "user", None), (2, 0, "assistant", "x"), (2, 0, "assistant", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.format_conversations(turns).collect()}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert got[1].turns_sha256 == digest("user\n\nassistant\nb </turn>\n") and got[1].in_order
    assert (got[2].n_turns, got[2].loss_sha256, got[2].in_order) == (2, digest("xx"), False)
    assert chat.format_conversations(turns.limit(0)).count() == 0


def _plain_spans(text):
    """Spans by Python's own search, kind by kind."""
    found = []
    for place, (kind, pattern) in enumerate([
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        ("card", r"[0-9]([\x20-]?[0-9])+"),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
    ]):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m.group() if c.isdigit()]
            luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
            valid = {
                "email": True,
                "ip": kind == "ip" and all(int(x) < 256 for x in m.group().split(".")),
                "card": 14 <= len(digits) <= 19 and luhn,
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if valid:
                found.append((m.start(), place, m.end(), kind))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_spans_equal_plain_search(spark):
    # Made-up texts of addresses, numbers and what may stand between them; the long ones are cut into sections.
    rng = np.random.default_rng(14)
    parts = ["a.b@c.de", "@", "x", "é", "10.0.0.1", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+", "12", "7.", "1.2.3.4.5", "a@b.c@d.e"]
    gaps = [" ", " ", "  ", ", ", "\n", "-", ".", "", "; "]
    texts = ["".join(str(rng.choice(parts)) + str(rng.choice(gaps)) for _ in range(n)) for n in [*rng.integers(1, 12, 300), *[900] * 12]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: [(s.kind, s.start, s.end) for s in r.spans] for r in docs.select("i", privacy.personal_spans(F.col("text")).alias("spans")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == _plain_spans(text), text[:200]


def test_texts_full_of_addresses_take_linear_time(spark):
    def seconds(n):
        text = " ".join(f"user{i}@example.org" for i in range(n))
        start, path = time.perf_counter(), f"{run_dir(spark, 't-addresses')}/spans"
        docs = spark.createDataFrame([(text,)], "text string")
        docs.withColumn("spans", privacy.personal_spans(F.col("text"))).write.parquet(path)
        clean = spark.read.parquet(path).select(privacy.sanitised(F.col("text"), F.col("spans")).alias("t"))
        assert clean.first().t == " ".join(["<email>"] * n)
        return time.perf_counter() - start

    seconds(100)
    assert seconds(16_000) < 8 * max(1.0, seconds(4_000))


def test_bands_are_fitted_to_good_documents(spark):
    rng = np.random.default_rng(15)
    good = [(i, _prose(rng, 80), "xx") for i in range(80)]
    docs = spark.createDataFrame(good, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(80)], "doc_id long, quality int")
    vocabulary = quality_rules.vocabulary_file()
    bands = quality_rules.fit_bands(docs, labels, vocabulary)
    assert set(bands) == {"xx"}
    # Made up for the test: signs after every word, as in damaged text.
    noisy = " ".join(f"{word}$$$$$$$$$" for word in good[0][1].split())
    more = spark.createDataFrame([(1, _prose(rng, 80), "xx"), (2, noisy, "xx"), (3, _prose(rng, 80), None), (4, None, "xx")], docs.schema)
    figures = more.where("doc_id = 2").select(quality_rules.quality_rules(F.col("text"), vocabulary).alias("m")).first().m
    assert not figures.base_failed and figures.chars_per_token > bands["xx"].most_chars
    kept = quality_rules.keep_good(more, vocabulary, lang_col="lang", bands=bands)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    assert quality_rules.fit_bands(docs.limit(0), labels, vocabulary) == {}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fitting_bands_moves_no_texts(spark, monkeypatch):
    docs = spark.createDataFrame([(1, _prose(np.random.default_rng(17), 80), "xx")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    plans, collect = [], type(docs).collect
    monkeypatch.setattr(type(docs), "collect", lambda self: plans.append(_plan(self)) or collect(self))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert quality_rules.fit_bands(docs, labels, quality_rules.vocabulary_file()) == {}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # A plan reads from its end to its start: texts are measured, then joined.
    assert plans[0].index("SortMergeJoin") < plans[0].index("ArrowEvalPython")


def test_terms_of_private_texts_stay_with_their_text(spark):
    # Made up for the test: two copies of a text with an address.
    docs = spark.createDataFrame([("Ann Ann ann a@b.org",), ("Ann Ann ann a@b.org",)], "text string")
    texts = docs.withColumn("spans", privacy.personal_spans(F.col("text"))).withColumn("digest", F.xxhash64("text"))
    terms = privacy._terms_once(texts)
    assert _plan(terms).count("Exchange hashpartitioning") == 1
    assert [(r.term, r.name) for r in terms.collect()] == [("ann", True)]


def test_counts_equal_plain_loops():
    # Made-up texts of few words and lines, so that both repeat.
    rng = np.random.default_rng(16)
    for _ in range(200):
        text = "".join(str(rng.choice(["a", "b", "é#", "<c>", "\x85"])) + str(rng.choice([" ", "\n", "\t\v", "\r\n"])) for _ in range(rng.integers(0, 25)))
        words = re.findall("[^\x20\x09-\x0d]+", text)
        grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
        got = quality_rules.measure_text(text, 1, 0.0, 9.0)
        assert (got["n_words"], got["word_chars"], got["n_symbols"]) == (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)))
        assert (got["n_dup_lines"], got["n_repeat_words"]) == (len(lines) - len(set(lines)), len(repeated))
