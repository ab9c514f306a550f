"""Personal data and the terms that give it away, in built-in expressions only.

Patterns find addresses and numbers. Removing these is not enough where the
words around them identify the same person again. So the corpus is asked how
much each word of a text with a protected value says about that value: how many
texts have both, against how many have the word at all. Words that carry nearly
all the information of the value itself are removed along with it, wherever
they stand in the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.session import run_dir
from gaugeline.sources.tables import table_path

#: Kinds in the order that decides ties. Each pattern has possessive parts and
#: starts only where its first run of characters does, or where the last match
#: ended, so a search takes time in proportion to the text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
#: What takes the place of a span. Terms are generalised to a neutral mark.
MARKS = {kind: f"<{kind}>" for kind in (*KINDS, "term")}
#: Distinct texts in which a term must stand with the same value.
SUPPORT = 3
#: Share of a value's information that a term may disclose.
DISCLOSURE = 0.9
# Terms are words of any length, in group 1. Chinese characters are written
# without spaces, so each one makes a term with the one after it, if any.
# Particles such as "at" are no names: a short term counts only if it is written
# like a name somewhere, with a capital or in letters that have no cases.
_WORD = r"[\p{L}&&\P{IsHan}]++"
_TERM = rf"(?=(\p{{IsHan}}{{1,2}}+|{_WORD}))(?:\p{{IsHan}}|{_WORD})"
_LIKE_NAME = r"^(?:\p{L}{4}|\P{Ll})"
_IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Characters after which a text is cut, at the next place that no pattern can
#: reach across: a space after something other than digits and their separators.
SECTION = 2000
_SECTIONS = rf"(?s).{{{SECTION}}}.*?(?=(?<=[^0-9\x20().+-])\x20|\z)|.+"
_SPANS = "array<struct<start: int, end: int, kind: string, value: string>>"


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the card check sum."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)
    ))
    return F.aggregate(F.filter(places, lambda d: d.isNotNull()), F.lit(0), lambda a, d: a + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def matches(text: Column, pattern: str, kind: str) -> Column:
    """Spans of all valid matches, in code points, end exclusive.

    What stands between matches and the matches themselves add up to positions.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )
    empty = F.array().cast(_SPANS)

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), part["value"].alias("value"))
        found = F.when(part["value"].isNotNull() & _valid(kind, part["value"]), F.concat(done["out"], F.array(span)))
        return F.struct(end.alias("at"), F.coalesce(found, done["out"]).alias("out"))

    walked = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("out")), add, lambda done: done["out"])
    return F.when(text.rlike(pattern), walked).otherwise(empty)


def _sections(text: Column) -> Column:
    """A text in bounded parts with their first position. Spans are gathered
    within a part, so a text full of them takes time in proportion to its length."""
    parts = F.when(F.octet_length(text) > SECTION, F.regexp_extract_all(text, F.lit(_SECTIONS), F.lit(0))).otherwise(F.array(text))

    def add(done: Column, part: Column) -> Column:
        return F.struct((done["at"] + F.length(part)).alias("at"), F.concat(done["starts"], F.array(done["at"])).alias("starts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    return F.arrays_zip(parts.alias("text"), F.aggregate(parts, start, add, lambda done: done["starts"]).alias("at"))


def _by_section(text: Column, spans: Callable[[Column], Column]) -> Column:
    """What ``spans`` finds in each section, at its position in the whole text."""
    def shifted(section: Column) -> Column:
        return F.transform(spans(section["text"]), lambda s: F.struct(
            (s["start"] + section["at"]).alias("start"), (s["end"] + section["at"]).alias("end"), s["kind"], s["value"]
        ))

    return F.flatten(F.transform(_sections(text), shifted)).cast(_SPANS)


def personal_spans(text: Column) -> Column:
    """Spans of personal data in a whole text, by start and then by kind."""
    return _by_section(text, lambda part: _in_order(F.concat(*[matches(part, PATTERNS[kind], kind) for kind in KINDS])))


def _in_order(spans: Column) -> Column:
    place = F.array(*[F.lit(k) for k in (*KINDS, "term")])
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(place, s["kind"]).alias("place"), s["end"].alias("end"),
        s["kind"].alias("kind"), s["value"].alias("value"),
    ))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["start"], s["end"], s["kind"], s["value"])).cast(_SPANS)


def _terms(texts: DataFrame) -> DataFrame:
    """``(digest, word, term)`` for the words outside the spans of each text. A
    term repeats where a text has it in several spellings, or has copies."""
    outside = _replaced(F.col("text"), F.col("spans"), lambda kind: F.lit(" "))
    words = F.array_distinct(F.regexp_extract_all(outside, F.lit(_TERM), F.lit(1)))
    return texts.select("digest", F.explode(words).alias("word")).withColumn("term", F.lower("word"))


def _term_spans(text: Column, terms: Column) -> Column:
    """Spans of every occurrence of ``terms`` in a text."""
    found = [F.regexp_extract_all(text, F.lit(_TERM), F.lit(group)).alias(name) for group, name in enumerate(("read", "value"))]
    parts = F.arrays_zip(F.split(text, _TERM, -1).alias("before"), *found)

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["before"])
        span = F.struct(
            start.alias("start"), (start + F.length(part["value"])).alias("end"), F.lit("term").alias("kind"),
            part["value"].alias("value"),
        )
        out = F.when(F.array_contains(terms, F.lower(part["value"])), F.concat(done["out"], F.array(span)))
        after = start + F.coalesce(F.length(part["read"]), F.lit(0))
        return F.struct(after.alias("at"), F.coalesce(out, done["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("out"))
    return F.aggregate(parts, start, add, lambda done: done["out"])


def _terms_once(texts: DataFrame) -> DataFrame:
    """``(digest, term, name)`` for each term of each distinct text; ``name``
    tells whether some spelling looks like one. Copies are dropped before texts
    are cut into words, which then stay where their text is."""
    once = texts.select("digest", "text", "spans").dropDuplicates(["digest"])
    return _terms(once).groupBy("digest", "term").agg(F.max(F.col("word").rlike(_LIKE_NAME)).alias("name"))


def disclosing_terms(
    held: DataFrame, texts: DataFrame, path: str, support: int = SUPPORT, disclosure: float = DISCLOSURE
) -> DataFrame:
    """``(entity, term)`` where the term discloses the entity.

    The pointwise mutual information of both, over the information content of
    the entity, is the share that the term gives away. It reaches
    ``disclosure`` if the term is in no more than ``most`` texts. Copies of a
    text count once throughout. ``held`` are the texts with entities; ``path`` is a new folder for the
    pairs that these texts alone do not rule out.
    """
    mentions = held.select("digest", F.explode(_entities()).alias("entity")).distinct()
    entities = mentions.groupBy("entity").agg(F.count("*").alias("n_entity")).where(F.col("n_entity") >= support)
    total = texts.agg(F.count_distinct("digest").alias("n_all"))
    words = _terms_once(held)
    pairs = words.join(mentions.join(entities.select("entity"), "entity"), "digest")
    pairs = pairs.groupBy("entity", "term").agg(F.count("*").alias("both"), F.max("name").alias("name"))
    pairs = pairs.where(F.col("name") & (F.col("both") >= support))
    most = F.col("both") * F.pow(F.col("n_all") / F.col("n_entity"), F.lit(1 - disclosure))
    known = pairs.join(entities, "entity").join(F.broadcast(total)).where("n_all > n_entity")
    least = words.groupBy("term").agg(F.count("*").alias("n_held"))
    known = known.select("entity", "term", most.alias("most")).join(least, "term").where("n_held <= most")
    known.select("entity", "term", "most").write.parquet(path)
    known = held.sparkSession.read.parquet(path)
    # Only words of these pairs are counted in all texts.
    counts = _terms(texts).join(known.select("term").distinct(), "term", "left_semi")
    counts = counts.groupBy("term").agg(F.count_distinct("digest").alias("n_term"))
    return known.join(counts, "term").where("n_term <= most").select("entity", "term")


def _entities() -> Column:
    return F.transform("spans", lambda s: F.xxhash64(s["kind"], s["value"]))


def find_private(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(row, text, spans)`` for every row of ``docs``: the row itself as a
    struct, its text, and all spans that :func:`sanitised` would replace.

    A null text has no spans. Repeated rows give repeated results, and columns
    of any name are safe inside ``row``. A term is replaced throughout the texts
    that hold the value it discloses; in other texts it stays.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "privacy")
    text = F.coalesce(F.col("row").getField(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row")).withColumn("spans", personal_spans(text))
    rows = rows.withColumn("private", F.size("spans").cast("boolean").cast("int"))
    rows.withColumn("key", F.monotonically_increasing_id()).write.partitionBy("private").parquet(path)
    found = spark.read.parquet(path).withColumn("text", text).withColumn("digest", F.xxhash64("text"))
    held = found.where("private = 1")
    disclosing = disclosing_terms(held, found, run_dir(spark, "privacy"))
    flagged = held.select("key", F.explode(_entities()).alias("entity")).join(disclosing, "entity")
    terms = flagged.groupBy("key").agg(F.collect_set("term").alias("terms"))
    terms = held.join(terms, "key", "left").withColumn("terms", F.when(F.size("terms") > 0, _by_section(F.col("text"), lambda part: _term_spans(part, F.col("terms")))))
    outside = F.filter("terms", lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    more = terms.select(
        "row", "text", F.coalesce(_in_order(F.concat("spans", outside)), "spans").alias("spans")
    )
    return found.where("private = 0").select("row", "text", "spans").unionAll(more)


def _replaced(text: Column, spans: Column, mark: Callable[[Column], Column]) -> Column:
    def section_replaced(section: Column) -> Column:
        part, first = section["text"], section["at"]
        own = F.filter(spans, lambda s: (s["start"] >= first) & (s["start"] < first + F.length(part)))

        def add(done: Column, span: Column) -> Column:
            start = span["start"] - first
            gap = F.substring(part, done["at"] + 1, start - done["at"])
            written = F.when(start >= done["at"], F.concat(done["out"], gap, mark(span["kind"]))).otherwise(done["out"])
            return F.struct(F.greatest(done["at"], span["end"] - first).alias("at"), written.alias("out"))

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
        return F.aggregate(own, start, add, lambda d: F.concat(d["out"], F.substring(part, d["at"] + 1, F.length(part))))

    return F.when(F.size(spans) > 0, F.array_join(F.transform(_sections(text), section_replaced), "")).otherwise(text)


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by the mark of its kind. Where spans
    overlap, the first one's mark stands for both."""
    marks = F.create_map(*[F.lit(x) for pair in MARKS.items() for x in pair])
    return _replaced(text, spans, lambda kind: marks[kind])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data and disclosing terms in every document."""
    found = find_private(spark.read.parquet(table_path(folder, "documents")))
    base = F.filter("spans", lambda s: s["kind"] != "term")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "row.doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )
