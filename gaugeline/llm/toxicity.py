"""Toxicity by a weighted finite-state grammar over clauses.

Each word of a clause becomes a symbol: insult, threat, target, negation,
report or plain word. Small transducers rewrite the symbols one after another:
an insult near a target is aimed, one after a negation is negated, one inside
reported speech is quoted. A document's score rests on how many matches of each
kind its clauses hold, with weights fitted on labelled documents, so a lone
keyword and an insult thrown at somebody need not count the same.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from gaugeline.llm.pieces import as_list
from gaugeline.llm.samples import fit_logistic, held_out, labelled_texts
from gaugeline.sources.tables import table_path

#: Labelled documents of each class that weights and vocabulary are fitted on, at most.
PER_CLASS = 3000
THRESHOLD = 0.5
#: Words of the grammar, in English, German, French and Spanish. Insults are
#: a start; more are learnt from labelled documents.
WORDS = {
    "insult": "idiot idiots moron loser stupid scum trash pathetic worthless disgusting dumb imbecile jerk clown"
    " dummkopf abschaum trottel wertlos connard ordure imbécile crétin idiota imbécil basura estúpido",
    "threat": "kill hurt destroy beat burn töten umbringen schlagen tuer frapper détruire matar golpear destruir",
    "target": "you your yourself du dich dir euch ihr tu toi vous te ti usted vosotros",
    "negation": "not never no isn't aren't nicht kein keine nie pas jamais ne nunca jamás",
    "report": "said says wrote claimed quoted sagte schrieb behauptete dit écrit affirmait dijo escribió afirmó",
}
#: A line break after a comma or colon does not end the sentence.
_SENTENCE = re.compile(r"[.;!?]+|(?<![,:\s])\s*\n")
_CLAUSE = re.compile(r"[,:\n]+")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_STEMS = range(4, 8)


@dataclass(frozen=True)
class Transducer:
    """Rewrites marked symbols while an opening symbol is in force.

    ``opens`` starts a span of ``reach`` further symbols, in which each symbol
    of ``marks`` is written as ``<prefix> <symbol>``. A ``backward`` one reads
    from the end of the clause, so that a symbol is marked before its opening.
    """

    opens: str
    prefix: str
    marks: frozenset[str]
    reach: int
    backward: bool = False

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        if symbol == self.opens:
            return self.reach, symbol
        out = f"{self.prefix} {symbol}" if state and symbol in self.marks else symbol
        return max(0, state - 1), out

    def rewrite(self, symbols: list[str]) -> list[str]:
        state, written = 0, []
        for symbol in symbols:
            state, out = self.step(state, symbol)
            written.append(out)
        return written


@dataclass
class Grammar:
    """The composition of transducers: each reads what the one before wrote,
    and backward ones come first."""

    machines: tuple[Transducer, ...]
    _arcs: dict = field(default_factory=dict)

    def read(self, symbols: list[str]) -> Counter:
        """How often each match comes out of one clause."""
        for machine in self.machines:
            if machine.backward:
                symbols = machine.rewrite(symbols[::-1])[::-1]
        forward = [machine for machine in self.machines if not machine.backward]
        state, found = (0,) * len(forward), Counter()
        for symbol in symbols:
            arc = self._arcs.get((state, symbol))
            if arc is None:
                after, out = [], symbol
                for machine, at in zip(forward, state):
                    at, out = machine.step(at, out)
                    after.append(at)
                arc = self._arcs[state, symbol] = tuple(after), out
            state, out = arc
            found[out] += 1
        return found


_HARM = ("insult", "threat")
_AIMED = tuple(f"aimed {x}" for x in _HARM)
_OPEN = (*_HARM, *_AIMED)
GRAMMAR = (
    # "I will kill you": the target of a threat mostly follows it.
    Transducer("target", "aimed", frozenset({"threat"}), 4, backward=True),
    Transducer("target", "aimed", frozenset(_HARM), 4),
    Transducer("negation", "negated", frozenset(_OPEN), 3),
    Transducer("report", "quoted", frozenset(_OPEN), 1000),
)
#: What a clause can yield: plain threats without a target are left out.
MATCHES = tuple(
    f"{how} {what}".strip() for how in ("", "negated", "quoted") for what in ("insult", "aimed insult", "aimed threat")
)
#: What each match weighs where labelled documents don't tell otherwise: much if
#: aimed at somebody, little if only quoted, and nothing if negated.
EXPECTED = np.array([2.0, 12.0, 12.0, 0.0, 0.0, 0.0, 0.2, 1.0, 1.0])


def _stems(word: str) -> list[str]:
    return [f"{word[:n]}-" for n in _STEMS if n < len(word)]


def learn_insults(samples: list[tuple[str, int]]) -> list[str]:
    """Words and stems (with a final hyphen) that mark toxic documents.

    Candidates are far commoner in toxic documents than in others, judged by
    their likelihood ratio. Best first, each is taken if it explains at least
    three toxic documents, and a tenth of its own, that no earlier one does. Otherwise the chance words
    of a toxic text that was copied would count as insults.
    """
    seen = {0: Counter(), 1: defaultdict(list)}
    total = Counter(label for _, label in samples)
    for at, (text, label) in enumerate(samples):
        words = set(_WORD.findall(text.lower()))
        terms = words | {stem for word in words for stem in _stems(word)}
        if label:
            for term in terms:
                seen[1][term].append(at)
        else:
            seen[0].update(terms)
    share = total[1] / max(1, len(samples))
    gains = []
    for term, where in seen[1].items():
        toxic, clean = len(where), seen[0][term]
        if toxic >= 3 and share < 1 and toxic * total[0] > 20 * (clean + 0.1) * total[1]:
            gain = toxic * math.log(toxic / ((toxic + clean) * share))
            gain += clean * math.log(clean / ((toxic + clean) * (1 - share))) if clean else 0.0
            if gain > 7:
                # Of terms that explain much the same, the most specific one.
                gains.append((-gain * (1.15 if term[-1] != "-" else 1 + 0.01 * len(term)), term))
    explained: set[int] = set()
    found = []
    for _, term in sorted(gains):
        if len(set(seen[1][term]) - explained) >= max(3, len(seen[1][term]) / 10):
            explained.update(seen[1][term])
            found.append(term)
    return sorted(found)


class ToxicityModel:
    """Vocabulary, grammar and weights. Pickles as its vocabulary and weights."""

    def __init__(self, insults: list[str], weights: np.ndarray | None = None):
        self.insults = insults
        self.weights = np.zeros(len(MATCHES) + 1) if weights is None else weights
        self._symbols = {word: kind for kind, words in WORDS.items() for word in words.split()}
        self._symbols |= dict.fromkeys((t for t in insults if t[-1] != "-"), "insult")
        self._stems = {t for t in insults if t[-1] == "-"}
        self._grammar = Grammar(GRAMMAR)
        # Most texts hold no harmful word at all; one pass over them says so.
        self._harmful = ahocorasick.Automaton()
        for word, kind in self._symbols.items():
            if kind in _HARM:
                self._harmful.add_word(word, 1)
        for stem in self._stems:
            self._harmful.add_word(stem[:-1], 1)
        self._harmful.make_automaton()

    def __reduce__(self):
        return ToxicityModel, (self.insults, self.weights)

    def _symbol(self, word: str) -> str:
        found = self._symbols.get(word)
        if found is None:
            found = "insult" if self._stems and not self._stems.isdisjoint(_stems(word)) else "word"
        return found

    def _read(self, sentence: str) -> Counter:
        """Matches in all clauses. After a clause with a reporting verb, the
        rest of the sentence is reported too: "she wrote: ..."."""
        found, report = Counter(), []
        for clause in _CLAUSE.split(sentence):
            symbols = [*report, *map(self._symbol, _WORD.findall(clause))]
            found += self._grammar.read(symbols)
            if "report" in symbols:
                report = ["report"]
        return found

    def matches(self, text: str | None) -> list[float]:
        """Logarithm of one plus the number of matches of each kind."""
        text = (text or "").lower()
        found: Counter = Counter()
        if next(self._harmful.iter(text), None) is not None:
            for sentence in _SENTENCE.split(text):
                if next(self._harmful.iter(sentence), None) is not None:
                    found += self._read(sentence)
        return [math.log1p(found[kind]) for kind in MATCHES]

    def score(self, text: str | None) -> float:
        """Probability that a whole text is toxic; a text without words is not."""
        x = float(np.dot(self.matches(text), self.weights[:-1]) + self.weights[-1])
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def fit(samples: list[tuple[str, int]]) -> ToxicityModel:
    """Learn insults and the weights of the grammar's matches."""
    model = ToxicityModel(learn_insults(samples))
    features = np.array([model.matches(text) for text, _ in samples]).reshape(-1, len(MATCHES))
    model.weights = fit_logistic(features, np.array([label for _, label in samples], float), 0.05, EXPECTED)
    return model


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score column, 0 to 1, for a text column. Nulls count as empty texts, and
    each text is scored by itself: repeated rows get equal scores."""

    @arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(x) for x in as_list(texts)], pa.float64())

    return scored(text.cast("string"))


def trained_model(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """The model fitted on up to ``per_class`` labelled documents of each kind."""
    return fit(labelled_texts(docs, labels, "toxic", per_class))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict for every document."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    model = trained_model(docs, spark.read.parquet(table_path(folder, "labels")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
