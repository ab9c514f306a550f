"""Document quality from lines: a linear-chain conditional random field.

Every line is good or bad. What a line looks like, what its neighbours look
like and which label they have decide together. Forward-backward marginals,
weighted by line length, give the share of a document's text that is good, and
a logistic curve maps that share to the probability that readers call the
document good.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from gaugeline.llm.samples import fit_logistic, held_out, labelled_texts
from gaugeline.sources.tables import table_path

#: Labelled documents of each class that the model is fitted on, at most.
PER_CLASS = 1500
THRESHOLD = 0.3
_CHAIN = 32
_UPPER = bytes(range(65, 91))
_SYMBOLS = b"#*$%&|<>=_~^\\{}[]"
_STOPS = b"!?"
_DIGITS = b"0123456789"


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each line of a text, and the lines' lengths."""
    rows, sizes = [], []
    seen: set[bytes] = set()
    for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n"):
        n = len(line)
        words = line.split()
        total = len(words)
        share = 1 / max(1, n)
        rows.append((
            (n - len(line.translate(None, _UPPER))) * share,
            min(1.0, 4 * (n - len(line.translate(None, _SYMBOLS))) * share),
            min(1.0, 4 * (n - len(line.translate(None, _STOPS))) * share),
            (n - len(line.translate(None, _DIGITS))) * share,
            1 - len(set(words)) / total if total else 0.0,
            sum(a == b for a, b in zip(words, words[1:])) / total if total else 0.0,
            min(1.0, total / 50),
            min(1.0, n / (20 * total)) if total else 0.0,
            float(bool(line) and line in seen),
            float(not total),
        ))
        seen.add(line)
        sizes.append(max(1, n))
    own = np.array(rows)
    edge = np.zeros((1, own.shape[1]))
    before, after = np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])
    return np.hstack([own, before, after, np.ones((len(own), 1))]), np.array(sizes, float)


@dataclass
class LineModel:
    """Weights for "this line is good", for each pair of labels, and the curve
    from a document's good share to its score."""

    weights: np.ndarray
    pairs: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def marginals(self, features: np.ndarray) -> np.ndarray:
        """Probability that each line of one document is good."""
        odds = (features @ self.weights).tolist()
        (t00, t01), (t10, t11) = np.exp(self.pairs).tolist()
        n = len(odds)
        good = [1 / (1 + math.exp(-max(-60.0, min(60.0, x)))) for x in odds]
        forward = [0.0] * n
        f = 0.5
        for i, g in enumerate(good):
            if i:
                one, zero = (f * t11 + (1 - f) * t01) * g, (f * t10 + (1 - f) * t00) * (1 - g)
            else:
                one, zero = g, 1 - g
            f = forward[i] = one / (one + zero)
        out = forward[:]
        one = zero = 1.0
        for i in range(n - 2, -1, -1):
            g = good[i + 1]
            a, b = one * g, zero * (1 - g)
            one, zero = t11 * a + t10 * b, t01 * a + t00 * b
            one, zero = one / (one + zero), zero / (one + zero)
            x = forward[i] * one
            out[i] = x / (x + (1 - forward[i]) * zero)
        return np.array(out)

    def good_share(self, text: str | None) -> float:
        features, sizes = line_features(text)
        return float(self.marginals(features) @ sizes / sizes.sum())

    def score(self, text: str | None) -> float:
        """Probability that a whole text is good; defined for empty ones too."""
        x = self.slope * self.good_share(text) + self.offset
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def _expected(odds: np.ndarray, pairs: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of "good" and expected label pairs of padded chains."""
    n, width = odds.shape
    own = np.stack([np.zeros_like(odds), odds], 2)
    own = np.exp(own - own.max(2, keepdims=True))
    step = np.exp(pairs)
    forward, backward = np.empty_like(own), np.ones_like(own)
    forward[:, 0] = own[:, 0]
    for i in range(1, width):
        f = (forward[:, i - 1] @ step) * own[:, i]
        forward[:, i] = f / f.sum(1, keepdims=True)
    for i in range(width - 2, -1, -1):
        b = (backward[:, i + 1] * own[:, i + 1]) @ step.T
        backward[:, i] = np.where(real[:, i + 1, None], b / b.sum(1, keepdims=True), 1.0)
    both = forward * backward
    both /= both.sum(2, keepdims=True)
    joint = forward[:, :-1, :, None] * step * (own * backward)[:, 1:, None, :]
    joint /= joint.sum((2, 3), keepdims=True)
    return both[:, :, 1], (joint * real[:, 1:, None, None]).sum((0, 1))


def fit(samples: list[tuple[str, int]], rounds: int = 3, steps: int = 150) -> LineModel:
    """Fit the field on documents labelled as wholes.

    Lines first take their document's label. After each round, lines of bad
    documents that the model finds good are relabelled so, except the worst
    line of each. Chains are cut every ``_CHAIN`` lines for fitting only. With
    fewer than two labels in the sample the model is neutral but for the label
    it has seen.
    """
    labels = np.array([y for _, y in samples], float)
    width = line_features("")[0].shape[1]
    model = LineModel(np.zeros(width), np.zeros((2, 2)))
    if len({*labels.tolist()}) < 2:
        model.offset = float(np.sign(labels.sum() - 0.5)) * 2 if len(labels) else 0.0
        return model
    chains, owners = [], []
    for at, (text, _) in enumerate(samples):
        features, _ = line_features(text)
        for first in range(0, len(features), _CHAIN):
            chains.append(features[first : first + _CHAIN])
            owners.append(at)
    owner = np.array(owners)
    data = np.zeros((len(chains), _CHAIN, width))
    real = np.zeros((len(chains), _CHAIN), bool)
    for i, chain in enumerate(chains):
        data[i, : len(chain)], real[i, : len(chain)] = chain, True
    target = np.repeat(labels[owner][:, None], _CHAIN, 1)
    for turn in range(rounds):
        theta = np.concatenate([model.weights, model.pairs.ravel()])
        first, second = np.zeros_like(theta), np.zeros_like(theta)
        hard = np.stack([1 - target, target], 2)
        seen_pairs = np.einsum("ijk,ijl->kl", hard[:, :-1] * real[:, 1:, None], hard[:, 1:])
        for step in range(1, steps + 1):
            good, pairs = _expected(data @ theta[:width], theta[width:].reshape(2, 2), real)
            slope = np.einsum("ij,ijk->k", (target - good) * real, data)
            slope = np.concatenate([slope, (seen_pairs - pairs).ravel()]) / real.sum() - 1e-4 * theta
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            theta += 0.15 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        model = LineModel(theta[:width], theta[width:].reshape(2, 2))
        if turn < rounds - 1:
            good = np.where(real, data @ model.weights, np.inf)
            worst = np.full(len(labels), np.inf)
            np.minimum.at(worst, owner, good.min(1))
            relabel = (good > 0) & (good > worst[owner][:, None])
            target = np.where(labels[owner][:, None] > 0, 1.0, relabel.astype(float))
    shares = np.array([model.good_share(text) for text, _ in samples])
    model.slope, model.offset = fit_logistic(shares[:, None], labels).tolist()
    return model


def quality_score(text: Column, model: LineModel) -> Column:
    """Score column, 0 to 1, for a text column. Nulls count as empty texts."""

    @arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(x.as_py()) for x in texts], pa.float64())

    return scored(text.cast("string"))


def trained_model(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> LineModel:
    """The model fitted on up to ``per_class`` labelled documents of each kind."""
    return fit(labelled_texts(docs, labels, "quality", per_class))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict for every document."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    model = trained_model(docs, spark.read.parquet(table_path(folder, "labels")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
