"""Bounded training samples of labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that no model may learn from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, id_col: str = "doc_id", text_col: str = "text"
) -> list[tuple[str, int]]:
    """Up to ``per_class`` texts with each value 0 and 1 of ``label``.

    Rows are chosen by a hash of their id and never from the held-out fifth, so
    what reaches the Spark driver is bounded by ``2 * per_class`` texts however
    large the tables are. Rows with a null id, label or text are passed over; of
    an id's texts, the first in order counts.
    """
    usable = labels.where(labels[id_col].isNotNull() & ~held_out(labels[id_col]))
    chosen = [
        usable.where(F.col(label) == value)
        .select(F.col(id_col).alias("id"), F.lit(value).alias("label"))
        .distinct()
        .orderBy(F.xxhash64("id"), "id")
        .limit(per_class)
        for value in (0, 1)
    ]
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text")).where("text is not null")
    found = chosen[0].unionAll(chosen[1]).hint("broadcast").join(texts, "id").select("id", "text", "label")
    rows = sorted(found.groupBy("id", "label").agg(F.min("text").alias("text")).select("id", "text", "label").collect())
    return [(row.text, row.label) for row in rows]


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float = 0.01, prior: np.ndarray | None = None
) -> np.ndarray:
    """Weights of a logistic regression with both classes counted alike, the
    intercept last. The penalty ``ridge`` draws weights to ``prior``, or else
    to 0, so a feature that no sample has keeps that weight. With one class
    only, an intercept that favours it."""
    x = np.hstack([features, np.ones((len(features), 1))])
    expected = np.zeros(x.shape[1])
    if prior is not None:
        expected[:-1] = prior
    weights = expected.copy()
    if len(set(labels.tolist())) < 2:
        weights[-1] = 2.0 if len(labels) and labels[0] > 0 else -2.0
        return weights
    balance = np.where(labels > 0, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    penalty = np.full(x.shape[1], ridge)
    for _ in range(50):  # Newton steps, bounded because the classes may be separable
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (balance * (labels - p)) - penalty * (weights - expected)
        curve = (x * (balance * p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        weights += np.clip(np.linalg.solve(curve, slope), -5, 5)
    return weights
