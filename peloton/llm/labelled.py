"""Bounded labelled samples and the logistic curve that classifiers of this package end in."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peloton.session import ship_with_tasks

ship_with_tasks(__name__)


@dataclass
class Sample:
    """Texts by class (0, 1), and how many labelled rows each class has in all."""

    texts: tuple[list[str], list[str]]
    totals: tuple[int, int]

    def split(self, share: float) -> tuple[Sample, Sample]:
        """The first `share` of each class, and the rest."""
        at = [int(len(t) * share) for t in self.texts]
        first, rest = (tuple(t[s] for t, s in zip(self.texts, cuts, strict=True)) for cuts in ([slice(a) for a in at], [slice(a, None) for a in at]))
        return Sample(first, self.totals), Sample(rest, self.totals)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int) -> Sample:
    """Texts of at most `per_class` documents of each class, chosen by a hash of the doc_id.

    Texts over `max_chars` and rows without text or label are left out, so
    that the sample has a bounded size.
    """
    rows = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    # Twice as many ids as texts, as some of them have no usable text.
    chosen = [rows.where(F.col("label") == v).orderBy(*order).limit(2 * per_class) for v in (0, 1)]
    usable = docs.where(F.col("text").isNotNull() & (F.length("text") <= max_chars)).select("doc_id", "text")
    found = usable.join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id").collect()
    found.sort(key=lambda r: (hash(r["doc_id"] * 0x9E3779B97F4A7C15 % (1 << 64)), r["text"]))
    texts = tuple([r["text"] for r in found if r["label"] == v][:per_class] for v in (0, 1))
    return Sample(texts, (totals.get(0, 0), totals.get(1, 0)))


@dataclass
class LogisticCurve:
    """Probability of class 1 from a few values."""

    weights: list[float]
    intercept: float

    def __call__(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(values @ np.array(self.weights) + self.intercept, -500, 500)))


def fit_curve(values: tuple[np.ndarray, np.ndarray], totals: tuple[int, int], ridge: float = 0.01) -> LogisticCurve:
    """Logistic regression by Newton's method on the values of both classes.

    The classes weigh as much as they do among all labelled rows, whatever
    their share of the sample, so that scores are probabilities. Without rows
    of both classes the curve is flat at one half.
    """
    if min(map(len, values)) == 0:
        return LogisticCurve([0.0] * (values[0].shape[1] if values[0].ndim == 2 else 0), 0.0)
    x = np.concatenate(values)
    y = np.repeat([0.0, 1.0], [len(v) for v in values])
    share = np.array(totals) / sum(totals) * len(y) / np.array([len(v) for v in values])
    weight = np.where(y == 1, share[1], share[0])
    mean, scale = x.mean(0), np.where(x.std(0) > 0, x.std(0), 1.0)
    a = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    w = np.zeros(a.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        h = (a * (weight * p * (1 - p))[:, None]).T @ a + ridge * np.eye(len(w))
        step = np.linalg.solve(h, a.T @ (weight * (y - p)) - ridge * w)
        w += step * min(1.0, 5 / max(abs(step).max(), 1e-12))
        if abs(step).max() < 1e-8:
            break
    return LogisticCurve([float(v) for v in w[:-1] / scale], float(w[-1] - (w[:-1] * mean / scale).sum()))
