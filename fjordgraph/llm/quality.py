"""Quality scores from a support vector machine on features scaled by naive Bayes.

A text is described by which short patterns of its form occur in it: four-symbol sequences over classes
of characters (lower case, capitals, digits, each punctuation mark), and pairs of neighbouring words by
their first and last class and by whether they repeat a word just before. Each pattern is an indicator
scaled by the logarithm of how much more of the good than of the poor documents hold it. A linear
hinge-loss model on these is fitted by dual coordinate descent.

All fitting happens on a bounded sample of labelled documents; scoring covers every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .labels import Logistic, clean_labels, sampled_texts

FIT_ROWS = 20_000
PASSES = 20
SLOTS = 2**20 + 2**16


def _classes() -> np.ndarray:
    """Byte to class: space 0, other white space 1, lower case 2, capitals 3, digits 4, bytes of other letters 5, marks 6-31."""
    table = np.empty(256, np.int32)
    marks = 0
    for byte in range(256):
        char = chr(byte)
        if byte >= 128:
            table[byte] = 5
        elif char.isalpha():
            table[byte] = 2 if char.islower() else 3
        elif char.isdigit():
            table[byte] = 4
        elif byte <= 32 or byte == 127:
            table[byte] = 0 if char == " " else 1
        else:
            table[byte] = 6 + marks % 26
            marks += 1
    return table


CLASSES = _classes()


def patterns(text: str) -> np.ndarray:
    """The distinct patterns of a text as numbers below ``SLOTS``; an empty text has one."""
    raw = text.encode("utf-8", "replace")
    symbols = CLASSES[np.frombuffer(b"   " + raw + b" ", np.uint8)]
    shapes = symbols[:-3] << 15 | symbols[1:-2] << 10 | symbols[2:-1] << 5 | symbols[3:]
    words = raw.split()
    if not words:
        return np.unique(shapes)
    ends = CLASSES[np.frombuffer(b"".join(w[:1] + w[-1:] for w in words), np.uint8)].reshape(-1, 2)
    again = np.array([0, *map(bytes.__eq__, words[1:], words)], np.int32)
    before = np.array([0, 0, *map(bytes.__eq__, words[2:], words)], np.int32)[: len(words)]
    kinds = np.minimum(ends[:, 0], 7) << 5 | ends[:, 1]
    pairs = kinds << 2 | again << 1 | before
    chained = (pairs | np.r_[0, again[:-1]] << 10) & 0xFFFF
    return np.concatenate([np.unique(shapes), 2**20 + np.unique(chained)])


def log_count_ratios(rows: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """For every pattern: log of its smoothed share among good documents over that among poor ones."""
    counts = np.ones((2, SLOTS))
    for held, label in zip(rows, y):
        counts[int(label), held] += 1
    shares = counts / (np.bincount(y.astype(int), minlength=2)[:, None] + 2)
    return np.log(shares[1] / shares[0])


def dual_coordinate_descent(rows: list[np.ndarray], values: list[np.ndarray], y: np.ndarray, cost: float) -> np.ndarray:
    """Weights of the linear hinge-loss model with an L2 penalty; the last one is the intercept.

    Each document has one dual variable between 0 and its cost. Documents of the rarer class cost more,
    so that both classes weigh the same. Documents are visited in a fixed random order per pass.
    """
    sign = np.where(y > 0, 1.0, -1.0)
    share = np.bincount(y.astype(int), minlength=2) / len(y)
    most = cost * 0.5 / np.maximum(share[y.astype(int)], 1e-9)
    norms = np.array([v @ v + 1.0 for v in values])
    weights, alpha = np.zeros(SLOTS + 1), np.zeros(len(rows))
    order = np.random.default_rng(7)
    for _ in range(PASSES):
        moved = 0.0
        for i in order.permutation(len(rows)):
            margin = sign[i] * (weights[rows[i]] @ values[i] + weights[-1])
            new = min(max(alpha[i] + (1 - margin) / norms[i], 0.0), most[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                weights[rows[i]] += step * values[i]
                weights[-1] += step
                moved = max(moved, abs(step))
                alpha[i] = new
        if moved < 1e-3:
            break
    return weights


class QualityModel:
    """Scores whole texts between 0 and 1; higher is likelier good. Null texts count as empty."""

    def __init__(self, ratios: np.ndarray, weights: np.ndarray, curve: Logistic | None):
        self.table, self.intercept = (ratios * weights[:-1]).astype(np.float32), float(weights[-1])
        self.curve = curve

    def margin(self, text: str) -> float:
        held = patterns(text)
        return float(self.table[held].sum()) / np.sqrt(len(held)) + self.intercept

    def score(self, text: Column) -> Column:
        model = self

        def scores(texts: pd.Series) -> pd.Series:
            margins = np.array([model.margin(t or "") for t in texts], float).reshape(-1, 1)
            return pd.Series(model.curve(margins), dtype="float64")

        return F.pandas_udf(scores, T.DoubleType())(text)


def _fit(rows: list[np.ndarray], y: np.ndarray, cost: float) -> tuple[np.ndarray, np.ndarray]:
    ratios = log_count_ratios(rows, y)
    return ratios, dual_coordinate_descent(rows, [ratios[r] / np.sqrt(len(r)) for r in rows], y, cost)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", fit_rows: int = FIT_ROWS, cost: float = 1.0) -> QualityModel:
    """Fit on at most ``fit_rows`` labelled documents, the same ones on every run.

    A model fitted on four fifths of them gives the margins of the rest, from which the probability curve
    is fitted. Without labels of both kinds every text scores the same.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"held": [patterns(t).astype(np.int32) for t in batch["text"]], "y": batch["y"]})

    sample = sampled_texts(docs, clean_labels(labels, label), fit_rows).mapInPandas(describe, "held array<int>, y int").toPandas()
    rows, y = [np.asarray(r, np.int64) for r in sample["held"]], sample["y"].to_numpy(float)
    order = sorted(range(len(rows)), key=lambda i: (y[i], rows[i].tobytes()))
    rows, y = [rows[i] for i in order], y[order]
    aside = np.arange(len(rows)) % 5 == 0
    if len({*y[aside]}) < 2 or len({*y[~aside]}) < 2:
        return QualityModel(np.zeros(SLOTS), np.zeros(SLOTS + 1), Logistic(np.zeros((1, 1)), np.array([y.mean() if len(y) else 0.5])))
    part = QualityModel(*_fit([r for r, a in zip(rows, aside) if not a], y[~aside], cost), None)
    margins = np.array([part.table[r].sum() / np.sqrt(len(r)) + part.intercept for r, a in zip(rows, aside) if a])
    return QualityModel(*_fit(rows, y, cost), Logistic(margins.reshape(-1, 1), y[aside], ridge=0.01))
