"""Labelled rows for training a text scorer, and turning raw features into a probability."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 1 << 16


def id_fold(doc_id: Column, folds: int, salt: str = "") -> Column:
    """A stable fold number of a document: CRC-32 of its id as text, modulo ``folds``; null for a null id."""
    key = doc_id.cast("string") if not salt else F.concat(doc_id.cast("string"), F.lit(salt))
    return F.crc32(key.cast("binary")) % F.lit(folds)


def clean_labels(labels: DataFrame, label: str) -> DataFrame:
    """One row ``(doc_id, y)`` per labelled document; repeated labels vote, ties count as 1, nulls are ignored."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    return known.groupBy("doc_id").agg((F.avg(F.col(label).cast("double")) >= 0.5).cast("int").alias("y"))


def bounded_sample(labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents, the same ones on every run."""
    return labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def sampled_texts(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``(text, y)`` of a bounded sample of labelled documents.

    The sample has at most ``rows`` short rows, so it is sent to every task and no text is shuffled.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(bounded_sample(labels, rows)), "doc_id").select("text", "y")


class Logistic:
    """Logistic regression on a few standardised features, with a ridge penalty; fitted by Newton steps."""

    def __init__(self, x: np.ndarray, y: np.ndarray, ridge: float = 1.0):
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-9
        z = self._design(x)
        penalty = np.r_[np.full(x.shape[1], ridge), 1e-3]
        self.weights = np.zeros(x.shape[1] + 1)
        for _ in range(50):
            p = self._sigmoid(z @ self.weights)
            hessian = (z.T * (p * (1 - p))) @ z + np.diag(penalty)
            self.weights += np.linalg.solve(hessian, z.T @ (y - p) - penalty * self.weights)

    def _design(self, x: np.ndarray) -> np.ndarray:
        return np.c_[(x - self.mean) / self.scale, np.ones(len(x))]

    @staticmethod
    def _sigmoid(v: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(v, -35, 35)))

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self._sigmoid(self._design(x) @ self.weights)
