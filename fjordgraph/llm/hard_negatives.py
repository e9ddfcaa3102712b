"""Hard negatives: for an anchor and one of its positives, close vectors of other labels.

Vectors become integers, and scores are exact inner products. They are computed in a residue number
system: the matrices are reduced modulo a few small primes, for which float32 products are exact and fast,
and Chinese remaindering puts the signed scores together.

Anchors meet all rows in blocks, twice. First each anchor finds its positives; then every positive's score
opens a window, from which the highest-scoring rows of other labels are taken.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored
from .vectors import BLOCK_QUERIES, BLOCK_ROWS, TILE_QUERIES, all_blocks, block_of, blocks, clean_vectors, highest, matrix, same_width

SCALE = 256
LARGEST = 1 << 16
POSITIVES = 5
NEGATIVES = 10
# A negative scores from 30% to 90% of the positive.
WINDOW = (30, 90)
_EXACT = 1 << 23
_NONE = np.iinfo(np.int64).min


def primes_for(size: int, bound: int) -> list[int]:
    """The largest primes for which float32 sums over ``size`` products are exact, enough to tell scores up to ``bound`` apart."""
    found, covered = [], 1
    candidate = int(2 * (_EXACT / size) ** 0.5)
    while covered <= 4 * bound + 4:
        if candidate < 3:
            raise ValueError(f"vectors of {size} components are too long for exact scores")
        if all(candidate % d for d in range(2, int(candidate**0.5) + 1)):
            found.append(candidate)
            covered *= candidate
        candidate -= 1
    return found


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders nearest to zero, of whole numbers held as floats."""
    return values - prime * np.rint(values / prime)


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of the rows of two integer matrices (int64), exact below 2**62."""
    lengths = [np.sqrt((m.astype(np.float64) ** 2).sum(1).max(initial=0)) for m in (a, b)]
    primes = primes_for(a.shape[1], int(lengths[0] * lengths[1]) + 1)
    total, digits = np.zeros((len(a), len(b)), np.int64), []
    weight = 1
    for prime in primes:
        left, right = ((m - prime * np.rint(m / prime).astype(np.int64)).astype(np.float32) for m in (a, b))
        digit = _centred(left @ right.T, prime)
        for earlier, value in digits:
            inverse = pow(earlier, -1, prime)
            digit = _centred((digit - value) * np.float32(inverse if 2 * inverse < prime else inverse - prime), prime)
        total += digit.astype(np.int64) * weight
        digits.append((prime, digit))
        weight *= prime
    return total


def _compared(anchors: DataFrame, rows: DataFrame, counts: tuple[int, int], choose: Callable, schema: str) -> DataFrame:
    """``choose(scores, anchors, rows)`` for all anchors and rows, block by block; it yields lists of columns.

    ``scores`` has a row for each of some anchors and a column for each of some rows, by ascending id.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("vec_id")
        a, b = (np.floor(SCALE * matrix(t)).astype(np.int64) for t in (left, right))
        a, b = same_width(a, b)
        found = [choose(exact_scores(a[at : at + TILE_QUERIES], b), left.slice(at, TILE_QUERIES), right) for at in range(0, len(a), TILE_QUERIES) if len(b)]
        return pa.table({n: np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i, n in enumerate(names)})

    of_anchors, of_rows = counts
    left = anchors.select("*", block_of(of_anchors).alias("a"), all_blocks(of_rows).alias("b"))
    right = rows.select("*", block_of(of_rows).alias("b"), all_blocks(of_anchors).alias("a"))
    return left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(compare, schema)


def _ranked(found: DataFrame, by: list[str], score: str, other: str, most: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.col(score).desc(), other)
    return found.select("*", F.row_number().over(order).alias("rank")).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for each anchor and positive.

    ``vectors`` has ``vec_id, label`` (a whole number) and ``embedding``. A component counts as the whole number at or below 256
    times its value, a score is an inner product, and ties go to the smaller id. An anchor's positives are
    the other rows of its label with the highest scores. The negatives of a pair are the highest-scoring rows
    of other labels whose score lies within ``window``, in percent of the positive's.

    Rows take no part if id, label or vector is null or a component is null, not finite or beyond 65,536.
    Rows with a repeated id count once, with the smallest label and vector; shorter vectors are filled up
    with zeros. Anchors without positives, pairs without negatives and empty tables give no rows. Other
    columns are ignored.
    """
    small = F.forall("embedding", lambda x: F.abs(x) < LARGEST)
    rows = stored(clean_vectors(vectors, F.col("label").isNotNull() & small, "label").withColumn("label", F.col("label").cast("long")), "vectors")
    anchors = rows.where(is_anchor)
    counts = blocks(anchors.count(), BLOCK_QUERIES), blocks(rows.count(), BLOCK_ROWS)
    low, high = window

    def close(scores: np.ndarray, some: pa.Table, others: pa.Table) -> tuple:
        ids, found = some["vec_id"].to_numpy(), others["vec_id"].to_numpy()
        same = some["label"].to_numpy()[:, None] == others["label"].to_numpy()
        row, column, score = highest(np.where(same & (ids[:, None] != found), scores, _NONE), positives)
        return ids[row], found[column], score

    def hard(scores: np.ndarray, some: pa.Table, others: pa.Table) -> tuple:
        ids, found = some["vec_id"].to_numpy(), others["vec_id"].to_numpy()
        differs = some["label"].to_numpy()[:, None] != others["label"].to_numpy()
        known = some["positives"].to_pylist()
        parts = []
        for k in range(positives):
            have = np.flatnonzero([len(p) > k for p in known])
            pairs = [known[i][k] for i in have]
            goal = np.array([p["positive_score"] for p in pairs], np.int64)[:, None]
            inside = differs[have] & (low * goal <= 100 * scores[have]) & (100 * scores[have] <= high * goal)
            row, column, score = highest(np.where(inside, scores[have], _NONE), negatives)
            parts.append((ids[have][row], np.array([p["positive_id"] for p in pairs], np.int64)[row], goal[row, 0], found[column], score))
        return tuple(np.concatenate(c) for c in zip(*parts))

    near = _compared(anchors, rows, counts, close, "anchor_id long, positive_id long, positive_score long")
    pairs = _ranked(near, ["anchor_id"], "positive_score", "positive_id", positives)
    lists = pairs.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    ready = stored(anchors.join(lists, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors")
    found = _compared(ready, rows, counts, hard, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
