"""Comparing query vectors with all vectors of a table, in blocks."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 8_192
BLOCK_QUERIES = 16_384
TILE_QUERIES = 256
_PAIRS = 1 << 16


def clean_vectors(vectors: DataFrame, usable: Column, *more: str) -> DataFrame:
    """One row ``(vec_id, embedding, *more)`` per id, of the rows whose vector is complete and finite and that are ``usable``.

    Of rows with the same id the smallest counts, by the columns ``more``, then by the vector.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    known = vectors.where(F.col("vec_id").isNotNull() & F.coalesce((F.size("embedding") > 0) & finite & usable, F.lit(False)))
    return known.groupBy("vec_id").agg(F.min(F.struct(*more, "embedding")).alias("v")).select("vec_id", "v.*")


def matrix(table: pa.Table, name: str = "embedding") -> np.ndarray:
    """The vectors of a column as rows of doubles; shorter ones are filled up with zeros."""
    column = table[name].combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    size = int(lengths.max(initial=0))
    if (lengths == size).all():
        return values.reshape(len(lengths), size)
    rows = np.zeros((len(lengths), size))
    rows[np.arange(size) < lengths[:, None]] = values
    return rows


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, size - m.shape[1]))) for m in (a, b))


def highest(scores: np.ndarray, count: int, exact: Callable | None = None, slack: float = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, column, score)`` of each row's ``count`` highest scores, best first, ties to the lower column.

    The lowest value of the type stands for no score. If ``scores`` are off by up to half of ``slack``,
    ``exact(rows, columns)`` gives those that decide.
    """
    none = np.iinfo(scores.dtype).min if scores.dtype.kind == "i" else -np.inf
    keep = scores > none
    if scores.shape[1] > count:
        keep &= scores >= np.partition(scores, -count, axis=1)[:, -count, None] - (slack or 0)
    rows, columns = np.nonzero(keep)
    parts = range(0, len(rows), _PAIRS)
    values = scores[rows, columns] if exact is None else np.concatenate(
        [np.zeros(0), *(exact(rows[at : at + _PAIRS], columns[at : at + _PAIRS]) for at in parts)]
    )
    order = np.lexsort((columns, -values, rows))
    rows, columns, values = rows[order], columns[order], values[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    best = place < count
    return rows[best], columns[best], values[best]


def blocks(rows: int, size: int) -> int:
    return max(1, math.ceil(rows / size))


def block_of(count: int) -> Column:
    """A row's block by its id; blocks are about equal, as ids don't repeat."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")


def all_blocks(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
