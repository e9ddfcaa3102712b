"""Approximate nearest neighbours by stable random projections, indexed by a kd-tree.

Vectors are projected on a few random directions. For a vector at distance d, the squared projected distance
divided by d squared follows a chi-square law, whatever the number of components. A kd-tree cuts the
projected space into cells, which are the blocks of rows that Spark deals out. A query visits cells in order
of their projected distance and compares itself with every vector in them. It stops when the test says
that a vector nearer than the last of its neighbours so far would, in all likelihood, have been projected
nearer than the next cell.

The largest inner product is the smallest distance once every vector gets one more component that makes all
vectors equally long, and the query gets a zero there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored
from .vectors import BLOCK_QUERIES, TILE_QUERIES, all_blocks, block_of, blocks, clean_vectors, highest, matrix, same_width

DIRECTIONS = 8
CONFIDENCE = 0.98
CELL_ROWS = 4_096
# The tree is cut by a sample of about this many rows, with at least so many in a cell. Every row is indexed.
SAMPLE_ROWS = 1 << 17
CELL_SAMPLE = 32
FIRST_CELLS = 2
MORE_CELLS = 16
_SLACK = 1e-9


def chi_square_limit(confidence: float, freedom: int = DIRECTIONS) -> float:
    """The value that a chi-square variable with an even number of degrees of freedom stays below with ``confidence``."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        half = (low + high) / 4
        above = math.exp(-half) * sum(half**i / math.factorial(i) for i in range(freedom // 2))
        low, high = (2 * half, high) if above > 1 - confidence else (low, 2 * half)
    return high


def cut_tree(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Axis and place of each cut of a kd-tree with ``2 ** depth`` cells; the cuts below cut i are 2i + 1 and 2i + 2."""
    axes, places = np.zeros((1 << depth) - 1, np.int64), np.zeros((1 << depth) - 1)
    held = [points]
    for node in range(len(axes)):
        own = held[node]
        if len(own):
            axes[node] = np.argmax(own.max(0) - own.min(0))
            places[node] = np.median(own[:, axes[node]])
        left = own[:, axes[node]] < places[node]
        held += [own[left], own[~left]]
        held[node] = own[:0]
    return axes, places


@dataclass
class NeighbourIndex:
    """Vectors with their cells; ``low`` and ``high`` bound the projected vectors of each cell."""

    rows: DataFrame
    directions: np.ndarray
    longest: float
    low: np.ndarray
    high: np.ndarray


def cell_distances(projected: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distances from projected queries to all cells."""
    total = np.zeros((len(projected), len(low)))
    for axis in range(projected.shape[1]):
        at = projected[:, axis, None]
        total += np.maximum(np.maximum(low[:, axis] - at, at - high[:, axis]), 0) ** 2
    return total


def _length(vector: str = "embedding") -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))


def build_index(vectors: DataFrame, seed: int = 5) -> NeighbourIndex:
    """Index every complete, finite vector other than zero."""
    rows = stored(clean_vectors(vectors, F.exists("embedding", lambda x: x != 0)), "vectors")
    known = rows.agg(F.count(F.lit(1)), F.max(_length()), F.max(F.size("embedding"))).first()
    count, longest, size = known[0], known[1] or 0.0, known[2] or 1
    directions = np.random.default_rng(seed).normal(size=(size + 1, DIRECTIONS))
    names = [f"p{i}" for i in range(DIRECTIONS)]
    kinds = dict(rows.dtypes)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            x = matrix(table)
            rest = np.sqrt(np.maximum(longest - (x**2).sum(1), 0))
            places = x @ directions[: x.shape[1]] + rest[:, None] * directions[-1]
            for name, column in zip(names, places.T):
                table = table.append_column(name, pa.array(column))
            yield from table.to_batches()

    shape = f"vec_id {kinds['vec_id']}, embedding {kinds['embedding']}, " + ", ".join(f"{n} double" for n in names)
    projected = stored(rows.mapInArrow(project, shape), "projected")
    sample = projected.where(F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(blocks(count, SAMPLE_ROWS))) == 0).select(*names).toArrow()
    points = np.column_stack([sample[n].to_numpy() for n in names])
    depth = max(0, math.ceil(math.log2(max(1, min(count / CELL_ROWS, len(points) / CELL_SAMPLE)))))
    axes, places = cut_tree(points, depth)
    cell = F.lit(0)
    if depth:
        cuts = F.array(*[F.struct(F.lit(int(a)).alias("axis"), F.lit(float(p)).alias("place")) for a, p in zip(axes, places)])

        def descend(node: Column, _: Column) -> Column:
            cut = F.get(cuts, node)
            return 2 * node + F.when(F.get(F.array(*names), cut["axis"]) < cut["place"], 1).otherwise(2)

        cell = F.aggregate(F.sequence(F.lit(1), F.lit(depth)), F.lit(0), descend) - len(axes)
    placed = stored(projected.select("vec_id", "embedding", *names, cell.alias("cell")), "indexed")
    bounds = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("held"), *(f(n).alias(f"{k}_{n}") for n in names for k, f in (("low", F.min), ("high", F.max)))).toPandas()
    low, high = (np.full((1 << depth, DIRECTIONS), np.inf) for _ in range(2))
    at = bounds["cell"].to_numpy(int)
    low[at], high[at] = (bounds[[f"{k}_{n}" for n in names]].to_numpy(float) for k in ("low", "high"))
    # A cell of many equal vectors can't be cut further, so it is dealt out in parts.
    parts = np.ones(1 << depth, int)
    parts[at] = [blocks(n, 2 * CELL_ROWS) for n in bounds["held"]]
    part = F.pmod(F.xxhash64("vec_id"), F.get(F.array(*map(F.lit, parts.tolist())), F.col("cell"))).cast("int")
    return NeighbourIndex(placed.select("*", part.alias("part")).withColumn("parts", F.get(F.array(*map(F.lit, parts.tolist())), F.col("cell"))), directions, longest, low, high)


def _compare(count: int, kind: str):
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        """Each query's best vectors in a part of a cell, as far as they can still be among its nearest."""
        right = right.sort_by("vec_id")
        a, b = same_width(matrix(left), matrix(right))
        ids, queries, least = right["vec_id"].to_numpy(), left["vec_id"].to_numpy(), left["least"].to_numpy()
        parts = [(queries[:0], ids[:0], np.zeros(0))]
        for at in range(0, len(a) if len(b) else 0, TILE_QUERIES):
            some = a[at : at + TILE_QUERIES]
            scores = some @ b.T
            slack = _SLACK * (1 + np.abs(scores).max())
            scores[(queries[at : at + TILE_QUERIES, None] == ids) | (scores < least[at : at + TILE_QUERIES, None] - slack)] = -np.inf
            row, column, score = highest(scores, count, lambda r, c: (some[r] * b[c]).sum(1), slack)
            parts.append((queries[at + row], ids[column], score))
        return pa.table({n: np.concatenate(c) for n, c in zip(("query_id", "vec_id", "score"), zip(*parts))})

    return compare, f"query_id {kind}, vec_id {kind}, score double"


def nearest(index: NeighbourIndex, is_query: Column, count: int = 20, confidence: float = CONFIDENCE) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` nearest found for each indexed vector that is a query.

    The score is the inner product in double precision; ties go to the smaller id. A vector is never its
    own neighbour. Each of the true neighbours is missed with a probability of at most ``1 - confidence``.
    """
    limit = chi_square_limit(confidence)
    names = [f"p{i}" for i in range(DIRECTIONS)]
    kind = dict(index.rows.dtypes)["vec_id"]
    vectors = dict(index.rows.dtypes)["embedding"]
    queries = index.rows.where(is_query).select("vec_id", "embedding", *names)
    group_blocks = blocks(queries.count(), BLOCK_QUERIES)
    compare, schema = _compare(count, kind)
    low, high, longest, last_direction = index.low, index.high, index.longest, index.directions[-1]
    found, visited, cells = None, 0, FIRST_CELLS
    while visited < len(low):

        def visits(batches: Iterator[pa.RecordBatch], first: int = visited, last: int = visited + cells) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                table = pa.Table.from_batches([batch])
                x = matrix(table)
                least = table["least"].to_numpy()
                rest = np.sqrt(np.maximum(longest - (x**2).sum(1), 0))
                # The query has a zero where the vectors have what makes them equally long.
                projected = np.column_stack([table[n].to_numpy() for n in names]) - rest[:, None] * last_direction
                away = cell_distances(projected, low, high)
                squared = np.maximum((x**2).sum(1) + longest - 2 * least, 0)
                order = np.argsort(away, axis=1, kind="stable")[:, first:last]
                open_cells = np.take_along_axis(away, order, 1)
                row, column = np.nonzero(np.isfinite(open_cells) & (open_cells <= limit * squared[:, None]))
                taken = table.select(["vec_id", "embedding", "least"]).take(pa.array(row))
                yield from taken.append_column("cell", pa.array(order[row, column].astype(np.int32))).to_batches()

        known = queries.withColumn("least", F.lit(float("-inf"))) if found is None else queries.join(
            found.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= count, F.min("score")).alias("score")), F.col("vec_id") == F.col("query_id"), "left"
        ).select(*queries.columns, F.coalesce("score", F.lit(float("-inf"))).alias("least"))
        routed = stored(known.mapInArrow(visits, f"vec_id {kind}, embedding {vectors}, least double, cell int"), "visits")
        wanted = routed.groupBy("cell").agg(F.count(F.lit(1)).alias("visits"))
        if found is not None and wanted.isEmpty():
            break
        cell_parts = index.rows.select("cell", "parts").distinct()
        left = routed.join(cell_parts, "cell").select(
            "vec_id", "embedding", "least", "cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), block_of(group_blocks).alias("group")
        )
        right = index.rows.join(wanted.select("cell"), "cell", "left_semi").select("vec_id", "embedding", "cell", "part", all_blocks(group_blocks).alias("group"))
        keys = ["cell", "part", "group"]
        new = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, schema)
        order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
        merged = new if found is None else new.union(found.select("query_id", "vec_id", "score"))
        found = stored(merged.select("*", F.row_number().over(order).alias("rank")).where(F.col("rank") <= count), "neighbours")
        visited, cells = visited + cells, cells * MORE_CELLS
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """The nearest vectors of each query, by largest inner product; see ``nearest``.

    ``vectors`` has ``vec_id`` and ``embedding``. Rows take no part if the id or the vector is null, or the
    vector is empty, zero or holds a null or a component that is not finite. Rows with a repeated id count
    once, with the smallest vector; shorter vectors are filled up with zeros. With fewer other vectors than
    ``count`` all are returned. An empty table gives an empty result; other columns are ignored.
    """
    return nearest(build_index(vectors), is_query, count)
