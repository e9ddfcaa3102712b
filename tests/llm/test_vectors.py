import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fjordgraph.llm import hard_negatives, neighbours, vectors
from fjordgraph.llm.hard_negatives import exact_scores, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, a string, rank string"


def made_vectors(count, size=12, seed=1):
    """Random vectors around a few centres, many copies of one of them, and rows that take no part."""
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(6, size))
    rows = []
    for i in range(count):
        v = centres[i % 6] + pick.normal(size=size) * 0.7 if i % 4 else centres[0]
        rows.append((i, (v / np.linalg.norm(v)).astype(np.float32).tolist(), int(pick.integers(4)), "own", "own", "own"))
    odd = [None, [], [0.5, None] + [0.1] * (size - 2), [math.nan] * size, [math.inf] + [0.0] * (size - 1)]
    rows += [(1000 * (k + 1), v, 1, None, None, None) for k, v in enumerate(odd)] + [(None, rows[1][1], 1, None, None, None), rows[3]]
    return rows


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 90), st.integers(1, 2**24), st.integers(0, 99))
def test_residue_scores_are_exact(size, largest, seed):
    pick = np.random.default_rng(seed)
    a, b = (pick.integers(-largest, largest + 1, (n, size)) for n in (3, 5))
    assert exact_scores(a, b).tolist() == [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in b] for p in a]


def brute_negatives(rows, is_anchor):
    known = {r[0]: (r[2], [math.floor(256 * x) for x in r[1]]) for r in rows
             if r[0] is not None and r[2] is not None and r[1] and all(x is not None and math.isfinite(x) for x in r[1])}
    out = []
    for a, (label, v) in known.items():
        if not is_anchor(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in known.items() if i != a)
        for ps, p, _ in [s for s in scores if s[2] == label][:5]:
            hard = [(s, i) for s, i, other in scores if other != label and -30 * ps <= -100 * s <= -90 * ps][:10]
            out += [(a, p, rank, i, -ps, -s) for rank, (s, i) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [7, 8192])
def test_hard_negatives_match_a_direct_search(spark, monkeypatch, block):
    for name in ("BLOCK_ROWS", "BLOCK_QUERIES", "TILE_QUERIES"):
        monkeypatch.setattr(hard_negatives, name, block)
    rows = made_vectors(40)
    frame = spark.createDataFrame(rows, SCHEMA)
    found = mine_hard_negatives(frame, F.col("vec_id") % 5 == 0).collect()
    expected = brute_negatives(rows, lambda i: i % 5 == 0)
    assert sorted(map(tuple, found)) == expected and len(expected) > 50


def test_vectors_of_several_lengths_and_empty_tables(spark):
    frame = spark.createDataFrame([(0, [1.0], 1), (1, [1.0, 3.0], 1), (2, [0.5, 9.0], 2)], "vec_id long, embedding array<double>, label long")
    assert [tuple(r) for r in mine_hard_negatives(frame, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_the_highest_go_to_the_lower_column_in_ties():
    scores = np.array([[3, 5, 5, 1], [2, 2, 2, 2], [np.iinfo(np.int64).min] * 4])
    rows, columns, values = vectors.highest(scores, 2)
    assert (rows.tolist(), columns.tolist(), values.tolist()) == ([0, 0, 1, 1], [1, 2, 0, 1], [5, 5, 2, 2])


def brute_neighbours(rows, is_query, count):
    known = {r[0]: np.array(r[1], np.float64) for r in rows
             if r[0] is not None and r[1] and all(x is not None and math.isfinite(x) for x in r[1]) and any(r[1])}
    return {q: sorted(((-float((v * w).sum()), i) for i, w in known.items() if i != q))[:count] for q, v in known.items() if is_query(q)}


@pytest.mark.parametrize("cell", [40, 4096])
def test_neighbours_are_the_true_ones_and_mostly_found(spark, monkeypatch, cell):
    monkeypatch.setattr(neighbours, "CELL_ROWS", cell)
    monkeypatch.setattr(neighbours, "CELL_SAMPLE", 2)
    rows = made_vectors(900, size=24, seed=2) + [(5000, [0.0] * 24, 1, None, None, None), (5001, [3.0] * 24, 1, None, None, None)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, 20).collect()
    expected = brute_neighbours(rows, lambda i: i % 20 == 0, 20)
    by_query = {q: sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q) for q in expected}
    assert len(found) == 20 * len(expected)
    for q, near in by_query.items():
        assert [r for r, *_ in near] == list(range(1, 21))
        assert [(-s, i) for _, i, s in near] == sorted((-s, i) for _, i, s in near)
    true = sum(len({i for _, i, _ in by_query[q]} & {i for _, i in near}) for q, near in expected.items())
    assert true >= 0.95 * len(found)
    if cell == 4096:
        assert {q: [i for _, i, _ in near] for q, near in by_query.items()} == {q: [i for _, i in near] for q, near in expected.items()}


def test_few_vectors_and_none(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0]), (2, [-1.0, 9.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1.0), (0, 2, 2, -1.0)]
    assert neighbours.nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0


def test_chi_square_limits():
    # from printed tables, 8 degrees of freedom
    assert [round(neighbours.chi_square_limit(c, 8), 2) for c in (0.5, 0.95, 0.99)] == [7.34, 15.51, 20.09]
