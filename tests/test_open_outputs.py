"""Queries whose exact text or tie order is open: checked by counts, grammar and tie-aware comparison."""

import pathlib

import pytest

from fjordgraph.plans import graph, profile

from .conftest import duck_views
from .test_ntriples import LINE


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, sf001):
    return sf001 if request.param == "sf0.01" else request.getfixturevalue("odd_dir")


def test_first_points_are_the_earliest_rows_in_order(spark, base):
    n, station = 48, "ST0000000003"
    got = [tuple(r) for r in profile.first_station_points(spark, base, station, n).collect()]
    rows = duck_views(base).execute(
        "SELECT timestamp, temperature, wind_speed, precipitation FROM measurements WHERE station_id = ? "
        "ORDER BY timestamp", [station]
    ).fetchall()
    assert len(got) == min(n, len(rows))
    assert [r[0] for r in got] == sorted(r[0] for r in got)
    assert [r[0] for r in got] == [r[0] for r in rows[: len(got)]]
    if got:
        cut = got[-1][0]
        before = sorted((r for r in rows if r[0] < cut), key=repr)
        assert sorted((r for r in got if r[0] < cut), key=repr) == before
        assert all(r in rows for r in got)


def test_export_has_one_valid_line_per_triple(spark, base):
    lines = [r.line for r in graph.export_graph_ntriples(spark, base).collect()]
    assert len(lines) == len(set(lines)) == graph.graph_size(spark, base).first().triples
    bad = [line for line in lines if not LINE.match(line)]
    assert not bad, bad[:3]
