"""Hand-computed answers on the invented fixture."""

import pytest

from fjordgraph.plans import federated, graph

from .fixtures import write_tables


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("tiny")))


def test_graph_size_follows_the_triple_formula(spark, tiny):
    # 8 per station, one label per municipality and type, 3 per measurand, 7 per sensor
    row = graph.graph_size(spark, tiny).collect()[0]
    assert (row.triples, row.stations, row.sensors) == (8 * 5 + 4 + 3 + 3 * 3 + 7 * 5 * 3, 5, 15)
    assert row.triples == 161


def test_sensor_overview_lists_every_sensor_sorted(spark, tiny):
    rows = graph.sensor_overview(spark, tiny).collect()
    assert len(rows) == 15
    keys = [(r.name, r.measurand_name) for r in rows]
    assert keys == sorted(keys)
    assert rows[0].name == "Høgda" and rows[-1].name == "Ytre"


def test_coastal_stations_northernmost_first(spark, tiny):
    rows = graph.coastal_stations_by_latitude(spark, tiny).collect()
    assert [r.name for r in rows] == ["Nordkai", "Ytre", "Sørkai"]


def test_flagship_keeps_repeated_rows_and_sorts_coldest_first(spark, tiny):
    rows = [tuple(r) for r in federated.federated_station_stats(spark, tiny).collect()]
    assert rows == [("Nordkai", "Ålvik", -2.0, -4.0, 0.0), ("Sørkai", "Ålvik", 5.0, 3.0, 6.0)]


def test_latitude_filter_is_strict(spark, tiny):
    rows = federated.federated_filtered_avg(spark, tiny, min_latitude=64.0).collect()
    assert [(r.name, r.avg_temp) for r in rows] == [("Nordkai", -2.0)]


def test_stations_sharing_labels_merge_and_weigh_points(spark, tmp_path):
    # two invented stations with the same name and municipality, unequal point counts
    st = [("A1", "Kai", "By", 60.0, 5.0, "coastal", 1, 1900), ("A2", "Kai", "By", 61.0, 6.0, "Coastal", 2, 1901)]
    ms = [("A1", _ts(0), 1.0, None, None), ("A2", _ts(0), 4.0, None, None), ("A2", _ts(1), 4.0, None, None)]
    base = write_tables(spark, str(tmp_path / "t"), stations=st, measurements=ms)
    rows = [tuple(r) for r in federated.federated_station_stats(spark, base).collect()]
    assert rows == [("Kai", "By", 3.0, 1.0, 4.0)]


def test_missing_argument_gives_no_station_triples(spark, tmp_path):
    st = [("B1", None, "By", 60.0, 5.0, "coastal", 1, 1900), ("B2", "Ok", "By", 60.0, 5.0, None, 1, 1900),
          ("B3", "", "By", 60.0, 5.0, "coastal", 1, 1900)]
    base = write_tables(spark, str(tmp_path / "t"), stations=st, measurements=[])
    rejected = {(r.station_id, r.reason) for r in graph.rejected_station_rows(spark, base).collect()}
    assert rejected == {("B1", "missing name"), ("B2", "missing station_type")}
    row = graph.graph_size(spark, base).collect()[0]
    assert row.stations == 1 and row.sensors == 9


def _ts(h):
    from datetime import datetime

    return datetime(2024, 1, 1, h)
