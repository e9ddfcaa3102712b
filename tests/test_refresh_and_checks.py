"""Graph refreshes, conformance, outages and forecast errors on small invented tables."""

import re
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from fjordgraph.functions.terms import TRIPLE_DDL
from fjordgraph.operators.asset_graph import asset_graph
from fjordgraph.operators.conformance import declared_classes, nonconforming_edges
from fjordgraph.operators.forecasts import forecast_errors, temperature_forecasts
from fjordgraph.operators.gaps import series_gaps
from fjordgraph.operators.series import SeriesTable
from fjordgraph.plans.graph import graph_table, refresh_graph
from fjordgraph.sources.store import list_dirs
from fjordgraph.sources.tables import MEASURANDS_SCHEMA, STATIONS_SCHEMA
from fjordgraph.vocabulary import RDF_TYPE, RDFS_LABEL, Namespace

from .conftest import assert_same_bag, spark_rows
from .fixtures import MEASURANDS, STATIONS

NS = Namespace()


def test_refreshing_takes_out_what_no_station_supports(spark, tmp_path):
    table, measurands = str(tmp_path / "graph"), spark.createDataFrame(MEASURANDS, MEASURANDS_SCHEMA)

    def refresh(stations, name):
        frame = spark.createDataFrame(stations, STATIONS_SCHEMA)
        changes = spark_rows(refresh_graph(spark, table, str(tmp_path / name), frame, measurands))
        assert_same_bag(spark_rows(graph_table(spark, table).read()), spark_rows(asset_graph(frame, measurands, expand="inline").triples))
        return changes

    assert {c[0] for c in refresh(STATIONS, "all")} == {"add"}
    # W1 leaves; its municipality and type live on in W2. W3's municipality has no other station.
    without = refresh([*STATIONS[1:], STATIONS[1]], "one gone")
    assert {c[0] for c in without} == {"remove"} and {c[1] for c in without} == {f"{NS.ns}W1"} | {
        f"{NS.ns}{prefix}W1_sensor_{m[0]}" for prefix in ("", "ts/") for m in MEASURANDS}
    folders = list_dirs(spark, table)
    assert refresh(STATIONS[1:], "again") == [] and list_dirs(spark, table) == folders
    moved = refresh([STATIONS[1], (*STATIONS[2][:2], "Nyby", *STATIONS[2][3:]), *STATIONS[3:]], "moved")
    assert sorted((c[0], c[1], c[2]) for c in moved) == [
        ("add", f"{NS.ns}W3", NS.municipality), ("add", f"{NS.municipality_prefix}Nyby", RDFS_LABEL),
        ("remove", f"{NS.ns}W3", NS.municipality), ("remove", f"{NS.municipality_prefix}Fjellby", RDFS_LABEL)]
    # no station is valid any more, so predicates lose all their triples
    refresh([(*STATIONS[0][:1], *[None] * 7)], "none valid")
    assert graph_table(spark, table).read().where(F.col("p") == NS.latitude).isEmpty()


def test_edges_without_the_declared_class_are_listed(spark):
    iri = lambda s, p, o: (s, p, "iri", o, None, None, None)
    triples = [
        iri("s1", RDF_TYPE, NS.weather_station), iri("n1", RDF_TYPE, NS.sensor_class), iri("s1", NS.has_sensor, "n1"),
        iri("s1", NS.has_sensor, "n2"), iri("s1", NS.municipality, "m"), ("s2", NS.latitude, "double", None, None, 1.0, None),
        ("s1", NS.latitude, "double", None, None, 2.0, None), iri("n1", NS.has_timeseries, "t"), iri("t", RDF_TYPE, NS.series_term("Timeseries")),
        iri("x", NS.term("other"), "y"),
    ]
    found = nonconforming_edges(spark.createDataFrame(triples, TRIPLE_DDL), declared_classes(NS))
    assert_same_bag(spark_rows(found), [
        ("s1", NS.has_sensor, "n2", "object", NS.sensor_class), ("s1", NS.municipality, "m", "object", NS.term("Municipality")),
        ("s2", NS.latitude, None, "subject", NS.weather_station)])


def test_gaps_across_days_and_columns(spark):
    t = lambda day, hour, minute=0: datetime(2026, 3, day, hour, minute)
    rows = [("A", t(1, 0), 1.0, None), ("A", t(1, 1), None, 2.0), ("A", t(1, 2), 1.0, 2.0), ("A", t(1, 2), 7.0, None),
            ("A", t(5, 3), 1.0, None), ("A", t(5, 4), 1.0, None), ("A", t(5, 5, 1), 1.0, None), ("B", t(1, 0), 1.0, 1.0)]
    table = spark.createDataFrame(rows[::-1] + rows[:3], "station_id string, timestamp timestamp_ntz, x double, y double")
    found = series_gaps(SeriesTable(table, ("x", "y")), timedelta(hours=1))
    assert_same_bag(spark_rows(found), [("A", "x", t(1, 0), t(1, 2)), ("A", "x", t(1, 2), t(5, 3)), ("A", "x", t(5, 4), t(5, 5, 1))])


def test_gaps_of_a_hot_station_are_sought_in_many_tasks(spark):
    spread = spark.range(40_000).selectExpr("'hot' AS station_id", "timestamp_ntz'2026-01-01' + make_dt_interval(0, 0, id * 5) AS timestamp", "1.0 AS x")
    plan = series_gaps(SeriesTable(spread, ("x",)), timedelta(hours=1))
    plan.collect()
    shuffles = re.findall(r"hashpartitioning\(([^)]*)\)", plan._jdf.queryExecution().executedPlan().toString())
    # only the first and last time of each day are brought together by station alone
    assert any("day#" in keys for keys in shuffles)
    assert plan.isEmpty()


def test_forecast_errors_match_a_plain_loop(spark):
    t = lambda hour, micro=0: datetime(2026, 3, 1, hour, 0, 0, micro)
    steps = [("A", t(2, 5), 0, t(2), 4.0), ("A", t(2, 5), 1, t(3), 1.0), ("A", t(2, 5), 2, t(5), None), ("A", t(1), 0, t(3), 2.0), ("C", t(1), 0, t(3), 2.0)]
    measured = [("A", t(2), 3.0), ("A", t(3), 1.0), ("A", t(3), 2.5), ("A", t(5), 1.0)]
    frame = spark.createDataFrame(steps + steps[:2], "station_id string, fetched_at timestamp_ntz, step int, timestamp timestamp_ntz, temperature double")
    values = spark.createDataFrame(measured, "station_id string, timestamp timestamp_ntz, measured double")
    pairs = {}
    for station, fetched, _, at, value in steps:
        for other, when, real in measured:
            if (station, at) == (other, when) and value is not None:
                pairs.setdefault((at - fetched) // timedelta(hours=1), []).append(value - real)
    assert_same_bag(spark_rows(forecast_errors(temperature_forecasts(frame), values)), [
        (lead, len(e), sum(map(abs, e)) / len(e), (sum(x * x for x in e) / len(e)) ** 0.5, sum(x > 0 for x in e)) for lead, e in pairs.items()])
    assert set(pairs) == {-1, 0, 2}
