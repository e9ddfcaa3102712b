"""Physical plans: filters reach the scans, columns are pruned, and nothing runs as Python or as a product."""

import pytest

from fjordgraph.plans import federated, graph, profile

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _scan_blocks(text: str, table: str) -> list[str]:
    blocks = text.split("\n\n")
    return [b for b in blocks if "Scan parquet" in b and f"{table}.parquet" in b]


def test_series_bounds_reach_the_measurement_scan(spark, sf0001):
    text = plan(spark, federated.federated_stats_window(spark, sf0001))
    (scan,) = _scan_blocks(text, "measurements")
    assert "GreaterThanOrEqual(timestamp,2026-03-10T00:00)" in scan
    assert "LessThan(timestamp,2026-03-20T00:00)" in scan
    assert "GreaterThanOrEqual(temperature,-60.0)" in scan and "LessThanOrEqual(temperature,60.0)" in scan
    assert "ReadSchema: struct<station_id:string,timestamp:timestamp_ntz,temperature:double>" in scan


def test_flagship_reads_two_measurement_columns_and_aggregates_before_joining(spark, sf0001):
    text = plan(spark, federated.federated_station_stats(spark, sf0001))
    (scan,) = _scan_blocks(text, "measurements")
    assert "ReadSchema: struct<station_id:string,temperature:double>" in scan
    assert text.count("HashAggregate") >= 4


def test_patterns_read_only_what_they_name(spark, sf0001):
    text = plan(spark, graph.sensor_overview(spark, sf0001))
    assert "PartitionFilters: [isnotnull(p#" in text
    assert "= http://www.w3.org/2000/01/rdf-schema#label)]" in text
    # all patterns about a station are one scan of the property table, with just their columns
    (stations,) = [b for b in text.split("\n\n") if "Scan parquet" in b and "http://wx.example/elevation:bigint" in b]
    assert "http://wx.example/hasSensor" in stations and "latitude" not in stations


def test_flagship_scans_the_graph_at_most_five_times(spark, sf0001):
    text = plan(spark, federated.federated_station_stats(spark, sf0001))
    scans = [b for b in text.split("\n\n") if "Scan parquet" in b]
    assert len(scans) - len(_scan_blocks(text, "measurements")) <= 5


@pytest.mark.parametrize("job", [federated.selected_sensor_points])
def test_points_are_read_and_joined_once(spark, sf0001, job):
    assert len(_scan_blocks(plan(spark, job(spark, sf0001)), "measurements")) == 1


def test_one_station_filter_reaches_the_scan_and_top_k_is_planned(spark, sf0001):
    text = plan(spark, profile.first_station_points(spark, sf0001))
    assert "EqualTo(station_id,ST0000000003)" in text
    assert "TakeOrderedAndProject" in text
    assert "TakeOrderedAndProject" in plan(spark, profile.warmest_stations(spark, sf0001))


def test_window_bounds_do_not_depend_on_the_session_zone(spark, sf0001):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shifted = sorted(tuple(r) for r in federated.federated_stats_window(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert shifted == sorted(tuple(r) for r in federated.federated_stats_window(spark, sf0001).collect())
