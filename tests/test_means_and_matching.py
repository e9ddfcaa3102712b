from datetime import datetime, timedelta

import pytest

from fjordgraph.plans import federated, graph
from fjordgraph.plans.profile import _rounded, temperature_groups

from .conftest import assert_same_bag, spark_rows


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_a_tied_mean_rounds_away_from_zero(spark, parts):
    start = datetime(2026, 3, 1)
    values = {"tie": [4.4, 4.5] * 10, "below": [-4.4, -4.5] * 3, "nan": [float("nan"), 1.0], "plain": [0.1, 0.2, 0.3]}
    rows = [(s, start + timedelta(hours=i), v) for s, vs in values.items() for i, v in enumerate(vs)]
    frame = spark.createDataFrame(rows, "station_id string, timestamp timestamp_ntz, temperature double").repartition(parts)
    means = {r["station_id"]: r["avg_temp"] for r in _rounded(temperature_groups(frame)).collect()}
    assert (means["tie"], means["below"], means["plain"]) == (4.5, -4.5, 0.2)
    assert means["nan"] != means["nan"]


@pytest.mark.parametrize("job", [graph.sensor_overview, federated.federated_station_stats])
def test_each_pattern_is_scanned_once_whatever_may_be_broadcast(spark, sf0001, job):
    usual = spark_rows(job(spark, sf0001))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = job(spark, sf0001)
        scans = df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")
        assert scans <= 14
        assert_same_bag(spark_rows(df), usual)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
