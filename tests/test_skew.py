"""A station holding a large share of all rows: salted joins split it, aggregates combine it before the shuffle."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fjordgraph.operators import series
from fjordgraph.operators.gaps import series_gaps
from fjordgraph.operators.series import SeriesTable, data_point_triples, salted, salted_join
from fjordgraph.plans import federated, profile
from fjordgraph.plans.correction import corrected_forecasts
from fjordgraph.plans.outages import filled_outages
from fjordgraph.sources import tables
from fjordgraph.sources.tables import MEASUREMENTS_SCHEMA, STATIONS_SCHEMA

from .conftest import assert_same_bag, spark_rows

HOT = "ST0000000003"

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
}


@pytest.fixture
def skew_session(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)
    spark.conf.set("spark.sql.shuffle.partitions", old["spark.sql.shuffle.partitions"] or "8")


def test_hot_station_is_split_across_tasks_when_points_are_attached(skew_session, sf001, spark):
    df = federated.selected_sensor_points(skew_session, sf001)
    rows = spark_rows(df)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [_series_key" in plan and "_salt" in plan
    hot = [r for r in rows if r[0].endswith(f"{HOT}_sensor_temperature")]
    assert len(hot) > len(rows) / 20
    per_task = (
        df.where(F.col("sensor").endswith(f"{HOT}_sensor_temperature"))
        .withColumn("task", F.spark_partition_id())
        .groupBy("task").count().collect()
    )
    assert len(per_task) >= 8 and max(r["count"] for r in per_task) < len(hot) / 4
    for k in SKEW_CONF:
        spark.conf.unset(k)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_bag(rows, spark_rows(federated.selected_sensor_points(spark, sf001)))


def test_hot_station_reaches_the_shuffle_as_one_partial_row_per_task(spark, sf001):
    df = federated.federated_station_stats(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "partial_count" in plan


def test_large_graphs_are_matched_by_the_same_plan_and_keep_results(spark, sf001):
    from fjordgraph.plans import graph

    small = spark_rows(federated.federated_stats_all_measurands(spark, sf001))
    small_overview = spark_rows(graph.sensor_overview(spark, sf001))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1024")
    try:
        df = federated.federated_stats_all_measurands(spark, sf001)
        rows = spark_rows(df)
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        overview = spark_rows(graph.sensor_overview(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert plan.count("Relation [") <= 14
    assert_same_bag(rows, small)
    assert_same_bag(overview, small_overview)


EVEN = [f"S{i:02}" for i in range(40)]
START = datetime(2026, 3, 1)


def test_only_hot_keys_are_repeated_for_a_salted_join(spark):
    small = spark.createDataFrame([(k, k.lower()) for k in EVEN], "k string, name string")
    big = spark.createDataFrame([(k, i) for k in EVEN for i in range(300 if k == "S07" else 3)], "k string, i int")
    left, right = salted(small, big, "k", ["i"], 8)
    repeated = {r["k"]: r["count"] for r in left.groupBy("k").count().collect()}
    assert repeated.pop("S07") > 4 and set(repeated.values()) == {1}
    assert right.where("k = 'S07'").select("_salt").distinct().count() > 4
    unknown = big.union(spark.createDataFrame([(None, 1), ("other", 2)], big.schema))
    assert_same_bag(spark_rows(salted_join(small, unknown, "k", ["i"], 8, "right")), spark_rows(small.join(unknown, "k", "right")))


def test_stations_with_even_shares_are_not_repeated_to_correct_forecasts(spark, tmp_path):
    # invented forecasts, all one degree too warm
    times = [START + timedelta(hours=h) for h in range(5)]
    forecasts = spark.createDataFrame([(k, START, t, 3.0) for k in EVEN for t in times], "station_id string, fetched_at timestamp_ntz, timestamp timestamp_ntz, temperature double")
    measured = forecasts.select("station_id", "timestamp", F.lit(2.0).alias("measured"))
    stations = spark.createDataFrame([(k, k, "By", 60.0 + i / 10, 5.0, "coastal", i, 1990) for i, k in enumerate(EVEN)], STATIONS_SCHEMA)
    found = corrected_forecasts(forecasts, forecasts, measured, stations, str(tmp_path / "work"))
    assert "_salt" not in found._jdf.queryExecution().toString() and found.count() == len(EVEN) * 5


def test_stations_are_not_repeated_to_store_hourly_values(spark, tmp_path, monkeypatch):
    plans, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **b: (plans.append(self._df._jdf.queryExecution().toString()), write(self, *a, **b)))
    stations = spark.createDataFrame([("A", "A", "By", 60.0, 5.0, "coastal", 1, 1990)], STATIONS_SCHEMA)
    rows = spark.createDataFrame([("A", START + timedelta(hours=h), 1.0, None, None) for h in (0, 2)], MEASUREMENTS_SCHEMA)
    assert filled_outages(rows, stations, str(tmp_path / "work")).count() == 1
    assert plans and "_salt" not in plans[0]


def test_stations_with_even_shares_are_not_repeated_for_data_points(spark):
    links = spark.createDataFrame([(f"urn:{k}", f"{k}_sensor_temperature", "temperature") for k in EVEN], "series string, external_id string, resource string")
    rows = spark.createDataFrame([(k, START + timedelta(hours=h), 1.0) for k in EVEN for h in range(3)], "station_id string, timestamp timestamp_ntz, temperature double")
    triples = data_point_triples(links, SeriesTable(rows, ("temperature",)), F.concat("station_id", F.col("timestamp").cast("string")))
    assert "_salt" not in triples._jdf.queryExecution().toString() and triples.count() == 3 * len(EVEN) * 3


def test_the_links_of_all_stations_are_not_gathered_on_the_driver(spark):
    links = spark.createDataFrame([(f"urn:{k}", f"{k}_sensor_temperature", "temperature") for k in EVEN], "series string, external_id string, resource string")
    rows = spark.createDataFrame([(k, START, 1.0) for k in EVEN], "station_id string, timestamp timestamp_ntz, temperature double")
    triples = data_point_triples(links, SeriesTable(rows, ("temperature",)), F.col("station_id"))
    assert triples.count() == 3 * len(EVEN)
    assert "Broadcast" not in triples._jdf.queryExecution().executedPlan().toString()


def test_distinct_rows_are_dealt_out_before_they_are_compared(spark, sf0001, monkeypatch):
    monkeypatch.setattr(series, "ROWS_PER_TASK", 100)
    found = profile.distinct_measurements(spark, sf0001)
    wanted = tables.measurements(spark, sf0001)
    assert found.rdd.getNumPartitions() >= wanted.count() / 100
    assert_same_bag(spark_rows(found), spark_rows(wanted.groupBy(*wanted.columns).count().drop("count")))


def test_gaps_are_searched_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(series, "ROWS_PER_TASK", 3)
    rows = spark.createDataFrame([(k, START + timedelta(hours=h), 1.0) for k in EVEN for h in (0, 1, 5)], "station_id string, timestamp timestamp_ntz, temperature double")
    found = series_gaps(SeriesTable(rows, ("temperature",)), timedelta(hours=1))
    assert f", {len(EVEN)})" in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.key, r.next_ts - r.last_ts) for r in found.collect()} == {(k, timedelta(hours=4)) for k in EVEN}
