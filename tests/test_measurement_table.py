"""The stored measurement table and episodes, on small invented rows."""

from datetime import datetime, timedelta
from glob import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fjordgraph.plans.climate import episodes
from fjordgraph.plans.measurements import correct_measurements, measurement_table, store_measurements
from fjordgraph.sources.store import list_dirs
from fjordgraph.sources.tables import MEASUREMENTS_SCHEMA

from .conftest import assert_same_bag, spark_rows


def t(day, hour=0):
    return datetime(2026, 3, day, hour)


def test_a_delivery_replaces_its_station_days_only(spark, tmp_path):
    rows = [("A", t(1), 1.0, None, None), ("A", t(1, 5), 1.5, None, None), ("A", t(2), 2.0, None, None), ("B", t(1), 3.0, 1.0, 1.0), ("B", t(1), 3.0, 1.0, 1.0)]
    table = measurement_table(spark, str(tmp_path / "table"))
    store_measurements(table, spark.createDataFrame(rows, MEASUREMENTS_SCHEMA))
    delivery = spark.createDataFrame([("A", t(1, 7), 9.0, None, None), ("C", t(3), 4.0, None, None)], MEASUREMENTS_SCHEMA)
    expected = [rows[2], *rows[3:], ("A", t(1, 7), 9.0, None, None), ("C", t(3), 4.0, None, None)]
    for _ in range(2):
        assert correct_measurements(table, delivery)
        assert_same_bag(spark_rows(table.read()), expected)
    folders = list_dirs(spark, table.path)
    assert not correct_measurements(table, delivery.limit(0)) and list_dirs(spark, table.path) == folders
    assert list_dirs(spark, f"{table.path}/{folders[1]}") == ["_part=2026-03-01", "_part=2026-03-03"]


def test_one_station_touches_few_files_of_a_day(spark, tmp_path):
    rows = spark.range(40_000).select(
        F.format_string("S%03d", F.col("id") % 200).alias("station_id"), F.lit(t(1)).cast("timestamp_ntz").alias("timestamp"),
        F.lit(1.0).alias("temperature"), F.lit(None).cast("double").alias("wind_speed"), F.lit(None).cast("double").alias("precipitation"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = measurement_table(spark, str(tmp_path / "table"))
        store_measurements(table, rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    groups = []
    for path in glob(f"{tmp_path}/table/**/*.parquet", recursive=True):
        meta = pq.ParquetFile(path).metadata
        groups += [meta.row_group(i).column(0).statistics for i in range(meta.num_row_groups)]
    assert len(groups) >= 6 and sum(g.min <= "S077" <= g.max for g in groups) <= 2


def test_episodes_join_across_days_and_end_after_a_pause(spark):
    points = [("p", "a", t(1, 20), 15.0), ("p", "b", t(1, 23), 14.0), ("p", "a", t(2, 2), 20.0), ("p", "a", t(2, 6), 16.0), ("p", "a", t(2, 6), 16.0),
              ("p", "c", t(4, 6), 17.0), ("q", "d", t(2, 3), 18.0)]
    found = episodes(spark.createDataFrame(points, "place string, station_id string, ts timestamp_ntz, value double"), timedelta(hours=3))
    assert_same_bag(spark_rows(found), [
        ("p", t(1, 20), t(2, 2), 20.0, 2), ("p", t(2, 6), t(2, 6), 16.0, 1), ("p", t(4, 6), t(4, 6), 17.0, 1), ("q", t(2, 3), t(2, 3), 18.0, 1)])
