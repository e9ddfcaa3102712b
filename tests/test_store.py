"""Stored graphs keyed by their inputs, numbered snapshots and per-batch logs."""

from pyspark.sql import functions as F

from fjordgraph.plans import graph
from fjordgraph.plans.context import materialized_graph
from fjordgraph.operators.asset_graph import collect_measurands
from fjordgraph.sources import tables
from fjordgraph.sources.snapshots import BatchLog, SnapshotTable
from fjordgraph.sources.tables import STATIONS_SCHEMA
from fjordgraph.vocabulary import Namespace

from .fixtures import write_tables


def _graph_path(spark, base):
    st, ms = tables.stations(spark, base), tables.measurands(spark, base)
    return materialized_graph(spark, base, Namespace(), st, ms, collect_measurands(ms))


def test_unchanged_inputs_reuse_the_stored_graph_and_changed_ones_do_not(spark, tmp_path):
    base = write_tables(spark, str(tmp_path / "t"))
    first = _graph_path(spark, base)
    assert _graph_path(spark, base) == first
    # an invented late registration lands as a new file of the register
    extra = [("W7", "Ny", "Ålvik", 61.0, 5.0, "coastal", 5, 2020)]
    spark.createDataFrame(extra, STATIONS_SCHEMA).write.mode("append").parquet(f"{base}/stations.parquet")
    second = _graph_path(spark, base)
    assert second != first
    assert graph.graph_size(spark, base).first().stations == 6


def test_snapshots_are_numbered_and_never_rewritten(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "snap"), "k int")
    assert table.read() is None and table.read_or_empty().count() == 0
    assert table.write(spark.range(3).select(F.col("id").cast("int").alias("k"))) == 1
    assert table.write(spark.range(5).select(F.col("id").cast("int").alias("k"))) == 2
    assert table.read().count() == 5 and table.read(1).count() == 3
    assert [n for n, _ in table.versions()] == [1, 2]


def test_a_replayed_batch_is_written_once(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), "k bigint")
    assert log.write(spark.range(2).withColumnRenamed("id", "k"), 0) is True
    assert log.write(spark.range(2).withColumnRenamed("id", "k"), 0) is False
    assert log.write(spark.range(3).withColumnRenamed("id", "k"), 1) is True
    assert log.read().count() == 5


def test_an_upsert_rewrites_only_the_days_it_changes(spark, tmp_path):
    from datetime import datetime

    from fjordgraph.plans.ingest import merge_into_newest, newest_table
    from fjordgraph.sources.store import list_dirs

    cols = "station_id string, timestamp timestamp_ntz, temperature double, wind_speed double, precipitation double, fetched_at timestamp_ntz"
    d1, d2 = datetime(2026, 3, 1, 6), datetime(2026, 3, 2, 6)
    old, new = datetime(2026, 2, 28), datetime(2026, 3, 1)
    table = newest_table(spark, str(tmp_path / "newest"))
    first = spark.createDataFrame([("S", d1, 1.0, None, None, old), ("S", d2, 2.0, None, None, old)], cols)
    assert merge_into_newest(table, first) is True
    second = spark.createDataFrame([("S", d2, 5.0, None, None, new), ("S", d1, 0.0, None, None, datetime(2026, 2, 1))], cols)
    assert merge_into_newest(table, second) is True
    (_, newest_folder), = table.versions()[-1:]
    assert list_dirs(spark, newest_folder) == ["_part=2026-03-02"]
    got = sorted((r.timestamp, r.temperature) for r in table.read().collect())
    assert got == [(d1, 1.0), (d2, 5.0)]
    assert merge_into_newest(table, second) is False
