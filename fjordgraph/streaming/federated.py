"""The coastal temperature statistics, kept current while measurement rows land.

Measurement files are read as a stream. Each micro-batch is summed up per
station and added to the totals of the batches before it: one row of
``count, sum, min, max`` per station, so the totals grow with the register,
not with time, and no row is ever dropped as late. They are then joined to the
graph bindings, grouped by name and municipality, and written as the new
result. Totals and results are snapshots numbered by batch, so a replayed
batch counts nothing twice.

The cost per batch follows its rows and the number of stations, never the
number of measurement rows read so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.asset_graph import Graph, collect_measurands
from ..operators.match import Var, match
from ..operators.series import key_from_series_id
from ..plans.context import build_stored_graph
from ..plans.federated import sensor_series_patterns, station_patterns
from ..sources.snapshots import SnapshotTable
from ..sources.store import run_dir
from ..sources.tables import MEASUREMENTS_SCHEMA
from ..vocabulary import RDFS_LABEL, SENSOR_INFIX, Namespace

RESULT_COLUMNS = ("name", "muni_name", "avg_temp", "min_temp", "max_temp")
TOTALS_SCHEMA = "station_id string, points long, total double, lo double, hi double"


def station_bindings(graph: Graph, measurand_iri: str, station_type: str, measurand: str, ns: Namespace) -> DataFrame:
    """Per selected sensor: ``name, muni_name`` and the measurement key of its series, stored once for all batches."""
    spark, folder = graph.triples.sparkSession, run_dir(graph.triples.sparkSession, "station_bindings")
    pats = station_patterns(ns, station_type) + [(Var("muni"), RDFS_LABEL, Var("muni_name"))]
    bindings = match(graph, pats + sensor_series_patterns(ns, ns.term(measurand_iri)))
    key = key_from_series_id(F.col("external_id"), SENSOR_INFIX + measurand)
    found = bindings.where(F.col("resource") == F.lit(measurand)).select("name", "muni_name", key.alias("station_id"))
    found.where(F.col("station_id").isNotNull()).write.parquet(folder)
    return spark.read.parquet(folder)


def station_totals(rows: DataFrame, measurand: str) -> DataFrame:
    """Per station: number, sum, minimum and maximum of the values of ``measurand``."""
    value = F.col(measurand)
    return rows.where(value.isNotNull()).groupBy("station_id").agg(
        F.count(value).alias("points"), F.sum(value).alias("total"), F.min(value).alias("lo"), F.max(value).alias("hi")
    )


def added_totals(before: DataFrame, new: DataFrame) -> DataFrame:
    """Totals per station over the rows of both."""
    return before.unionByName(new).groupBy("station_id").agg(
        F.sum("points").alias("points"), F.sum("total").alias("total"), F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )


def combine(totals: DataFrame, bindings: DataFrame) -> DataFrame:
    """Per-station totals joined to bindings and combined per name and municipality."""
    j = bindings.join(totals, "station_id", "inner")
    return j.groupBy("name", "muni_name").agg(
        (F.sum("total") / F.sum("points")).alias("avg_temp"),
        F.min("lo").alias("min_temp"),
        F.max("hi").alias("max_temp"),
    )


def start_station_stats_stream(
    spark: SparkSession,
    landing_dir: str,
    stations: DataFrame,
    measurands: DataFrame,
    result_dir: str,
    checkpoint_dir: str,
    station_type: str = "Coastal",
    measurand: str = "temperature",
    ns: Namespace | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    graph: Graph | None = None,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once every landed file is read.

    ``graph`` is the stored graph of the register and lookup, if there is one; else it is built first.
    """
    ns = ns or Namespace()
    vocab = collect_measurands(measurands)
    if graph is None:
        graph = build_stored_graph(stations, measurands, ns, vocab, f"{run_dir(spark, 'station_graph')}/graph")
    bindings = station_bindings(graph, next(m.iri for m in vocab if m.name == measurand), station_type, measurand, ns)
    reader = spark.readStream.schema(MEASUREMENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    table = SnapshotTable(spark, result_dir)
    totals = SnapshotTable(spark, f"{result_dir}/totals", TOTALS_SCHEMA)

    def publish(batch: DataFrame, batch_id: int) -> None:
        number = batch_id + 1
        if table.has_version(number):
            return
        if not totals.has_version(number):
            new, before = station_totals(batch, measurand), totals.read(batch_id)
            if before is None and batch_id:
                raise ValueError(f"{totals.path} lacks the totals of the batches before {batch_id}")
            totals.write(new if before is None else added_totals(before, new), number)
        table.write(combine(totals.read(number), bindings), number)

    writer = reader.parquet(landing_dir).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_station_stats(spark: SparkSession, result_dir: str) -> DataFrame:
    """The newest published result, coldest first."""
    df = SnapshotTable(spark, result_dir).read()
    if df is None:
        raise ValueError("no result published yet")
    return df.select(*RESULT_COLUMNS).orderBy(F.col("avg_temp").asc_nulls_last())
