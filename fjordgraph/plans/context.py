"""Shared loading for the jobs: the register, the measurand lookup, the graph and the series."""

from __future__ import annotations

import hashlib
import uuid

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..functions.terms import TRIPLE_COLUMNS, TRIPLE_DDL
from ..operators.asset_graph import Graph, Measurand, asset_graph, collect_measurands, predicate_kinds
from ..operators.properties import property_table
from ..operators.series import SeriesTable
from ..sources import tables
from ..sources.store import files_fingerprint, first_complete, path_exists, shared_dir
from ..vocabulary import Namespace


@dataclass(frozen=True)
class WeatherContext:
    ns: Namespace
    stations: DataFrame
    measurands: DataFrame
    vocab: tuple[Measurand, ...]
    graph: Graph
    base_dir: str
    spark: SparkSession

    def measurand(self, name: str) -> Measurand:
        for m in self.vocab:
            if m.name == name:
                return m
        raise KeyError(f"no measurand named {name!r}")

    def measurements(self) -> DataFrame:
        return tables.measurements(self.spark, self.base_dir)

    def series(self, table: DataFrame | None = None) -> SeriesTable:
        table = table if table is not None else self.measurements()
        return SeriesTable(table, tuple(m.name for m in self.vocab))


PROPERTIES = "_properties"


def stored_graph(spark: SparkSession, path: str, ns: Namespace) -> Graph:
    """A graph written by :func:`store_graph`, partitioned by predicate, with its property table if it has one."""
    df = spark.read.schema(TRIPLE_DDL).parquet(path).select(*TRIPLE_COLUMNS)
    beside = path + PROPERTIES
    return Graph(df, predicate_kinds(ns), spark.read.parquet(beside) if path_exists(spark, f"{beside}/_SUCCESS") else None)


def store_graph(graph: Graph, path: str) -> None:
    """Write a graph as Parquet partitioned by predicate (vertical partitioning).

    A pattern's filter on ``p`` then reads only that predicate's folder.
    """
    graph.triples.select(*TRIPLE_COLUMNS).write.mode("errorifexists").partitionBy("p").parquet(path)


def build_stored_graph(stations: DataFrame, measurands: DataFrame, ns: Namespace, vocab: tuple[Measurand, ...], path: str) -> Graph:
    """Build the graph of a register and lookup in the new folder ``path``, with its property table beside it."""
    store_graph(asset_graph(stations, measurands, ns, vocab, expand="inline"), path)
    built = stored_graph(stations.sparkSession, path, ns)
    property_table(built.triples, built.kinds).write.parquet(path + PROPERTIES)
    return stored_graph(stations.sparkSession, path, ns)


def load_context(
    spark: SparkSession, base_dir: str, ns: Namespace | None = None, graph_path: str | None = None
) -> WeatherContext:
    """Tables, measurand lookup and graph for one job.

    With ``graph_path`` the job matches over that stored graph, reading only
    the predicate partitions its patterns name. Otherwise the graph is first
    built from the register in one pass (one de-duplicating shuffle) and
    stored in a new run folder under the shared folder, with a property table
    that answers all patterns about one subject in one scan.
    """
    ns = ns or Namespace()
    st = tables.stations(spark, base_dir)
    ms = tables.measurands(spark, base_dir)
    vocab = collect_measurands(ms)
    if graph_path is None:
        graph_path = materialized_graph(spark, base_dir, ns, st, ms, vocab)
    return WeatherContext(ns, st, ms, vocab, stored_graph(spark, graph_path, ns), base_dir, spark)


# Part of the stored-graph key: bump when the mapping changes what it writes.
GRAPH_LAYOUT = "triples-v2"


def materialized_graph(spark: SparkSession, base_dir: str, ns: Namespace, stations, measurands, vocab) -> str:
    """The stored graph of this register and lookup, built on first use.

    Graphs are kept under the shared folder, keyed by a digest of the input
    files, the namespace and the layout, so jobs over unchanged inputs match
    the graph built once, and any change to the inputs builds a new one.
    Nothing is overwritten: each build lands in its own run folder.
    """
    key = files_fingerprint(
        spark, [tables.table_path(base_dir, "stations"), tables.table_path(base_dir, "measurands")]
    )
    digest = hashlib.sha256(f"{key}|{ns.ns}|{GRAPH_LAYOUT}".encode("utf-8")).hexdigest()[:32]
    parent = f"{shared_dir(spark)}/fjordgraph/graphs/{digest}"
    found = first_complete(spark, parent, "graph")
    if found:
        return found
    path = f"{parent}/{uuid.uuid4().hex[:16]}/graph"
    # This graph never changes, so its properties are stored once beside it.
    build_stored_graph(stations, measurands, ns, vocab, path)
    return path
