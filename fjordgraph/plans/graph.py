"""Jobs over the stored asset graph: build, extend, export, profile and match it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ntriples import triple_line
from ..functions.terms import TRIPLE_COLUMNS, TRIPLE_DDL
from ..operators.asset_graph import (
    Graph,
    asset_graph,
    collect_measurands,
    series_links as link_rows,
    station_args,
    station_template,
)
from ..operators.conformance import declared_classes, nonconforming_edges
from ..operators.match import Var, match
from ..operators.templates import Iri, rejected_rows
from ..sources import tables
from ..sources.snapshots import PartitionedSnapshots
from ..sources.store import run_dir
from ..vocabulary import RDF_TYPE, RDFS_LABEL, Namespace
from .context import load_context, store_graph, stored_graph
from .sql_parts import NS, RDF_TYPE_IRI, RDFS_LABEL_IRI, VALID_STATIONS_CTE, title_case_sql


def write_graph(triples: DataFrame, path: str) -> None:
    """Store triples as Parquet partitioned by predicate."""
    store_graph(Graph(triples), path)


def read_graph(spark: SparkSession, path: str, ns: Namespace | None = None) -> Graph:
    return stored_graph(spark, path, ns or Namespace())


def station_rejections(stations: DataFrame, ns: Namespace | None = None) -> DataFrame:
    """Distinct station ids with a row that yields no station triples, and the first missing argument.

    The reason names the register column (``missing station_type``); rows of one
    id are copies, so the smallest reason is the reason.
    """
    ns = ns or Namespace()
    rejected = rejected_rows(stations, station_template(ns), station_args(ns), keep=["station_id"])
    reason = F.replace(F.col("reason"), F.lit(" station_uri"), F.lit(" station_id"))
    return (
        rejected.select("station_id", reason.alias("reason"))
        .groupBy("station_id")
        .agg(F.min("reason").alias("reason"))
    )


def rejected_station_rows(spark: SparkSession, base_dir: str, ns: Namespace | None = None) -> DataFrame:
    """Station registrations that give no station triples, with the first missing attribute."""
    return station_rejections(tables.stations(spark, base_dir), ns)


def build_graph(
    spark: SparkSession, stations: DataFrame, measurands: DataFrame, out_dir: str, ns: Namespace | None = None
) -> DataFrame:
    """Write the whole graph of ``stations`` and ``measurands`` to ``out_dir/graph``.

    Also writes the rejected registrations to ``out_dir/rejected_station_rows``.
    Returns the stored triples.
    """
    ns = ns or Namespace()
    graph = asset_graph(stations, measurands, ns, expand="inline")
    write_graph(graph.triples, f"{out_dir}/graph")
    station_rejections(stations, ns).write.mode("errorifexists").parquet(f"{out_dir}/rejected_station_rows")
    return read_graph(spark, f"{out_dir}/graph", ns).triples


def build_asset_graph(spark: SparkSession, base_dir: str, ns: Namespace | None = None) -> DataFrame:
    """The stored graph of stations, municipalities, types, measurands, sensors and series links."""
    out = run_dir(spark, "asset_graph")
    return build_graph(spark, tables.stations(spark, base_dir), tables.measurands(spark, base_dir), out, ns)


def _null_safe_key(left: DataFrame, right: DataFrame):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in TRIPLE_COLUMNS])


def extend_graph(
    spark: SparkSession,
    graph_path: str,
    stations: DataFrame,
    measurands: DataFrame,
    ns: Namespace | None = None,
) -> int:
    """Merge a batch of station registrations into the stored graph at ``graph_path``.

    Only triples the graph lacks are appended, so the result is the set union
    and merging a batch again writes nothing. Returns the number of triples added.
    """
    ns = ns or Namespace()
    existing = read_graph(spark, graph_path, ns).triples
    batch = asset_graph(stations, measurands, ns, expand="inline").triples
    new = batch.join(existing, _null_safe_key(batch, existing), "left_anti").select(*TRIPLE_COLUMNS).persist()
    try:
        added = new.count()
        if added:
            new.write.mode("append").partitionBy("p").parquet(graph_path)
        return added
    finally:
        new.unpersist()


def graph_table(spark: SparkSession, path: str) -> PartitionedSnapshots:
    """A stored graph that triples can be taken out of; a change writes only the predicates it touches."""
    return PartitionedSnapshots(spark, path, TRIPLE_DDL, F.regexp_replace("p", "[^A-Za-z0-9]+", "-"))


def refresh_graph(
    spark: SparkSession, table_dir: str, changes_dir: str, stations: DataFrame, measurands: DataFrame, ns: Namespace | None = None
) -> DataFrame:
    """Bring the ``graph_table`` at ``table_dir`` in line with a register; returns ``change`` and the changed triples.

    ``change`` is ``remove`` for triples that the register no longer supports and ``add`` for new ones. They
    are written to the new folder ``changes_dir``. A triple that several stations give, such as a label,
    stays while one of them does. Old and new triples meet in one aggregation, which also removes repeats.
    Without a change the stored graph stays as it is.
    """
    table = graph_table(spark, table_dir)
    new = asset_graph(stations, measurands, ns, expand="inline").triples
    sides = table.read().withColumn("new", F.lit(False)).union(new.withColumn("new", F.lit(True)))
    seen = sides.groupBy(*TRIPLE_COLUMNS).agg(F.min("new").alias("only_new"), F.max("new").alias("is_new"))
    change = F.when(F.col("only_new"), "add").when(~F.col("is_new"), "remove")
    seen.select(change.alias("change"), *TRIPLE_COLUMNS).where("change IS NOT NULL").write.mode("errorifexists").parquet(changes_dir)
    changes = spark.read.schema(f"change string, {TRIPLE_DDL}").parquet(changes_dir)
    touched = table.partition_values(changes)
    if touched:
        table.write_partitions(new, (table.latest_version() or 0) + 1, touched)
    return changes


def ntriples_lines(triples: DataFrame) -> DataFrame:
    """The N-Triples line of each triple; one column ``line``."""
    return triples.select(triple_line().alias("line"))


def export_ntriples(stations: DataFrame, measurands: DataFrame, out_dir: str, ns: Namespace | None = None) -> str:
    """Write the graph as UTF-8 N-Triples text files in ``out_dir``; returns the folder.

    Repeats go before rows become triples, so the graph itself is never
    shuffled. Each line is a whole statement: any split of the files is valid
    Turtle.
    """
    graph = asset_graph(stations, measurands, ns, expand="inline")
    ntriples_lines(graph.triples).write.mode("errorifexists").text(out_dir)
    return out_dir


def export_graph_ntriples(spark: SparkSession, base_dir: str, ns: Namespace | None = None) -> DataFrame:
    """Export the stored graph as N-Triples lines and read the written lines back."""
    out = run_dir(spark, "ntriples") + "/lines"
    export_ntriples(tables.stations(spark, base_dir), tables.measurands(spark, base_dir), out, ns)
    return spark.read.text(out).select(F.col("value").alias("line"))


def series_links(spark: SparkSession, base_dir: str, ns: Namespace | None = None) -> DataFrame:
    """Sensor, series node, external id and resource for every station id and measurand."""
    ns = ns or Namespace()
    st = tables.stations(spark, base_dir)
    vocab = collect_measurands(tables.measurands(spark, base_dir))
    return link_rows(st, vocab, ns)


def graph_size(spark: SparkSession, base_dir: str, ns: Namespace | None = None, graph_path: str | None = None) -> DataFrame:
    """Triples, stations and sensors of the stored graph, in one pass over it.

    The graph is a set, so each ``(s, a, Class)`` triple is one distinct subject.
    """
    ctx = load_context(spark, base_dir, ns, graph_path)
    ns = ctx.ns
    t = ctx.graph.triples
    is_a = (F.col("p") == F.lit(RDF_TYPE)) & (F.col("o_type") == F.lit("iri"))
    return t.agg(
        F.count(F.lit(1)).alias("triples"),
        F.count(F.when(is_a & (F.col("o_str") == F.lit(ns.weather_station)), 1)).alias("stations"),
        F.count(F.when(is_a & (F.col("o_str") == F.lit(ns.sensor_class)), 1)).alias("sensors"),
    )


def graph_predicate_counts(spark: SparkSession, base_dir: str, ns: Namespace | None = None, graph_path: str | None = None) -> DataFrame:
    """Number of distinct triples of each predicate."""
    ctx = load_context(spark, base_dir, ns, graph_path)
    return ctx.graph.triples.groupBy("p").agg(F.count(F.lit(1)).alias("triples"))


def graph_conformance(spark: SparkSession, base_dir: str, ns: Namespace | None = None, graph_path: str | None = None) -> DataFrame:
    """Edges of the stored graph with an end that lacks the class that the vocabulary declares for it."""
    ctx = load_context(spark, base_dir, ns, graph_path)
    return nonconforming_edges(ctx.graph.triples, declared_classes(ctx.ns))


def sensor_overview(spark: SparkSession, base_dir: str, ns: Namespace | None = None, graph_path: str | None = None) -> DataFrame:
    """Every sensor with its station's name, municipality, type label, elevation, measurand label and unit."""
    ctx = load_context(spark, base_dir, ns, graph_path)
    ns = ctx.ns
    pats = [
        (Var("station"), RDF_TYPE, Iri(ns.weather_station)),
        (Var("station"), RDFS_LABEL, Var("name")),
        (Var("station"), ns.municipality, Var("muni")),
        (Var("station"), ns.station_type, Var("type")),
        (Var("station"), ns.elevation, Var("elevation")),
        (Var("station"), ns.has_sensor, Var("sensor")),
        (Var("muni"), RDFS_LABEL, Var("muni_name")),
        (Var("type"), RDFS_LABEL, Var("type_name")),
        (Var("sensor"), ns.measurand, Var("measurand")),
        (Var("measurand"), RDFS_LABEL, Var("measurand_name")),
        (Var("measurand"), ns.has_unit, Var("unit")),
    ]
    return (
        match(ctx.graph, pats)
        .select("name", "muni_name", "type_name", "elevation", "sensor", "measurand_name", "unit")
        .orderBy(F.col("name").asc_nulls_last(), F.col("measurand_name").asc_nulls_last())
    )


def coastal_stations_by_latitude(
    spark: SparkSession, base_dir: str, station_type: str = "Coastal", ns: Namespace | None = None, graph_path: str | None = None
) -> DataFrame:
    """Stations of one type with municipality and coordinates, northernmost first."""
    ctx = load_context(spark, base_dir, ns, graph_path)
    ns = ctx.ns
    pats = [
        (Var("station"), RDF_TYPE, Iri(ns.weather_station)),
        (Var("station"), ns.station_type, Iri(ns.station_type_prefix + station_type)),
        (Var("station"), RDFS_LABEL, Var("name")),
        (Var("station"), ns.municipality, Var("muni")),
        (Var("station"), ns.latitude, Var("latitude")),
        (Var("station"), ns.longitude, Var("longitude")),
        (Var("muni"), RDFS_LABEL, Var("muni_name")),
    ]
    return (
        match(ctx.graph, pats)
        .select("name", "muni_name", "latitude", "longitude")
        .orderBy(F.col("latitude").desc_nulls_last())
    )


def stations_from_graph(spark: SparkSession, base_dir: str, ns: Namespace | None = None, graph_path: str | None = None) -> DataFrame:
    """Station records read back out of the graph by matching the station pattern."""
    ctx = load_context(spark, base_dir, ns, graph_path)
    ns = ctx.ns
    pats = [
        (Var("station"), RDF_TYPE, Iri(ns.weather_station)),
        (Var("station"), RDFS_LABEL, Var("name")),
        (Var("station"), ns.municipality, Var("municipality")),
        (Var("station"), ns.latitude, Var("latitude")),
        (Var("station"), ns.longitude, Var("longitude")),
        (Var("station"), ns.station_type, Var("station_type")),
        (Var("station"), ns.elevation, Var("elevation")),
        (Var("station"), ns.installed_year, Var("installed_year")),
    ]
    return match(ctx.graph, pats).select(
        "station", "name", "municipality", "latitude", "longitude", "station_type", "elevation", "installed_year"
    )


_T = "NULL::BIGINT AS o_long, NULL::DOUBLE AS o_double, NULL::TIMESTAMP AS o_ts"

ASSET_GRAPH_TRIPLES_SQL = f"""
WITH {VALID_STATIONS_CTE},
ids AS (SELECT DISTINCT station_id FROM stations),
sensors AS (
  SELECT '{NS}' || i.station_id AS station, '{NS}' || i.station_id || '_sensor_' || m.name AS sensor,
         '{NS}' || m.iri AS measurand, '{NS}ts/' || i.station_id || '_sensor_' || m.name AS series,
         i.station_id || '_sensor_' || m.name AS external_id, m.name AS resource
  FROM ids i CROSS JOIN measurands m
)
SELECT DISTINCT s, p, o_type, o_str, o_long, o_double, o_ts FROM (
  SELECT '{NS}' || station_id AS s, '{RDF_TYPE_IRI}' AS p, 'iri' AS o_type, '{NS}WeatherStation' AS o_str, {_T} FROM valid
  UNION ALL SELECT '{NS}' || station_id, '{RDFS_LABEL_IRI}', 'string', name, {_T} FROM valid
  UNION ALL SELECT '{NS}' || station_id, '{NS}municipality', 'iri', '{NS}municipality/' || municipality, {_T} FROM valid
  UNION ALL SELECT '{NS}' || station_id, '{NS}latitude', 'double', NULL, NULL, latitude, NULL FROM valid
  UNION ALL SELECT '{NS}' || station_id, '{NS}longitude', 'double', NULL, NULL, longitude, NULL FROM valid
  UNION ALL SELECT '{NS}' || station_id, '{NS}stationType', 'iri', type_iri, {_T} FROM valid
  UNION ALL SELECT '{NS}' || station_id, '{NS}elevation', 'long', NULL, elevation_m, NULL, NULL FROM valid
  UNION ALL SELECT '{NS}' || station_id, '{NS}installedYear', 'gYear', CAST(installed_year AS VARCHAR), {_T} FROM valid
  UNION ALL SELECT '{NS}municipality/' || municipality, '{RDFS_LABEL_IRI}', 'string', municipality, {_T}
    FROM stations WHERE municipality IS NOT NULL
  UNION ALL SELECT '{NS}StationType' || {title_case_sql('station_type')}, '{RDFS_LABEL_IRI}', 'string', station_type, {_T}
    FROM stations WHERE station_type IS NOT NULL
  UNION ALL SELECT '{NS}' || iri, '{RDF_TYPE_IRI}', 'iri', '{NS}Measurand', {_T} FROM measurands
  UNION ALL SELECT '{NS}' || iri, '{RDFS_LABEL_IRI}', 'string', label, {_T} FROM measurands
  UNION ALL SELECT '{NS}' || iri, '{NS}hasUnit', 'string', unit, {_T} FROM measurands
  UNION ALL SELECT sensor, '{RDF_TYPE_IRI}', 'iri', '{NS}Sensor', {_T} FROM sensors
  UNION ALL SELECT sensor, '{NS}measurand', 'iri', measurand, {_T} FROM sensors
  UNION ALL SELECT sensor, '{NS}installedAt', 'iri', station, {_T} FROM sensors
  UNION ALL SELECT station, '{NS}hasSensor', 'iri', sensor, {_T} FROM sensors
  UNION ALL SELECT sensor, '{NS}ts#hasTimeseries', 'iri', series, {_T} FROM sensors
  UNION ALL SELECT series, '{NS}ts#hasExternalId', 'string', external_id, {_T} FROM sensors
  UNION ALL SELECT series, '{NS}ts#hasResource', 'string', resource, {_T} FROM sensors
)
"""

SERIES_LINKS_SQL = f"""
SELECT '{NS}' || i.station_id AS station, '{NS}' || i.station_id || '_sensor_' || m.name AS sensor,
       '{NS}' || m.iri AS measurand, '{NS}ts/' || i.station_id || '_sensor_' || m.name AS series,
       i.station_id || '_sensor_' || m.name AS external_id, m.name AS resource
FROM (SELECT DISTINCT station_id FROM stations) i CROSS JOIN measurands m
"""

GRAPH_SIZE_SQL = f"""
SELECT COUNT(*) AS triples,
       COUNT(*) FILTER (WHERE p = '{RDF_TYPE_IRI}' AND o_str = '{NS}WeatherStation') AS stations,
       COUNT(*) FILTER (WHERE p = '{RDF_TYPE_IRI}' AND o_str = '{NS}Sensor') AS sensors
FROM ({ASSET_GRAPH_TRIPLES_SQL}) g
"""

PREDICATE_COUNTS_SQL = f"SELECT p, COUNT(*) AS triples FROM ({ASSET_GRAPH_TRIPLES_SQL}) g GROUP BY p"

REJECTED_STATIONS_SQL = """
SELECT station_id, MIN(reason) AS reason FROM (
  SELECT station_id, CASE
    WHEN name IS NULL THEN 'missing name'
    WHEN municipality IS NULL THEN 'missing municipality'
    WHEN latitude IS NULL THEN 'missing latitude'
    WHEN longitude IS NULL THEN 'missing longitude'
    WHEN station_type IS NULL THEN 'missing station_type'
    WHEN elevation_m IS NULL THEN 'missing elevation_m'
    WHEN installed_year IS NULL THEN 'missing installed_year'
  END AS reason
  FROM stations
) r WHERE reason IS NOT NULL GROUP BY station_id
"""

SENSOR_OVERVIEW_SQL = f"""
WITH {VALID_STATIONS_CTE},
types AS (
  SELECT DISTINCT station_type, '{NS}StationType' || {title_case_sql('station_type')} AS type_iri
  FROM stations WHERE station_type IS NOT NULL
)
SELECT v.name, v.municipality AS muni_name, t.station_type AS type_name, v.elevation_m AS elevation,
       '{NS}' || v.station_id || '_sensor_' || m.name AS sensor, m.label AS measurand_name, m.unit
FROM valid v JOIN types t ON v.type_iri = t.type_iri CROSS JOIN measurands m
ORDER BY name, measurand_name
"""

COASTAL_STATIONS_SQL = f"""
WITH {VALID_STATIONS_CTE}
SELECT name, municipality AS muni_name, latitude, longitude FROM valid
WHERE type_iri = '{NS}StationTypeCoastal'
ORDER BY latitude DESC
"""

STATION_RECORDS_SQL = f"""
WITH {VALID_STATIONS_CTE}
SELECT '{NS}' || station_id AS station, name, '{NS}municipality/' || municipality AS municipality,
       latitude, longitude, type_iri AS station_type, elevation_m AS elevation,
       CAST(installed_year AS VARCHAR) AS installed_year
FROM valid
"""

GRAPH_CONFORMANCE_SQL = f"""
WITH graph AS MATERIALIZED ({ASSET_GRAPH_TRIPLES_SQL}),
declared(name, subject_class, object_class) AS (VALUES
  ('hasSensor', 'WeatherStation', 'Sensor'), ('installedAt', 'Sensor', 'WeatherStation'),
  ('municipality', 'WeatherStation', 'Municipality'), ('stationType', 'WeatherStation', 'StationType'),
  ('measurand', 'Sensor', 'Measurand'), ('ts#hasTimeseries', 'Sensor', 'ts#Timeseries'),
  ('latitude', 'WeatherStation', NULL), ('longitude', 'WeatherStation', NULL), ('elevation', 'WeatherStation', NULL),
  ('installedYear', 'WeatherStation', NULL), ('hasUnit', 'Measurand', NULL),
  ('ts#hasExternalId', 'ts#Timeseries', NULL), ('ts#hasResource', 'ts#Timeseries', NULL)),
ends AS (
  SELECT s, p, o_str AS o, 'subject' AS side, s AS node, '{NS}' || subject_class AS missing_class
  FROM graph JOIN declared ON p = '{NS}' || name
  UNION ALL SELECT s, p, o_str, 'object', o_str, '{NS}' || object_class
  FROM graph JOIN declared ON p = '{NS}' || name WHERE object_class IS NOT NULL)
SELECT s, p, o, side, missing_class FROM ends
WHERE NOT EXISTS (SELECT 1 FROM graph t WHERE t.p = '{RDF_TYPE_IRI}' AND t.s = node AND t.o_str = missing_class)
"""
