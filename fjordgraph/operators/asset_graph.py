"""The stored asset graph of stations, municipalities, types, measurands, sensors and series links.

Everything is a DataFrame transformation of the station register and the
measurand lookup. The lookup names columns of the wide measurement table, so it
is bounded by that table's width; it is read once to build per-measurand
expressions, which replaces a cross join of stations and measurands by a
JVM-side ``inline`` of literal structs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.terms import TRIPLE_COLUMNS, mint_iri, title_case, triple_struct, year_text
from ..vocabulary import RDF_TYPE, RDFS_LABEL, SENSOR_INFIX, Namespace
from .templates import Iri, Param, Statement, Template, map_template, map_triples, template_structs, union_all


@dataclass(frozen=True)
class Measurand:
    name: str
    iri: str
    label: str
    unit: str


def collect_measurands(measurands: DataFrame) -> tuple[Measurand, ...]:
    """Read the measurand lookup; each row names a column of the wide measurement table."""
    rows = measurands.select("name", "iri", "label", "unit").where(F.col("name").isNotNull()).collect()
    found = {Measurand(r["name"], r["iri"], r["label"], r["unit"]) for r in rows}
    names = [m.name for m in found]
    if len(set(names)) != len(names):
        raise ValueError("measurand names repeat with different attributes")
    return tuple(sorted(found, key=lambda m: m.name))


def station_template(ns: Namespace) -> Template:
    """A station row gives eight triples; every argument is required."""
    return Template(
        name=ns.term("tpl/Station"),
        params=(
            Param("station_uri", "iri", nonblank=True),
            Param("name", "string"),
            Param("municipality", "iri"),
            Param("latitude", "double"),
            Param("longitude", "double"),
            Param("station_type", "iri"),
            Param("elevation_m", "long"),
            Param("installed_year", "gYear"),
        ),
        statements=(
            Statement("station_uri", RDF_TYPE, Iri(ns.weather_station)),
            Statement("station_uri", RDFS_LABEL, "name"),
            Statement("station_uri", ns.municipality, "municipality"),
            Statement("station_uri", ns.latitude, "latitude"),
            Statement("station_uri", ns.longitude, "longitude"),
            Statement("station_uri", ns.station_type, "station_type"),
            Statement("station_uri", ns.elevation, "elevation_m"),
            Statement("station_uri", ns.installed_year, "installed_year"),
        ),
    )


def sensor_template(ns: Namespace) -> Template:
    """A sensor gives four triples, including the edge and its inverse."""
    return Template(
        name=ns.term("tpl/Sensor"),
        params=(
            Param("station_uri", "iri"),
            Param("sensor_uri", "iri", nonblank=True),
            Param("measurand", "iri"),
        ),
        statements=(
            Statement("sensor_uri", RDF_TYPE, Iri(ns.sensor_class)),
            Statement("sensor_uri", ns.measurand, "measurand"),
            Statement("sensor_uri", ns.installed_at, "station_uri"),
            Statement("station_uri", ns.has_sensor, "sensor_uri"),
        ),
    )


def station_args(ns: Namespace) -> dict[str, Column]:
    """Bind the station template to the register's columns."""
    return {
        "station_uri": mint_iri(ns.ns, F.col("station_id")),
        "name": F.col("name"),
        "municipality": municipality_iri(ns, F.col("municipality")),
        "latitude": F.col("latitude"),
        "longitude": F.col("longitude"),
        "station_type": station_type_iri(ns, F.col("station_type")),
        "elevation_m": F.col("elevation_m"),
        "installed_year": year_text(F.col("installed_year")),
    }


def municipality_iri(ns: Namespace, municipality: Column) -> Column:
    return mint_iri(ns.municipality_prefix, municipality)


def station_type_iri(ns: Namespace, station_type: Column) -> Column:
    return mint_iri(ns.station_type_prefix, title_case(station_type))


def _measurand_structs(vocab: tuple[Measurand, ...]) -> Column:
    if not vocab:
        raise ValueError("no measurands")
    return F.array(
        *[F.struct(F.lit(m.name).alias("m_name"), F.lit(m.iri).alias("m_iri")) for m in vocab]
    )


def sensor_rows(stations: DataFrame, vocab: tuple[Measurand, ...], ns: Namespace) -> DataFrame:
    """One row per station row and measurand, with the sensor and series link columns.

    Not de-duplicated: repeated station rows repeat their sensors.
    """
    return stations.select(F.col("station_id"), F.inline(_measurand_structs(vocab))).select(
        *_link_columns(ns, F.col("station_id"), F.col("m_name"), F.col("m_iri"))
    )


def _link_columns(ns: Namespace, station_id: Column, name: Column, iri: Column) -> list[Column]:
    external_id = F.concat(station_id, F.lit(SENSOR_INFIX), name)
    return [
        mint_iri(ns.ns, station_id).alias("station"),
        mint_iri(ns.ns, external_id).alias("sensor"),
        mint_iri(ns.ns, iri).alias("measurand"),
        mint_iri(ns.series_prefix, external_id).alias("series"),
        external_id.alias("external_id"),
        name.alias("resource"),
    ]


def series_links(stations: DataFrame, vocab: tuple[Measurand, ...], ns: Namespace) -> DataFrame:
    """One row per distinct station id and measurand: sensor, series node, external id, resource."""
    ids = stations.select("station_id").where(F.col("station_id").isNotNull()).distinct()
    return sensor_rows(ids, vocab, ns)


def measurand_triples(measurands: DataFrame, ns: Namespace) -> DataFrame:
    """Type, label and unit triples of each measurand."""
    node = mint_iri(ns.ns, F.col("iri"))
    return union_all(
        [
            map_triples(measurands, node, RDF_TYPE, "iri", F.lit(ns.measurand_class)),
            map_triples(measurands, node, RDFS_LABEL, "string", F.col("label")),
            map_triples(measurands, node, ns.has_unit, "string", F.col("unit")),
        ]
    )


def _link_statements(ns: Namespace) -> list[tuple[str, str, str, str]]:
    return [
        ("sensor", ns.has_timeseries, "iri", "series"),
        ("series", ns.has_external_id, "string", "external_id"),
        ("series", ns.has_resource, "string", "resource"),
    ]


@dataclass(frozen=True)
class Graph:
    """A triples DataFrame, the object kind of each predicate and, if stored, the property table."""

    triples: DataFrame
    kinds: dict[str, str] = field(default_factory=dict)
    properties: DataFrame | None = None


def predicate_kinds(ns: Namespace) -> dict[str, str]:
    kinds: dict[str, str] = {RDF_TYPE: "iri", RDFS_LABEL: "string", ns.has_unit: "string"}
    kinds.update(station_template(ns).predicate_kinds())
    kinds.update(sensor_template(ns).predicate_kinds())
    kinds.update({p: k for _, p, k, _ in _link_statements(ns)})
    kinds[RDF_TYPE] = "iri"
    return kinds


def asset_graph(
    stations: DataFrame,
    measurands: DataFrame,
    ns: Namespace | None = None,
    vocab: tuple[Measurand, ...] | None = None,
    expand: str = "union",
) -> Graph:
    """The stored graph as a set of triples.

    ``expand="union"`` keeps one branch per statement so that matching a
    pattern plans only the branches of its predicate. ``expand="inline"``
    emits all triples of a station row in one projection, for writing.
    """
    ns = ns or Namespace()
    vocab = vocab if vocab is not None else collect_measurands(measurands)
    if expand == "union":
        return lazy_asset_graph(stations, measurands, ns, vocab)
    if expand != "inline":
        raise ValueError("expand must be 'union' or 'inline'")
    s_tpl, n_tpl = station_template(ns), sensor_template(ns)
    muni = municipality_iri(ns, F.col("municipality"))
    stype = station_type_iri(ns, F.col("station_type"))
    station = mint_iri(ns.ns, F.col("station_id"))
    link_structs = []
    for m in vocab:
        external_id = F.concat(F.col("station_id"), F.lit(SENSOR_INFIX + m.name))
        sensor = mint_iri(ns.ns, external_id)
        series = mint_iri(ns.series_prefix, external_id)
        link_structs += template_structs(
            n_tpl, {"station_uri": station, "sensor_uri": sensor, "measurand": F.lit(ns.term(m.iri))}
        )
        link_structs += [
            F.when(sensor.isNotNull(), triple_struct(sensor, ns.has_timeseries, "iri", series)),
            F.when(series.isNotNull(), triple_struct(series, ns.has_external_id, "string", external_id)),
            F.when(series.isNotNull(), triple_struct(series, ns.has_resource, "string", F.lit(m.name))),
        ]
    structs = template_structs(s_tpl, station_args(ns)) + link_structs
    # Registrations of one station are copies, so without repeated rows its triples are a set already. Only
    # labels are shared by stations, and they are few once repeats are gone.
    station_part = stations.distinct().select(F.inline(F.filter(F.array(*structs), lambda t: t.isNotNull()))).select(
        *TRIPLE_COLUMNS
    )
    labels = [
        map_triples(stations.select(name).distinct(), node, RDFS_LABEL, "string", F.col(name))
        for name, node in (("municipality", muni), ("station_type", stype))
    ]
    triples = union_all([station_part, *labels, measurand_triples(measurands.distinct(), ns)])
    return Graph(triples, predicate_kinds(ns))


def vocabulary_triples(spark, vocab: tuple[Measurand, ...], ns: Namespace) -> DataFrame:
    """Type, label and unit triples of the collected measurand lookup, as a local relation."""
    rows = set()
    for m in vocab:
        node = ns.term(m.iri)
        rows.add((node, RDF_TYPE, "iri", ns.measurand_class))
        rows.add((node, RDFS_LABEL, "string", m.label))
        rows.add((node, ns.has_unit, "string", m.unit))
    return spark.createDataFrame(
        sorted(rows), "s string, p string, o_type string, o_str string"
    ).select(
        "s", "p", "o_type", "o_str",
        F.lit(None).cast("bigint").alias("o_long"),
        F.lit(None).cast("double").alias("o_double"),
        F.lit(None).cast("timestamp_ntz").alias("o_ts"),
    )


def lazy_asset_graph(
    stations: DataFrame, measurands: DataFrame, ns: Namespace, vocab: tuple[Measurand, ...]
) -> Graph:
    """The graph as a union of one branch per statement, for matching.

    Repeats are removed once, at the register: the register's exact repeats
    go in one ``distinct`` (a single exchange, which Spark reuses across every
    pattern of a query), and since repeated registrations of a station are
    copies, station, sensor and link triples are then unique per station and
    need no further de-duplication. Only the label branches, which many
    stations share, are de-duplicated, and only when a pattern reads them.
    The measurand triples come from the collected lookup.
    """
    register = stations.distinct()
    s_tpl, n_tpl = station_template(ns), sensor_template(ns)
    muni = municipality_iri(ns, F.col("municipality"))
    stype = station_type_iri(ns, F.col("station_type"))
    munis = register.select("municipality").where(F.col("municipality").isNotNull()).distinct()
    types = register.select("station_type").where(F.col("station_type").isNotNull()).distinct()
    links = sensor_rows(register, vocab, ns)
    branches = [
        map_template(register, s_tpl, station_args(ns), expand="union"),
        map_triples(munis, muni, RDFS_LABEL, "string", F.col("municipality")),
        map_triples(types, stype, RDFS_LABEL, "string", F.col("station_type")),
        map_template(
            links,
            n_tpl,
            {"station_uri": F.col("station"), "sensor_uri": F.col("sensor"), "measurand": F.col("measurand")},
            expand="union",
        ),
    ]
    branches += [map_triples(links, F.col(s), p, k, F.col(o)) for s, p, k, o in _link_statements(ns)]
    branches.append(vocabulary_triples(stations.sparkSession, vocab, ns))
    return Graph(union_all(branches), predicate_kinds(ns))
