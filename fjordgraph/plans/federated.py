"""Questions that span the asset graph and the measurement table.

The graph side is a pattern match that yields, per selected sensor, its series
node, external id and resource name. The series side stays in the wide
measurement table: it is aggregated per series before the join (one scan, one
shuffle of per-station partials), then joined to the bindings and combined.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.gaps import series_gaps
from ..operators.match import Var, match
from ..operators.series import Bounds, attach_series, series_partials, series_stats
from ..operators.templates import Iri
from ..vocabulary import RDF_TYPE, RDFS_LABEL, Namespace
from .context import WeatherContext, load_context
from .sql_parts import NS, VALID_STATIONS_CTE

DEFAULT_WINDOW = (datetime(2026, 3, 10), datetime(2026, 3, 20))
DEFAULT_PLAUSIBLE = (-60.0, 60.0)


def station_patterns(ns: Namespace, station_type: str | None) -> list:
    """Valid stations with name and municipality label, optionally of one type."""
    pats = [
        (Var("station"), RDF_TYPE, Iri(ns.weather_station)),
        (Var("station"), RDFS_LABEL, Var("name")),
        (Var("station"), ns.municipality, Var("muni")),
    ]
    if station_type is not None:
        pats.append((Var("station"), ns.station_type, Iri(ns.station_type_prefix + station_type)))
    return pats


def sensor_series_patterns(ns: Namespace, measurand_iri: str | None) -> list:
    """A station's sensors (of one measurand, or any) with their series links."""
    measurand = Iri(measurand_iri) if measurand_iri else Var("measurand")
    return [
        (Var("station"), ns.has_sensor, Var("sensor")),
        (Var("sensor"), ns.measurand, measurand),
        (Var("sensor"), ns.has_timeseries, Var("ts")),
        (Var("ts"), ns.has_external_id, Var("external_id")),
        (Var("ts"), ns.has_resource, Var("resource")),
    ]


def coastal_sensor_bindings(ctx: WeatherContext, station_type: str, measurand: str) -> DataFrame:
    ns = ctx.ns
    iri = ns.term(ctx.measurand(measurand).iri)
    pats = station_patterns(ns, station_type) + [(Var("muni"), RDFS_LABEL, Var("muni_name"))]
    return match(ctx.graph, pats + sensor_series_patterns(ns, iri))


def _station_stats(ctx: WeatherContext, station_type: str, measurand: str, bounds: Bounds | None) -> DataFrame:
    bindings = coastal_sensor_bindings(ctx, station_type, measurand)
    stats = series_stats(bindings, ctx.series(), by=["name", "muni_name"], resources=(measurand,), bounds=bounds)
    return stats.select(
        "name",
        "muni_name",
        F.col("avg_value").alias("avg_temp"),
        F.col("min_value").alias("min_temp"),
        F.col("max_value").alias("max_temp"),
    ).orderBy(F.col("avg_temp").asc_nulls_last())


def federated_station_stats(
    spark: SparkSession,
    base_dir: str,
    station_type: str = "Coastal",
    measurand: str = "temperature",
    ns: Namespace | None = None,
    graph_path: str | None = None,
) -> DataFrame:
    """Mean, minimum and maximum temperature per coastal station name and municipality, coldest first.

    Stations sharing both name and municipality form one group whose mean
    weighs every point equally. Repeated measurement rows are separate points.
    """
    ctx = load_context(spark, base_dir, ns, graph_path)
    return _station_stats(ctx, station_type, measurand, None)


def federated_stats_window(
    spark: SparkSession,
    base_dir: str,
    t1: datetime = DEFAULT_WINDOW[0],
    t2: datetime = DEFAULT_WINDOW[1],
    lo: float = DEFAULT_PLAUSIBLE[0],
    hi: float = DEFAULT_PLAUSIBLE[1],
    station_type: str = "Coastal",
    measurand: str = "temperature",
    ns: Namespace | None = None,
    graph_path: str | None = None,
) -> DataFrame:
    """The coastal statistics over points with ``t1 <= time < t2`` and ``lo <= value <= hi``.

    The bounds are plain comparisons on stored columns, so they reach the
    Parquet scan as pushed filters and cut rows before any shuffle.
    """
    ctx = load_context(spark, base_dir, ns, graph_path)
    return _station_stats(ctx, station_type, measurand, Bounds(t1, t2, lo, hi))


def federated_filtered_avg(
    spark: SparkSession,
    base_dir: str,
    min_latitude: float = 64.0,
    station_type: str = "Coastal",
    measurand: str = "temperature",
    ns: Namespace | None = None,
    graph_path: str | None = None,
) -> DataFrame:
    """Mean temperature of each coastal station strictly north of ``min_latitude``; one row per station."""
    ctx = load_context(spark, base_dir, ns, graph_path)
    ns = ctx.ns
    iri = ns.term(ctx.measurand(measurand).iri)
    pats = station_patterns(ns, station_type) + [(Var("station"), ns.latitude, Var("latitude"))]
    bindings = match(ctx.graph, pats + sensor_series_patterns(ns, iri)).where(
        F.col("latitude") > F.lit(float(min_latitude))
    )
    stats = series_stats(bindings, ctx.series(), by=["station", "name", "latitude"], resources=(measurand,))
    return stats.select("station", "name", "latitude", F.col("avg_value").alias("avg_temp"))


def selected_sensor_points(
    spark: SparkSession,
    base_dir: str,
    station_type: str = "Coastal",
    measurand: str = "temperature",
    ns: Namespace | None = None,
    graph_path: str | None = None,
) -> DataFrame:
    """Every point of the selected sensors' series: ``sensor, timestamp, value``; repeats stay."""
    ctx = load_context(spark, base_dir, ns, graph_path)
    ns = ctx.ns
    iri = ns.term(ctx.measurand(measurand).iri)
    pats = [
        (Var("station"), RDF_TYPE, Iri(ns.weather_station)),
        (Var("station"), ns.station_type, Iri(ns.station_type_prefix + station_type)),
    ]
    bindings = match(ctx.graph, pats + sensor_series_patterns(ns, iri)).select("sensor", "external_id", "resource")
    points = attach_series(bindings, ctx.series(), resources=(measurand,))
    return points.select("sensor", "timestamp", "value")


def federated_stats_all_measurands(spark: SparkSession, base_dir: str, ns: Namespace | None = None, graph_path: str | None = None) -> DataFrame:
    """Mean, minimum, maximum and point count of every measurand per station name and municipality."""
    ctx = load_context(spark, base_dir, ns, graph_path)
    ns = ctx.ns
    pats = (
        station_patterns(ns, None)
        + [(Var("muni"), RDFS_LABEL, Var("muni_name"))]
        + sensor_series_patterns(ns, None)
        + [(Var("measurand"), RDFS_LABEL, Var("measurand_name"))]
    )
    bindings = match(ctx.graph, pats)
    stats = series_stats(bindings, ctx.series(), by=["name", "muni_name", "measurand_name"])
    return stats.select(
        "name", "muni_name", "measurand_name", "avg_value", "min_value", "max_value",
        F.col("points").cast("long").alias("points"),
    )


def sensor_coverage(
    spark: SparkSession, base_dir: str, ns: Namespace | None = None, graph_path: str | None = None
) -> DataFrame:
    """Every sensor of a valid station with its series' first and last time and point count.

    A left join from the graph's sensors to per-series partials, so sensors
    whose series carry no data appear with zero points and no times.
    """
    ctx = load_context(spark, base_dir, ns, graph_path)
    ns = ctx.ns
    pats = (
        [(Var("station"), RDF_TYPE, Iri(ns.weather_station)), (Var("station"), RDFS_LABEL, Var("name"))]
        + sensor_series_patterns(ns, None)
        + [(Var("measurand"), RDFS_LABEL, Var("measurand_name"))]
    )
    bindings = match(ctx.graph, pats)
    partials = series_partials(ctx.series()).withColumnsRenamed({"resource": "_series_resource", "id": "_series_id"})
    joined = bindings.join(
        partials,
        (F.col("resource") == F.col("_series_resource")) & (F.col("external_id") == F.col("_series_id")),
        "left",
    )
    return joined.select(
        "sensor", "name", "measurand_name", "first_ts", "last_ts",
        F.coalesce(F.col("points"), F.lit(0)).cast("long").alias("points"),
    )


def sensor_outages(
    spark: SparkSession, base_dir: str, longest: timedelta = timedelta(hours=1), ns: Namespace | None = None, graph_path: str | None = None
) -> DataFrame:
    """Stretches of more than ``longest`` without a point, per sensor of a valid station, with the station's name and municipality.

    Gaps are found in the wide table first; only these meet the sensors that the graph knows.
    """
    ctx = load_context(spark, base_dir, ns, graph_path)
    pats = station_patterns(ctx.ns, None) + [(Var("muni"), RDFS_LABEL, Var("muni_name"))] + sensor_series_patterns(ctx.ns, None)
    series = ctx.series()
    found = series_gaps(series, longest)
    gaps = found.select(F.concat("key", series.series_suffix("resource")).alias("external_id"), "last_ts", "next_ts")
    sensors = match(ctx.graph, pats).select("sensor", "name", "muni_name", "external_id")
    # Gaps are longer than ``longest``, so even a sensor with very many points has few.
    return sensors.join(gaps, "external_id").select("sensor", "name", "muni_name", "last_ts", "next_ts")


def federated_stats_by_station_type(spark: SparkSession, base_dir: str, ns: Namespace | None = None, graph_path: str | None = None) -> DataFrame:
    """Per station-type IRI and measurand IRI: stations with points, points, mean, minimum and maximum."""
    ctx = load_context(spark, base_dir, ns, graph_path)
    ns = ctx.ns
    pats = (
        [(Var("station"), RDF_TYPE, Iri(ns.weather_station)),
         (Var("station"), ns.station_type, Var("station_type"))]
        + sensor_series_patterns(ns, None)
    )
    bindings = match(ctx.graph, pats)
    stats = series_stats(
        bindings, ctx.series(), by=["station_type", "measurand"], distinct_counts={"stations": "station"}
    )
    return stats.select(
        "station_type", "measurand",
        F.col("stations").cast("long").alias("stations"),
        F.col("points").cast("long").alias("points"),
        "avg_value", "min_value", "max_value",
    )


def _coastal_stats_sql(point_filter: str) -> str:
    return f"""
WITH {VALID_STATIONS_CTE}
SELECT v.name, v.municipality AS muni_name, AVG(m.temperature) AS avg_temp,
       MIN(m.temperature) AS min_temp, MAX(m.temperature) AS max_temp
FROM valid v JOIN measurements m ON m.station_id = v.station_id
WHERE v.type_iri = '{NS}StationTypeCoastal' AND m.temperature IS NOT NULL {point_filter}
GROUP BY v.name, v.municipality
ORDER BY avg_temp
"""


COASTAL_TEMPERATURE_STATS_SQL = _coastal_stats_sql("")

WINDOWED_COASTAL_TEMPERATURE_STATS_SQL = _coastal_stats_sql(
    "AND m.timestamp >= TIMESTAMP '2026-03-10 00:00:00' AND m.timestamp < TIMESTAMP '2026-03-20 00:00:00' "
    "AND m.temperature >= -60.0 AND m.temperature <= 60.0"
)

NORTHERN_COASTAL_AVG_SQL = f"""
WITH {VALID_STATIONS_CTE}
SELECT '{NS}' || v.station_id AS station, v.name, v.latitude, AVG(m.temperature) AS avg_temp
FROM valid v JOIN measurements m ON m.station_id = v.station_id
WHERE v.type_iri = '{NS}StationTypeCoastal' AND v.latitude > 64.0 AND m.temperature IS NOT NULL
GROUP BY v.station_id, v.name, v.latitude
"""

COASTAL_TEMPERATURE_POINTS_SQL = f"""
WITH {VALID_STATIONS_CTE}
SELECT '{NS}' || v.station_id || '_sensor_temperature' AS sensor, m.timestamp, m.temperature AS value
FROM valid v JOIN measurements m ON m.station_id = v.station_id
WHERE v.type_iri = '{NS}StationTypeCoastal' AND m.temperature IS NOT NULL
"""

_LONG_POINTS = """
points AS (
  SELECT station_id, 'temperature' AS resource, temperature AS value FROM measurements WHERE temperature IS NOT NULL
  UNION ALL SELECT station_id, 'wind_speed', wind_speed FROM measurements WHERE wind_speed IS NOT NULL
  UNION ALL SELECT station_id, 'precipitation', precipitation FROM measurements WHERE precipitation IS NOT NULL
)"""

_LONG_POINTS_WITH_TIME = """
points AS (
  SELECT station_id, timestamp, 'temperature' AS resource FROM measurements WHERE temperature IS NOT NULL
  UNION ALL SELECT station_id, timestamp, 'wind_speed' FROM measurements WHERE wind_speed IS NOT NULL
  UNION ALL SELECT station_id, timestamp, 'precipitation' FROM measurements WHERE precipitation IS NOT NULL
)"""

MEASURAND_STATS_BY_STATION_SQL = f"""
WITH {VALID_STATIONS_CTE},{_LONG_POINTS}
SELECT v.name, v.municipality AS muni_name, ms.label AS measurand_name, AVG(p.value) AS avg_value,
       MIN(p.value) AS min_value, MAX(p.value) AS max_value, COUNT(*) AS points
FROM valid v JOIN points p ON p.station_id = v.station_id JOIN measurands ms ON ms.name = p.resource
GROUP BY v.name, v.municipality, ms.label
"""

MEASURAND_STATS_BY_TYPE_SQL = f"""
WITH {VALID_STATIONS_CTE},{_LONG_POINTS}
SELECT v.type_iri AS station_type, '{NS}' || ms.iri AS measurand, COUNT(DISTINCT v.station_id) AS stations,
       COUNT(*) AS points, AVG(p.value) AS avg_value, MIN(p.value) AS min_value, MAX(p.value) AS max_value
FROM valid v JOIN points p ON p.station_id = v.station_id JOIN measurands ms ON ms.name = p.resource
GROUP BY v.type_iri, ms.iri
"""

SENSOR_COVERAGE_SQL = f"""
WITH {VALID_STATIONS_CTE},{_LONG_POINTS_WITH_TIME},
per_series AS (
  SELECT station_id, resource, MIN(timestamp) AS first_ts, MAX(timestamp) AS last_ts, COUNT(*) AS points
  FROM points GROUP BY station_id, resource
)
SELECT '{NS}' || v.station_id || '_sensor_' || ms.name AS sensor, v.name, ms.label AS measurand_name,
       p.first_ts, p.last_ts, COALESCE(p.points, 0) AS points
FROM valid v CROSS JOIN measurands ms
LEFT JOIN per_series p ON p.station_id = v.station_id AND p.resource = ms.name
"""

SENSOR_OUTAGES_SQL = f"""
WITH {VALID_STATIONS_CTE},{_LONG_POINTS_WITH_TIME},
times AS (SELECT DISTINCT station_id, resource, timestamp FROM points),
pairs AS (
  SELECT station_id, resource, timestamp AS last_ts,
         LEAD(timestamp) OVER (PARTITION BY station_id, resource ORDER BY timestamp) AS next_ts
  FROM times
)
SELECT '{NS}' || v.station_id || '_sensor_' || p.resource AS sensor, v.name, v.municipality AS muni_name, p.last_ts, p.next_ts
FROM pairs p JOIN valid v ON v.station_id = p.station_id
WHERE p.next_ts - p.last_ts > INTERVAL 1 HOUR
"""
