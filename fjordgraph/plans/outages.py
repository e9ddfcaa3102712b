"""Hours without a temperature, filled from the nearest station that delivered one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.forecasts import measured_temperatures
from ..sources import tables
from ..sources.store import run_dir

EARTH_KM = 6371.0
REACH_KM = 100.0
# Most hours find a donor close by; only the rest look further, so dense regions don't compare all their stations.
SEARCHES = (1 / 16, 1 / 4, 1)
# Means and distances keep so many decimals, so that rounding errors neither show nor break ties.
MEAN_DIGITS = 12
DISTANCE_DIGITS = 9

AXES = ("x", "y", "z")


def station_points(stations: DataFrame) -> DataFrame:
    """``station_id`` and the place of each complete registration, in km from the centre of the earth."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    at = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return stations.dropna().dropDuplicates(["station_id"]).select("station_id", *((c * EARTH_KM).alias(a) for a, c in zip(AXES, at)))


def hourly_temperatures(measurements: DataFrame) -> DataFrame:
    """The mean of the distinct values of each station and clock hour."""
    hour = F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour")
    return measured_temperatures(measurements).groupBy("station_id", hour).agg(F.round(F.avg("measured"), MEAN_DIGITS).alias("temperature"))


def missing_hours(hourly: DataFrame) -> DataFrame:
    """A row for every hour between two hours of a station that has none itself."""
    hour, step = F.col("hour"), F.expr("INTERVAL 1 HOUR")
    following = F.lead("hour").over(Window.partitionBy("station_id").orderBy("hour"))
    pauses = hourly.withColumn("next", following).where(F.col("next") > hour + step)
    return pauses.select("station_id", *AXES, F.explode(F.sequence(hour + step, F.col("next") - step, step)).alias("hour"))


def _distance() -> Column:
    chord = F.sqrt(reduce(lambda a, b: a + b, [F.pow(F.col(a) - F.col(f"donor_{a}"), 2) for a in AXES]))
    return F.round(F.asin(chord / (2 * EARTH_KM)) * (2 * EARTH_KM), DISTANCE_DIGITS)


def nearest_donors(missing: DataFrame, hourly: DataFrame, reach: float) -> DataFrame:
    """``missing`` with the nearest donor of the hour at most ``reach`` km away, or nulls.

    Space is cut into cubes twice as wide as the reach. A station looks into the cubes that its reach touches, at
    most eight, and meets only the stations there that have a value for the same hour.
    """
    wide, cubes = 2 * reach, [f"cube_{a}" for a in AXES]
    edge = reach * (1 + 1e-9)
    donors = hourly.select(
        "hour", *(F.floor(F.col(a) / wide).alias(c) for a, c in zip(AXES, cubes)), *(F.col(a).alias(f"donor_{a}") for a in AXES),
        F.col("station_id").alias("donor"), "temperature",
    )
    looking = missing
    for a, cube in zip(AXES, cubes):
        looking = looking.withColumn(cube, F.explode(F.sequence(F.floor((F.col(a) - edge) / wide), F.floor((F.col(a) + edge) / wide))))
    near = looking.join(donors, ["hour", *cubes], "left").withColumn("distance_km", _distance())
    best = F.min(F.when(F.col("distance_km") <= reach, F.struct("distance_km", "donor", "temperature"))).alias("best")
    return near.groupBy("station_id", "hour", *AXES).agg(best).select("station_id", "hour", *AXES, "best.*")


def filled_outages(measurements: DataFrame, stations: DataFrame, work_dir: str, reach: float = REACH_KM) -> DataFrame:
    """``station_id, hour, temperature, donor, distance_km`` for each hour that a station missed between its first and last.

    The value comes from the nearest other station with a measured one, the lowest id among equally near ones; the last
    three are null if none lies within ``reach`` km. Hourly values and the results of each search are written under the
    new folder ``work_dir``, so a lost executor costs one search at most.
    """
    spark = measurements.sparkSession
    # A station has one row an hour here, however many measurements it has.
    station_points(stations).join(hourly_temperatures(measurements), "station_id").write.parquet(f"{work_dir}/hourly")
    hourly = spark.read.parquet(f"{work_dir}/hourly")
    missing, found = missing_hours(hourly), []
    for number, share in enumerate(SEARCHES):
        nearest_donors(missing, hourly, reach * share).write.parquet(f"{work_dir}/search={number}")
        searched = spark.read.parquet(f"{work_dir}/search={number}")
        found.append(searched.where("donor IS NOT NULL"))
        missing = searched.where("donor IS NULL").select("station_id", "hour", *AXES)
    found[-1] = searched
    return reduce(DataFrame.union, found).select("station_id", "hour", "temperature", "donor", "distance_km")


def fill_temperature_outages(spark: SparkSession, base_dir: str, reach: float = REACH_KM) -> DataFrame:
    """Hours in which a valid station delivered no temperature, filled from the nearest one that did."""
    return filled_outages(tables.measurements(spark, base_dir), tables.stations(spark, base_dir), run_dir(spark, "filled_outages"), reach)


FILLED_OUTAGES_SQL = """
WITH valid AS (
  SELECT DISTINCT station_id, radians(latitude) AS lat, radians(longitude) AS lon FROM stations
  WHERE COLUMNS(*) IS NOT NULL),
hourly AS (
  SELECT station_id, date_trunc('hour', timestamp) AS hour, AVG(temperature) AS temperature
  FROM (SELECT DISTINCT station_id, timestamp, temperature FROM measurements WHERE isfinite(temperature) AND temperature <> -99.9)
  WHERE station_id IN (SELECT station_id FROM valid) GROUP BY ALL),
spans AS (SELECT station_id, unnest(generate_series(MIN(hour), MAX(hour), INTERVAL 1 HOUR)) AS hour FROM hourly GROUP BY station_id),
missing AS (SELECT * FROM spans ANTI JOIN hourly USING (station_id, hour)),
near AS (
  SELECT a.station_id, b.station_id AS donor,
    ROUND(2 * 6371 * asin(sqrt(sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2)), 9) AS distance_km
  FROM valid a JOIN valid b ON a.station_id <> b.station_id),
best AS (
  SELECT m.station_id, m.hour, h.temperature, n.donor, n.distance_km
  FROM missing m JOIN near n ON n.station_id = m.station_id AND n.distance_km <= 100 JOIN hourly h ON h.station_id = n.donor AND h.hour = m.hour
  QUALIFY row_number() OVER (PARTITION BY m.station_id, m.hour ORDER BY n.distance_km, n.donor) = 1)
SELECT station_id, hour, b.temperature, b.donor, b.distance_km FROM missing LEFT JOIN best b USING (station_id, hour)
"""
