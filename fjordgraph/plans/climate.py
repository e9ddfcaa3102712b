"""Climate tables over measurements and the asset graph: days of each station, episodes of high wind."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.forecasts import SENTINEL
from ..operators.match import Var, match
from ..operators.series import salted_join
from ..vocabulary import RDFS_LABEL, Namespace
from .context import WeatherContext, load_context
from .federated import station_patterns
from .sql_parts import NS, VALID_STATIONS_CTE

STRONG_WIND = 13.9
CALM = timedelta(hours=3)
# Means keep so many decimals, so that the order in which rows are added up doesn't show.
MEAN_DIGITS = 12


def _finite(value: Column) -> Column:
    return F.abs(value) < float("inf")


def _named_stations(ctx: WeatherContext) -> DataFrame:
    """``station, station_id, name, muni_name`` of each valid station."""
    found = match(ctx.graph, station_patterns(ctx.ns, None) + [(Var("muni"), RDFS_LABEL, Var("muni_name"))])
    return found.select("station", F.substr("station", F.lit(len(ctx.ns.ns) + 1)).alias("station_id"), "name", "muni_name")


def daily_climate(measurements: DataFrame, sentinel: float = SENTINEL) -> DataFrame:
    """Per ``station_id`` and ``day`` with a temperature: its range, the mean of hourly means, and total precipitation.

    Repeated values of one time count once. Every clock hour weighs the same, however many values it has, and
    an hour's precipitation is the mean of its amounts, each of which stands for the whole hour.
    """
    temperature, rain = F.col("temperature"), F.col("precipitation")
    real = _finite(temperature) & (temperature != sentinel)
    values = F.array(
        F.struct(F.lit(False).alias("is_rain"), F.when(real, temperature).alias("value")),
        F.struct(F.lit(True).alias("is_rain"), F.when(_finite(rain), rain).alias("value")),
    )
    pairs = measurements.select("station_id", "timestamp", F.inline(values)).where("value IS NOT NULL").distinct()
    hours = pairs.groupBy("station_id", F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour"), "is_rain").agg(
        F.min("value").alias("low"), F.avg("value").alias("mean"), F.max("value").alias("high")
    )
    warm = lambda c: F.when(~F.col("is_rain"), F.col(c))
    days = hours.groupBy("station_id", F.to_date("hour").alias("day")).agg(
        F.min(warm("low")).alias("min_temp"), F.round(F.avg(warm("mean")), MEAN_DIGITS).alias("mean_temp"), F.max(warm("high")).alias("max_temp"),
        F.sum(F.when(F.col("is_rain"), F.col("mean"))).alias("precipitation"), F.count(warm("mean")).alias("hours"),
    )
    return days.where("hours > 0")


def daily_station_climate(spark: SparkSession, base_dir: str, ns: Namespace | None = None, graph_path: str | None = None) -> DataFrame:
    """The daily climate of every valid station, with its name and municipality."""
    ctx = load_context(spark, base_dir, ns, graph_path)
    return _named_stations(ctx).join(daily_climate(ctx.measurements()), "station_id").select(
        "station", "name", "muni_name", "day", "min_temp", "mean_temp", "max_temp", "precipitation", "hours"
    )


def episodes(points: DataFrame, longest: timedelta) -> DataFrame:
    """Points of a ``place`` at most ``longest`` apart, merged: ``place, first_ts, last_ts, peak, stations``.

    ``points`` has ``place, station_id, ts, value``. Each day is merged on its own first. What is left, a few
    parts a day, is merged across days, so no task sees all points of a place.
    """
    day = ["place", "day"]
    times = Window.partitionBy(*day).orderBy("ts")
    starts = lambda first, last, over: F.coalesce(F.col(first) - F.lag(last).over(over) > F.lit(longest), F.lit(True)).cast("int")
    marked = points.withColumn("day", F.to_date("ts")).withColumn("starts", starts("ts", "ts", times))
    # Equal times belong together, so the running sum takes all rows of a time.
    numbered = marked.withColumn("part", F.sum("starts").over(times.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    held = numbered.groupBy(*day, "part", "station_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.max("value").alias("peak"))
    parts = held.groupBy(*day, "part").agg(F.min("first_ts").alias("from_ts"), F.max("last_ts").alias("to_ts"))
    order = Window.partitionBy("place").orderBy("from_ts")
    merged = parts.withColumn("starts", starts("from_ts", "to_ts", order)).select(*day, "part", F.sum("starts").over(order).alias("episode"))
    return held.join(merged, [*day, "part"]).groupBy("place", "episode").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.max("peak").alias("peak"), F.count_distinct("station_id").alias("stations")
    ).drop("episode")


def high_wind_episodes(
    spark: SparkSession, base_dir: str, strong: float = STRONG_WIND, longest: timedelta = CALM, ns: Namespace | None = None, graph_path: str | None = None
) -> DataFrame:
    """Episodes of wind of at least ``strong`` m/s in each municipality, over all its stations; a pause of more than ``longest`` ends one."""
    ctx = load_context(spark, base_dir, ns, graph_path)
    wind = F.col("wind_speed")
    points = ctx.measurements().where((wind >= strong) & _finite(wind)).select("station_id", F.col("timestamp").alias("ts"), wind.alias("value"))
    places = _named_stations(ctx).select("station_id", F.col("muni_name").alias("place"))
    return episodes(salted_join(places, points, "station_id", ["ts"]), longest).withColumnRenamed("place", "muni_name")


DAILY_CLIMATE_SQL = f"""
WITH {VALID_STATIONS_CTE},
warm AS (SELECT DISTINCT station_id, timestamp, temperature AS v FROM measurements WHERE isfinite(temperature) AND temperature <> -99.9),
wet AS (SELECT DISTINCT station_id, timestamp, precipitation AS v FROM measurements WHERE isfinite(precipitation)),
warm_hours AS (
  SELECT station_id, date_trunc('hour', timestamp) AS hour, MIN(v) AS low, AVG(v) AS mean, MAX(v) AS high FROM warm GROUP BY ALL),
wet_hours AS (SELECT station_id, date_trunc('hour', timestamp) AS hour, AVG(v) AS mean FROM wet GROUP BY ALL),
days AS (
  SELECT station_id, CAST(hour AS DATE) AS day, MIN(low) AS min_temp, ROUND(AVG(mean), 12) AS mean_temp, MAX(high) AS max_temp, COUNT(*) AS hours
  FROM warm_hours GROUP BY ALL),
rain AS (SELECT station_id, CAST(hour AS DATE) AS day, SUM(mean) AS precipitation FROM wet_hours GROUP BY ALL)
SELECT '{NS}' || v.station_id AS station, v.name, v.municipality AS muni_name, d.day, d.min_temp, d.mean_temp, d.max_temp, r.precipitation, d.hours
FROM days d JOIN valid v ON v.station_id = d.station_id LEFT JOIN rain r ON r.station_id = d.station_id AND r.day = d.day
"""

HIGH_WIND_EPISODES_SQL = f"""
WITH {VALID_STATIONS_CTE},
strong AS (
  SELECT v.municipality AS muni_name, m.station_id, m.timestamp AS ts, m.wind_speed
  FROM measurements m JOIN valid v ON v.station_id = m.station_id WHERE m.wind_speed >= 13.9 AND isfinite(m.wind_speed)),
times AS (SELECT DISTINCT muni_name, ts FROM strong),
marked AS (
  SELECT *, CASE WHEN ts - LAG(ts) OVER (PARTITION BY muni_name ORDER BY ts) <= INTERVAL 3 HOUR THEN 0 ELSE 1 END AS starts FROM times),
numbered AS (SELECT muni_name, ts, SUM(starts) OVER (PARTITION BY muni_name ORDER BY ts) AS episode FROM marked)
SELECT s.muni_name, MIN(s.ts) AS first_ts, MAX(s.ts) AS last_ts, MAX(s.wind_speed) AS peak, COUNT(DISTINCT s.station_id) AS stations
FROM strong s JOIN numbered n ON n.muni_name = s.muni_name AND n.ts = s.ts GROUP BY s.muni_name, n.episode
"""
