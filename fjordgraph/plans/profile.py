"""Load reports and per-station profiles of the measurement table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rounding import round_tenths_half_away
from ..operators.series import spread
from ..sources import tables


def load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and first and last timestamp of the whole measurement table."""
    m = tables.measurements(spark, base_dir)
    return m.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def exact_mean(value: Column) -> Column:
    """Mean of doubles as written, so that a tie such as 4.45 stays one however the rows are split.

    Values are summed as decimals; a group with a NaN, an infinity or a value too large for that is
    averaged as doubles.
    """
    exact = value.try_cast("decimal(28,10)")
    total = F.sum(exact).cast("double") / F.nullif(F.count(value), F.lit(0))
    return F.when(F.count(exact) == F.count(value), total).otherwise(F.avg(value))


def temperature_groups(measurements: DataFrame) -> DataFrame:
    """Per station id: minimum, mean, maximum temperature and rows, before rounding."""
    return measurements.groupBy("station_id").agg(
        F.min("temperature").alias("min_raw"),
        exact_mean(F.col("temperature")).alias("avg_raw"),
        F.max("temperature").alias("max_raw"),
        F.count(F.lit(1)).alias("data_points"),
    )


def _rounded(groups: DataFrame) -> DataFrame:
    return groups.select(
        "station_id",
        round_tenths_half_away(F.col("min_raw")).alias("min_temp"),
        round_tenths_half_away(F.col("avg_raw")).alias("avg_temp"),
        round_tenths_half_away(F.col("max_raw")).alias("max_temp"),
        "data_points",
    )


def warmest_stations(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` stations with the highest rounded mean temperature; ties by station id.

    Planned as a partial and final aggregate followed by a top-k
    (``TakeOrderedAndProject``), so no full sort happens.
    """
    g = _rounded(temperature_groups(tables.measurements(spark, base_dir)))
    return (
        g.orderBy(F.col("avg_temp").desc_nulls_last(), F.col("station_id").asc_nulls_last())
        .limit(k)
        .select("station_id", "avg_temp", "min_temp", "max_temp")
    )


def station_temperature_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station: rounded minimum, mean and maximum temperature and row count, warmest first."""
    g = _rounded(temperature_groups(tables.measurements(spark, base_dir)))
    return g.select("station_id", "min_temp", "avg_temp", "max_temp", "data_points").orderBy(
        F.col("avg_temp").desc_nulls_last()
    )


def first_station_points(spark: SparkSession, base_dir: str, station_id: str = "ST0000000003", n: int = 48) -> DataFrame:
    """One station's ``n`` earliest rows in time order; the station filter reaches the scan."""
    m = tables.measurements(spark, base_dir)
    return (
        m.where(F.col("station_id") == F.lit(station_id))
        .orderBy(F.col("timestamp").asc())
        .limit(n)
        .select("timestamp", "temperature", "wind_speed", "precipitation")
    )


def points_per_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per registered station id, zero included; unknown stations are left out."""
    counts = tables.measurements(spark, base_dir).groupBy("station_id").agg(F.count(F.lit(1)).alias("n"))
    ids = tables.stations(spark, base_dir).select("station_id").distinct()
    return ids.join(counts, "station_id", "left").select(
        "station_id", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("points")
    )


def distinct_measurements(spark: SparkSession, base_dir: str) -> DataFrame:
    """The measurement table without exact repeated rows (nulls equal to nulls).

    Few rows repeat, so they are dealt out before they are compared, not held by the tasks that read them.
    """
    rows = tables.measurements(spark, base_dir)
    return spread(rows, *rows.columns).distinct()


LOAD_REPORT_SQL = """
SELECT COUNT(*) AS rows, MIN(timestamp) AS first_ts, MAX(timestamp) AS last_ts FROM measurements
"""

WARMEST_STATIONS_SQL = """
SELECT station_id, ROUND(AVG(temperature) * 10) / 10 AS avg_temp, ROUND(MIN(temperature) * 10) / 10 AS min_temp,
       ROUND(MAX(temperature) * 10) / 10 AS max_temp
FROM measurements GROUP BY station_id
ORDER BY avg_temp DESC, station_id LIMIT 5
"""

TEMPERATURE_PROFILE_SQL = """
SELECT station_id, ROUND(MIN(temperature) * 10) / 10 AS min_temp, ROUND(AVG(temperature) * 10) / 10 AS avg_temp,
       ROUND(MAX(temperature) * 10) / 10 AS max_temp, COUNT(*) AS data_points
FROM measurements GROUP BY station_id
ORDER BY avg_temp DESC
"""

POINTS_PER_STATION_SQL = """
SELECT s.station_id, COUNT(m.station_id) AS points
FROM (SELECT DISTINCT station_id FROM stations) s LEFT JOIN measurements m ON m.station_id = s.station_id
GROUP BY s.station_id
"""

DISTINCT_MEASUREMENTS_SQL = "SELECT DISTINCT * FROM measurements"
