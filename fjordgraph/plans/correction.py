"""Forecast temperatures corrected by what was measured after earlier forecasts.

Two least-squares fits do the learning. The first finds the usual temperature of a place and hour of the day from
all measured values. The second finds how far a forecast and that usual temperature are to be trusted, from
forecasts whose time has since been measured. A station without measured values is thus corrected as well.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.forecasts import forecast_steps, measured_temperatures, parse_payloads, temperature_forecasts
from ..operators.series import salted_join, zone_less
from ..sources import tables
from ..sources.store import run_dir

PLACE = ("latitude", "longitude", "elevation_m")
SINCE = datetime(2026, 3, 20)
# So many pairs give the learned estimate as much weight as the forecast itself.
PRIOR_PAIRS = 30
DIGITS = 3


def fitted(rows: DataFrame, target: Column, features: list[Column], weight: Column) -> Column:
    """The least-squares estimate of ``target`` from ``features``, as an expression of the same columns."""
    table = rows.select(target.alias("target"), weight.cast("double").alias("weight"), array_to_vector(F.array(*features)).alias("features"))
    model = LinearRegression(featuresCol="features", labelCol="target", weightCol="weight", solver="normal").fit(table)
    return sum((F.lit(float(w)) * f for w, f in zip(model.coefficients, features)), F.lit(float(model.intercept)))


def place_features(stations: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Each station id with its coordinates and height, and these as features that are zero where unknown."""
    finite = [F.when(F.abs(c) < float("inf"), F.col(c).cast("double")).alias(c) for c in PLACE]
    places = stations.dropDuplicates(["station_id"]).select("station_id", *finite)
    middle = places.agg(*(F.avg(c).alias(c) for c in PLACE)).first()
    return places, [F.coalesce(F.col(c) - F.lit(middle[c]), F.lit(0.0)) for c in PLACE]


def usual_temperature(measured: DataFrame, places: DataFrame, features: list[Column]) -> Column:
    """The usual temperature of a place at an ``hour`` of the day, fitted to all of ``measured``.

    Values of one station and hour share all features, so only their mean and number are joined and fitted.
    """
    means = measured.groupBy("station_id", F.hour("timestamp").alias("hour")).agg(F.avg("measured").alias("mean"), F.count("*").alias("values"))
    turn = F.col("hour") * (2 * math.pi / 24)
    return fitted(means.join(places, "station_id", "left"), F.col("mean"), [*features, F.sin(turn), F.cos(turn)], F.col("values"))


def corrected_forecasts(past: DataFrame, new: DataFrame, measured: DataFrame, stations: DataFrame, work_dir: str) -> DataFrame:
    """The forecasts ``new`` with a ``corrected`` temperature, learned from ``past`` forecasts and ``measured`` values.

    Forecasts have ``station_id, fetched_at, timestamp, temperature``. Unknown stations and missing attributes count
    as average places. If no past forecast meets a measured value, forecasts stay as they are. Repeated
    rows of ``stations`` change nothing. Pairs of forecast and measured value, and the new forecasts, are kept in the
    new folder ``work_dir``, so documents are parsed once.
    """
    spark = new.sparkSession
    past.join(measured, ["station_id", "timestamp"]).write.parquet(f"{work_dir}/pairs")
    pairs = spark.read.parquet(f"{work_dir}/pairs")
    known = pairs.count()
    temperature = F.col("temperature")
    if not known:
        return new.withColumn("corrected", temperature)
    new.write.parquet(f"{work_dir}/new")
    new = spark.read.parquet(f"{work_dir}/new")
    places, features = place_features(stations)
    usual = usual_temperature(measured, places, features)

    def placed(forecasts: DataFrame) -> DataFrame:
        rows = salted_join(places, forecasts, "station_id", ["timestamp", "fetched_at"], how="right")
        return rows.withColumn("hour", F.hour("timestamp")).withColumn("usual", usual)

    estimate = fitted(placed(pairs), F.col("measured"), [temperature, F.col("usual")], F.lit(1))
    trust = known / (known + PRIOR_PAIRS)
    return placed(new).select(*new.columns, F.round(temperature + trust * (estimate - temperature), DIGITS).alias("corrected"))


def correct_forecasts(spark: SparkSession, base_dir: str, since: datetime = SINCE) -> DataFrame:
    """Every forecast fetched at or after ``since`` with a corrected temperature, learned only from what was known before."""
    start = zone_less(since)
    payloads = tables.forecast_payloads(spark, base_dir)
    forecasts = lambda rows: temperature_forecasts(forecast_steps(parse_payloads(rows)))
    measured = measured_temperatures(tables.measurements(spark, base_dir).where(F.col("timestamp") < start))
    past, new = forecasts(payloads.where(F.col("fetched_at") < start)), forecasts(payloads.where(F.col("fetched_at") >= start))
    columns = ["station_id", "fetched_at", "timestamp", "temperature", "corrected"]
    return corrected_forecasts(past, new, measured, tables.stations(spark, base_dir), run_dir(spark, "forecast_pairs")).select(*columns)
