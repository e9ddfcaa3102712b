"""Typed access to the four weather tables stored as Parquet in one folder.

Each table is read with ``spark.read.parquet`` so that column pruning and
filter pushdown reach the scan; the schema is checked, not inferred twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("municipality", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("station_type", T.StringType()),
        T.StructField("elevation_m", T.LongType()),
        T.StructField("installed_year", T.LongType()),
    ]
)

MEASURANDS_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("iri", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("unit", T.StringType()),
    ]
)

FORECAST_PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

MEASUREMENTS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("precipitation", T.DoubleType()),
    ]
)

SCHEMAS = {
    "stations": STATIONS_SCHEMA,
    "measurands": MEASURANDS_SCHEMA,
    "forecast_payloads": FORECAST_PAYLOADS_SCHEMA,
    "measurements": MEASUREMENTS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stations")


def measurands(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "measurands")


def forecast_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "forecast_payloads")


def measurements(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "measurements")
