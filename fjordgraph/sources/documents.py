"""Forecast documents as downloaded: one JSON file each, with station and fetch time in its path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_forecast_files(spark: SparkSession, files_dir: str) -> DataFrame:
    """``station_id, fetched_at, payload, path`` of every file ``station_id=<id>/fetched_at=<time>/<name>`` in ``files_dir``.

    Special characters in folder names are written as %XX. A file is read whole, its text unchanged. Files
    of no length hold no document; Spark never reads them, so they give no row. Times are zone-less UTC,
    down to the microsecond.
    """
    schema = "path string, modificationTime timestamp, length long, content binary, station_id string, fetched_at string"
    files = spark.read.format("binaryFile").schema(schema).load(files_dir)
    return files.select("station_id", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), F.col("content").cast("string").alias("payload"), "path")
