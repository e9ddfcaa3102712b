"""A small invented register and measurement table with hand-computed answers."""

import os
from datetime import datetime

from fjordgraph.sources.tables import MEASURANDS_SCHEMA, MEASUREMENTS_SCHEMA, STATIONS_SCHEMA

# Invented stations: W2 has a repeated measurement row, W4 and W5 have no
# points, W9 is measured but not registered, and W5 lies exactly on 64°N.
STATIONS = [
    ("W1", "Nordkai", "Ålvik", 69.5, 18.25, "coastal", 8, 1951),
    ("W2", "Sørkai", "Ålvik", 60.25, 5.5, "coastal", 15, 1938),
    ("W3", "Høgda", "Fjellby", 62.0, 9.0, "mountain", 1100, 1899),
    ("W4", "Torget", "Torget", 59.75, 10.5, "urban", 40, 1972),
    ("W5", "Ytre", "Øyvær", 64.0, 11.0, "coastal", 3, 2001),
]

MEASURANDS = [
    ("temperature", "MeasurandTemperature", "Temperature", "unit:DEG_C"),
    ("wind_speed", "MeasurandWindSpeed", "Wind Speed", "unit:M-PER-SEC"),
    ("precipitation", "MeasurandPrecipitation", "Precipitation", "unit:MilliM"),
]


def _t(h: int) -> datetime:
    return datetime(2024, 1, 1, h, 0, 0)


MEASUREMENTS = [
    ("W1", _t(0), -2.0, 5.0, 0.0),
    ("W1", _t(1), -4.0, None, 0.2),
    ("W1", _t(7), 0.0, 7.0, None),
    ("W2", _t(0), 6.0, 3.0, 1.0),
    ("W2", _t(0), 6.0, 3.0, 1.0),
    ("W2", _t(1), 3.0, 4.0, 0.0),
    ("W3", _t(0), -10.0, 12.0, 0.0),
    ("W9", _t(0), 20.0, 1.0, 0.0),
]


def write_tables(spark, folder: str, stations=STATIONS, measurements=MEASUREMENTS, measurands=MEASURANDS) -> str:
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(stations, STATIONS_SCHEMA).coalesce(1).write.parquet(f"{folder}/stations.parquet")
    spark.createDataFrame(measurands, MEASURANDS_SCHEMA).coalesce(1).write.parquet(f"{folder}/measurands.parquet")
    spark.createDataFrame(measurements, MEASUREMENTS_SCHEMA).coalesce(1).write.parquet(f"{folder}/measurements.parquet")
    return folder
