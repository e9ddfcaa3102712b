"""The stored measurement table: kept by day, sorted by station, and corrected station day by station day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.snapshots import PartitionedSnapshots
from ..sources.tables import MEASUREMENTS_SCHEMA


def measurement_table(spark: SparkSession, table_dir: str) -> PartitionedSnapshots:
    """Measurements by day. Within a day each file holds a range of stations, so reading one touches few row groups."""
    return PartitionedSnapshots(spark, table_dir, MEASUREMENTS_SCHEMA, F.to_date("timestamp"), ("station_id", "timestamp"))


def store_measurements(table: PartitionedSnapshots, rows: DataFrame) -> None:
    """Write ``rows``; days that they reach are replaced."""
    table.write_partitions(rows, (table.latest_version() or 0) + 1)


def correct_measurements(table: PartitionedSnapshots, delivery: DataFrame) -> bool:
    """Replace every station day that ``delivery`` has a row of; all other rows stay, repeated ones too.

    Only the days of the delivery are read and written. Applying a delivery again leaves the same rows, and
    an empty one writes nothing. Returns whether anything was written.
    """
    days = table.partition_values(delivery)
    if not days:
        return False
    day = F.to_date("timestamp").alias("day")
    delivered = delivery.select("station_id", day).distinct()
    kept = table.read(days).select("*", day).join(delivered, ["station_id", "day"], "left_anti")
    columns = MEASUREMENTS_SCHEMA.names
    rows = kept.select(*columns).union(delivery.select(*columns))
    table.write_partitions(rows, (table.latest_version() or 0) + 1, days)
    return True
