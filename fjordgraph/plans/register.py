"""Loading a delivered station register into the stored station table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.csv import read_csv_records
from ..sources.snapshots import SnapshotTable
from ..sources.tables import STATIONS_SCHEMA

_TABLE = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STATIONS_SCHEMA) + ", folder string, file string, record string, reason string, broken boolean"


def load_station_files(spark: SparkSession, files_dir: str, table_dir: str) -> SnapshotTable:
    """Replace the station table at ``table_dir`` by the records of the CSV files under ``files_dir``.

    One pass writes good and broken records into folders of their own; see ``loaded_stations`` and ``broken_records``.
    """
    table = SnapshotTable(spark, table_dir, _TABLE)
    table.write(read_csv_records(spark, files_dir).withColumn("broken", F.col("reason").isNotNull()), partition_by="broken")
    return table


def loaded_stations(table: SnapshotTable) -> DataFrame:
    """The typed rows of the newest delivery, repeats kept."""
    return table.read_or_empty().where("NOT broken").select(*STATIONS_SCHEMA.names)


def broken_records(table: SnapshotTable) -> DataFrame:
    """The newest delivery's broken records: ``folder, file, station_id, record, reason``."""
    return table.read_or_empty().where("broken").select("folder", "file", "station_id", "record", "reason")
