"""Series kept in an external SQL database, filtered and aggregated inside it.

The database runs the time filter and the per-station aggregate, so only one
row per station crosses into Spark, where it is joined to the register. Raw
rows can also be read in parallel slices of a numeric or time column.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_.]*$")


def _ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain SQL identifier: {name!r}")
    return name


def _ts(t: datetime) -> str:
    return f"TIMESTAMP '{t.strftime('%Y-%m-%d %H:%M:%S')}'"


def station_aggregate_sql(table: str, t1: datetime, t2: datetime, key: str = "station_id",
                          time: str = "timestamp", value: str = "temperature") -> str:
    """The statement the database runs: rows with ``t1 <= time < t2``, aggregated per station."""
    k, tc, v = _ident(key), _ident(time), _ident(value)
    return (
        f"SELECT {k} AS station_id, COUNT(*) AS points, MIN({v}) AS min_temp, AVG({v}) AS avg_temp, "
        f"MAX({v}) AS max_temp FROM {_ident(table)} WHERE {tc} >= {_ts(t1)} AND {tc} < {_ts(t2)} GROUP BY {k}"
    )


def read_sql_aggregate(
    spark: SparkSession,
    url: str,
    table: str,
    t1: datetime,
    t2: datetime,
    stations: DataFrame,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Per registered station: points, min, mean and max temperature in ``[t1, t2)``, computed by the database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", station_aggregate_sql(table, t1, t2))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    per_station = reader.load()
    known = stations.select("station_id")
    return per_station.join(known, "station_id", "left_semi").selectExpr(
        "station_id", "CAST(points AS BIGINT) AS points", "CAST(min_temp AS DOUBLE) AS min_temp",
        "CAST(avg_temp AS DOUBLE) AS avg_temp", "CAST(max_temp AS DOUBLE) AS max_temp",
    )


def read_sql_rows(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Raw rows read as ``partitions`` parallel range slices of ``partition_column``.

    Filters and projections applied to the result are pushed into each slice's query.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", _ident(table))
        .option("partitionColumn", _ident(partition_column))
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(partitions))
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
