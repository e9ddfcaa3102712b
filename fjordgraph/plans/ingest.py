"""Jobs that turn landed forecast documents into measurement tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.rounding import format_fixed
from ..operators.forecasts import (
    LATEST_COLUMNS,
    MEASUREMENT_COLUMNS,
    forecast_errors,
    forecast_steps as steps_of,
    ingest_outcomes,
    measured_temperatures,
    merge_newest,
    parse_payloads,
    quarantined,
    temperature_forecasts,
)
from ..sources import tables
from ..sources.documents import read_forecast_files
from ..sources.snapshots import PartitionedSnapshots, SnapshotTable
from ..sources.store import path_exists, run_dir

DEFAULT_FORECAST_BASE = "https://forecast.example/compact"

LATEST_SCHEMA = T.StructType(
    list(tables.MEASUREMENTS_SCHEMA.fields) + [T.StructField("fetched_at", T.TimestampNTZType())]
)


def forecast_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every step of every accepted document with decoded fields, before dropping steps without temperature."""
    return steps_of(parse_payloads(tables.forecast_payloads(spark, base_dir)))


def quarantine_forecast_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed documents that ingest rejects, with the first reason, so they can be refetched."""
    return quarantined(parse_payloads(tables.forecast_payloads(spark, base_dir)))


def add_to_quarantine(parsed: DataFrame, quarantine_dir: str) -> None:
    """Append the rejected documents that the quarantine does not list yet.

    A document is known by station, fetch time and reason, so a rerun adds nothing, while a document that
    landed twice in one batch is listed twice.
    """
    spark, rejected = parsed.sparkSession, quarantined(parsed)
    if path_exists(spark, quarantine_dir):
        known = spark.read.schema(rejected.schema).parquet(quarantine_dir)
        rejected = rejected.join(known, ["station_id", "fetched_at", "reason"], "left_anti")
    rejected.write.mode("append").parquet(quarantine_dir)


def ingest_table(spark: SparkSession, table_dir: str, more: str = "") -> SnapshotTable:
    """Snapshots of measurement rows and rejected documents, in folders of their own; see ``ingest_outcomes``."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LATEST_SCHEMA)
    return SnapshotTable(spark, table_dir, f"{schema}, reason string, {more}rejected boolean")


def ingest(spark: SparkSession, payloads: DataFrame, table_dir: str, more: tuple[str, ...] = ()) -> SnapshotTable:
    """Check and flatten ``payloads`` and replace the table at ``table_dir`` by their rows; returns the table.

    One pass parses the documents and writes measurement rows and rejected documents, which also keep the
    string columns ``more``.
    """
    table = ingest_table(spark, table_dir, "".join(f"{c} string, " for c in more))
    table.write(ingest_outcomes(parse_payloads(payloads), *more), partition_by="rejected")
    return table


def ingested_measurements(table: SnapshotTable) -> DataFrame:
    """The measurement rows of the newest snapshot, with ``fetched_at``."""
    return table.read_or_empty().where("NOT rejected").select(*LATEST_COLUMNS)


def ingest_rejections(table: SnapshotTable, *more: str) -> DataFrame:
    """The documents that the newest ingest set aside, with the reason, to be fetched again."""
    return table.read_or_empty().where("rejected").select("station_id", "fetched_at", "reason", *more)


def ingest_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed forecast documents to the typed wide measurement table, one row per step with a temperature."""
    table = ingest(spark, tables.forecast_payloads(spark, base_dir), run_dir(spark, "ingest_forecasts"))
    return ingested_measurements(table).select(*MEASUREMENT_COLUMNS)


def ingest_forecast_files(spark: SparkSession, files_dir: str, table_dir: str) -> SnapshotTable:
    """Downloaded forecast files straight into the measurement table at ``table_dir``.

    A rejected file is set aside with its ``path``.
    """
    return ingest(spark, read_forecast_files(spark, files_dir), table_dir, ("path",))


def newest_table(spark: SparkSession, table_dir: str) -> PartitionedSnapshots:
    """The newest-forecast table, partitioned by the day of ``timestamp``."""
    return PartitionedSnapshots(spark, table_dir, LATEST_SCHEMA, F.to_date(F.col("timestamp")))


def merge_into_newest(table: PartitionedSnapshots, rows: DataFrame, number: int | None = None) -> bool:
    """Upsert forecast rows (the measurement columns plus ``fetched_at``) into ``table``.

    Only the days the rows reach are read, and only the days where a row wins
    are rewritten, so the cost follows the batch, not the table. A row is
    replaced only by one from a newer fetch. Returns whether the table changed.
    """
    days = table.partition_values(rows)
    if not days:
        return False
    merged, changes = merge_newest(table.read(days), rows)
    changed_days = table.partition_values(changes)
    if not changed_days:
        return False
    if number is None:
        latest = table.latest_version()
        number = 1 if latest is None else latest + 1
    day = F.to_date(F.col("timestamp")).cast("string")
    table.write_partitions(merged.where(day.isin(changed_days)), number)
    return True


def upsert_newest(spark: SparkSession, payloads: DataFrame, table_dir: str, quarantine_dir: str) -> bool:
    """Merge the newest forecast rows of ``payloads`` into the table at ``table_dir``.

    Keyed by ``(station_id, timestamp)``; a row is replaced only by one from a
    newer fetch. When nothing would change nothing is written, so rerunning
    on the same input leaves the table as it is. Returns whether it changed.
    """
    parsed = parse_payloads(payloads).persist()
    try:
        add_to_quarantine(parsed, quarantine_dir)
        steps = steps_of(parsed).where(F.col("temperature").isNotNull()).select(*LATEST_COLUMNS)
        return merge_into_newest(newest_table(spark, table_dir), steps)
    finally:
        parsed.unpersist()


def ingest_forecasts_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One measurement row per station and time, from the newest fetch, upserted into a table."""
    out = run_dir(spark, "forecasts_latest")
    upsert_newest(spark, tables.forecast_payloads(spark, base_dir), f"{out}/latest", f"{out}/quarantine")
    return newest_table(spark, f"{out}/latest").read()


def forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far forecast temperatures were from the measured ones, by whole hours from fetch to forecast time."""
    forecasts = temperature_forecasts(forecast_steps(spark, base_dir))
    return forecast_errors(forecasts, measured_temperatures(tables.measurements(spark, base_dir)))


def request_urls(stations: DataFrame, base: str = DEFAULT_FORECAST_BASE) -> DataFrame:
    """A forecast request URL per station id: coordinates to four decimals, altitude as an integer."""
    url = F.concat(
        F.lit(base + "?lat="),
        format_fixed(F.col("latitude"), 4),
        F.lit("&lon="),
        format_fixed(F.col("longitude"), 4),
        F.lit("&altitude="),
        F.col("elevation_m").cast("string"),
    )
    return (
        stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("elevation_m").isNotNull())
        .select("station_id", url.alias("url"))
        .groupBy("station_id")
        .agg(F.min("url").alias("url"))
    )


def forecast_request_table(spark: SparkSession, base_dir: str, base: str = DEFAULT_FORECAST_BASE) -> DataFrame:
    """The forecast request URL of every registered station with coordinates and altitude."""
    return request_urls(tables.stations(spark, base_dir), base)


REQUEST_URLS_SQL = """
SELECT station_id, MIN('https://forecast.example/compact?lat=' || printf('%.4f', latitude) || '&lon='
       || printf('%.4f', longitude) || '&altitude=' || CAST(elevation_m AS VARCHAR)) AS url
FROM stations
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND elevation_m IS NOT NULL
GROUP BY station_id
"""


_FORECAST_CTES = """
docs AS (
  SELECT row_number() OVER () AS doc_id, station_id, fetched_at, payload,
         CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload::JSON END AS doc
  FROM forecast_payloads
),
steps AS (
  SELECT d.doc_id, d.station_id, d.fetched_at, u.step, u.pos - 1 AS pos
  FROM docs d, unnest(json_extract(d.doc, '$.properties.timeseries[*]')) WITH ORDINALITY AS u(step, pos)
  WHERE json_type(d.doc) = 'OBJECT' AND json_type(d.doc, '$.properties.timeseries') = 'ARRAY'
),
flags AS (
  SELECT doc_id,
    bool_or(
      json_type(step) IS DISTINCT FROM 'OBJECT'
      OR json_type(step, '$.time') IS NULL OR json_type(step, '$.time') = 'NULL'
      OR json_type(step, '$.data') IS DISTINCT FROM 'OBJECT'
      OR json_type(step, '$.data.instant') IS DISTINCT FROM 'OBJECT'
      OR json_type(step, '$.data.instant.details') IS DISTINCT FROM 'OBJECT'
      OR (json_exists(step, '$.data.next_1_hours')
          AND json_type(step, '$.data.next_1_hours.details') IS DISTINCT FROM 'OBJECT')
      OR (json_exists(step, '$.data.next_6_hours')
          AND json_type(step, '$.data.next_6_hours.details') IS DISTINCT FROM 'OBJECT')
    ) AS bad_step,
    bool_or(NOT coalesce(
      regexp_full_match(json_extract_string(step, '$.time'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
      AND try_strptime(json_extract_string(step, '$.time'), '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL, false)
    ) AS bad_time
  FROM steps GROUP BY doc_id
),
classified AS (
  SELECT d.doc_id, d.station_id, d.fetched_at, CASE
    WHEN d.payload IS NULL THEN 'null'
    WHEN d.doc IS NULL OR json_type(d.doc) <> 'OBJECT' THEN 'not_json'
    WHEN json_type(d.doc, '$.properties.timeseries') IS DISTINCT FROM 'ARRAY' THEN 'no_timeseries'
    WHEN coalesce(f.bad_step, false) THEN 'bad_step'
    WHEN coalesce(f.bad_time, false) THEN 'bad_time'
  END AS reason
  FROM docs d LEFT JOIN flags f ON f.doc_id = d.doc_id
),
decoded AS (
  SELECT s.station_id, s.fetched_at, CAST(s.pos AS INTEGER) AS step,
    strptime(json_extract_string(s.step, '$.time'), '%Y-%m-%dT%H:%M:%SZ') AS timestamp,
    CAST(json_extract(s.step, '$.data.instant.details.air_temperature') AS DOUBLE) AS temperature,
    CAST(json_extract(s.step, '$.data.instant.details.wind_speed') AS DOUBLE) AS wind_speed,
    CASE
      WHEN json_exists(s.step, '$.data.next_1_hours')
        THEN CAST(json_extract(s.step, '$.data.next_1_hours.details.precipitation_amount') AS DOUBLE)
      WHEN json_exists(s.step, '$.data.next_6_hours')
        THEN CAST(printf('%.1f', CAST(json_extract(s.step, '$.data.next_6_hours.details.precipitation_amount') AS DOUBLE) / 6) AS DOUBLE)
    END AS precipitation,
    json_exists(s.step, '$.data.next_1_hours') AS has_1h,
    json_exists(s.step, '$.data.next_6_hours') AS has_6h
  FROM steps s JOIN classified j ON j.doc_id = s.doc_id
  WHERE j.reason IS NULL
)"""

FORECAST_STEPS_SQL = f"WITH {_FORECAST_CTES}\nSELECT * FROM decoded"

QUARANTINED_DOCUMENTS_SQL = f"WITH {_FORECAST_CTES}\nSELECT station_id, fetched_at, reason FROM classified WHERE reason IS NOT NULL"

INGESTED_MEASUREMENTS_SQL = f"""WITH {_FORECAST_CTES}
SELECT station_id, timestamp, temperature, wind_speed, precipitation FROM decoded WHERE temperature IS NOT NULL"""

NEWEST_FORECAST_ROWS_SQL = f"""WITH {_FORECAST_CTES}
SELECT station_id, timestamp, temperature, wind_speed, precipitation, fetched_at FROM decoded
WHERE temperature IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, timestamp
  ORDER BY fetched_at DESC, temperature DESC, wind_speed DESC NULLS LAST, precipitation DESC NULLS LAST) = 1"""


FORECAST_ACCURACY_SQL = f"""WITH {_FORECAST_CTES},
forecasts AS (SELECT DISTINCT station_id, fetched_at, step, timestamp, temperature FROM decoded WHERE temperature IS NOT NULL),
measured AS (
  SELECT DISTINCT station_id, timestamp, temperature FROM measurements WHERE temperature <> -99.9 AND isfinite(temperature)),
pairs AS (
  SELECT CAST(floor(epoch_us(f.timestamp - f.fetched_at) / 3600000000.0) AS BIGINT) AS lead_hours, f.temperature - m.temperature AS error
  FROM forecasts f JOIN measured m ON m.station_id = f.station_id AND m.timestamp = f.timestamp)
SELECT lead_hours, COUNT(*) AS pairs, AVG(abs(error)) AS mae, sqrt(AVG(error * error)) AS rmse, COUNT(*) FILTER (WHERE error > 0) AS too_warm
FROM pairs GROUP BY lead_hours"""
