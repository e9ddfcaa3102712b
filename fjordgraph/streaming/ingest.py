"""Forecast ingest as documents land: an appended measurement table and a merged newest table.

Landed payload files are read as a stream and checked and flattened exactly
as in the batch job. Each micro-batch is parsed once and cached for its two
outputs as flat measurement rows, which take far less work to keep and to read
again than nested documents. Appends go to batch logs and the newest-forecast table to numbered
snapshots, both keyed by the batch id, so a batch replayed after a stop is
skipped instead of written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.forecasts import (
    LATEST_COLUMNS,
    MEASUREMENT_COLUMNS,
    ingest_outcomes,
    parse_payloads,
    quarantined,
)
from ..plans.ingest import merge_into_newest, newest_table
from ..sources.snapshots import BatchLog
from ..sources.tables import FORECAST_PAYLOADS_SCHEMA, MEASUREMENTS_SCHEMA

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)


def _payload_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(FORECAST_PAYLOADS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _start(stream: DataFrame, handler, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each batch's measurement rows and rejected documents, exactly once."""
    table = BatchLog(spark, table_dir, MEASUREMENTS_SCHEMA)
    quarantine = BatchLog(spark, quarantine_dir, QUARANTINE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id) and quarantine.has_batch(batch_id):
            return
        outcomes = ingest_outcomes(parse_payloads(batch)).persist()
        try:
            quarantine.write(quarantined(outcomes), batch_id)
            table.write(outcomes.where("NOT rejected").select(*MEASUREMENT_COLUMNS), batch_id)
        finally:
            outcomes.unpersist()

    return _start(_payload_stream(spark, landing_dir, max_files_per_trigger), handle, checkpoint_dir, available_now)


def start_upsert_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge each batch's newest rows into the keyed table; an older fetch never replaces a newer one."""
    table = newest_table(spark, table_dir)
    quarantine = BatchLog(spark, quarantine_dir, QUARANTINE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        number = batch_id + 1
        latest = table.latest_version()
        done = latest is not None and latest >= number
        if done and quarantine.has_batch(batch_id):
            return
        outcomes = ingest_outcomes(parse_payloads(batch)).persist()
        try:
            quarantine.write(quarantined(outcomes), batch_id)
            if done:
                return
            merge_into_newest(table, outcomes.where("NOT rejected").select(*LATEST_COLUMNS), number)
        finally:
            outcomes.unpersist()

    return _start(_payload_stream(spark, landing_dir, max_files_per_trigger), handle, checkpoint_dir, available_now)


def read_appended(spark: SparkSession, table_dir: str) -> DataFrame:
    return BatchLog(spark, table_dir, MEASUREMENTS_SCHEMA).read()


def read_newest(spark: SparkSession, table_dir: str) -> DataFrame:
    return newest_table(spark, table_dir).read()
