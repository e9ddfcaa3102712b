"""Session settings sized for the data a job reads.

The jobs aggregate measurements before any shuffle, so shuffles carry
per-station partials and graph bindings, not raw rows. The settings below
keep scan tasks near ``partition_bytes``, start shuffles with enough
partitions for the raw input and let adaptive execution coalesce them, split
skewed partitions, and broadcast only sides it has measured.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1 << 20


def scale_settings(input_bytes: int, total_cores: int, partition_bytes: int = 256 * MB) -> dict[str, str]:
    """SQL settings for reading about ``input_bytes`` on ``total_cores`` executor cores."""
    if input_bytes < 0 or total_cores < 1 or partition_bytes < MB:
        raise ValueError("need input_bytes >= 0, total_cores >= 1 and partition_bytes >= 1 MiB")
    shuffle = max(2 * total_cores, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.adaptive.localShuffleReader.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.parquet.aggregatePushdown": "true",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set the given SQL settings on a running session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
