"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..sources.store import run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder under ``spark.checkpoint.dir`` and read back.

    Later steps read the files, so an executor lost meanwhile costs no recomputation of what led to them.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
