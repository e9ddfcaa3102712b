"""Station registers as headed CSV files.

Fields holding a comma, quote or line break are quoted with doubled inner
quotes; null is an empty unquoted field and the empty string is ``""``.
Reading keeps text exactly as written: no trimming, no backslash escapes and
line breaks inside quotes. Multi-line records make a file unsplittable, so
parallelism comes from the number of files.

A malformed record either fails the job or is set aside with its file and a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import STATIONS_SCHEMA

# Stands for "no value" while parsing; it cannot occur in a register field.
_NULL_MARK = "\u0000null\u0000"


_FORM = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_WRITE = _FORM | {"nullValue": "", "emptyValue": '""'}
_READ = _FORM | {"nullValue": _NULL_MARK, "emptyValue": ""}
_RECORD = "_record"


def csv_record(*columns: Column) -> Column:
    """One row as the text of a CSV record."""
    return F.to_csv(F.struct(*columns), _WRITE)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 CSV files with a header line into the new folder ``path``."""
    df.write.mode("errorifexists").options(header="true", encoding="UTF-8", **_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema=STATIONS_SCHEMA) -> DataFrame:
    """Read headed CSV files with a given schema; a malformed record fails the job."""
    reader = spark.read.schema(schema).options(header="true", encoding="UTF-8", multiLine="true", mode="FAILFAST", **_READ)
    return reader.csv(path)


def read_csv_records(spark: SparkSession, path: str, schema: T.StructType = STATIONS_SCHEMA) -> DataFrame:
    """Every record of the headed CSV files under ``path``, broken ones included.

    Good records have the typed columns of ``schema`` and null in ``reason``. For a broken one ``record`` is its
    text, ``folder`` and ``file`` name its file, and ``reason`` is ``fields`` if it has more or fewer fields than
    the schema, else ``number``: a field holds text that is no value of its type. A broken record keeps the fields
    that could be read.
    """
    with_record = T.StructType([*schema.fields, T.StructField(_RECORD, T.StringType())])
    options = {"header": "true", "encoding": "UTF-8", "multiLine": "true", "recursiveFileLookup": "true", "mode": "PERMISSIVE"}
    rows = spark.read.schema(with_record).options(columnNameOfCorruptRecord=_RECORD, **options, **_READ).csv(path)
    # The same record read as plain text is still broken only if the number of its fields is wrong.
    texts = ", ".join([*(f"`{f.name}` string" for f in schema.fields), f"{_RECORD} string"])
    again = F.from_csv(F.col(_RECORD), F.lit(texts), {"columnNameOfCorruptRecord": _RECORD, "mode": "PERMISSIVE", **_READ})
    broken = F.col(_RECORD).isNotNull()
    place = F.split(F.col("_metadata.file_path"), "/")
    return rows.select(
        *schema.names, F.when(broken, F.url_decode(F.element_at(place, -2))).alias("folder"), F.when(broken, F.col("_metadata.file_name")).alias("file"),
        F.col(_RECORD).alias("record"), F.when(broken, F.when(again[_RECORD].isNotNull(), "fields").otherwise("number")).alias("reason"),
    )


def read_station_csv(spark: SparkSession, path: str) -> DataFrame:
    """A station register delivered as CSV, typed as the Parquet register (integers as long)."""
    return read_csv(spark, path, STATIONS_SCHEMA)
