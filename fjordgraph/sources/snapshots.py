"""A table kept as numbered, immutable snapshots in one folder.

Without a transactional table format on the classpath, replacing or upserting
a Parquet table in place would mean deleting its files. Instead each change
writes a complete new snapshot ``v<number>-<id>/``; Spark's committer marks it
with ``_SUCCESS`` only when the job finished, and readers take the highest
complete snapshot. Old snapshots stay until an operator prunes them. Where a
table format such as Delta Lake or Iceberg is available, ``MERGE INTO`` does
the same job.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import list_dirs, path_exists

_NAME = re.compile(r"^v(\d{12})-[0-9a-f]+$")


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str, schema=None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def versions(self) -> list[tuple[int, str]]:
        """Complete snapshots, oldest first, as ``(number, folder)``."""
        out = []
        for name in list_dirs(self.spark, self.path):
            m = _NAME.match(name)
            if m and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                out.append((int(m.group(1)), f"{self.path}/{name}"))
        return sorted(out)

    def latest_version(self) -> int | None:
        vs = self.versions()
        return vs[-1][0] if vs else None

    def has_version(self, number: int) -> bool:
        return any(n == number for n, _ in self.versions())

    def read(self, number: int | None = None) -> DataFrame | None:
        """The newest snapshot, or snapshot ``number``; None for an empty table."""
        vs = self.versions()
        if number is not None:
            vs = [v for v in vs if v[0] == number]
        if not vs:
            return None
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(vs[-1][1])

    def read_or_empty(self) -> DataFrame:
        df = self.read()
        if df is not None:
            return df
        if self.schema is None:
            raise ValueError(f"table {self.path} has no snapshot and no schema")
        return self.spark.createDataFrame([], self.schema)

    def write(self, df: DataFrame, number: int | None = None, partition_by: str | None = None) -> int:
        """Write ``df`` as a new snapshot, in a folder for each value of ``partition_by``; returns its number."""
        if number is None:
            latest = self.latest_version()
            number = 1 if latest is None else latest + 1
        target = f"{self.path}/v{number:012d}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(target)
        return number


_BATCH = re.compile(r"^e(\d{12})-[0-9a-f]+$")


class BatchLog:
    """An append-only table written one micro-batch at a time, exactly once per batch id.

    Batch ``n`` lands in its own folder ``e<n>-<id>/``; a folder counts once
    its ``_SUCCESS`` marker exists. A replayed batch whose folder is already
    complete is skipped, and a half-written attempt is never read, so restarts
    neither lose nor repeat rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema=None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def batches(self) -> dict[int, str]:
        done: dict[int, str] = {}
        for name in list_dirs(self.spark, self.path):
            m = _BATCH.match(name)
            if m and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                done.setdefault(int(m.group(1)), f"{self.path}/{name}")
        return done

    def has_batch(self, batch_id: int) -> bool:
        return batch_id in self.batches()

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write batch ``batch_id`` unless it is already complete; returns whether it wrote."""
        if self.has_batch(batch_id):
            return False
        df.write.mode("errorifexists").parquet(f"{self.path}/e{batch_id:012d}-{uuid.uuid4().hex[:12]}")
        return True

    def read(self) -> DataFrame:
        paths = [p for _, p in sorted(self.batches().items())]
        if not paths:
            if self.schema is None:
                raise ValueError(f"log {self.path} has no batch and no schema")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*paths)


_PART = "_part"


class PartitionedSnapshots:
    """A keyed table kept as per-partition snapshots, so an upsert rewrites only what it touches.

    Each write lands in a new version folder ``v<n>-<id>/`` holding one
    sub-folder per partition value it rewrites; the table is, for every
    partition value, its copy in the newest complete version. The partition
    value is computed from the rows by ``partition`` (for example the day of a
    timestamp), so a key always falls in one partition and merging a batch
    needs only the partitions the batch reaches.
    """

    def __init__(self, spark: SparkSession, path: str, schema, partition, sort_by: tuple[str, ...] = ()):
        """``sort_by``: columns that order the rows of a partition over its files; the first one also gets a Bloom filter."""
        self.sort_by = sort_by
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition = partition

    def versions(self) -> list[tuple[int, str]]:
        out = []
        for name in list_dirs(self.spark, self.path):
            m = _NAME.match(name)
            if m and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                out.append((int(m.group(1)), f"{self.path}/{name}"))
        return sorted(out)

    def latest_version(self) -> int | None:
        vs = self.versions()
        return vs[-1][0] if vs else None

    def current(self) -> dict[str, str]:
        """Partition value to the folder of its newest copy."""
        found: dict[str, str] = {}
        for _, folder in self.versions():
            for sub in list_dirs(self.spark, folder):
                if sub.startswith(f"{_PART}="):
                    found[sub[len(_PART) + 1:]] = f"{folder}/{sub}"
        return found

    def _read_paths(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(*paths).na.drop("all")

    def read(self, values: list[str] | None = None) -> DataFrame:
        """The whole table, or only the partitions named in ``values``."""
        cur = self.current()
        keep = cur.values() if values is None else [cur[v] for v in values if v in cur]
        return self._read_paths(sorted(keep))

    def partition_values(self, df: DataFrame) -> list[str]:
        """Distinct partition values of ``df``: one per calendar day or bucket, a short list."""
        return sorted(r[0] for r in df.select(self.partition.cast("string")).distinct().collect() if r[0] is not None)

    def write_partitions(self, df: DataFrame, number: int, only: list[str] | None = None) -> None:
        """Write ``df`` as version ``number``, replacing the partitions its rows fall in, or those named in ``only``.

        A partition named there may end up empty: each of them also gets one blank row, which readers skip.
        """
        target = f"{self.path}/v{number:012d}-{uuid.uuid4().hex[:12]}"
        rows = df.withColumn(_PART, self.partition.cast("string"))
        if only is not None:
            blank = self.spark.createDataFrame([(part,) for part in only], f"{_PART} string")
            rows = rows.where(F.col(_PART).isin(only)).unionByName(blank, allowMissingColumns=True)
        options = {}
        if self.sort_by:
            order = [_PART, *self.sort_by]
            rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
            options[f"parquet.bloom.filter.enabled#{self.sort_by[0]}"] = "true"
        rows.write.options(**options).mode("errorifexists").partitionBy(_PART).parquet(target)
