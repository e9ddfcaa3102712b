"""Where jobs keep the tables they write: a fresh folder under the cluster's shared folder.

The shared folder is the one the session names in ``spark.checkpoint.dir``
(or the SparkContext's checkpoint directory). Every run writes into a new
sub-folder, so a job never deletes or overwrites what it did not create.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error if the session names none."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    ctx = spark.sparkContext.getCheckpointDir()
    if ctx:
        return ctx.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/fjordgraph/{job}-{stamp}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty if it does not exist."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of every file under ``paths``: name, length and modification time.

    Any rewrite or append to the inputs changes it; listing runs on the driver
    against the file system's metadata only.
    """
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(entries)).encode("utf-8")).hexdigest()[:32]


def first_complete(spark: SparkSession, parent: str, leaf: str) -> str | None:
    """``parent/<run>/leaf`` of the first run whose ``leaf`` holds a ``_SUCCESS`` marker."""
    for run in list_dirs(spark, parent):
        candidate = f"{parent}/{run}/{leaf}"
        if path_exists(spark, f"{candidate}/_SUCCESS"):
            return candidate
    return None
