"""Append-only table store: versions plus a log, so no write ever deletes.

``publish`` writes a table to a new version folder and then appends a
one-row log entry naming it.  Readers take the latest log entry, so a load
that stops half way leaves an unreferenced folder and the previous version
stays current.  Rerunning is always safe.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import job_dir

LOG = "_log"


def _stamp() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _found(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _found(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _found(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def latest_entry(spark: SparkSession, base: str, name: str) -> dict | None:
    """The newest log entry of a table, or None if it was never published."""
    log_dir = f"{base}/{LOG}/{name}"
    if not path_exists(spark, log_dir):
        return None
    entries = spark.read.parquet(f"{log_dir}/*")
    row = entries.orderBy(F.col("stamp").desc()).first()
    return row.asDict() if row else None


def publish(df: DataFrame, base: str, name: str, **meta) -> dict:
    """Write ``df`` as a new version of ``name`` and log it; returns the entry."""
    stamp = _stamp()
    version = f"{base}/{name}/v-{stamp}"
    df.write.mode("errorifexists").parquet(version)
    return record(df.sparkSession, base, name, version, stamp, **meta)


def record(spark: SparkSession, base: str, name: str, path: str, stamp: str | None = None, **meta) -> dict:
    """Log the table written at ``path`` as the newest version of ``name``; returns the entry."""
    stamp = stamp or _stamp()
    entry = {"stamp": stamp, "table": name, "path": path, **{k: str(v) for k, v in meta.items()}}
    cols = list(entry)
    spark.createDataFrame([tuple(entry[c] for c in cols)], ", ".join(f"{c} string" for c in cols)) \
        .coalesce(1).write.mode("errorifexists").parquet(f"{base}/{LOG}/{name}/{stamp}")
    return entry


def read_current(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    entry = latest_entry(spark, base, name)
    return spark.read.parquet(entry["path"]) if entry else None


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a report to a new folder under the session's work folder and read it back."""
    path = job_dir(df.sparkSession, f"reports/{name}", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
