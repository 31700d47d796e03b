"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that write tables (reports, models, stream checkpoints) write them under
the folder the cluster names in ``spark.checkpoint.dir``.  When a session has
none (a laptop, a test), a fresh folder is made once per session and recorded
in the session configuration so every job of that session shares it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_WORK_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "tidewater",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution on, a 64 MB broadcast ceiling, UTC
    time and the UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.autoBroadcastJoinThreshold", str(64 * 1024 * 1024))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints of this session.

    It is ``spark.checkpoint.dir`` when the cluster names one, else the
    SparkContext's checkpoint folder; only when neither exists is a fresh
    folder made and set as the checkpoint folder (local runs and tests).
    """
    current = spark.sparkContext.getConf().get(_WORK_KEY, None)
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if not sc_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-"))
        sc_dir = spark.sparkContext.getCheckpointDir()
    return sc_dir.rstrip("/")


def job_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder for one job's outputs under the work folder.

    With ``fresh`` a new sub-folder is taken per call so reruns never clash.
    """
    base = os.path.join(work_dir(spark), name)
    if fresh:
        base = os.path.join(base, uuid.uuid4().hex[:12])
    return base


_PACKAGE_PARENT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package when it is not installed.

    Python functions that run in tasks (pandas UDFs, ``mapInPandas``) are
    unpickled by the workers, which import the package by name.  Workers
    started by this session get the package folder on their path; on a
    cluster, ship the package with ``--py-files`` or install it instead.
    """
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if _PACKAGE_PARENT not in paths:
        env["PYTHONPATH"] = os.pathsep.join(paths + [_PACKAGE_PARENT])
