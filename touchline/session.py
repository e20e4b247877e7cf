"""Spark session settings and the shared work folder.

Jobs that write tables (the star-schema load, reports, streaming sinks) keep
their output under the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared by every executor, so written tables and checkpoints
survive the loss of any one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "touchline",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
    driver_memory: str = "8g",
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution turned on.

    Adaptive query execution re-plans joins at run time: a side whose measured
    size is under ``spark.sql.autoBroadcastJoinThreshold`` is broadcast, any
    larger side goes through a sort-merge join, and skewed join partitions are
    split. Timestamps are handled in UTC. ``driver_memory`` only matters for
    local mode, where the driver also runs the tasks. ``shuffle_partitions``
    unset leaves Spark's own setting, which a cluster sizes for its data.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The setting is read from the session. Only a local-mode session without
    one gets a fresh folder of its own, since its executors share one disk.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before running jobs that write tables"
        )
    folder = tempfile.mkdtemp(prefix="touchline-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder under the checkpoint root for one run of a job; writers create it."""
    root = checkpoint_root(spark)
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
