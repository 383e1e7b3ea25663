"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK: dict[str, str] = {}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "marketlens") -> SparkSession:
    """A local session with the settings the reports assume.

    Adaptive execution re-plans joins and coalesces small shuffle
    partitions at run time; the session time zone is UTC so that timestamp
    cut-offs do not move with the machine.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def stream_session(spark: SparkSession) -> SparkSession:
    """A session for streams that keep state, with the settings of ``spark`` but few state partitions.

    There are no more than the cluster has cores, or eight if it has fewer.
    Every batch saves each partition of the state, also those that it did not
    change, so a partition count meant for large joins would take most of the
    time of a small batch.  A stream that restarts keeps the count it began with.

    Folders and files that arrived are listed in as many tasks, instead of one
    task for each, since every batch lists its own files again.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    cores = max(8, spark.sparkContext.defaultParallelism)
    session.conf.set("spark.sql.shuffle.partitions", min(int(spark.conf.get("spark.sql.shuffle.partitions")), cores))
    listing = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    session.conf.set(listing, min(int(spark.conf.get(listing)), cores))
    return session


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (or a directory set with
    ``SparkContext.setCheckpointDir``).  Only a local session without one
    gets a fresh private folder, so that tests and single-machine runs work;
    on a cluster the setting is required, because a machine-local folder
    would not survive the loss of an executor.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_WORK:
        folder = tempfile.mkdtemp(prefix="marketlens-")
        spark.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
        _LOCAL_WORK[key] = folder
    return _LOCAL_WORK[key]


def job_dir(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of a job, under the shared folder.

    Runs never share a folder: results returned earlier stay readable, also
    when the same job runs on other tables or a later run fails.
    """
    return f"{shared_dir(spark)}/marketlens/{job}/run-{uuid.uuid4().hex[:12]}"
