"""Spark session construction and the shared folder that jobs write into.

Jobs that store tables, snapshots or streaming state write below the
cluster's checkpoint folder (``spark.checkpoint.dir``), which a cluster names
on shared storage so that a lost executor or driver can be replaced without
losing written data. Only when the session names no such folder, as in a
local test, is a fresh temporary folder made and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str = "local[*]",
    app_name: str = "cartwheel",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session configured for the cartwheel jobs.

    Adaptive execution stays on so that Spark coalesces small shuffle
    partitions and splits skewed join partitions at run time.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder; a local session gets a temporary one if unset.

    On a cluster a machine's own folder would be missed by the others, so there
    the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    local = tempfile.mkdtemp(prefix="cartwheel-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/cartwheel/{label}-{uuid.uuid4().hex[:12]}"


def stored_once(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once, into the shared folder, for plans that use it more than once.

    With ``spark.cleaner.referenceTracking.cleanCheckpoints`` on, Spark removes
    the files when nothing refers to the result any more.
    """
    spark = frame.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return frame.checkpoint()
