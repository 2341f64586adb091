"""Session construction and the shared checkpoint folder."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, ANSI arithmetic, adaptive
# execution with skew-join splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "galena",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    On a cluster, leave ``master`` unset so the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def cluster_conf(total_cores: int, partition_mb: int = 256) -> dict[str, str]:
    """Sizing for a large cluster: about three shuffle partitions per core as
    the starting point that adaptive execution coalesces, scan splits and
    post-shuffle partitions of ``partition_mb``, and skew splitting of
    partitions five times the median."""
    return {
        "spark.sql.shuffle.partitions": str(max(200, 3 * total_cores)),
        "spark.sql.files.maxPartitionBytes": f"{partition_mb}m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{partition_mb}m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{partition_mb}m",
    }


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, job state and job output.

    It is the one the cluster names in ``spark.checkpoint.dir``. In local mode
    the setting may be absent; then it is ``_checkpoints`` below the session's
    warehouse folder, the same one in every session. On a cluster a missing
    setting is an error, as executors would write to their own disks.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise ValueError(f"spark.checkpoint.dir must name a shared folder when running on {master}")
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A folder for ``job``'s state and output below the shared checkpoint
    folder, one per input location, so rerunning a job on the same input
    resumes its own state."""
    import hashlib

    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/{job}/{tag}"


def run_folder(spark: SparkSession, job: str, source: str) -> str:
    """A new folder below ``job_folder`` for a run that must start from
    nothing."""
    import uuid

    return f"{job_folder(spark, job, source)}/{uuid.uuid4().hex}"
