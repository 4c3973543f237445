"""Session settings and the shared work folder.

Jobs that write (replicas, ledgers, stream checkpoints) place their files
under the folder the cluster names in ``spark.checkpoint.dir``, which on a
cluster is shared storage every executor can reach. Only a local session
without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app: str = "mirrorkit", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like the cluster: UTC, AQE on, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a fresh temporary folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mirrorkit-"))
    return sc.getCheckpointDir().rstrip("/")


def stage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Compute ``df`` once into a Parquet table under the checkpoint folder and read it back.

    Used where a derived result feeds several later steps (the per-table
    keys, version ranges, mergeable tables, reduced net changes): without
    it every reference would re-run the whole derivation, and a lost
    executor would replay a long lineage instead of re-reading reliable
    files. One write computes it once (an eager ``checkpoint()`` of an
    uncached plan computes it twice), and the read-back carries real file
    sizes, so a small result is broadcast into joins with the large feed
    instead of the feed being shuffled.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
