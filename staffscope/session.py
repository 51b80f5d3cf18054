"""Spark session defaults and the shared work folder of a job."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "staffscope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect.

    On a cluster, leave ``master`` unset and pass cluster settings in
    ``conf``; ``spark.checkpoint.dir`` should name a shared folder.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stored tables, stream checkpoints and lineage cuts.

    It is ``spark.checkpoint.dir`` as the cluster names it, else the
    context's checkpoint folder, else the session's warehouse folder (where
    managed tables live). All are read from the session; none is invented
    here, and each must be visible to every executor on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for "
            "stored tables and checkpoints")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job below the checkpoint root.

    Without ``run_id`` every call gets a fresh folder, so runs never clear
    or overwrite each other's output.
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    return os.path.join(checkpoint_root(spark), "staffscope", job, run_id)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point Spark's RDD checkpointing at the shared folder as well."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root
