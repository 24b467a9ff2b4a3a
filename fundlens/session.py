"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job in this library expects. Adaptive execution re-plans joins
# from measured sizes (broadcasting small per-group statistics, splitting skewed
# partitions) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Fund exports repeat JSON keys; the last value wins, as in most JSON readers.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "fundlens", **conf: str) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` plus any overrides given as keyword args."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for job state (tables, stream checkpoints) inside the shared checkpoint folder.

    The folder is the SparkContext's checkpoint directory, which a cluster
    sets with ``spark.checkpoint.dir`` to shared storage. Only a local-mode
    session with no checkpoint directory gets a new private one, so that
    ``checkpoint()`` and the jobs' state have somewhere to go.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fundlens-"))
        base = sc.getCheckpointDir()
    path = base.rstrip("/") + "/" + name
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under ``work_dir(spark, name)``."""
    import uuid

    return work_dir(spark, f"{name}/{uuid.uuid4().hex}")
