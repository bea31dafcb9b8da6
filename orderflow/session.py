"""Spark session settings and the shared work folder.

Jobs that materialise intermediate tables, cut lineage or keep streaming
state write under the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every session running these jobs should carry: adaptive query
# execution re-plans joins and coalesces partitions at runtime, and splits
# skewed join partitions (one manufacturer or customer can hold a large share
# of all order lines).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "orderflow",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``checkpoint_dir`` is only applied when the environment does not already
    name one in ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not named and checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the session names none: intermediate tables must live on storage
    every executor can reach, never on one machine's local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "intermediate tables and streaming state"
        )
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, "orderflow", *parts, uuid.uuid4().hex)
