"""Session settings and the shared work folder for job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a fraud-analytics session should run with: adaptive execution re-plans
# joins and partition counts from runtime sizes, splits skewed shuffle partitions
# (one merchant can hold a large share of all rows) and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "payguard", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; job outputs need a folder shared by the whole cluster"
        )
    # Local sessions only: a private folder on this machine stands in for the shared one.
    root = tempfile.mkdtemp(prefix="payguard-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one job run under the cluster's shared checkpoint folder.

    The folder name carries a unique run id, so concurrent or repeated runs never
    overwrite each other's outputs.
    """
    root = _checkpoint_root(spark).rstrip("/")
    return "/".join([root, "payguard", *parts, uuid.uuid4().hex])


def join_path(base: str, *parts: str) -> str:
    return os.path.join(base, *parts) if "://" not in base else "/".join([base.rstrip("/"), *parts])


def checkpointed(df):
    """Eagerly checkpoint ``df`` into the shared checkpoint folder and return the result.

    Used where one table feeds several passes (quantile boundaries, range totals,
    running windows, model fits): it is computed once, and a lost executor recomputes
    from the checkpoint instead of from the start of the lineage.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(_checkpoint_root(spark))
    return df.checkpoint()
