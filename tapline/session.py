"""Session-level helpers: where jobs keep the tables they write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _configured_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    return spark.sparkContext.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that materialise intermediate tables or cut lineage write there, so
    every executor sees the same files.  When the setting is absent the
    session's warehouse folder is used and registered as the checkpoint folder.
    """
    root = _configured_root(spark)
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tapline"
    spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable by pointing it at the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/checkpoints")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one job run's tables."""
    return f"{shared_root(spark)}/tapline/{name}-{uuid.uuid4().hex[:12]}"
