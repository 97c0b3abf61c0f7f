"""Session-level helpers: where jobs may write intermediate and result tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system path (HDFS, S3, ...), so
    every executor and a restarted driver see the same files. In local mode an
    unset setting falls back to a fresh folder on the local disk, which is
    then also registered as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cinelake-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared root for one job run's tables."""
    return f"{shared_root(spark)}/cinelake/{label}-{uuid.uuid4().hex[:12]}"


def table_path(spark: SparkSession, sf_dir: str, name: str) -> str:
    """Path of a landed input table ``name`` inside the folder ``sf_dir``."""
    return f"{sf_dir.rstrip('/')}/{name}.parquet"
