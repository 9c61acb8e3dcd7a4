"""Session helpers: shared folders and defaults."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage is cut by writing into this folder, which every executor of a
    cluster can reach.  A session without the setting is a configuration
    error on a cluster; tests set it themselves.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Set the checkpoint folder only where the session has none (tests)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        spark.conf.set("spark.checkpoint.dir", fallback)
        root = fallback
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/drawstats/{name}-{uuid.uuid4().hex[:12]}"


# Session setting: "true" keeps intermediates read by several branches of a
# job (clean history, positions, item waits) once computed.
SHARE_INTERMEDIATES = "spark.drawstats.shareIntermediates"


def pinned(df: DataFrame) -> DataFrame:
    """``df``, kept once computed when the session asks for shared intermediates.

    A job that reads one intermediate in several branches (a per-block
    summary and its detail rows, or several statistics of one history)
    otherwise recomputes it, shuffles included, once per branch.  On a large
    history the deduplication shuffle dominates, and keeping its result
    (memory first, spilling to the executors' disks) saves one full shuffle
    per extra branch; a partition lost with its executor is recomputed from
    a short lineage.  On small inputs recomputing is cheaper than caching,
    so sharing is off unless ``spark.drawstats.shareIntermediates`` is true.
    """
    share = df.sparkSession.conf.get(SHARE_INTERMEDIATES, "false").strip().lower() == "true"
    return df.persist(StorageLevel.MEMORY_AND_DISK) if share else df
