"""Spark session setup and shared-storage locations."""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC clock arithmetic and adaptive execution,
# which coalesces small shuffle partitions and splits skewed ones at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


# File streams forget files older than this behind the newest one; late deliveries must never be.
MAX_FILE_AGE = "36500d"


def build_session(app_name: str = "tarmac", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session with the package defaults; on a cluster leave ``master`` unset."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Up to so many partitions, a shuffle writes rows straight to files. With more, every task first holds
# its rows in memory to sort them, and spills what doesn't fit.
DIRECT_PARTITIONS = 200


def dealt_out(df: DataFrame, *columns: str) -> DataFrame:
    """Shuffle whole rows by their values in ``columns``."""
    if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) > DIRECT_PARTITIONS:
        return df.repartition(DIRECT_PARTITIONS, *columns)
    return df.repartition(*columns)


def gathered(df: DataFrame, *columns: str) -> DataFrame:
    """Bring rows with equal ``columns`` together for a partitioned write; what is too large for one task is split."""
    partitions = min(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), DIRECT_PARTITIONS)
    return df.hint("rebalance", partitions, *columns)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts, streaming checkpoints and job scratch space live there, so
    they survive the loss of any executor. Raises when the setting is absent:
    a machine-local folder would not be visible to other nodes.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext at the checkpoint root so ``DataFrame.checkpoint`` works."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def configured_checkpoint_root(spark: SparkSession) -> str | None:
    """The checkpoint root when the cluster names one, else None."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame that later stages reuse many times.

    With a shared checkpoint folder configured, the rows are checkpointed
    there, so a lost executor never forces recomputation of the upstream
    shuffles. Without one, they are persisted in memory and on disk and Spark
    recomputes lost blocks from lineage.
    """
    spark = df.sparkSession
    if configured_checkpoint_root(spark):
        ensure_checkpoint_dir(spark)
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def written_copy(df: DataFrame, name: str) -> DataFrame:
    """Write rows that are read again to the checkpoint folder as a parquet table, and read them back.

    A table takes a fraction of a checkpoint's space, but doesn't keep rows in their
    partitions. Without a checkpoint folder, the rows are persisted.
    """
    spark = df.sparkSession
    if not configured_checkpoint_root(spark):
        return cut_lineage(df)
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def artifact_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for a saved artefact (such as a model): under the checkpoint root or the warehouse."""
    root = configured_checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return os.path.join(root, "tarmac-artifacts", f"{name}-{uuid.uuid4().hex[:12]}")
