"""Cutting lineage in the shared checkpoint folder.

Jobs materialize intermediate results with ``DataFrame.checkpoint``, which
writes them to the folder the session names in ``spark.checkpoint.dir`` (a
shared file system on a cluster, so a lost executor loses nothing). When a
session names no such folder, one is taken under the session's SQL warehouse
folder, which is shared storage on a cluster as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if warehouse.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{warehouse}/_vitrine_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Points the SparkContext at the checkpoint folder when it has none."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_folder(spark))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialized in the shared checkpoint folder, lineage cut."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
