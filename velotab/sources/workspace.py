"""Where jobs put their own outputs when the caller names no folder.

On a cluster this is the shared folder set as ``spark.checkpoint.dir``. A
local session without that setting gets a fresh folder of its own; a cluster
session without it is refused, because executor-local folders are not shared.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local folder only in local mode."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="velotab-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def materialize_small(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write a small aggregate to the checkpoint folder, as one partition, and
    continue from it. The merge of partial results stays parallel; only finished
    rows move to the one partition.

    Later steps then read a few rows instead of re-planning down to the scan,
    and a lost executor does not force the records to be read again. Only for
    aggregates with a known small bound (usage cells, per-station counts,
    result tables), which one task writes as one file.
    """
    checkpoint_root(spark)
    return df.repartition(1).checkpoint(eager=True)


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A folder path no earlier run used, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/velotab-work/{name}-{uuid.uuid4().hex[:12]}"
