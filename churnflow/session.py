"""Session helpers: the shared folder for checkpoints and stored tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "churnflow.workspace"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory). Only a local-mode session without one gets a fresh folder of its
    own; a cluster must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder for "
            "checkpoints and stored tables"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="churnflow-ckpt-"))
    return sc.getCheckpointDir()


def workspace_root(spark: SparkSession) -> str:
    """Root folder for stored tables, models and runs.

    ``churnflow.workspace`` if the session sets it, else a folder inside the
    checkpoint directory.
    """
    root = spark.conf.get(WORKSPACE_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/churnflow"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    Used where a plan must be computed exactly once (sampled range bounds, seeded
    draws) so that a lost executor recomputes nothing inconsistent.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def checkpointed(df: DataFrame) -> DataFrame:
    """As :func:`materialize`, but written straight away instead of being cached first.

    One pass over the rows, and none of them held in memory. Spark may join small
    partitions on the way, unless the plan sets their number.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200
