"""Session settings every job relies on.

Jobs receive a caller's ``SparkSession``; :func:`configure` pins the settings
whose defaults would change results (time zone, ANSI casts) and turns on the
adaptive execution features the plans are designed around.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that change results: UTC dates and durations, strict casts.
RESULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}

# Settings for scale: runtime re-planning, skew splitting, small-partition merging.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin UTC and ANSI mode and enable adaptive execution on ``spark``."""
    for key, value in {**RESULT_SETTINGS, **SCALE_SETTINGS}.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Streaming progress, lineage cuts and scratch tables go below it. It must be
    set on the session (``spark.checkpoint.dir``) or on the context.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def has_checkpoint_dir(spark: SparkSession) -> bool:
    return bool(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())


def computed_once(df):
    """``df`` written to the shared checkpoint folder when one is set, so later reads reuse it.

    This also cuts the lineage: a lost executor re-reads the checkpoint
    instead of recomputing the inputs. Without a checkpoint folder the frame
    is returned unchanged and recomputed where it is used.
    """
    spark = df.sparkSession
    if not has_checkpoint_dir(spark):
        return df
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def warehouse_root(spark: SparkSession) -> str:
    """Where catalog tables are stored (``spark.sql.warehouse.dir``)."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")
