"""Intermediate tables in the shared folder that every executor can reach."""

from __future__ import annotations

import contextlib
import gc
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from emporium.session import checkpoint_root, has_checkpoint_dir


# Bytes of an Arrow batch between Spark and Python; a task holds a few of them at a time.
BATCH_BYTES = 4 << 20
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def bound_batches(spark: SparkSession) -> None:
    """Let batches of rows that hold whole texts end by their size; by default they end after 10,000 rows."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def shared_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; a fresh local one is set where the session names none."""
    if not has_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="emporium-"))
    return checkpoint_root(spark)


@contextlib.contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries started within delete their shuffle files as they end, whatever still refers to them."""
    before = spark.conf.get(REMOVE_SHUFFLES)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)


class Scratch:
    """Tables that one job writes and reads back.

    Writing a table cuts its lineage: a lost executor costs the tasks that
    read it, not the work before it. ``drop`` removes a table that this
    instance wrote, once nothing will read it again. Batches of these jobs are bounded by their size.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        bound_batches(spark)
        self.spark = spark
        self.root = f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"
        self._written: dict[int, str] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}-{uuid.uuid4().hex[:8]}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = self.path(name)
        with _shuffles_removed(self.spark):
            df.write.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self._written[id(kept)] = path
        kept._scratch_path = path
        return kept

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            path = self._written.pop(id(table), None)
            if path:
                self._delete(path)

    def release(self) -> None:
        """Free the disk that shuffles of finished jobs still take; Spark does so when its driver collects garbage."""
        gc.collect()
        self.spark._jvm.System.gc()

    def clear(self) -> None:
        """Remove all tables of this instance, once nothing will read them again."""
        self._written.clear()
        self._delete(self.root)

    def _delete(self, path: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
