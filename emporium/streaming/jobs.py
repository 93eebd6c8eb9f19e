"""Streaming jobs over landing folders, with checkpointed progress and idempotent sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from emporium.operators.versions import OrderChildren, incoming_versions, keep_higher_version
from emporium.schemas import RAW_SCHEMAS
from emporium.session import configure
from emporium.sources.catalog import BUCKET_COLUMN, fresh_table, upsert_bucketed
from emporium.sources.files import CSV_OPTIONS

# State of deduplication and aggregation lives in RocksDB on executor disks
# and is checkpointed, so it can grow past executor memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _prepare(spark: SparkSession) -> None:
    configure(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def _upsert_once(batch: DataFrame, target: str, keys: list[str]) -> None:
    """Upsert a micro-batch that is read twice (keys and rows) after computing it once.

    A stateful micro-batch must run its plan once per batch; persisting it
    keeps the state store from being updated twice by the two reads.
    """
    kept = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        upsert_bucketed(kept, target, keys)
    finally:
        kept.unpersist()


def _run(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def order_stream(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """Raw order rows as they land in ``folder`` as Parquet files."""
    return (
        spark.readStream.schema(RAW_SCHEMAS["raw_orders"])
        .option("maxFilesPerTrigger", files_per_batch).parquet(folder)
    )


def stream_orders_into_fact(
    spark: SparkSession, folder: str, target: str, checkpoint: str, children: OrderChildren,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Upsert every micro-batch of raw orders into the order fact table ``target``.

    Each batch is merged with the version rule of :mod:`emporium.operators.versions`;
    only the order-id buckets the batch touches are rewritten, and a replayed
    batch is a no-op.
    """
    _prepare(spark)

    def apply(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            upsert_bucketed(incoming_versions(kept, children), target, ["order_id"],
                            resolve=keep_higher_version)
        finally:
            kept.unpersist()

    _run(order_stream(spark, folder, files_per_batch).writeStream.foreachBatch(apply), checkpoint)
    return fresh_table(spark, target).drop(BUCKET_COLUMN, "_rank")


def stream_hourly_order_counts(
    spark: SparkSession, folder: str, target: str, checkpoint: str, files_per_batch: int = 1000
) -> DataFrame:
    """Distinct orders per one-hour purchase window, updated by late rows of any age.

    There is deliberately no watermark: a row months late still updates its
    window. Deduplication state (window, order) and window counts live in the
    checkpointed state store; each batch upserts the changed windows.
    """
    _prepare(spark)
    counts = (
        order_stream(spark, folder, files_per_batch)
        .where(F.col("order_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
        .select(F.window("order_purchase_timestamp", "1 hour").alias("w"), "order_id")
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "order_id")
        .dropDuplicates(["window_start", "order_id"])
        .groupBy("window_start", "window_end")
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        _upsert_once(batch, target, ["window_start"])

    _run(counts.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    return fresh_table(spark, target).drop(BUCKET_COLUMN)


def stream_low_score_alerts(
    spark: SparkSession, folder: str, target: str, checkpoint: str, files_per_batch: int = 1000
) -> DataFrame:
    """One alert per (review_id, order_id) scored 1 or 2, with its lowest score and earliest date.

    The aggregation state keeps each pair once; the sink is an upsert on the
    pair, so repeats and replays never add a second alert.
    """
    _prepare(spark)
    alerts = (
        spark.readStream.schema(RAW_SCHEMAS["raw_order_reviews"])
        .option("maxFilesPerTrigger", files_per_batch).parquet(folder)
        .where(F.col("review_score").isin(1, 2))
        .groupBy("review_id", "order_id")
        .agg(
            F.min("review_score").cast("bigint").alias("review_score"),
            F.min("review_creation_date").alias("review_creation_ts"),
        )
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        _upsert_once(batch, target, ["review_id", "order_id"])

    _run(alerts.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    return fresh_table(spark, target).drop(BUCKET_COLUMN)


def land_csv_files(
    spark: SparkSession, folder: str, sink: str, checkpoint: str, schema: T.StructType,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Append CSV files landing in ``folder`` to the Parquet table at ``sink``, exactly once.

    The file source records processed files in the checkpoint and the file
    sink commits each batch in its metadata log, so after a restart only new
    files are read and readers of ``sink`` never see a batch twice.
    """
    _prepare(spark)
    stream = (
        spark.readStream.schema(schema).options(**CSV_OPTIONS)
        .option("maxFilesPerTrigger", files_per_batch).csv(folder)
    )
    _run(stream.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.parquet(sink)
