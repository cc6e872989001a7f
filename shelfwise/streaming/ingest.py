"""Streaming ingest of store sales deliveries.

Both jobs read a folder of Parquet files as they land and keep their progress
in a checkpoint folder, so a stopped job resumes where it left off and a
replayed micro-batch is never counted twice:

* ``ingest_store_sales`` keeps one row per (item, ticket): a streaming
  ``dropDuplicates`` on the key remembers every key in the state store (no
  watermark, so a copy arriving however late is still recognised), and the
  file sink's commit log makes appends exactly-once.
* ``daily_store_revenue`` de-duplicates the same way, then maintains lines and
  net paid per (store, day).  Each micro-batch saves the whole, small, result
  as a new version beside the previous one, so readers always find a complete
  one, and a replay saves the same version again.

Late rows are never dropped: neither job uses a watermark, which is what
"accepted however late" requires.  State is kept by the RocksDB provider
when the session does not name another, so it can outgrow memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfwise.functions.dates import key_to_date
from shelfwise.schema import DELIVERED

KEY = ["ss_item_sk", "ss_ticket_number"]
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(spark: SparkSession) -> None:
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) or \
            "HDFSBackedStateStoreProvider" in spark.conf.get(
                "spark.sql.streaming.stateStore.providerClass", ""):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def sales_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(DELIVERED["store_sales"].schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_batches(writer: DataStreamWriter, max_batches: int | None = None) -> StreamingQuery:
    """Consume what has landed and stop, or stop after ``max_batches`` micro-batches (an interruption)."""
    if max_batches is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    query = writer.trigger(processingTime="0 seconds").start()
    while len(query.recentProgress) < max_batches and query.isActive:
        query.awaitTermination(0.5)
    query.stop()
    return query


def ingest_store_sales(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True,
                       max_batches: int | None = None) -> StreamingQuery:
    """Start (or resume) the deduplicating ingest; returns the streaming query.

    With ``available_now`` the query consumes what has landed and stops.
    ``max_batches`` stops it after that many micro-batches instead (to
    simulate an interruption).
    """
    use_rocksdb(spark)
    writer = (sales_stream(spark, source, files_per_batch).dropDuplicates(KEY)
              .writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if max_batches is None and not available_now:
        return writer.start()
    return run_batches(writer, max_batches)


def daily_revenue(distinct_sales: DataFrame) -> DataFrame:
    """Lines and net paid per store and day (rows with store and date present)."""
    return (distinct_sales.where(F.col("ss_store_sk").isNotNull()
                                 & F.col("ss_sold_date_sk").isNotNull())
            .groupBy("ss_store_sk", key_to_date("ss_sold_date_sk").alias("sold_date"))
            .agg(F.count(F.lit(1)).cast("long").alias("lines"),
                 F.sum("ss_net_paid").cast("decimal(17,2)").alias("net_paid")))


def daily_store_revenue(spark: SparkSession, source: str, result: str, checkpoint: str,
                        files_per_batch: int | None = None, max_batches: int | None = None) -> StreamingQuery:
    """Start (or resume) the running daily revenue; read it with :func:`current_revenue`.

    Two folders under ``result`` take turns.  A version is one file, so it
    appears all at once, and the version before it stays until the next one.
    """
    use_rocksdb(spark)
    agg = daily_revenue(sales_stream(spark, source, files_per_batch).dropDuplicates(KEY))

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("version", F.lit(batch_id)).repartition(1)
         .write.mode("overwrite").parquet(f"{result}/turn={batch_id % 2}"))

    return run_batches(agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
                       .foreachBatch(publish), max_batches)


def current_revenue(spark: SparkSession, result: str) -> DataFrame:
    """The newest version that :func:`daily_store_revenue` has saved."""
    versions = spark.read.parquet(result)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == newest).drop("version", "turn")
