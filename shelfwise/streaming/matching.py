"""Matching returns to their store sales while both arrive as streams.

Both streams meet in one running aggregate on item and ticket, which remembers
every sale and every return however long the other takes; repeated deliveries
change nothing.  Each micro-batch appends the returns it touched as a new
version, in a folder of its own that a replay rewrites, and readers take the
latest version of each return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schema import DELIVERED
from shelfwise.streaming.ingest import run_batches, use_rocksdb

SALE = ["ss_sold_date_sk", "ss_quantity", "ss_sales_price"]
RETURN = ["sr_returned_date_sk", "sr_return_quantity"]


def _arriving(spark: SparkSession, table: str, source: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(DELIVERED[table].schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def match_returns(spark: SparkSession, sales: str, returns: str, result: str, checkpoint: str,
                  files_per_batch: int | None = None, max_batches: int | None = None):
    """Start or resume matching the files landing in ``sales`` and ``returns``; read with :func:`matched_returns`.

    Consumes what has landed and stops, or stops after ``max_batches`` micro-batches.
    """
    use_rocksdb(spark)
    sold = _arriving(spark, "store_sales", sales, files_per_batch).select(
        F.col("ss_ticket_number").alias("sr_ticket_number"), F.col("ss_item_sk").alias("sr_item_sk"),
        F.struct(*SALE).alias("sale"))
    back = _arriving(spark, "store_returns", returns, files_per_batch).select(
        "sr_ticket_number", "sr_item_sk", F.struct(*RETURN).alias("back"))
    met = (sold.unionByName(back, allowMissingColumns=True).groupBy("sr_ticket_number", "sr_item_sk")
           .agg(F.max("sale").alias("sale"), F.max("back").alias("back")).where(F.col("back").isNotNull()))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result}/batch={batch_id}")

    return run_batches(met.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                       .foreachBatch(publish), max_batches)


def matched_returns(spark: SparkSession, result: str) -> DataFrame:
    """Every return so far, with ``matched`` and the columns of its sale where that has arrived."""
    latest = (spark.read.parquet(result).groupBy("sr_ticket_number", "sr_item_sk")
              .agg(F.max(F.struct("batch", "back", "sale")).alias("last")))
    return latest.select("sr_ticket_number", "sr_item_sk", *[f"last.back.{c}" for c in RETURN],
                         F.col("last.sale").isNotNull().alias("matched"), *[f"last.sale.{c}" for c in SALE])
