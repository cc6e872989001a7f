"""Maintaining versioned dimensions and refreshing facts.

Changes are applied as DataFrame set operations (anti joins and unions) and
written as a new table version, the merge a table format with row-level
updates would perform in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_item_changes(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply one batch of product changes to a versioned item dimension.

    For each product in the batch the open version (NULL end date) is
    closed the day before the new version starts, and the new row is
    inserted as the open version.  Batch rows whose ``i_item_sk`` already
    exists are ignored, so replaying a batch changes nothing.
    """
    cols = current.columns
    fresh = batch.join(current.select("i_item_sk"), "i_item_sk", "left_anti")
    starts = (fresh.groupBy(F.col("i_item_id").alias("_id"))
              .agg(F.min("i_rec_start_date").alias("_start")))
    closing = current.join(starts, current.i_item_id.eqNullSafe(starts._id), "left")
    closed = closing.select(*[
        F.when(F.col("i_rec_end_date").isNull() & F.col("_start").isNotNull(),
               F.date_sub(F.col("_start"), 1)).otherwise(F.col("i_rec_end_date"))
        .alias("i_rec_end_date") if c == "i_rec_end_date" else F.col(c) for c in cols])
    inserted = fresh.select(*[F.lit(None).cast("date").alias(c) if c == "i_rec_end_date"
                              else F.col(c) for c in cols])
    return closed.unionByName(inserted)


def insert_new_rows(table: DataFrame, refresh: DataFrame, keys: list[str]) -> DataFrame:
    """``table`` plus the rows of ``refresh`` whose key is not there yet.

    The refresh set is de-duplicated on the key too, so a row delivered twice
    in it, or a set inserted twice, adds nothing.
    """
    return table.unionByName(refresh.dropDuplicates(keys).join(table.select(*keys), keys,
                                                               "left_anti"))


def delete_sales_with_returns(sales: DataFrame, returns: DataFrame, date_column: str,
                              first_key: int, last_key: int,
                              sale_keys=("ss_ticket_number", "ss_item_sk"),
                              return_keys=("sr_ticket_number", "sr_item_sk")
                              ) -> tuple[DataFrame, DataFrame]:
    """Remove sales dated in [first_key, last_key] and the returns of those sales."""
    in_range = F.col(date_column).between(first_key, last_key)
    deleted = sales.where(in_range).select(*[F.col(k).alias(r) for k, r in zip(sale_keys, return_keys)])
    kept_sales = sales.where(~in_range | F.col(date_column).isNull())
    kept_returns = returns.join(deleted, list(return_keys), "left_anti")
    return kept_sales, kept_returns


def apply_item_batches(spark, initial: DataFrame, batches: list[DataFrame], target: str) -> DataFrame:
    """Load ``initial`` and merge each batch in order, rewriting the dimension each time.

    Every merged state is written as a new version folder (``v0``, ``v1``,
    ...), so a batch never reads the files it replaces and each step's
    lineage is cut at the written table.
    """
    initial.write.mode("overwrite").parquet(f"{target}/v0")
    schema = initial.schema
    for i, batch in enumerate(batches, start=1):
        current = spark.read.schema(schema).parquet(f"{target}/v{i - 1}")
        merge_item_changes(current, batch).write.mode("overwrite").parquet(f"{target}/v{i}")
    return spark.read.schema(schema).parquet(f"{target}/v{len(batches)}")


def refresh_store_sales(spark, sales: DataFrame, returns: DataFrame, refresh: DataFrame,
                        first_key: int, last_key: int, target: str) -> tuple[DataFrame, DataFrame]:
    """Insert a refresh set of sales, then delete a date range of sales and their returns.

    Step one is keyed on (ticket, item), so inserting the same set twice adds
    nothing.  Each step writes a new table version under ``target``.
    """
    s_schema, r_schema = sales.schema, returns.schema
    insert_new_rows(sales, refresh, ["ss_ticket_number", "ss_item_sk"]) \
        .write.mode("overwrite").parquet(f"{target}/sales_v1")
    s1 = spark.read.schema(s_schema).parquet(f"{target}/sales_v1")
    s2, r2 = delete_sales_with_returns(s1, returns, "ss_sold_date_sk", first_key, last_key)
    r2.write.mode("overwrite").parquet(f"{target}/returns_v1")
    s2.write.mode("overwrite").parquet(f"{target}/sales_v2")
    return (spark.read.schema(s_schema).parquet(f"{target}/sales_v2"),
            spark.read.schema(r_schema).parquet(f"{target}/returns_v1"))
