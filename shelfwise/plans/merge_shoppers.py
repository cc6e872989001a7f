"""Merging customers who registered more than once.

People come from identity resolution.  The smallest key of a person survives;
its row takes each value it lacks from the person's next rows, and every fact
row moves to the surviving key.  Only keys that change take part in the joins
with the facts, a few percent of the customers, so facts are seldom shuffled
for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.dedupe import distinct_rows
from shelfwise.operators.writers import write_table
from shelfwise.plans.identity import resolve_identities
from shelfwise.session import scratch_path
from shelfwise.sources.tables import read_delivered

CUSTOMER_KEYS = {
    "store_sales": ["ss_customer_sk"],
    "store_returns": ["sr_customer_sk"],
    "web_sales": ["ws_bill_customer_sk", "ws_ship_customer_sk"],
    "web_returns": ["wr_refunded_customer_sk", "wr_returning_customer_sk"],
}


def merged_shoppers(shopper: DataFrame, people: DataFrame) -> DataFrame:
    """One row per person, under its surviving key.

    ``people`` maps ``c_customer_sk`` to ``person_sk``.  Each column holds the
    first value that is present, in ascending order of the person's keys.
    """
    others = [c for c in shopper.columns if c != "c_customer_sk"]
    filled = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("c_customer_sk"))).alias(c) for c in others]
    return (shopper.join(people.select("c_customer_sk", "person_sk"), "c_customer_sk")
            .groupBy("person_sk").agg(*filled)
            .select(F.col("person_sk").alias("c_customer_sk"), *others))


def move_to_survivors(fact: DataFrame, keys: list[str], people: DataFrame) -> DataFrame:
    """``fact`` with each customer key in ``keys`` replaced by its person's; NULLs and unknown keys stay."""
    changed = people.where(F.col("c_customer_sk") != F.col("person_sk"))
    columns = fact.columns
    for key in keys:
        moved = changed.select(F.col("c_customer_sk").alias("old_sk"), F.col("person_sk").alias("new_sk"))
        fact = (fact.join(moved, F.col(key) == F.col("old_sk"), "left")
                .withColumn(key, F.coalesce("new_sk", key)).select(*columns))
    return fact


def merge_duplicate_shoppers(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Write the merged customer table, the facts and the key mapping under ``target``.

    Returns the customer table with ``merged_rows``, ``store_lines`` and ``web_lines``.
    """
    shopper = read_delivered(spark, root, "shopper")
    write_table(resolve_identities(shopper).select("c_customer_sk", "person_sk").distinct(), f"{target}/customer_keys")
    people = spark.read.parquet(f"{target}/customer_keys")
    write_table(merged_shoppers(shopper, people), f"{target}/shopper")
    for table, keys in CUSTOMER_KEYS.items():
        fact = distinct_rows(read_delivered(spark, root, table), table)
        write_table(move_to_survivors(fact, keys, people), f"{target}/{table}")

    def lines(table: str, key: str, name: str) -> DataFrame:
        return (spark.read.parquet(f"{target}/{table}").groupBy(F.col(key).alias("c_customer_sk"))
                .agg(F.count(F.lit(1)).alias(name)))

    sizes = people.groupBy(F.col("person_sk").alias("c_customer_sk")).agg(F.count(F.lit(1)).alias("merged_rows"))
    return (spark.read.schema(shopper.schema).parquet(f"{target}/shopper").join(sizes, "c_customer_sk")
            .join(lines("store_sales", "ss_customer_sk", "store_lines"), "c_customer_sk", "left")
            .join(lines("web_sales", "ws_bill_customer_sk", "web_lines"), "c_customer_sk", "left")
            .fillna(0, ["store_lines", "web_lines"]))


def run_merge_duplicate_shoppers(spark: SparkSession, root: str) -> DataFrame:
    return merge_duplicate_shoppers(spark, root, scratch_path(spark, "merged-shoppers"))
