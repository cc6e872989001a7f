"""Fast approximate summaries and repeatable sampling.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
relative standard deviation, well inside a 5% tolerance; quantiles use the
Greenwald-Khanna sketch behind ``percentile_approx``.  Both are mergeable
partial aggregates, so they stay map-side combined however skewed a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import key_month, key_year
from shelfwise.functions.draws import uniform
from shelfwise.plans.common import distinct_fact
from shelfwise.sources.tables import read_delivered


def approx_distinct_shoppers(store_sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line counts and estimated distinct customers per store and month."""
    return (store_sales.groupBy("ss_store_sk", key_year("ss_sold_date_sk").cast("int").alias("d_year"),
                                key_month("ss_sold_date_sk").cast("int").alias("d_moy"))
            .agg(F.count(F.lit(1)).cast("long").alias("lines"),
                 F.approx_count_distinct("ss_customer_sk", rsd).cast("double").alias("shoppers")))


def run_approx_distinct_shoppers(spark: SparkSession, root: str) -> DataFrame:
    ss = distinct_fact(spark, root, "store_sales",
                       ["ss_store_sk", "ss_sold_date_sk", "ss_customer_sk"],
                       F.col("ss_store_sk").isNotNull() & F.col("ss_sold_date_sk").isNotNull()
                       & F.col("ss_customer_sk").isNotNull())
    return approx_distinct_shoppers(ss)


def approx_net_paid_quantiles(store_sales: DataFrame, item: DataFrame,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of net paid per product category."""
    it = item.select("i_item_sk", "i_category")
    j = store_sales.join(it, store_sales.ss_item_sk == it.i_item_sk, "left")
    q = F.percentile_approx("ss_net_paid", [0.5, 0.9], accuracy)
    return (j.groupBy("i_category")
            .agg(F.count(F.lit(1)).cast("long").alias("n_rows"), q.alias("q"))
            .select("i_category", "n_rows", F.col("q")[0].cast("decimal(7,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(7,2)").alias("p90")))


def run_approx_net_paid_quantiles(spark: SparkSession, root: str) -> DataFrame:
    ss = distinct_fact(spark, root, "store_sales", ["ss_net_paid"],
                       F.col("ss_net_paid").isNotNull())
    return approx_net_paid_quantiles(ss, read_delivered(spark, root, "item"))


def sample_by_key(df: DataFrame, keys: list[str], fraction: float, seed: int) -> DataFrame:
    """Rows kept independently with probability ``fraction``.

    The decision is a keyed hash of the seed and the row's key, so the same
    seed gives the same sample on any cluster, file layout or partitioning.
    """
    return df.where(uniform(seed, "sample", *[F.col(k) for k in keys]) < F.lit(float(fraction)))


def sample_store_sales(store_sales: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return sample_by_key(store_sales, ["ss_ticket_number", "ss_item_sk"], fraction, seed)


def run_sample_store_sales(spark: SparkSession, root: str, fraction: float = 0.01,
                           seed: int = 42) -> DataFrame:
    ss = read_delivered(spark, root, "store_sales")
    # Sampling on the key first keeps the de-duplication shuffle to the
    # sampled rows; copies share a key, so they are kept or dropped together.
    from shelfwise.operators.dedupe import distinct_rows
    return distinct_rows(sample_store_sales(ss, fraction, seed), "store_sales")
