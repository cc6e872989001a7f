"""How long customers take to buy again, and how many different ones any period had."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import key_to_date
from shelfwise.operators.writers import write_table
from shelfwise.session import scratch_path
from shelfwise.sources.tables import read_delivered

SKETCH_BITS = 14  # 2^14 registers: a standard error below 0.9 percent


def next_purchase_curve(purchases: DataFrame, last_key: int | None) -> DataFrame:
    """Kaplan-Meier curve of the days until a customer's next purchase, for each channel.

    ``purchases`` has ``channel``, ``customer`` and ``date_key``; rows lacking a
    key are ignored and repeated rows change nothing.  A wait without a later
    purchase in any channel is cut off at ``last_key`` and counts as at risk
    until then.  Purchases shrink to one a customer and day before the shuffle,
    so the busiest customer has one row a day.
    """
    bought = (purchases.where(F.col("customer").isNotNull() & F.col("date_key").isNotNull())
              .groupBy("customer", "date_key").agg(F.collect_set("channel").alias("channels")))
    later = F.lead("date_key").over(Window.partitionBy("customer").orderBy("date_key"))
    waits = (bought.withColumn("next", later)
             .select(F.explode("channels").alias("channel"), F.col("next").isNotNull().alias("ended"),
                     (F.coalesce("next", F.lit(last_key)) - F.col("date_key")).cast("int").alias("days"))
             .groupBy("channel", "days").agg(F.count(F.lit(1)).alias("waits"), F.count_if("ended").alias("bought_again")))
    # From here on there is one row a channel and number of days.
    longest = Window.partitionBy("channel").orderBy(F.desc("days"))
    shortest = Window.partitionBy("channel").orderBy("days")
    left = 1 - F.col("bought_again") / F.col("at_risk")
    share = F.when(F.min(left).over(shortest) == 0, 0.0).otherwise(F.exp(F.sum(F.log(left)).over(shortest)))
    return (waits.withColumn("at_risk", F.sum("waits").over(longest)).where(F.col("bought_again") > 0)
            .select("channel", "days", "at_risk", "bought_again", share.alias("waiting_share")))


def run_time_to_next_purchase(spark: SparkSession, root: str) -> DataFrame:
    sides = [read_delivered(spark, root, table).select(F.lit(channel).alias("channel"), F.col(customer).alias("customer"),
                                                       F.col(day).alias("date_key"))
             for channel, table, customer, day in (("store", "store_sales", "ss_customer_sk", "ss_sold_date_sk"),
                                                   ("web", "web_sales", "ws_bill_customer_sk", "ws_sold_date_sk"))]
    purchases = sides[0].union(sides[1])
    return next_purchase_curve(purchases, purchases.agg(F.max("date_key")).first()[0])


TIME_TO_NEXT_PURCHASE_SQL = """
WITH s AS (SELECT 'store' AS channel, ss_customer_sk AS c, ss_sold_date_sk AS d FROM store_sales
           UNION SELECT 'web', ws_bill_customer_sk, ws_sold_date_sk FROM web_sales),
w AS (SELECT channel, d, (SELECT MAX(d) FROM s) AS last,
             MIN(d) OVER (PARTITION BY c ORDER BY d RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next
      FROM s WHERE c IS NOT NULL AND d IS NOT NULL),
n AS (SELECT channel, COALESCE(next, last) - d AS days, COUNT(*) AS waits, COUNT(next) AS bought FROM w GROUP BY 1, 2),
r AS (SELECT *, SUM(waits) OVER (PARTITION BY channel ORDER BY days DESC) AS risk FROM n)
SELECT channel, CAST(days AS INTEGER) AS days, CAST(risk AS BIGINT) AS at_risk, bought AS bought_again,
       PRODUCT(1 - bought / risk) OVER (PARTITION BY channel ORDER BY days) AS waiting_share
FROM r WHERE bought > 0
"""


def store_day_sketches(sales: DataFrame) -> DataFrame:
    """One small summary of the customers of each store and day.

    Summaries merge without counting anyone twice, and a repeated row changes
    nothing.  New sales change only the summaries of their own days.
    """
    counted = sales.where(F.col("ss_store_sk").isNotNull() & F.col("ss_sold_date_sk").isNotNull()
                          & F.col("ss_customer_sk").isNotNull())
    return (counted.groupBy("ss_store_sk", "ss_sold_date_sk")
            .agg(F.hll_sketch_agg("ss_customer_sk", SKETCH_BITS).alias("shoppers")))


def distinct_shoppers(sketches: DataFrame, stores: list[int] | None, first_key: int, last_key: int) -> float:
    """The estimated number of different customers of some stores (null: all) within a range of date keys."""
    some = sketches.where(F.col("ss_sold_date_sk").between(first_key, last_key))
    if stores is not None:
        some = some.where(F.col("ss_store_sk").isin(stores))
    return float(some.agg(F.hll_sketch_estimate(F.hll_union_agg("shoppers"))).first()[0] or 0)


def shoppers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimated distinct customers of every period of whole months, for each store and for all together.

    The summaries of days merge into months first.  For each first month, a
    running union then extends the period month by month, so every answer costs
    one merge.
    """
    month = F.trunc(key_to_date("ss_sold_date_sk"), "month").alias("month")
    months = sketches.groupBy("ss_store_sk", month).agg(F.hll_union_agg("shoppers").alias("shoppers"))
    every = months.groupBy("month").agg(F.hll_union_agg("shoppers").alias("shoppers"))
    months = months.unionByName(every, allowMissingColumns=True)
    # A store's period may begin or end in a month without sales of its own.
    first, last = every.select(F.col("month").alias("first_month")), every.select(F.col("month").alias("last_month"))
    periods = first.join(last, F.col("first_month") <= F.col("last_month"))
    stores = months.select(F.col("ss_store_sk").alias("store")).distinct()
    periods = (stores.join(F.broadcast(periods)).join(months, F.col("store").eqNullSafe(F.col("ss_store_sk"))
                                                      & (F.col("last_month") == F.col("month")), "left")
               .select(F.col("store").alias("ss_store_sk"), "first_month", "last_month", "shoppers"))
    so_far = (Window.partitionBy("ss_store_sk", "first_month").orderBy("last_month")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (periods.withColumn("met", F.count("shoppers").over(so_far))
            .withColumn("shoppers", F.hll_union_agg("shoppers").over(so_far)).where(F.col("met") > 0)
            .select("ss_store_sk", "first_month", "last_month", F.hll_sketch_estimate("shoppers").cast("double").alias("shoppers")))


def run_shoppers_in_any_period(spark: SparkSession, root: str) -> DataFrame:
    path = scratch_path(spark, "shopper-sketches")
    write_table(store_day_sketches(read_delivered(spark, root, "store_sales")), path)
    return shoppers_by_period(spark.read.parquet(path))
